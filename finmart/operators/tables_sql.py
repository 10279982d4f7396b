"""Reference SQL for the table-maintenance and staging-scan queries, over
tables registered as views under their names."""

CONSTRAINT_VIOLATIONS = """
with ids as (select id from empresas)
select distinct 'chave_repetida' as regra, 'fato_parcela' as tabela, empresa_id,
  id_externo as chave
from raw_eventos where endpoint in ('contas_pagar', 'contas_receber')
group by empresa_id, id_externo having count(distinct endpoint) = 2
union
select distinct 'tenant_desconhecido', 'raw_eventos', empresa_id, endpoint || '/' || id_externo
from raw_eventos where empresa_id not in (select id from ids)
union
select distinct 'tenant_desconhecido', 'sync_control', empresa_id, cast(run_id as varchar)
from sync_control where empresa_id not in (select id from ids)
union
select distinct 'tenant_desconhecido', 'dim_categoria', empresa_id, categoria_id
from dim_categoria where empresa_id not in (select id from ids)
union
select distinct 'tenant_desconhecido', 'fato_parcela', empresa_id, parcela_id
from fato_parcela where empresa_id not in (select id from ids)
union
select distinct 'tenant_desconhecido', 'fato_venda', empresa_id, venda_id
from fato_venda where empresa_id not in (select id from ids)
"""

CASCADE_DELETE_COUNTS = """
with d as (select id as empresa_id from empresas where not ativo),
t as (
  select 'empresas' as tabela, id as empresa_id from empresas
  union all select 'sync_control', empresa_id from sync_control
  union all select 'raw_eventos', empresa_id from raw_eventos
  union all select 'dim_categoria', empresa_id from dim_categoria
  union all select 'fato_parcela', empresa_id from fato_parcela
  union all select 'fato_venda', empresa_id from fato_venda),
names as (select unnest(['empresas', 'sync_control', 'raw_eventos', 'dim_categoria',
                         'fato_parcela', 'fato_venda']) as tabela)
select d.empresa_id, n.tabela,
  (select count(*) from t where t.empresa_id = d.empresa_id and t.tabela = n.tabela)::bigint
    as removidas
from d cross join names n
"""

SCAN_STAGING = """
select empresa_id, endpoint, id_externo, payload, hash_payload, sincronizado_em
from raw_eventos where endpoint in ('contas_pagar', 'contas_receber')
"""

TABLE_SQL = {
    "constraint_violations": CONSTRAINT_VIOLATIONS,
    "cascade_delete": CASCADE_DELETE_COUNTS,
    "scan_staging": SCAN_STAGING,
}

FEED_REQUESTS = """
with due as (
  select id as empresa_id from empresas
  where ativo and sync_ativo and ca_refresh_token_enc is not null
    and (ultimo_sync_em is null
         or ultimo_sync_em < timestamptz '2025-07-01 00:00:00+00'
                             - to_minutes(sync_frequencia_min::bigint))),
w as (select strftime(date '2025-07-01' - interval 1095 day, '%Y-%m-%d') as de,
             strftime(date '2025-07-01' + interval 730 day, '%Y-%m-%d') as ate),
r as (
  select 1 as request_no, 'categorias' as endpoint, map {'tipo': 'RECEITA'} as parametros
  union all select 2, 'categorias', map {'tipo': 'DESPESA'}
  union all select 3, 'centros_custo', map {'filtro_rapido': 'TODOS'}
  union all select 4, 'contas_financeiras', map {'filtro_rapido': 'TODOS'}
  union all select 5, 'contas_pagar', map {'data_vencimento_de': (select de from w),
                                            'data_vencimento_ate': (select ate from w)}
  union all select 6, 'contas_receber', map {'data_vencimento_de': (select de from w),
                                              'data_vencimento_ate': (select ate from w)}
  union all select 7, 'vendas', map([]::varchar[], []::varchar[]))
select due.empresa_id, r.request_no, r.endpoint, r.parametros from due cross join r
"""

TABLE_SQL["feed_requests"] = FEED_REQUESTS
