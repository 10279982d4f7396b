"""Reference SQL for the reports, over tables registered as views under their
names (``fato_parcela``, ``dim_categoria``, ``fato_venda``, ``empresas``,
``sync_control``, ``pedidos_sync``), for the reporting day 2025-07-01.

Written directly from the report definitions, independently of the DataFrame
code, so the tests can compare both on the same tables.
"""

DAILY_CASH_FLOW = """
select empresa_id, coalesce(data_pagamento, data_vencimento) as data_ref,
  sum(case when tipo = 'RECEBER' and data_pagamento is not null then valor_pago else 0 end)::decimal(28,2) as entrada_realizada,
  sum(case when tipo = 'PAGAR' and data_pagamento is not null then valor_pago else 0 end)::decimal(28,2) as saida_realizada,
  sum(case when tipo = 'RECEBER' and data_pagamento is null then valor_previsto else 0 end)::decimal(28,2) as entrada_prevista,
  sum(case when tipo = 'PAGAR' and data_pagamento is null then valor_previsto else 0 end)::decimal(28,2) as saida_prevista
from fato_parcela group by 1, 2
"""

CASH_FLOW_SERIES = f"""
with d as ({DAILY_CASH_FLOW})
select empresa_id, data_ref as data,
  (row_number() over (partition by empresa_id order by data_ref asc nulls last))::int as posicao,
  coalesce(entrada_realizada, 0)::decimal(28,2) as entrada_realizada,
  coalesce(saida_realizada, 0)::decimal(28,2) as saida_realizada,
  coalesce(entrada_prevista, 0)::decimal(28,2) as entrada_prevista,
  coalesce(saida_prevista, 0)::decimal(28,2) as saida_prevista
from d
"""

CASH_FLOW_TOTALS = f"""
with s as ({CASH_FLOW_SERIES})
select empresa_id,
  sum(entrada_realizada)::decimal(28,2) as total_entrada_realizada,
  sum(saida_realizada)::decimal(28,2) as total_saida_realizada,
  sum(entrada_prevista)::decimal(28,2) as total_entrada_prevista,
  sum(saida_prevista)::decimal(28,2) as total_saida_prevista,
  (sum(entrada_realizada) - sum(saida_realizada))::decimal(28,2) as saldo_realizado,
  (sum(entrada_prevista) - sum(saida_prevista))::decimal(28,2) as saldo_previsto
from s group by 1
"""

RUNNING_BALANCE = f"""
with s as ({CASH_FLOW_SERIES})
select empresa_id, data, posicao,
  sum(entrada_realizada - saida_realizada) over (partition by empresa_id order by posicao
      rows between unbounded preceding and current row)::decimal(28,2) as saldo_acumulado
from s
"""

CASH_FLOW_HORIZON = f"""
with d as ({DAILY_CASH_FLOW})
select empresa_id, data_ref, entrada_prevista, entrada_realizada, saida_prevista, saida_realizada,
  ((entrada_prevista + entrada_realizada) - (saida_prevista + saida_realizada))::decimal(28,2)
    as saldo
from d where data_ref between date '2025-07-01' and date '2025-07-01' + interval 30 day
"""

RECEIVABLES_AGING = """
with r as (
  select empresa_id, valor_previsto, valor_pago, date '2025-07-01' - data_vencimento as d
  from fato_parcela
  where tipo = 'RECEBER' and status is not null and status not in ('PAGA', 'CANCELADA'))
select empresa_id,
  case when d is null then null when d <= 0 then 'A vencer' when d <= 30 then '01-30 dias'
       when d <= 60 then '31-60 dias' when d <= 90 then '61-90 dias' else '90+ dias' end as faixa,
  count(*) as qtd_parcelas,
  sum(valor_previsto - coalesce(valor_pago, 0))::decimal(28,2) as saldo_aberto
from r group by 1, 2
"""

AGING_DETAIL = """
with r as (
  select empresa_id, tipo, valor_previsto, valor_pago, date '2025-07-01' - data_vencimento as d
  from fato_parcela
  where status is not null and status not in ('PAGA', 'CANCELADA')),
b as (
  select *, case when d is null then null when d <= 0 then 'A_Vencer' when d <= 30 then '01-30d'
       when d <= 60 then '31-60d' when d <= 90 then '61-90d' else '90d+' end as faixa from r),
g as (
  select empresa_id, tipo, faixa, count(*) as qtd_parcelas,
    sum(valor_previsto - coalesce(valor_pago, 0))::decimal(28,2) as saldo_aberto,
    sum(valor_previsto)::decimal(28,2) as valor_previsto,
    sum(valor_pago)::decimal(28,2) as valor_pago
  from b group by 1, 2, 3)
select empresa_id, tipo, faixa,
  (row_number() over (partition by empresa_id order by tipo asc nulls last,
     case faixa when 'A_Vencer' then 1 when '01-30d' then 2 when '31-60d' then 3
                when '61-90d' then 4 when '90d+' then 5 else 6 end))::int as posicao,
  qtd_parcelas, saldo_aberto, valor_previsto, valor_pago
from g
"""

INSTALLMENT_STATUS = """
with s as (
  select *, case when status = 'CANCELADA' then 'CANCELADO'
                 when data_pagamento is not null or status = 'PAGA' then 'LIQUIDADO'
                 when data_vencimento < date '2025-07-01' then 'VENCIDO'
                 when data_vencimento >= date '2025-07-01' then 'A_VENCER'
                 else 'ABERTO' end as situacao_calculada
  from fato_parcela)
select empresa_id, parcela_id, tipo, pessoa_nome, data_vencimento, data_pagamento,
  valor_previsto, valor_pago, (valor_previsto - coalesce(valor_pago, 0))::decimal(19,2)
    as saldo_aberto,
  status, situacao_calculada,
  (case when situacao_calculada = 'VENCIDO' then date '2025-07-01' - data_vencimento
        else 0 end)::int as dias_atraso,
  descricao
from s
"""

LATEST_INSTALLMENTS = f"""
with s as ({INSTALLMENT_STATUS}),
r as (select *, (row_number() over (partition by empresa_id
                  order by data_vencimento desc nulls last, parcela_id asc))::int as posicao
      from s)
select empresa_id, parcela_id, posicao, tipo, pessoa_nome, data_vencimento, data_pagamento,
  valor_previsto, valor_pago, saldo_aberto, status, situacao_calculada, dias_atraso, descricao
from r where posicao <= 500
"""

INSTALLMENT_TOTALS = f"""
with l as ({LATEST_INSTALLMENTS})
select empresa_id, tipo, count(*) as qtd,
  sum(coalesce(valor_previsto, 0))::decimal(28,2) as total_previsto,
  sum(coalesce(saldo_aberto, 0))::decimal(28,2) as total_aberto
from l group by 1, 2
"""

FINANCIAL_KPIS = f"""
with s as ({INSTALLMENT_STATUS}),
k as (
  select empresa_id,
    sum(valor_previsto) filter (where tipo = 'RECEBER') as total_a_receber,
    sum(valor_pago) filter (where tipo = 'RECEBER') as total_recebido,
    sum(valor_previsto) filter (where tipo = 'PAGAR') as total_a_pagar,
    sum(valor_pago) filter (where tipo = 'PAGAR') as total_pago,
    sum(saldo_aberto) filter (where tipo = 'RECEBER' and situacao_calculada = 'VENCIDO')
      as receber_vencido,
    sum(saldo_aberto) filter (where tipo = 'PAGAR' and situacao_calculada = 'VENCIDO')
      as pagar_vencido,
    count(*) filter (where tipo = 'RECEBER') as qtd_receber,
    count(*) filter (where tipo = 'PAGAR') as qtd_pagar
  from s where status is null or status <> 'CANCELADA' group by 1)
select e.id as empresa_id,
  coalesce(total_a_receber, 0)::decimal(28,2) as total_a_receber,
  coalesce(total_recebido, 0)::decimal(28,2) as total_recebido,
  coalesce(total_a_pagar, 0)::decimal(28,2) as total_a_pagar,
  coalesce(total_pago, 0)::decimal(28,2) as total_pago,
  coalesce(receber_vencido, 0)::decimal(28,2) as receber_vencido,
  coalesce(pagar_vencido, 0)::decimal(28,2) as pagar_vencido,
  coalesce(qtd_receber, 0)::bigint as qtd_receber,
  coalesce(qtd_pagar, 0)::bigint as qtd_pagar,
  ((coalesce(total_a_receber, 0) - coalesce(total_recebido, 0))
   - (coalesce(total_a_pagar, 0) - coalesce(total_pago, 0)))::decimal(28,2) as saldo_projetado
from empresas e left join k on k.empresa_id = e.id
"""

MONTHLY_INCOME_STATEMENT = """
with f as (
  select p.*, c.categoria_id as c_id, c.nome as c_nome, c.tipo as c_tipo
  from fato_parcela p left join dim_categoria c
    on c.empresa_id = p.empresa_id and c.categoria_id = p.categoria_id
  where p.status is null or p.status <> 'CANCELADA')
select empresa_id,
  date_trunc('month', coalesce(data_pagamento, data_vencimento))::date as mes,
  case when c_id is not null then c_tipo
       when tipo = 'RECEBER' then 'RECEITA' when tipo = 'PAGAR' then 'DESPESA' end
    as tipo_categoria,
  case when c_id is not null then c_nome end as categoria,
  sum(valor_previsto)::decimal(28,2) as valor_previsto,
  sum(valor_pago)::decimal(28,2) as valor_realizado,
  count(*) as qtd_lancamentos
from f group by 1, 2, 3, 4
"""

REALIZED_BY_CATEGORY = """
with g as (
  select p.empresa_id, c.nome as categoria, c.tipo as tipo,
    sum(p.valor_pago)::decimal(28,2) as realizado
  from fato_parcela p join dim_categoria c
    on c.empresa_id = p.empresa_id and c.categoria_id = p.categoria_id
  where p.data_pagamento >= date '2025-07-01' - interval 30 day
  group by 1, 2, 3)
select empresa_id, categoria, tipo,
  (row_number() over (partition by empresa_id order by tipo asc nulls last,
     realizado desc nulls first, categoria asc nulls last))::int as posicao,
  realizado
from g
"""

TOP_CATEGORIES = f"""
with m as ({MONTHLY_INCOME_STATEMENT}),
g as (
  select empresa_id, categoria, sum(valor_realizado) as realizado, sum(valor_previsto) as previsto
  from m where tipo_categoria = 'RECEITA' group by 1, 2),
r as (
  select *, row_number() over (partition by empresa_id
     order by realizado desc nulls last, categoria asc nulls last) as posicao from g)
select empresa_id, posicao::int as posicao,
  case when categoria is null or categoria = '' then '(sem categoria)' else categoria end
    as categoria,
  coalesce(realizado, 0)::decimal(28,2) as realizado,
  coalesce(previsto, 0)::decimal(28,2) as previsto
from r where posicao <= 10
"""

LATEST_SALES = """
with r as (
  select *, (row_number() over (partition by empresa_id
     order by data_venda desc nulls last, numero desc nulls first, venda_id asc))::int as posicao
  from fato_venda)
select empresa_id, venda_id, posicao, numero, data_venda, cliente_nome, valor_total, status,
  descricao
from r where posicao <= 500
"""

SALES_KPIS = f"""
with l as ({LATEST_SALES})
select empresa_id, count(*) as qtd_vendas,
  sum(coalesce(valor_total, 0))::decimal(28,2) as faturamento,
  round(sum(coalesce(valor_total, 0)) / count(*), 2)::decimal(28,2) as ticket_medio,
  count(*) filter (where upper(status) = 'APROVADO') as aprovadas
from l group by 1
"""

SYNC_HISTORY = """
with r as (
  select *, (row_number() over (partition by empresa_id
     order by iniciado_em desc, run_id desc))::int as posicao
  from sync_control)
select empresa_id, run_id, posicao, endpoint, iniciado_em, finalizado_em, status, registros,
  mensagem_erro as erro
from r where posicao <= 20
"""

TENANTS_DUE = """
with d as (
  select id, nome, coalesce(ultimo_sync_em, timestamptz '1970-01-01 00:00:00+00') as since
  from empresas
  where ativo and sync_ativo and ca_refresh_token_enc is not null
    and (ultimo_sync_em is null
         or ultimo_sync_em < timestamptz '2025-07-01 00:00:00+00'
                             - to_minutes(sync_frequencia_min::bigint)))
select id, nome, (row_number() over (order by since, id))::int as posicao from d
"""

SYNC_ELIGIBILITY = """
select p.pedido_id, p.empresa_id,
  case when e.id is null then 'nao_encontrado' when not e.ativo then 'inativo'
       when e.ca_refresh_token_enc is null then 'sem_token' else 'agendado' end as resultado
from pedidos_sync p left join empresas e on e.id = p.empresa_id
"""

LIST_TENANTS = """
select id, (row_number() over (order by nome collate "C", id))::int as posicao, nome, cnpj,
  email_contato, ativo, sync_ativo, sync_frequencia_min,
  ca_refresh_token_enc is not null as tem_refresh_token, ultimo_sync_em
from empresas
"""

TENANT_OVERVIEW = """
with n as (select empresa_id, count(*) as c from fato_parcela group by 1)
select e.id, (row_number() over (order by e.nome collate "C", e.id))::int as posicao, e.nome,
  e.cnpj, e.ativo, e.ca_refresh_token_enc is not null as tem_token, e.ultimo_sync_em,
  coalesce(n.c, 0)::bigint as qtd_parcelas
from empresas e left join n on n.empresa_id = e.id
where e.ativo
"""

REPORT_SQL = {
    "daily_cash_flow": DAILY_CASH_FLOW,
    "cash_flow_series": CASH_FLOW_SERIES,
    "cash_flow_totals": CASH_FLOW_TOTALS,
    "running_balance": RUNNING_BALANCE,
    "cash_flow_horizon": CASH_FLOW_HORIZON,
    "receivables_aging": RECEIVABLES_AGING,
    "aging_detail": AGING_DETAIL,
    "installment_status": INSTALLMENT_STATUS,
    "latest_installments": LATEST_INSTALLMENTS,
    "installment_totals": INSTALLMENT_TOTALS,
    "financial_kpis": FINANCIAL_KPIS,
    "monthly_income_statement": MONTHLY_INCOME_STATEMENT,
    "realized_by_category": REALIZED_BY_CATEGORY,
    "top_categories": TOP_CATEGORIES,
    "latest_sales": LATEST_SALES,
    "sales_kpis": SALES_KPIS,
    "sync_history": SYNC_HISTORY,
    "tenants_due": TENANTS_DUE,
    "sync_eligibility": SYNC_ELIGIBILITY,
    "list_tenants": LIST_TENANTS,
    "tenant_overview": TENANT_OVERVIEW,
}
