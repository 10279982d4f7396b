"""Plain-Python versions of the JSON, cast and staging rules, row by row.

They follow the written rules literally (sequential loops, Python's json
module) and serve as an independent check of the DataFrame operators on
small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

ENVELOPE_KEYS = ("itens", "items", "data", "result", "content")


class Num(str):
    """A JSON number kept as its written text."""


def loads(text):
    """Parse JSON keeping member order and numbers as written (Num); repeated
    keys keep the last value. None when invalid."""
    if text is None:
        return None
    try:
        return json.loads(text, parse_float=Num, parse_int=Num,
                          object_pairs_hook=lambda pairs: dict(pairs))
    except (ValueError, RecursionError):
        return None


def _written_keys(text):
    try:
        return json.loads(text, object_pairs_hook=lambda pairs: [k for k, _ in pairs])
    except ValueError:
        return None


def canonical(v):
    """Canonical value: sorted keys, numbers as Decimal values."""
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    if isinstance(v, list):
        return ("[", tuple(canonical(x) for x in v))
    if isinstance(v, Num):
        return ("n", Decimal(v).normalize())
    return ("v", type(v).__name__, v)


def item_list(text):
    body = loads(text)
    if body is None and text is not None and text.strip() == "null":
        return None
    if isinstance(body, list):
        return body
    if isinstance(body, dict):
        for k in ENVELOPE_KEYS:
            if isinstance(body.get(k), list):
                return body[k]
        for k in _written_keys(text) or []:
            if isinstance(body.get(k), list):
                return body[k]
    return None


def field_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return v
    if isinstance(v, str):
        return v
    return json.dumps(v)


def get(obj, *path):
    cur = obj
    for p in path:
        if isinstance(p, int):
            if not isinstance(cur, list) or len(cur) <= p:
                return None
            cur = cur[p]
        else:
            if not isinstance(cur, dict) or p not in cur:
                return None
            cur = cur[p]
    return cur


def item_id(item):
    if not isinstance(item, dict):
        return None
    for k in ("id", "uuid", "codigo"):
        if item.get(k) is not None:
            return field_text(item[k])
    return None


def blank(t):
    return t is None or t.strip() == ""


def exact(v):
    """Unrounded Decimal of a money field; 'bad' when invalid; None when blank."""
    t = field_text(v)
    if blank(t):
        return None
    if isinstance(v, Num):
        return Decimal(v)
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+(\.[0-9]+)?\s*", v):
        return Decimal(v.strip())
    return "bad"


def money(v):
    x = exact(v)
    if x is None or x == "bad":
        return x
    r = x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return r if abs(r) < Decimal(10) ** 16 else "bad"


def date(v):
    t = field_text(v)
    if blank(t):
        return None
    if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return "bad"
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return "bad"


def integer(v):
    t = field_text(v)
    if blank(t):
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return "bad"
    n = int(t)
    return n if -2 ** 31 <= n < 2 ** 31 else "bad"


def boolean(v):
    t = field_text(v)
    if blank(t):
        return None
    w = t.strip().lower()
    if w in ("true", "t", "yes", "y", "on", "1"):
        return True
    if w in ("false", "f", "no", "n", "off", "0"):
        return False
    return "bad"


LEDGERS = ("contas_pagar", "contas_receber")


def paid(p):
    pago, total = exact(p.get("pago")), exact(p.get("total"))
    if pago in (None, "bad") or total in (None, "bad"):
        return False
    return pago >= total and pago > 0


def rejects(staging_rows):
    """Reject rows (empresa_id, endpoint, id_externo, coluna, valor)."""
    checks = {
        "contas_financeiras": [("saldo_inicial", "saldo_inicial", money), ("ativo", "ativo", boolean)],
        "centros_custo": [("ativo", "ativo", boolean)],
        "categorias": [("considera_custo_dre", "considera_custo_dre", boolean)],
        "vendas": [("numero", "numero", integer), ("data", "data_venda", date),
                   ("total", "valor_total", money)],
    }
    for ep in LEDGERS:
        checks[ep] = [("total", "valor_previsto", money), ("pago", "valor_pago", money),
                      ("data_vencimento", "data_vencimento", date)]
    out = set()
    for r in staging_rows:
        p = loads(r["payload"])
        for fld, col, fn in checks.get(r["endpoint"], []):
            if fn(get(p, fld)) == "bad":
                out.add((r["empresa_id"], r["endpoint"], r["id_externo"], col,
                         field_text(get(p, fld))))
        if r["endpoint"] in LEDGERS and paid(p) and date(get(p, "data_alteracao")) == "bad":
            out.add((r["empresa_id"], r["endpoint"], r["id_externo"], "data_pagamento",
                     field_text(get(p, "data_alteracao"))))
    return out


def blocked(staging_rows):
    bad = {r[0] for r in rejects(staging_rows)}
    seen = {}
    for r in staging_rows:
        if r["endpoint"] in LEDGERS:
            seen.setdefault((r["empresa_id"], r["id_externo"]), set()).add(r["endpoint"])
    return bad | {k[0] for k, eps in seen.items() if len(eps) > 1}


def fact_installments(staging_rows):
    out = set()
    bl = blocked(staging_rows)
    for r in staging_rows:
        if r["endpoint"] not in LEDGERS or r["empresa_id"] in bl:
            continue
        p = loads(r["payload"])
        st = field_text(get(p, "status_traduzido"))
        out.add((r["empresa_id"], r["id_externo"], r["id_externo"],
                 "PAGAR" if r["endpoint"] == "contas_pagar" else "RECEBER", None,
                 date(get(p, "data_vencimento")),
                 date(get(p, "data_alteracao")) if paid(p) else None,
                 money(get(p, "total")), money(get(p, "pago")),
                 st if st is not None else field_text(get(p, "status")),
                 field_text(get(p, "categorias", 0, "id")),
                 field_text(get(p, "centros_de_custo", 0, "id")), None,
                 field_text(get(p, "cliente", "nome")), field_text(get(p, "descricao"))))
    return out


def _failed(row):
    return row["error"] is not None or (row["body"] is not None and loads(row["body"]) is None)


def upsert_staging(current_rows, page_rows):
    """Sequential merge: runs in batch order, last item per key within a run."""
    state = {(r["empresa_id"], r["endpoint"], r["id_externo"]): dict(r, obj=loads(r["payload"]))
             for r in current_rows}
    initial = {k: canonical(v["obj"]) for k, v in state.items()}
    pages = {tuple(sorted(r.items())): r for r in page_rows}.values()
    runs = {}
    for r in pages:
        if r["endpoint"] == "parcelas":
            continue
        runs.setdefault((r["batch_id"], r["empresa_id"], r["endpoint"]), []).append(r)
    touched = set()
    for key in sorted(runs, key=lambda k: k[0]):
        rows = runs[key]
        if any(_failed(r) for r in rows):
            continue
        last = {}
        for r in sorted(rows, key=lambda r: (r["request_no"], r["page"], r["recebido_em"])):
            for pos, item in enumerate(item_list(r["body"]) or []):
                iid = item_id(item)
                if iid is not None:
                    last[iid] = (item, r["recebido_em"])
        for iid, (item, ts) in last.items():
            k = (key[1], key[2], iid)
            touched.add(k)
            if k not in state or canonical(state[k]["obj"]) != canonical(item):
                state[k] = {"obj": item, "sincronizado_em": ts}
    out = {}
    for k, v in state.items():
        if k not in initial:
            change = "inserted"
        elif k not in touched:
            change = "retained"
        elif canonical(v["obj"]) != initial[k]:
            change = "updated"
        else:
            change = "unchanged"
        out[k] = (canonical(v["obj"]), v["sincronizado_em"], change)
    return out


def apply_tenant_changes(tenant_rows, change_rows):
    """Apply change requests one at a time in (solicitado_em, alteracao_id)
    order; returns (final tenants by id, {alteracao_id: accepted})."""
    state = {t["id"]: dict(t) for t in tenant_rows}
    accepted = {}
    for c in sorted(change_rows, key=lambda c: (c["solicitado_em"], c["alteracao_id"])):
        tid, op = c["empresa_id"], c["operacao"]
        freq = c["sync_frequencia_min"] if c["sync_frequencia_min"] is not None else 60
        ok = True
        if op == "criar" and tid in state:
            ok = False
        elif op in ("atualizar", "desativar") and tid not in state:
            ok = False
        elif op in ("criar", "atualizar"):
            if c["nome"] is None or freq < 5:
                ok = False
            elif c["cnpj"] is not None and any(
                    o["cnpj"] == c["cnpj"] for k, o in state.items() if k != tid):
                ok = False
        elif op != "desativar":
            ok = False
        accepted[c["alteracao_id"]] = ok
        if not ok:
            continue
        fields = {"nome": c["nome"], "cnpj": c["cnpj"], "email_contato": c["email_contato"],
                  "sync_ativo": c["sync_ativo"] if c["sync_ativo"] is not None else True,
                  "sync_frequencia_min": freq}
        if op == "criar":
            state[tid] = {"id": tid, **fields, "ativo": True, "ca_client_id": None,
                          "ca_client_secret_enc": None, "ca_refresh_token_enc": None,
                          "ca_access_token_enc": None, "ca_access_token_expira": None,
                          "ultimo_sync_em": None, "criado_em": c["solicitado_em"],
                          "atualizado_em": c["solicitado_em"]}
        elif op == "atualizar":
            state[tid].update(fields, atualizado_em=c["solicitado_em"])
        else:
            state[tid].update(ativo=False, atualizado_em=c["solicitado_em"])
    return state, accepted


def sync_log(page_rows):
    """Run-log rows keyed by (empresa_id, batch_id, endpoint): (start, end,
    status, registros, has_message)."""
    pages = {tuple(sorted(r.items(), key=lambda kv: kv[0])): r for r in page_rows}.values()
    runs = {}
    for r in pages:
        if r["endpoint"] == "parcelas":
            continue
        runs.setdefault((r["empresa_id"], r["batch_id"], r["endpoint"]), []).append(r)
    out = {}
    for key, rows in runs.items():
        rows = sorted(rows, key=lambda r: (r["request_no"], r["page"], r["recebido_em"]))
        count, failed = 0, False
        for r in rows:
            if _failed(r):
                failed = True
                break
            count += sum(1 for it in (item_list(r["body"]) or []) if item_id(it) is not None)
        out[key] = (min(r["recebido_em"] for r in rows), max(r["recebido_em"] for r in rows),
                    "error" if failed else "success", count, failed)
    return out


def fan_out(page_rows):
    """Child installments by (empresa_id, id_externo): (evento_id, evento_tipo,
    canonical payload)."""
    child = [r for r in page_rows if r["endpoint"] == "parcelas"]
    failed = {(r["empresa_id"], r["batch_id"], r["request_no"]) for r in child
              if r["error"] is not None}
    best = {}
    for r in child:
        if (r["empresa_id"], r["batch_id"], r["request_no"]) in failed or loads(r["body"]) is None:
            continue
        parent = loads(r["parametros"])
        for pos, item in enumerate(item_list(r["body"]) or []):
            iid = item_id(item)
            if iid is None:
                continue
            tagged = dict(item, _evento_id=parent.get("evento_id"),
                          _evento_tipo=parent.get("evento_tipo"))
            rank = (r["batch_id"], r["request_no"], pos, r["recebido_em"])
            key = (r["empresa_id"], iid)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, (parent.get("evento_id"), parent.get("evento_tipo"),
                                    canonical(tagged)))
    return {k: v for k, (_, v) in best.items()}


def fact_sales(staging_rows):
    out = set()
    bl = blocked(staging_rows)
    for r in staging_rows:
        if r["endpoint"] != "vendas" or r["empresa_id"] in bl:
            continue
        p = loads(r["payload"])
        d = date(get(p, "data"))
        out.add((r["empresa_id"], r["id_externo"], integer(get(p, "numero")), d,
                 field_text(get(p, "cliente", "nome")), money(get(p, "total")), None,
                 field_text(get(p, "situacao", "nome")), field_text(get(p, "cliente", "id")),
                 None, None, None, d, None, field_text(get(p, "tipo"))))
    return out


def dim_category(staging_rows, current_rows):
    bl = blocked(staging_rows)
    dim = {(c["empresa_id"], c["categoria_id"]): dict(c) for c in current_rows}
    for r in staging_rows:
        if r["endpoint"] != "categorias" or r["empresa_id"] in bl:
            continue
        p = loads(r["payload"])
        tipo = field_text(get(p, "tipo"))
        flag = boolean(get(p, "considera_custo_dre"))
        new = {"nome": field_text(get(p, "nome")), "tipo": tipo.upper() if tipo is not None else "",
               "categoria_pai_id": field_text(get(p, "categoria_pai")),
               "considera_custo_dre": flag if flag is not None else False}
        key = (r["empresa_id"], r["id_externo"])
        if key in dim:
            dim[key].update(new)
        else:
            dim[key] = {"empresa_id": key[0], "categoria_id": key[1], "ativo": True, **new}
    cols = ("empresa_id", "categoria_id", "nome", "tipo", "ativo", "categoria_pai_id",
            "considera_custo_dre")
    return {tuple(v[c] for c in cols) for v in dim.values()}


def legacy_installments(staging_rows):
    """Installment rows from staged child installments, per the older mapping."""
    rows = [r for r in staging_rows if r["endpoint"] == "parcelas"]
    checks = (("numero", integer), ("dataVencimento", date), ("dataPagamento", date),
              ("valor", money), ("valorPago", money))
    bad = set()
    for r in rows:
        p = loads(r["payload"])
        if get(p, "_evento_id") is None or any(fn(get(p, f)) == "bad" for f, fn in checks):
            bad.add(r["empresa_id"])
    out = set()
    for r in rows:
        if r["empresa_id"] in bad:
            continue
        p = loads(r["payload"])
        parent = field_text(get(p, "_evento_tipo"))
        tipo = {"contas_pagar": "PAGAR", "contas_receber": "RECEBER"}.get(parent)
        if tipo is None:
            t = field_text(get(p, "tipo"))
            tipo = t.upper() if t is not None else ""
        status = field_text(get(p, "status"))
        out.add((r["empresa_id"], r["id_externo"], field_text(get(p, "_evento_id")), tipo,
                 integer(get(p, "numero")), date(get(p, "dataVencimento")),
                 date(get(p, "dataPagamento")), money(get(p, "valor")),
                 money(get(p, "valorPago")), status.upper() if status is not None else "",
                 field_text(get(p, "categoriaId")), field_text(get(p, "centroCustoId")),
                 field_text(get(p, "contaFinanceiraId")), field_text(get(p, "pessoaNome")),
                 field_text(get(p, "descricao"))))
    return out
