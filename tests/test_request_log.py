"""The whole request log against a plain model that carries out one request after the other."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from decimal import Decimal

import pytest

from stockroom import schemas
from stockroom.operators import request_log
from stockroom.plans import corrections
from stockroom.sources.tables import Tables

from helpers import UTC, parse_number, rows_to_df, ts

EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)
EDIT_FIELDS = ("produto_id", "tipo", "quantidade", "data", "observacao")


def lenient(text):
    t = (text or "").lower()
    return "entrada" if "entrada" in t else "saida" if "saida" in t or "saída" in t else "ajuste"


def noon(text):
    if text is None or not re.fullmatch(r"\d{4}-\d\d-\d\d", text.strip()):
        return None
    try:
        return dt.datetime.fromisoformat(text.strip()).replace(hour=12, tzinfo=UTC)
    except ValueError:
        return None


def aware(t):
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def date(text):
    when = noon((text or "").strip()[:10]) if (text or "").strip() else None
    return when and when.date()


def one_by_one(requests, movements, stock, products, lots):
    """{seq: (status, reason, stock before, stock after)}, then ledger, stock and lots as they are left."""
    shelf = {(x["produto_id"], x["numero_lote"]): [x["quantidade"], x["validade"]] for x in lots if x["produto_id"] is not None}
    number_of = {x["id"]: (x["produto_id"], x["numero_lote"]) for x in lots if x["produto_id"] is not None}

    def move(key, tipo, q, back=False):
        if key is not None and tipo != "ajuste":
            change = (q or 0) * (1 if (tipo == "entrada") != back else -1)
            shelf[key][0] = (shelf[key][0] or 0) + change if change > 0 else max(Decimal(0), (shelf[key][0] or 0) + change)

    known = {p["id"] for p in products}
    opening = {s["produto_id"]: s["estoque_inicial"] or Decimal(0) for s in stock}
    now = {s["produto_id"]: s["quantidade_atual"] or Decimal(0) for s in stock}
    table = {
        m["id"]: {f: m[f] for f in EDIT_FIELDS} | {"data": aware(m["data"]), "lot": number_of.get(m["lote_id"]), "balances": (m["estoque_anterior"], m["estoque_posterior"])}
        for m in movements
    }
    stored, last = set(table), max(table, default=0)
    out = {}

    def replay(p):
        if p is None:
            return None
        balance = opening.get(p, Decimal(0))
        for _, m in sorted(((m["data"], i), m) for i, m in table.items() if m["produto_id"] == p):
            q = m["quantidade"] or Decimal(0)
            before, balance = balance, balance + q if m["tipo"] == "entrada" else balance - q if m["tipo"] == "saida" else q
            m["balances"] = (before, balance)
        now[p] = balance
        return balance

    for r in sorted(requests, key=lambda r: r["seq"]):
        seq, target = r["seq"], r["movimentacao_id"]
        if r["acao"] == "lancar":
            p, tipo, q, to = r["produto_id"], lenient(r["tipo"]), parse_number(r["quantidade"]), parse_number(r["estoquePosterior"])
            to = to if to else q if q is not None and q >= 0 else None
            before = now.get(p, Decimal(0))
            if p not in known:
                out[seq] = ("rejeitado", "Produto não encontrado", None, None)
            elif to is None if tipo == "ajuste" else not q or q <= 0:
                out[seq] = ("rejeitado", "Quantidade inválida", None, None)
            elif tipo == "saida" and before < q:
                out[seq] = ("rejeitado", "Estoque insuficiente", None, None)
            else:
                now[p] = before + q if tipo == "entrada" else before - q if tipo == "saida" else to
                when = noon(r["data"]) or aware(r["recebido_em"])
                table[last + seq] = {"produto_id": p, "tipo": tipo, "quantidade": q, "data": when, "observacao": r["observacao"] or "", "balances": (before, now[p]), "lot": None}
                lot, expiry = (r["lote"] or "").strip() or None, date(r["validade"])
                if tipo == "entrada" and (lot or expiry):
                    key = (p, lot or f"LOTE-{(aware(r['recebido_em']) - EPOCH) // dt.timedelta(milliseconds=1)}-{seq}")
                    shelf.setdefault(key, [Decimal(0), None])
                    shelf[key][1] = expiry or shelf[key][1]
                elif tipo == "saida" and (p, lot) in shelf:
                    key = (p, lot)
                else:
                    key = None
                table[last + seq]["lot"] = key
                move(key, tipo, q)
                out[seq] = ("aceito", None, before, now[p])
        elif target not in table or target not in stored:
            out[seq] = ("nao_encontrada", None, None, None)
        elif r["acao"] == "excluir":
            m = table.pop(target)
            p = m["produto_id"]
            move(m["lot"], m["tipo"], m["quantidade"], back=True)
            before = now.get(p, Decimal(0)) if p else None
            out[seq] = ("excluida", None, before, replay(p))
        else:
            old = table[target]
            new = {
                "produto_id": r["produto_id"] if (r["produto_id"] or "").strip() else None, "tipo": r["tipo"] and lenient(r["tipo"]),
                "quantidade": parse_number(r["quantidade"]), "data": noon(r["data"]), "observacao": r["observacao"],
            }
            if r["tipo"] == "":
                new["tipo"] = "ajuste"
            m = table[target] = {f: old[f] if new[f] is None else new[f] for f in EDIT_FIELDS} | {"balances": old["balances"], "lot": None}
            p, lot = m["produto_id"], (r["lote"] or "").strip()
            move(old["lot"], old["tipo"], old["quantidade"], back=True)
            if lot and p is not None and ((p, lot) in shelf or m["tipo"] == "entrada"):
                m["lot"] = (p, lot)
                shelf.setdefault(m["lot"], [Decimal(0), None])
                move(m["lot"], m["tipo"], m["quantidade"])
            before = now.get(p, Decimal(0)) if p else None
            after = replay(p)
            if old["produto_id"] != p:
                replay(old["produto_id"])
            out[seq] = ("editada", None, before, after)
    return out, table, now, shelf


def collected(df):
    return [r.asDict() for r in df.collect()]


def compare(log, requests, movements, stock, products, lots):
    expected, table, now, shelf = one_by_one(requests, movements, stock, products, lots)
    got = log.outcomes().collect()
    assert len(got) == len(expected)
    assert {r.seq: (r.status, r.motivo, r.estoque_anterior, r.estoque_posterior) for r in got} == expected

    new_lots = log.new_lots()
    numbers = {r.id: (r.produto_id, r.numero_lote) for r in new_lots.collect()}
    assert {(r.produto_id, r.numero_lote): [r.quantidade, r.validade] for r in new_lots.collect() if r.produto_id is not None} == shelf
    ledger = log.new_ledger(new_lots).collect()
    assert len(ledger) == len(table)
    for r in ledger:
        m = table[r.id]
        assert [r.produto_id, r.tipo, r.quantidade, aware(r.data), r.observacao] == [m[f] for f in EDIT_FIELDS]
        assert (r.estoque_anterior, r.estoque_posterior) == m["balances"]
        assert m["lot"] is None or numbers[r.lote_id] == m["lot"]
    assert {r.produto_id: r.quantidade_atual or 0 for r in log.new_stock().collect()} == now

    trail = {(r.acao, r.chave): json.loads(r.dados_novos) for r in log.audit().collect()}
    names = {"excluida": "excluir_movimentacao", "editada": "editar_movimentacao"}
    done = {(names[status], str(seq)): after for seq, (status, _, _, after) in expected.items() if status in names}
    assert {k: v["estoque_recalculado"] for k, v in trail.items()} == {k: after if after is None else float(after) for k, after in done.items()}


def test_the_stored_log(spark, sf001):
    t = Tables(spark, sf001)
    tables = (t.movement_requests, t.movimentacoes, t.estoques, t.produtos, t.lotes)
    compare(request_log.Log(*tables), *map(collected, tables))


@pytest.mark.parametrize("seed", [1, 2])
def test_mixed_requests_on_few_products(spark, seed):
    # Made-up ledger and requests: few products, lots and days, so that most requests depend on earlier ones.
    rng = random.Random(seed)
    quantity = lambda: rng.choice(["5", "1", "2.5", "9", "0", None, "x"])
    products = [{"id": p, "nome": p, "tipo": "material", "created_at": ts(1)} for p in "abc"]
    stock = [{"produto_id": p, "estoque_inicial": Decimal(3), "quantidade_atual": Decimal(7)} for p in "ab"]
    lots = [{"id": 900 + i, "produto_id": p, "numero_lote": "L1", "quantidade": q} for i, (p, q) in enumerate([("a", Decimal(6)), ("b", None)])]
    movements = [
        {"id": i, "produto_id": rng.choice(["a", "b", "c", None]), "tipo": rng.choice(["entrada", "saida", "entrada", "ajuste"]),
         "quantidade": rng.choice([Decimal(4), Decimal("1.5"), None]), "data": ts(rng.randint(1, 9)), "lote_id": rng.choice([None, 900, 901])}
        for i in range(1, 40)
    ]
    requests = [
        {"seq": s, "acao": rng.choice(["lancar", "lancar", "editar", "excluir"]), "movimentacao_id": rng.randint(1, 42),
         "produto_id": rng.choice(["a", "b", "c", None, "d"]), "tipo": rng.choice(["Entrada", "saída", "SAIDA", "ajuste", None]),
         "quantidade": quantity(), "estoquePosterior": rng.choice([None, None, "6"]), "data": rng.choice([None, f"2024-01-{rng.randint(1, 9):02d}"]),
         "lote": rng.choice([None, " ", "L1", " L2", "L3"]), "validade": rng.choice([None, None, "2025-02-03"]), "observacao": rng.choice([None, "n"]), "recebido_em": ts(20)}
        for s in range(1, 160)
    ]
    S = schemas
    given = (S.MOVEMENT_REQUESTS, requests), (S.MOVIMENTACOES, movements), (S.ESTOQUES, stock), (S.PRODUTOS, products), (S.LOTES, lots)
    tables = [rows_to_df(spark, *x) for x in given]
    compare(request_log.Log(*tables), *map(collected, tables))


def test_written_edits_point_at_their_lots(spark, sf001, tmp_path):
    target = str(tmp_path / "out")
    corrections.write_edits(spark, sf001, target)
    out = Tables(spark, target)
    numbers = {r.id: (r.produto_id, r.numero_lote) for r in out.lotes.collect()}
    ledger = {r.id: r for r in out.movimentacoes.collect()}
    edited = corrections.edit_movements(spark, sf001).collect()
    assert any(e.numero_lote for e in edited)
    for e in edited:
        r = ledger[e.movimentacao_id]
        assert r.lote_id is None if e.numero_lote is None else numbers[r.lote_id] == (e.produto_id, e.numero_lote)
        assert e.produto_id is None or (r.estoque_anterior, r.estoque_posterior) == (e.estoque_anterior, e.estoque_posterior)


def test_the_audit_trail_has_every_correction_and_upload(spark, sf001):
    t = Tables(spark, sf001)
    trail = corrections.audit_entries(spark, sf001).collect()
    known = {r.id for r in t.movimentacoes.select("id").collect()}
    edits = t.movement_requests.where("acao = 'editar'").collect()
    deleted = corrections.delete_movements(spark, sf001).where("status = 'excluida'").collect()
    expected = {("editar_movimentacao", str(r.seq)) for r in edits if r.movimentacao_id in known} | {("excluir_movimentacao", str(r.seq)) for r in deleted}
    expected |= {("importacao_movimentacoes", r.importacao_id) for r in t.import_rows.select("importacao_id").distinct().collect()}
    assert {(r.acao, r.chave) for r in trail} == expected and len(trail) == len(expected)
    # Without posts and deletions, the log's balances are those of the trail.
    tables = [t.movement_requests.where("acao = 'editar'"), t.movimentacoes, t.estoques, t.produtos, t.lotes]
    alone, *_ = one_by_one(*map(collected, tables))
    balances = {r.chave: json.loads(r.dados_novos)["estoque_recalculado"] for r in trail if r.acao == "editar_movimentacao"}
    assert balances == {str(seq): after if after is None else float(after) for seq, (status, _, _, after) in alone.items() if status == "editada"}
