"""Plan shape (no cartesian joins, filters reach the scan) and posting properties on random input."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from stockroom import schemas
from stockroom.operators import posting
from stockroom.plans import catalog, corrections, dedupe, ingest, ledger

from helpers import D, parse_number, products, rows_to_df, stock, ts


@pytest.mark.parametrize(
    "job", [ledger.replay_ledger, ledger.post_movements, catalog.product_catalog, catalog.movement_history, dedupe.consolidate_products, ingest.import_movements]
)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = catalog.expiring_lots(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(quantidade,0.000)" in plan and "LessThanOrEqual(valid" in plan
    assert "ReadSchema: struct<id:bigint,produto_id:string,numero_lote:string,validade:date,quantidade:decimal(18,3)>" in plan
    # Only the two product columns the report needs are read.
    assert "ReadSchema: struct<id:string,nome:string>" in plan


def test_movement_filters_reach_the_scan_and_pick_the_same_rows(spark, sf001):
    first, last = dt.date(2025, 3, 1), dt.date(2025, 9, 30)
    history = catalog.movement_history(spark, sf001).select("id", "data", "tipo").collect()
    for tipo, label in (("saida", "Saída"), ("ajuste", "Ajuste")):
        found = catalog.filter_movements(spark, sf001, inicio=first, fim=last, tipo=tipo)
        expected = {r.id for r in history if str(first) <= r.data <= str(last) and r.tipo == label}
        assert {r.id for r in found.select("id").collect()} == expected and expected
    assert "GreaterThanOrEqual(data,2025-03-01 00:00:00" in found._jdf.queryExecution().executedPlan().toString()


def test_an_edit_after_the_deletion_finds_no_movement(spark, sf001):
    log = catalog.Tables(spark, sf001).movement_requests.select("seq", "acao", "movimentacao_id").collect()
    known = {r.id for r in catalog.Tables(spark, sf001).movimentacoes.select("id").collect()}
    gone, expected = set(), {}
    for r in sorted(log, key=lambda r: r.seq):
        if r.acao == "editar":
            expected[r.seq] = "editada" if r.movimentacao_id in known - gone else "nao_encontrada"
        elif r.acao == "excluir":
            gone.add(r.movimentacao_id)
    got = corrections.process_movement_requests(spark, sf001).where("acao = 'editar'").collect()
    assert {r.seq: r.status for r in got} == expected


def _lenient(t):
    if t is None:
        return "ajuste"
    t = t.lower()
    return "entrada" if "entrada" in t else "saida" if ("saida" in t or "saída" in t) else "ajuste"


def _model(reqs, known, seeds):
    out, bal = {}, {}
    for r in sorted(reqs, key=lambda r: r["seq"]):
        if r["acao"] != "lancar":
            continue
        p, tp, q = r["produto_id"], _lenient(r["tipo"]), parse_number(r["quantidade"])
        if p is None or p not in known:
            out[r["seq"]] = ("rejeitado", None, None)
            continue
        b = bal.get(p, seeds.get(p) or Decimal(0))
        if tp in ("entrada", "saida") and (q is None or q <= 0):
            out[r["seq"]] = ("rejeitado", None, None)
            continue
        if tp == "entrada":
            a = b + q
        elif tp == "saida":
            a = b - q
            if a < 0:
                out[r["seq"]] = ("rejeitado", None, None)
                continue
        else:
            target = parse_number(r.get("estoquePosterior"))
            a = target if target is not None and target != 0 else q if q is not None and q >= 0 else None
            if a is None:
                out[r["seq"]] = ("rejeitado", None, None)
                continue
        out[r["seq"]] = ("aceito", b, a)
        bal[p] = a
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_posting_equals_sequential_model_whatever_the_partitioning(spark, seed):
    rnd = random.Random(seed)
    known = ["hot"] + [f"p{i}" for i in range(8)]
    reqs = []
    for s in range(400):
        p = "hot" if rnd.random() < 0.45 else rnd.choice(known + ["ghost", None])
        reqs.append({
            "seq": s * 7 + rnd.randrange(3), "acao": rnd.choice(["lancar"] * 9 + ["editar"]), "produto_id": p,
            "tipo": rnd.choice(["entrada", "Saída", "SAIDA", "saida", "ajuste", None, "compra"]),
            "quantidade": rnd.choice(["1", "5", "12", " 3 ", "0", "-2", "abc", None, "2.5", "1e1"]),
            "estoquePosterior": rnd.choice([None, None, "0", "40"]), "recebido_em": ts(1 + s % 28),
        })
    seen = set()
    reqs = [r for r in reqs if not (r["seq"] in seen or seen.add(r["seq"]))]
    seeds = {"hot": D(10), "p1": D(3), "p2": None}
    req_df = rows_to_df(spark, schemas.MOVEMENT_REQUESTS, reqs)
    prod_df = products(spark, [{"id": k, "nome": k, "tipo": "material", "created_at": ts(1)} for k in known])
    st_df = stock(spark, [{"produto_id": k, "quantidade_atual": v} for k, v in seeds.items()])
    expected = _model(reqs, set(known), seeds)
    for parts in (1, 5):
        got = posting.post_movements(req_df.repartition(parts), st_df, prod_df).collect()
        assert {r.seq: (r.status, r.estoque_anterior, r.estoque_posterior) for r in got} == expected


@pytest.mark.parametrize(
    "job", [ledger.replay_ledger, ledger.current_stock, ledger.ledger_drift, catalog.product_catalog, catalog.movement_history,
            catalog.daily_movement_totals, dedupe.consolidate_products, dedupe.find_duplicate_products]
)
def test_jvm_only_jobs_have_no_python_stage(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for node in ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
