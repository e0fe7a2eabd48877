"""Ledger replay and current stock: golden cases, a reference model, row-order independence."""

from __future__ import annotations

import random

import pandas as pd
from decimal import Decimal

from stockroom.operators import ledger
from stockroom.sources.tables import Tables

from helpers import D, movements, replay_model, stock, ts


def _golden(spark):
    moves = movements(
        spark,
        [
            {"id": 1, "produto_id": "p", "tipo": "entrada", "quantidade": D(5), "data": ts(1)},
            {"id": 2, "produto_id": "p", "tipo": "saida", "quantidade": D(20), "data": ts(2)},
            {"id": 3, "produto_id": "p", "tipo": "ajuste", "quantidade": D(7), "data": ts(2)},
            {"id": 4, "produto_id": "p", "tipo": "saida", "quantidade": D(2), "data": ts(3)},
            {"id": 5, "produto_id": None, "tipo": "entrada", "quantidade": D(1), "data": ts(3)},
        ],
    )
    st = stock(spark, [{"produto_id": "p", "estoque_inicial": D(10)}, {"produto_id": "q", "estoque_inicial": D(10)}])
    return moves, st


def test_replay_golden(spark):
    moves, st = _golden(spark)
    got = {r.id: (r.estoque_anterior, r.estoque_posterior) for r in ledger.replay_ledger(moves, st).collect()}
    assert got == {1: (D(10), D(15)), 2: (D(15), D(-5)), 3: (D(-5), D(7)), 4: (D(7), D(5))}


def test_current_stock_golden(spark):
    moves, st = _golden(spark)
    got = {r.produto_id: (r.estoque_atual, r.movimentos) for r in ledger.current_stock(moves, st).collect()}
    assert got == {"p": (D(5), 4), "q": (D(10), 0)}


def test_replay_matches_model_on_random_ledgers(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(1500):
        # A hot product, same-timestamp ties, nulls and unknown types.
        p = "hot" if rnd.random() < 0.4 else f"p{rnd.randrange(20)}"
        tipo = rnd.choice(["entrada", "saida", "saida", "ajuste", "outro"])
        q = None if rnd.random() < 0.03 else D(rnd.randrange(0, 50))
        rows.append({"id": rnd.randrange(10**9), "produto_id": p, "tipo": tipo, "quantidade": q, "data": ts(1 + rnd.randrange(28), rnd.choice([0, 12, 23]))})
    opening = {f"p{i}": D(i) for i in range(0, 20, 2)}
    opening["hot"] = None
    moves = movements(spark, rows)
    st = stock(spark, [{"produto_id": k, "estoque_inicial": v} for k, v in opening.items()])
    expected = replay_model(rows, opening)
    for parts in (1, 7):
        got = ledger.replay_ledger(moves.repartition(parts), st).collect()
        assert {r.id: (r.estoque_anterior, r.estoque_posterior) for r in got} == expected


def test_replay_matches_model_on_sample_tables(spark, sf01):
    t = Tables(spark, sf01)
    m = t.movimentacoes.toPandas()
    e = t.estoques.toPandas()
    opening = dict(zip(e.produto_id, e.estoque_inicial))
    rows = [
        {"id": r.id, "produto_id": r.produto_id, "tipo": r.tipo, "data": r.data,
         "quantidade": None if pd.isna(r.quantidade) else r.quantidade}
        for r in m.itertuples()
    ]
    expected = replay_model(rows, opening)
    got = ledger.replay_ledger(t.movimentacoes, t.estoques).collect()
    assert len(got) == len(expected)
    assert {r.id: (r.estoque_anterior, r.estoque_posterior) for r in got} == expected
    closing = {}
    for r in sorted(rows, key=lambda r: (str(r["produto_id"]), r["data"], r["id"])):
        if r["produto_id"] is not None:
            closing[r["produto_id"]] = expected[r["id"]][1]
    cur = {r.produto_id: r.estoque_atual for r in ledger.current_stock(t.movimentacoes, t.estoques).collect()}
    for p, v in closing.items():
        assert cur[p] == v
    for p, v in opening.items():
        if p not in closing and p is not None:
            assert cur[p] == (v if v is not None else Decimal(0))


def test_ledger_drift_flags_only_disagreements(spark):
    moves = movements(
        spark,
        [
            {"id": 1, "produto_id": "a", "tipo": "entrada", "quantidade": D(5), "data": ts(1), "estoque_anterior": D(0), "estoque_posterior": D(5)},
            {"id": 2, "produto_id": "b", "tipo": "entrada", "quantidade": D(5), "data": ts(1), "estoque_anterior": D(0), "estoque_posterior": D(4)},
        ],
    )
    st = stock(spark, [{"produto_id": "a", "quantidade_atual": D(5)}, {"produto_id": "b", "quantidade_atual": D(5)}, {"produto_id": "c"}])
    got = {r.produto_id: r for r in ledger.ledger_drift(moves, st).collect()}
    assert set(got) == {"b", "c"}
    assert got["b"].movimentos_divergentes == 1 and got["b"].diferenca == D(0)
    assert got["c"].estoque_armazenado is None and got["c"].estoque_recalculado == D(0)


def test_replay_with_more_columns_moves_the_ledger_once(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        replayed = ledger.replay_ledger(movements(spark, []), stock(spark, []), keep=["data", "lote_id"])
        assert "ReusedExchange" in replayed._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
