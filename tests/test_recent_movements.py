"""Closing balances after corrections are found without the movements before a lasting stock count."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import corrections, ledger, request_log

from helpers import D, rows_to_df, ts


def scanned_rows(monkeypatch):
    seen, scan = [], ledger.running_signed_sums
    monkeypatch.setattr(ledger, "running_signed_sums", lambda rows, *a, **k: seen.append(rows.count()) or scan(rows, *a, **k))
    return seen


def stored(spark):
    # A made-up ledger: 20 receipts of 1, a count of 100, then 5 receipts of 1.
    rows = [{"id": i, "produto_id": "p", "tipo": "ajuste" if i == 21 else "entrada", "quantidade": D(100 if i == 21 else 1), "data": ts(i)} for i in range(1, 27)]
    return rows_to_df(spark, schemas.MOVIMENTACOES, rows), rows_to_df(spark, schemas.ESTOQUES, [{"produto_id": "p", "estoque_inicial": D(7)}])


def deletions(spark, ids):
    return rows_to_df(spark, schemas.MOVEMENT_REQUESTS, [{"seq": s, "acao": "excluir", "movimentacao_id": i} for s, i in enumerate(ids)])


def test_deletions_leave_out_what_a_count_overrides(spark, monkeypatch):
    seen = scanned_rows(monkeypatch)
    out = corrections.delete_movements(deletions(spark, [3, 24, 25]), *stored(spark)).collect()
    assert {r.seq: int(r.estoque_recalculado) for r in out} == {0: 105, 1: 104, 2: 103}
    assert seen == [6]


def test_a_deleted_count_no_longer_overrides(spark):
    out = corrections.delete_movements(deletions(spark, [3, 21, 25]), *stored(spark)).collect()
    assert {r.seq: int(r.estoque_recalculado) for r in out} == {0: 105, 1: 31, 2: 30}


def test_edits_leave_out_what_a_count_overrides(spark, monkeypatch):
    seen = scanned_rows(monkeypatch)
    movements, stock = stored(spark)
    steps = [(0, 0, "p", ts(24), 24, request_log.DROP, None), (0, 1, "p", ts(24), 24, request_log.PUT_ADD, 9000), (1, 0, "p", ts(3), 3, request_log.DROP, None)]
    steps = spark.createDataFrame(steps, "seq long, step int, produto_id string, at timestamp, mid long, kind int, amt long")
    steps = steps.select("seq", "step", "produto_id", F.unix_micros("at").alias("ts"), "mid", "kind", "amt", F.lit(None).cast("long").alias("recorded"))
    out = request_log.stock_after_steps(steps, movements, stock).collect()
    assert {(r.seq, r.step): r.after for r in out} == {(0, 0): 104000, (0, 1): 113000, (1, 0): 113000}
    assert seen == [7]
