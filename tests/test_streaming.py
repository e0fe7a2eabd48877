"""Streams equal their batch jobs across micro-batch splits and a restart from the checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import ingest, posting, reports
from stockroom.sources.tables import Tables
from stockroom.streaming import daily_totals, imports
from stockroom.streaming import posting as stream_posting


def _write_split(df, order_col, parts, folder, start_index=0):
    """Write ``df`` as ``parts`` files ordered by ``order_col`` (one file per range)."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    step = (hi - lo) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        staging = folder + f"-staging-{start_index + i}"
        chunk.coalesce(1).write.parquet(staging)
        (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
        # The stream lists only files directly inside the feed folder.
        os.replace(os.path.join(staging, name), os.path.join(folder, f"part-{start_index + i:03d}.parquet"))


def test_stream_posting_survives_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    req = t.movement_requests
    first = req.filter(F.col("seq") < req.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0])
    second = req.exceptAll(first)
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    _write_split(first, "seq", 2, feed)
    stream_posting.start_posting(spark, feed, t.estoques, t.produtos, out, ck).awaitTermination()
    n_first = stream_posting.read_posted(spark, out).count()
    _write_split(second, "seq", 2, feed, start_index=2)
    stream_posting.start_posting(spark, feed, t.estoques, t.produtos, out, ck).awaitTermination()
    streamed = stream_posting.read_posted(spark, out)
    batch = posting.post_movements(req, t.estoques, t.produtos)
    assert 0 < n_first < streamed.count()
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    accepted = batch.filter("status = 'aceito'")
    ledger = stream_posting.read_posted(spark, out, "movimentacoes").select("produto_id", "tipo", "quantidade", "estoque_posterior", "data")
    assert ledger.exceptAll(accepted.select(ledger.columns)).count() == 0 and ledger.count() == accepted.count()
    after = stream_posting.stock_after(spark, out, t.estoques)
    want = posting.apply_balances(t.estoques, posting.last_balances(batch, ["seq"], F.col("status") == "aceito"))
    assert after.exceptAll(want).count() == 0 and after.count() == want.count()


def test_upload_delivered_again_later_counts_once(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    one = t.import_rows.agg(F.min("importacao_id")).first()[0]
    rows = t.import_rows.filter(F.col("importacao_id") == one)
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    for delivery in range(2):
        _write_split(rows, "linha", 1, feed, start_index=delivery)
        imports.start_import(spark, feed, t.produtos, t.estoques, out, ck).awaitTermination()
    got, want = imports.read_outcomes(spark, out), ingest.import_movements(rows, t.produtos, t.estoques)
    assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).count() == 0


def test_stream_daily_totals_count_late_rows_once(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    moves = t.movimentacoes
    feed, out, ck = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Ordered by id, so back-dated rows arrive after later days were seen.
    first = moves.filter(F.col("id") < moves.agg(F.expr("percentile_approx(id, 0.5)")).first()[0])
    _write_split(first, "id", 2, feed)
    daily_totals.start_daily_totals(spark, feed, out, ck).awaitTermination()
    _write_split(moves.exceptAll(first), "id", 2, feed, start_index=2)
    daily_totals.start_daily_totals(spark, feed, out, ck).awaitTermination()
    got = daily_totals.read_totals(spark, out)
    want = reports.daily_movement_totals(moves)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.agg(F.sum("movimentos")).first()[0] == moves.count()


@pytest.mark.parametrize(
    "table, order, run",
    [
        ("movement_requests", "seq", stream_posting.stream_post_movements),
        ("import_rows", "linha", imports.stream_import_movements),
        ("movimentacoes", "id", daily_totals.stream_daily_movement_totals),
    ],
)
def test_a_stored_feed_of_many_files_takes_one_batch(spark, sf001, tmp_path, table, order, run):
    root, work = tmp_path / "tables", tmp_path / "work"
    _write_split(Tables(spark, sf001)[table], order, 3, str(root / f"{table}.parquet"))
    for name in ("produtos", "estoques"):
        os.symlink(f"{sf001}/{name}.parquet", root / f"{name}.parquet")
    got, want = run(spark, str(root), str(work)), run(spark, sf001)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert {p.name for p in work.rglob("batch_id=*")} == {"batch_id=0"}
