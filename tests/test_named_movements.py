"""Corrections find the few movements that they name without distributing the whole ledger."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.operators import corrections, ingest

from helpers import D, rows_to_df


def long_ledger(spark):
    # A made-up ledger: receipts of 1 of one product, too many for Spark to send them to all tasks.
    given = {"id": F.col("id"), "produto_id": F.lit("p"), "tipo": F.lit("entrada"), "quantidade": F.lit(1), "data": F.timestamp_seconds("id")}
    return spark.range(2_000_000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.MOVIMENTACOES.fields])


def edits(spark):
    return rows_to_df(spark, schemas.MOVEMENT_REQUESTS, [{"seq": 1, "acao": "editar", "movimentacao_id": 5, "quantidade": "3"}])


def joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(\w+Join) \[(?:id|movimentacao_id)#\w+\], \[\w+#\w+\], (\w+)", plan)


def test_edited_movements_are_looked_up_where_they_are_stored(spark):
    found = corrections.edit_states(edits(spark), long_ledger(spark), rows_to_df(spark, schemas.LOTES, []))
    assert ("BroadcastHashJoin", "LeftSemi") in joins(found)


def test_uploaded_rows_are_validated_once(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/import_rows.parquet")
    out = ingest.import_movements(rows, rows_to_df(spark, schemas.PRODUTOS, []), rows_to_df(spark, schemas.ESTOQUES, []))
    assert "import_rows.parquet" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.count() == rows.select("importacao_id", "linha").distinct().count()


def test_edited_movements_replace_stored_ones_where_these_are(spark):
    lots, stock = (rows_to_df(spark, s, []) for s in (schemas.LOTES, schemas.ESTOQUES))
    out = corrections.edit_movements(edits(spark), long_ledger(spark).where("id < 1000000"), lots, stock)
    assert ("BroadcastHashJoin", "LeftAnti") in joins(out)
    assert [(r.quantidade, r.estoque_anterior, r.estoque_posterior) for r in out.collect()] == [(D(3), D(5), D(8))]
