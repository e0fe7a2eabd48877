"""Ledger upkeep: closing past periods and finding movements that were entered twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.parsing import day_start, utc_date
from stockroom.operators.ledger import closing_balances, opening_stock
from stockroom.schemas import QTY


def close_ledger_period(movements: DataFrame, stock: DataFrame, cutoff: dt.date) -> DataFrame:
    """New opening stock per product once movements before ``cutoff`` (00:00 UTC) are archived.

    The archived movements come first in date order, so replaying them alone
    gives the balance that the kept ones start from.  One row per product of
    the ledger or the stock table, with its numbers of archived and kept movements.
    """
    past = movements.where(F.col("data") < day_start(cutoff))
    archived = closing_balances(past, stock).withColumnRenamed("movimentos", "_archived")
    current = movements.where((F.col("data") >= day_start(cutoff)) & F.col("produto_id").isNotNull())
    current = current.groupBy("produto_id").agg(F.count("*").alias("_kept"))
    rows = opening_stock(stock).join(archived, "produto_id", "full").join(current, "produto_id", "full")
    return rows.select(
        "produto_id",
        F.coalesce("_closing", "_opening", F.lit(0)).cast(QTY).alias("estoque_inicial"),
        F.coalesce("_archived", F.lit(0)).cast("long").alias("arquivados"),
        F.coalesce("_kept", F.lit(0)).cast("long").alias("mantidos"),
    )


def double_recorded_movements(movements: DataFrame) -> DataFrame:
    """Pairs of a manual and an imported movement with equal product, type, quantity and UTC day.

    The kth manual movement pairs with the kth imported one, by id, so none is
    in two pairs.  Both steps run on one shuffle by these four values.
    """
    event = ["produto_id", "tipo", "quantidade", "dia"]
    manual = F.coalesce("origem", F.lit("manual")) == "manual"
    rows = movements.where((manual | (F.col("origem") == "importacao")) & F.col("produto_id").isNotNull() & F.col("quantidade").isNotNull())
    rows = rows.select("id", "produto_id", "tipo", "quantidade", utc_date("data").alias("dia"), manual.alias("_manual")).repartition(*event)
    rows = rows.withColumn("_k", F.row_number().over(Window.partitionBy(*event, "_manual").orderBy("id")))
    pairs = rows.groupBy(*event, "_k").agg(
        F.max(F.when(F.col("_manual"), F.col("id"))).alias("manual_id"), F.max(F.when(~F.col("_manual"), F.col("id"))).alias("importado_id")
    )
    return pairs.where("manual_id is not null and importado_id is not null").select("manual_id", "importado_id", *event)
