"""Lot quantities driven by accepted movements, and manual posting with lots.

Per lot, receipts add and issues subtract floored at zero at every step.
With c the seed plus the running signed sum, the floored balance is
``c - least(0, running min of c over issue rows)`` (for a non-negative
seed), so the whole lot history is two window aggregates, no loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT
from stockroom.functions.parsing import parse_any_date
from stockroom.functions.text import blank_to_null, trim_ws
from stockroom.operators.changes import generated_lot_number
from stockroom.operators.posting import post_movements
from stockroom.schemas import QTY


def lot_events(accepted: DataFrame) -> DataFrame:
    """Accepted receipts and issues as lot events: key, signed quantity, expiry, creation."""
    a = accepted.select(
        "seq", "produto_id", "tipo", "quantidade", "recebido_em",
        blank_to_null(trim_ws("lote")).alias("_lote"),
        parse_any_date("validade").alias("_val"),
    )
    receipt, issue = F.col("tipo") == RECEIPT, F.col("tipo") == ISSUE
    number = (
        F.when(receipt & F.col("_lote").isNotNull(), F.col("_lote"))
        .when(receipt & F.col("_val").isNotNull(), generated_lot_number(F.col("recebido_em"), F.col("seq")))
        .when(issue & F.col("_lote").isNotNull(), F.col("_lote"))
    )
    return a.withColumn("numero_lote", number).filter(F.col("numero_lote").isNotNull()).select(
        "seq", "produto_id", "numero_lote", receipt.alias("_receipt"),
        F.when(receipt, F.col("quantidade")).otherwise(-F.col("quantidade")).alias("_delta"),
        F.when(receipt, F.col("_val")).alias("_val"),
    )


def _lot_history(events: DataFrame, lots: DataFrame) -> DataFrame:
    """Events applied per lot, with the balance after each and whether the lot exists at that point."""
    key = ["produto_id", "numero_lote"]
    existing = lots.filter(F.col("produto_id").isNotNull()).select(
        *key, F.coalesce("quantidade", F.lit(0).cast(QTY)).alias("_seed"), F.col("validade").alias("_old_val"),
        F.lit(True).alias("_existed"),
    )
    e = events.join(existing, key, "left")
    first_receipt = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_opened", F.coalesce(F.col("_existed"), F.max(F.col("_receipt").cast("int")).over(first_receipt) == 1))
    # Issues on a lot that does not exist yet change nothing.
    e = e.filter(F.col("_opened"))
    upto = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    seed = F.coalesce("_seed", F.lit(0).cast(QTY))
    e = e.withColumn("_c", seed + F.sum("_delta").over(upto))
    e = e.withColumn("_m", F.min(F.when(~F.col("_receipt"), F.col("_c"))).over(upto))
    return e.withColumn("_after", (F.col("_c") - F.least(F.lit(0), F.coalesce("_m", F.lit(0)))).cast(QTY))


def apply_lot_movements(accepted: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per lot touched: final expiry and quantity, and whether it was created."""
    key = ["produto_id", "numero_lote"]
    h = _lot_history(lot_events(accepted), lots)
    out = h.groupBy(*key).agg(
        F.max_by("_after", "seq").alias("quantidade"),
        F.max_by("_val", F.when(F.col("_val").isNotNull(), F.col("seq"))).alias("_new_val"),
        F.first("_old_val", ignorenulls=True).alias("_old_val"),
        F.max(F.col("_existed").isNull().cast("int")).alias("_created"),
    )
    return out.select(
        *key, F.coalesce("_new_val", "_old_val").alias("validade"), F.col("quantidade").cast(QTY), (F.col("_created") == 1).alias("criado")
    )


def linked_lot_numbers(accepted: DataFrame, lots: DataFrame) -> DataFrame:
    """seq -> the lot number an accepted movement ends up linked to."""
    h = _lot_history(lot_events(accepted), lots)
    return h.select("seq", "numero_lote")


RECORD_KEEP = ["lote", "validade", "data_fabricacao", "observacao", "responsavel_id", "recebido_em"]


def record_movements(requests: DataFrame, stock: DataFrame, products: DataFrame, lots: DataFrame) -> DataFrame:
    """Manual posting with lots: post_movements' rows plus the linked lot number (kept columns too)."""
    # The posting outcome feeds both the lot links and the result: folded once.
    posted = post_movements(requests, stock, products, keep=RECORD_KEEP).persist()
    accepted = posted.filter(F.col("status") == "aceito")
    links = linked_lot_numbers(accepted, lots)
    return posted.join(links, "seq", "left")


def manufacture_dates(recorded: DataFrame) -> DataFrame:
    """produto_id -> data_fabricacao of its last accepted receipt that gives one."""
    r = recorded.filter((F.col("status") == "aceito") & (F.col("tipo") == RECEIPT)).withColumn(
        "_fab", parse_any_date("data_fabricacao")
    )
    return r.filter(F.col("_fab").isNotNull()).groupBy("produto_id").agg(F.max_by("_fab", "seq").alias("_fab"))


def apply_manufacture_dates(details: DataFrame, dates: DataFrame) -> DataFrame:
    j = details.join(dates, "produto_id", "left")
    return j.select(*[F.coalesce("_fab", "data_fabricacao").alias(c) if c == "data_fabricacao" else F.col(c) for c in details.columns])


def new_lot_rows(touched: DataFrame, lots: DataFrame, recorded: DataFrame) -> DataFrame:
    """The lot table after posting: touched lots updated, created ones added (entry time = request time)."""
    key = ["produto_id", "numero_lote"]
    created_at = recorded.filter(F.col("numero_lote").isNotNull()).groupBy(*key).agg(F.min_by("recebido_em", "seq").alias("_entry"))
    old = lots.select(*key, "id", "data_entrada")
    upd = touched.join(old, key, "left").join(created_at, key, "left").select(
        F.coalesce("id", F.xxhash64("produto_id", "numero_lote")).alias("id"),
        *key, "validade", "quantidade", F.coalesce("data_entrada", "_entry").alias("data_entrada"),
    )
    rest = lots.join(touched.select(*key), key, "left_anti")
    return rest.unionByName(upd.select(*lots.columns))

