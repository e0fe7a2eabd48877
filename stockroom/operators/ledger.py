"""Ledger replay: running balances per product in (data, id) order.

A movement is a function on the balance: a receipt adds its quantity, an
issue subtracts it, anything else (a stock-count reset) sets the balance to
its quantity.  "Add" and "set" functions compose into "add" or "set" again,
so the replay is a prefix scan over an associative operator and does not
need one task per product:

1. rows are windowed per (product, UTC day), which bounds the work of a hot
   product by one day of its history;
2. each (product, day) is summarised to its total delta and, if it holds a
   reset, its offset (an aggregate over the same partitioning, no shuffle);
3. day summaries are scanned per product (one row per day, so per-product
   work is bounded by the calendar, not the data) to get each day's
   entering balance, which is joined back on (product, day).

With ``c`` the running signed sum (resets contribute 0), a reset at ``c_r``
with quantity ``q`` sets the offset ``q - c_r``; a row's balance is ``c``
plus the latest offset, or opening plus ``c`` before any reset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT
from stockroom.functions.parsing import utc_date
from stockroom.schemas import QTY

_UNB = Window.unboundedPreceding


def is_reset(tipo: Column) -> Column:
    return ~F.coalesce(tipo.isin(RECEIPT, ISSUE), F.lit(False))


def signed(tipo: Column, q: Column) -> Column:
    return F.when(tipo == RECEIPT, q).when(tipo == ISSUE, -q).otherwise(F.lit(0).cast(QTY))


def opening_stock(stock: DataFrame) -> DataFrame:
    """produto_id -> opening balance (null as 0), one row per stock row."""
    return stock.filter(F.col("produto_id").isNotNull()).select(
        "produto_id", F.coalesce("estoque_inicial", F.lit(0).cast(QTY)).alias("_opening")
    )


def _spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(*keys) if tasks is None else df.repartition(tasks, *keys)


def _day_scan(movements: DataFrame, stock: DataFrame, keep: list[str], tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows with local running state, and per (product, day) entering/closing balances.

    ``tasks`` is the number of parts that each step is divided into; if left
    out, the session decides.
    """
    q = F.coalesce(F.col("quantidade"), F.lit(0).cast(QTY))
    stored = list(dict.fromkeys([*keep, "data", "tipo", "quantidade"]))
    rows = movements.filter(F.col("produto_id").isNotNull()).select(*stored, utc_date("data").alias("_day"))
    # Distributed as stored; what follows from these columns is worked out afterwards.
    rows = _spread(rows, tasks, "produto_id", "_day").select(
        *dict.fromkeys([*keep, "data", "tipo"]),
        "_day",
        q.alias("_q"),
        signed(F.col("tipo"), q).alias("_delta"),
        is_reset(F.col("tipo")).alias("_set"),
    )
    by_day = Window.partitionBy("produto_id", "_day").orderBy("data", "id")
    upto = by_day.rowsBetween(_UNB, Window.currentRow)
    before = by_day.rowsBetween(_UNB, -1)
    rows = rows.withColumn("_c", F.sum("_delta").over(upto))
    rows = rows.withColumn("_off_prev", F.last(F.when(F.col("_set"), F.col("_q") - F.col("_c")), True).over(before))
    rows = rows.withColumn(
        "_off", F.coalesce(F.when(F.col("_set"), F.col("_q") - F.col("_c")), F.col("_off_prev"))
    )

    days = rows.groupBy("produto_id", "_day").agg(
        F.sum("_delta").alias("_D"),
        # The kept columns decide nothing, but with them both results need the same columns and share one shuffle.
        F.max_by("_off", F.struct(*dict.fromkeys(["data", "id", *keep]))).alias("_off_day"),
        F.count(F.lit(1)).alias("_n"),
    )
    if tasks is not None:
        days = days.repartition(tasks, "produto_id")
    days = days.join(opening_stock(stock), "produto_id", "left").withColumn(
        "_opening", F.coalesce("_opening", F.lit(0).cast(QTY))
    )
    prior = Window.partitionBy("produto_id").orderBy("_day").rowsBetween(_UNB, -1)
    days = days.withColumn("_C_prev", F.coalesce(F.sum("_D").over(prior), F.lit(0).cast(QTY)))
    days = days.withColumn(
        "_G_prev",
        F.last(F.when(F.col("_off_day").isNotNull(), F.col("_off_day") - F.col("_C_prev")), True).over(prior),
    )
    days = days.withColumn(
        "_enter",
        F.when(F.col("_G_prev").isNotNull(), F.col("_C_prev") + F.col("_G_prev")).otherwise(
            F.col("_opening") + F.col("_C_prev")
        ),
    ).withColumn(
        "_close",
        F.when(F.col("_off_day").isNotNull(), F.col("_D") + F.col("_off_day")).otherwise(F.col("_enter") + F.col("_D")),
    )
    return rows, days


def replay_ledger(movements: DataFrame, stock: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Recomputed before/after balance of every movement with a product.

    Columns: id, produto_id, estoque_anterior, estoque_posterior, plus any
    ``keep`` columns of the movements carried through unchanged.
    """
    keep = list(dict.fromkeys(["id", "produto_id"] + (keep or [])))
    rows, days = _day_scan(movements, stock, keep)
    # Left join: no inferred filter on the row side, so its shuffle is reused
    # from the day summaries and only the (product, day) side can be broadcast.
    joined = rows.join(days.select("produto_id", "_day", "_enter"), ["produto_id", "_day"], "left")
    after = F.when(F.col("_off").isNotNull(), F.col("_c") + F.col("_off")).otherwise(F.col("_enter") + F.col("_c"))
    c_prev = F.col("_c") - F.col("_delta")
    before = F.when(F.col("_off_prev").isNotNull(), c_prev + F.col("_off_prev")).otherwise(F.col("_enter") + c_prev)
    extra = [c for c in keep if c not in ("id", "produto_id")]
    return joined.select(
        "id",
        "produto_id",
        before.cast(QTY).alias("estoque_anterior"),
        after.cast(QTY).alias("estoque_posterior"),
        *extra,
    )


def daily_closings(movements: DataFrame, stock: DataFrame, tasks: int | None = None) -> DataFrame:
    """produto_id, dia (UTC) and saldo: the balance at the end of each day with movements."""
    _, days = _day_scan(movements, stock, ["id", "produto_id"], tasks)
    return days.select("produto_id", F.col("_day").alias("dia"), F.col("_close").cast(QTY).alias("saldo"))


def closing_balances(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """produto_id, closing balance after the last movement, movement count."""
    _, days = _day_scan(movements, stock, ["id", "produto_id"])
    return days.groupBy("produto_id").agg(
        F.max_by("_close", "_day").alias("_closing"),
        F.sum("_n").alias("movimentos"),
    )


def current_stock(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Closing stock per product, or its opening stock when it has no movements.

    One row per non-null produto_id in the stock rows or the ledger.
    """
    closing = closing_balances(movements, stock)
    opening = opening_stock(stock)
    out = closing.join(opening, "produto_id", "full")
    return out.select(
        "produto_id",
        F.coalesce("_closing", "_opening", F.lit(0).cast(QTY)).cast(QTY).alias("estoque_atual"),
        F.coalesce("movimentos", F.lit(0)).cast("long").alias("movimentos"),
    )


def ledger_drift(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Products whose stored stock or stored movement balances disagree with a replay.

    One replay serves both checks: a single aggregate per product counts the
    rows whose stored balances differ and takes the last replayed balance.
    """
    replayed = replay_ledger(
        movements.withColumnsRenamed({"estoque_anterior": "_sa", "estoque_posterior": "_sp"}),
        stock,
        keep=["_sa", "_sp", "data"],
    )
    differs = (
        F.col("_sa").isNull()
        | F.col("_sp").isNull()
        | (F.col("_sa") != F.col("estoque_anterior"))
        | (F.col("_sp") != F.col("estoque_posterior"))
    )
    per = replayed.groupBy("produto_id").agg(
        F.count_if(differs).alias("movimentos_divergentes"),
        F.max_by("estoque_posterior", F.struct("data", "id")).alias("_closing"),
    )
    stored = stock.filter(F.col("produto_id").isNotNull()).select(
        "produto_id", F.col("quantidade_atual").alias("estoque_armazenado"), F.coalesce("estoque_inicial", F.lit(0).cast(QTY)).alias("_opening")
    )
    out = per.join(stored, "produto_id", "full")
    recalculated = F.coalesce("_closing", "_opening", F.lit(0).cast(QTY)).cast(QTY)
    out = out.select(
        "produto_id",
        "estoque_armazenado",
        recalculated.alias("estoque_recalculado"),
        (F.col("estoque_armazenado") - recalculated).cast(QTY).alias("diferenca"),
        F.coalesce("movimentos_divergentes", F.lit(0)).cast("long").alias("movimentos_divergentes"),
    )
    return out.filter(
        F.col("estoque_armazenado").isNull()
        | (F.col("estoque_armazenado") != F.col("estoque_recalculado"))
        | (F.col("movimentos_divergentes") > 0)
    )


def running_signed_sums(movements: DataFrame, stock: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per movement: its signed delta and the running signed sum up to it (resets count 0).

    Same distributed day scan as the replay; columns id, produto_id, data,
    tipo, _q, _delta, _set, _cg plus ``keep``.
    """
    keep = list(dict.fromkeys(["id", "produto_id"] + (keep or [])))
    rows, days = _day_scan(movements, stock, keep)
    j = rows.join(days.select("produto_id", "_day", "_C_prev"), ["produto_id", "_day"], "left")
    return j.withColumn("_cg", F.col("_C_prev") + F.col("_c")).drop("_C_prev", "_c", "_off", "_off_prev", "_day")
