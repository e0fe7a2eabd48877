"""Stock planning: month-end positions, expected expiry losses, issue forecasts and FIFO tracing.

None of these keeps one product in one task row by row: a busy product is
first summarised per day, per expiry date or per range of units, and only
those summaries are scanned in order.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE
from stockroom.functions.parsing import day_start, utc_date
from stockroom.operators.ledger import daily_closings, opening_stock, replay_ledger
from stockroom.schemas import QTY
from stockroom.session import kept

SUM = "decimal(28,3)"
_UNB = Window.unboundedPreceding

#: Forecast methods that compete on past months: plain means over the last
#: months, and exponential smoothing with these weights of the latest month.
MEAN_MONTHS = [1, 3, 6, 12, 24]
SMOOTHING = [0.05, 0.1, 0.2, 0.3]
HELD_OUT_MONTHS = 3
BACKTESTS = 4


def monthly_stock_position(movements: DataFrame, stock: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Balance at each month's end and days closed without stock, per product with movements.

    A day's closing balance holds until the product's next day with movements
    (or the day of the ledger's latest movement).  Months with movements are
    summed up first.  Each then passes its last balance on: to the days before
    the first movement of the product's next such month, and to the quiet
    months between, whose rows are made last and need no memory.  Tasks get
    ``rows_per_task`` movements on average, however long the ledger is.
    """
    size, last = movements.agg(F.count(F.lit(1)), utc_date(F.max("data"))).first()
    after_last = F.date_add(F.lit(last).cast("date"), 1)
    tasks = max(int(movements.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / rows_per_task))
    by_day = Window.partitionBy("produto_id").orderBy("dia")
    days = daily_closings(movements, stock, tasks).withColumn("_end", F.coalesce(F.lead("dia").over(by_day), after_last)).where("dia is not null")
    empty = F.col("saldo") <= 0
    active = days.groupBy("produto_id", F.trunc("dia", "month").alias("_month")).agg(
        F.max_by("saldo", "dia").cast(QTY).alias("saldo_final"),
        F.min("dia").alias("_first"),
        F.sum(F.when(empty, F.datediff(F.least("_end", F.add_months(F.trunc("dia", "month"), 1)), "dia")).otherwise(0)).alias("_out"),
    )
    by_month = Window.partitionBy("produto_id").orderBy("_month")
    before_first = F.when(F.lag("saldo_final").over(by_month) <= 0, F.datediff("_first", "_month")).otherwise(0)
    until = F.coalesce(F.add_months(F.lead("_month").over(by_month), -1), F.trunc(F.lit(last).cast("date"), "month"))
    rows = active.withColumns({"_out": F.col("_out") + before_first, "_until": until})
    rows = rows.withColumn("mes", F.explode(F.sequence("_month", "_until", F.expr("interval 1 month"))))
    quiet = F.when(F.col("saldo_final") <= 0, F.datediff(F.least(F.add_months("mes", 1), after_last), "mes")).otherwise(0)
    out = F.when(F.col("mes") == F.col("_month"), F.col("_out")).otherwise(quiet)
    return rows.select("produto_id", "mes", "saldo_final", out.cast("int").alias("dias_sem_estoque"))


def expected_expiry_loss(lots: DataFrame, products: DataFrame, movements: DataFrame, reference: dt.date, window_days: int = 90) -> DataFrame:
    """Stock of each lot that expires unused at the product's issue rate of the last ``window_days`` days.

    Lots are used in order of expiry.  Up to a lot that expires in n days, at
    most rate x n units can have been used, so with S the stock of the lots up
    to it, the use up to it is the smallest of S and, over the lots so far,
    that limit plus the stock after that lot: a running minimum.  Sums are kept
    multiplied by ``window_days``, which makes them exact.  Lots with the same
    expiry share one limit and are summarised before the scan.
    """
    since = reference - dt.timedelta(days=window_days)
    issued = (
        movements.where((F.col("tipo") == ISSUE) & (F.col("data") >= day_start(since)) & (F.col("data") < day_start(reference)))
        .groupBy("produto_id")
        .agg(F.sum("quantidade").alias("_issued"))
    )
    held = lots.where("quantidade > 0 and validade is not null").join(products.select(F.col("id").alias("produto_id")), "produto_id", "left_semi")
    held = held.select(F.col("id").alias("lote_id"), "produto_id", "validade", "quantidade")

    scaled = F.col("quantidade") * F.lit(window_days)
    limit = F.greatest(F.coalesce("_issued", F.lit(0)), F.lit(0)) * F.greatest(F.datediff("validade", F.lit(reference)), F.lit(0))
    dates = held.groupBy("produto_id", "validade").agg(F.sum(scaled).cast(SUM).alias("_stock"))
    dates = dates.join(issued, "produto_id", "left").withColumn("_limit", limit.cast(SUM))
    order = Window.partitionBy("produto_id").orderBy("validade")
    dates = dates.withColumn("_upto", F.sum("_stock").over(order.rowsBetween(_UNB, 0)).cast(SUM))
    slack = F.min(F.col("_limit") - F.col("_upto")).over(order.rowsBetween(_UNB, -1))
    dates = dates.select(
        "produto_id", "validade", "_limit",
        (F.col("_upto") - F.col("_stock") + F.least(F.coalesce(slack, F.lit(0)), F.lit(0))).cast(SUM).alias("_used"),
    )

    # Within one expiry date: what earlier lots used, plus the stock up to this lot, cut at the limit.
    same_date = Window.partitionBy("produto_id", "validade").orderBy("lote_id").rowsBetween(_UNB, 0)
    rows = held.withColumn("_c", F.sum(scaled).over(same_date)).join(dates, ["produto_id", "validade"], "left")
    after = F.least(F.col("_used") + F.col("_c"), F.col("_limit"))
    before = F.least(F.col("_used") + F.col("_c") - scaled, F.col("_limit"))
    lost = (scaled - (after - before)).cast(SUM) / F.lit(window_days)
    return rows.select("lote_id", "produto_id", "validade", "quantidade", F.round(lost, 3).cast(QTY).alias("perda_prevista"))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _forecasts(age: Column, issued: Column) -> list[Column]:
    """One aggregate per method: the forecast from months of age 1 (the latest known), 2, ..."""
    means = [F.sum(F.when(age.between(1, n), issued / n).otherwise(0.0)) for n in MEAN_MONTHS]
    smooth = [F.sum(F.when(age >= 1, issued * a * F.pow(F.lit(1 - a), age - 1)).otherwise(0.0)) for a in SMOOTHING]
    return means + smooth


def forecast_monthly_issues(movements: DataFrame) -> DataFrame:
    """Forecast of each product's issues in the ledger's last three months, beside what was issued.

    The forecast sees only earlier months.  Several means and smoothings are
    tried on four past quarters, and the method with the smallest squared
    error over all products makes the forecast.  Products first issued within
    the held-out months have no history and get 0.
    """
    first_held = _month_number(utc_date(F.max("data"))) - (HELD_OUT_MONTHS - 1)
    start = movements.agg(first_held).scalar()
    monthly = (
        movements.where((F.col("tipo") == ISSUE) & F.col("produto_id").isNotNull())
        .groupBy("produto_id", _month_number(utc_date("data")).alias("_month"))
        .agg(F.coalesce(F.sum("quantidade"), F.lit(0)).cast(SUM).alias("_issued"))
        .withColumn("_age", start - F.col("_month"))  # 1: the last month before the held-out ones
    )
    age, issued = F.col("_age"), F.col("_issued").cast("double")

    # Squared error of a constant forecast f over a quarter with issues y, without the part
    # that no method changes: n f^2 - 2 f sum(y).
    quarters = [HELD_OUT_MONTHS * (i + 1) for i in range(BACKTESTS)]
    past = monthly.where(age >= 1).groupBy("produto_id").agg(
        *[f.alias(f"_f{q}_{i}") for q in quarters for i, f in enumerate(_forecasts(age - q, issued))],
        *[F.sum(F.when(age.between(q - HELD_OUT_MONTHS + 1, q), issued).otherwise(0.0)).alias(f"_y{q}") for q in quarters],
    )
    methods = range(len(MEAN_MONTHS) + len(SMOOTHING))
    errors = [
        F.sum(sum(F.col(f"_f{q}_{i}") * (HELD_OUT_MONTHS * F.col(f"_f{q}_{i}") - 2 * F.col(f"_y{q}")) for q in quarters)) for i in methods
    ]
    best = past.agg(F.array_position(F.array(*errors), F.array_min(F.array(*errors))).cast("int")).scalar()

    held = F.array(*[F.sum(F.when(age == -k, F.col("_issued"))) for k in range(HELD_OUT_MONTHS)])
    per = monthly.groupBy("produto_id").agg(
        F.array(*_forecasts(age, issued)).alias("_forecasts"), held.alias("_held"), F.max("_age").alias("_oldest")
    )
    rows = per.select("produto_id", "_forecasts", "_oldest", F.posexplode("_held").alias("_k", "_actual")).where(F.col("_oldest") > -F.col("_k"))
    month = start + F.col("_k") - 1
    return rows.select(
        "produto_id",
        F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("mes"),
        F.greatest(F.coalesce(F.try_element_at("_forecasts", F.coalesce(best, F.lit(1))), F.lit(0.0)), F.lit(0.0)).alias("previsto"),
        F.coalesce("_actual", F.lit(0)).cast(SUM).alias("realizado"),
    )


def trace_issues_to_receipts(movements: DataFrame, stock: DataFrame, rows_per_piece: int = 100_000) -> DataFrame:
    """Which movements supplied the units that each movement used, first in, first out.

    Laid end to end, a product's supplies cover one line of units and its uses
    another.  Cutting the line where any supply or use ends gives pieces that
    belong to one supply and one use: the next of each kind to end.  A busy
    product's line is divided into ranges of units that are worked through in
    parallel, with a short summary of each range to look past its borders.
    """
    change = F.col("estoque_posterior") - F.col("estoque_anterior")
    moved = replay_ledger(movements, stock, keep=["data", "lote_id"]).select(
        "produto_id", "id", "lote_id", "data", utc_date("data").alias("_day"), change.cast(SUM).alias("_change")
    )
    opening = opening_stock(stock).select(
        "produto_id", F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("lote_id"), F.lit(None).cast("timestamp").alias("data"),
        F.lit("0001-01-01").cast("date").alias("_day"), F.col("_opening").cast(SUM).alias("_change"),
    )
    moved = moved.unionByName(opening).where("_change != 0").withColumn("_up", F.col("_change") > 0).withColumn("_units", F.abs("_change"))
    moved = kept(moved, "balance-changes")  # read twice below, but replayed once

    # Where each supply or use ends on its line: running sums per day, then over days.
    in_day = Window.partitionBy("produto_id", "_day", "_up").orderBy("data", "id").rowsBetween(_UNB, 0)
    over_days = Window.partitionBy("produto_id", "_up").orderBy("_day").rowsBetween(_UNB, -1)
    days = moved.groupBy("produto_id", "_day", "_up").agg(F.sum("_units").alias("_total"), F.count("*").alias("_n"))
    # Totals per product come from windows over its days, so that the ledger is summed up only once.
    product = Window.partitionBy("produto_id")
    supplied, used = (F.coalesce(F.sum(F.when(up, F.col("_total"))).over(product), F.lit(0)) for up in (F.col("_up"), ~F.col("_up")))
    days = days.withColumns({"_shared": F.least(supplied, used), "_pieces": F.ceil(F.sum("_n").over(product) / rows_per_piece)}).where("_shared > 0")
    days = days.withColumn("_before", F.coalesce(F.sum("_total").over(over_days), F.lit(0))).drop("_total", "_n")
    ends = moved.withColumn("_end", F.sum("_units").over(in_day)).join(days, ["produto_id", "_day", "_up"])
    ends = ends.withColumn("_end", (F.col("_before") + F.col("_end")).cast(SUM)).where(F.col("_end") - F.col("_units") < F.col("_shared"))
    piece = F.floor(F.col("_end").cast("double") / F.col("_shared").cast("double") * F.col("_pieces"))
    who = F.struct("id", "lote_id")
    ends = ends.select(
        "produto_id", F.least(piece, F.col("_pieces")).alias("_piece"), "_end",
        F.when(F.col("_up"), who).alias("_supply"), F.when(~F.col("_up"), who).alias("_use"),
    )
    ends = kept(ends, "unit-lines")

    first = {c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_end"))) for c in ("_supply", "_use")}
    borders = ends.groupBy("produto_id", "_piece").agg(F.max("_end").alias("_top"), *[f.alias(f"{c}_first") for c, f in first.items()])
    by_piece = Window.partitionBy("produto_id").orderBy("_piece")
    later = Window.partitionBy("produto_id").orderBy(F.desc("_piece")).rowsBetween(_UNB, -1)
    borders = borders.select(
        "produto_id", "_piece", F.coalesce(F.max("_top").over(by_piece.rowsBetween(_UNB, -1)), F.lit(0)).alias("_floor"),
        *[F.last(f"{c}_first", True).over(later).alias(f"{c}_later") for c in first],
    )
    # Looking ahead is done in descending order, where frames grow row by row; by range, as a
    # supply and a use can end at the same unit.
    piece_rows = Window.partitionBy("produto_id", "_piece")
    ahead = piece_rows.orderBy(F.desc("_end")).rangeBetween(_UNB, Window.currentRow)
    cut = ends.withColumn("_start", F.lag("_end").over(piece_rows.orderBy("_end")))
    for c in first:
        cut = cut.withColumn(f"{c}_next", F.last(c, True).over(ahead))
    cut = cut.join(borders, ["produto_id", "_piece"])
    supply, use = F.coalesce("_supply_next", "_supply_later"), F.coalesce("_use_next", "_use_later")
    units = F.col("_end") - F.coalesce("_start", "_floor")
    return cut.where((units > 0) & supply.isNotNull() & use.isNotNull()).select(
        "produto_id", use["id"].alias("saida_id"), supply["id"].alias("entrada_id"), supply["lote_id"].alias("lote_id"), units.cast(QTY).alias("quantidade")
    )
