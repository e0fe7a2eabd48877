"""Global 1-based positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
``global_rank`` instead range-partitions on the sort keys with a fixed
partition count, sorts within partitions, counts rows per partition (one
small row each), turns the counts into offsets, and adds each row's index
within its partition.  Range bounds are sampled from the input, so the
partitioned rows are persisted once and both the counts and the ranked rows
read that same copy (two separately planned branches could sample different
bounds).  The sort keys must identify rows uniquely.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column], name: str = "ordem") -> DataFrame:
    """Add ``name``: the row's 1-based position under ``order`` (unique keys)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: this window is tiny by construction.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_cnt")
    ranked = sorted_df.join(F.broadcast(offsets), "_part")
    ranked = ranked.withColumn(name, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long"))
    return ranked.drop("_part", "_mid", "_offset")


def top_n(df: DataFrame, order: list[Column], n: int, name: str = "ordem") -> DataFrame:
    """The first ``n`` rows under ``order`` with their 1-based position.

    ``orderBy().limit(n)`` plans a distributed top-k; the ranking window then
    runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))


def bucketed_rank(
    df: DataFrame,
    bucket: Column,
    descending: bool,
    order: list[Column],
    name: str = "ordem",
    nulls_last: bool = False,
    counted: DataFrame | None = None,
    times: str | None = None,
) -> DataFrame:
    """Global 1-based positions when a coarse key ``bucket`` is monotone in ``order``.

    Rows are counted per bucket (an aggregate), the counts are prefix-summed
    over the buckets (one row per bucket, e.g. per day), and rows are numbered
    inside their bucket with a window partitioned by it.  Everything is a
    deterministic function of the data, so nothing has to be persisted; a
    bucket bounds the work of one window partition.

    Counting evaluates ``df`` a second time.  Where its number of rows per
    bucket is cheaper to get, ``counted`` has the columns that ``bucket`` needs
    and in ``_times`` how many positions each of its rows takes.

    A row of ``df`` takes one position, or as many as its column ``times`` says;
    it then gets the first of them.
    """
    # Null keys form a bucket too.  In a struct they equal each other, so that the offsets are
    # joined on the key by which the window has already distributed the rows.
    bucket = F.struct(bucket.alias("of"))
    # Distributed before the key is added, which would be moved with every row.
    d = df.repartition(bucket).withColumn("_bucket", bucket)
    if counted is None:
        counted = df.withColumn("_times", F.lit(1) if times is None else F.col(times))
    counts = counted.groupBy(bucket.alias("_bucket")).agg(F.sum("_times").alias("_cnt"))
    b = F.col("_bucket.of")
    if descending:
        border = b.desc_nulls_last() if nulls_last else b.desc_nulls_first()
    else:
        border = b.asc_nulls_last() if nulls_last else b.asc_nulls_first()
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(Window.orderBy(border).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_cnt")
    inner = Window.partitionBy("_bucket").orderBy(*order)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(inner) if times is None else F.sum(times).over(upto) - F.col(times) + 1
    ranked = d.withColumn("_in", first).join(offsets, "_bucket", "left")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_in")).cast("long")).drop("_bucket", "_in", "_offset")
