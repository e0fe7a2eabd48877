"""Distributed prefix scans that do not put a whole key into one task.

``last_marker`` gives every row the order value of the latest marked row at
or before it within its key (a running max).  A running max is associative,
so it is computed in three steps: a window inside (key, chunk), where a
chunk is a caller-given bucket that is monotone in the order and bounded in
size; a per-chunk aggregate; and a window over the (few) chunks of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_marker(
    df: DataFrame,
    key: list[str],
    order: list[str],
    chunk: Column,
    marker: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: struct of ``order`` values of the last marked row at or before this row.

    With ``inclusive=False`` the row itself is not considered (strictly
    before).  Null when no marked row precedes.  ``chunk`` must be
    non-decreasing in ``order`` within a key.
    """
    pos = F.struct(*[F.col(c) for c in order])
    d = df.withColumn("_chunk", chunk).withColumn("_mark", F.when(marker, pos))
    local_w = Window.partitionBy(*key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn("_local", F.max("_mark").over(local_w))
    chunks = d.groupBy(*key, "_chunk").agg(F.max("_mark").alias("_cmax"))
    prior = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_prev", F.max("_cmax").over(prior)).drop("_cmax")
    d = d.join(chunks, [*key, "_chunk"], "left")
    return d.withColumn(out, F.coalesce("_local", "_prev")).drop("_chunk", "_mark", "_local", "_prev")
