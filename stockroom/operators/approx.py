"""Approximate ledger statistics with mergeable sketches (map-side partial aggregation).

* distinct products per day: HyperLogLog++ (``approx_count_distinct``);
* issue quantiles per product: Greenwald-Khanna (``percentile_approx``);
* top issued products: an exact per-product sum (a partial aggregate is as
  cheap as a sketch here) followed by a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE
from stockroom.functions.parsing import utc_date
from stockroom.operators.ordering import top_n

# Relative standard deviation of the distinct-count sketch: 1% (the allowed
# error, 5%, is five standard deviations).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 1000


def approx_daily_active_products(movements: DataFrame) -> DataFrame:
    """Estimated distinct products moved per UTC day."""
    return movements.groupBy(utc_date("data").alias("dia")).agg(
        F.approx_count_distinct("produto_id", DISTINCT_RSD).cast("double").alias("produtos_estimados")
    )


def approx_issue_quantiles(movements: DataFrame) -> DataFrame:
    """Issue count, approximate median and 95th percentile of issue quantity per product."""
    issues = movements.filter((F.col("tipo") == ISSUE) & F.col("produto_id").isNotNull() & F.col("quantidade").isNotNull())
    q = issues.groupBy("produto_id").agg(
        F.count(F.lit(1)).alias("saidas"),
        F.percentile_approx(F.col("quantidade").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("produto_id", "saidas", F.col("_q")[0].alias("mediana"), F.col("_q")[1].alias("p95"))


def approx_top_issued_products(movements: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest issued quantity, positions 1..k."""
    sums = (
        movements.filter((F.col("tipo") == ISSUE) & F.col("produto_id").isNotNull())
        .groupBy("produto_id")
        .agg(F.sum("quantidade").cast("double").alias("quantidade_estimada"))
        .filter(F.col("quantidade_estimada").isNotNull())
    )
    return top_n(sums, [F.col("quantidade_estimada").desc(), F.col("produto_id").asc()], k, name="posicao")
