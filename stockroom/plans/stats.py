"""Approximate ledger statistics and the learned product-type model, over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import approx, learn
from stockroom.sources.tables import Tables


def approx_daily_active_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_products(Tables(spark, root).movimentacoes)


def approx_issue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_issue_quantiles(Tables(spark, root).movimentacoes)


def approx_top_issued_products(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return approx.approx_top_issued_products(Tables(spark, root).movimentacoes, k)


def learn_product_type(spark: SparkSession, root: str) -> DataFrame:
    return learn.learn_product_type(Tables(spark, root).produtos)
