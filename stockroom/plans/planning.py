"""Stock planning jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import planning
from stockroom.sources.tables import Tables

REFERENCE_DAY = dt.date(2026, 1, 1)


def monthly_stock_position(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance and days out of stock per product, quiet months included."""
    t = Tables(spark, root)
    return planning.monthly_stock_position(t.movimentacoes, t.estoques)


def expected_expiry_loss(spark: SparkSession, root: str, data_ref: dt.date = REFERENCE_DAY) -> DataFrame:
    """Stock per lot that will expire unused at the product's recent issue rate."""
    t = Tables(spark, root)
    return planning.expected_expiry_loss(t.lotes, t.produtos, t.movimentacoes, data_ref)


def forecast_monthly_issues(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual issues per product for the ledger's last three months."""
    return planning.forecast_monthly_issues(Tables(spark, root).movimentacoes)


def trace_issues_to_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Receipts and lots that supplied each issue, first in, first out."""
    t = Tables(spark, root)
    return planning.trace_issues_to_receipts(t.movimentacoes, t.estoques)
