"""Catalog, lot and report jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import catalog, reports
from stockroom.schemas import TABLES
from stockroom.sources.tables import Tables

# Defaults of the parameterised reports when run as jobs.
EXPIRY_REFERENCE_DAY = dt.date(2026, 1, 1)
EXPIRY_WINDOW_DAYS = 90
NAME_PATTERNS = ["%ção%", "dipirona%", "%água%"]


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.product_catalog(t.produtos, t.medicamentos, t.materiais, t.estoques, t.lotes)


def latest_lot(spark: SparkSession, root: str) -> DataFrame:
    return catalog.latest_lot(Tables(spark, root).lotes)


def latest_movement(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.latest_movement(t.movimentacoes, t.produtos)


def movement_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.movement_history(t.movimentacoes, t.produtos, t.usuarios, t.lotes, t.medicamentos, t.materiais)


def filter_movements(spark: SparkSession, root: str, **filters) -> DataFrame:
    t = Tables(spark, root)
    return catalog.filter_movements(t.movimentacoes, t.produtos, t.usuarios, **filters)


def available_lots(spark: SparkSession, root: str, produto_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return catalog.available_lots(t.lotes, t.produtos, produto_id)


def list_products(spark: SparkSession, root: str, por_tipo: bool = False) -> DataFrame:
    return catalog.list_products(Tables(spark, root).produtos, por_tipo)


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    keys = t.product_changes.filter(F.col("acao").isin("atualizar", "excluir"))
    return catalog.lookup_by_key(keys, t.produtos)


def search_names(spark: SparkSession, root: str, padroes: list[str] | None = None, n: int = 10) -> DataFrame:
    return catalog.search_names(Tables(spark, root).produtos, padroes or NAME_PATTERNS, n)


def expiring_lots(spark: SparkSession, root: str, data_ref: dt.date = EXPIRY_REFERENCE_DAY, dias: int = EXPIRY_WINDOW_DAYS) -> DataFrame:
    t = Tables(spark, root)
    return catalog.expiring_lots(t.lotes, t.produtos, data_ref, dias)


def stock_below_minimum(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.stock_below_minimum(t.estoques, t.produtos)


def lot_stock_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.lot_stock_mismatch(t.estoques, t.lotes, t.produtos)


def detail_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.detail_type_conflicts(t.produtos, t.medicamentos, t.materiais)


def daily_movement_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_movement_totals(Tables(spark, root).movimentacoes)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.table_counts({name: t[name] for name in TABLES})


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.type_counts(Tables(spark, root).produtos)


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_consumption(Tables(spark, root).movimentacoes)


def user_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.user_activity(t.movimentacoes, t.usuarios)


def encoding_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.encoding_audit(Tables(spark, root).produtos)


def movement_type_mapping(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = t.import_rows.select("tipo").unionByName(t.movement_requests.select("tipo"))
    return reports.movement_type_mapping(raw)


def days_of_cover(spark: SparkSession, root: str, window_days: int = 90) -> DataFrame:
    """Days each active product's stock lasts at its issue rate over the ledger's last ``window_days`` days."""
    t = Tables(spark, root)
    return reports.days_of_cover(t.movimentacoes, t.estoques, t.produtos, window_days)


def reorder_suggestions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.reorder_suggestions(t.estoques, t.produtos)


def lot_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog.lot_ledger_reconciliation(t.lotes, t.movimentacoes)


def expiry_exposure(spark: SparkSession, root: str, reference: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Stock by product in lots that expire within 30, 60 and 90 days of ``reference``."""
    t = Tables(spark, root)
    return catalog.expiry_exposure(t.lotes, t.produtos, reference)
