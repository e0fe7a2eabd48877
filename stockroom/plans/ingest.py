"""Upload import jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import ingest, posting
from stockroom.sources.tables import Tables, write_tables


def validate_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.validate_movements(t.import_rows, t.produtos).select(
        "importacao_id", "linha", "produto", "valido", "motivo", "tipo", "quantidade", "data"
    )


def _outcomes(t: Tables) -> DataFrame:
    return ingest.import_movements(t.import_rows, t.produtos, t.estoques)


def import_movements(spark: SparkSession, root: str) -> DataFrame:
    return _outcomes(Tables(spark, root)).select(*ingest.OUTCOME_COLUMNS)


def import_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.import_summary(_outcomes(Tables(spark, root)))


def import_error_reasons(spark: SparkSession, root: str) -> DataFrame:
    return ingest.import_error_reasons(_outcomes(Tables(spark, root)))


def recent_imports(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    t = Tables(spark, root)
    return ingest.recent_imports(ingest.import_summary(_outcomes(t)), t.usuarios, n)


def write_import(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Run the import and write ledger, stock, quarantine, history and audit under ``target``.

    The ledger gains the imported rows; touched products get their last
    balance (missing stock rows are created); lots are left unchanged.
    """
    t = Tables(spark, root)
    outcomes = _outcomes(t).cache()
    history = ingest.import_summary(outcomes)
    balances = ingest.accepted_balances(outcomes, ingest.UPLOAD_ORDER, F.col("status") == "importado")
    tables = {
        "movimentacoes": t.movimentacoes.unionByName(ingest.imported_ledger_rows(outcomes)),
        "estoques": posting.apply_balances(t.estoques, balances),
        "quarentena_importacao": ingest.quarantine(outcomes),
        "importacoes_movimentacoes": history,
        "logs_auditoria": ingest.import_audit(history),
    }
    try:
        return write_tables(tables, target)
    finally:
        outcomes.unpersist()
