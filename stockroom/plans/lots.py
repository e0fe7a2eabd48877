"""Manual posting with lots over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import lots, posting
from stockroom.sources.tables import Tables, write_tables

RECORD_COLUMNS = [
    "seq", "produto_id", "tipo", "status", "motivo", "quantidade", "estoque_anterior", "estoque_posterior", "data", "numero_lote",
]


def _recorded(t: Tables) -> DataFrame:
    return lots.record_movements(t.movement_requests, t.estoques, t.produtos, t.lotes)


def record_movements(spark: SparkSession, root: str) -> DataFrame:
    return _recorded(Tables(spark, root)).select(*RECORD_COLUMNS)


def apply_lot_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    accepted = _recorded(t).filter(F.col("status") == "aceito")
    return lots.apply_lot_movements(accepted, t.lotes)


def write_recorded_movements(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Append accepted movements (origem 'manual'), and write stock, lots and detail rows."""
    t = Tables(spark, root)
    rec = _recorded(t).cache()
    accepted = rec.filter(F.col("status") == "aceito")
    touched = lots.apply_lot_movements(accepted, t.lotes)
    new_lots = lots.new_lot_rows(touched, t.lotes, rec)
    link_ids = new_lots.select("produto_id", "numero_lote", F.col("id").alias("_nid"))
    ledger_rows = posting.ledger_rows(accepted.join(link_ids, ["produto_id", "numero_lote"], "left"), F.col("_nid"))
    balances = posting.last_balances(rec, ["seq"], F.col("status") == "aceito")
    fab = lots.manufacture_dates(rec)
    prod_type = t.produtos.select(F.col("id").alias("produto_id"), "tipo")
    fab_med = fab.join(prod_type.filter(F.col("tipo") != "material"), "produto_id", "left_semi")
    fab_mat = fab.join(prod_type.filter(F.col("tipo") == "material"), "produto_id", "left_semi")
    try:
        return write_tables(
            {
                "movimentacoes": t.movimentacoes.unionByName(ledger_rows),
                "estoques": posting.apply_balances(t.estoques, balances),
                "lotes": new_lots,
                "medicamentos": lots.apply_manufacture_dates(t.medicamentos, fab_med),
                "materiais": lots.apply_manufacture_dates(t.materiais, fab_mat),
            },
            target,
        )
    finally:
        rec.unpersist()
