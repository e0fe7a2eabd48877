"""Ledger upkeep jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.parsing import day_start
from stockroom.operators import periods
from stockroom.schemas import QTY
from stockroom.sources.tables import Tables, read_table, write_tables

CUTOFF = dt.date(2026, 1, 1)
ARCHIVE = "movimentacoes_arquivadas"


def close_ledger_period(spark: SparkSession, root: str, corte: dt.date = CUTOFF) -> DataFrame:
    """Opening stock per product after archiving all movements before ``corte``."""
    t = Tables(spark, root)
    return periods.close_ledger_period(t.movimentacoes, t.estoques, corte)


def write_closed_period(spark: SparkSession, root: str, target: str, corte: dt.date = CUTOFF, earlier: str | None = None) -> dict[str, str]:
    """Write the archive, the shortened ledger and the new opening stocks together into a new folder.

    ``earlier`` names the folder of an earlier closing, whose archive is carried
    over.  Products without a stock row get one.
    """
    t = Tables(spark, root)
    archive = t.movimentacoes.where(F.col("data") < day_start(corte))
    if earlier is not None:
        archive = read_table(spark, earlier, ARCHIVE).unionByName(archive)
    opening = close_ledger_period(spark, root, corte).select("produto_id", F.col("estoque_inicial").alias("_new"))
    stock = t.estoques.join(opening, "produto_id", "full").select(
        *[F.coalesce("_new", c).cast(QTY).alias(c) if c == "estoque_inicial" else F.col(c) for c in t.estoques.columns]
    )
    return write_tables({ARCHIVE: archive, "movimentacoes": t.movimentacoes.where(F.col("data") >= day_start(corte)), "estoques": stock}, target)


def double_recorded_movements(spark: SparkSession, root: str) -> DataFrame:
    """Movements entered both by hand and by file import."""
    return periods.double_recorded_movements(Tables(spark, root).movimentacoes)
