"""Ledger jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import ledger, posting
from stockroom.schemas import QTY
from stockroom.sources.tables import Tables, write_tables


def replay_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every movement's before/after balance from a date-order replay."""
    t = Tables(spark, root)
    return ledger.replay_ledger(t.movimentacoes, t.estoques)


def current_stock(spark: SparkSession, root: str) -> DataFrame:
    """Closing stock per product after replaying its ledger."""
    t = Tables(spark, root)
    return ledger.current_stock(t.movimentacoes, t.estoques)


def ledger_drift(spark: SparkSession, root: str) -> DataFrame:
    """Products whose stored balances disagree with a replay."""
    t = Tables(spark, root)
    return ledger.ledger_drift(t.movimentacoes, t.estoques)


def post_movements(spark: SparkSession, root: str) -> DataFrame:
    """Post 'lancar' requests in arrival order with overdraft rejection."""
    t = Tables(spark, root)
    return posting.post_movements(t.movement_requests, t.estoques, t.produtos)


def write_replayed_ledger(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write movimentacoes with recomputed balances and estoques with replayed current stock.

    Products that have movements but no stock row get one (opening 0).
    """
    t = Tables(spark, root)
    replayed = ledger.replay_ledger(t.movimentacoes, t.estoques).select(
        "id", F.col("estoque_anterior").alias("_a"), F.col("estoque_posterior").alias("_p")
    )
    moves = t.movimentacoes.join(replayed, "id", "left").select(
        *[
            F.coalesce("_a", "estoque_anterior").alias(c) if c == "estoque_anterior"
            else F.coalesce("_p", "estoque_posterior").alias(c) if c == "estoque_posterior"
            else F.col(c)
            for c in t.movimentacoes.columns
        ]
    )
    current = ledger.current_stock(t.movimentacoes, t.estoques).select(
        "produto_id", F.col("estoque_atual").alias("_new")
    )
    stock = t.estoques.join(current, "produto_id", "full").select(
        "produto_id",
        F.coalesce("estoque_inicial", F.lit(0).cast(QTY)).alias("estoque_inicial"),
        F.coalesce("_new", "quantidade_atual").cast(QTY).alias("quantidade_atual"),
        "estoque_minimo",
        "estoque_maximo",
        "updated_at",
    )
    return write_tables({"movimentacoes": moves, "estoques": stock}, target)


def write_posted_stock(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Post requests and write the new stock per product (last accepted balance)."""
    t = Tables(spark, root)
    posted = posting.post_movements(t.movement_requests, t.estoques, t.produtos, keep=["recebido_em"])
    balances = posting.last_balances(posted, ["seq"], F.col("status") == "aceito")
    return write_tables({"estoques": posting.apply_balances(t.estoques, balances)}, target)
