"""Ledger correction jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import corrections, ingest, ledger, posting, request_log
from stockroom.schemas import QTY
from stockroom.session import kept
from stockroom.sources.tables import Tables, write_tables


def delete_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return corrections.delete_movements(t.movement_requests, t.movimentacoes, t.estoques)


def write_deletions(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Remove deleted movements, replay affected products, reverse lots, update stock, audit."""
    t = Tables(spark, root)
    result = corrections.delete_movements(t.movement_requests, t.movimentacoes, t.estoques).cache()
    outcomes = result.select("seq", "movimentacao_id", "status")
    gone = result.filter(F.col("status") == corrections.DELETED).select(F.col("movimentacao_id").alias("id"))
    remaining = t.movimentacoes.join(gone, "id", "left_anti")
    affected = result.filter(F.col("produto_id").isNotNull()).select("produto_id").distinct()
    replayed = ledger.replay_ledger(remaining.join(affected, "produto_id", "left_semi"), t.estoques).select(
        "id", F.col("estoque_anterior").alias("_a"), F.col("estoque_posterior").alias("_p")
    )
    moves = remaining.join(replayed, "id", "left").select(
        *[
            F.coalesce("_a", "estoque_anterior").alias(c) if c == "estoque_anterior"
            else F.coalesce("_p", "estoque_posterior").alias(c) if c == "estoque_posterior"
            else F.col(c)
            for c in t.movimentacoes.columns
        ]
    )
    closing = ledger.current_stock(remaining.join(affected, "produto_id", "left_semi"), t.estoques.join(affected, "produto_id", "left_semi"))
    stock = t.estoques.join(closing.select("produto_id", F.col("estoque_atual").alias("_new")), "produto_id", "full").select(
        "produto_id", "estoque_inicial", F.coalesce("_new", "quantidade_atual").cast(QTY).alias("quantidade_atual"),
        "estoque_minimo", "estoque_maximo", "updated_at",
    )
    try:
        return write_tables(
            {
                "movimentacoes": moves,
                "lotes": corrections.reversed_lots(outcomes, t.movimentacoes, t.lotes),
                "estoques": stock,
                "logs_auditoria": deletion_audit(t, result),
            },
            target,
        )
    finally:
        result.unpersist()


def edit_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return corrections.edit_movements(t.movement_requests, t.movimentacoes, t.lotes, t.estoques)


def deletion_audit(t: Tables, result: DataFrame) -> DataFrame:
    done = result.where(F.col("status") == corrections.DELETED).select("seq", "movimentacao_id", "estoque_recalculado")
    named = corrections.named_movements(done, t.movimentacoes)
    old = named.select(F.col("id").alias("movimentacao_id"), "produto_id", "tipo", "quantidade", "data")
    return corrections.deletion_images(done.join(old, "movimentacao_id"), t.movement_requests, t.produtos)


def write_edits(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Rewrite edited movements (old and new products replayed) with their lot links, adjust lots and stock, audit each edit."""
    t = Tables(spark, root)
    states = kept(corrections.edit_states(t.movement_requests, t.movimentacoes, t.lotes), "edits")
    created = states.where("numero_lote is not null").groupBy(F.col("_link_p").alias("produto_id"), "numero_lote").agg(F.min_by("recebido_em", "seq").alias("entrou"))
    changed = corrections.lot_quantities(corrections.lot_changes(states), t.lotes).join(created, ["produto_id", "numero_lote"], "left")
    lots = kept(corrections.lots_with(changed.withColumn("vence", F.lit(None).cast("date")), t.lotes), "lots-after")
    ids = lots.where("produto_id is not null").groupBy("produto_id", "numero_lote").agg(F.min("id").alias("_lot"))
    latest = corrections.latest_edits(states)
    edited = kept(corrections.edited_ledger(t.movimentacoes, latest, ids), "edited-ledger")
    products = latest.select("produto_id").union(states.select("_b_produto_id")).where("produto_id is not null").distinct()
    affected = edited.join(products.withColumn("_scope", F.lit(True)), "produto_id", "left").withColumn("_scope", F.coalesce("_scope", F.lit(False)))
    closing = ledger.current_stock(affected.where("_scope"), t.estoques.join(products, "produto_id", "left_semi"))
    audited = request_log.edit_balances(states, t.movimentacoes, t.estoques)
    return write_tables(
        {
            "movimentacoes": request_log.replay_wanted(affected, t.estoques).select(t.movimentacoes.columns),
            "lotes": lots,
            "estoques": posting.apply_balances(t.estoques, closing.select("produto_id", F.col("estoque_atual").alias("_new"))),
            "logs_auditoria": corrections.edit_images(audited, t.produtos),
        },
        target,
    )


def _log(t: Tables) -> request_log.Log:
    return request_log.Log(t.movement_requests, t.movimentacoes, t.estoques, t.produtos, t.lotes)


def process_movement_requests(spark: SparkSession, root: str) -> DataFrame:
    """What became of each request of the log, and its product's stock before and after it."""
    return _log(Tables(spark, root)).outcomes()


def write_processed_requests(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Ledger, lots, stock and audit rows after the whole log."""
    log = _log(Tables(spark, root))
    lots = log.new_lots()
    return write_tables({"movimentacoes": log.new_ledger(lots), "lotes": lots, "estoques": log.new_stock(), "logs_auditoria": log.audit()}, target)


def audit_entries(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail: who deleted, edited or imported movements, when, and with what before and after.

    Deletions see earlier deletions, and edits see earlier edits.
    """
    t = Tables(spark, root)
    deleted = deletion_audit(t, kept(corrections.delete_movements(t.movement_requests, t.movimentacoes, t.estoques), "deletions"))
    states = kept(corrections.edit_states(t.movement_requests, t.movimentacoes, t.lotes), "edits")
    edited = corrections.edit_images(request_log.edit_balances(states, t.movimentacoes, t.estoques), t.produtos)
    # The trail counts uploaded rows; their texts, which it doesn't show, are not moved along.
    uploaded = t.import_rows.withColumns({c: F.lit(None).cast("string") for c in ("produto", "observacao", "motivo")})
    outcomes = kept(ingest.import_movements(uploaded, t.produtos, t.estoques), "imports")
    imported = ingest.import_audit(ingest.import_summary(outcomes)).drop("usuario_id", "criado_em")
    head = F.min_by(F.struct("usuario_id", F.col("recebido_em").alias("criado_em")), "linha")
    heads = outcomes.groupBy(F.col("importacao_id").alias("chave")).agg(head.alias("h")).select("chave", "h.*")
    return deleted.unionByName(edited).unionByName(imported.join(heads, "chave"))


def write_audit(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """The audit trail as a table of its own."""
    return write_tables({"logs_auditoria": audit_entries(spark, root)}, target)
