"""Duplicate detection and consolidation jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import dedupe
from stockroom.sources.tables import Tables, write_tables

# The change time stamped on deactivated duplicates when none is given.
DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return dedupe.duplicate_groups(Tables(spark, root).produtos)


def find_duplicate_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.find_duplicate_products(t.product_changes, t.produtos)


def detect_identity_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.detect_identity_changes(t.product_changes, t.produtos)


def rekey_movements(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.rekey_movements(t.movimentacoes, dedupe.group_members(t.produtos))


def merge_lots(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.merge_lots(t.lotes, dedupe.group_members(t.produtos))


def merge_stock(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.merge_stock(t.estoques, dedupe.group_members(t.produtos)).drop("updated_at")


def adopt_details(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.adopt_details(t.medicamentos, t.materiais, dedupe.group_members(t.produtos).persist())


def remove_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.remove_orphans({"lotes": t.lotes, "estoques": t.estoques, "movimentacoes": t.movimentacoes}, t.produtos)


def write_without_orphans(spark: SparkSession, root: str, target: str) -> dict[str, str]:
    """Write lots, stock rows and movements without those of unknown products."""
    t = Tables(spark, root)
    return write_tables({n: dedupe.drop_orphans(t[n], t.produtos) for n in ("lotes", "estoques", "movimentacoes")}, target)


def consolidation_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dedupe.consolidation_report(t.produtos, t.lotes, t.estoques, t.movimentacoes)


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return dedupe.duplicate_clusters(Tables(spark, root).produtos)


def consolidated_tables(tables, now: dt.datetime = DEFAULT_NOW) -> dict[str, DataFrame]:
    """New versions of the six tables after merging every duplicate group into its master."""
    produtos = tables["produtos"]
    # Members of duplicate groups feed every step; they are a small subset of
    # the catalog, so they are computed once and kept.
    members = dedupe.group_members(produtos).persist()
    lotes = tables["lotes"]
    remap = dedupe.lot_id_remap(lotes, members)
    new_lots = dedupe.merge_lots(lotes, members).withColumnRenamed("lote_id", "id").select(*lotes.columns)
    to_master = members.filter(~F.col("mestre")).select("produto_id", "mestre_id")
    moves = tables["movimentacoes"].join(to_master, "produto_id", "left").join(remap, "lote_id", "left")
    moves = moves.select(
        *[
            F.coalesce("mestre_id", "produto_id").alias(c) if c == "produto_id"
            else F.coalesce("_new_lote", "lote_id").alias(c) if c == "lote_id"
            else F.col(c)
            for c in tables["movimentacoes"].columns
        ]
    )
    details = {}
    for name in ("medicamentos", "materiais"):
        d = tables[name]
        mp = dedupe.adoption_map(d, members)
        details[name] = d.join(mp, "produto_id", "left").select(
            *[F.coalesce("_new_pid", "produto_id").alias(c) if c == "produto_id" else F.col(c) for c in d.columns]
        )
    stock = dedupe.merge_stock(tables["estoques"], members).select(*tables["estoques"].columns)
    dups = to_master.select("produto_id", F.lit(True).alias("_dup"))
    prods = produtos.join(dups, produtos["id"] == dups["produto_id"], "left").select(
        *[
            F.when(F.col("_dup"), F.lit(False)).otherwise(F.col("ativo")).alias(c) if c == "ativo"
            else F.when(F.col("_dup"), F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else produtos[c]
            for c in produtos.columns
        ]
    )
    return {
        "produtos": prods,
        "lotes": dedupe.drop_orphans(new_lots, prods),
        "estoques": dedupe.drop_orphans(stock, prods),
        "movimentacoes": dedupe.drop_orphans(moves, prods),
        "medicamentos": details["medicamentos"],
        "materiais": details["materiais"],
    }


def consolidate_products(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Consolidate duplicates and report the five checks on the result."""
    t = Tables(spark, root)
    tables = {n: t[n] for n in ("produtos", "lotes", "estoques", "movimentacoes", "medicamentos", "materiais")}
    out = consolidated_tables(tables, now)
    return dedupe.consolidation_report(out["produtos"], out["lotes"], out["estoques"], out["movimentacoes"])


def write_consolidated(spark: SparkSession, root: str, target: str, now: dt.datetime = DEFAULT_NOW) -> dict[str, str]:
    """Write the six consolidated tables under a new folder, manifest last."""
    t = Tables(spark, root)
    tables = {n: t[n] for n in ("produtos", "lotes", "estoques", "movimentacoes", "medicamentos", "materiais")}
    return write_tables(consolidated_tables(tables, now), target)
