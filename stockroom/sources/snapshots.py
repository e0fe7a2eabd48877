"""Restorable snapshots: one Parquet dataset per table under a new folder, manifest last.

A snapshot folder has the layout of a table root (``<name>.parquet``), so
``Tables(spark, snapshot)`` reads it, plus ``_manifest`` with one row per
table (name, kind, rows, bytes, status).  Row counts and sizes are taken from
the written files themselves (Parquet footers and file lengths).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from stockroom.functions.parsing import is_valid_date
from stockroom.functions.text import is_uuid
from stockroom.schemas import STORED_TABLES, TABLES
from stockroom.sources.tables import table_path, write_table

KIND_LABELS = {"completo": "COMPLETO", "seguranca": "SEGURANCA", "automatico": "AUTO"}
MANIFEST_SCHEMA = "nome string, tipo string, tabela string, linhas bigint, tamanho bigint, status string"
DONE = "concluido"


def snapshot_name(kind: str, now: dt.datetime) -> str:
    """'BACKUP_<KIND>_dd-MM-yyyy_HHmm' in UTC."""
    utc = now.astimezone(dt.timezone.utc) if now.tzinfo else now
    return f"BACKUP_{KIND_LABELS[kind]}_{utc:%d-%m-%Y_%H%M}"


def bytes_written(spark: SparkSession, path: str) -> int:
    """Total size of the data files of a written dataset (content is not read)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def manifest_path(snapshot: str) -> str:
    return os.path.join(snapshot, "_manifest")


def snapshot_export(spark: SparkSession, tables: dict[str, DataFrame], snapshot: str, kind: str, now: dt.datetime) -> DataFrame:
    """Write every table in full to ``snapshot``, then the manifest; returns the manifest.

    Any table that cannot be read fails the export before a manifest exists.
    A 'completo' snapshot is read back and its counts compared.
    """
    if kind not in KIND_LABELS:
        raise ValueError(f"unknown snapshot kind {kind!r}")
    name = snapshot_name(kind, now)
    rows = []
    for tabela, df in tables.items():
        path = write_table(df, snapshot, tabela)
        written = spark.read.parquet(path)
        if kind == "completo" and written.schema != df.schema:
            raise RuntimeError(f"snapshot read-back of {tabela} changed its schema")
        if kind == "completo" and written.count() != df.count():
            raise RuntimeError(f"snapshot of {tabela} lacks rows of the table")
        rows.append((name, kind, tabela, written.count(), bytes_written(spark, path), DONE))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(manifest_path(snapshot))
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(snapshot))


def read_stored_tables(spark: SparkSession, root: str, names=STORED_TABLES) -> dict[str, DataFrame]:
    """Read the stored tables, failing on any that cannot be read (never exported as empty)."""
    out = {}
    for n in names:
        try:
            df = spark.read.schema(TABLES[n]).parquet(table_path(root, n))
            df.limit(1).collect()
        except AnalysisException as exc:
            raise RuntimeError(f"table {n} cannot be read: {exc}") from exc
        out[n] = df
    return out


def _try_read(spark: SparkSession, snapshot: str, name: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(table_path(snapshot, name))
        df.schema
        return df
    except AnalysisException:
        return None


VIOLATIONS_SCHEMA = "regra string, tabela string, chave string, valor string"


def snapshot_validate(spark: SparkSession, snapshot: str) -> DataFrame:
    """One row per violation of a snapshot: missing required tables, bad ids, bad expiries, counts."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(snapshot))
    parts = []
    datasets = {r.tabela: _try_read(spark, snapshot, r.tabela) for r in manifest.select("tabela").collect()}
    for required, rule in (("produtos", "sem_produtos"), ("movimentacoes", "sem_movimentacoes")):
        if datasets.get(required) is None and _try_read(spark, snapshot, required) is None:
            parts.append(spark.createDataFrame([(rule, required, None, None)], VIOLATIONS_SCHEMA))
    prods = datasets.get("produtos")
    if prods is not None:
        pid = F.col("id").cast("string")
        parts.append(
            prods.filter(pid.isNotNull() & (pid != "") & ~is_uuid(pid)).select(
                F.lit("id_invalido").alias("regra"), F.lit("produtos").alias("tabela"), pid.alias("chave"), pid.alias("valor")
            )
        )
    lots = datasets.get("lotes")
    if lots is not None:
        v = F.col("validade").cast("string")
        bad = v.isNotNull() & (v != "") & ~is_valid_date(v)
        parts.append(
            lots.filter(bad).select(
                F.lit("validade_invalida").alias("regra"), F.lit("lotes").alias("tabela"), F.col("id").cast("string").alias("chave"), v.alias("valor")
            )
        )
    for r in manifest.collect():
        df = datasets.get(r.tabela)
        if df is None:
            continue
        counted = df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("contagem_divergente").alias("regra"), F.lit(r.tabela).alias("tabela"), F.lit(None).cast("string").alias("chave"),
            F.col("n").cast("string").alias("valor"), F.col("n"),
        )
        parts.append(counted.filter(F.col("n") != F.lit(r.linhas)).drop("n"))
    out = spark.createDataFrame([], VIOLATIONS_SCHEMA)
    for p in parts:
        out = out.unionByName(p)
    return out


RESTORE_SCHEMA = "tabela string, status string, linhas bigint, motivo string"


def snapshot_restore(
    spark: SparkSession, snapshot: str, current: str, target: str, confirm: bool, now: dt.datetime
) -> DataFrame:
    """Replace stored tables from a snapshot into ``target``, all or nothing.

    Without confirmation nothing happens.  Checks run first (no violation,
    unique product ids, no child row loses a product that exists now); any
    failure writes nothing.  Rows whose product exists nowhere are restored.  Otherwise a safety snapshot of
    ``current`` is written to ``target/_safety``, then each table present in
    the snapshot is written to ``target`` with the current schema (missing
    columns null), current tables that the snapshot lacks are carried over, and
    the manifest is written last.
    """
    if not confirm:
        return spark.createDataFrame([(None, "nao_confirmado", None, None)], RESTORE_SCHEMA)
    failures = []
    if snapshot_validate(spark, snapshot).limit(1).count() > 0:
        failures.append(("*", "falhou", None, "violacao"))
    prods = _try_read(spark, snapshot, "produtos")
    if prods is not None:
        if prods.groupBy("id").count().filter("count > 1").limit(1).count() > 0:
            failures.append(("produtos", "falhou", None, "id_duplicado"))
        ids = prods.select(F.col("id").cast("string").alias("produto_id"))
        now_known = read_stored_tables(spark, current, ["produtos"])["produtos"].select(F.col("id").alias("produto_id"))
        lost = now_known.join(ids, "produto_id", "left_anti")
        for child in ("lotes", "estoques", "movimentacoes"):
            c = _try_read(spark, snapshot, child)
            if c is None:
                continue
            missing = c.select(F.col("produto_id").cast("string")).join(lost, "produto_id", "left_semi")
            if missing.limit(1).count() > 0:
                failures.append((child, "falhou", None, "produto_inexistente"))
    if failures:
        return spark.createDataFrame(failures, RESTORE_SCHEMA)
    stored = read_stored_tables(spark, current)
    snapshot_export(spark, stored, os.path.join(target, "_safety"), "seguranca", now)
    manifest = {r.tabela: r.linhas for r in spark.read.schema(MANIFEST_SCHEMA).json(manifest_path(snapshot)).collect()}
    restored = []
    for name in STORED_TABLES:
        src = _try_read(spark, snapshot, name)
        if src is None:
            write_table(stored[name], target, name)
            continue
        schema = TABLES[name]
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in src.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        path = write_table(src.select(*cols), target, name)
        n = spark.read.parquet(path).count()
        if name in manifest and manifest[name] != n:
            raise RuntimeError(f"restored {n} rows of {name}, manifest says {manifest[name]}")
        restored.append((name, "restaurado", n, None))
    result = spark.createDataFrame(restored, RESTORE_SCHEMA)
    result.coalesce(1).write.mode("errorifexists").json(manifest_path(target))
    return result
