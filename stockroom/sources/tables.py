"""Read and write stored tables as Parquet datasets under a root folder.

A table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files).  Reads apply the declared schema, so no inference pass runs and
Catalyst can push filters and column pruning into the scan.  Writes always go
to a new folder: inputs are never overwritten, and a set of outputs becomes
visible through a manifest written last (see ``write_tables``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stockroom.schemas import NETWORK_TABLES, TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    schema = (TABLES | NETWORK_TABLES).get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).movimentacoes`` is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


def write_table(df: DataFrame, target: str, name: str, mode: str = "errorifexists") -> str:
    """Write one table as ``<target>/<name>.parquet``; refuses to overwrite by default."""
    path = table_path(target, name)
    df.write.mode(mode).parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write a consistent set of tables into a new folder, then its manifest.

    Readers treat the folder as complete only when ``_manifest`` exists, which
    gives all-or-nothing visibility for multi-table results.  The manifest is
    written with Spark, so ``target`` may be any Hadoop-compatible path.
    """
    if not tables:
        raise ValueError("nothing to write")
    spark = next(iter(tables.values())).sparkSession
    paths = {name: write_table(df, target, name) for name, df in tables.items()}
    manifest = spark.createDataFrame([(name, path) for name, path in sorted(paths.items())], "tabela string, path string")
    manifest.coalesce(1).write.mode("errorifexists").json(os.path.join(target, "_manifest"))
    return paths


def is_complete(spark: SparkSession, target: str) -> bool:
    """True when ``target`` holds a finished ``write_tables`` result."""
    try:
        spark.read.schema("tabela string, path string").json(os.path.join(target, "_manifest")).limit(1).collect()
    except Exception:
        return False
    return True
