"""Reading the stored text tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import kept


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own, written once as new numbers could differ, and that column's name."""
    name = "_row"
    while name in docs.columns:
        name = f"_{name}"
    return kept(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of its id's text modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
