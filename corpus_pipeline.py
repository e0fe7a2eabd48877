"""Turn raw documents into training tokens.

The stages run in order, each on everything the stage before kept: drop texts
of poor quality, keep one document of each group of near copies, mask secrets,
repeat or drop documents so that sources reach their target weights, and
encode.  Each result is written as Parquet and read back, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import bpe, mixing, quality, secrets, simhash
from stockroom.llm.tables import load, with_row_numbers
from stockroom.session import kept, work_dir

#: Texts below this probability of being good are rejected; unsure ones stay.
REJECT_BELOW = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, load(spark, sf_dir, "labels"))
    return docs.where(quality.score(model) >= REJECT_BELOW)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has one.

    Rows are told apart by numbers of their own, as ids can repeat or be null.
    They are written with them, because numbers given anew could differ.
    """
    rows, row = with_row_numbers(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    chosen = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias(row))
    return rows.join(chosen, row, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; every document stays."""
    found = secrets.find_secrets(docs, work_dir(spark, "secret-ledger"))
    return found.withColumn("text", secrets.redact()).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; every row is drawn by a number of its own."""
    rows, row = with_row_numbers(docs)
    taken = mixing.mix(rows.select(F.col(row).alias("doc_id"), "source", "text")).where("copies > 0")
    copies = taken.select(F.col("doc_id").alias(row), F.sequence(F.lit(1), "copies").alias(f"{row}_copies"))
    return rows.join(copies, row).select(*docs.columns, F.explode(f"{row}_copies").alias(f"{row}_copy")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the source for sampling."""
    encode_text, _ = bpe.encoder(spark, bpe.tokenizer_file())
    return docs.select("doc_id", "source", encode_text(bpe.text_or_empty()).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("keep good texts", keep_good),
    ("keep one near copy", keep_one_copy),
    ("mask secrets", mask_secrets),
    ("mix sources", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
