"""Movement upload files: a file name plus an array of raw movements, one JSON document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

MOVEMENT_FIELDS = ["produto_id", "produto", "tipo", "quantidade", "data", "estoquePosterior", "observacao", "motivo"]
UPLOAD_SCHEMA = StructType(
    [
        StructField("nomeArquivo", StringType()),
        StructField("movimentacoes", ArrayType(StructType([StructField(f, StringType()) for f in MOVEMENT_FIELDS]))),
    ]
)
EMPTY_BATCH = "Nenhuma movimentação para importar"


def _uploads(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(UPLOAD_SCHEMA)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .json(path)
        .withColumn("arquivo", F.col("_metadata.file_path"))
    )


def read_movement_batch(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected files).

    rows: one per array element with arquivo, nome_arquivo, linha (1-based)
    and the eight fields as text, unchanged.  rejected: arquivo and motivo
    for files whose array is empty or missing.
    """
    u = _uploads(spark, path)
    rows = u.select("arquivo", F.col("nomeArquivo").alias("nome_arquivo"), F.posexplode("movimentacoes").alias("_pos", "_m"))
    rows = rows.select(
        "arquivo", "nome_arquivo", (F.col("_pos") + 1).cast("long").alias("linha"), *[F.col(f"_m.{f}").alias(f) for f in MOVEMENT_FIELDS]
    )
    empty = F.coalesce(F.size("movimentacoes") <= 0, F.lit(True))
    rejected = u.filter(empty).select("arquivo", F.lit(EMPTY_BATCH).alias("motivo"))
    return rows, rejected
