"""Per-day movement totals kept current from the ledger as a stream.

No watermark: a back-dated movement updates its own day however late it
arrives.  The state is one row per calendar day (bounded by the calendar),
so each micro-batch writes the complete table into a folder named by batch
id; readers take the latest finished batch, and a retried batch overwrites
its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.parsing import utc_date
from stockroom.operators.ordering import bucketed_rank
from stockroom.schemas import MOVIMENTACOES, SUM_QTY
from stockroom.session import work_dir
from stockroom.sources.tables import table_path
from stockroom.streaming.posting import MANY_FILES


def daily_totals_stream(movements: DataFrame) -> DataFrame:
    return movements.groupBy(utc_date("data").alias("dia")).agg(
        F.count(F.lit(1)).alias("movimentos"), F.sum("quantidade").cast(SUM_QTY).alias("quantidade")
    )


def _writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return write


def start_daily_totals(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1):
    m = spark.readStream.schema(MOVIMENTACOES).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    w = daily_totals_stream(m).writeStream.outputMode("complete").foreachBatch(_writer(out)).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True).start()


def read_totals(spark: SparkSession, out: str) -> DataFrame:
    all_batches = spark.read.parquet(out)
    last = all_batches.agg(F.max("batch_id").alias("batch_id"))
    latest = all_batches.join(last, "batch_id", "left_semi").drop("batch_id")
    return bucketed_rank(latest, F.col("dia"), False, [F.col("dia").asc()])


def stream_daily_movement_totals(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    work = work or work_dir(spark, "stream-daily")
    q = start_daily_totals(spark, table_path(root, "movimentacoes") + "*", f"{work}/out", f"{work}/checkpoint", MANY_FILES)
    q.awaitTermination()
    return read_totals(spark, f"{work}/out")
