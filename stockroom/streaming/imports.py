"""Structured Streaming import of movement uploads.

All rows of an upload arrive in the same micro-batch, which is imported like stored
uploads (``operators.ingest``) from the balances that the batch before it left
(``streaming.posting.Balances``), so balances carry from upload to upload.  A row
counts once however often and whenever it is delivered: rows whose outcome an
earlier micro-batch has written are left out.  Each micro-batch's outcomes, history
and audit rows are written by ``foreachBatch`` into folders named by batch id,
overwritten on a retry, so a restart never applies an upload twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import ingest
from stockroom.operators.posting import apply_balances
from stockroom.schemas import IMPORT_ROWS
from stockroom.session import work_dir
from stockroom.sources.tables import Tables, table_path
from stockroom.streaming.posting import MANY_FILES, Balances


def not_seen(spark: SparkSession, batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Rows of the batch that no earlier one has imported or rejected."""
    if batch_id == 0:
        return batch
    seen = spark.read.parquet(f"{out}/outcomes").where(F.col("batch_id") < batch_id)
    return batch.join(seen.select("importacao_id", "linha"), ["importacao_id", "linha"], "left_anti").select(batch.columns)


def _writer(products: DataFrame, stock: DataFrame, out: str, checkpoint: str):
    balances = Balances(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = balances.before(spark, batch_id)
        outcomes = ingest.import_movements(not_seen(spark, batch, out, batch_id), products, apply_balances(stock, before)).persist()
        history = ingest.import_summary(outcomes)
        outcomes.write.mode("overwrite").parquet(f"{out}/outcomes/batch_id={batch_id}")
        history.write.mode("overwrite").parquet(f"{out}/history/batch_id={batch_id}")
        ingest.import_audit(history).write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")
        ingest.quarantine(outcomes).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        balances.write(before, ingest.accepted_balances(outcomes, ingest.UPLOAD_ORDER, F.col("status") == "importado"), batch_id)
        outcomes.unpersist()

    return write


def start_import(spark: SparkSession, source: str, products: DataFrame, stock: DataFrame, out: str, checkpoint: str, files_per_trigger: int = 1):
    rows = spark.readStream.schema(IMPORT_ROWS).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    q = rows.writeStream.foreachBatch(_writer(products, stock, out, checkpoint)).option("checkpointLocation", checkpoint)
    return q.trigger(availableNow=True).start()


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outcomes").drop("batch_id")


def stream_import_movements(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Import the stored upload rows through the stream and return every outcome."""
    t = Tables(spark, root)
    work = work or work_dir(spark, "stream-import")
    q = start_import(spark, table_path(root, "import_rows") + "*", t.produtos, t.estoques, f"{work}/out", f"{work}/checkpoint", MANY_FILES)
    q.awaitTermination()
    return read_outcomes(spark, f"{work}/out").select(*ingest.OUTCOME_COLUMNS)
