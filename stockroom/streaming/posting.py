"""Structured Streaming posting: per-product running balances with overdraft rejection.

Each micro-batch is posted like a stored request log (``operators.posting``), from
the balances that the batch before it left.  The balances of all products posted so
far lie next to the offsets in the checkpoint, one folder for each batch, and never
expire, so back-dated requests are posted in arrival order like any other.  The fold
reads sorted rows as a stream, so a micro-batch may be of any size; few large ones
cost less than many small ones.  Each micro-batch writes its outcomes, the accepted
requests as ledger rows and the new stock into folders named by batch id,
overwritten on a retry, so a restart neither posts a request twice nor skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators.posting import apply_balances, last_balances, ledger_rows, post_movements
from stockroom.schemas import MOVEMENT_REQUESTS, QTY
from stockroom.session import work_dir
from stockroom.sources.tables import table_path

LEDGER_KEEP = ["observacao", "responsavel_id", "recebido_em"]
#: Files that a micro-batch takes when a stored feed is read through a stream.
MANY_FILES = 1000


class Balances:
    """Balances of all products posted so far, after each micro-batch of one checkpoint."""

    def __init__(self, checkpoint: str):
        self.folder = f"{checkpoint}/balances"

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """(produto_id, _new) as the batch before ``batch_id`` left them."""
        if batch_id == 0:
            return spark.createDataFrame([], f"produto_id string, _new {QTY.simpleString()}")
        return spark.read.parquet(f"{self.folder}/batch_id={batch_id - 1}")

    def write(self, before: DataFrame, posted: DataFrame, batch_id: int) -> None:
        """Keep the balances ``posted`` (produto_id, _new) and those of the other products."""
        rows = before.join(posted, "produto_id", "left_anti").unionByName(posted)
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


def _writer(stock: DataFrame, products: DataFrame, out: str, checkpoint: str):
    balances = Balances(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        before = balances.before(batch.sparkSession, batch_id)
        posted = post_movements(batch, apply_balances(stock, before), products, LEDGER_KEEP).persist()
        accepted = F.col("status") == "aceito"
        newest = last_balances(posted, ["seq"], accepted)
        parts = {
            "outcomes": posted.drop(*LEDGER_KEEP),
            "movimentacoes": ledger_rows(posted.filter(accepted)),
            "estoques": newest.withColumnRenamed("_new", "quantidade_atual"),
        }
        for name, rows in parts.items():
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        balances.write(before, newest, batch_id)
        posted.unpersist()

    return write


def read_posted(spark: SparkSession, out: str, name: str = "outcomes") -> DataFrame:
    """``outcomes`` of all requests so far, or the ``movimentacoes`` that they add to the ledger."""
    return spark.read.parquet(f"{out}/{name}").drop("batch_id")


def stock_after(spark: SparkSession, out: str, stock: DataFrame) -> DataFrame:
    """The stock table with the newest balance of every product posted so far."""
    newest = spark.read.parquet(f"{out}/estoques").groupBy("produto_id").agg(F.max_by("quantidade_atual", "batch_id").alias("_new"))
    return apply_balances(stock, newest)


def read_request_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Movement requests as a stream of Parquet files, oldest file first."""
    return (
        spark.readStream.schema(MOVEMENT_REQUESTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def start_posting(
    spark: SparkSession, source: str, stock: DataFrame, products: DataFrame, out: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 1
):
    """Start the posting stream, which writes under ``out``; returns the StreamingQuery."""
    requests = read_request_stream(spark, source, files_per_trigger)
    w = requests.writeStream.foreachBatch(_writer(stock, products, out, checkpoint)).option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_post_movements(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Post the stored request feed through the stream and return all outcomes."""
    from stockroom.sources.tables import Tables

    t = Tables(spark, root)
    work = work or work_dir(spark, "stream-post")
    out, ck = f"{work}/outcomes", f"{work}/checkpoint"
    q = start_posting(spark, table_path(root, "movement_requests") + "*", t.estoques, t.produtos, out, ck, files_per_trigger=MANY_FILES)
    q.awaitTermination()
    return read_posted(spark, out)
