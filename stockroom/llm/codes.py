"""Compression of vectors to short codes, with exact whole-number arithmetic.

A vector is cut into equal parts.  Each part position has a codebook of typical
parts, and a vector's code is the number of the nearest entry for each part.
The codebooks start from the vectors with the smallest ids and are improved
over several rounds: every part goes to its nearest entry, and every entry
becomes the mean of its parts.

Vectors are stored once in blocks, each dimension as a dictionary of the
distinct integers that occur in the block and a code for every row.  For a
round, the squared differences of each dictionary value to all entries are
tabulated, and distances are gathered from these tables by code and added up
over a part's dimensions: no difference is computed twice in a block.

Vectors that are null, empty, or hold null or non-finite components are left
out.  A vector whose length is not that of the first one, or which has a
component of 4096 or more in size, can't be compared exactly: it is returned
with null in place of code and error.  Fewer vectors than entries make smaller
codebooks.  Equal ids are ordered by their vectors; ids that are null come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Integers from here on could overflow the sums of squares.
LARGEST = 1 << 24
ROWS_IN_BLOCK = 1 << 14


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """floor(scale * x) for each component, null if the vector can't be used."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Far outside the range of exact sums, the value itself no longer matters.
    return F.when((F.size(v) > 0) & ~bad, F.transform(v, lambda x: F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), x.cast("double"))) * scale)))


def encode_blocks(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (v) as blocks of dictionaries: for each dimension its distinct integers and a code for every row."""
    for batch in tables:
        for at in range(0, batch.num_rows, ROWS_IN_BLOCK):
            lists = batch.column("v").slice(at, ROWS_IN_BLOCK)
            values = lists.flatten().to_numpy().reshape(len(lists), -1)
            pairs = [np.unique(column, return_inverse=True) for column in values.T]
            block = {
                "values": [[v.astype("<i4").tobytes() for v, _ in pairs]],
                "codes": [[c.astype("<u2").tobytes() for _, c in pairs]],
                "rows": [batch.column("row").slice(at, ROWS_IN_BLOCK)],
            }
            yield pa.RecordBatch.from_pydict(block, schema=BLOCK_ARROW)


BLOCK_ARROW = pa.schema([("values", pa.list_(pa.binary())), ("codes", pa.list_(pa.binary())), ("rows", pa.list_(pa.int64()))])
BLOCK = "values array<binary>, codes array<binary>, rows array<long>"


class Block:
    """A block's dictionaries, compared with codebooks."""

    def __init__(self, values: list[bytes], codes: list[bytes]):
        self.values = [np.frombuffer(v, "<i4").astype(np.int64) for v in values]
        self.codes = [np.frombuffer(c, "<u2") for c in codes]

    def nearest(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of every row's parts; ``books`` by part, entry and position in the part."""
        found, errors = [], []
        width = books.shape[2]
        for part, book in enumerate(books):
            total = 0
            for j in range(width):
                dimension = part * width + j
                table = (self.values[dimension][:, None] - book[None, :, j]) ** 2
                total = total + table[self.codes[dimension]]
            found.append(total.argmin(axis=1))
            errors.append(total.min(axis=1))
        return np.stack(found), np.stack(errors)

    def sums(self, found: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of parts of every entry, and the sums of their components."""
        width = len(self.values) // len(found)
        counts = np.stack([np.bincount(f, minlength=entries) for f in found])
        sums = np.zeros((len(found), entries, width), np.int64)
        for dimension, (values, codes) in enumerate(zip(self.values, self.codes)):
            part, j = divmod(dimension, width)
            # Below 2**53 by far, so the sums of whole numbers are exact.
            sums[part, :, j] = np.bincount(found[part], weights=values[codes], minlength=entries)
        return counts, sums


def better_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the mean of the parts nearest to it, rounded down."""
    parts, entries, _ = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values, codes in zip(batch.column("values").to_pylist(), batch.column("codes").to_pylist()):
                block = Block(values, codes)
                counts, sums = block.sums(block.nearest(books)[0], entries)
                keys = np.arange(parts * entries, dtype=np.int32)
                yield pa.RecordBatch.from_pydict({
                    "at": keys, "n": counts.reshape(-1).astype(np.int64), "sums": pa.array([*sums.reshape(len(keys), -1)], pa.list_(pa.int64())),
                })

    rows = blocks.select("values", "codes").mapInArrow(totals, "at int, n long, sums array<long>")
    each = rows.select("at", "n", F.posexplode("sums").alias("j", "x"))
    # One row for each component of the codebooks, whatever the number of vectors.
    new = books.copy()
    for r in each.groupBy("at", "j").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).where("n > 0").collect():
        new[r["at"] // entries, r["at"] % entries, r["j"]] = int(r["x"]) // r["n"]
    return new


def coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(row, code, error): the nearest entries of all parts as hexadecimal digits, and their squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                found, errors = Block(b["values"], b["codes"]).nearest(books)
                text = found.T.astype(np.uint8).tobytes().hex()
                step = 2 * len(found)
                codes = [text[i : i + step] for i in range(0, len(text), step)]
                yield pa.RecordBatch.from_pydict({"row": b["rows"], "code": codes, "error": errors.sum(axis=0)})

    return blocks.mapInArrow(run, "row long, code string, error long")


def first_books(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES) -> np.ndarray | None:
    """The parts of the vectors with the smallest ids; the smallest id's length holds for all."""
    order = [F.col("vec_id").asc_nulls_last(), "v"]
    first = vectors.orderBy(*order).select("v").first()
    if first is None:
        return None
    if len(first.v) % parts:
        raise ValueError(f"vectors of {len(first.v)} components can't be cut into {parts} equal parts")
    rows = vectors.where(usable(len(first.v))).orderBy(*order).select("v").limit(entries).collect()
    return np.array([r.v for r in rows], np.int64).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def usable(length: int) -> Column:
    return (F.size("v") == length) & ~F.exists("v", lambda x: F.abs(x) >= LARGEST)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Vectors (vec_id, v, ...) with ``code`` and ``error`` in place of ``v``, and the codebooks by part, entry and position."""
    rows = kept(vectors.where("v is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    books = first_books(rows, parts, entries)
    if books is None or not books.size:
        return rows.select(*(c for c in vectors.columns if c != "v"), F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    blocks = kept(rows.where(usable(books.shape[0] * books.shape[2])).select("row", "v").mapInArrow(encode_blocks, BLOCK), "vector-blocks")
    for _ in range(rounds):
        books = better_books(blocks, books)
    return rows.drop("v").join(coded(blocks, books), "row", "left").drop("row"), books


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every stored vector, with the error of all vectors of its label."""
    rows, books = compress(load(spark, root, "embeddings").select("vec_id", "label", whole_numbers("embedding").alias("v")))
    rows = kept(rows, "vector-codes")
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    text = ",".join(map(str, books.reshape(-1).tolist()))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256")
    )
