"""Exact top-k inner products with a bit-sliced index.

Vectors are turned into whole numbers.  A block of rows is stored by bit: one
bitmap for each attribute and binary digit, over coarsely quantised values.
For a query, the slices of every attribute are added, times the query's coarse
weight, into a sum that is itself bit-sliced, using only AND, OR and XOR on
whole bitmaps.  Walking that sum from the most significant slice downwards
gives the k-th largest coarse score.  Quantisation errors have a known bound,
so every row that could still belong to the top k lies within a margin of it;
these boundary rows are scored exactly.  Nothing is approximate in the result.

Rows are dealt into blocks, queries into groups, and each pair of a block and
a group is one unit of work that keeps k rows per query.  Vectors that are
null, empty, or hold null or non-finite components take no part; nor do
vectors whose length differs from the query's.  Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import load
from stockroom.session import ship_by_value

ship_by_value(__name__)

ROWS_IN_BLOCK = 32_768
QUERIES_IN_GROUP = 2_048
DIGITS = 5  # binary digits of a coarse attribute
WEIGHT_DIGITS = 3  # of a coarse query weight
RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) for each component, null if the vector can't be used."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(v) > 0) & ~bad, F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


class BitSlices:
    """Coarse attributes of a block of rows, as bitmaps by attribute and binary digit."""

    def __init__(self, values: np.ndarray):
        self.values, self.n = values, len(values)
        self.low = values.min(axis=0)
        spread = int((values.max(axis=0) - self.low).max())
        self.step = max(1, -(-(spread + 1) // (1 << DIGITS)))
        coarse = ((values - self.low) // self.step).astype(np.uint8)
        bits = np.unpackbits(coarse[:, :, None], axis=2, bitorder="little", count=DIGITS)
        packed = np.packbits(bits.transpose(1, 2, 0), axis=2, bitorder="little")
        pad = -packed.shape[2] % 8
        self.slices = np.ascontiguousarray(np.pad(packed, ((0, 0), (0, 0), (0, pad)))).view(np.uint64)
        self.full = np.packbits(np.pad(np.ones(self.n, np.uint8), (0, self.slices.shape[2] * 64 - self.n)), bitorder="little").view(np.uint64)

    def sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices, least first, of the sum over attributes of |weight| times value; negative weights take complements."""
        levels: list[list[np.ndarray]] = []
        for attribute in np.flatnonzero(weights):
            w = abs(int(weights[attribute]))
            digits = self.slices[attribute] if weights[attribute] > 0 else ~self.slices[attribute]
            for shift in range(w.bit_length()):
                if w >> shift & 1:
                    while len(levels) < shift + DIGITS:
                        levels.append([])
                    for d in range(DIGITS):
                        levels[shift + d].append(digits[d])
        out, at = [], 0
        while at < len(levels):
            column = levels[at]
            if at + 1 == len(levels) and len(column) > 1:
                levels.append([])
            while len(column) > 1:  # full adders turn three bits of a column into one, and a carry
                a, b = column.pop(), column.pop()
                c = column.pop() if column else None
                half = a ^ b
                if c is None:
                    levels[at + 1].append(a & b)
                    column.append(half)
                else:
                    levels[at + 1].append((a & b) | (half & c))
                    column.insert(0, half ^ c)
            out.append(column[0] if column else np.zeros_like(self.full))
            at += 1
        return out

    def at_least(self, sums: list[np.ndarray], bound: int) -> np.ndarray:
        """Bitmap of the rows whose sum is ``bound`` or more."""
        if bound <= 0:
            return self.full
        if bound >> len(sums):
            return np.zeros_like(self.full)
        more, equal = np.zeros_like(self.full), self.full
        for i in range(len(sums) - 1, -1, -1):
            if bound >> i & 1:
                equal = equal & sums[i]
            else:
                more = more | (equal & sums[i])
                equal = equal & ~sums[i]
        return more | equal

    def kth(self, sums: list[np.ndarray], k: int) -> int:
        """The k-th largest sum, found digit by digit from the most significant slice."""
        value, left, equal = 0, k, self.full
        for i in range(len(sums) - 1, -1, -1):
            ones = equal & sums[i]
            n = int(np.bitwise_count(ones).sum())
            if n >= left:
                equal, value = ones, value | 1 << i
            else:
                left, equal = left - n, equal & ~sums[i]
        return value

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of every row that can be among the k best for the query."""
        if self.n <= k:
            return np.arange(self.n)
        unit = max(1, -(-int(np.abs(query).max(initial=0)) // ((1 << WEIGHT_DIGITS) - 1)))
        weights = np.rint(query / unit).astype(np.int64)
        sums = self.sums(weights)
        if not sums:
            return np.arange(self.n)
        # score = constant + unit * step * sum + error; the error of a row lies between these bounds.
        top = (1 << DIGITS) * self.step - 1  # offset of an attribute from its lowest value, at most
        rest = query - unit * weights
        spread = unit * np.abs(weights).sum() * (self.step - 1) + np.abs(rest).sum() * top
        margin = -(-int(spread) // (unit * self.step))
        chosen = self.at_least(sums, self.kth(sums, k) - margin)
        return np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little", count=self.n))


def best_in_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of a block for every query."""
    out = []
    for length, group in rows.groupby(rows.v.map(len)) if len(queries) else ():
        asked = queries[queries.v.map(len) == length]
        if asked.empty:
            continue
        group = group.sort_values("vec_id")
        ids, index = group.vec_id.to_numpy(), BitSlices(np.stack(group.v).astype(np.int64))
        for query_id, q in zip(asked.vec_id, asked.v):
            q = q.astype(np.int64)
            near = index.candidates(q, k + 1)  # one more, as the query's own row doesn't count
            near = near[ids[near] != query_id]
            scores = index.values[near] @ q
            if len(near) > k:
                few = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                near, scores = near[few], scores[few]
            order = np.lexsort((ids[near], -scores))[:k]
            out.append((np.full(len(order), query_id), ids[near[order]], scores[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query, both sides (vec_id, v)."""
    usable = "v is not null and vec_id is not null"
    vectors, queries = vectors.select("vec_id", "v").where(usable), queries.select("vec_id", "v").where(usable)
    blocks = max(1, math.ceil(vectors.count() / ROWS_IN_BLOCK))
    groups = max(1, math.ceil(queries.count() / QUERIES_IN_GROUP))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", every(groups))
    right = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    found = (
        left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
        .applyInPandas(lambda rows, asked: best_in_block(rows, asked, k), RESULT)
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth stored vector."""
    vectors = load(spark, root, "embeddings").select("vec_id", whole_numbers().alias("v"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"))
