"""Quality classifier: random Fourier features, ridge regression and isotonic calibration.

Each text is described by language-independent statistics (word lengths,
character classes, repetition, line structure).  Random Fourier features of
the standardised statistics approximate a Gaussian kernel, so a linear ridge
fit on them is a kernel classifier.  Every partition adds up its own share of
the normal equations; only these fixed-size sums reach the driver, whatever
the number of documents.  An isotonic curve, fitted on rows that the ridge fit
did not use, turns raw scores into probabilities.

Null texts count as empty.  Labels that are null or name no document are
ignored.  Without labels of both classes every text scores the share of good
labels (1 when there are none, so that nothing is thrown away unseen).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import fold, load, text_or_empty
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

KEEP_AT = 0.7
#: Character classes counted over the UTF-8 bytes of a text.
BYTE_CLASSES = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "abcdefghijklmnopqrstuvwxyz",
    "0123456789",
    ".,;:'?-\"()",
    "!",
    "#$%&*+/<=>@[\\]^_`{}~",
    "|",
)
N_STATISTICS = 16


def statistics(text: str) -> list[float]:
    """The numbers that describe a text; all zero for an empty one."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * N_STATISTICS
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits, stops, shouts, symbols, bars = (int(counts[list(c.encode())].sum()) for c in BYTE_CLASSES)
    letters = len(text) - n - digits - stops - shouts - symbols - bars
    lines = text.split("\n")
    distinct = len(set(words))
    return [
        math.log1p(n),
        math.log1p(letters / n),
        upper / (upper + lower + 1),
        math.log1p(20 * digits / n),
        math.log1p(20 * stops / n),
        math.log1p(20 * shouts / n),
        math.log1p(20 * symbols / n),
        math.log1p(20 * bars / n),
        sum(map(eq, words, words[1:])) / n,
        math.log1p(distinct) / math.log1p(n),
        distinct / n,
        len(set(lines)) / len(lines),
        math.log1p(n / len(lines)),
        math.log1p(max(map(len, words))),
        int(counts[128:].sum()) / len(raw),
        math.log1p(counts[48:58].max() / n),
    ]


@dataclass
class QualityModel:
    """Centre and scale of the statistics, the random features, and the fitted curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        x = np.clip((stats - self.mean) / self.scale, -8, 8)
        z = np.cos(x @ self.frequencies + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([z, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), *self.curve)


def statistics_of(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t or "") for t in texts], float).reshape(-1, N_STATISTICS)


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit (pool adjacent violators) as points to interpolate."""
    blocks: list[list[float]] = []
    for a, b, w in sorted(zip(x, y, weight)):
        blocks.append([a * w, b * w, w])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    centres, values, weights = (np.array(v) for v in zip(*((a / w, b / w, w) for a, b, w in blocks)))
    return centres, values


def fit(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 192,
    bandwidth: float = 0.25,
    ridge: float = 1e-3,
    seed: int = 11,
) -> QualityModel:
    """Fit on all rows of ``labels`` (doc_id, quality) that name a document."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros(N_STATISTICS),
        np.ones(N_STATISTICS),
        rng.normal(0, bandwidth, (N_STATISTICS, n_features)),
        rng.uniform(0, 2 * math.pi, n_features),
        np.zeros(n_features + 1),
        (np.array([0.0]), np.array([1.0])),
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b.doc_id, "stats": list(statistics_of(b.text))})

    wanted = labels.select("doc_id", F.col("quality").cast("double").alias("y")).where("y is not null")
    rows = kept(
        docs.select("doc_id", "text").where("doc_id is not null")
        .mapInPandas(describe, "doc_id long, stats array<double>")
        .join(wanted, "doc_id")
        .select("stats", "y", (F.xxhash64("doc_id") % 4 == 0).alias("calibrate")),
        "quality-statistics",
    )
    totals = rows.agg(
        F.count("*"), F.avg("y"),
        *(f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(N_STATISTICS)),
    ).first()
    if not totals[0] or totals[1] in (0.0, 1.0):
        model.curve = (np.array([0.0]), np.array([1.0 if totals[1] is None else totals[1]]))
        return model
    model.mean = np.array(totals[2 : 2 + N_STATISTICS])
    model.scale = np.maximum(np.array(totals[2 + N_STATISTICS :]), 1e-6)
    size = n_features + 1

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, right = np.zeros((size, size)), np.zeros(size)
        for b in batches:
            z = model.features(np.stack(b.stats)) if len(b) else np.zeros((0, size))
            # Both classes weigh the same, or the rarer one would be ignored.
            w = np.where(b.y > 0.5, 0.5 / totals[1], 0.5 / (1 - totals[1]))
            gram += (z * w[:, None]).T @ z
            right += (z * w[:, None]).T @ b.y.to_numpy()
        yield pd.DataFrame({"part": [partition() % 16], "sums": [np.vstack([gram, right]).tobytes()]})

    def partition() -> int:
        from pyspark import TaskContext

        return TaskContext.get().partitionId()

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"sums": [sum(np.frombuffer(s) for s in group.sums).tobytes()]})

    parts = (
        rows.where("not calibrate").select("stats", "y").mapInPandas(sums, "part int, sums binary")
        .groupBy("part").applyInPandas(add, "sums binary").collect()
    )
    total = sum(np.frombuffer(p.sums) for p in parts).reshape(size + 1, size)
    penalty = ridge * np.trace(total[:size]) / size * np.eye(size)
    model.weights = np.linalg.solve(total[:size] + penalty, total[size])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(model.raw(np.stack(stats)) if len(stats) else [])

    # Scores rounded to a thousandth: a bounded number of points, whatever the corpus.
    points = (
        rows.where("calibrate").select(F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), raw("stats"))), 3).alias("x"), "y")
        .groupBy("x").agg(F.avg("y").alias("y"), F.count("*").alias("n")).collect()
    )
    if points:
        model.curve = isotonic(*(np.array(v, float) for v in zip(*points)))
    else:
        model.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def score(model: QualityModel, text: str = "text") -> Column:
    """Probability (0 to 1) that a text is good, as a column expression."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(statistics_of(texts)), dtype=float)

    return run(text_or_empty(text))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out of the training labels."""
    docs, held_out = load(spark, root, "documents"), fold("doc_id", 4) == 2
    model = fit(docs, load(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_AT).cast("int")
    )
