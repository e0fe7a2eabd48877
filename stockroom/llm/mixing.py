"""Mixing sources to target weights by Pareto order sampling.

A source's target is a number of words.  Target over size gives the expected
copies of each of its documents; the whole copies are certain, and the
fraction that remains is an inclusion probability.  Each document draws a
uniform number from a hash of its id, and its rank is the odds of that number
divided by the odds of its inclusion probability (Pareto sampling).  The
lowest ranks are taken until the source's remaining words are met, so samples
have a fixed size although probabilities differ between documents.

The words are not sorted per source: ranks are cut into many thin slices whose
words are summed before the shuffle, slices below the cut are taken whole and
only the one slice that holds the cut is ordered.

Null texts have size 0.  A null source is a source of its own.  Documents of
size 0 take nothing.  Repeated rows are drawn alike, as they share their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import kept

#: Equally likely slices of the uniform numbers.
SLICES = 1 << 14


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def target_sizes(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Targets of ``sources`` (source, source_size), which has one row for each source.

    Sources in code-point order (null last) have the given weights in turn and
    share the words of all.  No target exceeds ``most`` times its source's
    size; the excess is shared again by weight.  The result is the least of
    that limit and weight times one common level, which is found by adding up
    sources in the order in which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "source")
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(order) - 1) % len(weights))
    zero = F.lit(0.0)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.coalesce(F.sum("limit").over(earlier), zero))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), zero))
        # The level if exactly the earlier sources were full; the true one is the first that this source can still take.
        .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)["level"])
        .withColumn("target", F.least(F.col("limit"), F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def draw(doc_id: str, seed: int) -> Column:
    """A uniform number in (0, 1) that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 12) + 0.5) / float(1 << 52)


def cuts(rows: DataFrame) -> DataFrame:
    """Per source, the slice of ranks in which its remaining words are met, and the words below that slice."""
    upward = Window.partitionBy("source").orderBy("slice")
    slices = (
        rows.where("size > 0").groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("below", F.sum("words").over(upward) - F.col("words"))
    )
    last = F.max(F.when(F.col("below") <= F.col("rest"), F.struct("slice", "below")))
    return slices.groupBy("source").agg(last.alias("cut")).select("source", "cut.slice", "cut.below")


def on_source(rows: DataFrame, sources: DataFrame, columns: list[str]) -> DataFrame:
    """Add columns of the one-row-per-source table; Spark broadcasts it while its file is small."""
    right = sources.select(F.col("source").alias("_source"), *columns)
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix(docs: DataFrame, seed: int = 17, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs`` (doc_id, source, text)."""
    rows = kept(docs.select("doc_id", "source", word_count().alias("size"), draw("doc_id", seed).alias("u")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = kept(target_sizes(sizes, weights, most), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), F.col("ratio") - F.col("whole")))
    ranked = (
        on_source(rows, targets, ["source_size", "target"])
        .withColumn("ratio", ratio)
        .withColumn("whole", F.floor(F.col("ratio") + 1e-9))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("rank", (F.col("u") / (1 - F.col("u"))) / (chance / (1 - chance)))
        .withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * SLICES))
    )
    cut = kept(cuts(ranked), "mix-cuts").withColumnRenamed("slice", "cut")
    placed = on_source(ranked, cut, ["cut", "below"])
    earlier = Window.partitionBy("source", "slice").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("below") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    # A document at the cut is taken if that brings the sum nearer to the target.
    at_cut = placed.where("slice = cut").withColumn("extra", (before + F.col("size") / 2 <= F.col("rest")).cast("int"))
    others = placed.where("slice != cut or cut is null").withColumn("extra", F.coalesce((F.col("slice") < F.col("cut")).cast("int"), F.lit(0)))
    return others.unionByName(at_cut).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("extra")).cast("int").alias("copies")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mixed = mix(load(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
