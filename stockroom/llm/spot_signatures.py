"""Document fingerprints from spot signatures.

Common words (articles, prepositions, forms of "be") run evenly through prose
and are rare in menus and lists.  Each is an anchor; the chain of content words
that follow it is a spot signature.  A text's fingerprint is the set of its
signatures, each hashed to eight hexadecimal digits, in ascending order, so
equal texts have equal fingerprints and likeness is the Jaccard index of sets.

To find near duplicates, texts are partitioned by the number of signatures:
two sets can reach a likeness t only if the smaller has at least t times the
size of the larger, so a text meets its own partition and the next.  Within
these, candidates share one of the rarest signatures of a set that must then
overlap, and the Jaccard index is pruned by set sizes before it is computed.

Null texts count as empty and have an empty fingerprint.  A text without any
anchor uses all of its words as anchors.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import kept

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with"
    " auf das dem den der des die ein eine in ist mit sich und von zu"
    " au avec dans de des du en est et la le les par pas pour que qui sur un une"
    " con de del el en es la las lo los no para por que se un una y"
).split()
ANCHOR = "\x01"
BUCKET_ROWS = 2_000
MOST_BUCKETS = 4096


def with_signatures(rows: DataFrame, columns: dict[str, str], chain: int = 2) -> DataFrame:
    """Add, for each text column, the sorted set of its hashed signatures: ``chain`` content words after each anchor.

    Every step is a column of its own, as an expression that is used twice would be evaluated twice.
    """

    def step(name: str, make) -> None:
        nonlocal rows
        rows = rows.withColumns({f"_{name}_{out}": make(out) for out in columns.values()})

    def at(name: str, out: str) -> Column:
        return F.col(f"_{name}_{out}")

    texts = {out: text for text, out in columns.items()}
    step("content", lambda out: content_words(F.col(texts[out])))
    follow = "content"
    for i in range(1, chain):
        step(f"follow{i}", lambda out: F.zip_with(at(follow, out), F.slice(at("content", out), i + 1, F.size(at("content", out))), lambda a, b: F.concat_ws(" ", a, b)))
        follow = f"follow{i}"
    step("anchored", lambda out: F.filter(at(follow, out), lambda s: F.startswith(s, F.lit(ANCHOR))))
    step("spots", lambda out: F.when(F.size(at("anchored", out)) > 0, at("anchored", out)).otherwise(F.filter(at(follow, out), lambda s: s != "")))
    rows = rows.withColumns({out: F.sort_array(F.array_distinct(F.transform(at("spots", out), hashed))) for out in texts})
    return rows.select([c for c in rows.columns if not c.startswith("_")])


def content_words(text: Column) -> Column:
    """All words that are no anchors; one that follows an anchor has a mark in front."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    marked = F.transform(words, lambda w: F.when(w.isin(*ANCHORS), F.lit(ANCHOR)).otherwise(F.concat(w, F.lit(" "))))
    return F.split(F.trim(F.array_join(marked, "")), " ")


def hashed(spot: Column) -> Column:
    return F.xxhash64(F.replace(spot, F.lit(ANCHOR), F.lit(""))).bitwiseAND(0xFFFFFFFF)


def fingerprint(signature: Column) -> Column:
    """A set of signatures as text, eight digits each."""
    return F.lower(F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 8, "0")), ""))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard index of two signature sets (1 for two empty ones); 0 without counting if sizes rule out ``least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text beside that of the next smaller doc_id; the smallest is followed by the largest.

    Rows without an id come after the smallest, in an order given by their
    texts.  Rows with one id follow each other in any order.

    Rows are dealt into ranges of ids, and the largest id of each range also
    goes to the range above, so one shuffle of the texts suffices.
    """
    without_id = F.lit(-1 << 63) + F.shiftrightunsigned(F.xxhash64(text_or_empty()), 2)
    docs = docs.select("doc_id", text_or_empty().alias("text"), F.coalesce("doc_id", without_id).alias("at"))
    n = min(MOST_BUCKETS, 1 + docs.count() // BUCKET_ROWS)
    shares = F.array(*(F.lit((i + 1) / n) for i in range(n)))
    bounds = docs.agg(F.percentile_approx("at", shares, 10_000).alias("b"), F.max("at").alias("top")).first()
    if bounds.top is None:
        return docs.drop("at").withColumn("next_text", F.col("text"))
    tops = sorted({*(bounds.b or ()), bounds.top})
    table = F.array(*(F.lit(b).cast("long") for b in tops))
    own = F.size(F.filter(table, lambda b: b < F.col("at")))
    above = F.when(F.array_contains(table, F.col("at")), F.array(own, (own + 1) % len(tops))).otherwise(F.array(own))
    dealt = docs.select("doc_id", "text", "at", F.posexplode(above).alias("guest", "range"))
    # A guest from the range below is the smallest there; the lowest range is visited by the largest id.
    order = Window.partitionBy("range").orderBy("guest", F.desc("at"))
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("guest = 0").select("doc_id", "text", "next_text")


def half_replaced(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as much of the other's beginning."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def near_duplicates(docs: DataFrame, least: float = 0.8, chain: int = 2) -> DataFrame:
    """(doc_id, other_id, likeness) between fingerprints that reach ``least``, and of each copy to the smallest id of its fingerprint."""
    texts = docs.where("doc_id is not null").select("doc_id", text_or_empty().alias("text"))
    rows = kept(with_signatures(texts, {"text": "s"}, chain).select("doc_id", "s"), "spots")
    sets = kept(rows.groupBy("s").agg(F.min("doc_id").alias("doc_id")), "spot-sets")
    copies = rows.join(sets.withColumnRenamed("doc_id", "other_id"), "s").where("doc_id != other_id").select("doc_id", "other_id", F.lit(1.0).alias("likeness"))
    sets = sets.where("size(s) > 0").withColumn("size", F.size("s"))
    use = F.explode("s").alias("spot")
    frequency = sets.select(use).groupBy("spot").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("doc_id").orderBy("n", "spot")
    # Two sets that are alike enough share one of the first size - ceil(least * size) + 1 signatures, rarest first.
    prefix = (
        sets.select("doc_id", "size", use).join(frequency, "spot").withColumn("at", F.row_number().over(rarest))
        .where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1)
        .withColumn("part", F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(1 / least)) + 1e-9))
    )
    a = prefix.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), "spot", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    b = prefix.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), "spot", "part")
    near = F.expr(f"size_a < size_b or size_a = size_b and a < b") & (F.col("size_a") >= F.col("size_b") * least - 1e-9)
    pairs = a.join(b, ["spot", "part"]).where(near).select("a", "b").distinct()
    found = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("s").alias("s_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("s").alias("s_b")), "b")
        .select(F.greatest("a", "b").alias("doc_id"), F.least("a", "b").alias("other_id"), likeness(F.col("s_a"), F.col("s_b"), least).alias("likeness"))
    )
    return found.where(F.col("likeness") >= least - 1e-9).union(copies)


def compare_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness and that to the next document."""
    rows = with_next(load(spark, root, "documents")).withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    rows = with_signatures(rows, {"text": "own", "edited": "changed", "next_text": "following"}).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "own", "changed", "following",
    )
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
