"""Removal of personal data, and of terms that give it away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found
by pattern.  A word can disclose one too: a term that occurs almost only in
documents with one identifier tells a reader whom a text is about even after
the identifier is gone.  The operator counts, over the whole corpus, how many
documents contain each term together with each identifier, however far apart,
and how many contain the term at all.  Words of any length are terms.
The share of a term's documents that go with the identifier is the probability
that the term reveals it; its logarithm against the identifier's own share of
all documents is the information gained in bits.  Terms over the thresholds
are generalised to a placeholder, and those that all but name the identifier
are removed.

Exact copies of a text are one piece of evidence, not many.  Null texts
count as empty.  Documents with a null id have their identifiers found but add
no evidence.  Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import kept

KINDS = ("email", "ip", "card", "phone")
#: A pattern starts where a run of its characters starts, or where the last match ended; possessive
#: quantifiers keep long runs linear.  Neither changes what matches.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MARK = "\x01"
TERM = r"\p{L}+"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""

    def add(total: Column, i: Column) -> Column:
        d = F.substring(number, -i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 1, d).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def is_identifier(kind: str, match: Column) -> Column:
    if kind == "ip":
        return ~F.exists(F.split(match, r"\."), lambda p: ~F.ltrim(p, F.lit("0")).rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        number = digits(match)
        return F.length(number).between(12, 19) & luhn(number)
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column | str, kind: Column | str, order: int) -> Column:
    """Array of (start, order, kind, end, value) for each match of a pattern, positions in code points."""
    pattern, kind = (F.lit(x) if isinstance(x, str) else x for x in (pattern, kind))
    pieces = F.split(F.regexp_replace(F.replace(text, F.lit(MARK), F.lit("\x02")), pattern, F.lit(f"{MARK}$0{MARK}")), MARK, -1)
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        found = F.struct(state["at"].alias("start"), F.lit(order).alias("order"), kind.alias("kind"), end.alias("end"), piece.alias("value"))
        return F.struct(
            end.alias("at"),
            (~state["inside"]).alias("inside"),
            F.when(state["inside"], F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), nothing.alias("found"))
    return F.when(F.size(pieces) > 1, F.aggregate(pieces, start, add)["found"]).otherwise(nothing)


def identifiers(text: Column) -> Column:
    """All direct identifiers of a text, by start and then by kind as listed."""
    hints = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    has_digit = text.rlike("[0-9]")
    nothing = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")

    def of_kind(order: int, kind: str) -> Column:
        found = F.filter(matches(text, PATTERNS[kind], kind, order), lambda m: is_identifier(kind, m["value"]))
        return F.when(hints.get(kind, has_digit), found).otherwise(nothing)

    return F.array_sort(F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS))))


def with_terms(rows: DataFrame) -> DataFrame:
    """(doc_id, copy, identifiers, terms) of every row: the distinct words outside its identifiers; ``copy`` is equal for equal texts."""
    spots = F.col("spots")
    outside = F.when(F.size(spots) > 0, replaced(F.col("text"), spots, lambda s: F.lit(" "))).otherwise(F.col("text"))
    return rows.select(
        "doc_id",
        F.xxhash64(F.lower("text")).alias("copy"),
        F.array_distinct(F.transform(spots, lambda s: F.xxhash64(F.lower(s["value"])))).alias("identifiers"),
        F.array_distinct(F.regexp_extract_all(F.lower(outside), F.lit(TERM), F.lit(0))).alias("terms"),
    )


def revealing_terms(
    words: DataFrame, min_texts: int = 3, generalise_at: float = 0.5, remove_at: float = 0.9, min_bits: float = 3.0,
) -> DataFrame:
    """(term, remove) for the terms that disclose an identifier, measured over all rows of ``with_terms``."""
    texts = (
        words.where("doc_id is not null and size(identifiers) > 0").groupBy("copy")
        .agg(F.count("*").alias("n"), F.first("identifiers").alias("identifiers"), F.first("terms").alias("terms"))
    )
    texts = kept(texts, "disclosure-texts")
    held = texts.select("copy", "n", F.explode("identifiers").alias("identifier"))
    # An identifier in fewer texts can't reach min_texts with any term.
    shared = (
        held.groupBy("identifier")
        .agg(F.sum("n").alias("own"), F.count("*").alias("texts"), F.sum(F.col("copy").cast("decimal(38,0)")).alias("where"))
        .where(F.col("texts") >= min_texts)
    )
    # Identifiers of the same texts go with the same terms, so they are counted once.
    sets = held.join(shared, "identifier").select("copy", "own", "where").distinct()
    pairs = (
        texts.join(sets, "copy").select("own", "where", "n", F.explode("terms").alias("term"))
        .groupBy("own", "where", "term").agg(F.sum("n").alias("together"), F.count("*").alias("texts"))
        .where(F.col("texts") >= min_texts)
    )
    pairs = kept(pairs, "disclosure-pairs")
    if pairs.isEmpty():
        return pairs.select("term", F.lit(False).alias("remove"))
    # Counted before any join: a common word is one row of each task, however many documents hold it.
    counts = words.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    posterior = F.col("together") / F.col("documents")
    bits = F.log2(posterior * F.lit(float(words.count())) / F.col("own"))
    return (
        pairs.join(counts, "term").where((posterior >= generalise_at) & (bits >= min_bits))
        .groupBy("term").agg((F.max(posterior) >= remove_at).alias("remove"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, text, spots) for every row, ``spots`` an array of (start, order, kind, end, value).

    Kinds are those of ``KINDS``, then ``term`` (to be generalised) and
    ``name`` (to be removed) for disclosing terms.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    rows = docs.withColumn("spots", identifiers(F.col("text")))
    words = kept(with_terms(rows), "disclosure-words")
    terms = kept(revealing_terms(words), "disclosure-terms")
    if terms.isEmpty():
        return rows
    found = (
        words.select("doc_id", F.explode("terms").alias("term")).join(terms, "term").distinct().groupBy("doc_id", "remove")
        .agg(F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})")).alias("pattern"))
        .groupBy("doc_id").agg(F.max(F.when(~F.col("remove"), F.col("pattern"))).alias("general"), F.max(F.when(F.col("remove"), F.col("pattern"))).alias("removed"))
    )
    found = kept(found, "disclosure-patterns")
    more = [
        F.when(F.col(c).isNotNull(), matches(F.col("text"), F.col(c), kind, len(KINDS) + i)).otherwise(F.array().cast(rows.schema["spots"].dataType))
        for i, (c, kind) in enumerate((("general", "term"), ("removed", "name")))
    ]
    return rows.join(found, "doc_id", "left").withColumn("spots", F.array_sort(F.concat("spots", *more))).select("doc_id", "text", "spots")


def replaced(text: Column, spots: Column, new: Callable[[Column], Column]) -> Column:
    """The text with ``new(spot)`` in place of each spot; one that begins inside an earlier spot goes with that."""

    def add(state: Column, s: Column) -> Column:
        free = s["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(free, F.concat(state["out"], before, new(s))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spots, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def sanitised(text: str = "text", spots: str = "spots") -> Column:
    """The text with identifiers and general terms replaced by their kind, and naming terms removed."""

    def new(s: Column) -> Column:
        return F.when(s["kind"] == "name", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))

    return replaced(F.col(text), F.col(spots), new)


def joined(spots: Column) -> Column:
    return F.array_join(F.transform(spots, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spots: Column, kind: str) -> Column:
    return F.size(F.filter(spots, lambda s: s["kind"] == kind)).cast("long")


def locate_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data and disclosing terms in every document."""
    rows = find_personal_data(load(spark, root, "documents"))
    spots = F.col("spots")
    return rows.select(
        "doc_id",
        *(count_of(spots, k).alias(f"n_{k}") for k in KINDS),
        F.sha2(joined(F.filter(spots, lambda s: s["order"] < len(KINDS))).cast("binary"), 256).alias("base_sha256"),
        joined(spots).alias("spans"),
    )
