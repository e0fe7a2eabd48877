"""A Merkle manifest of a dataset: one hash for all rows, and a short proof for each.

Every row is a leaf, the hash of its fields.  The leaves of a group (a source)
are ordered, each run of three becomes the hash of its members, and so on until
one node is left, the group's root.  The groups' roots form a tree of their own
in the same way; its root stands for the whole dataset.  A row's proof is the
list of its siblings on the way up: with it and the root, anyone who holds the
row can check it without the other rows.

The tree is built in aligned blocks of 243 nodes.  A block keeps each level as
one string of concatenated hashes: fixed-width substrings are hashed to the
level above, and the substrings on both sides of a node are its siblings.  The
blocks' last hashes are the nodes of the next round, which has 243 times fewer.
No task holds more than one block of a group, however large the group is.

Nulls are hashed as nulls, and a null group is a group of its own that comes
first.  Rows without an order value come first in their group; rows with the
same one follow each other by their hashes, so equal rows are interchangeable.
A group of one row has that row's hash as its root.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.tables import load
from stockroom.session import kept

#: Children of a node.
RUN = 3
#: Levels that a block climbs in one round.
LEVELS = 5
BLOCK = RUN**LEVELS
#: Characters of a hash.
WIDTH = 64

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def hash_of(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or a dash for null."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return hash_of(*map(part, values))


def numbered(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, key, digest, ...) with their position ``at`` in their tree, from 0, and the tree's ``total``.

    Rows are sorted over ranges of tree and key, so a large tree is spread over
    many tasks; only the number of nodes per tree and range is summed up.
    """
    order = ["tree", "key", "digest"]
    rows = kept(nodes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_n", F.monotonically_increasing_id()), "merkle-order")
    rows = rows.withColumn("_range", F.shiftright("_n", 33))
    runs = rows.groupBy("tree", "_range").agg(F.min("_n").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("_rows").over(tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "_range", (earlier - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("total"))
    return rows.join(runs, ["tree", "_range"]).withColumn("at", F.col("_n") + F.col("_shift")).drop("_n", "_range", "_shift", "key")


def level_above(level: Column) -> Column:
    """The hashes of a level's runs, concatenated."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda r: F.sha2(F.substring(level, r * (RUN * WIDTH) + 1, F.lit(RUN * WIDTH)), 256)), "")


def siblings(level: Column, i: Column) -> Column:
    """The hashes before and after node ``i`` of a level in its run."""
    before = i % RUN
    return F.struct(
        F.substring(level, (i - before) * WIDTH + 1, before * WIDTH).alias("before"),
        F.substring(level, (i + 1) * WIDTH + 1, (RUN - 1 - before) * WIDTH).alias("after"),
    )


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of each round, from the leaves to the trees' roots: (tree, total, at, nodes, level0 to level5, digest).

    Only a tree of a single block ends early, when one node is left.
    """
    largest = nodes.agg(F.max("total")).first()[0] or 0
    rounds = []
    while True:
        members = F.struct("at", *(c for c in nodes.columns if c not in ("tree", "total", "at")))
        block = (F.col("at") / BLOCK).cast("long").alias("block")
        blocks = nodes.groupBy("tree", "total", block).agg(F.sort_array(F.collect_list(members)).alias("nodes")).withColumnRenamed("block", "at")
        blocks = blocks.withColumn("level0", F.array_join("nodes.digest", ""))
        for i in range(LEVELS):
            level = F.col(f"level{i}")
            goes_on = (F.col("total") > BLOCK) | (F.length(level) > WIDTH)
            blocks = blocks.withColumn(f"level{i + 1}", F.when(goes_on, level_above(level)))
        last = F.coalesce(*(F.col(f"level{i}") for i in range(LEVELS, -1, -1)))
        rounds.append(kept(blocks.withColumn("digest", last), "merkle-blocks"))
        if largest <= BLOCK:
            return rounds
        largest = -(-largest // BLOCK)
        nodes = rounds[-1].select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), "at", "digest")


def descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their ``proof``, and the columns of ``above``: (tree, proof, ...), what lies above each tree's root."""
    above, given = above.withColumn("at", F.lit(0).cast("long")), [c for c in above.columns if c not in ("tree", "proof")]
    for blocks in reversed(rounds):

        def with_proof(node: Column, i: Column) -> Column:
            steps = [F.when(F.col(f"level{n + 1}").isNotNull(), siblings(F.col(f"level{n}"), F.floor(i / RUN**n).cast("int"))) for n in range(LEVELS)]
            own = F.filter(F.array(*steps), lambda s: s.isNotNull())
            return F.struct(node.alias("node"), F.concat(own, F.col("proof")).alias("proof"))

        nodes = blocks.drop("digest").join(above, ["tree", "at"]).select("tree", *given, F.inline(F.transform("nodes", with_proof)))
        above = nodes.select("tree", *given, "node.*", "proof")
    return above.drop("at")


def manifest(leaves: DataFrame) -> DataFrame:
    """Leaves (group, key, digest, ...) with the roots of their group and of all, and their proof.

    ``proof`` holds the hashes before and after the node on each level, from
    the leaf to the root of all.  All columns but ``key`` are returned.
    """
    # Strings that sort as the groups do, with null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    rounds = climb(numbered(leaves.withColumn("tree", tree)))
    groups = climb(numbered(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("tree").alias("name"), "digest")))
    top = groups[-1].select("tree", F.filter(F.array(siblings(F.lit(""), F.lit(0))), lambda s: F.lit(False)).alias("proof"), F.col("digest").alias("root"))
    roots = descend(groups, top).select(F.col("name").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return descend(rounds, roots).drop("tree")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, s: hash_of(s["before"], node, s["after"]))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof, from the leaf upwards, each run from left to right."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def without_line_breaks(text: Column) -> Column:
    return F.replace(text, F.lit("\n"), F.lit(""))


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every other one has lost its line breaks.

    Which ones is decided by the parity of the CRC-32 of their id.
    """
    docs = load(spark, root, "documents").select(*FIELDS)
    own = [F.col(c) for c in FIELDS]
    damaged = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), "doc_id", leaf(*own).alias("digest"),
        F.when(damaged, leaf(*own[:-1], without_line_breaks(own[-1]))).alias("damaged"),
    )
    rows = manifest(kept(leaves, "merkle-leaves")).withColumn("folded_root", fold(F.coalesce("damaged", "digest"), F.col("proof")))
    return rows.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
