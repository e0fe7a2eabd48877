"""Near duplicates by SimHash fingerprints, found with pivot distance tables.

A fingerprint has 64 bits; bit b is set when more than half of the text's
word shingles have it set in their hash.  Texts are linked when their
fingerprints differ in at most ``max_bits`` (3) bits, and linked texts form
components.

Candidates: split 64 bits into four bands and two fingerprints with at most
three differing bits agree on a whole band; split the other bits again and
they agree on a second one.  Fingerprints are dealt out by such pairs of
bands, 28 equal bits.  Inside a bucket every fingerprint has a table of its
Hamming distances to fixed reference fingerprints (pivots).  By the triangle
inequality a pair is discarded when any of these distances differs by more
than ``max_bits``; survivors are verified bit by bit.  Equal fingerprints are
merged beforehand, a bucket emits at most one link for each member, and a
bucket with more than ``run_limit`` members is dealt out again on more bits
instead of being gathered, so no link is lost and no task holds a large group.

Null and empty texts have fingerprint zero and are linked like any other.
Rows with a null id keep their fingerprint and get the component of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.operators.components import components
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

BANDS = 4
#: From this many rounds of dealing out, at most 15 bits are free and a bucket holds 32,768 members at most.
LAST_ROUND = 5


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) words' shingles; zero without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    spans = map(slice, starts[:n], (e - 1 for e in ends[min(shingle, len(words)) - 1 :]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 255 * 64):
        votes += bit_counts(hashes[at : at + 255 * 64])
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set; eight bits are counted at once in the bytes of a sum of 255 terms."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, "<u8")
    padded[: len(hashes)] = hashes
    lanes = padded >> np.arange(8, dtype="<u8")[:, None] & np.uint64(0x0101010101010101)
    sums = lanes.reshape(8, -1, 255).sum(axis=2, dtype="<u8").view(np.uint8).reshape(8, -1, 8)
    return sums.sum(axis=1, dtype=np.int64).T.ravel()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fp) with the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", run(text_or_empty()).alias("fp"))


def parts(equal: int) -> list[int]:
    """The masks that divide the bits outside ``equal`` into four bands, each joined with ``equal``."""
    free = [b for b in range(64) if not equal >> b & 1]
    cuts = [len(free) * i // BANDS for i in range(BANDS + 1)]
    return [equal | sum(1 << b for b in free[a:z]) for a, z in zip(cuts, cuts[1:])]


def masks(rounds: int) -> list[int]:
    """Every mask of bits that must agree after so many rounds, by bucket kind."""
    out = [0]
    for _ in range(rounds):
        out = [m for equal in out for m in parts(equal)]
    return out


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def deal(rows: DataFrame, rounds: int, more: int) -> DataFrame:
    """Give rows (kind, fp, node) their bucket kinds ``more`` rounds further on, and the bucket's key."""
    width = BANDS**more
    table = F.array(*(F.lit(signed(m)) for m in masks(rounds + more)))
    return (
        rows.select("fp", "node", F.explode(F.sequence(F.col("kind") * width, F.col("kind") * width + width - 1)).alias("kind"))
        .withColumn("key", F.xxhash64("kind", F.col("fp").bitwiseAND(F.get(table, F.col("kind")))))
    )


def pivot_table(fps: np.ndarray, n_pivots: int, seed: int = 5) -> np.ndarray:
    """Hamming distances of every fingerprint to fixed reference fingerprints."""
    pivots = np.random.default_rng(seed).integers(0, 1 << 64, n_pivots, np.uint64)
    return np.bitwise_count(fps[:, None] ^ pivots[None, :]).astype(np.int8)


def link_runs(keys: np.ndarray, fps: np.ndarray, nodes: np.ndarray, max_bits: int, n_pivots: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of each run of equal keys: one for each member at most."""
    n = len(keys)
    root = np.arange(n)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    table = None
    alive, step = np.arange(n - 1), 1
    out: list[tuple[int, int]] = []
    while len(alive := alive[alive + step < n]) and len(alive := alive[keys[alive] == keys[alive + step]]):
        if table is None:
            table = pivot_table(fps, n_pivots)
        other = alive + step
        near = np.ones(len(alive), bool)
        for p in range(n_pivots):
            near[near] = np.abs(table[alive[near], p] - table[other[near], p]) <= max_bits
        a, b = alive[near], other[near]
        close = np.bitwise_count(fps[a] ^ fps[b]) <= max_bits
        a, b = a[close], b[close]
        apart = root[a] != root[b]
        joined = False
        for i, j in zip(a[apart].tolist(), b[apart].tolist()):
            x, y = find(i), find(j)
            if x != y:
                root[max(x, y)] = min(x, y)
                out.append((i, j))
                joined = True
        if joined:
            while (root != root[root]).any():
                root = root[root]
        step += 1
    pairs = np.array(out, int).reshape(-1, 2)
    return nodes[pairs[:, 0]], nodes[pairs[:, 1]]


def bucket_links(dealt: DataFrame, max_bits: int, n_pivots: int, run_limit: int | None) -> DataFrame:
    """Links (a, b), and the members of buckets over the limit as (kind, fp, node)."""

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, hot = None, None
        for b in batches:
            if hot is not None and len(b):
                same = b.key.to_numpy() == hot
                if same.any():
                    yield b[same][["kind", "fp", "node"]].assign(a=None, b=None)
                    b = b[~same]
            if not len(b):
                continue
            b = b if held is None else pd.concat([held, b], ignore_index=True)
            keys = b.key.to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield from linked(b[:cut])
            held = b[cut:]
            if run_limit and len(held) > run_limit:
                hot = keys[-1]
                yield held[["kind", "fp", "node"]].assign(a=None, b=None)
                held = None
        if held is not None:
            yield from linked(held)

    def linked(b: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(b) > 1:
            a, z = link_runs(b.key.to_numpy(), b.fp.to_numpy().view(np.uint64), b.node.to_numpy(), max_bits, n_pivots)
            if len(a):
                yield pd.DataFrame({"kind": None, "fp": None, "node": None, "a": a, "b": z})

    return (
        dealt.repartition("key").sortWithinPartitions("key")
        .mapInPandas(sweep, "kind int, fp long, node long, a long, b long")
    )


def links(nodes: DataFrame, max_bits: int = 3, n_pivots: int = 8, run_limit: int = 4096) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints (fp, node) within ``max_bits``."""
    if not 0 <= max_bits < BANDS:
        raise ValueError(f"max_bits must be 0 to {BANDS - 1}")
    rounds, rows, found = 2, deal(nodes.withColumn("kind", F.lit(0)), 0, 2), []
    while True:
        last = rounds == LAST_ROUND
        out = kept(bucket_links(rows, max_bits, n_pivots, None if last else run_limit), "simhash-links")
        found.append(out.where("a is not null").select("a", "b"))
        hot = out.where("a is null").select("kind", "fp", "node")
        if last or hot.isEmpty():
            break
        rows, rounds = deal(hot, rounds, 1), rounds + 1
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fp, component_id) for every row; the component is its smallest reachable doc_id."""
    prints = kept(fingerprints(docs, shingle), "simhash-fingerprints")
    nodes = kept(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "simhash-nodes")
    joined = components(links(nodes.where("node is not null"), max_bits))
    roots = nodes.join(joined, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(roots, "fp", "left").select("doc_id", "fp", "component_id")


def as_hex(fp: Column) -> Column:
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(load(spark, root, "documents"))
    return found.select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")
