"""Byte-pair encoding and decoding with a public tokenizer file.

A text is split into words by the tokenizer's pattern.  The bytes of a word
form a doubly linked list of symbols; a priority queue holds the merge rank of
every adjacent pair.  The best pair is merged, its neighbours enter the queue
with their new ranks, and entries whose symbols have changed since are skipped.
Decoding concatenates the vocabulary's byte strings.

The results equal those of the ``tokenizers`` library for a byte-level file
(no normaliser, no special tokens added; a special token's own string in a text
becomes its id).  Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import ship_by_value

ship_by_value(__name__)

#: The split pattern of byte-level vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Distinct words that a task remembers before it starts afresh, and the longest of them in characters.
REMEMBERED, LONG_WORD = 700_000, 100
#: Texts whose ids and decoded strings a task holds at once.
ROWS_AT_ONCE = 250


@dataclass
class Vocabulary:
    """Merge ranks by pair of ids, the merged id by rank, the bytes of every id, and the special strings."""

    ranks: dict[tuple[int, int], int]
    merged: list[int]
    strings: list[bytes]
    of_byte: list[int]
    special: dict[str, int]


def printable_bytes() -> dict[str, int]:
    """Byte-level files write each byte as a printable character; the others follow from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        data = json.load(f)
    ids, to_byte = data["model"]["vocab"], printable_bytes()
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    strings = [b""] * (1 + max([*ids.values(), *special.values()]))
    for word, i in ids.items():
        strings[i] = bytes(to_byte.get(c, 0) for c in word)
    for word, i in special.items():
        strings[i] = word.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
    ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
    of_byte = [0] * 256
    for c, b in to_byte.items():
        of_byte[b] = ids[c]
    return Vocabulary(ranks, [ids[a + b] for a, b in pairs], strings, of_byte, special)


def merge_word(word: str, vocabulary: Vocabulary) -> list[int]:
    """Ids of one word."""
    rank_of, merged = vocabulary.ranks.get, vocabulary.merged
    symbols = [*map(vocabulary.of_byte.__getitem__, word.encode("utf-8", "replace"))]
    n = len(symbols)
    if n == 1:
        return symbols
    after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
    # A queue entry is one number: the rank above the position of the pair's left symbol.
    queue = [rank << 32 | at for at, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        at = entry & 0xFFFFFFFF
        other = after[at]
        if other >= n or rank_of((symbols[at], symbols[other])) != entry >> 32:
            continue  # stale: one of the two has been merged since
        symbols[at] = new = merged[entry >> 32]
        symbols[other] = -1
        after[at] = following = after[other]
        if following < n:
            before[following] = at
            if (rank := rank_of((new, symbols[following]))) is not None:
                heappush(queue, rank << 32 | at)
        if (previous := before[at]) >= 0 and (rank := rank_of((symbols[previous], new))) is not None:
            heappush(queue, rank << 32 | previous)
    return [s for s in symbols if s >= 0]


class Encoder(dict):
    """Encodes texts; remembers the ids (32 bits each) of the words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.pattern = regex.compile(WORDS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def __missing__(self, word: str) -> bytes:
        ids = np.array(merge_word(word, self.vocabulary), "<i4").tobytes()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def words(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pattern.findall(text)))

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        if self.special is None or not any(s in text for s in self.vocabulary.special):
            return np.frombuffer(self.words(text), "<i4")
        pieces = self.special.split(text)
        pieces[::2] = map(self.words, pieces[::2])
        pieces[1::2] = (np.array(self.vocabulary.special[p], "<i4").tobytes() for p in pieces[1::2])
        return np.frombuffer(b"".join(pieces), "<i4")


def small(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in smaller batches, which bound a task's memory."""
    for rows in batches:
        yield from (rows.iloc[i : i + ROWS_AT_ONCE] for i in range(0, len(rows), ROWS_AT_ONCE))


def shared_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file's contents as plain dictionaries and lists, which workers can read without this package."""
    # One tokenizer file: its size is fixed.
    return spark.sparkContext.broadcast({"vocabulary": vars(read_vocabulary(path))})


def worker_encoder(shared: Broadcast) -> Encoder:
    """The worker's encoder, kept beside the vocabulary with the words it remembers, from task to task."""
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = Encoder(Vocabulary(**kept["vocabulary"]))
    return kept["encoder"]


def encoder(spark: SparkSession, path: str):
    """Column functions (encode, decode): text to an array of ids and back."""
    shared = shared_vocabulary(spark, path)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = worker_encoder(shared)
        for texts in small(batches):
            yield pd.Series([words.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        strings = np.array(shared.value["vocabulary"]["strings"], object)
        for rows in small(batches):
            yield pd.Series([b"".join(strings[ids].tolist()).decode("utf-8", "replace") for ids in rows], dtype=object)

    return encode, decode


def round_trip(spark: SparkSession, path: str):
    """Column function: text to a struct of its ids and the text decoded from them, in one pass."""
    shared = shared_vocabulary(spark, path)

    @F.pandas_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, strings = worker_encoder(shared), np.array(shared.value["vocabulary"]["strings"], object)
        for texts in small(batches):
            ids = [words.encode(t or "") for t in texts]
            decoded = [b"".join(strings[i].tolist()).decode("utf-8", "replace") for i in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return run


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row."""
    run = round_trip(docs.sparkSession, path)
    return docs.select("doc_id", run(text_or_empty()).alias("t")).select("doc_id", "t.ids", "t.decoded")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    rows = encode_documents(load(spark, root, "documents"), tokenizer_file())
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )
