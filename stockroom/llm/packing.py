"""Packing documents into training sequences of equal length.

Each document becomes its token ids and an end mark.  Long documents are cut
into full sequences; what remains of them, and all shorter ones, is dealt into
random groups, and each group is packed on its own by first fit decreasing: the
longest piece first, each into the first sequence with room for it.  That
sequence is found in a tournament tree, where every node holds the most room
that a sequence below it has left.

Documents may be cut, so gaps that first fit leaves are filled with pieces of
the emptiest sequences, which disappear.  What a group's last sequence holds is
cut at powers of two: sequences of such a length need no padding.

Null and empty texts are documents that consist of the end mark alone.  Rows
without an id and repeated rows are packed like any others.  An empty table
gives no rows.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockroom.llm.bpe import printable_bytes
from stockroom.llm.tables import load, text_or_empty
from stockroom.session import ship_by_value

ship_by_value(__name__)

LENGTH = 2048
END = 1
#: Characters of text in a group of documents, on average.
GROUP_CHARS = 1 << 21
#: Longer words are not remembered, and no more than this many at once.
LONG_WORD, REMEMBERED = 60, 500_000
#: Small letters before this one are their own normal form.
PLAIN_BELOW = "\u0250"
#: How byte-level vocabularies write the bytes of a word.
PRINTED = {byte: ord(c) for c, byte in printable_bytes().items()}
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def simpler(word: str) -> tuple[str, str]:
    """Two words that have the same ids together: the tokenizer lowers letters and parts them from punctuation."""
    stem = word.rstrip(".,;:!?")
    if not stem.isalpha():
        return word, ""
    return (stem[0].lower() + stem[1:] if "A" <= stem[0] <= "Z" else stem), word[len(stem) :]


class Words(dict):
    """Token ids, as bytes, of what stands between two spaces; the tokenizer never joins such words.

    When it is full, the words are set aside, and those that are met again return.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.aside = tokenizer, tokenizer.model, {}
        self.kind, self.code = ("<u2", "H") if tokenizer.get_vocab_size() <= 1 << 16 else ("<u4", "I")

    def __missing__(self, word: str) -> bytes:
        return self.encoded([word])[0]

    def merged(self, word: str) -> bytes:
        """Ids of a word of plain small letters, which needn't be normalised or split: the tokenizer's model alone gives them."""
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(PRINTED)
        return array(self.code, [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def encoded(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids, of = np.array(found.ids, self.kind), np.array(found.word_ids, np.int64)
        ends, all_ids = (np.searchsorted(of, np.arange(len(words) + 1)) * ids.itemsize).tolist(), ids.tobytes()
        return [all_ids[a:b] for a, b in zip(ends, ends[1:])]

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED:
            self.aside = dict(self)
            self.clear()
        new = [w for w in words if w not in self and len(w) <= LONG_WORD]
        if self.aside:
            self.update((w, self.aside[w]) for w in new if w in self.aside)
            new = [w for w in new if w not in self]
        # Most words are plain already; the others are put together from simpler ones.
        plain = {w for w in new if w.isalpha() and w.islower()}
        forms = {w: simpler(w) for w in new if w not in plain}
        parts = {p for form in forms.values() for p in form if p not in self}
        plain.update(p for p in parts if p.isalpha() and p.islower())
        bare = [p for p in plain if p.isascii() or max(p) < PLAIN_BELOW]
        self.update((p, self.merged(p)) for p in bare)
        others = [*(plain | parts).difference(bare)]
        self.update(zip(others, self.encoded(others)))
        self.update((w, self[a] + self[b]) for w, (a, b) in forms.items() if b or w != a)

    def pieces(self, texts: list[str]) -> list[list[bytes]]:
        """Each document's ids with the end mark, cut into full sequences and a rest."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        self.learn(set().union(*split))
        end = np.array(END, self.kind).tobytes()
        step, out = LENGTH * len(end), []
        for words in split:
            ids = b"".join(map(self.__getitem__, words)) + end
            out.append([ids[i : i + step] for i in range(0, len(ids), step)])
        return out


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, doc_tokens, start, ids): the pieces of every document, at most one sequence long."""
    with open(path, encoding="utf-8") as f:
        # One tokenizer file: its size is fixed.  A worker keeps the words that it adds from task to task.
        shared = docs.sparkSession.sparkContext.broadcast({"file": f.read()})

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if "words" not in kept:
            kept["words"] = Words(Tokenizer.from_str(kept["file"]))
        for texts in batches:
            for i in range(0, len(texts), 500):
                yield pd.Series(kept["words"].pieces(texts.iloc[i : i + 500].tolist()), dtype=object)

    wide = np.dtype(Words(Tokenizer.from_file(path)).kind).itemsize
    rows = docs.select("doc_id", cut(text_or_empty()).alias("pieces"))
    last = F.octet_length(F.element_at("pieces", -1)) / wide
    rows = rows.withColumn("doc_tokens", ((F.size("pieces") - 1) * LENGTH + last).cast("long"))
    # Every document has a piece; the outer form only keeps Spark from testing that, which would encode all texts again.
    rows = rows.select("doc_id", "doc_tokens", F.posexplode_outer("pieces").alias("at", "ids"))
    return rows.select("doc_id", "doc_tokens", (F.col("at").cast("long") * LENGTH).alias("start"), "ids", F.lit(wide).alias("wide"))


def first_fit(sizes: list[int], length: int = LENGTH) -> list[list[int]]:
    """Sequences as lists of piece numbers: longest piece first, each into the first sequence with room."""
    # Two neighbouring sequences hold more than one length together, which bounds their number.
    leaves = 1 << (2 * sum(sizes) // length + 1).bit_length()
    room = [length] * (2 * leaves)
    sequences: list[list[int]] = [[] for _ in range(leaves)]
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[piece], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        sequences[node - leaves].append(piece)
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return [s for s in sequences if s]


def without_gaps(sequences: list[list[int]], sizes: list[int], length: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of (piece, start, length) that are full or have a power of two as their length."""
    cut = [[(p, 0, sizes[p]) for p in s] for s in sequences]
    cut.sort(key=lambda s: -sum(n for *_, n in s))
    at = next((i for i, s in enumerate(cut) if sum(n for *_, n in s) < length), len(cut))
    done, open_ = cut[:at], cut[at:]
    free = [length - sum(n for *_, n in s) for s in open_]
    first = 0
    while first < len(open_) - 1:
        giver = open_[-1]
        piece, start, size = giver.pop()
        moved = min(size, free[first])
        open_[first].append((piece, start, moved))
        if moved < size:
            giver.append((piece, start + moved, size - moved))
        free[first] -= moved
        if not giver:
            open_.pop()
        if not free[first]:
            first += 1
    return done + open_[:first] + [part for s in open_[first:] for part in at_powers(s)]


def at_powers(sequence: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """A sequence cut into several, the longest first, whose lengths are powers of two."""
    out, left = [], sequence[::-1]
    total = sum(n for *_, n in sequence)
    while total:
        room = 1 << total.bit_length() - 1
        total -= room
        out.append([])
        while room:
            piece, start, size = left.pop()
            taken = min(size, room)
            out[-1].append((piece, start, taken))
            room -= taken
            if taken < size:
                left.append((piece, start + taken, size - taken))
    return out


def pack_group(pieces: pa.Table) -> pa.Table:
    """The sequences of one group, one row for each piece."""
    ids, kind = pieces["ids"].to_pylist(), f"<u{pieces['wide'][0]}"
    ids = [np.frombuffer(i, kind) for i in ids]
    sizes = [*map(len, ids)]
    first = pieces["part"][0].as_py() << 32
    rows, starts, lengths, numbers, offsets, parts = [], [], [], [], [], []
    for number, sequence in enumerate(without_gaps(first_fit(sizes), sizes)):
        offset = 0
        for piece, start, length in sequence:
            rows.append(piece)
            starts.append(start)
            lengths.append(length)
            numbers.append(first + number)
            offsets.append(offset)
            parts.append(ids[piece][start : start + length].astype("<u4").tobytes())
            offset += length
    taken = pieces.take(pa.array(rows, pa.int64()))
    starts = np.array(starts, np.int64) + taken["start"].to_numpy()
    columns = [taken["doc_id"], starts, lengths, taken["doc_tokens"], numbers, offsets, pa.array(parts, pa.binary())]
    return pa.table(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack(docs: DataFrame, path: str, group_chars: int = GROUP_CHARS, seed: int = 5) -> DataFrame:
    """Pieces of documents with their place in a sequence; ``ids`` are unsigned 32-bit numbers, lowest byte first."""
    size = docs.agg(F.sum(F.length(text_or_empty()) + 1)).first()[0] or 0
    groups = max(1, math.ceil(size / group_chars))
    dealt = tokenized(docs, path).withColumn("part", F.floor(F.rand(seed) * groups))
    return dealt.groupBy("part").applyInArrow(pack_group, PIECES)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece."""
    return pack(load(spark, root, "documents"), tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
