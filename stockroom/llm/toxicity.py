"""Toxicity scores from a small recurrent network over words and their letters.

A word enters as the sum of learned vectors for every four letters in a row (a
shorter word has one of its own), so unseen forms of a known stem and compounds
with a known word are recognised.  Words end at white space and
punctuation; long ones are read in overlapping pieces.  A gated
recurrent network reads each window of words in both directions, and attention
pools the states of the window into one score.  Windows overlap and cover the
whole text; a text is as toxic as its most toxic window.

The network is trained in numpy on a bounded, balanced sample of labelled rows.
Only texts carry labels, not windows, so each pass learns from the windows
that the network finds most toxic, and from others of clean texts.

Null texts count as empty and are scored as one window without words.  Labels
that are null or name no document are ignored.  Without labels of both classes
every score is 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import fold, load, text_or_empty
from stockroom.session import ship_by_value

ship_by_value(__name__)

TOXIC_AT = 0.7
WINDOW, STRIDE = 32, 28
HIDDEN, EMBEDDED, ROWS = 8, 12, 1 << 18
#: Letters of a word that are read at once; longer words are read in pieces that start every half of it.
PIECE = 16
#: A word's vector comes from each run of GRAM letters; that of a shorter word from all of it.
GRAM = 4
FORMS = PIECE - GRAM + 1
#: What the vectors of a word's forms are divided by.
SCALE = np.float32(2)
WORD = re.compile(r"[^\s.,;:!?\"'()\[\]{}<>«»‹›“”„‘’‚`´¿¡*#%&$_|/\\=+@~^…·–—。、，！？；：「」『』（）-]+")
#: Windows that are scored at once, and distinct words that a task remembers.
AT_ONCE, REMEMBERED = 4096, 300_000
#: Texts of the sample in which a word or stem must occur to be learned.
SEEN_IN = 3


def forms(words: list[str]) -> np.ndarray:
    """Rows of the embedding table for each word and its letters; row 0 is for no word or no letters."""
    letters = np.array(words, f"U{PIECE}").view(np.uint32).reshape(-1, PIECE).astype(np.uint64)
    odd = np.random.default_rng(7).integers(0, 1 << 63, GRAM, np.uint64) * np.uint64(2) + np.uint64(1)
    runs = np.lib.stride_tricks.sliding_window_view(letters, GRAM, axis=1)
    hashed = (runs * odd).sum(axis=2, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    rows = ((hashed >> np.uint64(32)) % np.uint64(ROWS - 1)).astype(np.int64) + 1
    rows[:, 1:] *= runs[:, 1:, -1] > 0
    return rows


def words_of(text: str) -> list[str]:
    """Lower-case words in order, long ones in overlapping pieces."""
    words = WORD.findall(text.lower())
    if max(map(len, words), default=0) <= PIECE:
        return words
    half = PIECE // 2
    return [w[i : i + PIECE] for w in words for i in (range(0, len(w) - half, half) if len(w) > PIECE else (0,))]


class Words(dict):
    """Numbers the distinct words of some texts from 1 on; 0 is no word."""

    def __missing__(self, word: str) -> int:
        self[word] = i = len(self) + 1
        return i

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, and the number of words of each."""
        split = [words_of(t) for t in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        return np.fromiter(map(self.__getitem__, chain.from_iterable(split)), np.int32, lengths.sum()), lengths

    def forms(self, known: int = 0) -> np.ndarray:
        """Forms of the words after the first ``known``, in order; of no word too if there were none."""
        new = list(islice(self, known, None))
        rows = forms(new) if new else np.zeros((0, FORMS), np.int64)
        return rows if known else np.vstack([np.zeros((1, FORMS), np.int64), rows])


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words left in the text) of all windows; the last one ends with the text."""
    over = np.maximum(0, lengths - WINDOW)
    counts = 1 + -(-over // STRIDE)
    text = np.repeat(np.arange(len(lengths)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(nth * STRIDE, over[text])
    return text, start + np.repeat(np.cumsum(lengths) - lengths, counts), lengths[text] - start


def cut(ids: np.ndarray, first: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Word numbers of windows, one column for each, 0 beyond the end of a text."""
    steps = np.arange(WINDOW)[:, None]
    return np.where(steps < left, np.append(ids, np.zeros(WINDOW, np.int32))[first + steps], 0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)

        def start(*shape: int, size: float) -> np.ndarray:
            return rng.normal(0, size, shape).astype(np.float32)

        self.table = start(ROWS, EMBEDDED, size=0.3)
        self.unknown = np.zeros(1, np.int64)
        self.p = {
            "in": start(EMBEDDED, 6 * HIDDEN, size=0.3), "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": start(HIDDEN, 3 * HIDDEN, size=0.3), "back": start(HIDDEN, 3 * HIDDEN, size=0.3),
            "attend": start(2 * HIDDEN, size=0.3), "out": start(2 * HIDDEN, size=0.3), "shift": np.zeros(1, np.float32),
        }
        self.squares = {k: np.full_like(v, 1e-6) for k, v in self.p.items()}
        self.table_squares = np.full(ROWS, 1e-6, np.float32)

    def know(self, rows: np.ndarray) -> None:
        """Only these rows of the table can carry meaning; all others stay zero."""
        self.unknown = np.setdiff1d(np.arange(ROWS), rows)
        self.table[self.unknown] = 0

    def inputs(self, word_forms: np.ndarray) -> np.ndarray:
        """What every distinct word adds to the gates of both directions."""
        return self.table[word_forms].sum(axis=1) / SCALE @ self.p["in"] + self.p["bias"]

    def read(self, gates: np.ndarray, ids: np.ndarray, direction: str, keep: list | None) -> np.ndarray:
        """States of one direction for each step and window."""
        h = np.zeros((ids.shape[1], HIDDEN), np.float32)
        states = np.empty((WINDOW, *h.shape), np.float32)
        at = 0 if direction == "forward" else 3
        # Separate arrays for the update, reset and new-state parts; halves, as sigmoid(x) = tanh(x / 2) / 2 + 1 / 2.
        scale = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        x_z, x_r, x_n = np.ascontiguousarray(scale * gates.reshape(len(gates), 6, HIDDEN).transpose(1, 0, 2)[at : at + 3])
        u_z, u_r, u_n = np.ascontiguousarray(scale * self.p[direction].reshape(HIDDEN, 3, HIDDEN).transpose(1, 0, 2))
        for t in range(WINDOW) if direction == "forward" else range(WINDOW - 1, -1, -1):
            word, g = ids[t], h @ u_n
            z, r, new = np.take(x_z, word, axis=0), np.take(x_r, word, axis=0), np.take(x_n, word, axis=0)
            z += h @ u_z
            r += h @ u_r
            for gate in (z, r):
                np.tanh(gate, out=gate)
                gate += 1
                gate *= 0.5
            new += r * g
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, h, z, r, new, g))
            h = h - new
            h *= z
            h += new
            states[t] = h
        return states

    def logits(self, gates: np.ndarray, ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
        tapes = {d: None if keep is None else [] for d in ("forward", "back")}
        states = np.concatenate([self.read(gates, ids, d, tape) for d, tape in tapes.items()], axis=2)
        focus = states.reshape(-1, 2 * HIDDEN) @ self.p["attend"]
        focus = focus.reshape(ids.shape) + np.where(ids > 0, 0, -30).astype(np.float32)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", focus, states)
        if keep is not None:
            keep |= {"tapes": tapes, "states": states, "focus": focus, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["shift"]

    def learn(self, word_forms: np.ndarray, ids: np.ndarray, y: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adagrad) on windows ``ids`` with labels ``y``."""
        distinct, ids = np.unique(ids, return_inverse=True)
        ids = ids.reshape(WINDOW, -1)
        used = word_forms[distinct]
        if distinct[0]:  # windows mark a missing word by 0
            used, ids = np.vstack([np.zeros((1, FORMS), used.dtype), used]), ids + 1
        words = self.table[used].sum(axis=1) / SCALE
        gates, kept = words @ self.p["in"] + self.p["bias"], {}
        wrong = (sigmoid(self.logits(gates, ids, kept)) - y) * weight / len(y)
        states, focus, p = kept["states"], kept["focus"], self.p
        pooled = np.outer(wrong, p["out"])
        grad = {"out": wrong @ kept["pooled"], "shift": wrong.sum(keepdims=True)}
        share = np.einsum("tbh,bh->tb", states, pooled)
        share = focus * (share - (focus * share).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbh->h", share, states)
        d_states = focus[:, :, None] * pooled + share[:, :, None] * p["attend"]
        d_gates = np.zeros_like(gates)
        flat = np.argsort(ids, axis=None, kind="stable")
        heads = np.flatnonzero(np.diff(ids.ravel()[flat], prepend=-1))
        for i, (direction, tape) in enumerate(kept["tapes"].items()):
            u, grad[direction] = p[direction], np.zeros_like(p[direction])
            carried = np.zeros((ids.shape[1], HIDDEN), np.float32)
            d_x = np.empty((WINDOW, ids.shape[1], 3 * HIDDEN), np.float32)
            for t, h, z, r, new, g in reversed(tape):
                d_h = carried + d_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]
                d_new = d_h * (1 - z) * (1 - new * new)
                d_z, d_r = d_h * (h - new) * z * (1 - z), d_new * g * r * (1 - r)
                d_x[t] = np.hstack([d_z, d_r, d_new])
                d_g = np.hstack([d_z, d_r, d_new * r])
                grad[direction] += h.T @ d_g
                carried = d_h * z + d_g @ u.T
            summed = np.add.reduceat(d_x.reshape(-1, 3 * HIDDEN)[flat], heads)
            d_gates[ids.ravel()[flat][heads], i * 3 * HIDDEN : (i + 1) * 3 * HIDDEN] = summed
        grad |= {"in": words.T @ d_gates, "bias": d_gates.sum(axis=0)}
        rows = np.zeros((len(used), FORMS, EMBEDDED), np.float32) + (d_gates @ p["in"].T / SCALE)[:, None, :]
        order = np.argsort(used, axis=None, kind="stable")
        sorted_rows = used.ravel()[order]
        heads = np.flatnonzero(np.diff(sorted_rows, prepend=-1))
        change, touched = np.add.reduceat(rows.reshape(-1, EMBEDDED)[order], heads), sorted_rows[heads]
        self.table_squares[touched] += (change**2).mean(axis=1)
        self.table[touched] -= rate * change / np.sqrt(self.table_squares[touched])[:, None]
        self.table[self.unknown] = 0
        for k, g in grad.items():
            self.squares[k] += g * g
            p[k] -= (0.3 * rate * g / np.sqrt(self.squares[k])).astype(np.float32)

    def window_logits(self, gates: np.ndarray, ids: np.ndarray, first: np.ndarray, left: np.ndarray) -> np.ndarray:
        spans = range(0, len(first), AT_ONCE)
        return np.concatenate([self.logits(gates, cut(ids, first[i : i + AT_ONCE], left[i : i + AT_ONCE])) for i in spans])


class Scorer:
    """Scores texts with a trained network; remembers what the words it has seen add to the gates."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.words, self.gates = Words(), self.network.inputs(np.zeros((1, FORMS), np.int64))

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic, from all of its windows."""
        if not texts:
            return np.zeros(0)
        if len(self.words) > REMEMBERED:
            self.forget()
        known = len(self.words)
        ids, lengths = self.words.read(texts)
        self.gates = np.vstack([self.gates, self.network.inputs(self.words.forms(known)[0 if known else 1 :])])
        text, first, left = windows(lengths)
        logits = self.network.window_logits(self.gates, ids, first, left)
        return sigmoid(np.maximum.reduceat(logits, np.flatnonzero(np.diff(text, prepend=-1))).astype(float))


def train(texts: list[str], toxic: np.ndarray, passes: int = 8, batch: int = 512, seed: int = 3) -> Network:
    """Fit the network to texts with labels 0 or 1."""
    network, rng, words = Network(seed), np.random.default_rng(seed), Words()
    ids, lengths = words.read(texts)
    word_forms = words.forms()
    text, first, left = windows(lengths)
    heads = np.flatnonzero(np.diff(text, prepend=-1))
    label = toxic[text].astype(np.float32)
    # A form seen in one or two texts says more about those texts than about its meaning.
    seen, ends = np.zeros(ROWS, np.int64), np.cumsum(lengths)
    for start, end in zip(ends - lengths, ends):
        seen[np.unique(word_forms[ids[start:end]])] += 1
    network.know(np.flatnonzero(seen[1:] >= SEEN_IN) + 1)
    for number in range(passes):
        if number < 2:
            chosen = np.flatnonzero((label == 1) | (rng.random(len(text)) < 0.5))
        else:
            logits = network.window_logits(network.inputs(word_forms), ids, first, left)
            best = np.maximum.reduceat(logits, heads)[text]
            worst = (logits >= best) | (label == 1) & (logits > 1)
            chosen = np.flatnonzero(worst | (label == 0) & ((logits > -2) | (rng.random(len(text)) < 0.15)))
        chosen = rng.permutation(chosen)
        share = max(0.05, min(0.95, label[chosen].mean()))
        for i in range(0, len(chosen), batch):
            c = chosen[i : i + batch]
            weight = np.where(label[c] == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
            network.learn(word_forms, cut(ids, first[c], left[c]), label[c], weight, 0.15 / (1 + 0.3 * number))
    return network


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 2000, most_chars: int = 4000) -> Network | None:
    """Train on at most ``per_class`` rows of each label whose texts have at most ``most_chars`` characters."""
    marked = labels.select("doc_id", F.col("toxic").alias("y")).where("doc_id is not null and y in (0, 1)")
    pick = F.xxhash64("doc_id")
    ids = marked.where("y = 1").orderBy(pick).limit(per_class).union(marked.where("y = 0").orderBy(pick).limit(per_class))
    # The sample's ids are bounded by per_class, and so is what reaches the driver.
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, most_chars)).join(F.broadcast(ids), "doc_id").orderBy("doc_id").collect()
    toxic = np.array([r.y for r in rows])
    return train([r.text for r in rows], toxic) if len(set(toxic)) == 2 else None


def score(network: Network | None, text: str = "text") -> Column:
    """Toxicity (0 to 1) as a column expression."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network) if network else None
        for texts in batches:
            parts = [texts[i : i + 500] for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([np.zeros(0), *(scorer.score(list(t)) if scorer else np.zeros(len(t)) for t in parts)]))

    return run(text_or_empty(text))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of the training labels."""
    docs, held_out = load(spark, root, "documents"), fold("doc_id", 3) == 1
    network = fit(docs, load(spark, root, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score(network).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_AT).cast("int")
    )
