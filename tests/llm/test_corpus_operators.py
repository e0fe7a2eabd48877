"""Operators that compare or count over the whole corpus, against brute force."""

import os
import subprocess
import sys
from collections import defaultdict

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from stockroom.llm import mixing, quality, simhash, spot_signatures, topk, toxicity
from stockroom.operators.components import components
from tests.llm.rows import ODD_TEXTS, documents


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(n)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > n)


def slow_components(prints, max_bits):
    """Smallest id reachable over links of at most max_bits, comparing every two fingerprints."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    for at, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[:at] ^ values[at]) <= max_bits):
            a, b = find(i), find(ids[j])
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_near_copies_equal_brute_force(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items() if len(t or "") < 3000}
    got = {r.doc_id: r for r in simhash.group_near_copies(spark, sf01).collect()}
    assert len(got) == len(texts)
    assert all(got[i].fingerprint == f"{p:016x}" for i, p in prints.items())
    assert {i: r.component_id for i, r in got.items()} == slow_components({i: int(r.fingerprint, 16) for i, r in got.items()}, 3)


@pytest.mark.parametrize("run_limit", [5, 4096])
def test_links_in_large_groups(spark, run_limit):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20, np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (600, 4), np.uint64))
    prints = {i: int(np.bitwise_xor.reduce(np.append(f[: i % 5], centres[i % 20]))) for i, f in enumerate(flips)}
    prints = {i: p for p, i in {p: i for i, p in sorted(prints.items(), reverse=True)}.items()}
    nodes = spark.createDataFrame([(simhash.signed(p), i) for i, p in prints.items()], "fp long, node long")
    roots = {r.node: r.component for r in components(simhash.links(nodes, run_limit=run_limit)).collect()}
    assert {i: roots.get(i, i) for i in prints} == slow_components(prints, 3)


def test_near_copies_of_odd_rows(spark):
    rows = simhash.near_duplicates(documents(spark)).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == len(ODD_TEXTS)
    assert [by_id[i].component_id for i in (0, 1, 2)] == [0, 0, 0] and by_id[0].fp == 0
    assert by_id[3].component_id == by_id[4].component_id == by_id[5].component_id == 3
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_top_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (900, 24)).round(3)
    vectors[100:400] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, []), (902, [None] * 24), (903, [float("nan")] * 24), (950, [float("inf")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select("vec_id", topk.whole_numbers().alias("v"))
    got = defaultdict(list)
    for r in topk.top_k(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(256 * vectors).astype(int)
    want = {}
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        want[q] = [(i, scores[i]) for i in sorted(range(900), key=lambda i: (-scores[i], i)) if i != q][:5]
    assert dict(got) == want


def test_stored_vectors_equal_brute_force(spark, sf01):
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, float)).astype(int) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").collect()}
    ids, matrix = np.array(sorted(rows)), np.stack([rows[i] for i in sorted(rows)])
    for r in topk.nearest_vectors(spark, sf01).collect():
        scores = matrix @ rows[r.query_id]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != r.query_id]
        assert (r.vec_id, r.score) == (ids[order[r["rank"] - 1]], scores[order[r["rank"] - 1]])


def test_edits_and_neighbours(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    docs.sort(key=lambda r: -r.doc_id)
    import hashlib

    got = {r.doc_id: r for r in spot_signatures.compare_edits(spark, sf01).collect()}
    assert len(got) == len(docs)
    for at, r in enumerate(docs):
        text, other = r.text or "", docs[(at + 1) % len(docs)].text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        g = got[r.doc_id]
        assert (g.n_chars, g.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own, changed = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (g.fingerprint, g.edited_fingerprint))
        assert g.near_edited == pytest.approx(len(own & changed) / len(own | changed) if own | changed else 1.0)


@pytest.mark.parametrize("rows", [0, 1, 2, 7])
def test_next_of_few_documents(spark, rows, monkeypatch):
    monkeypatch.setattr(spot_signatures, "BUCKET_ROWS", 2)
    got = {r.doc_id: r.next_text for r in spot_signatures.with_next(documents(spark, [f"t{i}" for i in range(rows)])).collect()}
    assert got == {i: f"t{(i - 1) % rows}" for i in range(rows)}


def test_spot_duplicates_equal_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").where("length(text) < 2500")
    sets = {r.doc_id: frozenset(r.s) for r in spot_signatures.with_signatures(docs, {"text": "s"}).collect()}
    first = {}
    for i in sorted(sets):
        first.setdefault(sets[i], i)
    want = {(i, first[s]) for i, s in sets.items() if first[s] != i}
    kinds = [(i, s) for s, i in first.items() if s]
    want |= {(max(i, j), min(i, j)) for a, (i, s) in enumerate(kinds) for j, t in kinds[:a] if len(s & t) >= 0.8 * len(s | t)}
    assert {(r.doc_id, r.other_id) for r in spot_signatures.near_duplicates(docs).collect()} == want and want


def slow_targets(sizes):
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / max(1e-9, sum(w for s, w in weights.items() if s not in full))
        over = {s for s in sizes if s not in full and weights[s] * level > 3 * sizes[s] + 1e-9}
        if not over:
            return {s: 3 * sizes[s] if s in full else weights[s] * level for s in sizes}
        full |= over


def test_mix_meets_its_targets(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    sizes, own = defaultdict(int), {}
    for r in docs:
        own[r.doc_id] = len((r.text or "").encode().split())
        sizes[r.source] += own[r.doc_id]
    targets, source = slow_targets(sizes), {r.doc_id: r.source for r in docs}
    rows = mixing.mix_sources(spark, sf01).collect()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (own[r.doc_id], sizes[s]) and r.target == pytest.approx(targets[s])
        assert 0 <= r.taken <= 3 * r.size
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
    assert len(rows) == len(docs)
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in targets)
    assert sorted(rows) == sorted(mixing.mix_sources(spark, sf01).collect())


def test_mix_of_odd_rows(spark):
    rows = mixing.mix(documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.copies <= 3 for r in rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
    assert {r.source: r.target for r in rows} == pytest.approx(slow_targets(sizes))
    assert mixing.mix(documents(spark, [])).count() == 0
    assert all(r.copies == 0 or r["size"] == 0 for r in mixing.mix(documents(spark, ["", None])).collect())


@pytest.mark.parametrize(
    "score, label, folds, held, least",
    [(quality.score_quality, "quality", 4, 2, 0.97), (toxicity.score_toxicity, "toxic", 3, 1, 0.94)],  # few toxic rows to learn from
)
def test_held_out_accuracy(spark, data_dir, score, label, folds, held, least):
    folder = f"{data_dir}/sf0.1"
    import zlib

    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    right, all_rows, seen = 0, 0, 0
    for r in score(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
        seen += 1
        if r.held_out and r.doc_id in labels:
            right, all_rows = right + (r.predicted == labels[r.doc_id]), all_rows + 1
    assert seen == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert right / all_rows > least


def test_classifiers_on_odd_rows(spark):
    docs = documents(spark)
    for labels in ([], [(3, 1, 1)], [(i, i % 2, i % 2) for i in range(12)] + [(99, 1, 1), (None, 1, 0), (4, None, None)]):
        table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
        for scored in (quality.score(quality.fit(docs, table)), toxicity.score(toxicity.fit(docs, table))):
            values = [r.s for r in docs.select(scored.alias("s")).collect()]
            assert len(values) == len(ODD_TEXTS) and all(0 <= v <= 1 for v in values)


def test_mixed_documents_keep_rows_that_repeat_or_lack_an_id(spark):
    rows = [(1, "a b", "s", 9), (1, "a b", "s", 9), (None, "c d e", "s", 8), (2, "f", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    # The only source has its own size as target, so each row is taken once.
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows, key=str)


def test_one_row_of_each_group_of_copies_stays(spark):
    text, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "blue", "green"))
    rows = [(5, text), (5, text), (None, text), (7, other), (7, text), (None, third), (None, third), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(3, text), (7, other), (None, third)], key=str)


def test_toxic_words_inside_longer_ones():
    # Made-up texts: random words, half of them with one insult.
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefghklmnoprstu"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 12)) for _ in range(3000)]
    toxic = np.arange(3000) % 2
    scorer = toxicity.Scorer(toxicity.train([t + " idiot" * y + " " + t for t, y in zip(texts, toxic)], toxic))
    clean = texts[0]
    for insult in ("l'idiot", "l’idiot", "vollidiot", "end.idiot", "x" * 30 + "idiot" + "x" * 30):
        assert scorer.score([f"{clean} {insult} {clean}"])[0] > toxicity.TOXIC_AT, insult
    assert scorer.score([f"{clean} {'x' * 65} {clean}"])[0] < 0.5


def test_rows_without_an_id_are_mixed_one_by_one(spark):
    # Equal sizes and no ids: each row must still be drawn on its own.
    docs = spark.createDataFrame([(None, " ".join(["w"] * 10), "b" if i % 2 else "a", i) for i in range(400)], "doc_id long, text string, source string, _row int")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {r.source: 10 * r["count"] for r in mixed.groupBy("source").count().collect()}
    # Weights 1 and 2 share the 4,000 words of both sources.
    assert abs(words["a"] - 4000 / 3) <= 10 and abs(words["b"] - 8000 / 3) <= 10


def test_column_names_of_the_stages_may_be_taken(spark):
    docs = documents(spark).withColumnsRenamed({"fp": "_row", "size": "_copies"})
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns and {r["_row"] for r in kept.collect()} == {r["_row"] for r in docs.collect()}
    assert corpus_pipeline.mix_to_weights(spark, docs, "").columns == docs.columns


def test_fingerprints_of_rows_without_an_id(spark, tmp_path):
    docs = documents(spark).selectExpr("if(doc_id % 3 = 0, null, doc_id) as doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = spot_signatures.compare_edits(spark, str(tmp_path)).collect()
    texts = [r.text or "" for r in docs.collect()]
    assert sorted(r.n_chars for r in got) == sorted(map(len, texts))
    assert sum(r.doc_id is None for r in got) == sum(i % 3 == 0 for i in range(len(texts)))


def test_encoding_where_workers_lack_the_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = f"""
import sys
sys.path.insert(0, {root!r})
from stockroom.session import local_session
from stockroom.llm import bpe
spark = local_session(1)
docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
print("decoded:", bpe.encode_documents(docs, bpe.tokenizer_file()).first().decoded)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=200)
    assert "decoded: some words" in done.stdout, done.stderr[-2000:]
