"""The Merkle manifest against a plain recursive tree."""

import hashlib
import zlib

import pytest

from stockroom.llm import merkle
from tests.llm.rows import ODD_TEXTS, documents


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(nodes):
    """Root of a list of hashes, and for each the (before, after) siblings on its way up."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, p in enumerate(at):
            run = p // 3 * 3
            proofs[i].append(("".join(level[run:p]), "".join(level[p + 1 : run + 3])))
        level = [sha(*level[i : i + 3]) for i in range(0, len(level), 3)]
        at = [p // 3 for p in at]
    return level[0], proofs


def slow_manifest(rows):
    """{(id, leaf): (subroot, root, siblings, folded root)} for rows of (id, source, lang, n_chars, text)."""
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append(r)
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in ordered:
        members = sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, slow_leaf(r)))
        trees.append((members, *slow_tree([slow_leaf(r) for r in members])))
    if not trees:
        return []
    root, tops = slow_tree([subroot for _, subroot, _ in trees])
    out = []
    for (members, subroot, proofs), top in zip(trees, tops):
        for r, proof in zip(members, proofs):
            changed = r[4] is not None and r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0
            node = slow_leaf((*r[:4], r[4].replace("\n", ""))) if changed else slow_leaf(r)
            for before, after in proof + top:
                node = sha(before, node, after)
            out.append((r[0], slow_leaf(r), subroot, root, sha(*(b + a for b, a in proof + top)), node, node == root))
    return out


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=str)


def fields(df):
    return [tuple(r) for r in df.select(*merkle.FIELDS).collect()]


def test_stored_documents_equal_a_plain_tree(spark, sf01):
    docs = fields(spark.read.parquet(f"{sf01}/documents.parquet"))
    got = merkle.verify_documents(spark, sf01).collect()
    assert ordered(got) == ordered(slow_manifest(docs))
    assert 0 < sum(not r.verified for r in got) < len(got)


@pytest.mark.parametrize("n", [0, 1, 3, 243, 244, 750])
def test_trees_of_many_sizes(spark, tmp_path, n):
    # Made-up rows: one large source, some small ones, and one without a name.
    sources = ["big"] * 5 + [None, "é", "Z", ""]
    rows = [(i * 7 % 1009, "big" if n < 300 else sources[i % 9], None, i, f"line\n{i}") for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert ordered(merkle.verify_documents(spark, str(tmp_path)).collect()) == ordered(slow_manifest(rows))


def test_odd_and_repeated_rows(spark, tmp_path):
    docs = documents(spark, [*ODD_TEXTS, "\n"])
    docs = docs.union(docs).union(docs.selectExpr("cast(null as long)", *docs.columns[1:]))
    docs.withColumnsRenamed({"score": "digest", "size": "total", "fp": "at"}).write.parquet(str(tmp_path / "documents.parquet"))
    assert ordered(merkle.verify_documents(spark, str(tmp_path)).collect()) == ordered(slow_manifest(fields(docs)))


def test_a_changed_row_breaks_only_its_own_proof(spark):
    leaves = spark.createDataFrame([("g", i, sha(str(i))) for i in range(20)], "group string, key long, digest string")
    rows = merkle.manifest(leaves)
    right = rows.select((merkle.fold(rows.digest, rows.proof) == rows.root).alias("ok")).collect()
    wrong = rows.select((merkle.fold(merkle.hash_of(rows.digest), rows.proof) == rows.root).alias("ok")).collect()
    assert all(r.ok for r in right) and not any(r.ok for r in wrong)
