"""Vector codes against a plain loop over whole numbers."""

import hashlib
import math

import pytest

from stockroom.llm import codes


def slow_codes(rows):
    """{id: (code, error, error of its label, digest of the codebooks)} for rows of (id, vector, label)."""
    rows = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    rows.sort(key=lambda r: r[0])
    if not rows:
        return {}
    width = len(rows[0][1]) // 8
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(8)] for i, v, _ in rows}
    books = [[parts[i][p] for i, *_ in rows[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for own in parts.values():
                members[nearest(own[p], book)[1]].append(own[p])
            books[p] = [tuple(sum(x) // len(m) for x in zip(*m)) if m else entry for entry, m in zip(book, members)]
    found = {i: [nearest(own[p], books[p]) for p in range(8)] for i, own in parts.items()}
    errors = {i: sum(e for e, _ in f) for i, f in found.items()}
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{at:02x}" for _, at in found[i]), errors[i], by_label[label], digest) for i, _, label in rows}


def compare(spark, root):
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    got = codes.compress_vectors(spark, root).collect()
    assert len({r.vec_id for r in got}) == len(got)
    assert {r.vec_id: tuple(r)[1:] for r in got} == slow_codes([tuple(r) for r in rows])


def test_stored_vectors_equal_a_plain_loop(spark, sf01):
    compare(spark, sf01)


@pytest.mark.parametrize("n", [0, 1, 5, 40])
def test_small_tables_with_unusable_vectors(spark, tmp_path, n):
    # Made-up vectors: many equal ones, negative halves, and some that are left out.
    odd = [None, [], [None] * 16, [float("nan")] * 16, [0.5] * 15 + [float("inf")]]
    rows = [(1000 - i, odd[i % 9] if i % 9 < 5 and n > 5 else [((i * j) % 7 - 3) / 1000 for j in range(16)], [None, 1, 2][i % 3], 0, "x") for i in range(n)]
    schema = "vec_id long, embedding array<float>, label int, row int, code string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    compare(spark, str(tmp_path))


def test_vectors_that_cannot_be_compared_have_no_code(spark):
    rows = [(1, [1] * 8), (1, [1] * 8), (2, [3] * 9), (3, [1 << 30] + [0] * 7), (None, [2] * 8), (4, None)]
    got, books = codes.compress(spark.createDataFrame(rows, "vec_id long, v array<long>"))
    assert sorted((r.vec_id or 0, r.code, r.error) for r in got.where("code is not null").collect()) == [(0, "02" * 8, 0), (1, "00" * 8, 0), (1, "00" * 8, 0)]
    assert sorted(r.vec_id for r in got.where("code is null").collect()) == [2, 3]
    assert books.shape == (8, 3, 1)
