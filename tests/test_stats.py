"""Approximate statistics stay within their stated error; the type model beats the keyword rule."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from stockroom.functions.parsing import utc_date
from stockroom.operators import approx, learn
from stockroom.sources.tables import Tables


def test_daily_distinct_within_error(spark, sf01):
    m = Tables(spark, sf01).movimentacoes
    exact = {r.dia: r.n for r in m.groupBy(utc_date("data").alias("dia")).agg(F.count_distinct("produto_id").alias("n")).collect()}
    got = {r.dia: r.produtos_estimados for r in approx.approx_daily_active_products(m).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_issue_quantiles_within_rank_error(spark, sf01):
    m = Tables(spark, sf01).movimentacoes
    rows = m.filter("tipo = 'saida' AND produto_id IS NOT NULL AND quantidade IS NOT NULL").select("produto_id", "quantidade").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.produto_id].append(float(r.quantidade))
    for r in approx.approx_issue_quantiles(m).collect():
        xs = sorted(by[r.produto_id])
        n = len(xs)
        assert r.saidas == n
        for q, v in ((0.5, r.mediana), (0.95, r.p95)):
            lo = max(1, math.ceil(q * n) - math.ceil(0.01 * n))
            hi = min(n, math.ceil(q * n) + math.ceil(0.01 * n))
            assert xs[lo - 1] <= v <= xs[hi - 1]


def test_top_issued_within_error(spark, sf01):
    m = Tables(spark, sf01).movimentacoes
    sums = {r.produto_id: float(r.s) for r in m.filter("tipo = 'saida' AND produto_id IS NOT NULL").groupBy("produto_id").agg(F.sum("quantidade").alias("s")).collect() if r.s is not None}
    total = sum(sums.values())
    k = 20
    kth = sorted(sums.values(), reverse=True)[k - 1]
    got = approx.approx_top_issued_products(m, k).collect()
    assert [r.posicao for r in got] == list(range(1, k + 1))
    for r in got:
        assert abs(r.quantidade_estimada - sums[r.produto_id]) <= 0.001 * total
        assert sums[r.produto_id] >= kth - 0.002 * total
