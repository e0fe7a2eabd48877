"""A busy product's requests, worked through in pieces, give the same rows as one after the other."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from stockroom import schemas
from stockroom.operators import posting
from stockroom.sources.tables import Tables

from helpers import rows_to_df, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


@pytest.mark.parametrize("issues", [1, 4])
def test_pieces_change_nothing(spark, issues):
    # Made-up requests: one product has nearly all, with few resets; more issues than receipts make it run short.
    rng = random.Random(issues)
    requests = [
        {"seq": s, "acao": "lancar", "produto_id": rng.choice(["a"] * 9 + ["b"]), "tipo": rng.choice(["entrada"] * 2 + ["saida"] * issues) if rng.random() > 0.01 else None,
         "quantidade": rng.choice(["1", "7", "2.5", "x"]), "recebido_em": ts(1)}
        for s in range(1, 600)
    ]
    stock = rows_to_df(spark, schemas.ESTOQUES, [{"produto_id": "a", "quantidade_atual": Decimal(9)}])
    products = rows_to_df(spark, schemas.PRODUTOS, [{"id": p, "tipo": "material", "created_at": ts(1)} for p in "ab"])
    df = rows_to_df(spark, schemas.MOVEMENT_REQUESTS, requests)
    whole = rows(posting.post_movements(df, stock, products))
    assert len(whole) == len(requests)
    assert rows(posting.post_movements(df, stock, products, many=100, chunk=16)) == whole


def test_stored_requests(spark, sf01):
    t = Tables(spark, sf01)
    given = (t.movement_requests, t.estoques, t.produtos)
    first = t.movement_requests.agg({"seq": "max"}).first()[0] - t.movement_requests.agg({"seq": "min"}).first()[0]
    assert rows(posting.post_movements(*given, many=5, chunk=max(1, first // 50))) == rows(posting.post_movements(*given))


def test_only_pieces_that_might_overdraw_are_worked_through(spark, monkeypatch):
    requests = [{"seq": s, "acao": "lancar", "produto_id": "a", "tipo": "entrada" if s % 2 else "saida", "quantidade": "1", "recebido_em": ts(1)} for s in range(1, 401)]
    products = rows_to_df(spark, schemas.PRODUTOS, [{"id": "a", "tipo": "material", "created_at": ts(1)}])
    seen = []
    fold = posting._in_order
    monkeypatch.setattr(posting, "_in_order", lambda df, *rest: (seen.append(df.count()), fold(df, *rest))[1])
    out = posting.post_movements(rows_to_df(spark, schemas.MOVEMENT_REQUESTS, requests), rows_to_df(spark, schemas.ESTOQUES, []), products, many=100, chunk=40)
    assert [r.estoque_posterior for r in out.orderBy("seq").collect()] == [Decimal(s % 2) for s in range(1, 401)]
    assert seen == [0, 11]
