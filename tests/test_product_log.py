"""The product change log against a plain model that carries out one request after the other."""

from __future__ import annotations

import random

import pytest

from stockroom import schemas
from stockroom.operators import product_log
from stockroom.sources.tables import Tables

from helpers import rows_to_df, ts


def key(text):
    return (text or "").strip().upper()


def one_by_one(requests, products):
    """{seq: reason or None} and {seq: (active, name)} of each product that an accepted request created or updated."""
    table = {p["id"]: p | {"seq": None} for p in products}
    out = {}
    for r in sorted({r["seq"]: r for r in requests}.values(), key=lambda r: r["seq"]):
        uid = r["seq"] if r["acao"] == "criar" else r["id"]
        old = table.get(uid)
        tipo = "material" if r["tipo"] == "material" else "medicamento"
        why = None
        if r["acao"] not in ("criar", "atualizar", "excluir"):
            why = "acao_desconhecida"
        elif r["acao"] != "criar" and old is None:
            why = "nao_encontrado"
        elif r["acao"] == "criar" and not key(r["nome"]):
            why = "nome_obrigatorio"
        elif r["acao"] != "excluir" and (old is None or (key(old["nome"]), key(old["codigo"])) != (key(r["nome"]), key(r["codigo"]))):
            for i, p in table.items():
                same = i != uid and p["ativo"] and key(p["nome"]) == key(r["nome"]) and p["tipo"] == tipo
                if same and (not key(r["codigo"]) or p["codigo"] is None or key(p["codigo"]) == key(r["codigo"])):
                    why = "duplicado"
        out[r["seq"]] = why
        if why is None and r["acao"] == "excluir":
            table[uid] = old | {"ativo": False}
        elif why is None:
            code = r["codigo"] if key(r["codigo"]) else None
            table[uid] = {"id": uid, "nome": r["nome"], "tipo": tipo, "codigo": code, "ativo": r["ativo"] is not False, "seq": r["seq"]}
    return out, {p["seq"]: (p["ativo"], p["nome"], p["tipo"], p["codigo"]) for p in table.values() if p["seq"] is not None}


def compare(requests, products, few):
    done = product_log.outcomes(requests, products, few)
    expected, left = one_by_one([r.asDict() for r in requests.collect()], [r.asDict() for r in products.collect()])
    assert {r.seq: r.motivo for r in done.collect()} == expected
    rows = product_log.applied_changes(done).collect()
    assert len(rows) == len(left)
    assert {r.seq: (r.ativo, r.nome, r.tipo, r.codigo) for r in rows} == left


@pytest.mark.parametrize("few", [60, 2000])
def test_the_stored_log(spark, sf01, few):
    t = Tables(spark, sf01)
    compare(t.product_changes, t.produtos, few)


@pytest.mark.parametrize("few", [0, 2000])
def test_requests_for_few_names(spark, few):
    # Made-up products and requests: few names and codes, so that most requests meet others.
    rng = random.Random(8)
    code = lambda: rng.choice([None, "", "a", "A ", "b", "c"])
    name = lambda: rng.choice(["Gaze", " gaze", "Soro", "Luva", "Fio"])
    products = [{"id": f"p{i}", "nome": name(), "tipo": "material", "codigo": code(), "ativo": rng.choice([True, True, None]), "created_at": ts(1)} for i in range(12)]
    requests = [
        {"seq": s, "acao": rng.choice(["criar", "atualizar", "atualizar", "excluir", None]), "id": rng.choice([None, *(f"p{i}" for i in range(13))]),
         "nome": rng.choice([name(), name(), name(), None]), "tipo": rng.choice(["material", "material", None]), "codigo": code(), "ativo": rng.choice([None, True, False]),
         "recebido_em": ts(2)}
        for s in range(1, 120)
    ]
    compare(rows_to_df(spark, schemas.PRODUCT_CHANGES, requests * 2), rows_to_df(spark, schemas.PRODUTOS, products), few)


def test_a_long_line_of_requests_for_one_name_takes_few_rounds(spark, monkeypatch):
    # Made-up products and requests: two products give up and take the same two names in turn.
    products = [{"id": f"p{i}", "nome": f"N{i}", "tipo": "material", "ativo": True, "created_at": ts(1)} for i in range(2)]
    requests = [{"seq": s, "acao": "atualizar", "id": f"p{s % 2}", "nome": f"N{s % 3}", "tipo": "material", "recebido_em": ts(2)} for s in range(30)]
    rounds = []
    settle = product_log.settle
    monkeypatch.setattr(product_log, "settle", lambda *a: rounds.append(1) or settle(*a))
    compare(rows_to_df(spark, schemas.PRODUCT_CHANGES, requests), rows_to_df(spark, schemas.PRODUTOS, products), 0)
    assert len(rounds) < 5
