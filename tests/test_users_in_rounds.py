"""User changes settled in rounds against a plain model that takes all requests in one sequence."""

from __future__ import annotations

import random

import pytest
from stockroom.operators.components import components
from stockroom.sources.tables import Tables


def in_sequence(requests, stored):
    table = {u["id"]: u for u in stored}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        uid = f"novo-{r['seq']}" if r["acao"] == "criar" else r.get("id")
        mail, login = ((r.get(f) or "").strip() and r[f] or None for f in ("email", "usuario"))
        others = [u for i, u in table.items() if i != uid]
        clash = any((mail and u["email"] == mail) or (login and u["usuario"] == login) for u in others)
        why = None
        if r["acao"] not in ("criar", "atualizar", "desativar"):
            why = "acao_desconhecida"
        elif r["acao"] != "criar" and (uid is None or uid not in table):
            why = "nao_encontrado"
        elif r["acao"] == "desativar":
            why = "auto_desativacao" if r["responsavel_id"] == uid else None
        elif not (r.get("nome") or "").strip():
            why = "nome_obrigatorio"
        elif clash:
            why = "duplicado"
        out[r["seq"]] = why
        if why is None and r["acao"] != "desativar":
            table[uid] = {"id": uid, "email": mail, "usuario": login, "ativo": r.get("ativo") is not False}
        elif why is None:
            table[uid] = table[uid] | {"ativo": False}
    return out, {(u["id"], u["email"], u["usuario"], u["ativo"]) for u in table.values()}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {got.get(i, i) for i in range(10, 41)} == {10} and {got.get(i, i) for i in range(100, 120)} == {100}
