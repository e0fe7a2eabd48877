"""Closing a period keeps every later balance; doubly entered movements pair up once."""

from __future__ import annotations

import datetime as dt

from stockroom.operators import ledger, periods
from stockroom.plans import periods as jobs
from stockroom.sources.tables import Tables, is_complete, read_table

from helpers import D, movements, stock, ts


def test_closing_example(spark):
    moves = movements(spark, [
        {"id": 1, "produto_id": "p", "tipo": "saida", "quantidade": D(4), "data": ts(31, 23, 12, 2025)},
        {"id": 2, "produto_id": "p", "tipo": "entrada", "quantidade": D(5), "data": ts(1, 0, 1, 2026)},
        {"id": 3, "produto_id": "new", "tipo": "entrada", "quantidade": D(5), "data": ts(1, 0, 1, 2026)},
        {"id": 4, "produto_id": None, "tipo": "entrada", "quantidade": D(5), "data": ts(1)},
    ])
    st = stock(spark, [{"produto_id": "p", "estoque_inicial": D(10)}, {"produto_id": "q"}])
    got = periods.close_ledger_period(moves, st, dt.date(2026, 1, 1)).collect()
    assert sorted(tuple(r) for r in got) == [("new", D(0), 0, 1), ("p", D(6), 1, 1), ("q", D(0), 0, 0)]


def test_closed_ledger_replays_to_the_same_balances(spark, sf001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    cutoff = dt.date(2025, 1, 1)
    jobs.write_closed_period(spark, sf001, first, cutoff)
    assert is_complete(spark, first)
    old, new = Tables(spark, sf001), Tables(spark, first)
    balances = {r.id: tuple(r) for r in ledger.replay_ledger(old.movimentacoes, old.estoques).collect()}
    after = ledger.replay_ledger(new.movimentacoes, new.estoques).collect()
    assert after and all(balances[r.id] == tuple(r) for r in after)
    archive = read_table(spark, first, jobs.ARCHIVE)
    ids = sorted(r.id for part in (archive, new.movimentacoes) for r in part.select("id").collect())
    assert ids == sorted(r.id for r in old.movimentacoes.select("id").collect())

    jobs.write_closed_period(spark, first, second, cutoff, earlier=first)
    assert read_table(spark, second, jobs.ARCHIVE).count() == archive.count()
    assert sorted(map(str, Tables(spark, second).estoques.collect())) == sorted(map(str, new.estoques.collect()))


def test_three_manual_and_two_imported_receipts_give_two_pairs(spark):
    origins = ["manual", "importacao", None, "manual", "importacao", "outra"]
    rows = [{"id": i, "produto_id": "p", "tipo": "entrada", "quantidade": D(5), "data": ts(1, i), "origem": o} for i, o in enumerate(origins)]
    got = periods.double_recorded_movements(movements(spark, rows)).collect()
    assert sorted((r.manual_id, r.importado_id) for r in got) == [(0, 1), (2, 4)]
