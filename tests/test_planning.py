"""Planning reports against worked examples and plain Python models."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from stockroom import schemas
from stockroom.operators import ledger, planning
from stockroom.plans import planning as jobs
from stockroom.sources.tables import Tables

from helpers import D, movements, products, replay_model, rows_to_df, stock, ts

REF = dt.date(2026, 1, 1)


def _random_ledger(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append({
            "id": i, "produto_id": rnd.choice(["hot", "hot", "a", "b", None]), "lote_id": rnd.choice([None, 1, 2]),
            "tipo": rnd.choice(["entrada", "saida", "saida", "ajuste"] if rnd.random() < 0.3 else ["entrada", "saida"]),
            "quantidade": rnd.choice([None, D(0), D(-2)]) if rnd.random() < 0.05 else D(rnd.randrange(1, 40)) / 4,
            "data": ts(rnd.randrange(1, 28), rnd.choice([0, 12, 23]), rnd.randrange(1, 13), rnd.choice([2023, 2024])),
        })
    return rows, {"hot": D(30), "a": None, "b": D(-4), "quiet": D(3)}


def test_month_positions_example(spark):
    rows = [
        {"id": 1, "produto_id": "p", "tipo": "entrada", "quantidade": D(5), "data": ts(10)},
        {"id": 2, "produto_id": "p", "tipo": "saida", "quantidade": D(5), "data": ts(20)},
        {"id": 3, "produto_id": None, "tipo": "saida", "quantidade": D(5), "data": ts(28, month=2)},
    ]
    got = planning.monthly_stock_position(movements(spark, rows), stock(spark, []))
    assert {tuple(r) for r in got.collect()} == {("p", dt.date(2024, 1, 1), D(0), 12), ("p", dt.date(2024, 2, 1), D(0), 28)}


def test_month_positions_match_a_day_by_day_model(spark):
    rows, opening = _random_ledger(3, 150)
    after = {i: a for i, (_, a) in replay_model(rows, opening).items()}
    last = max(r["data"] for r in rows).date()
    want = {}
    for p in {r["produto_id"] for r in rows} - {None}:
        closing = {r["data"].date(): after[r["id"]] for r in sorted((r for r in rows if r["produto_id"] == p), key=lambda r: (r["data"], r["id"]))}
        day, balance = min(closing), None
        while day <= last:
            balance = closing.get(day, balance)
            key = (p, day.replace(day=1))
            want[key] = (balance, want.get(key, (0, 0))[1] + (balance <= 0))
            day += dt.timedelta(days=1)
    st = stock(spark, [{"produto_id": p, "estoque_inicial": q} for p, q in opening.items()])
    got = planning.monthly_stock_position(movements(spark, rows), st).collect()
    assert len(got) == len(want)
    assert {(r.produto_id, r.mes): (r.saldo_final, r.dias_sem_estoque) for r in got} == want


def test_month_positions_take_more_tasks_for_a_longer_ledger(spark):
    rows, _ = _random_ledger(3, 150)
    ledger_rows, st = movements(spark, rows), stock(spark, [])
    in_small_tasks = planning.monthly_stock_position(ledger_rows, st, rows_per_task=5)
    assert in_small_tasks.rdd.getNumPartitions() == len(rows) / 5
    assert sorted(in_small_tasks.collect()) == sorted(planning.monthly_stock_position(ledger_rows, st).collect())


def test_last_month_position_is_current_stock(spark, sf001):
    t = Tables(spark, sf001)
    last = {}
    for r in sorted(jobs.monthly_stock_position(spark, sf001).collect(), key=lambda r: r.mes):
        last[r.produto_id] = r.saldo_final
    now = {r.produto_id: r.estoque_atual for r in ledger.current_stock(t.movimentacoes, t.estoques).where("movimentos > 0").collect()}
    assert last == now


def _lots(spark, rows):
    return rows_to_df(spark, schemas.LOTES, rows)


def test_expiry_loss_example(spark):
    lots = _lots(spark, [
        {"id": 1, "produto_id": "p", "validade": REF + dt.timedelta(days=3), "quantidade": D(10)},
        {"id": 2, "produto_id": "p", "validade": REF + dt.timedelta(days=8), "quantidade": D(20)},
        {"id": 3, "produto_id": "p", "validade": REF - dt.timedelta(days=1), "quantidade": D(7)},
        {"id": 4, "produto_id": "unknown", "validade": REF, "quantidade": D(7)},
        {"id": 5, "produto_id": "p", "validade": None, "quantidade": D(7)},
    ])
    issued = movements(spark, [{"id": 1, "produto_id": "p", "tipo": "saida", "quantidade": D(180), "data": ts(1, month=12, year=2025)}])
    got = planning.expected_expiry_loss(lots, products(spark, [{"id": "p"}]), issued, REF)
    assert {r.lote_id: r.perda_prevista for r in got.collect()} == {1: D(4), 2: D(10), 3: D(7)}


def test_expiry_loss_follows_lots_one_by_one(spark, sf001):
    t = Tables(spark, sf001)
    lo, hi = (dt.datetime(2025, 10, 3), dt.datetime(2026, 1, 1))
    issued = defaultdict(Decimal)
    for r in t.movimentacoes.where("tipo = 'saida'").selectExpr("produto_id", "coalesce(quantidade, 0) q", "cast(unix_micros(data) / 1e6 as double) s").collect():
        if lo.replace(tzinfo=dt.timezone.utc).timestamp() <= r.s < hi.replace(tzinfo=dt.timezone.utc).timestamp():
            issued[r.produto_id] += r.q
    known = {r.id for r in t.produtos.select("id").collect()}
    extra = [{"id": 10**9 + i, "produto_id": min(issued, key=lambda p: (-issued[p], str(p))), "validade": REF + dt.timedelta(days=i // 3), "quantidade": D("0.7") * (i + 1)} for i in range(30)]
    lots = t.lotes.select(*schemas.LOTES.names).unionByName(_lots(spark, extra))
    want, used = {}, defaultdict(Fraction)
    rows = [r for r in lots.collect() if r.quantidade and r.quantidade > 0 and r.validade and r.produto_id in known]
    for r in sorted(rows, key=lambda r: (r.validade, r.id)):
        limit = Fraction(issued[r.produto_id]) / 90 * max(0, (r.validade - REF).days)
        use = min(Fraction(r.quantidade), max(Fraction(0), limit - used[r.produto_id]))
        used[r.produto_id] += use
        want[r.id] = Decimal(math.floor((Fraction(r.quantidade) - use) * 1000 + Fraction(1, 2))) / 1000
    got = planning.expected_expiry_loss(lots, t.produtos, t.movimentacoes, REF).collect()
    assert len(got) == len(want) and {r.lote_id: r.perda_prevista for r in got} == want
    assert all(0 <= r.perda_prevista <= r.quantidade for r in got)
    assert any(0 < r.perda_prevista < r.quantidade for r in got)


def _month_index(day):
    return day.year * 12 + day.month - 1


def test_forecasts_beat_simple_repeats(spark, sf01):
    got = jobs.forecast_monthly_issues(spark, sf01).collect()
    source = Tables(spark, sf01).movimentacoes
    last = _month_index(source.selectExpr("date(max(data))").first()[0])
    issued = defaultdict(float)
    first = {}
    for r in source.where("tipo = 'saida' and produto_id is not null").selectExpr("produto_id", "date(data) d", "coalesce(quantidade, 0) q").collect():
        m = _month_index(r.d)
        issued[r.produto_id, m] += float(r.q)
        first[r.produto_id] = min(m, first.get(r.produto_id, m))
    want = {(p, m) for p, f in first.items() for m in range(last - 2, last + 1) if f < m}
    assert len(got) == len(want) and {(r.produto_id, _month_index(r.mes)) for r in got} == want
    assert all(r.previsto >= 0 and abs(float(r.realizado) - issued[r.produto_id, _month_index(r.mes)]) < 1e-6 for r in got)

    def error(guess):
        return math.sqrt(sum((guess(r) - float(r.realizado)) ** 2 for r in got) / len(got))

    ours = error(lambda r: r.previsto)
    assert ours <= error(lambda r: issued[r.produto_id, last - 3])
    assert ours <= 1.05 * error(lambda r: sum(issued[r.produto_id, last - 3 - i] for i in range(12)) / 12)


def test_forecasts_ignore_the_months_they_predict(spark, sf001):
    source = Tables(spark, sf001).movimentacoes
    held = source.selectExpr("trunc(add_months(max(data), -2), 'month')").first()[0]
    changed = source.selectExpr(*[f"case when date(data) >= date'{held}' then quantidade * 9 else quantidade end quantidade" if c == "quantidade" else c for c in source.columns])
    before, after = ({(r.produto_id, r.mes): r.previsto for r in planning.forecast_monthly_issues(m).collect()} for m in (source, changed))
    assert before.keys() == after.keys() and all(before[k] == pytest.approx(after[k]) for k in before)


def _trace_model(rows, opening):
    balances = replay_model(rows, opening)
    out = {}
    for p in {r["produto_id"] for r in rows} - {None}:
        steps = [(None, None, opening.get(p) or Decimal(0))]
        steps += [(r["id"], r["lote_id"], balances[r["id"]][1] - balances[r["id"]][0]) for r in sorted((r for r in rows if r["produto_id"] == p), key=lambda r: (r["data"], r["id"]))]
        supplies = [[i, lot, q] for i, lot, q in steps if q > 0]
        for i, _, q in steps:
            need = -q
            while need > 0 and supplies:
                take = min(need, supplies[0][2])
                out[p, i, supplies[0][0]] = (supplies[0][1], take)
                need -= take
                supplies[0][2] -= take
                if not supplies[0][2]:
                    supplies.pop(0)
    return out


def test_trace_example(spark):
    rows = [{"id": i, "produto_id": "p", "tipo": t, "quantidade": D(q), "data": ts(i), "lote_id": i * 10} for i, t, q in [(1, "entrada", 5), (2, "saida", 4), (3, "saida", 5), (4, "entrada", 3)]]
    got = planning.trace_issues_to_receipts(movements(spark, rows), stock(spark, [{"produto_id": "p", "estoque_inicial": D(2)}]))
    assert {tuple(r) for r in got.collect()} == {("p", 2, None, None, D(2)), ("p", 2, 1, 10, D(2)), ("p", 3, 1, 10, D(3)), ("p", 3, 4, 40, D(2))}


@pytest.mark.parametrize("rows_per_piece", [100_000, 7])
def test_trace_matches_queue_model(spark, rows_per_piece):
    rows, opening = _random_ledger(5)
    st = stock(spark, [{"produto_id": p, "estoque_inicial": q} for p, q in opening.items()])
    got = planning.trace_issues_to_receipts(movements(spark, rows), st, rows_per_piece).collect()
    want = _trace_model(rows, opening)
    assert len(got) == len(want)
    assert {(r.produto_id, r.saida_id, r.entrada_id): (r.lote_id, r.quantidade) for r in got} == want


def test_empty_tables(spark):
    none, st = movements(spark, []), stock(spark, [])
    assert planning.monthly_stock_position(none, st).collect() == []
    assert planning.trace_issues_to_receipts(none, st).collect() == []
    assert planning.forecast_monthly_issues(none).collect() == []
    assert planning.expected_expiry_loss(_lots(spark, []), products(spark, []), none, REF).collect() == []
