"""Generated ledgers: the distributed replay and clamped depletion equal plain sequential folds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockroom.operators import ledger

from helpers import D, movements, replay_model, stock

UTC = dt.timezone.utc

moves_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "hot", None]),
        st.sampled_from(["entrada", "saida", "ajuste", "outro"]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=40)),
        st.integers(min_value=0, max_value=6),
        st.sampled_from([0, 12, 23]),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=moves_strategy, opening=st.integers(min_value=-5, max_value=30))
def test_replay_equals_sequential_fold(spark, rows, opening):
    data = [
        {"id": i, "produto_id": p, "tipo": t, "quantidade": None if q is None else D(q), "data": dt.datetime(2024, 1, 1 + d, h, tzinfo=UTC)}
        for i, (p, t, q, d, h) in enumerate(rows)
    ]
    open_map = {"hot": D(opening), "a": None}
    got = ledger.replay_ledger(movements(spark, data), stock(spark, [{"produto_id": k, "estoque_inicial": v} for k, v in open_map.items()])).collect()
    assert {r.id: (r.estoque_anterior, r.estoque_posterior) for r in got} == replay_model(data, open_map)
