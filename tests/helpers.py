"""Small builders and plain-Python reference models used by the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from stockroom import schemas

UTC = dt.timezone.utc
NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def ts(day: int, hour: int = 12, month: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day, hour, tzinfo=UTC)


def rows_to_df(spark, schema, rows):
    """DataFrame from dicts; missing fields are null."""
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def movements(spark, rows):
    return rows_to_df(spark, schemas.MOVIMENTACOES, rows)


def stock(spark, rows):
    return rows_to_df(spark, schemas.ESTOQUES, rows)


def products(spark, rows):
    return rows_to_df(spark, schemas.PRODUTOS, rows)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.001"))


def parse_number(s):
    if s is None:
        return None
    s = s.strip()
    return Decimal(s).quantize(Decimal("0.001")) if NUMBER.match(s) else None


def replay_model(moves, opening):
    """Date-order replay: {id: (before, after)}."""
    out, bal = {}, {}
    for m in sorted((m for m in moves if m["produto_id"] is not None), key=lambda m: (m["produto_id"], m["data"], m["id"])):
        p = m["produto_id"]
        b = bal.get(p, opening.get(p) or Decimal(0))
        q = m.get("quantidade") or Decimal(0)
        a = b + q if m["tipo"] == "entrada" else b - q if m["tipo"] == "saida" else q
        out[m["id"]] = (b, a)
        bal[p] = a
    return out
