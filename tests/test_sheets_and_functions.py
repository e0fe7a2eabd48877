"""Spreadsheet import and column functions: the worked examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.movement_types import movement_type_lenient, movement_type_strict
from stockroom.functions.parsing import excel_serial_to_date, parse_number
from stockroom.functions.text import normalize_key

from helpers import D, rows_to_df


def s(v):
    return {"kind": "s", "value": v}


def n(v):
    return {"kind": "n", "value": str(v)}


Z = {"kind": "z", "value": None}


def _grid(spark):
    rows = [
        [s("PLANILHA AGOSTO")],
        [s("Medicamento"), Z, s("NF"), s("ENT."), Z, Z, s("1/8"), s("2/8"), s("31/8"), s("TOTAL")],
        [s("Dipirona"), Z, n(101), n(5), n(20), n(10), n(4), Z],
        [s("dipirona"), n(46235), n(202), n(9), n(15), n(12), n(7), n(9), s("x")],
        [s("Luva P"), Z, Z, Z, n(3), Z, Z, n(1)],
        [s("  "), n(1)],
        [n(5), n(1)],
    ]
    data = [{"file": "f.xlsx", "sheet": "Agosto", "ano": 2026, "mes": 8, "row_idx": i, "cells": c} for i, c in enumerate(rows)]
    data.append(dict(data[2]))  # a row delivered twice
    return rows_to_df(spark, schemas.SHEET_GRID, data)


def test_movement_type_rules(spark):
    df = spark.createDataFrame(
        [("Devolução",), (" DISPENSAÇÃO ",), ("Correção",), ("ajuste de entrada",), ("transferência",), ("Saída",), ("compra",), (None,)],
        "t string",
    )
    got = [(r.t, r.s, r.l) for r in df.select("t", movement_type_strict("t").alias("s"), movement_type_lenient("t").alias("l")).collect()]
    assert got == [
        ("Devolução", "entrada", "ajuste"), (" DISPENSAÇÃO ", "saida", "ajuste"), ("Correção", "ajuste", "ajuste"),
        ("ajuste de entrada", "entrada", "entrada"), ("transferência", None, "ajuste"), ("Saída", "saida", "saida"),
        ("compra", "entrada", "ajuste"), (None, None, "ajuste"),
    ]


def test_excel_serials_numbers_and_keys(spark):
    df = spark.createDataFrame([("40000",), ("40001",), ("46235.75",), ("49999",), ("50000",), ("abc",)], "v string")
    got = [r.d for r in df.select(excel_serial_to_date("v").alias("d")).collect()]
    assert got == [None, dt.date(2009, 7, 7), dt.date(2026, 8, 1), dt.date(2036, 11, 20), None, None]
    nums = spark.createDataFrame([(" 7 ",), ("2,5",), ("1e3",), ("NaN",), ("5 un",), ("",), (None,), ("-3",)], "q string")
    assert [r.x for r in nums.select(parse_number("q").alias("x")).collect()] == [D(7), None, D(1000), None, None, None, None, D(-3)]
    keys = spark.createDataFrame([(" gaze\t",), (" Água ",), (None,)], "k string")
    assert [r.x for r in keys.select(normalize_key("k").alias("x")).collect()] == ["GAZE", "ÁGUA", ""]


def test_small_column_helpers(spark):
    from stockroom.functions.parsing import day_header_to_date, is_valid_date, movement_timestamp
    from stockroom.functions.text import generated_name, json_payload, movement_note, or_default

    df = spark.createDataFrame(
        [("5/7", 2026, 8, "", None, "2024-02-30"), ("31/4", 2026, 4, "nota", "motivo", "2024-02-03"), ("05/12", 2025, 12, None, "m", "x")],
        "label string, ano int, mes int, obs string, mot string, d string",
    )
    got = df.select(
        day_header_to_date("label", F.col("ano"), F.col("mes")).alias("day"),
        movement_note("obs", "mot").alias("note"),
        is_valid_date("d").alias("ok"),
        or_default("obs", "-").alias("od"),
    ).collect()
    assert [r.day for r in got] == [dt.date(2026, 8, 5), None, dt.date(2025, 12, 5)]
    assert [r.note for r in got] == ["", "nota", "m"]
    assert [r.ok for r in got] == [False, True, False]
    assert [r.od for r in got] == ["-", "nota", "-"]
    stamp = spark.createDataFrame([(dt.datetime(2026, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc), 9)], "ts timestamp, seq long")
    row = stamp.select(
        generated_name("completo", F.col("ts")).alias("snap"), generated_name("lote", F.col("ts"), F.col("seq")).alias("lot"),
        movement_timestamp(F.lit("2026-01-02"), F.col("ts")).alias("mt"), json_payload(F.lit("é").alias("a"), F.lit(None).cast("int").alias("b")).alias("j"),
    ).first()
    assert row.snap == "BACKUP_COMPLETO_04-03-2026_0506"
    assert row.lot == "LOTE-1772600767000-9"
    assert row.mt == dt.datetime(2026, 1, 2, 12, 0)
    assert row.j == '{"a":"é","b":null}'
