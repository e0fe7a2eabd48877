"""Positions in ordered reports, and small rules of the text helpers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions.text import strip_accents
from stockroom.operators import catalog
from tests.helpers import movements, products, rows_to_df, ts


def test_products_without_a_name_have_positions(spark):
    names = ["beta", None, "Alfa", "alfa", None, "", "betão"]
    rows = [{"id": str(i), "nome": n, "tipo": "material", "created_at": ts(1)} for i, n in enumerate(names)]
    got = {r.ordem: r.id for r in catalog.list_products(products(spark, rows)).collect()}
    assert got == {1: "5", 2: "2", 3: "3", 4: "0", 5: "6", 6: "1", 7: "4"}


def test_accents_of_all_latin_letters(spark):
    assert spark.range(1).select(strip_accents(F.lit("Ĩũā ç ẽ Ñ é ß ø"))).first()[0] == "Iua c e N e ß ø"


def _users(spark, *rows):
    return rows_to_df(spark, schemas.USUARIOS, [{"id": i, "nome": n} for i, n in rows])


def _lots_and_details(spark, lots):
    return [rows_to_df(spark, schema, rows) for schema, rows in ((schemas.LOTES, lots), (schemas.MEDICAMENTOS, []), (schemas.MATERIAIS, []))]


def test_history_counts_the_rows_of_repeated_users_products_and_lots(spark):
    rows = [{"id": i, "produto_id": "pq"[i % 2], "responsavel_id": "ab"[i % 3 == 0], "lote_id": 7 if i % 5 == 0 else None, "data": ts(1 + i // 4)} for i in range(20)]
    lots = [{"id": 7, "produto_id": "p", "numero_lote": n} for n in ("L1", "L2")]
    people, named = _users(spark, ("a", "Ana"), ("b", "Bia"), ("b", "Bela")), products(spark, [{"id": "p", "nome": "x"}, {"id": "p", "nome": "y"}])
    got = catalog.movement_history(movements(spark, rows), named, people, *_lots_and_details(spark, lots)).collect()
    times = [(1 + (i % 3 == 0)) * (1 + (i % 2 == 0)) * (1 + (i % 5 == 0)) for i in range(20)]
    assert [r.id for r in sorted(got, key=lambda r: r.ordem)] == [i for i in reversed(range(20)) for _ in range(times[i])]
    assert [r.ordem for r in sorted(got, key=lambda r: r.ordem)] == list(range(1, sum(times) + 1))


def test_a_lot_is_not_taken_for_that_of_a_movement_without_one(spark):
    rows = [{"id": 7, "produto_id": "p", "lote_id": None, "data": ts(1)}, {"id": 8, "produto_id": "p", "lote_id": 7, "data": ts(1)}]
    lots = [{"id": 7, "produto_id": "q", "numero_lote": "L7"}, {"id": 9, "produto_id": "p", "numero_lote": "L9"}]
    got = catalog.movement_history(movements(spark, rows), products(spark, []), _users(spark), *_lots_and_details(spark, lots)).collect()
    assert {r.id: r.lote for r in got} == {7: "L9", 8: "L7"}


def _joins_of_large_tables(df):
    return df._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin")


def test_numbering_the_history_does_not_join_the_ledger_again(spark):
    ledger, named, people = movements(spark, []), products(spark, []), _users(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Users, products, and the first position of each bucket.
        assert _joins_of_large_tables(catalog.filter_movements(ledger, named, people)) == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_names_of_products_are_not_moved_to_number_movements(spark):
    found = catalog.filter_movements(movements(spark, []), products(spark, []), _users(spark))
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(_bucket", plan)
    assert moved and not any("_pnome" in columns for columns in moved)
