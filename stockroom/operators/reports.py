"""Aggregate reports over the ledger and the catalog.

All are hash aggregations with map-side partial aggregation, so a hot
product or user adds rows to one group but never ships them whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT, movement_type_lenient, strict_code, type_text
from stockroom.functions.parsing import day_start, utc_date, utc_month
from stockroom.operators.ordering import bucketed_rank

SUM = "decimal(28,3)"


def daily_movement_totals(movements: DataFrame) -> DataFrame:
    """Movement count and stored quantity per UTC day, with its position in date order."""
    daily = movements.groupBy(utc_date("data").alias("dia")).agg(
        F.count(F.lit(1)).alias("movimentos"), F.sum("quantidade").cast(SUM).alias("quantidade")
    )
    return bucketed_rank(daily, F.col("dia"), False, [F.col("dia").asc()])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table (repeated rows included), as one union of small aggregates."""
    parts = [df.select(F.lit(name).alias("tabela"), F.count(F.lit(1)).cast("long").alias("linhas")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_counts(products: DataFrame) -> DataFrame:
    """Products per type, inactive included; null is its own type."""
    return products.groupBy("tipo").agg(F.count(F.lit(1)).alias("produtos"))


def monthly_consumption(movements: DataFrame) -> DataFrame:
    """Receipts, issues and resets per product and UTC month."""
    t = F.col("tipo")
    return (
        movements.filter(F.col("produto_id").isNotNull())
        .groupBy("produto_id", utc_month("data").alias("mes"))
        .agg(
            F.count_if(t == RECEIPT).alias("entradas"),
            F.count_if(t == ISSUE).alias("saidas"),
            F.coalesce(F.sum(F.when(t == RECEIPT, F.col("quantidade"))), F.lit(0)).cast(SUM).alias("quantidade_entrada"),
            F.coalesce(F.sum(F.when(t == ISSUE, F.col("quantidade"))), F.lit(0)).cast(SUM).alias("quantidade_saida"),
            F.count_if(~F.coalesce(t.isin(RECEIPT, ISSUE), F.lit(False))).alias("ajustes"),
        )
    )


def user_activity(movements: DataFrame, users: DataFrame) -> DataFrame:
    """Movements per user and UTC month, split by type, with the user's name."""
    t = F.col("tipo")
    per = movements.groupBy("responsavel_id", utc_month("data").alias("mes")).agg(
        F.count(F.lit(1)).alias("movimentos"),
        F.count_if(t == RECEIPT).alias("entradas"),
        F.count_if(t == ISSUE).alias("saidas"),
        F.count_if(~F.coalesce(t.isin(RECEIPT, ISSUE), F.lit(False))).alias("ajustes"),
        F.count_distinct("produto_id").alias("produtos"),
    )
    names = users.select(F.col("id").alias("responsavel_id"), "nome")
    return per.join(names, "responsavel_id", "left").select(
        "responsavel_id", "nome", "mes", "movimentos", "entradas", "saidas", "ajustes", "produtos"
    )


def encoding_audit(products: DataFrame) -> DataFrame:
    """Every character above U+007F in product names, with its code-point position and code."""
    chars = products.select("id", F.regexp_extract_all(F.col("nome"), F.lit(r"(?s)."), 0).alias("_cs"))
    ex = chars.select("id", F.posexplode("_cs").alias("_pos", "caractere"))
    code = F.conv(F.hex(F.encode("caractere", "UTF-32")), 16, 10).cast("long")
    ex = ex.withColumn("_cp", code).filter(F.col("_cp") > 127)
    return ex.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("posicao"),
        "caractere",
        F.format_string("U+%04X", F.col("_cp")).alias("codigo"),
    )


def movement_type_mapping(raw_types: DataFrame) -> DataFrame:
    """Each distinct raw type spelling (null included) with its strict and lenient code."""
    g = raw_types.groupBy(F.col("tipo").alias("tipo_bruto")).agg(F.count(F.lit(1)).alias("linhas"))
    return g.withColumn("_tnorm", type_text("tipo_bruto")).select(
        "tipo_bruto",
        strict_code("_tnorm").alias("estrito"),
        movement_type_lenient("tipo_bruto").alias("leniente"),
        "linhas",
    )


def days_of_cover(movements: DataFrame, stock: DataFrame, products: DataFrame, window_days: int = 90) -> DataFrame:
    """How many days each active product's stored stock lasts at its recent issue rate.

    The rate is the issued quantity of the last ``window_days`` days of the
    ledger (up to its latest UTC day) divided by ``window_days``; products
    without issues in the window have no cover figure.
    """
    # The ledger's last day is one scalar (an aggregate), used as a literal bound.
    ref = movements.agg(utc_date(F.max("data"))).first()[0]
    issues = movements.filter((F.col("tipo") == ISSUE) & F.col("produto_id").isNotNull())
    if ref is not None:
        issues = issues.filter(F.col("data") >= day_start(ref - dt.timedelta(days=window_days - 1)))
    recent = issues.groupBy("produto_id").agg(F.sum("quantidade").alias("_issued"))
    active = products.filter(F.col("ativo").eqNullSafe(True)).select(F.col("id").alias("produto_id"), "nome")
    s = stock.join(active, "produto_id", "inner").join(recent, "produto_id", "left")
    rate = (F.coalesce("_issued", F.lit(0)).cast("double") / F.lit(float(window_days)))
    cur = F.coalesce("quantidade_atual", F.lit(0)).cast("double")
    return s.select(
        "produto_id", "nome", F.coalesce("quantidade_atual", F.lit(0).cast("decimal(18,3)")).alias("quantidade_atual"),
        rate.alias("saida_media_diaria"), F.when(rate > 0, cur / rate).alias("dias_cobertura"),
    )
