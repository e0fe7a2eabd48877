"""Movement uploads: validation, posting in upload order, history and audit.

Uploads are posted in (recebido_em, importacao_id) order and rows by linha,
with balances carried from upload to upload, through the same overdraft fold
as manual posting (``posting.fold_in_order``).  The fold's segment scan is
chunked by hour of upload time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT, strict_code, type_text
from stockroom.functions.parsing import from_milli, noon_utc, parse_day, parse_number, to_milli
from stockroom.functions.text import is_blank, json_payload, movement_note
from stockroom.operators.ordering import top_n
from stockroom.operators.posting import (
    BAD_QUANTITY,
    INSUFFICIENT,
    KIND_ADD,
    KIND_REJECTED,
    KIND_SET,
    KIND_SUB,
    NOT_FOUND,
    fold_in_order,
    stock_seeds,
)
from stockroom.session import kept

BAD_DATE = "Data inválida"
BAD_TYPE = "Tipo de movimentação inválido"
UNKNOWN_FILE = "desconhecido"
ERRORS_KEPT = 50
UPLOAD_ORDER = ["recebido_em", "importacao_id", "linha"]
HOUR_MICROS = 3_600_000_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows delivered twice (same upload and line) count once."""
    return rows.dropDuplicates(["importacao_id", "linha"])


def validate_movements(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct upload row with its first failing rule (or valid) and parsed fields.

    Columns: importacao_id, linha, produto, valido, motivo, tipo, quantidade,
    data, plus the raw fields needed downstream.
    """
    known = products.select(F.col("id").alias("produto_id"), F.lit(True).alias("_known")).filter(F.col("produto_id").isNotNull())
    r = distinct_rows(rows).join(known, "produto_id", "left")
    q = parse_number("quantidade")
    day = parse_day("data")
    r = r.withColumn("_q", q).withColumn("_day", day).withColumn("_tnorm", type_text("tipo"))
    r = r.withColumn("_tipo", strict_code("_tnorm"))
    motivo = (
        F.when(is_blank("produto_id") | F.col("_known").isNull(), F.lit(NOT_FOUND))
        .when(F.col("_q").isNull() | (F.col("_q") <= 0), F.lit(BAD_QUANTITY))
        .when(F.col("_day").isNull(), F.lit(BAD_DATE))
        .when(F.col("_tipo").isNull(), F.lit(BAD_TYPE))
    )
    return r.select(
        "importacao_id",
        "linha",
        F.when(F.col("produto").isNull() | (F.col("produto") == ""), F.lit("N/A")).otherwise(F.col("produto")).alias("produto"),
        motivo.isNull().alias("valido"),
        motivo.alias("motivo"),
        F.col("_tipo").alias("tipo"),
        F.col("_q").alias("quantidade"),
        noon_utc("_day").alias("data"),
        "produto_id",
        "nome_arquivo",
        "usuario_id",
        "recebido_em",
        "estoquePosterior",
        "observacao",
        F.col("motivo").alias("motivo_informado"),
    )


def upload_events(validated: DataFrame) -> DataFrame:
    """Validated rows with their fold kind and amount (thousandths)."""
    target = parse_number("estoquePosterior")
    set_to = F.when(target.isNotNull() & (target != 0), target).otherwise(F.col("quantidade"))
    kind = (
        F.when(~F.col("valido"), F.lit(KIND_REJECTED))
        .when(F.col("tipo") == RECEIPT, F.lit(KIND_ADD))
        .when(F.col("tipo") == ISSUE, F.lit(KIND_SUB))
        .otherwise(F.lit(KIND_SET))
    )
    amt = F.when(F.col("tipo").isin(RECEIPT, ISSUE), to_milli("quantidade")).otherwise(to_milli(set_to))
    return validated.withColumn("_kind", kind).withColumn("_amt", F.when(F.col("valido"), amt))


def upload_outcomes(folded: DataFrame) -> DataFrame:
    """Folded upload rows as outcomes: status, reason and balances."""
    failed = ~F.col("_ok")
    return folded.select(
        "importacao_id",
        "linha",
        F.when(F.col("_ok"), F.lit("importado")).otherwise(F.lit("erro")).alias("status"),
        F.when(failed, F.coalesce("motivo", F.lit(INSUFFICIENT))).alias("motivo"),
        "produto_id",
        "tipo",
        "quantidade",
        from_milli("_before").alias("estoque_anterior"),
        from_milli("_after").alias("estoque_posterior"),
        "data",
        "produto",
        "nome_arquivo",
        "usuario_id",
        "recebido_em",
        "observacao",
        "motivo_informado",
    )


def post_uploads(validated: DataFrame, stock: DataFrame) -> DataFrame:
    """Post valid rows in upload order; one outcome row per distinct input row."""
    chunk = F.floor(F.unix_micros("recebido_em") / F.lit(HOUR_MICROS)).cast("long")
    # The fold reads its rows several times, so they are validated once and written.
    events = kept(upload_events(validated).drop("valido", "estoquePosterior"), "upload-events")
    folded = fold_in_order(events, stock_seeds(stock), UPLOAD_ORDER, chunk)
    return upload_outcomes(folded)


OUTCOME_COLUMNS = [
    "importacao_id", "linha", "status", "motivo", "produto_id", "tipo", "quantidade",
    "estoque_anterior", "estoque_posterior", "data",
]


def import_movements(rows: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Outcome of every distinct upload row: imported with balances, or failed with a reason."""
    return post_uploads(validate_movements(rows, products), stock)


def import_summary(outcomes: DataFrame) -> DataFrame:
    """One history row per upload with counts and the first fifty errors as JSON."""
    failed = F.col("status") == "erro"
    per = outcomes.groupBy("importacao_id").agg(
        F.min("nome_arquivo").alias("_arq"),
        F.min("usuario_id").alias("usuario_id"),
        F.min("recebido_em").alias("data_importacao"),
        F.count(F.lit(1)).alias("total_registros"),
        F.count_if(~failed).alias("registros_importados"),
        F.count_if(failed).alias("registros_com_erro"),
    )
    w = Window.partitionBy("importacao_id").orderBy("linha")
    first_errors = (
        outcomes.filter(failed)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= ERRORS_KEPT)
        .groupBy("importacao_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(F.col("linha"), F.col("produto"), F.col("motivo").alias("erro")))).alias("_errs")
        )
    )
    j = per.join(first_errors, "importacao_id", "left")
    return j.select(
        "importacao_id",
        F.coalesce("_arq", F.lit(UNKNOWN_FILE)).alias("nome_arquivo"),
        "usuario_id",
        "data_importacao",
        F.col("total_registros").cast("long"),
        F.col("registros_importados").cast("long"),
        F.lit(0).cast("long").alias("registros_ignorados"),
        F.col("registros_com_erro").cast("long"),
        F.when(F.col("_errs").isNotNull(), F.to_json("_errs")).alias("observacoes"),
    )


def import_error_reasons(outcomes: DataFrame) -> DataFrame:
    """How often each rejection reason occurs, in rows and in uploads."""
    return (
        outcomes.filter(F.col("status") == "erro")
        .groupBy("motivo")
        .agg(F.count(F.lit(1)).alias("linhas"), F.count_distinct("importacao_id").alias("importacoes"))
    )


def recent_imports(history: DataFrame, users: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest uploads with the uploader's name."""
    names = users.select(F.col("id").alias("usuario_id"), F.col("nome").alias("usuario_nome"))
    top = top_n(history, [F.col("data_importacao").desc(), F.col("importacao_id").desc()], n)
    return top.join(names, "usuario_id", "left").select(
        "importacao_id", "nome_arquivo", "usuario_nome", "data_importacao", "total_registros",
        "registros_importados", "registros_ignorados", "registros_com_erro", "ordem",
    )


def imported_ledger_rows(outcomes: DataFrame) -> DataFrame:
    """Imported rows as new ledger rows (origem 'importacao'); ids hash the upload and line."""
    ok = outcomes.filter(F.col("status") == "importado")
    return ok.select(
        F.xxhash64("importacao_id", "linha").alias("id"),
        "produto_id",
        "tipo",
        "quantidade",
        "estoque_anterior",
        "estoque_posterior",
        "data",
        movement_note("observacao", "motivo_informado").alias("observacao"),
        F.col("usuario_id").alias("responsavel_id"),
        F.lit("importacao").alias("origem"),
        F.lit(None).cast("long").alias("lote_id"),
    )


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Failed rows with upload, line, product label and reason."""
    return outcomes.filter(F.col("status") == "erro").select("importacao_id", "nome_arquivo", "linha", "produto", "motivo")


def import_audit(history: DataFrame) -> DataFrame:
    """One audit row per upload with the file name and its counts as JSON."""
    payload = json_payload(
        F.col("nome_arquivo").alias("arquivo"),
        F.col("total_registros").alias("total"),
        F.col("registros_importados").alias("importados"),
        F.col("registros_ignorados").alias("ignorados"),
        F.col("registros_com_erro").alias("comErro"),
    )
    return history.select(
        "usuario_id",
        F.lit("importacao_movimentacoes").alias("acao"),
        F.lit("movimentacoes").alias("tabela"),
        F.col("importacao_id").alias("chave"),
        F.lit(None).cast("string").alias("dados_anteriores"),
        payload.alias("dados_novos"),
        F.col("data_importacao").alias("criado_em"),
    )


def accepted_balances(outcomes: DataFrame, order: list[str], ok: Column) -> DataFrame:
    """produto_id -> last balance among accepted rows."""
    return outcomes.filter(ok & F.col("produto_id").isNotNull()).groupBy("produto_id").agg(
        F.max_by("estoque_posterior", F.struct(*order)).alias("_new")
    )
