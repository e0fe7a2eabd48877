"""Catalog and lot read paths: denormalised product records, history, lot lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT, RESET
from stockroom.functions.parsing import MICROS_PER_DAY, NOON_MICROS, day_start, utc_date, utc_hhmm
from stockroom.functions.text import like_any_ci
from stockroom.operators.ordering import bucketed_rank, global_rank, top_n
from stockroom.schemas import QTY

def _zero():
    return F.lit(0).cast(QTY)


def _empty_if_null(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def _iso(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))


def one_per_product(details: DataFrame, tie: str | None = None) -> DataFrame:
    """At most one detail row per produto_id (lowest ``tie`` column wins)."""
    d = details.filter(F.col("produto_id").isNotNull())
    if tie is None:
        return d
    cols = [c for c in d.columns if c != "produto_id"]
    picked = d.groupBy("produto_id").agg(F.min_by(F.struct(*cols), F.col(tie)).alias("_r"))
    return picked.select("produto_id", "_r.*")


def latest_lot(lots: DataFrame) -> DataFrame:
    """Most recently received lot per product; a null entry time counts as latest, ties by id."""
    rank = F.struct(F.col("data_entrada").isNull(), F.col("data_entrada"), F.col("id"))
    picked = (
        lots.filter(F.col("produto_id").isNotNull())
        .groupBy("produto_id")
        .agg(F.max_by(F.struct("id", "numero_lote", "validade", "quantidade"), rank).alias("_l"))
    )
    return picked.select(
        "produto_id",
        F.col("_l.id").alias("lote_id"),
        F.col("_l.numero_lote").alias("numero_lote"),
        F.col("_l.validade").alias("validade"),
        F.col("_l.quantidade").alias("quantidade"),
    )


def product_catalog(products: DataFrame, medicines: DataFrame, supplies: DataFrame, stock: DataFrame, lots: DataFrame) -> DataFrame:
    """One display record per product (inactive included) with details, stock and latest lot."""
    m = one_per_product(medicines).select(
        "produto_id", *[F.col(c).alias(f"m_{c}") for c in medicines.columns if c != "produto_id"]
    )
    t = one_per_product(supplies, tie="id").select(
        "produto_id", *[F.col(c).alias(f"t_{c}") for c in supplies.columns if c not in ("produto_id",)]
    )
    e = stock.filter(F.col("produto_id").isNotNull())
    l = latest_lot(lots).select("produto_id", F.col("numero_lote").alias("l_numero_lote"))
    p = products.withColumnRenamed("id", "produto_id")
    j = p.join(m, "produto_id", "left").join(t, "produto_id", "left").join(e, "produto_id", "left").join(l, "produto_id", "left")

    def non_empty(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))

    return j.select(
        F.col("produto_id").alias("id"),
        "nome",
        "tipo",
        _empty_if_null("codigo").alias("codigo"),
        F.when(F.col("tipo") == "material", F.lit("Material")).otherwise(F.lit("Medicamento")).alias("categoria"),
        F.when(F.col("unidade").isNull() | (F.col("unidade") == ""), F.lit("unidade")).otherwise(F.col("unidade")).alias("unidade"),
        "ativo",
        _empty_if_null("observacao").alias("observacao"),
        F.coalesce("estoque_inicial", _zero()).alias("estoqueInicial"),
        F.coalesce("quantidade_atual", _zero()).alias("estoqueAtual"),
        F.coalesce("estoque_minimo", _zero()).alias("estoqueMinimo"),
        F.coalesce("estoque_maximo", _zero()).alias("estoqueMaximo"),
        _empty_if_null("l_numero_lote").alias("lote"),
        _iso(F.coalesce("m_vencimento", "t_vencimento")).alias("validade"),
        F.lit("").alias("localizacao"),
        _empty_if_null(F.coalesce("m_nota_fiscal", "t_nota_fiscal")).alias("nf"),
        F.coalesce("m_entrada", "t_entrada", _zero()).cast(QTY).alias("entradaQtd"),
        _empty_if_null("m_principio_ativo").alias("principio_ativo"),
        _empty_if_null("m_dosagem").alias("dosagem"),
        _empty_if_null("m_forma_farmaceutica").alias("forma_farmaceutica"),
        _empty_if_null("m_apresentacao").alias("apresentacao"),
        _empty_if_null(F.coalesce(non_empty("m_fabricante"), non_empty("t_fabricante"))).alias("fabricante"),
        F.coalesce("m_controlado", F.lit(False)).alias("controlado"),
        _iso(F.coalesce("m_data_fabricacao", "t_data_fabricacao")).alias("dataFabricacao"),
    )


def latest_movement(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Last movement per product by (data, id), with the product name."""
    last = (
        movements.filter(F.col("produto_id").isNotNull())
        .groupBy("produto_id")
        .agg(F.max_by(F.struct("id", "tipo", "quantidade", "data"), F.struct("data", "id")).alias("_m"))
    )
    names = products.select(F.col("id").alias("produto_id"), F.col("nome").alias("produto_nome"))
    return last.join(names, "produto_id", "left").select(
        "produto_id",
        F.col("_m.id").alias("movimentacao_id"),
        F.col("_m.tipo").alias("tipo"),
        F.col("_m.quantidade").alias("quantidade"),
        F.col("_m.data").alias("data"),
        "produto_nome",
    )


def _type_label(tipo: Column) -> Column:
    return F.when(tipo == RECEIPT, F.lit("Entrada")).when(tipo == ISSUE, F.lit("Saída")).otherwise(F.lit("Ajuste"))


def _product_invoice(medicines: DataFrame, supplies: DataFrame) -> DataFrame:
    m = one_per_product(medicines).select("produto_id", F.col("nota_fiscal").alias("_mnf"))
    t = one_per_product(supplies, tie="id").select("produto_id", F.col("nota_fiscal").alias("_tnf"))
    return m.join(t, "produto_id", "full").select("produto_id", F.coalesce("_mnf", "_tnf").alias("_nf"))


def _repeats(movements: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Movements with the number of rows (``_times``) that they become when joined to ``dims`` by these keys.

    Keys are unique as a rule, so only the repeated ones are sent to all tasks.
    """
    times = F.lit(1)
    for key, dim in dims.items():
        repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias(f"_n_{key}")).where(F.col(f"_n_{key}") > 1)
        movements = movements.join(F.broadcast(repeated), key, "left")
        times = times * F.coalesce(f"_n_{key}", F.lit(1))
    return movements.withColumn("_times", times)


def movement_history(
    movements: DataFrame,
    products: DataFrame,
    users: DataFrame,
    lots: DataFrame | None = None,
    medicines: DataFrame | None = None,
    supplies: DataFrame | None = None,
    produto: str | None = None,
    usuario: str | None = None,
) -> DataFrame:
    """Every movement as a display record, newest first (``ordem``); without ``lots``, lot and invoice stay empty.

    ``produto`` and ``usuario`` keep the movements of products and users with that name.
    """
    product = products.select(F.col("id").alias("produto_id"), F.col("nome").alias("_pnome"))
    user = users.select(F.col("id").alias("responsavel_id"), F.col("nome").alias("_unome"))
    dims = {"responsavel_id": user, "produto_id": product}
    nf, lote = F.lit(""), F.lit("")
    m = movements.join(user, "responsavel_id", "left")
    if lots is not None:
        lowest = lots.filter(F.col("produto_id").isNotNull()).groupBy("produto_id").agg(F.min("numero_lote").alias("_min_lote"))
        product = product.join(_product_invoice(medicines, supplies), "produto_id", "full").join(lowest, "produto_id", "full")
        by_id = lots.select(F.col("id").alias("lote_id"), F.col("numero_lote").alias("_lote_link"))
        dims |= {"produto_id": product, "lote_id": by_id}
        # Movements without a lot match none, but are spread over all tasks by their own id.
        linked = by_id.select(F.col("lote_id").alias("_lot"), F.lit(True).alias("_has_lot"), "_lote_link")
        m = m.withColumns({"_lot": F.coalesce("lote_id", "id"), "_has_lot": F.col("lote_id").isNotNull()}).join(linked, ["_lot", "_has_lot"], "left")
        nf, lote = _empty_if_null("_nf"), F.coalesce("_lote_link", "_min_lote", F.lit(""))
    if usuario is not None:
        m = m.filter(F.col("_unome") == usuario)
    # Numbered before the texts to display are made, so that these are not moved between tasks.
    if produto is not None:
        m = _numbered(m.join(product.where(F.col("_pnome") == produto), "produto_id"), None)
    else:
        # What is known of products is added last for the same reason.  Should an id be that of
        # several products, its movements leave room for the positions of their copies.
        counted = _repeats(movements, dims) if usuario is None else None
        m = _numbered(_repeats(m, {"produto_id": product}), counted, "_times")
        copy = F.row_number().over(Window.partitionBy("produto_id").orderBy("_pnome")) - 1
        m = m.join(product.where("produto_id is not null").withColumn("_copy", copy), "produto_id", "left")
        m = m.withColumn("ordem", F.col("ordem") + F.coalesce("_copy", F.lit(0)))
    return m.select(
        "id",
        F.date_format(utc_date("data"), "yyyy-MM-dd").alias("data"),
        utc_hhmm("data").alias("hora"),
        _empty_if_null("_pnome").alias("medicamento"),
        "produto_id",
        _type_label(F.col("tipo")).alias("tipo"),
        F.coalesce("quantidade", _zero()).alias("quantidade"),
        F.coalesce("estoque_anterior", _zero()).alias("estoqueAnterior"),
        F.coalesce("estoque_posterior", _zero()).alias("estoquePosterior"),
        nf.alias("nf"),
        lote.alias("lote"),
        _empty_if_null("_unome").alias("responsavel"),
        _empty_if_null("observacao").alias("observacao"),
        F.coalesce("origem", F.lit("manual")).alias("origem"),
        "ordem",
    )


#: Letters of a name, and ids of one noon, that share a bucket when rows are numbered.
NAME_BUCKET = 6
IDS_IN_BUCKET = 50_000


def _numbered(movements: DataFrame, counted: DataFrame | None, times: str | None = None) -> DataFrame:
    # Newest first.  Buckets are monotone in (data desc, id desc): the UTC day, then whether
    # the time is before, at or after noon, and at noon, which most movements bear, a range of ids.
    day = utc_date("data")
    of_noon = F.signum(F.unix_micros("data") - F.unix_date(day) * MICROS_PER_DAY - NOON_MICROS).cast("int")
    ids = F.when(of_noon == 0, F.floor(F.col("id") / IDS_IN_BUCKET)).otherwise(F.lit(0))
    return bucketed_rank(movements, F.struct(day, of_noon, ids), True, [F.col("data").desc(), F.col("id").desc()], counted=counted, times=times)


TYPE_FILTERS = {"entrada": RECEIPT, "Entrada": RECEIPT, "saida": ISSUE, "Saída": ISSUE, "ajuste": RESET, "Ajuste": RESET}


def filter_movements(
    movements: DataFrame,
    products: DataFrame,
    users: DataFrame,
    inicio: dt.date | None = None,
    fim: dt.date | None = None,
    tipo: str | None = None,
    origem: str | None = None,
    produto: str | None = None,
    usuario: str | None = None,
) -> DataFrame:
    """Movement export with optional ANDed filters; 'todos' disables a filter.

    Dates are inclusive whole UTC days.  An unknown ``tipo`` is an error.
    """

    def active(v):
        return v is not None and v != "todos"

    # Conditions on stored columns, so that the scan skips what they exclude.
    if active(inicio):
        movements = movements.filter(F.col("data") >= day_start(inicio))
    if active(fim):
        movements = movements.filter(F.col("data") < day_start(fim + dt.timedelta(days=1)))
    if active(tipo):
        if tipo not in TYPE_FILTERS:
            raise ValueError(f"unknown movement type filter: {tipo!r}")
        code = TYPE_FILTERS[tipo]
        other = F.col("tipo").isNull() | ~F.col("tipo").isin(RECEIPT, ISSUE)
        movements = movements.filter(other if code == RESET else F.col("tipo") == code)
    if active(origem):
        movements = movements.filter(F.col("origem") == origem)
    return movement_history(
        movements, products, users, produto=produto if active(produto) else None, usuario=usuario if active(usuario) else None
    )


def available_lots(lots: DataFrame, products: DataFrame, produto_id: str | None = None) -> DataFrame:
    """Lots with quantity left of active products, in name/expiry order."""
    p = products.filter(F.col("ativo").eqNullSafe(True)).select(
        F.col("id").alias("produto_id"), "nome", "codigo", "tipo"
    )
    l = lots.filter(F.col("quantidade") > 0)
    if produto_id is not None:
        l = l.filter(F.col("produto_id") == produto_id)
        p = p.filter(F.col("produto_id") == produto_id)
    j = l.join(p, "produto_id", "inner").select(
        F.col("id").alias("lote_id"), "produto_id", "numero_lote", "validade", "quantidade", "nome", "codigo", "tipo"
    )
    # The beginning of the name is monotone in the (binary) name order.
    return bucketed_rank(
        j,
        F.substring("nome", 1, NAME_BUCKET),
        False,
        [F.col("nome").asc(), F.col("validade").asc_nulls_last(), F.col("numero_lote").asc(), F.col("lote_id").asc()],
    )


def list_products(products: DataFrame, por_tipo: bool = False) -> DataFrame:
    """All products by lower-cased name (nulls last), optionally by type first."""
    order = ([F.col("tipo").asc()] if por_tipo else []) + [F.lower("nome").asc_nulls_last(), F.col("id").asc()]
    p = products.select("id", "nome", "tipo")
    if por_tipo:
        return global_rank(p, order)
    # Rows are numbered per beginning of the lower-cased name, a bucket that
    # is monotone in the order (null names form the last bucket).
    return bucketed_rank(p, F.substring(F.lower("nome"), 1, NAME_BUCKET), False, order, nulls_last=True)


def lookup_by_key(keys: DataFrame, products: DataFrame) -> DataFrame:
    """Each distinct key with whether a product has exactly that id, and its name and state."""
    k = keys.select("id").filter(F.col("id").isNotNull()).distinct()
    p = products.select("id", "nome", "ativo", F.lit(True).alias("_hit"))
    return k.join(p, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("encontrado"), "nome", "ativo"
    )


def search_names(products: DataFrame, patterns: list[str], n: int = 10) -> DataFrame:
    """First ``n`` products by (nome, id) whose name matches any LIKE pattern, ignoring case."""
    hits = products.filter(like_any_ci("nome", patterns)).select("id", "nome")
    return top_n(hits, [F.col("nome").asc(), F.col("id").asc()], n)


def expiring_lots(lots: DataFrame, products: DataFrame, data_ref: dt.date, dias: int) -> DataFrame:
    """Lots with stock that are expired or expire within ``dias`` days of ``data_ref``."""
    ref = F.lit(data_ref).cast("date")
    l = lots.filter((F.col("quantidade") > 0) & F.col("validade").isNotNull() & (F.col("validade") <= F.date_add(ref, dias)))
    p = products.select(F.col("id").alias("produto_id"), "nome")
    return l.join(p, "produto_id", "inner").select(
        F.col("id").alias("lote_id"),
        "produto_id",
        "nome",
        "numero_lote",
        "validade",
        "quantidade",
        F.datediff("validade", ref).cast("int").alias("dias_restantes"),
    )


def stock_below_minimum(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Active products whose stored stock is below a positive minimum, with the shortfall."""
    p = products.filter(F.col("ativo").eqNullSafe(True)).select(F.col("id").alias("produto_id"), "nome", "tipo")
    cur = F.coalesce("quantidade_atual", _zero())
    s = stock.filter(F.col("estoque_minimo").isNotNull() & (F.col("estoque_minimo") > 0) & (cur < F.col("estoque_minimo")))
    return s.join(p, "produto_id", "inner").select(
        "produto_id",
        "nome",
        "tipo",
        cur.alias("quantidade_atual"),
        "estoque_minimo",
        (F.col("estoque_minimo") - cur).cast(QTY).alias("falta"),
    )


def lot_stock_mismatch(stock: DataFrame, lots: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows of known products whose lots do not add up to the stored current stock."""
    sums = lots.filter(F.col("produto_id").isNotNull()).groupBy("produto_id").agg(
        F.sum(F.coalesce("quantidade", _zero())).alias("_soma"), F.count(F.lit(1)).alias("_n")
    )
    known = products.select(F.col("id").alias("produto_id"))
    s = stock.join(known, "produto_id", "left_semi").join(sums, "produto_id", "left")
    soma = F.coalesce("_soma", F.lit(0).cast("decimal(28,3)")).cast("decimal(28,3)")
    cur = F.coalesce("quantidade_atual", _zero())
    out = s.select(
        "produto_id",
        soma.alias("soma_lotes"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("lotes"),
        cur.alias("quantidade_atual"),
        (cur - soma).cast("decimal(28,3)").alias("diferenca"),
    )
    return out.filter(F.col("diferenca") != 0)


def detail_type_conflicts(products: DataFrame, medicines: DataFrame, supplies: DataFrame) -> DataFrame:
    """Products whose detail rows disagree with their type: 'ambos', 'tipo_trocado' or 'sem_detalhe'."""
    m = medicines.select("produto_id").filter(F.col("produto_id").isNotNull()).distinct().withColumn("_m", F.lit(True))
    t = supplies.select("produto_id").filter(F.col("produto_id").isNotNull()).distinct().withColumn("_t", F.lit(True))
    j = products.select(F.col("id").alias("produto_id"), "tipo").join(m, "produto_id", "left").join(t, "produto_id", "left")
    has_m = F.coalesce("_m", F.lit(False))
    has_t = F.coalesce("_t", F.lit(False))
    is_mat = F.coalesce(F.col("tipo") == "material", F.lit(False))
    own, other = F.when(is_mat, has_t).otherwise(has_m), F.when(is_mat, has_m).otherwise(has_t)
    situacao = (
        F.when(has_m & has_t, F.lit("ambos"))
        .when(~own & other, F.lit("tipo_trocado"))
        .when(~has_m & ~has_t, F.lit("sem_detalhe"))
    )
    return j.select(
        F.col("produto_id").alias("id"), "tipo", has_m.alias("tem_medicamento"), has_t.alias("tem_material"), situacao.alias("situacao")
    ).filter(F.col("situacao").isNotNull())


def reorder_suggestions(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Active products below their minimum, with the quantity that brings them to a usable maximum."""
    low = stock_below_minimum(stock, products).drop("falta", "estoque_minimo")
    limits = stock.select("produto_id", "estoque_minimo", "estoque_maximo")
    missing = (F.col("estoque_maximo") - F.col("quantidade_atual")).cast(QTY)
    return low.join(limits, "produto_id").select(
        "produto_id", "nome", "tipo", "quantidade_atual", "estoque_minimo", "estoque_maximo",
        F.when(F.col("estoque_maximo") >= F.col("estoque_minimo"), missing).alias("quantidade_sugerida"),
    )


def lot_ledger_reconciliation(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Per lot, the stored quantity against receipts minus issues linked to it in the ledger."""
    total = "decimal(28,3)"

    def moved(kind: str, name: str):
        return F.coalesce(F.sum(F.when(F.col("tipo") == kind, F.col("quantidade"))), F.lit(0)).cast(total).alias(name)

    # Summed per lot before the join, so a busy lot is one row there.
    linked = movements.filter(F.col("lote_id").isNotNull()).groupBy("lote_id").agg(moved("entrada", "recebido"), moved("saida", "saido"))
    stored = lots.select(F.col("id").alias("lote_id"), "produto_id", "numero_lote", "quantidade")
    received, issued = (F.coalesce(c, F.lit(0)).cast(total) for c in ("recebido", "saido"))
    return stored.join(linked, "lote_id", "full").select(
        "lote_id", "produto_id", "numero_lote", "quantidade", received.alias("recebido"), issued.alias("saido"),
        (F.coalesce("quantidade", F.lit(0)) - (received - issued)).cast(total).alias("diferenca"),
    )


def expiry_exposure(lots: DataFrame, products: DataFrame, reference: dt.date) -> DataFrame:
    """Per product, stock in lots that expire within 30, 60 and 90 days of a date."""
    days = F.date_diff("validade", F.lit(reference))
    due = lots.filter((F.col("quantidade") > 0) & F.col("validade").between(F.lit(reference), F.date_add(F.lit(reference), 90)))
    sums = due.groupBy("produto_id").agg(
        *(F.coalesce(F.sum(F.when(days <= n, F.col("quantidade"))), F.lit(0)).cast("decimal(28,3)").alias(f"ate_{n}") for n in (30, 60, 90))
    )
    return sums.join(products.select(F.col("id").alias("produto_id"), "nome"), "produto_id").select("produto_id", "nome", "ate_30", "ate_60", "ate_90")
