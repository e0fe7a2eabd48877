"""Corrections to the ledger: deleting movements, with lot reversal, replay and audit.

A deletion's recomputed balance is the product's closing balance once this
and every earlier deleted movement are gone.  A closing balance is the value
of the last remaining reset plus the signed deltas after it (or the opening
plus all deltas), so it needs, per product, only: the last reset that is never
deleted, the running signed sum at a few positions from there on (from the
distributed day scan of the ledger), and the deleted movements themselves.  A fold
over each product's deletion requests then keeps a heap of candidate resets
and a Fenwick tree of deleted deltas by position: its state is bounded by
the product's deletions, not by its ledger.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stockroom.functions.movement_types import ISSUE, RECEIPT
from stockroom.functions.parsing import from_milli, to_milli
from stockroom.operators import ledger
from stockroom.operators.ledger import opening_stock
from stockroom.schemas import QTY
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

DELETED, NOT_FOUND = "excluida", "nao_encontrada"
PHASE_SUMMARY, PHASE_INDEX, PHASE_EVENT = 0, 1, 2


def named_ids(requests: DataFrame, column: str = "movimentacao_id") -> DataFrame:
    """The ids of the movements that requests name.

    They are a small part of the ledger.  They are written first, so that Spark
    knows how few they are and needn't distribute the ledger to find them.
    """
    return kept(requests.select(F.col(column).alias("id")).where("id is not null").distinct(), "named-movements")


def named_movements(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """The movements that requests name by ``movimentacao_id``."""
    return movements.join(named_ids(requests), "id", "left_semi")


def deletion_outcomes(requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Every 'excluir' request: the first request for an existing movement deletes it."""
    r = requests.filter(F.col("acao") == "excluir").select("seq", "movimentacao_id")
    ids = named_movements(r, movements).select(F.col("id").alias("movimentacao_id"), F.lit(True).alias("_exists"))
    r = r.join(ids, "movimentacao_id", "left")
    first = r.filter(F.col("_exists")).groupBy("movimentacao_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "movimentacao_id", "left")
    return r.select("seq", "movimentacao_id", F.when(F.col("seq") == F.col("_first"), F.lit(DELETED)).otherwise(F.lit(NOT_FOUND)).alias("status"))


class _Fenwick:
    def __init__(self, n: int):
        self.t = [0] * (n + 1)

    def add(self, i: int, v: int) -> None:
        i += 1
        while i < len(self.t):
            self.t[i] += v
            i += i & -i

    def prefix(self, i: int) -> int:
        s = 0
        while i > 0:
            s += self.t[i]
            i -= i & -i
        return s


def _fold(batches):
    """Rows sorted by (product, phase, key); emits (seq, closing balance in thousandths)."""
    cur = None
    state = {}

    def reset(pid):
        return {"pid": pid, "opening": 0, "total": 0, "last": None, "positions": [], "index": {}, "resets": [], "bit": None, "gone": set()}

    for rb in batches:
        cols = {n: rb.column(i).to_pylist() for i, n in enumerate(rb.schema.names)}
        out_seq, out_val = [], []
        for i in range(rb.num_rows):
            pid = cols["produto_id"][i]
            if cur is None or pid != cur:
                cur, state = pid, reset(pid)
            phase = cols["_phase"][i]
            pos = (cols["_ts"][i], cols["_mid"][i])
            if phase == PHASE_SUMMARY:
                state["opening"] = cols["_opening"][i]
                state["total"] = cols["_total"][i]
                if cols["_ts"][i] is not None:
                    state["last"] = (pos, cols["_q"][i], cols["_cg"][i])
            elif phase == PHASE_INDEX:
                state["index"][pos] = len(state["positions"])
                state["positions"].append(pos)
                if cols["_set"][i]:
                    heapq.heappush(state["resets"], (_neg(pos), pos, cols["_q"][i], cols["_cg"][i]))
            else:
                if state["bit"] is None:
                    state["bit"] = _Fenwick(len(state["positions"]))
                k = state["index"][pos]
                if cols["_set"][i]:
                    state["gone"].add(pos)
                else:
                    state["bit"].add(k, cols["_delta"][i])
                heap = state["resets"]
                while heap and heap[0][1] in state["gone"]:
                    heapq.heappop(heap)
                best = state["last"]
                if heap and (best is None or heap[0][1] > best[0]):
                    best = (heap[0][1], heap[0][2], heap[0][3])
                bit = state["bit"]
                if best is None:
                    deleted = bit.prefix(len(state["positions"]))
                    closing = state["opening"] + state["total"] - deleted
                else:
                    rpos, q, cg = best
                    cut = _first_after(state["positions"], rpos)
                    deleted = bit.prefix(len(state["positions"])) - bit.prefix(cut)
                    closing = q + (state["total"] - cg) - deleted
                out_seq.append(cols["seq"][i])
                out_val.append(closing)
        yield pa.RecordBatch.from_arrays([pa.array(out_seq, pa.int64()), pa.array(out_val, pa.int64())], names=["seq", "_closing"])


def _neg(pos):
    # Max-heap on (timestamp, id) through negated components.
    return (-pos[0], -pos[1])


def _first_after(positions, rpos) -> int:
    """Index of the first deleted position strictly after ``rpos`` (positions are sorted)."""
    lo, hi = 0, len(positions)
    while lo < hi:
        mid = (lo + hi) // 2
        if positions[mid] <= rpos:
            lo = mid + 1
        else:
            hi = mid
    return lo


def recomputed_balances(outcomes: DataFrame, movements: DataFrame, named: DataFrame, stock: DataFrame) -> DataFrame:
    """seq -> closing balance of the product after this and every earlier deletion; ``named`` has the deleted movements."""
    done = outcomes.filter(F.col("status") == DELETED).select("seq", F.col("movimentacao_id").alias("id"))
    fields = ["id", "produto_id", "data", "tipo", "quantidade"]
    rows = movements.select(fields).where("produto_id is not null")
    gone = kept(named.select(fields).where("produto_id is not null").join(done, "id"), "deleted-movements")
    place = F.struct("data", "id")
    # What comes before a reset that stays has no effect on the closing balance.
    mine = rows.join(gone.select("produto_id").distinct(), "produto_id", "left_semi")
    reset, quantity = ledger.is_reset(F.col("tipo")), F.coalesce("quantidade", F.lit(0).cast(QTY))
    stays = mine.where(reset).join(gone.select("id"), "id", "left_anti")
    from_reset = stays.groupBy("produto_id").agg(F.max(place).alias("_from"))
    recent = mine.join(from_reset, "produto_id", "left").where(F.col("_from").isNull() | (place >= F.col("_from")))
    scan = ledger.running_signed_sums(recent, stock, keep=["_from"]).select(
        "id", "produto_id", F.unix_micros("data").alias("_ts"), F.col("id").alias("_mid"), (place == F.col("_from")).alias("_is_last"),
        to_milli("_q").alias("_q"), to_milli("_delta").alias("_delta"), to_milli("_cg").alias("_cg"),
    )
    scan = kept(scan, "recent-movements")
    touched = gone.select(
        "seq", "id", "produto_id", F.unix_micros("data").alias("_ts"), F.col("id").alias("_mid"), reset.alias("_set"),
        to_milli(quantity).alias("_q"), to_milli(ledger.signed(F.col("tipo"), quantity)).alias("_delta"),
    ).join(scan.select("id", "_cg"), "id", "left")
    totals = gone.select("produto_id").distinct().join(scan.groupBy("produto_id").agg(F.sum("_delta").alias("_total")), "produto_id")
    last = scan.where("_is_last").select("produto_id", F.struct("_ts", "_mid", "_q", "_cg").alias("_l"))
    open_ = opening_stock(stock).select("produto_id", to_milli("_opening").alias("_opening"))
    summary = (
        totals.join(last, "produto_id", "left").join(open_, "produto_id", "left")
        .select(
            "produto_id", F.lit(PHASE_SUMMARY).alias("_phase"), F.col("_l._ts").alias("_ts"), F.col("_l._mid").alias("_mid"),
            F.col("_l._q").alias("_q"), F.col("_l._cg").alias("_cg"), "_total", F.coalesce("_opening", F.lit(0)).alias("_opening"),
        )
    )
    index = touched.select("produto_id", F.lit(PHASE_INDEX).alias("_phase"), "_ts", "_mid", "_q", "_cg", "_set", "_delta")
    events = touched.select("produto_id", F.lit(PHASE_EVENT).alias("_phase"), "seq", "_ts", "_mid", "_set", "_delta")
    rows = summary.unionByName(index, allowMissingColumns=True).unionByName(events, allowMissingColumns=True)
    rows = rows.repartition("produto_id").sortWithinPartitions("produto_id", "_phase", "seq", "_ts", "_mid")
    schema = StructType([StructField("seq", rows.schema["seq"].dataType), StructField("_closing", rows.schema["_total"].dataType)])
    return rows.mapInArrow(_fold, schema).select("seq", from_milli("_closing").alias("estoque_recalculado"))


def delete_movements(requests: DataFrame, movements: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per deletion request: status, product and recomputed closing balance."""
    named = kept(named_movements(requests.where("acao = 'excluir'"), movements), "movements-to-delete")
    outcomes = deletion_outcomes(requests, named)
    prod = named.select(F.col("id").alias("movimentacao_id"), "produto_id")
    balances = recomputed_balances(outcomes, movements, named, stock)
    j = outcomes.join(prod, "movimentacao_id", "left").join(balances, "seq", "left")
    done = F.col("status") == DELETED
    return j.select(
        "seq", "movimentacao_id", "status", F.when(done, F.col("produto_id")).alias("produto_id"),
        F.when(done, F.col("estoque_recalculado")).cast(QTY).alias("estoque_recalculado"),
    )


def reversed_lots(outcomes: DataFrame, movements: DataFrame, lots: DataFrame) -> DataFrame:
    """Lots after reversing deleted movements in request order: receipts come off (floored at 0), issues go back."""
    done = outcomes.filter(F.col("status") == DELETED).select("seq", F.col("movimentacao_id").alias("id"))
    m = movements.join(done, "id", "inner").filter(F.col("lote_id").isNotNull() & F.col("tipo").isin(RECEIPT, ISSUE))
    ev = m.select(
        "seq", F.col("lote_id").alias("lote"),
        (F.col("tipo") == ISSUE).alias("_adds"),
        F.when(F.col("tipo") == ISSUE, F.col("quantidade")).otherwise(-F.col("quantidade")).alias("_delta"),
    )
    seed = lots.select(F.col("id").alias("lote"), F.coalesce("quantidade", F.lit(0).cast(QTY)).alias("_seed"))
    from pyspark.sql import Window

    e = ev.join(seed, "lote", "inner")
    w = Window.partitionBy("lote").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_c", F.col("_seed") + F.sum("_delta").over(w))
    e = e.withColumn("_m", F.min(F.when(~F.col("_adds"), F.col("_c"))).over(w))
    e = e.withColumn("_after", (F.col("_c") - F.least(F.lit(0), F.coalesce("_m", F.lit(0)))).cast(QTY))
    final = e.groupBy("lote").agg(F.max_by("_after", "seq").alias("_new"))
    j = lots.join(final, lots["id"] == final["lote"], "left")
    return j.select(*[F.coalesce("_new", lots["quantidade"]).alias(c) if c == "quantidade" else lots[c] for c in lots.columns])


EDIT_FIELDS = ["produto_id", "tipo", "quantidade", "data", "observacao"]


def edit_states(requests: DataFrame, movements: DataFrame, lots: DataFrame, opened: DataFrame | None = None) -> DataFrame:
    """Every applied edit with the movement's state before and after it (fields and lot link).

    Omitted fields keep the previous value, so the state after an edit is the
    running last non-null value per field over the movement's edits (a
    window per movement, whose size is its number of edits).  ``opened`` names
    lots that other requests create, with the request they exist since.
    """
    from pyspark.sql import Window

    from stockroom.functions.movement_types import movement_type_lenient
    from stockroom.functions.parsing import noon_utc, parse_day, parse_number
    from stockroom.functions.text import blank_to_null, trim_ws

    lot_key = lots.filter(F.col("produto_id").isNotNull()).select(F.col("id").alias("lote_id"), F.col("produto_id").alias("_lp"), F.col("numero_lote").alias("_ln"))
    edits = requests.where("acao = 'editar'")
    base = named_movements(edits, movements).join(lot_key, "lote_id", "left").select(
        F.col("id").alias("movimentacao_id"), *[F.col(c).alias(f"_o_{c}") for c in EDIT_FIELDS], "_ln", "_lp"
    )
    e = edits.select(
        "seq", "movimentacao_id", "responsavel_id", "recebido_em",
        blank_to_null("produto_id").alias("_e_produto_id"),
        F.when(F.col("tipo").isNotNull(), movement_type_lenient("tipo")).alias("_e_tipo"),
        parse_number("quantidade").alias("_e_quantidade"),
        noon_utc(parse_day("data")).alias("_e_data"),
        F.col("observacao").alias("_e_observacao"),
        blank_to_null(trim_ws("lote")).alias("_e_lote"),
    ).join(base, "movimentacao_id", "inner")
    w = Window.partitionBy("movimentacao_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy("movimentacao_id").orderBy("seq")
    for c in EDIT_FIELDS:
        e = e.withColumn(c, F.coalesce(F.last(f"_e_{c}", True).over(w), F.col(f"_o_{c}")))
    known = lots.filter(F.col("produto_id").isNotNull()).select(F.col("produto_id").alias("_kp"), F.col("numero_lote").alias("_kn"), F.lit(True).alias("_known")).distinct()
    e = e.join(known, (e["produto_id"] == known["_kp"]) & (e["_e_lote"] == known["_kn"]), "left")
    # An earlier receipt may have created the lot; edits that name none are windows of their own.
    same_lot = Window.partitionBy("produto_id", F.coalesce("_e_lote", F.concat(F.lit("\0"), "seq"))).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    created = F.coalesce(F.bool_or(F.col("tipo") == RECEIPT).over(same_lot), F.lit(False))
    e = e.withColumn("_created", created)
    if opened is not None:
        others = opened.select(F.col("produto_id").alias("_op"), F.col("numero_lote").alias("_on"), F.col("since").alias("_since"))
        e = e.join(others, (e["produto_id"] == others["_op"]) & (e["_e_lote"] == others["_on"]), "left")
        e = e.withColumn("_created", F.col("_created") | F.coalesce(F.col("_since") < F.col("seq"), F.lit(False)))
    link = F.when(F.col("_e_lote").isNotNull() & (F.col("_known").eqNullSafe(True) | F.col("_created")), F.col("_e_lote"))
    e = e.withColumn("numero_lote", link).withColumn("_link_p", F.when(link.isNotNull(), F.col("produto_id")))
    for c in EDIT_FIELDS + ["numero_lote", "_link_p"]:
        e = e.withColumn(f"_b_{c}", F.lag(c).over(prev))
    for c in EDIT_FIELDS:
        e = e.withColumn(f"_b_{c}", F.when(F.col(f"_b_{c}").isNull() & (F.row_number().over(prev) == 1), F.col(f"_o_{c}")).otherwise(F.col(f"_b_{c}")))
    first = F.row_number().over(prev) == 1
    e = e.withColumn("_b_numero_lote", F.when(first, F.col("_ln")).otherwise(F.col("_b_numero_lote")))
    e = e.withColumn("_b__link_p", F.when(first, F.col("_lp")).otherwise(F.col("_b__link_p")))
    return e


def latest_edits(states: DataFrame) -> DataFrame:
    """Each edited movement as its last edit leaves it."""
    fields = [*EDIT_FIELDS, "numero_lote", "_link_p"]
    last = states.groupBy("movimentacao_id").agg(F.max_by(F.struct(*fields), "seq").alias("m"), F.first("_o_produto_id").alias("_old_p"))
    return last.select("movimentacao_id", "m.*", "_old_p")


def with_lot_numbers(movements: DataFrame, lots: DataFrame) -> DataFrame:
    """Movements with the number and product (``_link_p``) of the lot that they are linked to."""
    key = lots.where("produto_id is not null").select(F.col("id").alias("lote_id"), "numero_lote", F.col("produto_id").alias("_link_p"))
    return movements.join(key, "lote_id", "left")


def _lot_effect(rows: DataFrame, step: int, link: str, fields: list[str], back: bool) -> DataFrame:
    """What movements do to their lots, or take back: a receipt adds and an issue subtracts."""
    number, kind, quantity = (F.col(f) for f in fields)
    q = F.coalesce(quantity, F.lit(0).cast(QTY))
    adds = (kind == RECEIPT) != F.lit(back)
    return rows.where(number.isNotNull() & kind.isin(RECEIPT, ISSUE)).select(
        "seq", F.lit(step).alias("_step"), F.col(link).alias("produto_id"), number.alias("numero_lote"), adds.alias("_adds"), F.when(adds, q).otherwise(-q).alias("_delta")
    )


def lot_changes(states: DataFrame) -> DataFrame:
    """Old links lose old receipts or regain issues; new links the reverse."""
    undo = _lot_effect(states, 0, "_b__link_p", ["_b_numero_lote", "_b_tipo", "_b_quantidade"], True)
    return undo.unionByName(_lot_effect(states, 1, "_link_p", ["numero_lote", "tipo", "quantidade"], False))


def lots_given_back(removed: DataFrame) -> DataFrame:
    """The lot effect of deleted movements, reversed."""
    return _lot_effect(removed, 0, "_link_p", ["numero_lote", "tipo", "quantidade"], True)


def lot_quantities(changes: DataFrame, lots: DataFrame) -> DataFrame:
    """(produto_id, numero_lote, quantidade, lote_id) of every changed lot; a subtraction never goes below zero."""
    from pyspark.sql import Window

    key = ["produto_id", "numero_lote"]
    seed = lots.filter(F.col("produto_id").isNotNull()).select(*key, F.coalesce("quantidade", F.lit(0).cast(QTY)).alias("_seed"), F.col("id").alias("_lid"))
    e = changes.join(seed, key, "left")
    w = Window.partitionBy(*key).orderBy("seq", "_step").rowsBetween(Window.unboundedPreceding, 0)
    e = e.withColumn("_c", F.coalesce("_seed", F.lit(0).cast(QTY)) + F.sum("_delta").over(w))
    e = e.withColumn("_m", F.min(F.when(~F.col("_adds"), F.col("_c"))).over(w))
    e = e.withColumn("_after", (F.col("_c") - F.least(F.lit(0), F.coalesce("_m", F.lit(0)))).cast(QTY))
    return e.groupBy(*key).agg(F.max_by("_after", F.struct("seq", "_step")).alias("quantidade"), F.first("_lid", True).alias("lote_id"))


def lots_with(changed: DataFrame, lots: DataFrame) -> DataFrame:
    """The lot table with changed quantities and expiry dates (``vence``), and created lots with their entry time (``entrou``)."""
    key = ["produto_id", "numero_lote"]
    new = changed.select(*key, F.col("quantidade").alias("_q"), F.col("vence").alias("_v"), F.col("entrou").alias("_t"), F.lit(True).alias("_changed"))
    given = {"quantidade": F.coalesce("_q", "quantidade"), "validade": F.coalesce("_v", "validade")}
    kept_rows = lots.join(new, key, "left").withColumns(given).select(lots.columns)
    created = changed.where("lote_id is null").select(
        F.xxhash64(*key).alias("id"), *key, F.col("vence").alias("validade"), "quantidade", F.col("entrou").alias("data_entrada")
    )
    return kept_rows.unionByName(created.select(lots.columns))


def edited_ledger(movements: DataFrame, latest: DataFrame, lot_ids: DataFrame) -> DataFrame:
    """The stored movements with their last edit, linked to the lot it names; ``lot_ids`` has ``_lot`` by product and number."""
    link = lot_ids.withColumnsRenamed({"produto_id": "_link_p"})
    new = latest.join(link, ["_link_p", "numero_lote"], "left").select(
        F.col("movimentacao_id").alias("id"), F.struct(*EDIT_FIELDS, F.col("_lot").alias("lote_id")).alias("_new")
    )
    fields = [*EDIT_FIELDS, "lote_id"]
    return movements.join(new, "id", "left").select(
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c) for c in movements.columns]
    )


def edit_movements(requests: DataFrame, movements: DataFrame, lots: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per edited movement: its final fields, lot number and balances from a replay of the edited ledger.

    A movement that belongs to no product after its edits has no balances.
    """
    final = kept(latest_edits(edit_states(requests, movements, lots)), "last-edits")
    # Edited movements replace the stored ones; only their own balances are wanted from the replay.
    fields = ["id", "produto_id", "data", "tipo", "quantidade"]
    new = final.withColumnRenamed("movimentacao_id", "id").select(*fields, F.lit(True).alias("_edited"))
    others = movements.join(new.select("id"), "id", "left_anti").select(*fields, F.lit(False).alias("_edited"))
    scope = others.join(final.select("produto_id").distinct(), "produto_id", "left_semi").unionByName(new)
    replayed = ledger.replay_ledger(scope, stock, keep=["_edited"]).where("_edited")
    replayed = replayed.select(F.col("id").alias("movimentacao_id"), "estoque_anterior", "estoque_posterior")
    return final.join(replayed, "movimentacao_id", "left").select(
        "movimentacao_id", "produto_id", "tipo", "quantidade", "data", "observacao", "numero_lote", "estoque_anterior", "estoque_posterior"
    )


def _audit_rows(rows: DataFrame, action: str, before: Column, after: Column) -> DataFrame:
    """Audit rows keyed by the request that made the change."""
    text = {"ignoreNullFields": "false"}
    return rows.select(
        F.lit(action).alias("acao"), F.col("seq").cast("string").alias("chave"), F.col("responsavel_id").alias("usuario_id"), F.col("recebido_em").alias("criado_em"),
        F.lit("movimentacoes").alias("tabela"), F.to_json(before, text).alias("dados_anteriores"), F.to_json(after, text).alias("dados_novos"),
    )


def _product_names(products: DataFrame, key: str) -> DataFrame:
    return products.select(F.col("id").alias(key), F.col("nome").alias("produto"))


def deletion_images(removed: DataFrame, requests: DataFrame, products: DataFrame) -> DataFrame:
    """Audit rows of deletions (seq, movement fields, estoque_recalculado): the movement as it was, and the balance without it."""
    rows = removed.join(requests.select("seq", "responsavel_id", "recebido_em"), "seq").join(_product_names(products, "produto_id"), "produto_id", "left")
    return _audit_rows(rows, "excluir_movimentacao", F.struct(F.col("movimentacao_id").alias("id"), "produto", "tipo", "quantidade", "data"), F.struct("estoque_recalculado"))


def edit_images(states: DataFrame, products: DataFrame) -> DataFrame:
    """Audit rows of edits with ``estoque_recalculado``: the movement before and after each, and the balance just after it."""
    rows = states.join(_product_names(products, "_b_produto_id"), "_b_produto_id", "left")
    before = [F.col(f"_b_{c}").alias(c) for c in ("tipo", "quantidade", "data", "observacao")]
    return _audit_rows(rows, "editar_movimentacao", F.struct(F.col("movimentacao_id").alias("id"), "produto", *before), F.struct(*EDIT_FIELDS, "estoque_recalculado"))
