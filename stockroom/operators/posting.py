"""Posting with overdraft rejection: a sequential fold per product.

Whether an issue is accepted depends on every earlier acceptance, so no
fixed window expresses it.  The fold runs over sorted partitions with
``mapInArrow`` and streams: state is one balance, carried across Arrow
batches, and memory stays bounded however long a product's history is.

To keep a hot product from becoming one long task, each product's requests
are cut into segments at accepted resets: a reset sets the balance no matter
what came before, so segments are independent and are spread over
partitions by (product, segment).  The segment key is found with a chunked
prefix scan (``scan.last_marker``), not a per-product window.  Requests that
are rejected on their own fields pass through the fold unchanged.

A product with very many requests may still have few resets.  Its segments are
cut into pieces, and each piece is summed up to its total and its lowest running
total.  Rejections only leave more stock than if everything were accepted, so a
piece whose lowest point stays above zero even then has no rejection: the fold
takes its total as one step, and its rows get their balances in parallel.  Only
the rows of pieces that might overdraw are worked through in order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from stockroom.functions.movement_types import ISSUE, RECEIPT, RESET, movement_type_lenient
from stockroom.functions.parsing import from_milli, movement_timestamp, parse_number, to_milli
from stockroom.operators.scan import last_marker
from stockroom.schemas import QTY
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

KIND_REJECTED, KIND_ADD, KIND_SUB, KIND_SET, KIND_SEED = 0, 1, 2, 3, -1

NOT_FOUND = "Produto não encontrado"
BAD_QUANTITY = "Quantidade inválida"
INSUFFICIENT = "Estoque insuficiente"

# Width of a seq chunk in the segment scan; a chunk holds at most this many rows.
SEQ_CHUNK = 1 << 20
# Products with more requests than this are worked through in pieces.
MANY = 1 << 20


def _fold_batches(batches):
    """Apply kinds in order within each (product, segment); emits before/after and a flag."""
    last_key = None
    started = False
    bal = 0
    for rb in batches:
        names = rb.schema.names
        pids = rb.column(names.index("produto_id")).to_pylist()
        segs = rb.column(names.index("_seg")).to_pylist()
        kinds = rb.column(names.index("_kind")).to_pylist()
        amts = rb.column(names.index("_amt")).to_pylist()
        n = len(pids)
        before = [None] * n
        after = [None] * n
        ok = [False] * n
        for i in range(n):
            key = (pids[i], segs[i])
            if not started or key != last_key:
                started, last_key, bal = True, key, 0
            k = kinds[i]
            a = amts[i]
            if k == KIND_SEED:
                bal = a
            elif k == KIND_ADD:
                before[i] = bal
                bal += a
                after[i] = bal
                ok[i] = True
            elif k == KIND_SUB:
                if bal - a >= 0:
                    before[i] = bal
                    bal -= a
                    after[i] = bal
                    ok[i] = True
            elif k == KIND_SET:
                before[i] = bal
                bal = a
                after[i] = bal
                ok[i] = True
        cols = list(rb.columns) + [pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(ok, pa.bool_())]
        yield pa.RecordBatch.from_arrays(cols, names=list(names) + ["_before", "_after", "_ok"])


def _in_order(rows: DataFrame, order: list[str], more: tuple[str, ...] = ()) -> DataFrame:
    """Run the fold over rows with ``_seg``: within a (product, segment) its seed comes first, then rows in order."""
    # Stock seeds have null order values.
    rows = rows.repartition("produto_id", "_seg").sortWithinPartitions(
        F.col("produto_id").asc_nulls_first(),
        F.col("_seg").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in (*more, *order)],
        F.col("_kind").asc(),
    )
    out_schema = StructType(
        rows.schema.fields
        + [StructField("_before", LongType()), StructField("_after", LongType()), StructField("_ok", BooleanType())]
    )
    return rows.mapInArrow(_fold_batches, out_schema)


def fold_in_pieces(rows: DataFrame, order: list[str], piece: Column) -> DataFrame:
    """As ``_in_order``, but only pieces that might overdraw are worked through row by row.

    ``piece`` must not decrease in order; seeds are in the first piece of their segment.
    """
    key = ["produto_id", "_seg", "_piece"]
    delta = F.when(F.col("_kind").isin(KIND_ADD, KIND_SEED), F.col("_amt")).when(F.col("_kind") == KIND_SUB, -F.col("_amt")).otherwise(F.lit(0))
    upto = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_first() for c in order], "_kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_piece", F.coalesce(piece, F.lit(-1 << 62))).withColumn("_delta", delta)
    rows = kept(rows.withColumn("_run", F.sum("_delta").over(upto)), "pieces")
    earlier = Window.partitionBy("produto_id", "_seg").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*key).agg(F.sum("_delta").alias("_total"), F.min("_run").alias("_low"))
    safe = F.coalesce(F.sum("_total").over(earlier), F.lit(0)) + F.col("_low") >= 0
    sums = kept(sums.withColumn("_safe", safe), "piece-sums")
    # Segments are matched null-safely: the first one of a product has none.
    same = [F.col("produto_id") == F.col("_p"), F.col("_seg").eqNullSafe(F.col("_s")), F.col("_piece") == F.col("_c")]
    own = [F.col(a).alias(b) for a, b in zip(key, ("_p", "_s", "_c"))]
    risky = rows.join(sums.where("not _safe").select(*own), same, "left_semi").withColumn("_sum", F.lit(False))
    steps = sums.where("_safe").select(*key, F.lit(KIND_ADD).alias("_kind"), F.col("_total").alias("_amt"), F.lit(True).alias("_sum"))
    folded = kept(_in_order(risky.unionByName(steps, allowMissingColumns=True), order, ("_piece",)), "folded-pieces")
    start = folded.where("_sum").select(*own, F.col("_before").alias("_enter"))
    balance = F.col("_enter") + F.col("_run")
    done = rows.join(start, same).withColumns(
        {
            "_before": balance - F.col("_delta"), "_after": F.when(F.col("_kind") == KIND_SET, F.col("_amt")).otherwise(balance),
            "_ok": F.lit(True), "_sum": F.lit(False),
        }
    )
    rejected = F.col("_kind") == KIND_REJECTED
    done = done.withColumns({c: F.when(~rejected, F.col(c)) for c in ("_before", "_after")} | {"_ok": ~rejected}).drop("_p", "_s", "_c", "_enter")
    return done.unionByName(folded.where("not _sum")).drop("_piece", "_delta", "_run", "_sum")


def fold_in_order(events: DataFrame, seeds: DataFrame, order: list[str], chunk: Column, many: int = MANY) -> DataFrame:
    """Run the overdraft fold.

    ``events``: produto_id, the ``order`` columns, ``_kind``, ``_amt``
    (thousandths) and any pass-through columns.  ``seeds``: produto_id and
    ``_amt``, the starting balance.  Returns the events with ``_before``,
    ``_after`` (thousandths, null unless applied) and ``_ok``.

    Segment k of a product runs from its k-th reset (exclusive) to its
    (k+1)-th reset (inclusive, so the reset sees the balance it replaces);
    a seed copy of each reset opens the next segment.
    """
    # Requests rejected on their own fields ride along as no-ops: one pass over
    # the input instead of a second branch that would evaluate it again.
    live = events
    is_set = F.col("_kind") == KIND_SET
    live = last_marker(live, ["produto_id"], order, chunk, is_set, "_prevpos", inclusive=False)
    # A rejected row touches no balance: its own segment keeps many of one (or no) product from gathering in one task.
    pos = F.struct(*[F.col(c) for c in order])
    own = F.when(F.col("_kind") == KIND_REJECTED, F.xxhash64(pos))
    live = live.withColumn("_seg", F.coalesce(own, F.when(F.col("_prevpos").isNotNull(), F.xxhash64("_prevpos")))).drop("_prevpos")
    # Each reset also opens the next segment: a seed copy of it is emitted in
    # the same pass (explode to one or two rows), so the scan runs once.
    live = live.withColumn("_copy", F.explode(F.when(is_set, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    seed_copy = F.col("_copy") == 1
    live = live.withColumn("_seg", F.when(seed_copy, F.xxhash64(pos)).otherwise(F.col("_seg"))).withColumn(
        "_kind", F.when(seed_copy, F.lit(KIND_SEED)).otherwise(F.col("_kind"))
    ).drop("_copy")
    stock_rows = seeds.select("produto_id", F.lit(KIND_SEED).alias("_kind"), F.col("_amt").cast("long"))
    rows = live.unionByName(stock_rows, allowMissingColumns=True)
    # At most one product for every ``many`` rows, so this table is small.
    busy = [r.produto_id for r in events.where("produto_id is not null").groupBy("produto_id").count().where(F.col("count") > many).select("produto_id").collect()]
    if not busy:
        folded = _in_order(rows, order)
    else:
        is_busy = F.coalesce(F.col("produto_id").isin(busy), F.lit(False))
        folded = _in_order(rows.where(~is_busy), order).unionByName(fold_in_pieces(rows.where(is_busy), order, chunk))
    return folded.filter(F.col("_kind") != KIND_SEED).drop("_seg")


def _known_products(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("produto_id"), F.lit(True).alias("_known")).filter(
        F.col("produto_id").isNotNull()
    )


def stock_seeds(stock: DataFrame) -> DataFrame:
    """produto_id -> current balance (null as 0) in thousandths."""
    return stock.filter(F.col("produto_id").isNotNull()).select(
        "produto_id", to_milli(F.coalesce("quantidade_atual", F.lit(0).cast(QTY))).alias("_amt")
    )


def classify_post_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Posting requests with their lenient type, parsed values and static rejection."""
    r = requests.filter(F.col("acao") == "lancar").join(_known_products(products), "produto_id", "left")
    tipo = movement_type_lenient("tipo")
    q = parse_number("quantidade")
    target = parse_number("estoquePosterior")
    set_to = F.when(target.isNotNull() & (target != 0), target).when(q.isNotNull() & (q >= 0), q)
    r = r.withColumn("_tipo", tipo).withColumn("_q", q).withColumn("_set_to", set_to)
    motivo = (
        F.when(F.col("produto_id").isNull() | F.col("_known").isNull(), F.lit(NOT_FOUND))
        .when(F.col("_tipo").isin(RECEIPT, ISSUE) & (F.col("_q").isNull() | (F.col("_q") <= 0)), F.lit(BAD_QUANTITY))
        .when((F.col("_tipo") == RESET) & F.col("_set_to").isNull(), F.lit(BAD_QUANTITY))
    )
    kind = (
        F.when(motivo.isNotNull(), F.lit(KIND_REJECTED))
        .when(F.col("_tipo") == RECEIPT, F.lit(KIND_ADD))
        .when(F.col("_tipo") == ISSUE, F.lit(KIND_SUB))
        .otherwise(F.lit(KIND_SET))
    )
    amt = F.when(F.col("_tipo") == RESET, to_milli("_set_to")).otherwise(to_milli("_q"))
    return (
        r.withColumn("_motivo", motivo)
        .withColumn("_kind", kind)
        .withColumn("_amt", F.when(F.col("_kind") != KIND_REJECTED, amt))
        .withColumn("_data", movement_timestamp("data", "recebido_em"))
        .drop("_known", "_set_to")
    )


def post_movements(
    requests: DataFrame, stock: DataFrame, products: DataFrame, keep: list[str] | None = None, many: int = MANY, chunk: int = SEQ_CHUNK
) -> DataFrame:
    """Post 'lancar' requests in seq order from current stock, rejecting overdrafts.

    One row per request: seq, produto_id, tipo, status ('aceito' or
    'rejeitado'), motivo, quantidade, estoque_anterior, estoque_posterior
    (both null when rejected) and data, plus any ``keep`` columns.
    """
    keep = keep or []
    ev = classify_post_requests(requests, products).select(
        "seq", "produto_id", "_tipo", "_q", "_motivo", "_kind", "_amt", "_data", *keep
    )
    folded = fold_in_order(ev, stock_seeds(stock), ["seq"], F.floor(F.col("seq") / F.lit(chunk)).cast("long"), many)
    return folded.select(
        "seq",
        "produto_id",
        F.col("_tipo").alias("tipo"),
        F.when(F.col("_ok"), F.lit("aceito")).otherwise(F.lit("rejeitado")).alias("status"),
        F.when(F.col("_ok"), F.lit(None).cast("string"))
        .otherwise(F.coalesce("_motivo", F.lit(INSUFFICIENT)))
        .alias("motivo"),
        F.col("_q").alias("quantidade"),
        from_milli("_before").alias("estoque_anterior"),
        from_milli("_after").alias("estoque_posterior"),
        F.col("_data").alias("data"),
        *keep,
    )


def ledger_rows(accepted: DataFrame, lot_id: Column | None = None) -> DataFrame:
    """Accepted manual requests as ledger rows; the id is a hash of the request number."""
    return accepted.select(
        F.xxhash64(F.lit("lancar"), "seq").alias("id"), "produto_id", "tipo", "quantidade", "estoque_anterior", "estoque_posterior", "data",
        F.coalesce("observacao", F.lit("")).alias("observacao"), "responsavel_id", F.lit("manual").alias("origem"),
        (F.lit(None) if lot_id is None else lot_id).cast("long").alias("lote_id"),
    )


def last_balances(posted: DataFrame, order: list[str], accepted: Column) -> DataFrame:
    """produto_id -> balance after its last accepted row (``estoque_posterior``)."""
    return (
        posted.filter(accepted & F.col("produto_id").isNotNull())
        .groupBy("produto_id")
        .agg(F.max_by("estoque_posterior", F.struct(*order)).alias("_new"))
    )


def apply_balances(stock: DataFrame, balances: DataFrame, now: Column | None = None) -> DataFrame:
    """New stock table: touched products take their new balance; missing rows are created.

    ``now`` stamps ``updated_at`` of touched rows (kept as stored when not given).
    """
    s = stock.join(balances, "produto_id", "full")
    cols = []
    for f in stock.schema.fields:
        if f.name == "quantidade_atual":
            cols.append(F.coalesce("_new", "quantidade_atual").cast(QTY).alias(f.name))
        elif f.name == "updated_at" and now is not None:
            cols.append(F.when(F.col("_new").isNotNull(), now).otherwise(F.col("updated_at")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return s.select(*cols)
