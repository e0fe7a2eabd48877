"""The whole request log in one ordered pass: posts, edits and deletions of movements.

Every request sees what earlier ones left.  A post starts from the product's
current stock and may be rejected for lack of it.  An edit or a deletion replays
the product's ledger, posted movements included, and its closing balance becomes
the current stock that later posts are measured by.

A closing balance must therefore be at hand after any change at any date.  Only
the positions that requests touch matter one by one; what lies between two of
them is summed up beforehand, with the distributed scan of the ledger, to one
step that adds to the balance or sets it.  Such steps combine to a step of the
same kind, so a tree over a product's touched positions gives the closing balance
after each change in a few combinations.  A task holds as many positions as a
product has requests, however long its ledger is.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.movement_types import ISSUE, RECEIPT
from stockroom.functions.parsing import from_milli, parse_any_date, to_milli, utc_date
from stockroom.operators import corrections, ledger, lots as lot_jobs, posting
from stockroom.operators.posting import KIND_ADD, KIND_REJECTED, KIND_SET, KIND_SUB
from stockroom.operators.scan import last_marker
from stockroom.schemas import QTY
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

#: Changes of the ledger that can't be rejected: take a movement out, or put one that adds to or sets the balance.
DROP, PUT_ADD, PUT_SET = 10, 11, 12
HEADER, POSITION, STEP = 0, 1, 2
NOTHING = (False, 0)
OUTCOME = "seq long, step int, produto_id string, before long, after long, ok boolean, replayed boolean"
OUTCOME_ARROW = pa.schema(
    [("seq", pa.int64()), ("step", pa.int32()), ("produto_id", pa.string()), ("before", pa.int64()), ("after", pa.int64()), ("ok", pa.bool_()),
     ("replayed", pa.bool_())]
)


def then(a: tuple[bool, int], b: tuple[bool, int]) -> tuple[bool, int]:
    """Two steps (sets the balance or adds to it, amount) as one."""
    return b if b[0] else (a[0], a[1] + b[1])


class Product:
    """One product's ledger, as steps at the touched positions and between them, and its current stock."""

    def __init__(self, row: dict):
        self.opening, self.stock, self.total = row["opening"], row["stock"], row["total"]
        self.lead = row["reset"]
        self.positions: list[tuple[int, int]] = []
        self.rows: list[dict] = []
        self.tree: list[tuple[bool, int]] = []

    def add_position(self, row: dict) -> None:
        self.positions.append((row["ts"], row["mid"]))
        self.rows.append(row)

    def between(self, reset: dict | None, start: int, end: int) -> tuple[bool, int]:
        """The untouched movements between two positions, by their running sums and the last reset among them."""
        return (True, reset["q"] + end - reset["sum"]) if reset else (False, end - start)

    def build(self) -> None:
        sums = [r["sum"] for r in self.rows] + [self.total]
        self.lead = self.between(self.lead, 0, sums[0])
        self.gaps = [self.between(r["reset"], sums[i], sums[i + 1]) for i, r in enumerate(self.rows)]
        self.leaves = 1 << max(0, len(self.rows) - 1).bit_length()
        own = [then(NOTHING if r["kind"] is None else (r["kind"] == PUT_SET, r["amt"]), gap) for r, gap in zip(self.rows, self.gaps)]
        self.tree = [NOTHING] * self.leaves + own + [NOTHING] * (self.leaves - len(own))
        for i in range(self.leaves - 1, 0, -1):
            self.tree[i] = then(self.tree[2 * i], self.tree[2 * i + 1])
        self.rows = []

    def put(self, position: tuple[int, int], step: tuple[bool, int]) -> None:
        at = bisect_left(self.positions, position)
        node = at + self.leaves
        self.tree[node] = then(step, self.gaps[at])
        while node > 1:
            node //= 2
            self.tree[node] = then(self.tree[2 * node], self.tree[2 * node + 1])

    def apply(self, kind: int, position: tuple[int, int], amount: int | None, recorded: int | None = None) -> bool:
        """Carry out a step; returns whether it was possible.

        A posted reset sets the stock to ``amount``, while the ledger keeps the
        ``recorded`` quantity, which later replays use.
        """
        if not self.tree:
            self.build()
        if kind == KIND_SUB and self.stock < amount:
            return False
        if kind in (DROP, PUT_ADD, PUT_SET):
            self.put(position, NOTHING if kind == DROP else (kind == PUT_SET, amount))
            sets, value = then(self.lead, self.tree[1])
            self.stock = value if sets else self.opening + value
        else:
            amount = -amount if kind == KIND_SUB else amount
            self.put(position, (True, recorded) if kind == KIND_SET else (False, amount))
            self.stock = amount if kind == KIND_SET else self.stock + amount
        return True


def carry_out(batches):
    """Rows by product: its header, its touched positions in ledger order, then its steps in request order."""
    product, current = None, None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["phase"] == HEADER:
                product, current = Product(row), row["produto_id"]
            elif row["phase"] == POSITION:
                product.add_position(row)
            else:
                before = product.stock
                ok = product.apply(row["kind"], (row["ts"], row["mid"]), row["amt"], row["recorded"])
                out.append({
                    "seq": row["seq"], "step": row["step"], "produto_id": current, "before": before, "after": product.stock, "ok": ok,
                    "replayed": row["kind"] >= DROP,
                })
        yield pa.RecordBatch.from_pylist(out, OUTCOME_ARROW)


def put_kind(tipo: Column | str) -> Column:
    """How a movement of the ledger acts on the balance."""
    return F.when(F.coalesce(F.col(tipo).isin(RECEIPT, ISSUE), F.lit(False)), F.lit(PUT_ADD)).otherwise(F.lit(PUT_SET))


def put_amount(tipo: str, quantity: str) -> Column:
    q = F.coalesce(to_milli(quantity), F.lit(0))
    return F.when(F.col(tipo) == ISSUE, -q).otherwise(q)


def stock_after_steps(steps: DataFrame, movements: DataFrame, stock: DataFrame) -> DataFrame:
    """(seq, step, produto_id, before, after, ok, replayed) for steps (seq, step, produto_id, ts, mid, kind, amt, recorded), in thousandths.

    ``ts`` and ``mid`` are the time and id of the movement that a step posts,
    takes out or puts in.  Steps without a product have no balance and are left out.
    """
    steps = steps.where("produto_id is not null")
    changed = corrections.named_ids(steps.where(F.col("kind") >= DROP), "mid")
    products = steps.select("produto_id").distinct()
    mine = movements.join(products, "produto_id", "left_semi")
    at_first = movements.join(changed, "id", "left_semi").join(products, "produto_id", "left_semi").select(
        "produto_id", F.unix_micros("data").alias("ts"), F.col("id").alias("mid"),
        F.struct(put_kind("tipo").alias("kind"), put_amount("tipo", "quantidade").alias("amt")).alias("own"),
    )
    positions = steps.select("produto_id", "ts", "mid").distinct().unionByName(at_first, allowMissingColumns=True)
    positions = positions.groupBy("produto_id", "ts", "mid").agg(F.max("own").alias("own"))
    # A touched position takes part in the scan with a quantity of 0, to learn the sum of the untouched movements before it.
    empty = positions.select(
        F.col("mid").alias("id"), "produto_id", F.timestamp_micros("ts").alias("data"), F.lit(RECEIPT).alias("tipo"),
        F.lit(0).cast(QTY).alias("quantidade"), "own", F.lit(True).alias("touched"),
    )
    # What comes before a reset that no step touches has no effect on the closing balance.
    place = F.struct("data", "id")
    from_reset = mine.where(ledger.is_reset(F.col("tipo"))).join(changed, "id", "left_anti").groupBy("produto_id").agg(F.max(place).alias("from"))
    recent = mine.join(from_reset, "produto_id", "left").where(F.col("from").isNull() | (place >= F.col("from")))
    others = recent.join(changed, "id", "left_anti").select("id", "produto_id", "data", "tipo", "quantidade", F.lit(False).alias("touched"))
    sums = kept(ledger.running_signed_sums(empty.unionByName(others, allowMissingColumns=True), stock, keep=["own", "touched"]), "ledger-sums")
    sums = last_marker(sums, ["produto_id"], ["data", "id"], utc_date("data"), F.col("touched"), "place")
    value = F.struct(to_milli("_q").alias("q"), to_milli("_cg").alias("sum"))
    resets = kept(sums.where("_set and not touched").groupBy("produto_id", "place").agg(F.max_by(value, place).alias("reset")), "ledger-resets")

    seeds = stock.where("produto_id is not null").select(
        "produto_id", *(to_milli(F.coalesce(c, F.lit(0).cast(QTY))).alias(n) for c, n in (("estoque_inicial", "opening"), ("quantidade_atual", "stock")))
    )
    headers = (
        sums.groupBy("produto_id").agg(to_milli(F.sum("_delta")).alias("total")).join(seeds, "produto_id", "left")
        .join(resets.where("place is null").drop("place"), "produto_id", "left")
        .select("produto_id", F.lit(HEADER).alias("phase"), F.coalesce("opening", F.lit(0)).alias("opening"), F.coalesce("stock", F.lit(0)).alias("stock"), "total", "reset")
    )
    index = sums.where("touched").withColumn("place", place).join(resets, ["produto_id", "place"], "left").select(
        "produto_id", F.lit(POSITION).alias("phase"), F.unix_micros("data").alias("ts"), F.col("id").alias("mid"), to_milli("_cg").alias("sum"), "own.kind", "own.amt", "reset"
    )
    rows = headers.unionByName(index, allowMissingColumns=True).unionByName(steps.withColumn("phase", F.lit(STEP)), allowMissingColumns=True)
    ordered = rows.repartition("produto_id").sortWithinPartitions("produto_id", "phase", "seq", "step", "ts", "mid")
    return ordered.mapInArrow(carry_out, OUTCOME)


def edit_steps(states: DataFrame) -> DataFrame:
    """Each edit takes out the movement as it was and puts in the new one."""
    out = states.select("seq", F.lit(0).alias("step"), F.col("_b_produto_id").alias("produto_id"), F.unix_micros("_b_data").alias("ts"), F.col("movimentacao_id").alias("mid"), F.lit(DROP).alias("kind"), F.lit(None).cast("long").alias("amt"))
    new = states.select(
        "seq", F.lit(1).alias("step"), "produto_id", F.unix_micros("data").alias("ts"), F.col("movimentacao_id").alias("mid"),
        put_kind("tipo").alias("kind"), put_amount("tipo", "quantidade").alias("amt"),
    )
    return out.unionByName(new).withColumn("recorded", F.lit(None).cast("long"))


def replay_wanted(changed: DataFrame, stock: DataFrame) -> DataFrame:
    """Ledger rows (with ``_scope``) whose balances are replayed where ``_scope`` is true and kept elsewhere."""
    replayed = ledger.replay_ledger(changed.where("_scope"), stock).select("id", F.col("estoque_anterior").alias("_a"), F.col("estoque_posterior").alias("_p"))
    new = {"estoque_anterior": F.coalesce("_a", "estoque_anterior"), "estoque_posterior": F.coalesce("_p", "estoque_posterior")}
    return changed.join(replayed, "id", "left").withColumns(new).drop("_a", "_p", "_scope")


class Log:
    """A request log carried out on the stored tables; every result is a DataFrame."""

    def __init__(self, requests: DataFrame, movements: DataFrame, stock: DataFrame, products: DataFrame, lots: DataFrame):
        self.requests, self.movements, self.stock, self.products, self.lots = requests, movements, stock, products, lots
        # New movements are numbered after the stored ones, in request order, as a replay orders those of one time by id.
        last_id = movements.agg(F.max("id")).first()[0] or 0
        posts = kept(posting.classify_post_requests(requests, products).withColumn("id", F.lit(last_id) + F.col("seq")), "post-requests")
        # Receipts are never short of stock, so the lots that they create are known before anything is posted.
        receipts = posts.where(F.col("_kind") == KIND_ADD).withColumns({"tipo": F.col("_tipo"), "quantidade": F.col("_q")})
        opened = lot_jobs.lot_events(receipts).groupBy("produto_id", "numero_lote").agg(F.min("seq").alias("since"))

        gone = corrections.deletion_outcomes(requests, movements).where(F.col("status") == corrections.DELETED)
        gone = kept(gone.select("movimentacao_id", F.col("seq").alias("gone")), "deletions")
        edits = requests.where("acao = 'editar'").join(gone, "movimentacao_id", "left").where("gone is null or seq < gone").drop("gone")
        self.edits = kept(corrections.edit_states(edits, movements, lots, opened), "edits")
        self.latest = corrections.latest_edits(self.edits)
        fields = [*corrections.EDIT_FIELDS, "numero_lote", "_link_p"]
        old = corrections.with_lot_numbers(movements, lots).select(F.col("id").alias("movimentacao_id"), F.struct(*fields).alias("old"))
        new = self.latest.select("movimentacao_id", F.struct(*fields).alias("new"))
        self.removed = kept(
            gone.withColumnRenamed("gone", "seq").join(old, "movimentacao_id").join(new, "movimentacao_id", "left")
            .select("seq", "movimentacao_id", F.coalesce("new", "old").alias("m")).select("seq", "movimentacao_id", "m.*"),
            "removed-movements",
        )

        def steps_of(rows: DataFrame, when: str, movement: str, kind: Column, amount: Column, recorded: Column) -> DataFrame:
            return rows.select(
                "seq", F.lit(0).alias("step"), "produto_id", F.unix_micros(when).alias("ts"), F.col(movement).alias("mid"),
                kind.alias("kind"), amount.cast("long").alias("amt"), recorded.cast("long").alias("recorded"),
            )

        drops = steps_of(self.removed, "data", "movimentacao_id", F.lit(DROP), F.lit(None), F.lit(None))
        tries = steps_of(posts.where(F.col("_kind") != KIND_REJECTED), "_data", "id", F.col("_kind"), F.col("_amt"), F.coalesce(to_milli("_q"), F.lit(0)))
        steps = kept(tries.unionByName(edit_steps(self.edits)).unionByName(drops), "ledger-steps")
        self.balances = kept(stock_after_steps(steps, movements, stock), "stock-after-steps")
        ok = F.coalesce("ok", F.lit(False))
        self.posts = kept(
            posts.join(self.balances.where("not replayed").select("seq", "before", "after", "ok"), "seq", "left").select(
                "seq", "id", "produto_id", F.col("_tipo").alias("tipo"), F.col("_q").alias("quantidade"), F.col("_data").alias("data"), ok.alias("ok"),
                F.when(~ok, F.coalesce("_motivo", F.lit(posting.INSUFFICIENT))).alias("motivo"),
                F.when(ok, from_milli("before")).alias("estoque_anterior"), F.when(ok, from_milli("after")).alias("estoque_posterior"),
                *lot_jobs.RECORD_KEEP,
            ),
            "posted-requests",
        )
        self.accepted = self.posts.where("ok")

    def outcomes(self) -> DataFrame:
        """One row per request: what became of it, and its product's stock before and after it."""
        posts = self.posts.select(
            "seq", F.lit("lancar").alias("acao"), F.when(F.col("ok"), F.lit("aceito")).otherwise(F.lit("rejeitado")).alias("status"), "motivo",
            F.when(F.col("ok"), F.col("id")).alias("movimentacao_id"), "produto_id", "estoque_anterior", "estoque_posterior",
        )
        # An edit may act on two products; the stock is that of the one that the movement belongs to afterwards.
        last = self.balances.where("replayed").groupBy("seq", "produto_id").agg(F.min_by("before", "step").alias("before"), F.max_by("after", "step").alias("after"))
        found = self.edits.select("seq", "produto_id", F.lit("editada").alias("done")).unionByName(self.removed.select("seq", "produto_id", F.lit(corrections.DELETED).alias("done")))
        others = self.requests.where("acao in ('editar', 'excluir')").select("seq", "acao", "movimentacao_id").join(found, "seq", "left").join(last, ["seq", "produto_id"], "left")
        return posts.unionByName(
            others.select(
                "seq", "acao", F.coalesce("done", F.lit(corrections.NOT_FOUND)).alias("status"), F.lit(None).cast("string").alias("motivo"),
                "movimentacao_id", "produto_id", from_milli("before").alias("estoque_anterior"), from_milli("after").alias("estoque_posterior"),
            )
        )

    def new_lots(self) -> DataFrame:
        """The lot table after all receipts and issues, posted, corrected or taken back, in request order."""
        key = ["produto_id", "numero_lote"]
        posted = lot_jobs.lot_events(self.accepted)
        receipts = self.edits.where(F.col("numero_lote").isNotNull() & (F.col("tipo") == RECEIPT)).select("seq", F.col("_link_p").alias("produto_id"), "numero_lote", "recebido_em")
        openings = receipts.unionByName(posted.where("_receipt").join(self.accepted.select("seq", "recebido_em"), "seq").select("seq", *key, "recebido_em"))
        first = openings.groupBy(*key).agg(F.min("seq").alias("since"), F.min_by("recebido_em", "seq").alias("entrou"))
        stored = self.lots.where("produto_id is not null").select(*key, F.lit(True).alias("stored")).distinct()
        usable = posted.join(first, key, "left").join(stored, key, "left").where("_receipt or stored or since < seq")
        changes = corrections.lot_changes(self.edits).unionByName(corrections.lots_given_back(self.removed)).unionByName(
            usable.select("seq", F.lit(0).alias("_step"), *key, F.col("_receipt").alias("_adds"), "_delta")
        )
        dates = posted.where("_val is not null").groupBy(*key).agg(F.max_by("_val", "seq").alias("vence"))
        after = corrections.lot_quantities(changes, self.lots).join(dates, key, "left").join(first.select(*key, "entrou"), key, "left")
        return kept(corrections.lots_with(after, self.lots), "lots-after")

    def new_ledger(self, lots: DataFrame) -> DataFrame:
        """The ledger after the log, each movement linked to its lot.

        Edits and deletions replay a product; what is posted after the last of
        them keeps the balances that it was posted with.
        """
        ids = lots.where("produto_id is not null").groupBy("produto_id", "numero_lote").agg(F.min("id").alias("_lot"))
        left = corrections.edited_ledger(self.movements, self.latest, ids).join(self.removed.select(F.col("movimentacao_id").alias("id")), "id", "left_anti")
        links = lot_jobs.lot_events(self.accepted).select("seq", "numero_lote")
        posted = self.accepted.join(links, "seq", "left").join(ids, ["produto_id", "numero_lote"], "left").select(
            "id", "produto_id", "tipo", "quantidade", "estoque_anterior", "estoque_posterior", "data", F.coalesce("observacao", F.lit("")).alias("observacao"),
            "responsavel_id", F.lit("manual").alias("origem"), F.col("_lot").alias("lote_id"), F.col("seq").alias("_seq"),
        )
        last = self.balances.where("replayed").groupBy("produto_id").agg(F.max("seq").alias("_last"))
        rows = left.withColumn("_seq", F.lit(-1).cast("long")).unionByName(posted).join(last, "produto_id", "left")
        rows = rows.withColumn("_scope", F.coalesce(F.col("_seq") < F.col("_last"), F.lit(False))).drop("_seq", "_last")
        return replay_wanted(rows, self.stock).select(self.movements.columns)

    def new_stock(self) -> DataFrame:
        """The stock table with every touched product's last balance."""
        last = self.balances.where("ok").groupBy("produto_id").agg(from_milli(F.max_by("after", F.struct("seq", "step"))).alias("_new"))
        return posting.apply_balances(self.stock, last)

    def audit(self) -> DataFrame:
        """Audit rows of all deletions and edits."""
        after = self.balances.where("replayed").groupBy("seq", "produto_id").agg(from_milli(F.max_by("after", "step")).alias("estoque_recalculado"))
        deleted = self.removed.join(after, ["seq", "produto_id"], "left")
        return corrections.deletion_images(deleted, self.requests, self.products).unionByName(
            corrections.edit_images(self.edits.join(after, ["seq", "produto_id"], "left"), self.products)
        )


def edit_balances(states: DataFrame, movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Edits with ``estoque_recalculado``: their product's closing balance just after each of them."""
    after = stock_after_steps(kept(edit_steps(states), "edit-steps"), movements, stock).where("step = 1")
    return states.join(after.select("seq", from_milli("after").alias("estoque_recalculado")), "seq", "left")
