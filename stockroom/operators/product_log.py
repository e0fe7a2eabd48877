"""The whole log of product creates, updates and deactivations, in arrival order.

A create, or an update that changes a name or code, fails if another product
that is active at that moment has the same name and type and a compatible code.
So a request depends on earlier ones for the same product, for the name it asks
for, and for the name its product gives up.  Requests are settled in rounds of
joins, each round deciding those that no open request before them can affect.

Compatibility is expressed by keys.  A product without a code is found by every
request for its name, one with a code by requests for that code or for none.  A
product is listed under the keys by which it can be found, and a request looks up
the keys that it would conflict with, so no pairs of requests are formed.  Once
rounds decide few requests, the rest are judged together in passes (``trials``);
no more than a fixed number are worked through by one task in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import blank_to_null, is_blank, normalize_key
from stockroom.operators import changes as change_jobs
from stockroom.operators import trials
from stockroom.operators.dedupe import code_key, product_type
from stockroom.session import kept, ship_by_value

ship_by_value(__name__)

CREATE, UPDATE, DEACTIVATE = "criar", "atualizar", "excluir"
NO_NAME, NOT_FOUND, TAKEN, UNKNOWN = "nome_obrigatorio", "nao_encontrado", "duplicado", "acao_desconhecida"
ACCEPTED = ""
#: What decides about conflicts: normalised name, type, normalised code (null if the product has none) and activity.
PLACE = ("name", "tipo", "code", "active")
FEW = 2000
#: Rounds go on while each leaves less than this share of the open requests.
WORTHWHILE = 0.75
NEVER = (1 << 63) - 1


def listed(name: Column, tipo: Column, code: Column) -> Column:
    """The keys by which a product is found."""
    place = F.concat(tipo, F.lit("|"), name, F.lit("|"))
    return F.array(F.concat(place, F.lit("any")), F.concat(place, F.coalesce(F.concat(F.lit("="), code), F.lit("none"))))


def looked_up(name: Column, tipo: Column, code: Column) -> Column:
    """The keys under which a request finds the products that it conflicts with; a blank code counts as none."""
    place = F.concat(tipo, F.lit("|"), name, F.lit("|"))
    coded = F.array(F.concat(place, F.lit("none")), F.concat(place, F.lit("="), code))
    return F.when(F.coalesce(code, F.lit("")) == "", F.array(F.concat(place, F.lit("any")))).otherwise(coded)


def settle(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Open requests (seq, uid, acao, name, tipo, code, active) with their reason in this round: null if they stay open."""
    own = catalog.select("uid", *(F.col(c).alias(f"own_{c}") for c in PLACE))
    rows = kept(requests.join(own, "uid", "left"), "open-requests")
    new, old = [F.col(c) for c in PLACE[:3]], [F.col(f"own_{c}") for c in PLACE[:3]]
    user = F.array(F.concat(F.lit("id="), "uid"))
    none = F.array().cast("array<string>")

    def where_set(keys: Column, name: Column) -> Column:
        return F.when(name.isNotNull(), keys).otherwise(none)

    acts = rows.select("seq", F.explode(F.concat(user, where_set(listed(*new), new[0]), where_set(listed(*old), old[0]))).alias("key"))
    first = kept(acts.groupBy("key").agg(F.min("seq").alias("first")), "first-requests")
    asked = F.transform(where_set(looked_up(*new), new[0]), lambda k: F.struct(k.alias("key"), F.lit(True).alias("wanted")))
    others = F.transform(F.concat(user, where_set(looked_up(*old), old[0])), lambda k: F.struct(k.alias("key"), F.lit(False).alias("wanted")))
    asks = rows.select("seq", "uid", F.inline(F.concat(asked, others)))
    # A product keeps its place until the first open request for it.
    until = first.select(F.substring("key", 4, 1 << 30).alias("uid"), F.col("first").alias("until"), F.col("key").startswith("id=").alias("user")).where("user").drop("user")
    places = catalog.where("active").join(until, "uid", "left").select("uid", "until", F.explode(listed(*new)).alias("key"))
    holder = F.struct(F.coalesce("until", F.lit(NEVER)).alias("until"), "uid")
    holders = places.groupBy("key").agg(F.min(holder).alias("low"), F.max(holder).alias("high"))
    taken = [F.col("wanted") & (F.col(f"{h}.uid") != F.col("uid")) for h in ("low", "high")]
    lasting = [t & (F.col(f"{h}.until") > F.col("seq")) for t, h in zip(taken, ("low", "high"))]
    earliest = F.coalesce("first", F.lit(NEVER)) >= F.col("seq")
    found = asks.join(first, "key", "left").join(holders, "key", "left").groupBy("seq").agg(
        F.bool_and(earliest).alias("free"),
        F.bool_and(earliest | ~F.col("key").startswith("id=")).alias("known"),
        F.bool_or(F.coalesce(taken[0] | taken[1], F.lit(False))).alias("taken"),
        F.bool_or(F.coalesce(lasting[0] | lasting[1], F.lit(False))).alias("surely"),
    )
    renamed = ~F.col("name").eqNullSafe(F.col("own_name")) | (F.coalesce("code", F.lit("")) != F.coalesce("own_code", F.lit("")))
    checked = (F.col("acao") == CREATE) | ((F.col("acao") == UPDATE) & renamed)
    reason = (
        F.when(F.col("known") & checked & F.col("surely"), F.lit(TAKEN)).when(~F.col("free"), F.lit(None))
        .when(checked & F.col("taken"), F.lit(TAKEN)).otherwise(F.lit(ACCEPTED))
    )
    return rows.join(found, "seq").withColumn("motivo", reason).select(*requests.columns, *own.columns[1:], "motivo")


def catalog_after(catalog: DataFrame, accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """The catalog once the accepted requests are carried out, as far as the open ones can meet it."""
    off = F.col("acao") == DEACTIVATE
    new = accepted.select("uid", *(F.when(off, F.lit(False) if c == "active" else F.col(f"own_{c}")).otherwise(F.col(c)).alias(c) for c in PLACE))
    now = catalog.join(new, "uid", "left_anti").unionByName(new)
    user = F.array(F.concat(F.lit("id="), "uid"))
    names = [F.col(c) for c in PLACE[:3]]
    needed = requests.select(F.explode(F.when(F.col("name").isNull(), user).otherwise(F.concat(user, looked_up(*names)))).alias("key")).distinct()
    met = now.select("uid", F.explode(F.concat(user, listed(*names))).alias("key")).join(needed, "key", "left_semi").select("uid").distinct()
    return now.join(met, "uid", "left_semi")


class Catalog:
    """Products by the name and type that they are found by, while requests are worked through one after the other."""

    def __init__(self):
        self.products: dict[str, dict] = {}
        self.named: dict[tuple[str, str], set[str]] = {}

    def put(self, row: dict) -> None:
        if old := self.products.get(row["uid"]):
            self.named[old["name"], old["tipo"]].discard(row["uid"])
        self.products[row["uid"]] = row
        self.named.setdefault((row["name"], row["tipo"]), set()).add(row["uid"])

    def taken(self, row: dict) -> bool:
        others = (self.products[u] for u in self.named.get((row["name"], row["tipo"]), ()) if u != row["uid"])
        return any(o["active"] and (not row["code"] or o["code"] is None or o["code"] == row["code"]) for o in others)

    def apply(self, row: dict) -> str:
        old = self.products.get(row["uid"])
        if row["acao"] == DEACTIVATE:
            self.put(old | {"active": False})
            return ACCEPTED
        renamed = old is None or old["name"] != row["name"] or (old["code"] or "") != (row["code"] or "")
        if renamed and self.taken(row):
            return TAKEN
        self.put({c: row[c] for c in ("uid", *PLACE)})
        return ACCEPTED


def work_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Products first, then requests in order; gives the reason of each request."""
    catalog = Catalog()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["seq"] is None:
                catalog.put(row)
            else:
                out.append({"seq": row["seq"], "motivo": catalog.apply(row)})
        yield pa.RecordBatch.from_pylist(out, pa.schema([("seq", pa.int64()), ("motivo", pa.string())]))


def judged_together(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(seq, motivo) of open requests, given the catalog."""
    names = [F.col(c) for c in PLACE[:3]]
    none = F.array().cast("array<string>")
    named = F.col("name").isNotNull()
    takes = F.when(named & F.col("active"), listed(*names)).otherwise(none).alias("takes")
    place = F.struct("name", F.coalesce("code", F.lit("")).alias("code"))
    off = F.col("acao") == DEACTIVATE
    asks = requests.select(
        "seq", "uid", (F.col("acao") == CREATE).alias("new"), F.when(~off, place).alias("place"),
        F.when(off, none).otherwise(takes).alias("takes"), F.when(named, looked_up(*names)).otherwise(none).alias("asks"),
    )
    found = trials.outcomes(asks, catalog.select("uid", place.alias("place"), takes))
    return found.select("seq", F.when(F.col("taken"), F.lit(TAKEN)).otherwise(F.lit(ACCEPTED)).alias("motivo"))


def outcomes(changes: DataFrame, products: DataFrame, few: int = FEW) -> DataFrame:
    """Every distinct request with the product it is about (``uid``) and ``motivo``, null if it is accepted."""
    ids = products.select(F.col("id").alias("_known"))
    creates = F.col("acao") == CREATE
    named = F.col("acao") != DEACTIVATE
    requests = changes.dropDuplicates(["seq"]).join(ids, (F.col("id") == F.col("_known")) & ~creates, "left").select(
        *changes.columns, F.when(creates, F.sha2(F.concat(F.lit("produto:"), F.col("seq")), 256)).otherwise(F.col("_known")).alias("uid"),
    )
    failed = (
        F.when(~F.coalesce(F.col("acao").isin(CREATE, UPDATE, DEACTIVATE), F.lit(False)), F.lit(UNKNOWN))
        .when(F.col("uid").isNull(), F.lit(NOT_FOUND)).when(creates & is_blank("nome"), F.lit(NO_NAME))
    )
    requests = kept(requests.withColumn("failed", failed), "product-requests")
    open_ = requests.where("failed is null").select(
        "seq", "acao", "uid", F.when(named, normalize_key("nome")).alias("name"), F.when(named, product_type("tipo")).alias("tipo"),
        F.when(named, F.nullif(code_key("codigo"), F.lit(""))).alias("code"), F.coalesce("ativo", F.lit(True)).alias("active"),
    )
    catalog = products.select(
        F.col("id").alias("uid"), normalize_key("nome").alias("name"), "tipo", F.when(F.col("codigo").isNotNull(), code_key("codigo")).alias("code"),
        F.coalesce("ativo", F.lit(False)).alias("active"),
    )
    catalog = kept(catalog, "catalog")
    decided = []
    before, count = None, open_.count()
    while count > few and (before is None or count < before * WORTHWHILE):
        found = kept(settle(open_, catalog), "settled-requests")
        decided.append(found.where("motivo is not null").select("seq", "motivo"))
        accepted = found.where(F.col("motivo") == ACCEPTED)
        open_ = found.where("motivo is null").select(open_.columns)
        catalog = kept(catalog_after(catalog, accepted, open_), "catalog")
        before, count = count, open_.count()
    if count > few:
        reasons = judged_together(open_, catalog)
    else:
        left = catalog_after(catalog, open_.limit(0).select("*", *(F.col(c).alias(f"own_{c}") for c in PLACE)), open_).unionByName(open_, allowMissingColumns=True)
        reasons = left.repartition(1).sortWithinPartitions(F.col("seq").asc_nulls_first()).mapInArrow(work_through, "seq long, motivo string")
    for part in decided:
        reasons = reasons.unionByName(part)
    done = requests.join(reasons, "seq", "left").withColumn("motivo", F.coalesce("failed", F.nullif("motivo", F.lit(ACCEPTED)))).drop("failed")
    return kept(done, "product-outcomes")


def applied_changes(done: DataFrame) -> DataFrame:
    """One row per created or updated product: the request that set it last, with the product's fields.

    A later deactivation leaves the fields and makes the product inactive.
    """
    accepted = done.where("motivo is null")
    off = accepted.where(F.col("acao") == DEACTIVATE).groupBy("uid").agg(F.max("seq").alias("off"))
    columns = [c for c in done.columns if c != "uid"]
    last = accepted.where(F.col("acao") != DEACTIVATE).groupBy("uid").agg(F.max_by(F.struct(*columns), "seq").alias("r")).select("uid", "r.*")
    rows = last.join(off, "uid", "left")
    fields = dict(zip(change_jobs.PRODUCT_FIELDS, change_jobs.product_fields(rows)))
    fields["ativo"] = fields["ativo"] & ~F.coalesce(F.col("off") > F.col("seq"), F.lit(False))
    return rows.withColumns(fields | {"nf": blank_to_null("nf")}).drop("off", "motivo")


def new_products(products: DataFrame, applied: DataFrame, done: DataFrame) -> DataFrame:
    """The product table after the log, stamped with the time of each product's last accepted request."""
    accepted = done.where("motivo is null").groupBy("uid").agg(
        F.max_by("recebido_em", "seq").alias("_stamp"), F.min_by("recebido_em", "seq").alias("_first"), F.max_by("acao", "seq").alias("_last")
    )
    fields = F.struct(*change_jobs.PRODUCT_FIELDS).alias("_new")
    new = accepted.join(applied.select("uid", fields), "uid", "left").withColumnRenamed("uid", "_uid")
    rows = products.join(new, products["id"] == new["_uid"], "full")
    given = {c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in change_jobs.PRODUCT_FIELDS}
    given["ativo"] = F.when(F.col("_last") == DEACTIVATE, F.lit(False)).otherwise(given["ativo"])
    given |= {"id": F.coalesce("id", "_uid"), "created_at": F.coalesce("created_at", "_first"), "updated_at": F.coalesce("_stamp", "updated_at")}
    return rows.select(*(given[c].alias(c) if c in given else F.col(c) for c in products.columns))
