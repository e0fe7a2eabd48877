"""Secret scans with an incremental ledger of text blobs.

Every version of a text is addressed by the SHA-256 of its content.  The
ledger (a Parquet folder) records which blobs were scanned under which version
of the rules, with the secrets found.  A run scans only blobs that the ledger
lacks for the current rules, each once however many rows share it, appends
them, and joins the findings back to every row.

Null texts count as empty.  Repeated rows and rows with a null id each get
their findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import load, text_or_empty
from stockroom.session import ship_by_value, work_dir

ship_by_value(__name__)

#: Raise this when a rule changes: all blobs are then scanned again.
RULES_VERSION = "1"
BASE_KINDS = ("assign", "access", "hex")
ASSIGNMENT = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ASSIGNMENT_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
#: Whole runs of at least 16 hexadecimal digits.
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")
SPANS = "array<struct<start: int, kind: string, end: int>>"


def scan(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then by kind as listed."""
    found = []
    low = text.lower()
    if any(h in low for h in ASSIGNMENT_HINTS):
        found += [(m.start(), 0, "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, "access", m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in HEX_RUN.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(m.start(), 3, "key_block", m.end()) for m in KEY_BLOCK.finditer(text)]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"blob string, rules string, spans {SPANS}").parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        spans = [[{"start": s, "kind": k, "end": e} for s, k, e in scan(t)] for t in b.text]
        yield pd.DataFrame({"blob": b.blob, "spans": spans})


def update_ledger(texts: DataFrame, path: str, rules: str = RULES_VERSION) -> DataFrame:
    """Scan the blobs of ``texts`` (text) that are new under these rules; returns the ledger's rows for the rules."""
    blobs = texts.select(blob_of().alias("blob"), text_or_empty().alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    known = read_ledger(texts.sparkSession, path)
    if known is not None:
        blobs = blobs.join(known.where(F.col("rules") == rules).select("blob"), "blob", "left_anti")
    found = blobs.mapInPandas(scan_batches, f"blob string, spans {SPANS}")
    found.select("blob", F.lit(rules).alias("rules"), "spans").write.mode("append").parquet(path)
    return read_ledger(texts.sparkSession, path).where(F.col("rules") == rules)


def blob_of(text: str = "text") -> Column:
    return F.sha2(text_or_empty(text).cast("binary"), 256)


def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with the column ``secret_spans``, an empty array where nothing was found."""
    findings = update_ledger(docs, ledger).where(F.size("spans") > 0).select(F.col("blob").alias("secret_blob"), F.col("spans").alias("secret_spans"))
    rows = docs.drop("secret_blob", "secret_spans").withColumn("secret_blob", blob_of())
    return (
        rows.join(findings, "secret_blob", "left").drop("secret_blob")
        .withColumn("secret_spans", F.coalesce("secret_spans", F.array().cast(SPANS)))
    )


def redact(text: str = "text", spans: str = "secret_spans") -> Column:
    """The text with every found secret replaced by its kind in brackets."""

    @F.pandas_udf("string")
    def run(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, secrets in zip(texts, found):
            at, pieces = 0, []
            for s in secrets if t else ():
                if s["start"] >= at:
                    pieces += [t[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            out.append("".join(pieces) + t[at:] if t else t)
        return pd.Series(out, dtype=object)

    return F.when(F.size(spans) > 0, run(text, spans)).otherwise(F.col(text))


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def locate_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document, scanned with a new ledger."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    rows = find_secrets(docs, work_dir(spark, "secret-ledger"))
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return rows.select(
        "doc_id",
        *(count_of(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )
