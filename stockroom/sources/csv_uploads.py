"""Movement upload files saved as CSV: a header, then one record per movement.

Spreadsheet programs write commas or semicolons by locale, order the columns
as the sheet did, and quote texts that hold line breaks, so a record's number
is not its line number.  Spark's CSV parser reads the records; each file's own
header says which column is which.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.sources.movement_batches import EMPTY_BATCH, MOVEMENT_FIELDS

SEPARATORS = [",", ";"]


def _files_by_separator(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files of each separator, by the one that is more frequent in a file's first line."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.col("_metadata.file_path").alias("arquivo"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_n")
    )
    headers = lines.groupBy("arquivo").agg(F.min_by("value", F.struct("_block", "_n")).alias("_header"))
    comma, semicolon = (F.length("_header") - F.length(F.replace("_header", F.lit(s))) for s in SEPARATORS)
    files: dict[str, list[str]] = {s: [] for s in SEPARATORS}
    for row in headers.select("arquivo", (semicolon > comma).alias("_semicolon")).toLocalIterator():
        # The reader takes plain paths and treats some characters as wildcards.
        files[SEPARATORS[row["_semicolon"]]].append(re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(row["arquivo"])))
    return files


def _records(spark: SparkSession, files: list[str], separator: str) -> DataFrame:
    columns = [f"_c{i}" for i in range(len(MOVEMENT_FIELDS))]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in columns))
        # A null marker that no text holds keeps quoted empty texts apart from nulls.
        .options(sep=separator, quote='"', escape='"', nullValue="\0", emptyValue="", multiLine=True, header=False, maxCharsPerColumn=-1)
        .csv(files)
        .select(F.array(*columns).alias("_cells"), F.col("_metadata.file_path").alias("arquivo"), F.monotonically_increasing_id().alias("_n"))
    )
    # One task reads a whole file, as only its beginning tells which line breaks are quoted.
    in_file = Window.partitionBy("arquivo").orderBy("_n")
    header = F.transform(F.first("_cells").over(in_file), lambda name: F.regexp_replace(name, "^﻿", ""))
    numbered = raw.select("arquivo", "_cells", header.alias("_header"), (F.row_number().over(in_file) - 1).cast("long").alias("linha"))
    cells = {f: F.try_element_at("_cells", F.nullif(F.array_position("_header", f), F.lit(0)).cast("int")) for f in MOVEMENT_FIELDS}
    return numbered.where("linha > 0").select("arquivo", "linha", *[c.alias(f) for f, c in cells.items()])


def read_movement_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected files) of all CSV files below ``path``.

    rows: arquivo, linha (position among the file's records, from 1) and the
    eight fields as text, neither trimmed nor converted.  An empty field is
    null unless it is quoted; a column that the header lacks is null.
    rejected: arquivo and motivo for files without records.
    """
    parts = [_records(spark, files, separator) for separator, files in _files_by_separator(spark, path).items() if files]
    if parts:
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    else:
        rows = spark.createDataFrame([], ", ".join(["arquivo string", "linha long"] + [f"{f} string" for f in MOVEMENT_FIELDS]))
    # Scans skip files without a single byte, so these are known from the listing only,
    # which writes the scheme of a path as file:/// where scans write file:/ or the reverse.
    names = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    listed = spark.createDataFrame([(name,) for name in names], "arquivo string")
    plain = F.regexp_replace("arquivo", "^file:/+", "/").alias("_path")
    rejected = listed.select("arquivo", plain).join(rows.select(plain), "_path", "left_anti").select("arquivo", F.lit(EMPTY_BATCH).alias("motivo"))
    return rows, rejected
