"""CSV uploads: separators, column orders, quoted line breaks, nulls and files without records."""

from __future__ import annotations

import csv

from stockroom.sources.csv_uploads import read_movement_csv
from stockroom.sources.movement_batches import EMPTY_BATCH, MOVEMENT_FIELDS


def _cell(value, separator):
    if value is None:
        return ""
    if value == "" or any(c in value for c in (separator, '"', "\n", "\r")):
        return '"' + value.replace('"', '""') + '"'
    return value


def _write(path, rows, separator, fields, mark="", line_end="\n"):
    lines = [separator.join(fields)] + [separator.join(_cell(r[f], separator) for f in fields) for r in rows]
    path.write_bytes((mark + line_end.join(lines) + line_end).encode())


# Notes with odd characters, made up for the test.
NOTES = ['a"; b, c', "two\nlines", '"', "", None, "  spaced  ", '\n"a"; b, c', "ends with \\", "# no comment", "ação", '""\n\n""', "x" * 50_000]


def _rows(name):
    return [dict.fromkeys(MOVEMENT_FIELDS) | {"produto": f"{name} {i}", "quantidade": " 2,5", "observacao": n, "motivo": NOTES[-1 - i]} for i, n in enumerate(NOTES)]


def test_rows_come_back_field_by_field(spark, tmp_path):
    layouts = {
        "plain.csv": (",", MOVEMENT_FIELDS, "", "\n"),
        "turned [1] 100%.csv": (";", MOVEMENT_FIELDS[::-1], "﻿", "\n"),
        "windows.csv": (";", MOVEMENT_FIELDS[3:] + MOVEMENT_FIELDS[:3], "", "\r\n"),
    }
    want = set()
    for name, (separator, fields, mark, line_end) in layouts.items():
        _write(tmp_path / name, _rows(name), separator, fields, mark, line_end)
        want |= {(i + 1, *[r[f] for f in MOVEMENT_FIELDS]) for i, r in enumerate(_rows(name))}
    _write(tmp_path / "header only.csv", [], ";", MOVEMENT_FIELDS)
    (tmp_path / "empty.csv").write_bytes(b"")
    rows, rejected = read_movement_csv(spark, str(tmp_path))
    got = rows.drop("arquivo").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert sorted(r.arquivo.rsplit("/", 1)[1] for r in rejected.collect()) == ["empty.csv", "header%20only.csv"]
    assert {r.motivo for r in rejected.collect()} == {EMPTY_BATCH}


def test_missing_columns_are_null(spark, tmp_path):
    with open(tmp_path / "short.csv", "w", newline="") as fh:
        csv.writer(fh).writerows([["tipo", "produto"], ["saida", "Gaze"], ["entrada", "Soro"]])
    rows, rejected = read_movement_csv(spark, str(tmp_path))
    assert [(r.linha, r.produto, r.tipo, r.data) for r in rows.orderBy("linha").collect()] == [(1, "Gaze", "saida", None), (2, "Soro", "entrada", None)]
    assert rejected.count() == 0


def test_folder_without_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    rows, rejected = read_movement_csv(spark, str(tmp_path))
    assert rows.count() == 0 and rejected.count() == 1
