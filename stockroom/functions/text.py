"""Text keys and checks, all as native Column expressions (no Python UDFs)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of names and codes: ASCII white space plus
# every Unicode space separator and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def normalize_key(c: Column | str) -> Column:
    """Name or code key: null as '', outer white space removed, upper-cased.

    Accents and inner spaces are kept, so 'Água ' and 'ÁGUA' share a key but
    'Agua' does not.
    """
    return F.upper(trim_ws(F.coalesce(_col(c), F.lit(""))))


def is_blank(c: Column | str) -> Column:
    """Null, empty, or only white space."""
    return F.coalesce(trim_ws(_col(c)) == "", F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """The value unchanged, or null when it is blank."""
    return F.when(~is_blank(c), _col(c))


# Precomposed Latin letters with diacritics and their base letters, as two
# aligned strings for ``translate`` (Spark has no Unicode normalisation).
_LATIN = [chr(c) for block in (range(0xC0, 0x250), range(0x1E00, 0x1F00)) for c in block]
_ACCENTED = "".join(c for c in _LATIN if unicodedata.decomposition(c) and not unicodedata.decomposition(c).startswith("<"))
_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def strip_accents(c: Column | str) -> Column:
    """Drop diacritics: precomposed letters map to their base, combining marks go."""
    return F.regexp_replace(F.translate(_col(c), _ACCENTED, _PLAIN), r"[\x{0300}-\x{036F}]", "")


_UUID = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid(c: Column | str) -> Column:
    """8-4-4-4-12 hexadecimal digits, either case."""
    return _col(c).rlike(_UUID)


def like_any_ci(c: Column | str, patterns: list[str]) -> Column:
    """True when the text matches any LIKE pattern, ignoring case but not accents."""
    col = _col(c)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col.ilike(p)
    return col.isNotNull() & cond


def or_default(c: Column | str, default) -> Column:
    """Null, empty text, zero and NaN take ``default`` (display defaults)."""
    col = _col(c)
    d = F.lit(default) if not isinstance(default, Column) else default
    dtype_safe = col.cast("string")
    empty = col.isNull() | (dtype_safe == "") | (dtype_safe.isin("0", "0.0", "0.000", "NaN"))
    return F.when(empty, d).otherwise(col)


def json_payload(*cols: Column) -> Column:
    """Compact JSON of the given columns, keeping null fields and non-ASCII text."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def movement_note(observacao: Column | str, motivo: Column | str) -> Column:
    """A movement's note: its note, else its reason, else ''."""
    o, m = _col(observacao), _col(motivo)
    return F.coalesce(F.when(o != "", o), F.when(m != "", m), F.lit(""))


def generated_name(kind: str, ts: Column, seq: Column | None = None) -> Column:
    """Generated names: lots 'LOTE-<epoch ms>[-<seq>]'; snapshots 'BACKUP_<KIND>_dd-MM-yyyy_HHmm' (UTC)."""
    if kind == "lote":
        base = F.concat(F.lit("LOTE-"), F.unix_millis(ts).cast("string"))
        return base if seq is None else F.concat(base, F.lit("-"), seq.cast("string"))
    labels = {"completo": "COMPLETO", "seguranca": "SEGURANCA", "automatico": "AUTO"}
    # UTC day and wall-clock time from the instant itself, whatever the session zone.
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    minutes = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(60_000_000)).cast("int")
    hhmm = F.format_string("%02d%02d", F.floor(minutes / 60).cast("int"), minutes % 60)
    return F.concat(F.lit(f"BACKUP_{labels[kind]}_"), F.date_format(day, "dd-MM-yyyy"), F.lit("_"), hhmm)
