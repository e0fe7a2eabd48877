"""Parsers from raw text to typed values, null on anything malformed.

Raw feeds keep every field as text; these expressions never throw under ANSI
mode (they use ``try_*`` conversions behind a strict pattern check).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import trim_ws
from stockroom.schemas import QTY

# A plain decimal number: optional sign, digits, optional fraction, optional
# exponent.  Commas, units, 'NaN' and 'Infinity' do not match.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000
NOON_MICROS = 12 * 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Trimmed text as DECIMAL(18,3), or null when it is not a plain number."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(QTY)).otherwise(F.lit(None).cast(QTY))


def parse_day(c: Column | str) -> Column:
    """Trimmed text written yyyy-mm-dd that is a real calendar date, else null."""
    t = trim_ws(_col(c))
    return F.when(t.rlike(DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_any_date(c: Column | str) -> Column:
    """A date from yyyy-mm-dd (optionally with a time) or dd/mm/yyyy text, else null."""
    t = trim_ws(_col(c))
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    br = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: dt.date) -> Column:
    """00:00 UTC of a day, as a literal: bounds on a stored timestamp then reach the scan."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hhmm(ts: Column | str) -> Column:
    """UTC wall-clock time of a timestamp as HH:mm."""
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    minutes = F.floor(micros / F.lit(60_000_000)).cast("int")
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), minutes % 60)


def noon_utc(d: Column | str) -> Column:
    """12:00 UTC of a calendar day, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY) + F.lit(NOON_MICROS))


def excel_serial_to_date(v: Column | str) -> Column:
    """A spreadsheet date serial strictly between 40000 and 50000 as a date, fraction dropped."""
    x = _col(v).try_cast("double")
    days = F.floor(x).cast("int")
    return F.when((x > 40000) & (x < 50000), F.date_add(F.lit("1899-12-30").cast("date"), days))


def from_milli(c: Column | str) -> Column:
    """Integer thousandths back to DECIMAL(18,3), exactly."""
    return (_col(c).cast("decimal(21,0)") * F.lit(0.001).cast("decimal(3,3)")).cast(QTY)


def to_milli(c: Column | str) -> Column:
    """DECIMAL quantity as integer thousandths (exact for DECIMAL(18,3))."""
    return (_col(c) * F.lit(1000)).cast("long")


def day_header_to_date(label: Column | str, year: Column | int, month: Column | int) -> Column:
    """A 'd/m' day label as a date in the given year and month (the label's month is ignored).

    Labels that name no real day of that month (such as 31 in April) give null.
    """
    lab = _col(label)
    y = F.lit(year) if isinstance(year, int) else year
    m = F.lit(month) if isinstance(month, int) else month
    day = F.split(trim_ws(lab), "/").getItem(0).try_cast("int")
    iso = F.format_string("%04d-%02d-%02d", y, m, day)
    return F.when(trim_ws(lab).rlike(r"^[0-9]+/[0-9]+\z"), F.try_to_date(iso, "yyyy-MM-dd"))


def movement_timestamp(day_text: Column | str, fallback: Column | str) -> Column:
    """12:00 UTC of a yyyy-mm-dd day, else the fallback timestamp (the request time, or the old value)."""
    return F.coalesce(noon_utc(parse_day(day_text)), _col(fallback))


def is_valid_date(c: Column | str) -> Column:
    """Non-empty text that parses as a date or timestamp (ISO forms)."""
    v = _col(c).cast("string")
    return v.isNotNull() & (v != "") & (F.try_to_timestamp(v).isNotNull() | F.try_to_date(v).isNotNull())
