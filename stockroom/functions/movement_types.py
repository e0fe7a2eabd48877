"""Movement-type codes from free text.

Two rules exist on purpose: uploads use the strict rule (unknown spellings are
rejected), manual posting uses the lenient one (anything unrecognised is a
stock-count reset).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import strip_accents, trim_ws

RECEIPT, ISSUE, RESET = "entrada", "saida", "ajuste"

# Strict rule: terms searched in the trimmed, lower-cased, unaccented text;
# the first group with a contained term wins.
STRICT_TERMS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("entrada", ("entrada", "compra", "recebimento", "devolucao")),
    ("saida", ("saida", "dispensa", "consumo", "perda")),
    ("ajuste", ("ajuste", "correcao", "acerto")),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def type_text(c: Column | str) -> Column:
    """Raw type text as the strict rule reads it: trimmed, lower-cased, unaccented."""
    return strip_accents(F.lower(trim_ws(_col(c))))


def strict_code(normalized: Column | str) -> Column:
    """Strict code of text already passed through ``type_text``."""
    t = _col(normalized)
    expr = None
    for code, terms in STRICT_TERMS:
        cond = t.rlike("|".join(terms))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def movement_type_strict(c: Column | str) -> Column:
    """'entrada', 'saida', 'ajuste' or null (also for null input).

    For wide projections prefer ``strict_code`` over a ``type_text`` column,
    so the normalisation is evaluated once per row.
    """
    return strict_code(type_text(c))


def movement_type_lenient(c: Column | str) -> Column:
    """'entrada' if the lower-cased text contains it, 'saida' for saida/saída, else 'ajuste'."""
    t = F.lower(_col(c))
    return (
        F.when(t.contains("entrada"), F.lit(RECEIPT))
        .when(t.contains("saida") | t.contains("saída"), F.lit(ISSUE))
        .otherwise(F.lit(RESET))
    )


def signed_quantity(tipo: Column | str, q: Column | str) -> Column:
    """+q for a receipt, -q for an issue, 0 for anything else (a reset)."""
    t, qc = _col(tipo), F.coalesce(_col(q), F.lit(0))
    return F.when(t == RECEIPT, qc).when(t == ISSUE, -qc).otherwise(F.lit(0))
