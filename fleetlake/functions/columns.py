"""Column-level building blocks shared by the jobs.

Everything here returns Spark ``Column`` expressions or applies them to a
``DataFrame``; nothing runs row by row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six event types drivers' devices report, in their canonical spelling.
EVENT_TYPES = [
    "Normal",
    "Overspeed",
    "Lane Departure",
    "Hard Brake",
    "Unsafe following distance",
    "Unsafe tail distance",
]
# The five of them that count as dangerous driving.
DANGEROUS_TYPES = EVENT_TYPES[1:]

KEY_SEPARATOR = "|"


def _folded_names(names: Sequence[str]) -> dict[str, list[str]]:
    seen: dict[str, list[str]] = {}
    for n in names:
        seen.setdefault(n.lower(), []).append(n)
    return seen


def normalize_columns(df: DataFrame) -> DataFrame:
    """Turn every ``-`` in every column name into ``_``.

    Order, case and values stay as they are.  Raises when two names become
    the same, ignoring case, because Spark resolves names case-insensitively.
    """
    names = [c.replace("-", "_") for c in df.columns]
    clashes = [v for v in _folded_names(names).values() if len(v) > 1]
    if clashes:
        raise ValueError(f"column names collide after renaming: {clashes}")
    return df.toDF(*names)


def cast_to_string(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each named column, in place, with its text form."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def composite_key(parts: Sequence[Column], sep: str = KEY_SEPARATOR,
                  text_parts: Sequence[bool] | None = None) -> Column:
    """Join key parts with ``sep``: no padding, no escaping, NULL if any part is NULL.

    Parts flagged in ``text_parts`` may contain arbitrary text; a value that
    contains the separator would make the key ambiguous, so the expression
    raises for it at run time instead of writing a wrong key.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        text = p.cast("string")
        if text_parts and text_parts[i]:
            text = F.when(F.instr(text, sep) > 0,
                          F.raise_error(F.concat(F.lit("key part contains the separator: "), text))
                          ).otherwise(text)
        if i:
            pieces.append(F.lit(sep))
        pieces.append(text)
    return F.concat(*pieces)


def replace_value(column: Column, old: str, new: str, keep_unmatched: bool = True) -> Column:
    """``new`` where ``column`` equals ``old`` ignoring case, else the old value.

    With ``keep_unmatched=False`` other rows become NULL instead, the
    behaviour of a conditional without an else branch.
    """
    hit = F.lower(column) == F.lower(F.lit(old))
    expr = F.when(hit, F.lit(new))
    return expr.otherwise(column) if keep_unmatched else expr


def strip_ws(column: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space class)."""
    return F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def squeeze_ws(column: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_ws(column), r"[\s\p{Z}]+", " ")


def comparable_name(column: Column) -> Column:
    """A name as compared across sources: trimmed, inner space collapsed, lower-cased."""
    return F.lower(squeeze_ws(column))


def route_key(column: Column) -> Column:
    """Route names match regardless of case and spacing."""
    return comparable_name(column)


def canonical_event_type(column: Column) -> Column:
    """The canonical spelling of an event type, NULL for unrecognised text."""
    folded = F.lower(F.trim(column))
    expr = None
    for t in EVENT_TYPES:
        cond = folded == F.lit(t.lower())
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def is_dangerous(column: Column) -> Column:
    """True when the (raw) event type is one of the five dangerous types."""
    return F.lower(F.trim(column)).isin([t.lower() for t in DANGEROUS_TYPES])
