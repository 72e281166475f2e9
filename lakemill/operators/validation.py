"""Validation of typed-in answers: numbers that must parse and lie in range, and choices.

A number is accepted in the grammar of a decimal floating-point literal: optional
sign, digits with an optional point and fraction, an optional exponent; digits may
be any Unicode decimal digits, with single underscores between them.  ``nan`` and
``inf``/``infinity`` (any case, signed) parse but never lie in a range.  Everything
runs as built-in expressions: Unicode digits are mapped to ASCII by ``translate``
with a table generated from the Unicode database.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.functions.text import strip_space
from lakemill.sources.tables import copies_once


def _decimal_digit_table() -> tuple[str, str]:
    """Every character with a decimal digit value, and its ASCII digit (by rule)."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp >= 128 and unicodedata.decimal(ch, None) is not None:
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()
_PART = r"[0-9](?:_?[0-9])*"
_NUMBER = rf"^[+-]?(?:(?:{_PART})?\.{_PART}|{_PART}\.?)(?:[eE][+-]?{_PART})?$"
_SPECIAL = r"(?i)^[+-]?(?:nan|inf|infinity)$"


def parse_number(col: Column) -> Column:
    """The number written in ``col``, or null when it is not a finite decimal literal."""
    text = F.translate(strip_space(col), _DIGITS_FROM, _DIGITS_TO)
    ok = text.rlike(_NUMBER)
    value = F.regexp_replace(text, "_", "").try_cast("double")
    return F.when(ok & ~text.rlike(_SPECIAL), value)


def in_range(value: Column, low: float, high: float) -> Column:
    return F.coalesce((value >= F.lit(low)) & (value <= F.lit(high)) & ~F.isnan(value), F.lit(False))


def normalise_choice(col: Column, choices: list[str]) -> Column:
    """The answer stripped and lower-cased, or null when it is not one of ``choices``."""
    answer = F.lower(strip_space(col))
    return F.when(answer.isin(*choices), answer)


def validate_requests(
    df: DataFrame,
    id_col: str,
    ranges: dict[str, tuple[float, float]],
    choices: dict[str, list[str]],
    order: list[str],
) -> DataFrame:
    """One row per distinct request: accepted, the failing fields in ``order``, and the
    parsed value of each field (null when it fails)."""
    rows = copies_once(df)
    parsed = {}
    ok = {}
    for field, (low, high) in ranges.items():
        value = parse_number(F.col(field))
        ok[field] = in_range(value, low, high)
        parsed[field] = F.when(ok[field], value)
    for field, allowed in choices.items():
        value = normalise_choice(F.col(field), allowed)
        ok[field] = value.isNotNull()
        parsed[field] = value
    reasons = F.array_compact(F.array(*[F.when(~ok[f], F.lit(f)) for f in order]))
    return rows.select(
        F.col(id_col),
        (F.size(reasons) == 0).alias("accepted"),
        reasons.alias("reasons"),
        *[parsed[f].alias(f) for f in order],
    )
