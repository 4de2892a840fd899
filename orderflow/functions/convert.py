"""Text to typed value conversions, as Spark SQL expression strings.

Each conversion validates the notation with an anchored regular expression
first and only then casts with ``try_cast``/``try_to_date``, so the result is
NULL for anything malformed or out of range whatever the session's ANSI
setting, and decimals are parsed exactly (never through a double).
"""

from __future__ import annotations

from pyspark.sql import types as T

from orderflow.functions.text import raw_pattern

# Optional sign and digits, optionally a dot followed by zeros only.
KEY_PATTERN = r"^([+-]?[0-9]+)(\.0*)?\z"
PLAIN_KEY_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign and digits with a dot anywhere: 12, 12.5, 12. and .5, but no lone dot.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# One- or two-digit month and day, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def to_key(e: str, plain: bool = False) -> str:
    """Order key text to a 32-bit integer; '007' and '7.0' give 7.  With
    ``plain``, only digits after the sign are a key, so '7.0' is none.

    Once the pattern matched, the integer part is the text before the dot."""
    return f"CASE WHEN {e} RLIKE {raw_pattern(PLAIN_KEY_PATTERN if plain else KEY_PATTERN)} THEN try_cast(substring_index({e}, '.', 1) AS INT) END"


def to_decimal(e: str, precision: int, scale: int) -> str:
    """Plain decimal text to decimal(precision, scale), rounded half away from
    zero; NULL when the rounded value does not fit."""
    return (
        f"CASE WHEN {e} RLIKE {raw_pattern(DECIMAL_PATTERN)} "
        f"THEN try_cast({e} AS DECIMAL({precision},{scale})) END"
    )


def to_quantity(e: str) -> str:
    """Plain decimal text rounded half away from zero to a 32-bit integer."""
    return (
        f"CASE WHEN {e} RLIKE {raw_pattern(DECIMAL_PATTERN)} "
        f"THEN try_cast(try_cast({e} AS DECIMAL(38,0)) AS INT) END"
    )


def to_date(e: str) -> str:
    """M/d/yyyy text to a date; NULL unless it names a real calendar date."""
    return f"CASE WHEN {e} RLIKE {raw_pattern(DATE_PATTERN)} THEN try_to_date({e}, '{DATE_FORMAT}') END"


def convert(kind: str, e: str, dtype: T.DataType, plain_keys: bool = False) -> str:
    """Dispatch on the contract's field kind."""
    from orderflow import contract as k

    if kind == k.KEY:
        return to_key(e, plain_keys)
    if kind == k.DATE:
        return to_date(e)
    if kind == k.MONEY:
        assert isinstance(dtype, T.DecimalType)
        return to_decimal(e, dtype.precision, dtype.scale)
    if kind == k.QUANTITY:
        return to_quantity(e)
    return e
