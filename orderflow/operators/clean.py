"""Cleaning operators over a feed whose contract columns are still text."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from orderflow.contract import ORDER_CONTRACT, Contract
from orderflow.functions.text import blank_to_null as blank_expr
from orderflow.functions.text import ref, trim_spaces


def trim_strings(df: DataFrame, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """Trim leading and trailing spaces of every contract text column, in one
    projection; other columns pass through unchanged."""
    cols = set(contract.columns)
    return df.selectExpr(*[f"{trim_spaces(ref(c))} AS {ref(c)}" if c in cols else ref(c) for c in df.columns])


def blank_to_null(df: DataFrame, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """Trim spaces and turn empty values into NULL for every contract column."""
    cols = set(contract.columns)
    return df.selectExpr(*[f"{blank_expr(ref(c))} AS {ref(c)}" if c in cols else ref(c) for c in df.columns])


_EDGE = re.compile(r"^\s+|\s+$", re.UNICODE)


def strip_name(name: str) -> str:
    """A column name without surrounding white space; case is kept."""
    return _EDGE.sub("", name)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from column names, keeping case.

    Raises ValueError when two names become equal, since a later
    by-name binding would be ambiguous."""
    names = [strip_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both strip to {name!r}")
        seen[name] = raw
    return df.toDF(*names)
