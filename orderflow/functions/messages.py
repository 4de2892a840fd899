"""Audit log line formats.

The formats below are the load log's lines, kept exactly so that logs written
here and logs of earlier runs parse the same way:

    [DUPLICATE] OrderID <id>
    [ERROR] OrderID <id>
    [ERROR] OrderID <id>: <detail>
    [MISSING] Row <i> NULL value in <column>
    [MISSING] Row <i> empty value in <column>
    [MISSING] Row <i> missing column <column>
    [REJECTED TABLE ERROR] <detail>

``<id>`` is the key text as written (trimmed of spaces) or ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.contract import DUPLICATE, ERROR

KINDS = ("DUPLICATE", "ERROR", "MISSING", "REJECTED TABLE ERROR")


def key_label(key_text: Column) -> Column:
    return F.coalesce(key_text, F.lit("None"))


def outcome_message(status: Column, key_text: Column, reason: Column | None = None) -> Column:
    """'[DUPLICATE] OrderID <id>' or '[ERROR] OrderID <id>'; with ``reason``
    given, error lines end in ': <reason>'."""
    label = key_label(key_text)
    error = F.concat(F.lit("[ERROR] OrderID "), label)
    if reason is not None:
        error = F.concat(error, F.lit(": "), reason)
    return (
        F.when(status == DUPLICATE, F.concat(F.lit("[DUPLICATE] OrderID "), label))
        .when(status == ERROR, error)
    )


def missing_null_message(row: Column, column: Column) -> Column:
    return F.format_string("[MISSING] Row %s NULL value in %s", row, column)


def missing_empty_message(row: Column, column: Column) -> Column:
    return F.format_string("[MISSING] Row %s empty value in %s", row, column)


def missing_column_message(row: Column, column: Column) -> Column:
    return F.format_string("[MISSING] Row %s missing column %s", row, column)
