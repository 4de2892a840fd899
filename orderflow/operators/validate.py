"""Type a cleaned feed against the contract and name each row's first failure.

``type_feed`` is the shared basis of every load job: two projections that
clean the text, convert every value and compute ``reason``, the first
violated rule as ``<code>:<column>``:

* first pass over the required columns in order: ``absent`` (the input lacks
  the column), ``null`` (the cleaned value is NULL), ``placeholder`` (the
  value is only 'nan', 'none' or white space);
* second pass over all columns in order: ``bad_date``, ``bad_number`` (text
  that does not convert, overflow included) and ``too_long`` (text over the
  length limit, in code points).

A NULL reason means the row is valid.  The projections are built as SQL
expression strings, so a whole feed type-check is planned in a couple of
calls to the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import contract as k
from orderflow.contract import ORDER_CONTRACT, REASON, Contract
from orderflow.functions.convert import convert
from orderflow.functions.text import blank_to_null, code_points, is_placeholder, ref, sql_text, trim_spaces

KEY_TEXT = "key_text"
MISSING = "_missing"


def clean_name(c: str) -> str:
    return f"_clean_{c}"


def failure_checks(contract: Contract, has_missing: bool) -> list[tuple[str, str, str]]:
    """(code, column, failed) in check order, over the ``_clean_*`` and typed
    columns produced by ``type_feed``."""
    checks: list[tuple[str, str, str]] = []
    for c in contract.required:
        clean = ref(clean_name(c))
        if has_missing:
            checks.append(("absent", c, f"array_contains({ref(MISSING)}, {sql_text(c)})"))
        checks.append(("null", c, f"{clean} IS NULL"))
        checks.append(("placeholder", c, is_placeholder(clean, contract.placeholders)))
    for f in contract.fields:
        clean, typed = ref(clean_name(f.name)), ref(f.name)
        if f.kind == k.DATE:
            checks.append(("bad_date", f.name, f"{clean} IS NOT NULL AND {typed} IS NULL"))
        elif f.kind in (k.KEY, k.MONEY, k.QUANTITY):
            checks.append(("bad_number", f.name, f"{clean} IS NOT NULL AND {typed} IS NULL"))
        else:
            checks.append(("too_long", f.name, f"{code_points(clean)} > {contract.max_text_length}"))
    return checks


def first_failure_expr(contract: Contract, has_missing: bool) -> str:
    """The first failing check as '<code>:<column>', or NULL."""
    branches = " ".join(
        f"WHEN {failed} THEN {sql_text(f'{code}:{col}')}" for code, col, failed in failure_checks(contract, has_missing)
    )
    return f"CASE {branches} END"


def type_feed(df: DataFrame, contract: Contract = ORDER_CONTRACT, keep_clean_text: bool = False) -> DataFrame:
    """Clean, type and validate a text feed.

    ``df`` holds the contract columns as text plus any other columns (file id,
    line number, arrival order...), which pass through.  A contract column the
    input lacks is NULL and, if required, fails every row.  When ``df`` has an array column
    ``_missing`` listing contract columns its source file lacked, a missing
    required column fails the row as ``absent:<column>``.

    Output: the passthrough columns, ``key_text`` (the cleaned key text),
    the typed contract columns in table order and ``reason``; with
    ``keep_clean_text`` also the cleaned text as ``_clean_<column>``.
    """
    lacking = [c for c in contract.columns if c not in df.columns]
    if lacking:
        absent = F.array(*[F.lit(c) for c in lacking])
        df = df.withColumn(MISSING, F.array_union(MISSING, absent) if MISSING in df.columns else absent)
    columns = df.columns
    has_missing = MISSING in columns
    contract_cols = set(contract.columns)
    passthrough = [ref(c) for c in columns if c not in contract_cols and c != MISSING]
    clean = trim_spaces if contract.keep_blanks else blank_to_null
    cleaned = df.selectExpr(
        *passthrough,
        *([ref(MISSING)] if has_missing else []),
        *[
            f"{clean(ref(f.name)) if f.name in columns else 'CAST(NULL AS STRING)'} AS {ref(clean_name(f.name))}"
            for f in contract.fields
        ],
    )
    typed = cleaned.selectExpr(
        "*",
        *[
            f"CAST({convert(f.kind, ref(clean_name(f.name)), f.dtype, contract.plain_keys)} AS {f.dtype.simpleString()}) AS {ref(f.name)}"
            for f in contract.fields
        ],
    )
    return typed.selectExpr(
        *passthrough,
        f"{ref(clean_name(contract.key))} AS {KEY_TEXT}",
        *[ref(c) for c in contract.columns],
        f"{first_failure_expr(contract, has_missing)} AS {REASON}",
        *([ref(clean_name(c)) for c in contract.columns] if keep_clean_text else []),
    )


def assert_dates_parse(df: DataFrame, contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """Strict dates: make any plan over ``df`` fail when a non-empty date text
    is not a valid date.

    The check is a filter, so it survives column pruning and ``count()``; it
    needs the ``_clean_*`` columns of ``type_feed(keep_clean_text=True)``."""
    for f in contract.fields:
        if f.kind != k.DATE:
            continue
        clean, typed = ref(clean_name(f.name)), ref(f.name)
        df = df.where(
            f"CASE WHEN {clean} IS NOT NULL AND {typed} IS NULL "
            f"THEN raise_error(concat({sql_text('malformed ' + f.name + ': ')}, {clean})) ELSE true END"
        )
    return df
