"""Audit log operators: parse log lines, summarise runs, keep the newest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.joins import broadcast_if_small

_TRAILING_WHITE_SPACE = r"\s+$"
_KIND = r"^\[([A-Z ]+)\]"
_OUTCOME_KEY = r"^\[(?:DUPLICATE|ERROR)\] OrderID (.*?)(?:: |$)"
_ERROR_DETAIL = r"^\[ERROR\] OrderID .*?: (.*)$"
_OTHER_DETAIL = r"^\[(?:MISSING|REJECTED TABLE ERROR)\] (.*)$"


def parse_messages(audit: DataFrame, message: str = "message") -> DataFrame:
    """Split each log line into ``kind``, ``order_key`` and ``detail``.

    kind: the bracketed word(s) at the start.  order_key: for DUPLICATE and
    ERROR lines, the text after 'OrderID ' up to the first ': ' (NULL when
    it reads 'None').  detail: for ERROR lines the text after that ': ', for
    MISSING and REJECTED TABLE ERROR lines everything after the bracket."""
    msg = F.regexp_replace(F.col(message), _TRAILING_WHITE_SPACE, "")
    kind = F.nullif(F.regexp_extract(msg, _KIND, 1), F.lit(""))
    key = F.when(kind.isin("DUPLICATE", "ERROR"), F.regexp_extract(msg, _OUTCOME_KEY, 1))
    detail = (
        F.when((kind == "ERROR") & msg.rlike(_ERROR_DETAIL), F.regexp_extract(msg, _ERROR_DETAIL, 1))
        .when(kind.isin("MISSING", "REJECTED TABLE ERROR"), F.regexp_extract(msg, _OTHER_DETAIL, 1))
    )
    return audit.select(
        *[c for c in audit.columns if c != message],
        kind.alias("kind"),
        F.when(key != "None", key).alias("order_key"),
        detail.alias("detail"),
    )


def run_history(audit: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run (every run, with or without log lines): line counts by kind.

    Lines are counted per run first (combined map side), then joined to the
    run table, which has one row per run."""
    msg = F.regexp_replace(F.col("message"), _TRAILING_WHITE_SPACE, "")
    per_run = audit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(msg.startswith("[DUPLICATE]")).alias("duplicates"),
        F.count_if(msg.startswith("[ERROR]")).alias("errors"),
        F.count_if(msg.startswith("[MISSING]")).alias("missing"),
        F.count_if(msg.startswith("[REJECTED TABLE ERROR]")).alias("reject_table_errors"),
    )
    counts = ["lines", "duplicates", "errors", "missing", "reject_table_errors"]
    return runs.select("run_id", "started_at", "variant").join(per_run, "run_id", "left").select(
        "run_id", "started_at", "variant", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def newest_runs(runs: DataFrame, n: int) -> DataFrame:
    """The ``n`` greatest run ids (yyyyMMdd_HHmmss sorts as time)."""
    return runs.select("run_id").distinct().orderBy(F.col("run_id").desc()).limit(n)


def retain_newest(audit: DataFrame, runs: DataFrame, n: int = 8) -> DataFrame:
    """Audit rows of the newest ``n`` runs; a run without lines still takes
    a slot.  The kept run ids (at most ``n`` rows) are broadcast."""
    return audit.join(broadcast_if_small(newest_runs(runs, n)), "run_id", "left_semi")
