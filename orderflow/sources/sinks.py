"""Writers for the load's outputs: accepted, rejected, audit and run tables.

Every writer replaces exactly what one run owns, so a retried run converges
to the same tables:

* accepted and rejected tables are overwritten as a whole;
* the audit and run tables and the new rows of incremental loads are
  partitioned by ``run_id``, and a run overwrites its own partition folder, also with no rows.

Key uniqueness, NOT NULL and length limits are settled by routing before any
write; no sink relies on the storage to refuse rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.contract import (
    DUPLICATE,
    ERROR,
    FILE_ID,
    INSERTED,
    LINE_NO,
    ORDER_CONTRACT,
    REASON,
    STATUS,
    Contract,
)
from orderflow.functions.messages import outcome_message
from orderflow.operators.validate import KEY_TEXT

RUN_ID = "run_id"


def accepted_rows(routed: DataFrame, contract: Contract = ORDER_CONTRACT, lineage: bool = True) -> DataFrame:
    """Inserted rows in the contract's columns and types, in table order,
    followed by the file and line they came from."""
    cols = [*contract.columns, *([FILE_ID, LINE_NO] if lineage else [])]
    return routed.where(F.col(STATUS) == INSERTED).select(*cols)


def rejected_rows(routed: DataFrame, statuses: tuple[str, ...] = (DUPLICATE, ERROR), contract: Contract = ORDER_CONTRACT) -> DataFrame:
    """Refused rows with their typed values (NULL where unconvertible), the
    key text as written, status and reason."""
    return routed.where(F.col(STATUS).isin(*statuses)).select(
        FILE_ID, LINE_NO, KEY_TEXT, *contract.columns, STATUS, REASON
    )


def audit_rows(routed: DataFrame, run_id: str, statuses: tuple[str, ...] = (DUPLICATE, ERROR), detail: bool = False) -> DataFrame:
    """One audit line per refused row of the run."""
    message = outcome_message(F.col(STATUS), F.col(KEY_TEXT), F.col(REASON) if detail else None)
    return routed.where(F.col(STATUS).isin(*statuses)).select(
        F.lit(run_id).alias(RUN_ID), FILE_ID, LINE_NO, message.alias("message")
    )


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path``; works whether or not it exists and
    writes an empty table when ``df`` is empty."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def replace_run(df: DataFrame, path: str, run_id: str) -> None:
    """Replace the rows of one run in a table partitioned by run id.  The run's
    own folder is overwritten, so a rerun without rows leaves none behind."""
    overwrite(df.drop(RUN_ID), f"{path}/{RUN_ID}={run_id}")


def replace_partitions(df: DataFrame, path: str, column: str = RUN_ID) -> None:
    """Replace only the partitions of ``column`` present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


AUDIT_SCHEMA = "run_id string, file_id bigint, line_no bigint, message string"


def read_run(spark: SparkSession, path: str, run_id: str, schema: str | None = None) -> DataFrame:
    """The rows of one run from a table partitioned by run id; with
    ``schema`` an empty or missing table reads as no rows."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).where(F.col(RUN_ID) == run_id)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace a database table with ``df``.

    ``truncate`` keeps the existing table definition (its primary key and
    NOT NULL constraints) and only removes its rows; rows are sent in
    batches, one connection per partition."""
    options = {"truncate": "true", "batchsize": str(batch_size), **properties}
    df.write.jdbc(url, table, mode="overwrite", properties=options)
