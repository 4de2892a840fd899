"""Intermediate tables of jobs that take many steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans.load_jobs import remove_own_folder
from orderflow.session import new_output_folder

REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that the innermost ``stored_tables_removed`` block has to remove.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of every query inside the block as
    soon as the query ends, instead of at some later garbage collection.

    Meant for steps that end in ``checkpoint()``, whose results no longer need
    them.  The session's own choice holds again after the block."""
    before = spark.conf.get(REMOVE_SHUFFLE_FILES, "false")
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)


@contextmanager
def stored_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside the block when it ends.

    What is read after the block must be checkpointed in it."""
    folders: list[str] = []
    token = _folders.set(folders)
    try:
        yield
    finally:
        _folders.reset(token)
        for folder in folders:
            remove_own_folder(spark, folder)


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the shared folder.

    A checkpoint keeps the size that Spark guessed before it ran; in a loop of
    joins these guesses multiply until planning takes longer than the work.
    Of a table, Spark knows the true size."""
    folder = new_output_folder(rows.sparkSession, "stored")
    if (folders := _folders.get()) is not None:
        folders.append(folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
