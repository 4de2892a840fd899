"""Prepare a training corpus from ``documents`` and ``benchmark``: drop poor
texts, near-duplicates and leaked benchmark items, mask personal data, and mix
the sources.  Each stage reads what the one before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.contamination import clean_documents
from orderflow.llm.mixing import mix_documents
from orderflow.llm.near_duplicates import keep_first_of_class
from orderflow.llm.personal_data import mask_personal_data
from orderflow.llm.quality import judge_quality
from orderflow.plans.load_jobs import remove_own_folder
from orderflow.session import new_output_folder
from orderflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Null and short texts go."""
    judged = judge_quality(docs)
    # A filter on the verdict would be pushed down and compute the rules twice.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return judged.select(F.inline(F.when(F.col("kept"), F.array(row)).otherwise(F.array())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_first_of_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked and ``n_chars`` brought up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their ``size``, ``target`` and
    words ``taken``, and the ``pieces``: slot in the mix, first word and end.
    Columns of these names are replaced.  Documents without words go."""
    added = ["size", "target", "taken", "pieces"]
    # Equal rows would each meet the pieces of all their copies.
    mix = mix_documents(docs).filter("taken > 0").select("doc_id", "text_hash", *added).dropDuplicates(["doc_id", "text_hash"])
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("hash"))
    return rows.join(mix, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))).select("row.*", *added)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder, read again by the next stage and removed after that.

    Nulls may be in any column.  Repeated rows are near-duplicates of each
    other: rows that share id and text stay together, others leave one.
    Columns that are not named here pass through.  An empty table gives an
    empty corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_output_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_own_folder(spark, f"{folder}/{number - 1}")
    return docs
