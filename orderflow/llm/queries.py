"""The corpus operators as queries over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    clusters,
    contamination,
    language_id,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    repeated_lines,
    repeated_spans,
    target_sampling,
    toxicity,
    url_rules,
)
from orderflow.sources.tables import read_table

TOXIC_SCORE = 0.3


def _fold(folds: int) -> Column:
    """A fixed split of documents by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document; a quarter is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels")
    model = toxicity.train(docs, labels.filter(_fold(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the fixed
    patterns find, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, base, "documents").select("doc_id", "text"))
    fixed = F.filter("pii", lambda s: s["by_pattern"])
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size("fixed") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.withColumn("fixed", fixed).select(
        "doc_id", *counts,
        F.sha2(personal_data.joined(F.col("fixed")), 256).alias("base_sha256"), personal_data.joined(F.col("pii")).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read_table(spark, base, "pages").select("page_id", "url")).drop("url")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document; a third is held out from training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language_id.train(docs.filter(_fold(3) != 1))
    return language_id.identify_languages(docs.drop("lang"), model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_documents(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, without these passages."""
    return repeated_spans.cut_repeated_passages(read_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edits."""
    return contamination.find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def license_statements(spark: SparkSession, base: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan_licenses(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, base, "documents")).select("doc_id", "class_id", "class_size")


def shared_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses because many others hold them, and a
    digest of the text that is left."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = repeated_lines.keep_lines(docs, repeated_lines.repeated_line_bitmaps(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of every embedding and how close its vectors lie."""
    return clusters.cluster_vectors(read_table(spark, base, "embeddings"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts."""
    drawn = target_sampling.draw_like_target(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
