"""Draw documents that resemble a target collection.

Texts are described by how often their words, or runs of words, fall into each
of a fixed number of buckets.  A bucket's gain is the logarithm of how much more
frequent it is in the target texts; the gains of a document's features, plus
random noise fixed by its id, rank it.  Taking the highest ranks draws documents
with probabilities in proportion to their importance.

Texts are cut into lines first.  A line that repeats within a batch of documents
is counted once and multiplied by its occurrences; runs of words that cross the
end of a line are counted on their own.  No text is shuffled."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import utf8
from orderflow.session import shared_folder

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
# Words remembered by a task.
REMEMBERED = 1 << 20

# A to Z become a to z, and every other ASCII character but digits and a to z a space.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


class Remembered(dict):
    """Values of ``function``, computed when a key is first asked for."""

    def __init__(self, function: Callable[[bytes], int]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.function(key)
        return value


def words(line: str) -> list[bytes]:
    return utf8(line).translate(_LETTERS).split()


def line_features(line: list[bytes], longest: int) -> Iterable[bytes]:
    """All runs of up to ``longest`` words within a line."""
    if longest == 1:
        return line
    return [b" ".join(line[i : i + n]) for n in range(1, longest + 1) for i in range(len(line) - n + 1)]


def crossing_features(lines: list[list[bytes]], longest: int) -> Iterator[bytes]:
    """The runs of up to ``longest`` words that cross the end of a line."""
    text, end = list(chain.from_iterable(lines)), 0
    for line in lines:
        start, end = end, end + len(line)
        for i in range(max(start, end - longest + 1), end):
            for n in range(end - i + 1, min(longest, len(text) - i) + 1):
                yield b" ".join(text[i : i + n])


def _bucket(buckets: int) -> Callable[[bytes], int]:
    return lambda feature: crc32(feature) % buckets


def _count(longest: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, totals = Remembered(_bucket(buckets)), np.zeros(buckets, np.int64)
        for batch in batches:
            texts = [t.split("\n") for t in batch.column(0).to_pylist() if t]
            for line, times in Counter(chain.from_iterable(texts)).items():
                found = [bucket[f] for f in line_features(words(line), longest)]
                if times == 1:
                    _add(totals, found)
                else:
                    totals += times * np.bincount(np.array(found, np.int64), minlength=buckets)
            if longest > 1:
                for lines in texts:
                    _add(totals, [bucket[f] for f in crossing_features([words(line) for line in lines], longest)])
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "features"])

    return run


def _add(totals: np.ndarray, found: list[int]) -> None:
    np.add.at(totals, np.array(found, np.int64), 1)


def feature_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    rows = texts.select(text).mapInArrow(_count(longest, buckets), "bucket bigint, features bigint")
    totals = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("features").alias("features")).collect():
        totals[r.bucket] = r.features
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the logarithm of each bucket's smoothed share in the
    target over that in the source."""
    all_source, all_target, buckets = float(source.sum()), float(target.sum()), len(source)
    return [
        math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())
    ]


def noise(doc_id: object, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number, always the same for an id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _weigh(gains: list[int], longest: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = Remembered(lambda feature: gains[crc32(feature) % len(gains)])

        def totals(features: Iterable[bytes]) -> tuple[int, int]:
            values = [gain[f] for f in features]
            return len(values), sum(values)

        for batch in batches:
            n_words, n_features, weight = [], [], []
            known: dict[str, tuple[int, int, int]] = {}  # words, features and gain of the batch's lines
            for text in batch.column("text").to_pylist():
                lines = (text or "").split("\n")
                for line in lines:
                    if line not in known:
                        found = words(line)
                        known[line] = (len(found), *totals(line_features(found, longest)))
                sums = [sum(v) for v in zip(*[known[line] for line in lines])]
                if longest > 1 and len(lines) > 1:
                    more, extra = totals(crossing_features([words(line) for line in lines], longest))
                    sums = [sums[0], sums[1] + more, sums[2] + extra]
                n_words.append(sums[0]), n_features.append(sums[1]), weight.append(sums[2])
            score = [w + noise(i, seed) for w, i in zip(weight, batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(v, pa.int64()) for v in (n_words, n_features, weight, score)]],
                names=["doc_id", "n_words", "n_features", "weight", "score"],
            )

    return run


def _numbered(rows: DataFrame, order: list) -> DataFrame:
    """``rows`` with ``position``, counted from 1 in ``order`` over the whole
    table: each range of the order numbers its own rows and adds those of the
    ranges before it."""
    ranged = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at"))
        .checkpoint()
    )
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = ranged.groupBy("range").agg(F.count("*").alias("rows")).select("range", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("offset"))
    return ranged.join(F.broadcast(offsets), "range").withColumn("position", F.col("at") + F.col("offset") + 1).drop("range", "at", "offset")


def draw_like_target(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank`` of every document; ``rank`` counts the documents drawn, the best
    first, and is null for the others.

    Drawn are ``percent`` of a hundred of the documents with at least
    ``least_words`` words; of equal scores the smaller id comes first.  Null
    and empty texts have no features and weigh nothing.  Rows without an id
    share one noise value and come last among equal scores; repeated rows are
    documents of their own.  Other columns are ignored."""
    shared_folder(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(feature_counts(source, "text", longest, buckets), feature_counts(target, target_text, longest, buckets))
    id_type = source.schema["doc_id"].dataType.simpleString()
    weighed = source.mapInArrow(_weigh(gains, longest, seed), f"doc_id {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint").checkpoint()
    enough = F.col("n_words") >= least_words
    drawn = weighed.filter(enough).count() * percent // 100
    # Documents with enough words come first, so the positions up to ``drawn`` are the ranks.
    ranked = _numbered(weighed, [enough.desc(), F.desc("score"), F.col("doc_id").asc_nulls_last()])
    return ranked.withColumn("rank", F.when(F.col("position") <= drawn, F.col("position"))).drop("position")
