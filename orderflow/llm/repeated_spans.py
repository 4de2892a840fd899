"""Remove passages that repeat an earlier one, in the same or another document.

Texts are cut into sentences, and every run of several consecutive sentences is
hashed.  Hashes that occur more than once mark repeated passages; the first
occurrence, by document id and position, stays, and sentences covered by any
later one go.  Sentences also end after some words chosen by their own hash, so
that a passage copied from the middle of a long sentence is cut the same way
everywhere after a few words.  In scripts without spaces, characters take the
place of words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import BYTE_FACTOR, Polynomial, Words, hash_words, slices, utf8, words_hash
from orderflow.llm.bit_table import bit_table, may_hold
from orderflow.llm.staged import stored

# A run takes as many sentences as it needs to have both; two characters of a script without spaces count as a word.
RUN_SENTENCES = 2
RUN_WORDS = 16
# One word in so many ends a sentence without punctuation.
WORDS_PER_CUT = 4

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True
# The last three bytes of a word that ends with one of these marks; of the two-byte marks, the last two.
_WIDE_ENDS = np.array([int.from_bytes(c.encode()) for c in "。！？．｡।॥…።፧។။༎"])
_ARABIC_ENDS = np.array([int.from_bytes(c.encode()) for c in "؟۔։"])
# First and last characters of scripts without spaces, by their first two bytes: Thai and Lao, Tibetan, Burmese, Khmer,
# Chinese and Japanese with their full-width marks, and rare Chinese characters.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ("\u0e00\u0eff", "\u0f00\u0fff", "\u1000\u109f", "\u1780\u17ff", "\u3000\u9fff", "\uff00\uff9f", "\U00020000\U0003ffff"):
    _UNSPACED[int.from_bytes(_first.encode()[:2]) : int.from_bytes(_last.encode()[:2]) + 1] = True
_bytes_hash = Polynomial(BYTE_FACTOR)


def _split_unspaced(words: Words) -> tuple[Words, np.ndarray]:
    """``words`` with every character of a script without spaces as a word of
    its own, and the weight of each: 1 for such a character, 2 for a word."""
    data = words.data
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[_UNSPACED[data[lead].astype(np.int64) << 8 | data[lead + 1]]]
    if not len(lead):
        return words, np.full(len(words.starts), 2)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts], inside[words.ends] = 1, -1
    inside = np.cumsum(inside)
    edges = np.unique(np.concatenate([lead, lead + np.where(data[lead] >= 0xF0, 4, 3)]))
    edges = edges[(inside[edges] == 1) & (inside[edges - 1] == 1)]
    starts, ends = np.union1d(words.starts, edges), np.union1d(words.ends, edges)
    text = np.searchsorted(words.text_starts, starts, side="right") - 1
    hashes = _bytes_hash.ranges(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(data, words.text_starts, starts, ends, text, hashes), 2 - np.isin(starts, lead)


def _ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    closes = _ENDS[data[ends - 1]]
    wide = np.flatnonzero(data[ends - 1] >= 0x80)
    if len(wide):
        end = ends[wide]
        two = data[end - 2].astype(np.int64) << 8 | data[end - 1]
        closes[wide] = np.isin(two, _ARABIC_ENDS) | np.isin(data[end - 3].astype(np.int64) << 16 | two, _WIDE_ENDS)
    return closes


def sentence_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash, start and end (bytes in the text) of every run."""
    words, weight = _split_unspaced(hash_words(texts))
    count = len(words.text)
    if not count:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    line = np.cumsum(words.data == 10)
    last = np.concatenate([words.text[1:] != words.text[:-1], [True]])
    closes = last | _ends_sentence(words.data, words.ends) | (words.hashes % np.uint64(WORDS_PER_CUT) == 0)
    closes[:-1] |= line[words.starts[1:]] != line[words.starts[:-1]]
    ends = np.flatnonzero(closes) + 1  # of sentences, in words
    starts = np.concatenate([[0], ends[:-1]])
    text = words.text[starts]
    length = np.concatenate([[0], np.cumsum(weight)])
    enough = np.searchsorted(length[ends], length[starts] + 2 * RUN_WORDS)
    until = np.maximum(np.arange(len(starts)) + RUN_SENTENCES - 1, enough)
    whole = until < len(ends)
    whole[whole] = text[until[whole]] == text[whole]
    starts, ends, text = starts[whole], ends[until[whole]], text[whole]
    offset = words.text_starts[text]
    return text, words_hash.ranges(words.hashes, starts, ends), words.starts[starts] - offset, words.ends[ends - 1] - offset


def _run_rows(table: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for every run, or for those whose bit in ``table`` is set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [utf8(t) for t in batch.column("text").to_pylist()]
            for a, b in slices(texts):
                text, hashes, starts, ends = sentence_runs(texts[a:b])
                if table is not None:
                    known = may_hold(table, hashes)
                    text, hashes, starts, ends = text[known], hashes[known], starts[known], ends[known]
                # Runs are in text order, so a stable sort puts each text's first copy ahead of the others.
                order = np.lexsort((hashes, text))
                again = np.zeros(len(text), bool)
                again[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
                rows = pa.array(a + text)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(rows), batch.column("version").take(rows), pa.array(hashes.view(np.int64)),
                        pa.array(starts.astype(np.int32)), pa.array(ends.astype(np.int32)), pa.array(again),
                    ],
                    names=["id", "version", "run", "start", "end", "again"],
                )

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into what stays and the passages that go."""
    for batch in batches:
        kept, gone = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, at, parts, passages = utf8(text), 0, [], []
            for span in _merged(spans):
                parts.append(raw[at : span[0]])
                passages.append(raw[span[0] : span[1]].decode("utf-8", "replace"))
                at = span[1]
            kept.append(b"".join([*parts, raw[at:]]).decode("utf-8", "replace"))
            gone.append(passages)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(gone, pa.list_(pa.string())), batch.column("kept_in")],
            names=["doc_id", "text", "passages", "kept_in"],
        )


def _merged(spans: list[dict]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every document that repeats an earlier passage: ``doc_id``,
    ``text`` without these passages, the ``passages`` taken out, and
    ``kept_in``, the documents that keep the first copies.

    The first copy is the one in the document with the smallest id, and there
    the earliest.  Rows that share an id count as one document in this respect,
    so repeated rows do not take passages from each other.  Null and empty
    texts repeat nothing; rows without an id are left alone, as no result could
    name them.  Other columns are ignored."""
    source = docs.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.hash(text).alias("version")
    ).filter("id is not null and text is not null")
    id_type = source.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, version int, run bigint, start int, end int, again boolean"
    repeated = stored(
        source.mapInArrow(_run_rows(), columns).groupBy("run").agg(F.count("*").alias("copies"), F.min("id").alias("first_id")).filter("copies > 1")
    )
    # Few runs repeat, so most need not be shuffled again; the join drops what the table lets through.
    runs = source.mapInArrow(_run_rows(bit_table(repeated, F.col("run"))), columns)
    # The join key is another form of the grouping key: the join then deals
    # out both sides itself and can split a passage with very many copies.
    repeated = repeated.select(F.bitwise_not("run").alias("key"), "first_id")
    spans = (
        runs.withColumn("key", F.bitwise_not("run")).join(repeated, "key")
        .filter("id != first_id or again")
        .groupBy("id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("first_id")).alias("kept_in"))
    )
    return (
        source.withColumnRenamed("id", "doc_id").join(spans.withColumnRenamed("id", "doc_id"), ["doc_id", "version"])
        .mapInArrow(_cut, f"doc_id {id_type}, text string, passages array<string>, kept_in array<{id_type}>")
    )
