"""Apply Python functions to texts in Arrow batches, and hash the words of
many texts at once with numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
}

# Bytes of text hashed at a time; numpy's temporaries are a few dozen times
# as large.
SLICE_BYTES = 1 << 20

# Odd factors of the polynomial hashes (modulo 2**64) over bytes and words.
BYTE_FACTOR = 0x9E3779B97F4A7C15
WORD_FACTOR = 0xD6E8FEB86659FD93


def add_columns(docs: DataFrame, text: str, fields: dict[str, str], function: Callable[[list], Sequence]) -> DataFrame:
    """``docs`` with the columns ``fields`` (name to type) that ``function``
    computes from a list of texts, as one sequence per field.

    The other columns pass through untouched, whatever they hold; a column
    named like a new one is replaced."""
    kept = [f for f in docs.schema.fields if f.name not in fields]
    added = T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in fields.items()))
    schema = T.StructType(kept + added.fields)
    types = [ARROW_TYPES[t] for t in fields.values()]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = function(batch.column(text).to_pylist())
            new = [v if isinstance(v, pa.Array) else pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + new, names=[*names, *fields])

    return docs.mapInArrow(run, schema)


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``limit`` bytes each; a longer text
    gets a range of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class Polynomial:
    """Hashes of any ranges of a sequence from one pass over it: the prefix
    sums of value * factor**position, shifted back by the inverse power."""

    def __init__(self, factor: int) -> None:
        self.factor, self.inverse = factor, pow(factor, -1, 1 << 64)
        self.up = self.down = np.zeros(0, np.uint64)

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            count = max(len(values) + 1, SLICE_BYTES)
            self.up, self.down = _powers(self.factor, count), _powers(self.inverse, count)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.down[starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words (runs without ASCII white space) of a slice of texts."""

    data: np.ndarray  # bytes of all texts, one space between them
    text_starts: np.ndarray  # byte position of each text
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray  # index of the text each word belongs to
    hashes: np.ndarray


_bytes_hash = Polynomial(BYTE_FACTOR)
words_hash = Polynomial(WORD_FACTOR)


def hash_words(texts: Sequence[bytes]) -> Words:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    text_starts = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])]).astype(np.int64)[:-1]
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text = np.searchsorted(text_starts, starts, side="right") - 1
    hashes = _bytes_hash.ranges(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(data, text_starts, starts, ends, text, hashes)


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


# Lower-cases ASCII letters and turns ASCII punctuation and control characters into spaces.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def plain_utf8(text: str | None) -> bytes:
    """Lower-cased text with ASCII punctuation as spaces, so that copies which
    differ in case, punctuation or spacing have the same words."""
    if text is None:
        return b""
    return (text if text.isascii() else text.lower()).encode("utf-8", "surrogatepass").translate(PLAIN)
