"""Drop lines that many documents share, such as menus and notices.

Each long line is reduced to a hash.  The hashes are partitioned by range and
sorted by document inside each range, so that one pass over a range meets the
copies of a line together, the one that stays first.  A line with very many
copies fills several ranges; what a range cannot decide alone are a few rows at
its two ends, and those are settled together afterwards.

The result is not text but one compressed bitmap for each document that loses
lines: only hashes, ids and line numbers are shuffled."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import add_columns, utf8
from orderflow.session import shared_folder

LINE_CHARACTERS = 40
LINE_DOCUMENTS = 5
WHITE_SPACE = " \t\n\v\f\r"


def line_key(line: str, characters: int = LINE_CHARACTERS) -> bytes | None:
    """128 bits shared by lines that differ only in outer white space and in
    the case of A to Z; none for lines that are too short to count."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(utf8(line).lower()) if len(line) >= characters else None


def _line_rows(characters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each different long line of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, counts, places = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines, found = text.split("\n"), {}
                for number, line in enumerate(lines):
                    if len(line) >= characters and (key := line_key(line, characters)):
                        found.setdefault(key, []).append(number)
                rows += [row] * len(found)
                counts += [len(lines)] * len(found)
                keys += found
                places += found.values()
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.binary()), batch.column("id").take(at), batch.column("text_hash").take(at),
                    pa.array(counts, pa.int32()), pa.array(places, pa.list_(pa.int32())),
                ],
                names=["line", "id", "text_hash", "n_lines", "places"],
            )

    return run


def _changes(column: pa.Array) -> np.ndarray:
    """Where a column differs from the row before; true for the first row."""
    return np.concatenate([[True], pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)])


def _later_copies(documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Read one sorted range and return the rows whose lines go (``documents``
    null), and those that other ranges may still decide: the first of them for
    each line holds in how many documents this range has it, the others 0.

    Of a line, only the copies in its first document and, while these are too
    few to drop any, in the next ones are held back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.RecordBatch | None = None
        passed = 0  # documents with the held line that are no longer held
        at_start = True  # the held line is the first of the range
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            new_line = _changes(rows.column("line"))
            document = np.cumsum(new_line | _changes(rows.column("id")))
            line, first = np.cumsum(new_line) - 1, np.flatnonzero(new_line)
            last = np.append(first[1:], len(line)) - 1
            found = document[last] - document[first] + 1
            found[0] += passed
            later = document != document[first][line]
            gone = later & (found[line] >= documents)
            yield _decided(rows, gone)
            if at_start and len(first) > 1:
                yield _undecided(rows, ~gone & (line == 0), found[0])
            at_start = at_start and len(first) == 1
            keep = ~gone & (line == line[-1])
            passed = int(found[-1] - len(np.unique(document[keep])))
            held = rows.filter(pa.array(keep))
        if held is not None:
            yield _undecided(held, np.ones(held.num_rows, bool), passed + int((_changes(held.column("id"))).sum()))

    return run


def _decided(rows: pa.RecordBatch, chosen: np.ndarray) -> pa.RecordBatch:
    rows = rows.filter(pa.array(chosen))
    return rows.append_column("documents", pa.nulls(rows.num_rows, pa.int64()))


def _undecided(rows: pa.RecordBatch, chosen: np.ndarray, documents: int) -> pa.RecordBatch:
    rows = rows.filter(pa.array(chosen))
    return rows.append_column("documents", pa.array([documents, *[0] * (rows.num_rows - 1)], pa.int64()))


def _bitmaps(n_lines: list[dict]) -> tuple[list, list]:
    """The compressed bitmap of each document, and how many lines go."""
    maps, dropped = [], []
    for document in n_lines:
        keep = np.ones(document["n_lines"], bool)
        keep[[n for places in document["places"] for n in places]] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
        dropped.append(len(keep) - int(keep.sum()))
    return dropped, maps


def repeated_line_bitmaps(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", characters: int = LINE_CHARACTERS, documents: int = LINE_DOCUMENTS
) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep`` of
    every document that loses lines; ``keep`` holds one bit a line, packed
    from the highest bit on and compressed by zlib.

    Lines of at least ``characters`` code points, without white space at both
    ends, that at least ``documents`` documents hold stay only in the document
    with the largest id, there with all copies.  Rows that share an id are one
    document in this respect.  Null and empty texts have no such line; rows
    without an id neither count nor lose lines.  Other columns are ignored."""
    shared_folder(docs.sparkSession)
    source = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).filter("id is not null and text is not null")
    id_type = source.schema["id"].dataType.simpleString()
    columns = f"line binary, id {id_type}, text_hash bigint, n_lines int, places array<int>"
    order = [F.col("line"), F.desc("id")]
    found = (
        source.mapInArrow(_line_rows(characters), columns)
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_later_copies(documents), f"{columns}, documents bigint")
        .checkpoint()
    )
    # A few rows for each range, whatever the size of the table.
    open_rows = found.filter("documents is not null")
    shared = open_rows.groupBy("line").agg(F.sum("documents").alias("total"), F.max("id").alias("last_id")).filter(F.col("total") >= documents)
    settled = open_rows.join(shared, "line").filter("id != last_id").select(*found.columns)
    losses = (
        found.filter("documents is null").unionByName(settled)
        .groupBy("id", "text_hash").agg(F.max("n_lines").alias("n_lines"), F.collect_set("places").alias("places"))
        .withColumn("lines", F.struct("n_lines", "places")).drop("places")
    )
    return add_columns(losses, "lines", {"n_dropped": "bigint", "keep": "binary"}, _bitmaps).select(
        F.col("id").alias("doc_id"), "text_hash", F.col("n_lines").cast("long").alias("n_lines"), "n_dropped", "keep"
    )


def _kept(documents: list[dict]) -> tuple[list]:
    texts = []
    for document in documents:
        text, packed = document["text"], document["keep"]
        if packed is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
            text = "\n".join(line for line, stays in zip(lines, keep) if stays)
        texts.append(text)
    return (texts,)


def keep_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines that ``bitmaps`` keep, and the columns
    ``n_lines`` (before) and ``n_dropped``, which replace columns of the same
    names.  A null text stays null and, like an empty one, has one line."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Numbered names cannot clash with those added here.
    plain = {name: f"c{i}" for i, name in enumerate(names)}
    source = docs.select(*[F.col(f"`{name}`").alias(plain[name]) for name in names])
    marks = bitmaps.select(F.col("doc_id").alias("id"), "text_hash", "n_dropped", "keep")
    body = F.col(plain[text])
    joined = source.join(marks, (F.col(plain[doc_id]) == F.col("id")) & (F.xxhash64(body) == F.col("text_hash")), "left")
    rows = joined.select(
        *plain.values(), F.struct(body.alias("text"), "keep").alias("lines"),
        F.coalesce(F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit(""))), F.lit(0)).cast("long").alias("breaks"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
    )
    return add_columns(rows, "lines", {"kept": "string"}, _kept).select(
        *[F.col("kept" if name == text else plain[name]).alias(name) for name in names],
        (F.col("breaks") + 1).alias("n_lines"), "n_dropped",
    )
