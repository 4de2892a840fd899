"""Find benchmark items in documents, also when a few characters changed.

With at most k edits, one of k + 1 pieces of an item must survive unchanged
(the pigeonhole principle), and for one such piece the next one, or the first
after the last, has one edit at most: if every surviving piece came before one
with two or more, there would be more than k edits in all.  An automaton finds
the exact pieces of all items in one pass over each text, and where the next
piece is near, Myers' bit-parallel algorithm measures the edit distance.  Case, punctuation and spacing do not count."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import plain_utf8

ERROR_SHARE = 0.1
# Shorter items cannot be told from ordinary language.
ITEM_CHARACTERS = 12
# Items are searched this many at a time, which bounds the automaton.
ITEMS_PER_PASS = 20_000


class _Plain(dict):
    """Character codes to themselves, or to a space unless they are letters,
    digits or marks that belong to a letter; filled as characters turn up."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalnum() or unicodedata.category(chr(code))[0] == "M" else 32
        return self[code]


_PLAIN = _Plain()


def normalise(text: str | None) -> str:
    """Lower-cased words without punctuation, one space between them."""
    if text is None or text.isascii():
        return " ".join(plain_utf8(text).decode("ascii").split())
    return " ".join(text.lower().translate(_PLAIN).split())


def allowed_errors(item: str) -> int:
    return int(len(item) * ERROR_SHARE)


def pieces(item: str) -> Iterator[tuple[int, str]]:
    """Offset and text of error budget + 1 pieces that cover the item."""
    count = allowed_errors(item) + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    for a, b in zip(cuts, cuts[1:]):
        yield a, item[a:b]


def piece_hits(index: int, item: str) -> Iterator[tuple[str, tuple[int, int, int, str, str]]]:
    """Each piece with the item's index, the piece's offset and length, and the
    two halves of the next piece (of the first one after the last)."""
    parts = list(pieces(item))
    for (offset, piece), (_, after) in zip(parts, parts[1:] + parts[:1]):
        half = len(after) // 2
        yield piece, (index, offset, len(piece), after[:half], after[half:])


def edit_distance_within(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """The smallest edit distance between ``pattern`` and any part of ``text``
    with that part's end, or None above ``limit``.  One integer holds a whole
    column of the distance table as bits."""
    size = len(pattern)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | (1 << i)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = full, 0, size
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        right_up = (down | ~(diagonal | up)) & full
        right_down = up & diagonal
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up = (right_up << 1) & full
        right_down = (right_down << 1) & full
        up = (right_down | ~((same | down) | right_up)) & full
        down = right_up & (same | down)
        if distance < best[0]:
            best = (distance, end)
    return best if best[0] <= limit else None


def find_items(text: str, automaton: ahocorasick.Automaton, items: list[str]) -> dict[int, tuple[int, int]]:
    """The items in a normalised text: index to (distance, end)."""
    found: dict[int, tuple[int, int]] = {}
    tried: set[tuple[int, int]] = set()
    for end, hits in automaton.iter(text):
        for index, offset, length, left, right in hits:
            item = items[index]
            errors, at = allowed_errors(item), end + 1
            start = at - length - offset  # of the whole item, give or take the errors
            # One edit leaves half of the next piece as it is, and moves the right half by one at most.
            if offset + length < len(item):
                middle = at + len(left)
                if not text.startswith(left, at) and text.find(right, middle - 1, middle + len(right) + 1) < 0:
                    continue
            else:
                first = text[max(0, start - errors) : max(0, start + len(left) + len(right) + errors + 1)]
                if left not in first and right not in first:
                    continue
            # Hits of one occurrence lie within the errors of each other.
            spot = (index, start // (errors + 1))
            if index in found and found[index][0] == 0 or spot in tried:
                continue
            tried.add(spot)
            a = max(0, start - 2 * errors - 1)
            near = text[a : start + len(item) + 2 * errors + 1]
            match = (0, near.find(item) + len(item)) if item in near else edit_distance_within(item, near, errors)
            if match and (index not in found or match[0] < found[index][0]):
                found[index] = (match[0], a + match[1])
    return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document row and benchmark item found in it: ``doc_id``,
    ``item_id``, ``distance`` (edits) and ``end`` (where it ends in the
    normalised text).

    Clean documents give no row; null and empty texts are clean.  Items with
    fewer than ITEM_CHARACTERS normalised characters are too short to tell a
    leak from ordinary language and are never found.  Repeated rows are
    searched and returned like any other; other columns are ignored."""
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    tests = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    passes = -(-tests.count() // ITEMS_PER_PASS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionAll, [
        _search(source, tests.filter(part == i).toArrow(), tests.schema["item_id"].dataType.simpleString()) for i in range(passes)
    ])


def _search(source: DataFrame, tests: pa.Table, item_type: str) -> DataFrame:
    ids, items = tests.column("item_id"), [normalise(t) for t in tests.column("text").to_pylist()]
    id_values, id_type = ids.to_pylist(), ids.type
    pattern_hits: dict[str, list] = {}
    for index, item in enumerate(items):
        if len(item) >= ITEM_CHARACTERS:
            for piece, hit in piece_hits(index, item):
                pattern_hits.setdefault(piece, []).append(hit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for piece, hits in pattern_hits.items():
            automaton.add_word(piece, hits)
        automaton.make_automaton()
        for batch in batches:
            rows = []
            if pattern_hits:
                for i, text in enumerate(batch.column("text").to_pylist()):
                    rows += [(i, index, *match) for index, match in find_items(normalise(text), automaton, items).items()]
            at, index, distance, end = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(at, pa.int64())),
                    pa.array([id_values[i] for i in index], id_type),
                    pa.array(distance, pa.int32()),
                    pa.array(end, pa.int64()),
                ],
                names=["doc_id", "item_id", "distance", "end"],
            )

    doc_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {doc_type}, item_id {item_type}, distance int, end bigint")


def clean_documents(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.  Rows are
    judged by their own text, also if they share an id or have none."""
    keyed = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")).alias("doc_id"), F.col(text).alias("text"))
    leaks = find_contamination(keyed, benchmark).select("doc_id.id", "doc_id.hash").distinct()
    return docs.join(leaks, docs[doc_id].eqNullSafe(leaks["id"]) & (F.xxhash64(docs[text]) == leaks["hash"]), "left_anti")
