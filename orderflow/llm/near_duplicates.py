"""Near-duplicate documents by probability-Jaccard MinHash.

Every text becomes a bag of five-word shingles weighted by how often they
occur.  Each shingle draws arrival times from a Poisson process whose rate is
its weight; every arrival lands in a random register, and a register keeps the
shingle that arrived first.  Drawing stops once later arrivals cannot win any
more.  Two texts agree in a register with a probability equal to the
probability Jaccard similarity of their bags (the plain Jaccard similarity
when no shingle repeats within a text).

Bands of registers bring candidates together, and the exact similarity of the
bags decides.  Equal texts are folded into one node first, so a text copied a
million times costs as much as one.  Inside a band bucket, members are compared
with one well-connected pivot only, so a family of near copies costs in
proportion to its size.  Then every pair that still lies in two classes and can
be alike by exact bounds is compared as well, whether it shares a band or not.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import WORD_FACTOR, add_columns, hash_words, mix, plain_utf8, slices, words_hash
from orderflow.llm.bit_table import bit_table, may_hold
from orderflow.llm.components import component_labels
from orderflow.llm.staged import shuffle_files_removed, stored, stored_tables_removed
from orderflow.session import shared_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS_PER_BAND = 4
REGISTERS = BANDS * ROWS_PER_BAND
# Pairs that agree in fewer registers are not worth an exact comparison: at similarity 0.8 fewer than one in a thousand.
MIN_AGREEMENT = 40
# Shingles in more texts than this are common: they come last in the order that picks a text's rarest ones.  One text in
# ORDER_SHARE is counted, and so many shingles at most; the order changes how many pairs are compared, never which links are found.
COMMON_TEXTS = 64
COMMON_SHINGLES = 1_000_000
ORDER_SHARE = 16
PARITY_BITS = 512
# Exact comparisons shuffle the shingles of the texts in so many portions.
PORTIONS = 4

log = logging.getLogger(__name__)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text index and hash of every five-word shingle; a shorter text has
    one shingle, all its words."""
    words = hash_words(texts)
    counts = np.bincount(words.text, minlength=len(texts))
    firsts = np.cumsum(counts) - counts
    position = np.arange(len(words.text)) - firsts[words.text]
    starts = np.flatnonzero((position == 0) | (position <= counts[words.text] - SHINGLE_WORDS))
    text = words.text[starts]
    ends = np.minimum(starts + SHINGLE_WORDS, (firsts + counts)[text])
    return text, words_hash.ranges(words.hashes, starts, ends)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((seed >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Registers (texts x REGISTERS) holding the winning shingles; zero for
    texts without shingles."""
    best = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    arrival = np.zeros(len(text))
    state = shingle
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log(_uniform(state)) / weight
        register = text * REGISTERS + (mix(state ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.int64) % REGISTERS
        np.minimum.at(best, register, arrival)
        won = best[register] == arrival
        winner[register[won]] = shingle[won]
        open_ = arrival < best.reshape(texts, REGISTERS).max(axis=1)[text]
        text, shingle, weight, arrival, state = text[open_], shingle[open_], weight[open_], arrival[open_], state[open_]
    return winner.reshape(texts, REGISTERS)


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct shingle of each text."""
    text, shingle = shingles(texts)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])])) if len(text) else np.zeros(0, np.int64)
    return text[first], shingle[first], np.diff(np.append(first, len(text)))


def content_key(text: bytes) -> bytes | None:
    """128 bits that equal texts (in words) share; null without words."""
    words = text.split()
    return xxhash.xxh3_128_digest(b" ".join(words)) if words else None


def signatures(texts: list[str | None]) -> tuple[list, pa.Array]:
    """The content key of each text and its registers, cut to 32 bits."""
    plain = [plain_utf8(t) for t in texts]
    parts = [np.zeros(0, np.int32)]
    for a, b in slices(plain):
        text, shingle, count = bags(plain[a:b])
        registers = prob_minhash(text, shingle, count.astype(np.float64), b - a)
        parts.append((registers >> np.uint64(32)).astype(np.uint32).view(np.int32).reshape(-1))
    flat = np.concatenate(parts)
    offsets = np.arange(0, len(flat) + 1, REGISTERS, dtype=np.int32)
    return [content_key(t) for t in plain], pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _band_keys(registers: list) -> tuple[pa.Array]:
    """The hash of each band of registers."""
    values = np.array(registers, np.int64).reshape(len(registers), BANDS, ROWS_PER_BAND).view(np.uint64)
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(WORD_FACTOR), (len(registers), 1))
    for row in range(ROWS_PER_BAND):
        out = mix(out + values[:, :, row])
    offsets = np.arange(0, out.size + 1, BANDS, dtype=np.int32)
    return (pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.reshape(-1).view(np.int64))),)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], pa.ListArray]]:
    """Content keys and shingle bags (sorted, repeats kept) of the different
    texts of a partition, a slice at a time."""
    seen: set[bytes] = set()
    for batch in batches:
        new = {}
        for text in batch.column(0).to_pylist():
            plain = plain_utf8(text)
            key = content_key(plain)
            if key is not None and key not in seen:
                new[key] = plain
        seen |= new.keys()
        keys, texts = list(new), list(new.values())
        for a, b in slices(texts):
            text, shingle = shingles(texts[a:b])
            short = (shingle >> np.uint64(32)).astype(np.uint32).view(np.int32)
            order = np.lexsort((short, text))
            offsets = np.searchsorted(text[order], np.arange(b - a + 1)).astype(np.int32)
            yield keys[a:b], pa.ListArray.from_arrays(pa.array(offsets), pa.array(short[order]))


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two sorted bags: over the shared elements i, the sum of
    1 / sum_j max(x_j / x_i, y_j / y_i), which does not change when a text is
    repeated as a whole."""
    (a, m), (b, n) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    if m.max() == n.max() == 1:
        return len(i) / (len(a) + len(b) - len(i))
    only_a, only_b = np.delete(m, i), np.delete(n, j)
    pairs = np.concatenate([np.stack([m[i], n[j]], 1), np.stack([only_a, 0 * only_a], 1), np.stack([0 * only_b, only_b], 1)])
    kinds, counts = np.unique(pairs, axis=0, return_counts=True)
    total = 0.0
    for (p, q), count in zip(kinds, counts):
        if p and q:
            total += count / float(np.sum(counts * np.maximum(kinds[:, 0] / p, kinds[:, 1] / q)))
    return total


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pivot_bags, member_bags = batch.column("pivot_bag"), batch.column("bag")
        values = [
            probability_jaccard(pivot_bags[i].values.to_numpy(), member_bags[i].values.to_numpy())
            for i in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("pivot"), batch.column("content"), pa.array(values, pa.float64())],
            names=["pivot", "content", "similarity"],
        )


def _shared_buckets(members: DataFrame) -> DataFrame:
    """The rows (bucket, content, label and others) of buckets that hold more
    than one label, with the bucket's ``size``."""
    # Keys change their form between a grouping and the join that follows it:
    # the join then deals out both sides itself and can split a hot key.
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("label").alias("first"), F.max("label").alias("last"))
        .filter("first != last")
        .select(F.bitwise_not("bucket").alias("key"), "size")
    )
    return stored(members.withColumn("key", F.bitwise_not("bucket")).join(sizes, "key").select(*members.columns, "size"))


def _pivot_pairs(members: DataFrame, preference: Column) -> DataFrame:
    """Pairs (pivot, content) of each bucket's member of highest preference
    with those that carry another label."""
    pivots = members.groupBy("bucket").agg(F.max(F.struct(preference.alias("preference"), "content", "label")).alias("top"))
    return stored(
        members.select(F.bitwise_not("bucket").alias("key"), "content", "label")
        .join(pivots.select(F.bitwise_not("bucket").alias("key"), "top"), "key")
        .filter("label != top.label")
        .select(F.col("top.content").alias("pivot"), "content")
        .distinct()
    )


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """The pairs that agree in at least so many registers."""
    other = nodes.select(F.col("content").alias("pivot"), F.col("registers").alias("pivot_registers"))
    agreement = F.size(F.filter(F.zip_with("registers", "pivot_registers", lambda a, b: a == b), lambda x: x))
    return stored(pairs.join(nodes, "content").join(other, "pivot").filter(agreement >= least).select("pivot", "content"))


def _links(pairs: DataFrame, bag_of: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose bags are alike.

    Bags are most of the data, so they are brought together one portion after
    the other: few of them are on disk twice at a time.  Few pairs are broadcast
    and shuffle none."""
    pivots = stored(bag_of.toDF("pivot", "pivot_bag").join(pairs.select("pivot").distinct(), "pivot", "left_semi"))
    portion = F.pmod(F.xxhash64("content"), F.lit(PORTIONS))
    links = reduce(DataFrame.union, [
        stored(
            pairs.filter(portion == i)
            .join(bag_of.filter(portion == i), "content")
            .join(pivots, "pivot")
            .mapInArrow(_compare, "pivot binary, content binary, similarity double")
            .filter(F.col("similarity") >= similarity)
            .select("pivot", "content")
        )
        for i in range(PORTIONS)
    ])
    if log.isEnabledFor(logging.INFO):
        log.info("%d pairs, %d links", pairs.count(), links.count())
    return links


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, bags_ in _bags(batches):
        _, shingle, _ = _weights(bags_)
        values, counts = np.unique(shingle, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["shingle", "texts"])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The list index and value of every element."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()


def _weights(bags_: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of every distinct shingle of sorted bags."""
    text, shingle = _flat(bags_)
    first = np.ones(len(shingle), bool)
    first[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    at = np.flatnonzero(first)
    return text[at], shingle[at], np.diff(np.append(at, len(shingle)))


class _Rarest:
    """The rarest shingles of each text, in one order for all texts.

    Let the first shingle that two texts share in this order come after shares
    u and v of their bags.  Their similarity is then at most
    1 / (1 / (1 - u) + 1 / (1 - v) - 1).  With cost = 1 / (1 - u) - 1, texts are
    alike only if the costs of that shingle add up to 1 / similarity - 1 or less."""

    def __init__(self, common: pa.Table, similarity: float) -> None:
        self.common, self.texts = common["shingle"].to_numpy(), common["texts"].to_numpy()
        self.most = 1 / similarity - 1 + 1e-9

    def __call__(self, bags_: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text index, shingle and cost."""
        text, shingle, weight = _weights(bags_)
        frequency = np.zeros(len(shingle), np.int64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, shingle), len(self.common) - 1)
            frequency = np.where(self.common[at] == shingle, self.texts[at], 0)
        order = np.lexsort((shingle, frequency, text))
        shingle, weight = shingle[order], weight[order]
        sizes = np.bincount(text, weight, len(bags_))
        before = np.cumsum(weight) - weight - (np.cumsum(sizes) - sizes)[text]
        cost = sizes[text] / (sizes[text] - before) - 1
        chosen = np.flatnonzero(cost <= self.most)
        return text[chosen], shingle[chosen], cost[chosen]


def _common_shingles(texts: DataFrame) -> pa.Table:
    """The most frequent shingles and in how many texts they are, as estimated
    from one text in ``ORDER_SHARE``."""
    counts = (
        texts.filter(F.pmod(F.xxhash64(texts.columns[0]), F.lit(ORDER_SHARE)) == 0)
        .mapInArrow(_shingle_counts, "shingle int, texts bigint").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    )
    most = counts.filter(F.col("texts") > COMMON_TEXTS // ORDER_SHARE).orderBy(F.desc("texts")).limit(COMMON_SHINGLES)
    return most.toArrow().sort_by("shingle")


def _shared(rows: DataFrame) -> np.ndarray:
    """A bit table of the shingles that come with more than one ``number``."""
    ends = rows.groupBy("shingle").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    return bit_table(ends.filter("first != last"), F.col("shingle").cast("bigint"))


def _in_table(table: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    return may_hold(table, shingle.astype(np.int64).view(np.uint64))


def _bags_that_meet(texts: DataFrame, rarest: _Rarest) -> tuple[DataFrame, np.ndarray]:
    """``content`` and ``bag`` of every text that shares one of its rarest
    shingles with another text, and a bit table of these shingles.  No other
    text is alike to any."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bags_ in _bags(batches):
            text, shingle, _ = rarest(bags_)
            number = np.frombuffer(b"".join(key[:8] for key in keys), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(number[text])], names=["shingle", "number"])

    table = _shared(texts.mapInArrow(index, "shingle int, number bigint"))

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bags_ in _bags(batches):
            text, shingle, _ = rarest(bags_)
            rows = pa.array(np.unique(text[_in_table(table, shingle)]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(rows), bags_.take(rows)], names=["content", "bag"])

    return stored(texts.mapInArrow(meeting, "content binary, bag array<int>").dropDuplicates(["content"])), table


def _parities(bags_: pa.ListArray) -> np.ndarray:
    """For each text, whether an odd number of its shingles falls on each of
    ``PARITY_BITS`` places, as 64-bit words.  Each shingle that only one of two
    texts has changes one bit, so they have at least as many as bits differ."""
    text, shingle, _ = _weights(bags_)
    place = mix(shingle.astype(np.int64).view(np.uint64)) % np.uint64(PARITY_BITS)
    odd = np.bincount(text * PARITY_BITS + place.astype(np.int64), minlength=len(bags_) * PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(bags_), -1)


PARITIES = [f"parity{i}" for i in range(PARITY_BITS // 64)]


def _remaining_pairs(labels: DataFrame, bag_of: DataFrame, rarest: _Rarest, shared: np.ndarray, similarity: float) -> DataFrame:
    """All pairs (pivot, content) of texts with different labels that can be
    alike by their rarest shingles and by how many shingles differ."""
    parities = ", ".join(f"{p} bigint" for p in PARITIES)

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags_ = batch.column("bag")
            text, shingle, cost = rarest(bags_)
            known = _in_table(shared, shingle)
            offsets = pa.array(np.searchsorted(text[known], np.arange(len(bags_) + 1)).astype(np.int32))
            # Rounded down to half the width: that may add pairs, but never loses one.
            low = np.nextafter(cost[known].astype(np.float32), np.float32(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(np.diff(bags_.offsets.to_numpy()).astype(np.float64))]
                + [pa.array(column) for column in _parities(bags_).T]
                + [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (shingle[known], low)],
                names=["content", "weight", *PARITIES, "shingles", "costs"],
            )

    # Of the bags, only the shingles that can bring a pair are stored again.
    outline = bag_of.mapInArrow(outlines, f"content binary, weight double, {parities}, shingles array<int>, costs array<float>")
    labelled = stored(_labelled(outline, labels).withColumn("number", F.xxhash64("label")))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, shingle = _flat(batch.column("shingles"))
            yield pa.RecordBatch.from_arrays([pa.array(shingle), batch.column("number").take(pa.array(text))], names=["shingle", "number"])

    # Most shingles are in one class only: they bring no pair and are dropped before the shuffle.
    apart = _shared(labelled.select("shingles", "number").mapInArrow(holders, "shingle int, number bigint"))
    carried = ["weight", *PARITIES, "content", "label", "class_size"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, shingle = _flat(batch.column("shingles"))
            known = _in_table(apart, shingle)
            cost = batch.column("costs").flatten().to_numpy()[known].astype(np.float64)
            rows = pa.array(text[known])
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingle[known]), pa.array(cost)] + [batch.column(n).take(rows) for n in carried],
                names=["shingle", "cost", *carried],
            )

    rows = stored(labelled.drop("number").mapInArrow(
        index, f"shingle int, cost double, weight double, {parities}, content binary, label binary, class_size bigint"
    ))
    if log.isEnabledFor(logging.INFO):
        log.info("%d texts meet, %d shingles of them are in other classes", labelled.count(), rows.count())
    # Of two labels, one at least is not that of the largest class: a large class never meets itself.
    largest = (
        rows.groupBy("shingle")
        .agg(F.max(F.struct("class_size", "label")).alias("top"), F.min("label").alias("first"), F.max("label").alias("last"))
        .filter("first != last")
        .select(F.bitwise_not("shingle").alias("key"), F.col("top.label").alias("top"))
    )
    members = stored(
        rows.withColumn("key", F.bitwise_not("shingle")).join(largest, "key")
        .select("shingle", "cost", "weight", *PARITIES, "content", "label", (F.col("label") == F.col("top")).alias("main"))
    )
    # With d shingles in one text only, the similarity s of bags of sizes m and n obeys
    # 1 / s + 1 >= (sqrt(m) + sqrt(n))^2 / (m + n - d), whichever text has them.
    differ = " + ".join(f"bit_count(a.{p} ^ b.{p})" for p in PARITIES)
    a, b = members.filter("not main").alias("a"), members.alias("b")
    return stored(
        a.join(b, F.expr(
            "a.shingle = b.shingle and a.label != b.label and (b.main or a.content < b.content) "
            f"and a.cost + b.cost <= {rarest.most!r}D "
            f"and {differ} <= a.weight + b.weight - pow(sqrt(a.weight) + sqrt(b.weight), 2) / {1 / similarity + 1!r}D + 1e-6D"
        ))
        .select(F.col("a.content").alias("pivot"), F.col("b.content").alias("content")).distinct()
    )


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with the label and size of their class so far."""
    sizes = labels.groupBy("label").agg(F.count("*").alias("class_size"))
    return texts.join(labels.withColumnRenamed("node", "content").join(sizes, "label"), "content", "left").select(
        *texts.columns, F.coalesce("label", "content").alias("label"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after ``links`` have joined some of the classes."""
    if links.isEmpty():
        return labels
    edges = labels.select(F.col("label").alias("pivot"), F.col("node").alias("content")).union(links)
    return stored(component_labels(edges, "pivot", "content"))


def similar_components(
    docs: DataFrame, nodes: DataFrame, text: str = "text", similarity: float = SIMILARITY, every_pair: bool = True
) -> DataFrame:
    """``node`` and ``label`` of every text that a chain of links connects to
    another.  ``nodes`` has one row per different text with its registers.

    First, everyone in a band bucket is compared with the member that has the
    most neighbours over all its buckets: the original among edited copies is
    nearer to each of them than they are to each other.  That joins most of each
    class.

    With ``every_pair``, all pairs that could still join two classes are
    compared last, so no link is left out."""
    texts = docs.select(text)
    rarest = _Rarest(_common_shingles(texts), similarity)
    bag_of, meeting = _bags_that_meet(texts, rarest)
    near = stored(nodes.join(bag_of.select("content"), "content", "left_semi"))
    bands = add_columns(near, "registers", {"keys": "array<bigint>"}, _band_keys).select(F.explode("keys").alias("bucket"), "content")
    shared = _shared_buckets(bands.withColumn("label", F.col("content")))
    degrees = stored(shared.groupBy("content").agg(F.sum("size").alias("degree")))
    pairs = _pivot_pairs(shared.join(degrees, "content"), F.col("degree"))
    likely = _likely(pairs, near, MIN_AGREEMENT * similarity / SIMILARITY)
    labels = stored(component_labels(_links(likely, bag_of, similarity), "pivot", "content"))
    if every_pair:
        pairs = _remaining_pairs(labels, bag_of, rarest, meeting, similarity)
        # Long texts differ in more shingles than there are parities.  Registers agree independently: seven standard
        # deviations below the mean lies less than one link in a billion.
        least = REGISTERS * similarity - 7 * (REGISTERS * similarity * (1 - similarity)) ** 0.5
        labels = _joined(labels, _links(_likely(pairs, near, least), bag_of, similarity))
    return labels


def duplicate_classes(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, every_pair: bool = True
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``class_id`` (the
    smallest document id of its class) and ``class_size``.

    Documents are in one class when a chain of texts that are each at least
    ``similarity`` alike joins them.  Without ``every_pair``, links that no
    well-connected text is part of may be missed.  A null text and one without words are
    like nothing else: their class is their own document (null if it has no
    id).  Repeated rows and repeated ids are all returned; rows without an id
    belong to the class of their text.  Other columns are ignored."""
    return _classes(docs, doc_id, text, similarity, every_pair).drop("class_hash")


def _classes(docs: DataFrame, doc_id: str, text: str, similarity: float, every_pair: bool = True) -> DataFrame:
    """``duplicate_classes`` with ``class_hash``: which text of the smallest id
    comes first, as an id can come with several texts."""
    spark = docs.sparkSession
    shared_folder(spark)
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    with shuffle_files_removed(spark), stored_tables_removed(spark):
        keyed = add_columns(source, "text", {"content": "binary", "registers": "array<int>"}, signatures).drop("text").checkpoint()
        texts = keyed.filter("content is not null")
        nodes = stored(texts.dropDuplicates(["content"]).select("content", "registers"))
        labels = similar_components(source, nodes, "text", similarity, every_pair)
        first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
        copies = texts.groupBy("content").agg(F.min(first).alias("first"), F.count("*").alias("copies"))
        named = copies.join(labels.withColumnRenamed("node", "content"), "content", "left").withColumn(
            "label", F.coalesce("label", "content")
        ).checkpoint()
    classes = named.groupBy("label").agg(F.min("first").alias("first"), F.sum("copies").alias("class_size"))
    # Joined on forms of the keys that no grouping has dealt out, so hot classes can be split.
    by_content = named.select(F.hex("label").alias("label_key"), "content").join(
        classes.select(F.hex("label").alias("label_key"), "first", "class_size"), "label_key"
    ).select(F.hex("content").alias("key"), "first", "class_size")
    return (
        keyed.select("doc_id", "text_hash", "content", F.hex("content").alias("key"))
        .join(by_content, "key", "left")
        .select(
            "doc_id",
            "text_hash",
            F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            F.coalesce("first.text_hash", "text_hash").alias("class_hash"),
        )
    )


def keep_first_of_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.

    Texts without words are in no class and stay.  Rows that share an id and a
    text are one document and stay together; of different texts with the same
    id, or all without one, one stays.  Rows without an id go if any document
    of their class has one."""
    classes = _classes(docs, doc_id, text, similarity)
    stays = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_hash") == F.col("class_hash"))
    copies = (
        classes.filter(~stays)
        .select(F.col("doc_id").alias("_copy_id"), F.col("text_hash").alias("_copy_hash"))
        .distinct()
    )
    same = F.col(doc_id).eqNullSafe(F.col("_copy_id")) & (F.xxhash64(text) == F.col("_copy_hash"))
    return docs.join(copies, same, "left_anti")
