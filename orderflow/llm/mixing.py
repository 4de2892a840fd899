"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the stream is cut
into blocks of equally many words.  Golden-ratio points, which fill the unit
interval evenly at every length, are mapped through the cumulative weights:
each point is a slot of the mix for the source it falls on, and a source's r-th
slot takes its r-th block, starting over when the source is used up.  Any
stretch of the mix therefore holds the sources close to their weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import shared_folder

GOLDEN = 0.6180339887498949
WORDS_PER_BLOCK = 1024
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2.0
DOCUMENTS_PER_RANGE = 10_000
SLOTS_PER_RANGE = 1 << 20


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``target`` words for each source of ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  None gets more than ``max_repeats`` times its
    own size; what is over goes to the others by weight.  In order of size per
    weight, the sources that hit their limit come first, so running totals
    find the level without repeated rounds.

    This works on one row per source, numbered in one task."""
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weighted = sizes.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")),
    )
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * max_repeats
    level = (F.lit(share) * F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighted.withColumn("level", level).withColumn("limited", limit <= F.col("level") * F.col("weight"))
    first_free = F.min(F.when(~F.col("limited"), F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("level")).alias("f"))).over(everyone)
    return levels.withColumn("free", first_free).select(
        "source", "source_size", "weight",
        F.when(F.col("limited"), limit).otherwise(F.col("free.level") * F.col("weight")).alias("target"),
    )


def _running_start(rows: DataFrame, value: Column, order: list[str]) -> DataFrame:
    """``rows`` with ``start``: the sum of ``value`` over the earlier rows of
    the same ``source_key``.  Earlier ``range`` values count through one sum
    per range, rows of the same range directly, so a source may hold any share
    of all rows."""
    ahead = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_key", "range").agg(F.sum(value).alias("total")).select(
        "source_key", "range", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source_key", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("start", F.sum(value).over(within) - value)
        .join(offsets, ["source_key", "range"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("offset", "range")
    )


def slot_schedule(targets: DataFrame, block: int) -> DataFrame:
    """``slot`` (position in the mix), ``source_key`` and ``rank`` (how many
    slots the source has before it), as many as the targets need."""
    spark = targets.sparkSession
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    until = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    spans = targets.select(
        "source_key", "slots",
        ((F.sum("target").over(until) - F.col("target")) / F.sum("target").over(everything)).alias("low"),
        (F.sum("target").over(until) / F.sum("target").over(everything)).alias("high"),
    )
    # A grid over the unit interval turns the search for a point's span into an equality join.
    cells = 1024
    grid = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
    count = int((targets.agg(F.sum("target")).first()[0] or 0) // block) + 1
    point = F.col("slot") * F.lit(GOLDEN) - F.floor(F.col("slot") * F.lit(GOLDEN))
    placed = (
        spark.range(count).select(F.col("id").alias("slot"), F.floor(F.col("id") / SLOTS_PER_RANGE).alias("range"))
        .withColumn("point", point)
        .withColumn("cell", F.floor(F.col("point") * cells))
        .join(grid, "cell")
        .filter("point >= low and point < high")
        .select("slot", "range", "source_key", "slots")
    )
    ranked = _running_start(placed, F.lit(1), ["slot"]).filter("start < slots").select("slot", "source_key", F.col("start").alias("rank"))
    # Points miss a source's share by a few slots at most; those come last.
    given = ranked.groupBy("source_key").agg(F.count("*").alias("given"))
    missing = (
        targets.join(given, "source_key", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .filter("given < slots")
        .withColumn("rank", F.explode(F.sequence("given", F.col("slots") - 1)))
        .select((count + F.col("rank") - F.col("given")).alias("slot"), "source_key", "rank")
    )
    return ranked.unionByName(missing)


def mix_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    share: float = SHARE, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS, block: int = WORDS_PER_BLOCK,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``source``, ``size`` in
    words, ``source_size``, the source's ``target``, ``taken`` words and
    ``pieces``: slot of the mix, first word and end of each part taken, in
    order.

    A source's taken words add up to its target, and no document is taken more
    than ``max_repeats`` (rounded up) times.  The order depends on ids and
    texts only, so runs agree.  Texts that are null or without words take no
    part, and neither do sources without words.  Repeated rows are documents
    of their own; other columns are ignored."""
    shared_folder(docs.sparkSession)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("text_hash"), F.col(source).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("source_key"), word_count(F.col(text)).alias("size"),
    ).checkpoint()
    sources = sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    blocks = F.ceil(F.col("source_size") / block)
    passes = F.floor(F.col("target") / F.col("source_size"))
    targets = (
        source_targets(sources, share, weights, max_repeats)
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("slots", F.when(F.col("source_size") > 0, passes * blocks + F.ceil((F.col("target") - passes * F.col("source_size")) / block)).otherwise(F.lit(0)))
        .checkpoint()
    )
    busy = targets.filter("slots > 0 and source_size > 0")
    slots = (
        slot_schedule(busy, block)
        .join(busy.select("source_key", "source_size", "words"), "source_key")
        .withColumn("block", F.pmod(F.col("rank"), blocks))
        .withColumn("block_start", F.col("block") * block)
        .withColumn("before", F.floor(F.col("rank") / blocks) * F.col("source_size") + F.col("block_start"))
        .withColumn("block_end", F.col("block_start") + F.least(F.lit(block), F.col("source_size") - F.col("block_start"), F.col("words") - F.col("before")))
        .filter("block_end > block_start")
        .select("source_key", "block", "slot", "block_start", "block_end")
    )
    ranges = sized.count() // DOCUMENTS_PER_RANGE + 1
    hash_range = F.floor((F.col("text_hash") / F.lit(2.0**64) + 0.5) * ranges)
    streams = _running_start(sized.withColumn("range", hash_range), F.col("size"), ["text_hash", "doc_id", "size"])
    parts = (
        streams.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))))
        .join(slots, ["source_key", "block"])
        .select(
            "source_key", "start",
            F.struct(
                "slot",
                (F.greatest("start", "block_start") - F.col("start")).alias("from"),
                (F.least(F.col("start") + F.col("size"), "block_end") - F.col("start")).alias("to"),
            ).alias("piece"),
        )
        .filter("piece.from < piece.to")
        .groupBy("source_key", "start")
        .agg(F.sum(F.col("piece.to") - F.col("piece.from")).alias("taken"), F.sort_array(F.collect_list("piece")).alias("pieces"))
        .withColumn("filled", F.lit(True))
    )
    # Empty documents share their start with the next one and take nothing.
    return (
        streams.withColumn("filled", F.col("size") > 0)
        .join(parts, ["source_key", "start", "filled"], "left")
        .join(targets.select("source_key", "source_size", "target"), "source_key")
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "pieces")
    )
