from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from orderflow.llm.repeated_lines import keep_lines, repeated_line_bitmaps

SPACE = " \t\n\v\f\r"


def _expected(rows: list[tuple]) -> Counter:
    """What stays of each text, line by line, by comparing all documents."""
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            if len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stays = [
            line for line in lines
            if doc_id is None or len(holders[key(line)]) < 5 or doc_id == max(holders[key(line)])
        ]
        out[doc_id, None if text is None else "\n".join(stays), len(lines), len(lines) - len(stays)] += 1
    return out


@pytest.fixture
def many_ranges(spark):
    """Small batches, and ranges that Spark does not merge: lines then cross
    the ends of both."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_like_comparing_all_documents(spark, many_ranges):
    rng = np.random.default_rng(1)
    lines = [f"Line {i} that is long enough to count {'é' * i} in every text" for i in range(12)]
    lines += [" " + lines[0].upper().replace("É", "é") + "\t", "short", "", "x" * 40, "é" * 39]
    # The first line is in most documents, the last ones in few.
    share = np.append(1 / np.arange(1, 13), [0.3, 0.3, 0.3, 0.1, 0.5])
    rows = [(int(i), "\n".join(rng.permutation([line for line, s in zip(lines, share) for _ in range(rng.binomial(2, s))]))) for i in range(150)]
    rows += [(None, lines[0]), (None, None), (200, None), (201, ""), (5, lines[3]), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_lines(docs, repeated_line_bitmaps(docs)).collect()
    assert Counter(map(tuple, kept)) == _expected(rows)


def test_five_documents_make_a_line_common(spark):
    line = "This notice has more than forty characters, as it must."
    rows = [(i, f"own {i}\n{line}\n{line}") for i in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {r.doc_id: r.text for r in keep_lines(docs, repeated_line_bitmaps(docs)).collect()}
    assert kept == {1: "own 1", 2: "own 2", 3: "own 3", 4: "own 4", 5: rows[4][1]}
    few = docs.filter("doc_id < 5")
    assert repeated_line_bitmaps(few).isEmpty()


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a\nb", "x", 9, "y")], "doc_id bigint, text string, keep string, n_lines int, text_hash string")
    (row,) = keep_lines(docs, repeated_line_bitmaps(docs)).collect()
    assert row.asDict() == {"doc_id": 1, "text": "a\nb", "keep": "x", "text_hash": "y", "n_lines": 2, "n_dropped": 0}
