from __future__ import annotations

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from orderflow.llm import target_sampling as T
from tests.llm.conftest import prose


def _features(text: str | None, longest: int) -> list[bytes]:
    """All runs of words of a whole text, its lines joined."""
    words = T.words((text or "").replace("\n", " "))
    return [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_like_counting_whole_texts(spark, longest):
    rng = np.random.default_rng(5)
    lines = [prose(i, int(rng.integers(0, 12))) for i in range(30)] + ["", "É x-Y z_1", "one"]
    docs = [(i, "\n".join(rng.choice(lines, rng.integers(1, 9)))) for i in range(200)] + [(3, None), (None, ""), (7, lines[4]), (7, lines[4])]
    target = [(lines[i] + "\n" + lines[i + 1],) for i in range(5)] + [(None,)]
    drawn = T.draw_like_target(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(target, "text string"), longest=longest, buckets=500
    ).collect()

    bags = [[crc32(f) % 500 for f in _features(text, longest)] for _, text in docs]
    source, wanted = Counter(b for bag in bags for b in bag), Counter(crc32(f) % 500 for (text,) in target for f in _features(text, longest))
    n, m = source.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (n + 500) / ((source[b] + 1) * (m + 500)))) for b in source}
    rows = []
    for (doc_id, text), bag in zip(docs, bags):
        weight = sum(gain[b] for b in bag)
        rows.append((doc_id, len(_features(text, 1)), len(bag), weight, weight + T.noise(doc_id, 2024)))
    ranked = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    count = len(ranked) // 10
    expected = Counter((*r, i + 1) for i, r in enumerate(ranked[:count]))
    expected.update((*r, None) for r in ranked[count:] + [r for r in rows if r[1] < 20])
    assert Counter(map(tuple, drawn)) == expected


def test_words():
    assert T.words("Ab-c É9\x00d_e") == ["ab".encode(), b"c", "É9".encode(), b"d", b"e"]


def test_documents_like_the_target_come_first(spark):
    """Half of the texts share the target's vocabulary."""
    docs = [(i, " ".join([f"a{i % 7}", "wheat", "barley", "rye"][j % 4] for j in range(60))) for i in range(50)]
    docs += [(50 + i, " ".join([f"a{i % 7}", "steel", "iron", "zinc"][j % 4] for j in range(60))) for i in range(50)]
    target = spark.createDataFrame([("steel iron zinc",)], "text string")
    drawn = T.draw_like_target(spark.createDataFrame(docs, "doc_id bigint, text string"), target, percent=30)
    assert all(r.doc_id >= 50 for r in drawn.filter("rank is not null").collect())
