from __future__ import annotations

from pathlib import Path

import numpy as np

from orderflow.llm import near_duplicates as N
from orderflow.session import shared_folder
from tests.llm.conftest import prose


def _edited(text: str, seed: int, edits: int) -> str:
    rng = np.random.default_rng(seed)
    words = text.split()
    for i in rng.choice(len(words), edits, replace=False):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def _shingles(text: str) -> set:
    words = N.plain_utf8(text).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _components(texts: dict[int, str]) -> dict[int, int]:
    """Classes by comparing everything with everything."""
    sets, label = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_classes_match_brute_force(spark):
    texts = {}
    for group in range(12):
        base = prose(group, 150)
        for copy in range(8):
            texts[len(texts)] = _edited(base, 100 * group + copy, copy // 2)
    texts |= {len(texts) + i: prose(1000 + i, 100) for i in range(40)}
    found = {r.doc_id: r.class_id for r in N.duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    expected = _components(texts)
    assert found == expected


def test_links_between_filled_in_forms(spark):
    """Made-up forms that differ in a few of eight fields: most links join two
    texts that are not close to any central one."""
    rng = np.random.default_rng(4)
    parts = [prose(50 + i, 15) for i in range(8)]
    forms = sorted({tuple(map(int, rng.integers(0, 4, 8))) for _ in range(400)})
    texts = {i: " ".join(f"{part} value{v}" for part, v in zip(parts, form)) for i, form in enumerate(forms)}
    docs, expected = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), _components(texts)
    found = {r.doc_id: r.class_id for r in N.duplicate_classes(docs, every_pair=True).collect()}
    assert found == expected
    # No link is left out unless the caller asks for it.
    assert {r.doc_id: r.class_id for r in N.duplicate_classes(docs).collect()} == expected
    assert {r.doc_id for r in N.keep_first_of_class(docs).collect()} == set(expected.values())


def test_one_document_of_each_class_stays(spark):
    text = prose(5, 100)
    rows = [(3, text), (2, text.upper()), (9, _edited(text, 1, 1)), (4, prose(6, 100)), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in N.keep_first_of_class(docs).collect()) == [2, 4, 5]


def test_one_text_of_a_class_stays_when_ids_repeat_or_are_missing(spark):
    first, second = prose(11, 200), prose(12, 200)
    rows = [(1, first), (1, _edited(first, 1, 1)), (1, prose(13, 200)), (2, _edited(first, 2, 1))]
    rows += [(None, second), (None, _edited(second, 1, 1))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [r.text for r in N.keep_first_of_class(docs).collect()]
    assert len(kept) == 3
    assert prose(13, 200) in kept
    assert len({first, _edited(first, 1, 1)} & set(kept)) == len({second, _edited(second, 1, 1)} & set(kept)) == 1


def test_registers_estimate_probability_jaccard():
    a = prose(7, 400)
    b = _edited(a, 3, 12)
    text, shingle, count = N.bags([N.plain_utf8(a), N.plain_utf8(b)])
    registers = N.prob_minhash(text, shingle, count.astype(float), 2)
    bag = lambda i: np.sort(shingle[text == i].repeat(count[text == i]))
    exact = N.probability_jaccard(bag(0), bag(1))
    assert exact == len(_shingles(a) & _shingles(b)) / len(_shingles(a) | _shingles(b))
    assert abs((registers[0] == registers[1]).mean() - exact) < 0.2


def test_similarity_ignores_whole_repeats():
    x = np.array([1, 2, 3, 4])
    assert N.probability_jaccard(x, np.sort(np.concatenate([x, x]))) == 1.0


def test_only_results_stay_on_disk(spark):
    """Bags and pairs are removed with the run that stored them."""
    text = prose(21, 120)
    docs = spark.createDataFrame([(1, text), (2, _edited(text, 1, 1)), (3, prose(22, 120))], "doc_id bigint, text string")
    folder = Path(shared_folder(spark).removeprefix("file:")) / "orderflow" / "stored"
    before = set(folder.glob("*"))
    classes = N.duplicate_classes(docs)
    assert set(folder.glob("*")) == before
    assert {r.doc_id: r.class_id for r in classes.collect()} == {1: 1, 2: 1, 3: 3}
