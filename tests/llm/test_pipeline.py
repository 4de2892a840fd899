"""The corpus build on invented documents with columns that its operators use
themselves."""

from __future__ import annotations

import re
import timeit

import corpus_pipeline as P
from orderflow.llm import contamination, language_id, personal_data
from tests.llm.conftest import prose


def test_whole_run(spark, tmp_path):
    item = prose(900, 30)
    rows = [(i, prose(i, 200 + i), "xx", f"s{i % 3}", 1, "a", "b", "c", "d", "e") for i in range(60)]
    rows.append((100, rows[0][1].upper(), *rows[0][2:]))  # a near copy
    rows.append((101, prose(101, 150) + " " + item + " " + prose(102, 150), *rows[0][2:]))  # a leak
    rows += [(102, None, *[None] * 8), (None, None, *[None] * 8), (103, "too short", *rows[0][2:])]
    text = prose(104, 200) + " write to someone@example.com"  # an invented address
    rows.append((104, text, *rows[0][2:]))
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, text_hash string, pieces string, _masked string, row string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    built = {r.doc_id: r for r in P.run(spark, str(tmp_path)).collect()}
    assert set(built) <= set(range(60)) | {104}
    assert len(built) > 50
    assert built[104].text == text.replace("someone@example.com", "<email>") and built[104].n_chars == len(built[104].text)
    assert built[1]["_masked"] == "d" and built[1].row == "e" and built[1].size == 201


def test_rows_are_judged_by_their_own_text(spark):
    item = "the quick auditor counted forty silver spoons in the cellar"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, "also clean"), (1, item), (2, None)], "doc_id bigint, text string")
    kept = contamination.clean_documents(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert sorted(kept.collect(), key=str) == sorted(docs.filter("text is null or text like '%clean'").collect(), key=str)


def test_number_signs_are_no_letters():
    assert language_id.words_of("½ ² Ⅷ ٣ 12_") == []
    assert language_id.words_of("x² été") == ["x", "été"]


def test_words_cost_no_more_than_their_letters():
    """Looking for number signs must not slow down texts that have none."""
    text = "où est la forêt " * 20_000
    letters = re.compile(r"[^\W\d_]+")
    plain, found = (min(timeit.repeat(f, number=1, repeat=5)) for f in (lambda: letters.findall(text), lambda: language_id.words_of(text)))
    assert found < 5 * plain


def test_lists_of_numbers():
    """Made-up telephone numbers."""
    numbers = [f"({200 + i}) 555-01{i:02}" for i in range(50)]
    (spans,) = personal_data.find_spans(["call " + ", ".join(numbers) + " now"], personal_data.train(personal_data.training_rows()))
    assert len(spans) == 50 and {s[0] for s in spans} == {3}
