"""Identify languages word by word, backing off to character n-grams.

A word seen in training scores by its log frequency in each language.  For any
other word the longest known character n-grams decide: its 4-grams, or where
they are unknown the 3-grams in them, and so on down to single letters."""

from __future__ import annotations

import re
import sys
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import add_columns
from orderflow.operators.joins import broadcast_if_small

LONGEST = 4
# Bounds of the training sample and the model: texts per language (those with
# the smallest hashes of their ids) and known words per language.
TEXTS_PER_LANGUAGE = 1000
WORDS_PER_LANGUAGE = 50_000
UNKNOWN = "und"
# Each shorter n-gram length counts less than the one above it.
BACKOFF = np.log(0.4)
# Scored words and n-grams that a worker remembers before it starts over.
MEMORY = 400_000

# Fractions, superscripts and number signs of other scripts are word characters, but no letters.
# Looked for apart: in one pattern with the letters, each letter would be held against all of them.
_NUMBER_SIGNS = frozenset(c for c in map(chr, range(0x80, sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())
_LETTERS = re.compile(r"[^\W\d_]+")
_ASCII_LETTERS = re.compile("[a-z]+")


def words_of(text: str | None) -> list[str]:
    if not text:
        return []
    text = text.lower()
    if text.isascii():
        return _ASCII_LETTERS.findall(text)
    for sign in _NUMBER_SIGNS.intersection(text):
        text = text.replace(sign, " ")
    return _LETTERS.findall(text)


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + n] for i in range(len(padded) - n + 1)] if n > 1 else list(word)


@dataclass
class LanguageModel:
    """``languages`` and, per known word and n-gram, its log frequency in each."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    floor: float
    _rows: dict[str, int] = field(default_factory=dict)  # word to row of _scores
    _scores: np.ndarray | None = None
    _guessed: dict[str, np.ndarray] = field(default_factory=dict)

    def word_scores(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return known
        total, padded = np.zeros(len(self.languages)), f" {word} "
        count = max(1, len(padded) - LONGEST + 1)
        for i in range(count):
            if len(self._guessed) > MEMORY:  # a text without spaces is one long word
                self._guessed.clear()
            total += self._gram_scores(padded[i : i + LONGEST])
        return total / count + BACKOFF

    def _gram_scores(self, gram: str) -> np.ndarray:
        known = self.grams.get(gram)
        if known is None:
            known = self._guessed.get(gram)
        if known is None:
            if len(gram) == 1:
                known = np.full(len(self.languages), self.floor)
            else:
                known = (self._gram_scores(gram[:-1]) + self._gram_scores(gram[1:])) / 2 + BACKOFF
            self._guessed[gram] = known
        return known

    def _rows_of(self, words: list[str]) -> np.ndarray:
        """The row of each word in ``_scores``, scoring new words on the way."""
        if self._scores is None or len(self._rows) > MEMORY or len(self._guessed) > MEMORY:
            self._rows.clear()
            self._guessed.clear()
            self._scores = np.zeros((1024, len(self.languages)))
        get = self._rows.get
        rows = np.array([get(w, -1) for w in words])
        for i in np.flatnonzero(rows < 0).tolist():
            row = get(words[i])
            if row is None:
                row = self._rows[words[i]] = len(self._rows)
                if row == len(self._scores):
                    self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
                self._scores[row] = self.word_scores(words[i])
            rows[i] = row
        return rows

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those known."""
        words = words_of(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows = self._rows_of(words)
        total = self._scores[rows].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.clip(total - total[best], -50, 0)).sum())


def _log_shares(counts: dict[str, Counter], keep: int | None = None) -> tuple[dict[str, np.ndarray], float]:
    """Log share of each key per language, smoothed by half an occurrence."""
    languages = list(counts)
    totals = np.array([sum(c.values()) + 1.0 for c in counts.values()])
    keys = sorted({k for c in counts.values() for k, n in (c.most_common(keep) if keep else c.items()) if n > 1 or not keep})
    return {k: np.log((np.array([counts[g][k] for g in languages]) + 0.5) / totals) for k in keys}, float(np.log(0.5 / totals.max())) if languages else 0.0


def fit(texts: dict[str, list[str]]) -> LanguageModel:
    """Fit to texts by language."""
    words = {lang: Counter(w for t in texts[lang] for w in words_of(t)) for lang in sorted(texts)}
    grams: dict[str, np.ndarray] = {}
    floor = 0.0
    for n in range(1, LONGEST + 1):
        counts = {lang: Counter() for lang in words}
        for lang, known in words.items():
            for word, count in known.items():
                for gram in _grams(word, n):
                    counts[lang][gram] += count
        shares, low = _log_shares(counts)
        grams |= shares
        floor = min(floor, low)
    return LanguageModel(list(words), _log_shares(words, WORDS_PER_LANGUAGE)[0], grams, floor)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on documents with a known language; others are left out.  Each
    language gives about ``per_language`` whole texts, which bounds what the
    driver holds."""
    source = docs.select(F.xxhash64(doc_id).alias("order"), F.col(text).alias("text"), F.col(lang).alias("lang")).filter("lang is not null and text is not null")
    shares = source.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    # Languages are few, so texts are sampled where they are read.
    chosen = source.join(broadcast_if_small(shares), "lang").filter(F.col("order") / F.lit(2.0**64) + 0.5 < F.col("share"))
    texts: dict[str, list[str]] = {}
    for row in chosen.select("lang", "text").toArrow().to_pylist():
        texts.setdefault(row["lang"], []).append(row["text"])
    return fit(texts)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for the whole text.  A null
    text or one without a letter is ``und`` with score 0.  All rows and other
    columns come back; columns named like the new ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list) -> list:
        return list(zip(*map(shared.value.predict, texts))) or [[], []]

    return add_columns(docs, text, {"lang_pred": "string", "score": "double"}, predict)
