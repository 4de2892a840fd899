"""Score toxicity with a linear classifier over character n-grams.

A text is the set of its hashed byte n-grams (3 to 5 bytes of the lower-cased
text, white space included).  Each feature is scaled by its naive Bayes
log-count ratio, how much more often toxic texts hold it than others, and a
logistic regression weighs the scaled features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import add_columns, utf8

FEATURE_BITS = 20
LENGTHS = (3, 4, 5)
# At most this many labelled texts of each class are used for training, those
# with the smallest hashes of their ids.
TEXTS_PER_CLASS = 2000
# Features of fewer training texts say nothing; neither do those equally common in both classes.
MIN_TEXTS = 4
MIN_RATIO = 1.0


def ngrams(text: str | None) -> np.ndarray:
    """The different hashed n-grams of a text."""
    raw = np.frombuffer(b" " + utf8(text and " ".join(text.lower().split())) + b" ", np.uint8).astype(np.uint64)
    found, code = [], raw
    for n in range(2, max(LENGTHS) + 1):
        code = code[: len(raw) - n + 1] | (raw[n - 1 :] << np.uint64(8 * (n - 1)))
        if n in LENGTHS:
            found.append(((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURE_BITS))
    return _distinct(np.concatenate(found).astype(np.int32))


_last_seen = np.zeros(1 << FEATURE_BITS, np.int32)


def _distinct(features: np.ndarray) -> np.ndarray:
    """Unsorted distinct values: keep the position that was written last."""
    order = np.arange(len(features), dtype=np.int32)
    _last_seen[features] = order
    return features[_last_seen[features] == order]


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per feature, log-count ratio included
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        margins = np.array([self.weights[ngrams(t)].sum(dtype=np.float64) for t in texts]) + self.bias
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(features: list[np.ndarray], labels: np.ndarray, toxic_share: float, steps: int = 200, decay: float = 1e-3) -> ToxicityModel:
    """Fit to the n-grams of labelled texts.  ``toxic_share`` is the share of
    toxic texts where the model will be used; training texts may be balanced."""
    size = 1 << FEATURE_BITS
    weights = np.zeros(size, np.float32)
    positive, negative = int(labels.sum()), int(len(labels) - labels.sum())
    prior = np.clip(toxic_share, 1e-6, 1 - 1e-6)
    if not positive or not negative:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    sizes = np.array([len(f) for f in features])
    flat, text = np.concatenate(features), np.repeat(np.arange(len(features)), sizes)
    toxic = np.bincount(flat[labels[text] == 1], minlength=size)
    other = np.bincount(flat[labels[text] == 0], minlength=size)
    ratio = np.log((toxic + 1) / (positive + 2)) - np.log((other + 1) / (negative + 2))
    ratio[(toxic + other < MIN_TEXTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    used = ratio[flat] != 0
    columns, flat = np.unique(flat[used], return_inverse=True)
    text, scale = text[used], ratio[columns]
    w, bias = np.zeros(len(columns)), 0.0
    seen_w, seen_b = np.full(len(columns), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(text, (w * scale)[flat], minlength=len(labels)) + bias
        error = labels - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        gradient = np.bincount(flat, error[text], minlength=len(columns)) * scale / len(labels) - decay * w
        seen_w += gradient**2
        seen_b += error.mean() ** 2
        w += 0.05 * gradient / np.sqrt(seen_w)
        bias += 0.05 * error.mean() / np.sqrt(seen_b)
    weights[columns] = w * scale
    shift = np.log(prior / (1 - prior)) - np.log(positive / negative)
    return ToxicityModel(weights, float(bias + shift))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, toxic 0 or 1) marks.
    Rows with a null id or label are left out; without both classes the model
    gives every text the share of toxic labels."""
    marked = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).filter("id is not null and toxic in (0, 1)")
    share = marked.agg(F.avg("toxic")).first()[0] or 0.0
    by_hash = [F.xxhash64("id"), F.col("id")]
    chosen = marked.filter("toxic = 1").orderBy(*by_hash).limit(per_class).union(marked.filter("toxic = 0").orderBy(*by_hash).limit(per_class))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("toxic", "text")

    def features(values: list) -> tuple[pa.Array]:
        return (pa.array([ngrams(v) for v in values], pa.list_(pa.int32())),)

    rows = add_columns(texts, "text", {"features": "array<int>"}, features).select("toxic", "features").toArrow()
    arrays = [f.values.to_numpy() for f in rows.column("features")]
    return fit(arrays, rows.column("toxic").to_numpy().astype(np.int64), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.
    Null and empty texts get a score like any other.  All rows and columns
    come back; a column named ``score`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, {"score": "double"}, lambda texts: (shared.value.scores(texts),))
