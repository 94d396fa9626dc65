"""Toxicity scores of whole texts by a linear classifier on character n-grams.

Features are the hashed n-grams that occur in a text, each scaled by its
naive Bayes log-count ratio between toxic and other texts, so that n-grams
without a lean towards one side hardly weigh. A logistic regression on them
is trained on a bounded sample of labelled texts and scores any number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.llm.workers import map_texts, text_slices

SIZES = (4, 5)  # characters in an n-gram
FEATURES = 1 << 18
SAMPLE_ROWS = 8_000  # labelled texts that the classifier is fitted on, at most
ROUNDS = 100
LEAN = 0.5  # least log-count ratio, either way, of a feature that gets a weight
# Made-up texts that hold every feature, toxic ones among them in the sample's
# share: a rare feature leans to neither side, however rare toxic texts are.
SMOOTHING = 20
PENALTY = 1e-4  # on squared weights, per sampled text
THRESHOLD = 0.7


def ngram_features(text: str) -> np.ndarray:
    """Sorted numbers of the features that occur in ``text``."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    blank = (codes == 10) | (codes == 9) | (codes == 13)
    codes = np.where(blank, 32, codes).astype(np.uint32)
    seen = np.zeros(FEATURES, bool)
    mixed = np.full(len(codes), 1, np.uint32)
    for size in range(1, max(SIZES) + 1):
        n = len(codes) - size + 1
        if n <= 0:
            break
        # Each n-gram's hash carries on that of the n-gram one shorter.
        mixed = (mixed[:n] ^ codes[size - 1:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if size in SIZES:
            seen[mixed & np.uint32(FEATURES - 1)] = True
    return np.flatnonzero(seen)


def fit(features: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weight of each feature and the intercept, from the features and labels
    (0 or 1) of some texts. Scores are chances as if toxic and other texts were
    equally common, so that rare toxic ones are found as well. Without texts
    of both kinds all weights are 0 and the intercept gives the share of toxic
    ones."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if toxic.min(initial=1) == toxic.max(initial=0) or not len(toxic):
        return np.zeros(FEATURES, np.float32), float(np.log(share / (1 - share)))
    made_up = SMOOTHING * np.array([1 - share, share])
    counts = np.tile(made_up[:, None], FEATURES)
    for found, label in zip(features, toxic):
        counts[label, found] += 1
    shares = counts / (np.bincount(toxic) + made_up)[:, None]
    ratios = np.log(shares[1]) - np.log(shares[0])
    leaning = np.abs(ratios) >= LEAN
    features = [found[leaning[found]] for found in features]
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns = np.concatenate(features)
    values = ratios[columns]
    # Nesterov's accelerated descent with a step for the largest curvature.
    weights, bias = np.zeros(FEATURES), np.log(share / (1 - share))
    ahead, ahead_bias = weights.copy(), bias
    step = 4 * len(features) / (_largest(rows, columns, values, len(features)) + len(features))
    for k in range(ROUNDS):
        margin = np.bincount(rows, values * ahead[columns], minlength=len(features)) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        slope = np.bincount(columns, values * error[rows], minlength=FEATURES) / len(features)
        new, new_bias = ahead - step * (slope + PENALTY * ahead), ahead_bias - step * error.mean()
        push = k / (k + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return (weights * ratios).astype(np.float32), float(bias - np.log(share / (1 - share)))


def _largest(rows, columns, values, n: int) -> float:
    """Largest eigenvalue of the features' Gram matrix, by power iteration."""
    x = np.ones(n)
    for _ in range(15):
        y = np.bincount(columns, values * x[rows], minlength=FEATURES)
        x = np.bincount(rows, values * y[columns], minlength=n)
        size = np.sqrt((x ** 2).sum())
        x /= size
    return 1.1 * size


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """A classifier fitted on texts of ``docs`` whose id has a label in
    ``labels``: all of them, or ``SAMPLE_ROWS`` picked by a hash of the id.
    Null labels and ids are left out; a null text counts as empty. An id with
    several labels is toxic if one of them says so, and of an id with several
    texts one is used."""
    known = docs.select(F.col(id_col).alias("id")).join(
        labels.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label")), "id")
    picked = known.distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
             .select("text", "label"))
    features, toxic = [], []
    for text, label in texts.toLocalIterator():
        features.append(ngram_features(text or "").astype(np.int32))
        toxic.append(int(label > 0))
    return fit(features, np.array(toxic, np.int64))


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per document: doc_id and score, the chance between 0 and 1 that its
    whole text is toxic. Null and empty texts get that of an empty text."""
    weights, bias = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def columns(texts: list[str]) -> dict:
        margins = [float(weights.value[ngram_features(t)].sum()) + bias for t in texts]
        return {"score": 1 / (1 + np.exp(-np.clip(margins, -500, 500)))}

    return map_texts(docs, columns, "score double", id_col, text_col)


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids whose labels a classifier never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = THRESHOLD,
               text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text scores below
    ``threshold``. Null texts count as empty."""
    weights, bias = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]
    least = float(np.log(threshold / (1 - threshold))) - bias
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in text_slices(batch, at)):
            yield part.filter(pa.array(
                [float(weights.value[ngram_features(t or "")].sum()) < least
                 for t in part.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
