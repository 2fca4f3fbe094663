"""Text quality learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: a linear scorer minimises the non-negative unbiased risk, in
which the unlabelled texts stand for good and bad ones mixed by an estimated class prior, and
the good texts' share of their risk is taken off again.  Where taking it off would make the
risk of the bad class negative, the step goes back instead of on, so that the scorer does not
learn the unlabelled texts by heart.

The score is the probability of a good text, 0 to 1.  Null and empty texts are scored like any
other (their vector is that of an empty text).  Without any trusted text every score is the prior.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.features import WIDTH, sample_of_all, sample_vectors, scored

# Rows that the scorer is trained on, at most.
SAMPLE_POSITIVE = 1500
SAMPLE_UNLABELLED = 3000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.1) -> np.ndarray:
    """Weights of the scorer with the least non-negative risk under the logistic loss."""
    w = np.zeros(positive.shape[1], np.float32)
    w[-1] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = positive @ w, unlabelled @ w
        # Logistic loss of calling a text bad, log(1 + e^score), averaged over each sample.
        bad = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        of_positive = -prior * positive.T @ (1 - _sigmoid(p)) / len(p)
        of_bad = unlabelled.T @ _sigmoid(u) / len(u) - prior * positive.T @ _sigmoid(p) / len(p)
        gradient = (of_positive + of_bad if bad >= 0 else -of_bad) + 1e-5 * w
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * np.square(gradient)
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-6)
    return w.astype(np.float32)


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    positives: int = SAMPLE_POSITIVE,
    unlabelled: int = SAMPLE_UNLABELLED,
) -> np.ndarray:
    """Learn from at most so many trusted (label 1) and other texts of ``docs``.

    The class prior is the share of 1 among all the labels.  The unlabelled sample is drawn
    from all of ``docs``, without regard to labels.
    """
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label is not null")
    counts = marks.agg(F.count("*").alias("n"), F.sum((F.col("label") == 1).cast("long")).alias("good")).first()
    prior = min(max(counts.good / counts.n, 0.02), 0.98) if counts.n else 0.5
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    trusted = sample_of_all(marks.where("label = 1").distinct(), positives, "key")
    x, _ = sample_vectors(rows, trusted, "key", "text", "label")
    mixed, _ = sample_vectors(rows, sample_of_all(rows.select("key", F.lit(0).alias("label")), unlabelled, "key"), "key", "text", "label")
    if not len(x) or not len(mixed):
        flat = np.zeros(WIDTH, np.float32)
        flat[-1] = np.log(prior / (1 - prior))
        return flat
    return fit(x, mixed, prior)


def score_quality(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row of ``docs``."""
    return scored(docs, lambda x: {"score": _sigmoid((x @ weights).astype(float))}, "score double", key, text)
