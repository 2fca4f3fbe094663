"""Language of a text: first the language family, then the language within it.

Both steps use linear support vector machines on the trigrams of the whole text: one against
the rest for each family, one against one for each pair of languages of a family, where the
language that wins the most pairs is taken (among equals, the one with the larger sum of
margins).  The machines are trained here, on a bounded sample of labelled rows.

A text that is null or has no letters is ``und`` with score 0.  Rows without a label are not
learned from.  With one known language every text with letters is given that language; with
none, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.llm.features import has_letters, sample, sample_vectors, scored

UNKNOWN = "und"
# Families of frequent languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
# Labelled rows per language that the machines are trained on, at most.
SAMPLE_PER_LANGUAGE = 400


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def support_vector_machine(x: np.ndarray, positive: np.ndarray, strength: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights that minimise the squared hinge loss; both classes weigh the same."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = momentum = np.zeros(x.shape[1], np.float32)
    rate = 0.25 / max(float((weight * np.square(x).sum(1)).sum()), 1e-6)
    for step in range(1, steps + 1):
        ahead = w + (step - 1) / (step + 2) * momentum
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (strength * ahead - 2 * x.T @ (weight * sign * slack))
        momentum, w = new - w, new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Families, their languages, and the weights of each machine."""

    families: dict[str, list[str]]
    family_weights: np.ndarray | None = None
    pair_weights: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0.5 to 1: how clear the closest decision was) of each row."""
        names = list(self.families)
        language, sure = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if not names:
            return language, sure
        chosen, margin = np.zeros(len(x), int), np.full(len(x), 4.0)
        if len(names) > 1:
            margins = x @ self.family_weights.T
            chosen = margins.argmax(1)
            ranked = np.sort(margins, 1)
            margin = (ranked[:, -1] - ranked[:, -2]).astype(float)
        for k, name in enumerate(names):
            rows, members = np.flatnonzero(chosen == k), self.families[name]
            wins, sums = np.zeros((len(rows), len(members))), np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                m = x[rows] @ self.pair_weights[members[a], members[b]]
                wins[:, a] += m >= 0
                wins[:, b] += m < 0
                sums[:, a] += m
                sums[:, b] -= m
            best = (wins + np.tanh(sums) / 4).argmax(1)
            language[rows] = np.array(members, object)[best]
            if len(members) > 1:
                margin[rows] = np.minimum(margin[rows], np.abs(sums[np.arange(len(rows)), best]))
        return language, 1 / (1 + np.exp(-2 * np.clip(margin, 0, 20)))


def train(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each label; texts without letters teach nothing."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("label"))
    chosen = sample(rows.where(F.col("label").isNotNull()), per_language, "key", "label")
    x, labels = sample_vectors(rows.where(has_letters("text")).drop("label"), chosen, "key", "text", "label")
    families: dict[str, list[str]] = {}
    for name in sorted(set(labels)):
        families.setdefault(family(name), []).append(name)
    in_family = np.array([family(name) for name in labels])
    of_family = np.array([support_vector_machine(x, in_family == f) for f in families]) if len(families) > 1 else None
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            rows_ab = (labels == a) | (labels == b)
            pairs[a, b] = support_vector_machine(x[rows_ab], labels[rows_ab] == a)
    return LanguageModel(families, of_family, pairs)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row of ``docs``."""

    def score(x: np.ndarray) -> dict[str, np.ndarray]:
        language, sure = model.predict(x)
        return {"lang_pred": language, "score": sure}

    # The key carries whether the text has letters, which is decided by Unicode and not by bytes.
    rows = docs.select(F.struct(F.col(key).alias("key"), has_letters(text).alias("letters")).alias("key"), F.col(text).alias("text"))
    found = scored(rows, score, "lang_pred string, score double", "key", "text")
    return found.select(
        F.col("key.key").alias(key),
        F.when(F.col("key.letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("key.letters"), F.col("score")).otherwise(0.0).alias("score"),
    )
