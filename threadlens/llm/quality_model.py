"""A quality classifier for graded ratings: ordinal regression on hashed text.

All grades share one weight per hashed character n-gram and differ only in ordered
thresholds: the chance of a grade above k is the logistic function of the text's
score less the k-th threshold.  The model gives the expected grade, and the chance
of at least a wanted grade decides which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import key_remainder, labelled_texts, text_function

BINS = 1 << 14
SAMPLE_PER_GRADE = 1000


def text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed bins of the text's byte pairs and triples, and the square roots of their shares."""
    codes = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    pairs = codes[:-1] << np.uint32(8) | codes[1:]
    triples = pairs[:-1] << np.uint32(8) | codes[2:] | np.uint32(1 << 24)
    counts = np.zeros(BINS)
    for grams in (pairs, triples):
        counts += np.bincount(grams * np.uint32(0x9E3779B1) >> np.uint32(18), minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, np.sqrt(counts[bins] / counts.sum())


@dataclass(frozen=True)
class QualityModel:
    """Shared weights and the ordered thresholds between the grades."""

    grades: tuple[int, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: bytes) -> np.ndarray:
        """The chance of a grade above each grade but the last."""
        bins, values = text_features(text)
        return logistic(values @ self.weights[bins] - self.thresholds)


def logistic(scores: np.ndarray) -> np.ndarray:
    """The logistic function, safe for large scores."""
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def train(texts: list[bytes], ratings: list[int], epochs: int = 12, rate: float = 0.5, l2: float = 1e-5) -> QualityModel:
    """Fit by Adagrad on the likelihood of each rating, the difference of two neighbouring tail chances."""
    grades = tuple(sorted(set(ratings)))
    steps = max(len(grades) - 1, 0)
    shares = np.array([np.mean([rating > grade for rating in ratings]) for grade in grades[:-1]])
    weights, thresholds = np.zeros(BINS), np.log((1 - shares) / shares) if steps else np.zeros(0)
    rows = [(*text_features(text), grades.index(rating)) for text, rating in zip(texts, ratings)]
    squares, base = np.full(BINS, 1e-3), np.full(steps, 1.0)
    random = np.random.default_rng(0)
    for _ in range(epochs if steps else 0):
        for row in random.permutation(len(rows)):
            bins, values, grade = rows[row]
            tail = logistic(values @ weights[bins] - thresholds)
            # The slope of the log likelihood towards the lower and the upper threshold of the rated grade.
            whole = np.concatenate([[1.0], tail, [0.0]])
            chance = max(whole[grade] - whole[grade + 1], 1e-9)
            slopes = whole * (1 - whole) / chance
            push = np.zeros(steps + 2)
            push[grade], push[grade + 1] = slopes[grade], -slopes[grade + 1]
            gradient = -push.sum() * values + l2 * weights[bins]
            squares[bins] += gradient**2
            weights[bins] -= rate * gradient / np.sqrt(squares[bins])
            base += push[1:-1] ** 2
            thresholds = np.maximum.accumulate(thresholds - 0.1 * push[1:-1] / np.sqrt(base))
    return QualityModel(grades, weights, thresholds)


def fit_quality_model(documents: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> QualityModel:
    """Train on ``ratings`` (``doc_id``, ``grade``), at most ``per_grade`` of each grade, lowest hashed doc_id first."""
    rows = labelled_texts(documents, ratings, "grade", per_grade)
    sample = sorted((row["doc_id"], row["grade"], bytes(row["text"])) for row in rows.toLocalIterator())
    return train([text for *_, text in sample], [grade for _, grade, _ in sample])


def rate_quality(
    documents: DataFrame, ratings: DataFrame, wanted: int = 1, least: float = 0.5, held_out: int = 0, folds: int = 5
) -> DataFrame:
    """Expected grade of every whole text, and whether it is selected.

    Reads ``doc_id`` and ``text`` of the documents, and ``doc_id`` and an integer
    ``grade`` of the ratings.  Learns from rows whose doc_id, as text, has a CRC-32
    that modulo ``folds`` is not ``held_out``.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``expected_grade``, ``tail_probability`` (the
    chance of grade ``wanted`` or better) and ``selected``, true from a chance of
    ``least``.  Null and very short texts get the chances of a text without
    features.  Without ratings the grade is null and nothing is selected.  Rows
    that repeat a doc_id are rated each by its own text.
    """
    apart = F.coalesce(key_remainder("doc_id", folds) == held_out, F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(fit_quality_model(documents, ratings.where(~apart)))

    def predict(texts: list[bytes]) -> dict[str, list]:
        grades = np.array(model.value.grades)
        if not len(grades):
            return {"grade": np.full(len(texts), np.nan), "tail": np.zeros(len(texts))}
        chances = [np.concatenate([[1.0], model.value.above(text), [0.0]]) for text in texts]
        first = int(np.searchsorted(grades, wanted))
        return {
            "grade": np.array([-np.diff(chance) @ grades for chance in chances]),
            "tail": np.array([chance[first] for chance in chances]),
        }

    rated = text_function(predict, "struct<grade: double, tail: double>")
    return documents.select("doc_id", apart.alias("held_out"), rated(F.col("text")).alias("rated")).select(
        "doc_id",
        "held_out",
        F.nanvl("rated.grade", F.lit(None)).alias("expected_grade"),
        F.col("rated.tail").alias("tail_probability"),
        (F.col("rated.tail") >= least).alias("selected"),
    )


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from binary labels: 0 for low quality, 1 for good but toxic text, 2 for good text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))
