"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character
n-grams, trained online with the follow-the-regularised-leader rule and an
elastic-net penalty.  A temperature fitted on training rows that the model has not
seen turns its scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import key_remainder, sample_per_class, text_function

BINS = 1 << 14
ORDERS = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def gram_counts(text: bytes) -> np.ndarray | None:
    """Hashed counts of a text's letter n-grams, case folded; None if it has no letter."""
    codes = np.frombuffer(text.decode(errors="replace").lower().encode("utf-32-le"), dtype="<u4")
    letters = _is_letter()[codes]
    if not letters.any():
        return None
    # Everything between two words counts as one blank.
    codes = np.where(letters, codes, 32)[letters | np.append(letters[1:], False)]
    counts, rolled = np.zeros(BINS), np.zeros(len(codes), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        rolled = rolled[: len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1 :]
        if order in ORDERS:
            mixed = (rolled + np.uint32(order)) * np.uint32(0x9E3779B1)
            counts += np.bincount(mixed >> np.uint32(18), minlength=BINS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Weights per hashed n-gram and language, ready to score texts."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, text: bytes) -> np.ndarray | None:
        """The probability of each language, or None for a text without a letter."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return None
        bins, values = weigh(counts, self.idf)
        return softmax((values @ self.weights[bins] + self.bias) / self.temperature)


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins that occur and their TF-IDF weights, of unit length."""
    bins = np.flatnonzero(counts)
    values = (1 + np.log(counts[bins])) * idf[bins]
    return bins, values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def train(
    texts: list[bytes], labels: list[str], rate: float = 0.5, l1: float = 0.002, l2: float = 0.01, epochs: int = 4
) -> LanguageModel:
    """Fit the regression; from 50 texts on, a fifth of them set the temperature only."""
    counted = [(counts, label) for text, label in zip(texts, labels) if (counts := gram_counts(text)) is not None]
    languages = tuple(sorted({label for _, label in counted}))
    if not counted:
        return LanguageModel((), np.ones(BINS), np.zeros((BINS, 0)), np.zeros(0), 1.0)
    found = sum((counts > 0).astype(float) for counts, _ in counted)
    idf = np.log((1 + len(counted)) / (1 + found)) + 1
    rows = [(*weigh(counts, idf), languages.index(label)) for counts, label in counted]
    order = np.random.default_rng(0).permutation(len(rows))
    n_held = len(rows) // 5 if len(rows) >= 50 else 0
    held, fitted = order[:n_held], order[n_held:]

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / rate + l2))

    z, n = np.zeros((2, BINS + 1, len(languages)))
    for _ in range(epochs):
        for row in fitted:
            bins, values, label = rows[row]
            bins, values = np.append(bins, BINS), np.append(values, 1.0)
            weights = solve(z[bins], n[bins])
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[bins] + gradient**2
            z[bins] += gradient - (np.sqrt(grown) - np.sqrt(n[bins])) / rate * weights
            n[bins] = grown
    weights = solve(z, n)
    scores = np.array([values @ weights[bins] + weights[BINS] for bins, values, _ in (rows[i] for i in held)])
    truth = [rows[i][2] for i in held]
    temperature = 1.0
    if len(held):
        tried = np.geomspace(0.05, 5, 60)
        chances = [softmax(scores / heat)[np.arange(len(truth)), truth] for heat in tried]
        temperature = float(tried[np.argmin([-np.log(np.maximum(chance, 1e-12)).mean() for chance in chances])])
    return LanguageModel(languages, idf, weights[:BINS], weights[BINS], temperature)


def fit_language_model(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``doc_id``, ``text``, ``lang`` of at most ``per_language`` rows a language.

    The sample is the rows whose hashed doc_id comes first, so it does not
    depend on how the table is stored.
    """
    named = labelled.where("lang is not null").select("doc_id", "lang")
    chosen = F.broadcast(sample_per_class(named, "lang", "doc_id", per_language).select("doc_id").distinct())
    rows = labelled.where("lang is not null").join(chosen, "doc_id").select(
        "doc_id", "lang", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    sample = sorted((row["doc_id"], row["lang"], bytes(row["text"])) for row in rows.toLocalIterator())
    return train([text for _, _, text in sample], [lang for _, lang, _ in sample])


def identify_languages(documents: DataFrame, held_out: int = 2, folds: int = 4) -> DataFrame:
    """Predict every document's language from its whole text.

    Reads ``doc_id``, ``text`` and ``lang``.  The model learns from rows with a
    ``lang`` whose doc_id, as text, has a CRC-32 that modulo ``folds`` is not
    ``held_out``.  Returns one row per input row: ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``, the calibrated probability.  A text that is null
    or has no letter, and any text if no row has a language, gives ``und`` with
    score 0.
    """
    apart = F.coalesce(key_remainder("doc_id", folds) == held_out, F.lit(False))
    model = documents.sparkSession.sparkContext.broadcast(fit_language_model(documents.where(~apart)))

    def predict(texts: list[bytes]) -> dict[str, list]:
        found = [model.value.probabilities(text) for text in texts]
        return {
            "lang": [UNKNOWN if chances is None else model.value.languages[chances.argmax()] for chances in found],
            "score": [0.0 if chances is None else float(chances.max()) for chances in found],
        }

    predicted = text_function(predict, "struct<lang: string, score: double>")
    return documents.select("doc_id", apart.alias("held_out"), predicted(F.col("text")).alias("predicted")).select(
        "doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), "predicted.score"
    )
