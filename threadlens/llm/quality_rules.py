"""Rules on length and repetition that reject low-quality documents.

Repetition is measured by coverage: rolling hashes find the windows of several
lengths that occur twice or more in a text, and the words under such windows
count with their characters.  Repeated lines count in the same way.
"""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import WordCodes, text_function

MIN_WORDS = 50
MAX_REPEAT_WORDS = 0.5
# The largest share of a text's word bytes under repeated windows of so many words.
MAX_COVERAGE = {5: 0.4, 7: 0.35, 10: 0.3}
# The largest share in lines that repeat an earlier one.
MAX_LINE_COVERAGE = 0.3
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
BASE = np.uint64(0x9E3779B97F4A7C15)

_hashes = WordCodes(xxhash.xxh64_intdigest)


def covered_words(hashes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a window of ``length`` words that its text holds twice or more.

    ``hashes`` has the words of several texts in a row, ``owners`` the text of each.
    """
    covered = np.zeros(len(hashes), dtype=bool)
    count = len(hashes) - length + 1
    if count < 2:
        return covered
    rolled = owners[:count].astype(np.uint64)
    for i in range(length):
        rolled = rolled * BASE + hashes[i : i + count]
    whole = np.flatnonzero(owners[:count] == owners[length - 1 :])
    ordered = np.sort(rolled[whole])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(repeated):
        found = np.searchsorted(repeated, rolled[whole])
        starts = whole[repeated[np.minimum(found, len(repeated) - 1)] == rolled[whole]]
        for i in range(length):
            covered[starts + i] = True
    return covered


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Length and repetition figures of whole texts."""
    words = [text.split() for text in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(texts))
    flat = [word for own in words for word in own]
    hashes = np.fromiter(map(_hashes.__getitem__, flat), np.uint64, len(flat))
    sizes = np.fromiter(map(len, flat), np.int64, len(flat))
    owners = np.repeat(np.arange(len(texts)), n_words)
    total = np.maximum(np.bincount(owners, sizes, len(texts)), 1)

    n_dup_lines, line_bytes = np.zeros((2, len(texts)), dtype=np.int64)
    for i, text in enumerate(texts):
        seen: set[bytes] = set()
        for line in text.split(b"\n"):
            if line in seen:
                n_dup_lines[i] += 1
                line_bytes[i] += len(b"".join(line.split()))
            elif line and not line.isspace():
                seen.add(line)
    coverage = {
        f"coverage_{length}": np.bincount(owners, sizes * covered_words(hashes, owners, length), len(texts)) / total
        for length in MAX_COVERAGE
    }
    return {
        "n_words": n_words,
        "word_chars": np.array([len(text.translate(None, SPACE + CONTINUATION)) for text in texts], dtype=np.int64),
        "n_symbols": np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts], dtype=np.int64),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": np.bincount(owners, covered_words(hashes, owners, 3), len(texts)).astype(np.int64),
        "line_coverage": line_bytes / total,
        **coverage,
    }


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("line_coverage", *(f"coverage_{length}" for length in MAX_COVERAGE))
_SCHEMA = f"struct<{', '.join([f'{name}: bigint' for name in FIGURES] + [f'{name}: double' for name in _SHARES])}>"


def judged(figures: Column) -> dict[str, Column]:
    """Whether the basic rules fail and whether the document is kept, from the figures of ``measure``."""
    n_words, repeated = figures["n_words"], figures["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEAT_WORDS * n_words)
    fine = figures["line_coverage"] <= MAX_LINE_COVERAGE
    for length, most in MAX_COVERAGE.items():
        fine &= figures[f"coverage_{length}"] <= most
    return {"base_failed": base_failed, "kept": ~base_failed & fine}


def quality_report(documents: DataFrame) -> DataFrame:
    """Length and repetition figures of every document, and whether the rules keep it.

    Reads ``doc_id`` and ``text``.  Words are runs without ASCII white space; a
    null text has none.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line), ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (under 50 words, or over half of them repeated), ``kept``
    and the shares that the other rules compare with their limits.
    """
    rows = documents.select("doc_id", text_function(measure, _SCHEMA)(F.col("text")).alias("figures"))
    verdict = judged(F.col("figures"))
    return rows.select(
        "doc_id",
        *(F.col(f"figures.{name}") for name in FIGURES),
        *(column.alias(name) for name, column in verdict.items()),
        *(F.col(f"figures.{name}") for name in _SHARES),
    )


def keep_by_rules(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    figures = f"figures_{uuid.uuid4().hex[:8]}"
    measured = documents.withColumn(figures, text_function(measure, _SCHEMA)(F.col("text")))
    return measured.where(judged(F.col(figures))["kept"]).drop(figures)
