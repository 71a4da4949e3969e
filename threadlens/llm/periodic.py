"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run with period q holds the same words at i and i + q for a guaranteed number of
places.  So the k-grams of that length are indexed per document, and two occurrences
next to each other are a seed for the diagonal of their distance.  A seed is extended
word by word; a table with the furthest place covered at each distance skips the other
seeds of the same run.  Lengths k grow with the distance, so that a long run of one
word costs no more than its length times the logarithm of it.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import text_function

MIN_WORDS = 6
MIN_REPEATS = 4
RUN_FIELDS = ("start", "length", "period")


def shortest_run(period: int) -> int:
    """The number of words from which a stretch with this period counts as a run."""
    return max(MIN_WORDS, MIN_REPEATS * period)


def document_codes(words: list[list[bytes]]) -> np.ndarray:
    """Numbers for the words of all texts in a row; equal numbers mean the same word of the same text."""
    codes, base = [], 0
    for own in words:
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        codes.append(np.fromiter(map(numbers.__getitem__, own), np.int64, len(own)) + base)
        base += len(numbers)
    return np.concatenate([np.zeros(0, dtype=np.int64), *codes])


def longer_grams(grams: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Numbers of the repeated grams of ``wanted`` words, from those of ``length`` words; -1 where a gram occurs once."""
    starts = np.flatnonzero(grams[: max(0, len(grams) - wanted + length)] >= 0)
    numbers = grams[starts]
    for offset in [*range(length, wanted - length, length), wanted - length]:
        # Grams of the shorter length cover the longer one; where one of them occurs once, so does the whole.
        covered = grams[starts + offset] >= 0
        starts, numbers = starts[covered], numbers[covered]
        pairs = numbers * (len(grams) + 1) + grams[starts + offset]
        numbers = np.unique(pairs, return_inverse=True)[1]
        repeated = np.bincount(numbers)[numbers] > 1 if len(numbers) else covered[:0]
        starts, numbers = starts[repeated], numbers[repeated]
    longer = np.full(len(grams), -1, dtype=np.int64)
    longer[starts] = numbers
    return longer


def equal_until(codes: np.ndarray, start: int, lag: int) -> int:
    """The first place from ``start`` whose word differs from the one ``lag`` words later."""
    size = 32
    while len(later := codes[start + lag : start + lag + size]):
        differ = np.flatnonzero(codes[start : start + len(later)] != later)
        if len(differ):
            return start + int(differ[0])
        start, size = start + len(later), size * 2
    return start


def find_runs(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    Of all lags up to k, where k words are guaranteed to match at the smallest
    one, a run's first k-gram occurs next exactly one period later: an earlier
    occurrence would give the run a smaller period.  So neighbouring occurrences
    are enough, and none is extended to the left.
    """
    runs: list[tuple[int, int, int]] = []
    grams = np.where(np.bincount(codes)[codes] > 1, codes, -1) if len(codes) else codes
    length, least = 1, 1
    while (grams >= 0).any():
        wanted = shortest_run(least) - least
        grams = longer_grams(grams, length, wanted)
        starts = np.flatnonzero(grams >= 0)
        order = starts[np.argsort(grams[starts], kind="stable")]
        lags = np.diff(order)
        near = (grams[order[1:]] == grams[order[:-1]]) & (lags >= least) & (lags <= wanted)
        seeds = sorted(zip(order[:-1][near].tolist(), lags[near].tolist()))
        furthest: dict[int, int] = {}
        for start, lag in seeds:
            if start >= furthest.get(lag, 0):
                end = furthest[lag] = equal_until(codes, start + wanted, lag)
                if end + lag - start >= shortest_run(lag):
                    runs.append((start, end + lag - start, lag))
        length, least = wanted, wanted + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(texts: list[bytes]) -> dict[str, pa.Array]:
    """The runs of whole texts, and the texts with one period left of each."""
    words = [text.split() for text in texts]
    first = np.cumsum([0, *map(len, words)])
    runs = np.array(find_runs(document_codes(words)), dtype=np.int64).reshape(-1, 3)
    owners = np.searchsorted(first, runs[:, 0], side="right") - 1
    dropped = np.zeros(first[-1] + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    for i in np.unique(owners):
        words[i] = [word for word, stays in zip(words[i], kept[first[i] :].tolist()) if stays]
    columns = [pa.array(runs[:, 0] - first[owners]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    ends = np.searchsorted(owners, np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "runs": pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, RUN_FIELDS)),
        "collapsed": pa.array([b" ".join(own).decode(errors="replace") for own in words], pa.string()),
    }


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the periodic runs of every whole text and leave one period of each.

    Reads ``doc_id`` and ``text``; words are runs without ASCII white space, and a
    null text has none.  A run is a stretch of at least six words and four
    periods that no neighbouring word extends.  Returns one row per input row,
    repeated ones too: ``doc_id``, ``runs`` (``start`` counted in words from 0,
    ``length``, smallest ``period``; by start, then period) and ``collapsed``: the
    words, joined by one space, that no run holds after its first period.
    """
    fields = ", ".join(f"{name}: bigint" for name in RUN_FIELDS)
    found = text_function(collapse, f"struct<runs: array<struct<{fields}>>, collapsed: string>")
    return documents.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.runs", "found.collapsed")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The number of runs, the one with the most periods, and SHA-256 digests in place of the runs and texts of ``collapse_runs``."""

    def periods(run: Column, other: Column) -> Column:
        return run["length"] * other["period"]

    def better(best: Column, run: Column) -> Column:
        # Runs come by start and period, so that the first of equal ones stays.
        return F.when(best.isNull() | (periods(run, best) > periods(best, run)), run).otherwise(best)

    # The accumulator's start must have the type of a run: a run past the end is null.
    best = F.reduce("runs", F.get("runs", F.size("runs")), better)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in RUN_FIELDS)), F.lit("\n")))
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in RUN_FIELDS),
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
