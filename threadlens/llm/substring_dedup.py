"""Removes passages that a text repeats from earlier documents or from itself, by fixed-block anchors.

Every window of 20 words holds one whole block of 10 words that starts at a multiple of
10.  These non-overlapping blocks of every document are the index.  Every rolling window
of 10 words is looked up in it, and each hit is extended to the windows of 20 words
around it.  Of equal ones, only the first stays; the others, joined where they overlap,
are the maximal repeats that are removed.

Both steps ask the same question: which documents share a key?  Keys travel in packed
arrays to one owner task per bucket of keys.  Within a task's batch equal keys are
settled first and only one of them is sent on, so that a passage in a third of all
documents never fills its owner's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import stored, text_chunks

WINDOW = 20
BUCKET_BYTES = 24 << 20
BATCH_BYTES = 8 << 20
# Odd multipliers of two independent rolling hashes.
KEY_BASE, BUCKET_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
LAST_ID = (1 << 63) - 1

Describe = Callable[..., tuple[np.ndarray, np.ndarray]]


def window_hashes(hashes: np.ndarray, length: int, base: int = KEY_BASE) -> np.ndarray:
    """The rolling hash of every window of ``length`` words, from the words' hashes."""
    if len(hashes) < length:
        return hashes[:0]
    powers = np.array([pow(base, i, 1 << 64) for i in range(length)], dtype=np.uint64)
    return sliding_window_view(hashes, length) @ powers


def hashed_words(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The words of a text and their 64-bit hashes."""
    words = text.split()
    return words, np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchor_keys(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for every rolling half window, whose lowest bit marks the blocks of the index, and a number for its bucket."""
    rolled = window_hashes(hashes, window // 2)
    keys = rolled.astype(np.uint32) | np.uint32(1)
    keys[np.arange(len(keys)) % (window // 2) != 0] ^= np.uint32(1)
    return keys, rolled >> np.uint64(32)


def window_keys(hashes: np.ndarray, window: int) -> np.ndarray:
    """A key for every window; its lowest bit is set, as each counts for itself."""
    return window_hashes(hashes, window) | np.uint64(1)


def covered(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` places lie within ``length`` places from a start."""
    changes = np.bincount(starts, minlength=count + 1) - np.bincount(np.minimum(starts + length, count), minlength=count + 1)
    return np.cumsum(changes[:count]) > 0


def near_hits(hashes: np.ndarray, hits: np.ndarray, window: int) -> np.ndarray:
    """Which windows hold a half window that hit the index."""
    half = window // 2
    found = np.flatnonzero(np.isin(anchor_keys(hashes, window)[0] >> np.uint32(1), hits.view(np.uint32) >> np.uint32(1)))
    # A hit at place i lies in the windows from i - (window - half) to i.
    return covered(found, window - half + 1, len(hashes) + 1)[window - half : len(hashes) + 1 - half]


def settle(keys: np.ndarray, ids: np.ndarray, everyone: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compare the documents that share a key, apart from its lowest bit.

    Returns the place of each key's smallest document; for every entry, whether
    a smaller document (for ``everyone``: any other) has its key; and whether the
    key's lowest bit is set in one of them.
    """
    one = keys.dtype.type(1)
    order = np.lexsort((ids, keys >> one))
    ordered, owners = keys[order], ids[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] >> one != ordered[:-1] >> one
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(keys))
    shared, indexed = np.zeros((2, len(keys)), dtype=bool)
    if len(keys):
        indexed[order] = np.repeat(np.bitwise_or.reduceat(ordered & one, starts) > 0, sizes)
        others = np.repeat(owners[starts + sizes - 1], sizes) if everyone else owners
        shared[order] = others > np.repeat(owners[starts], sizes)
    return order[starts], shared, indexed


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def packed(ids: np.ndarray, keys: np.ndarray, buckets: np.ndarray, told: bool) -> pa.RecordBatch:
    """One row per bucket: its documents, how many keys each has, and their keys."""
    order = np.argsort(buckets, kind="stable")
    ids, keys, buckets = ids[order], keys[order], buckets[order]
    new_bucket = np.diff(buckets, prepend=-1) != 0
    runs = np.flatnonzero(new_bucket | (np.diff(ids, prepend=ids[:1]) != 0))
    rows = np.flatnonzero(new_bucket)
    places = np.searchsorted(runs, rows)
    sizes = np.diff(runs, append=len(ids)).astype(np.int32)
    columns = [pa.array(buckets[rows].astype(np.int32)), pa.array(np.full(len(rows), told)), _lists(ids[runs], places), _lists(sizes, places)]
    return pa.RecordBatch.from_arrays([*columns, _lists(signed(keys), rows)], ["bucket", "told", "ids", "sizes", "keys"])


def signed(keys: np.ndarray) -> np.ndarray:
    """The same bits as signed numbers, which Spark's columns hold."""
    return keys.view(f"i{keys.itemsize}")


def shared_keys(documents: DataFrame, describe: Describe, kind: str, buckets: int, everyone: bool) -> DataFrame:
    """The keys that a document shares with a smaller one (for ``everyone``: with any other): ``id`` and ``shared``.

    ``documents`` has an id, a text and perhaps a list.  ``describe`` gives from
    the text's word hashes, and the list, the keys and a number for the bucket of
    each.  ``kind`` is the type of the keys.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, row = batch.column(0).to_numpy(), 0
            for texts in text_chunks(batch.column(1), BATCH_BYTES):
                lists = [[column[i].values.to_numpy() for column in batch.columns[2:]] for i in range(row, row + len(texts))]
                found = [describe(hashed_words(text)[1], *own) for text, own in zip(texts, lists)]
                keys, places = map(np.concatenate, zip(*found))
                owners = np.repeat(ids[row : row + len(texts)], [len(own) for own, _ in found])
                row += len(texts)
                first, shared, indexed = settle(keys, owners, everyone)
                keys |= indexed
                for chosen, told in ((np.sort(first), False), (np.flatnonzero(shared), True)):
                    yield packed(owners[chosen], keys[chosen], (places[chosen] % np.uint64(buckets)).astype(np.int64), told)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            for told in (True, False):
                rows = batch.filter(pc.equal(batch["told"], told))
                ids, sizes, keys = (rows[name].flatten().to_numpy() for name in ("ids", "sizes", "keys"))
                if told:
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, sizes)), pa.array(keys)], ["id", "key"])
                else:
                    asked.append((np.repeat(ids, sizes), keys))
        if asked:
            ids, keys = map(np.concatenate, zip(*asked))
            _, shared, indexed = settle(keys.view(f"u{keys.itemsize}"), ids, everyone)
            yield pa.RecordBatch.from_arrays([pa.array(ids[shared & indexed]), pa.array(keys[shared & indexed])], ["id", "key"])

    packs = documents.mapInArrow(ask, f"bucket int, told boolean, ids array<bigint>, sizes array<int>, keys array<{kind}>")
    owned = packs.repartitionById(buckets, F.col("bucket")).select("told", "ids", "sizes", "keys")
    # Dealt by document first, so that lists are made once and not for every bucket.
    return owned.mapInArrow(answer, f"id bigint, key {kind}").repartition("id").groupBy("id").agg(F.collect_list("key").alias("shared"))


def remove_repeats(documents: DataFrame, window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Remove every word of a passage of ``window`` words or more that also starts earlier.

    Reads ``doc_id`` and ``text``; words are runs without ASCII white space,
    compared as they are, and a null text has none.  Earlier means in a document
    with a smaller doc_id, or before in the same text; what other documents lose
    does not matter.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space.  Rows
    without a doc_id come after all others; rows with the same doc_id are not
    earlier than each other.
    """
    key = F.coalesce("doc_id", F.lit(LAST_ID)).alias("id")
    texts = documents.select(key, F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1

    def extend(hashes: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = near_hits(hashes, hits, window)
        return window_keys(hashes, window)[near], window_hashes(hashes, window, BUCKET_BASE)[near] >> np.uint64(32)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, results = 0, []
            for chunk in text_chunks(batch.column(1)):
                for text in chunk:
                    words, hashes = hashed_words(text)
                    keys = signed(window_keys(hashes, window))
                    repeated = np.ones(len(keys), dtype=bool)
                    repeated[np.unique(keys, return_index=True)[1]] = False
                    if batch.column(2)[row].is_valid:
                        repeated |= np.isin(keys, batch.column(2)[row].values.to_numpy())
                    kept = ~covered(np.flatnonzero(repeated), window, len(words))
                    results.append((len(words), len(words) - int(kept.sum()), b" ".join(compress(words, kept.tolist())).decode(errors="replace")))
                    row += 1
            columns = [pa.array(column) for column in zip(*results)]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    hits = stored(shared_keys(texts, lambda hashes: anchor_keys(hashes, window), "int", buckets, everyone=True), "anchor_hits")
    repeats = stored(shared_keys(texts.join(hits, "id"), extend, "bigint", buckets, everyone=False), "repeated_windows")
    removed = texts.join(repeats, "id", "left").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    return removed.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST_ID)))


def kept_digests(removed: DataFrame) -> DataFrame:
    """A SHA-256 digest in place of the kept text of ``remove_repeats``."""
    return removed.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
