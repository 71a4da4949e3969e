"""Exact duplicates found through an extendible-hash index of the texts.

A text's 64-bit hash is its key.  The directory of the index maps the leading
bits of a key to a bucket.  It starts with one bucket and doubles where a bucket
is overfull, until each holds about ``bucket_bytes`` of text or the bits run out.
Every bucket has one owner task, which chains the texts of a key and compares
them byte by byte.  The finished index lies on shared storage and tells for every
document which one of its group stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import stored

DIRECTORY_BITS = 16
BUCKET_BYTES = 16 << 20


def split_buckets(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The directory: a bucket number for each value of the leading key bits.

    ``sizes`` has the bytes per value; its length is a power of two.  A bucket
    above ``capacity`` splits by its next bit while it has one, and the values
    of a bucket that never split stay together.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    directory = np.zeros(len(sizes), dtype=np.int32)
    ranges, made = [(0, len(sizes))], 0
    while ranges:
        low, high = ranges.pop()
        if high - low > 1 and before[high] - before[low] > capacity:
            middle = (low + high) // 2
            ranges += [(middle, high), (low, middle)]
        else:
            directory[low:high] = made
            made += 1
    return directory


def text_index(hashed: DataFrame, documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per distinct text: ``key``, ``digest``, ``keep_id`` and ``group_size``.

    ``hashed`` has the key and size of every text.  Copies within a batch are
    merged before they travel, so a text that a third of all documents repeat
    reaches its owner a few times only.
    """
    sizes = np.zeros(1 << DIRECTORY_BITS, dtype=np.int64)
    prefix = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    for row in hashed.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes")).toLocalIterator():
        sizes[row["prefix"]] = row["bytes"]
    directory = split_buckets(sizes, bucket_bytes)

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = pa.Table.from_batches([batch]).group_by(["key", "text"]).aggregate([("doc_id", "max"), ([], "count_all")])
            buckets = directory[merged["key"].to_numpy().view(np.uint64) >> np.uint64(64 - DIRECTORY_BITS)]
            columns = [pa.chunked_array([buckets]), *(merged[name] for name in ("key", "text", "doc_id_max", "count_all"))]
            yield from pa.table(columns, names=["bucket", "key", "text", "doc_id", "copies"]).to_batches()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    merged = texts.withColumn("key", F.xxhash64("text")).mapInArrow(
        merge_copies, "bucket int, key bigint, text binary, doc_id bigint, copies bigint"
    )
    owned = merged.repartitionById(int(directory[-1]) + 1, F.col("bucket"))
    return owned.groupBy("bucket", "key", "text").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    ).select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Which document of each group of identical texts stays: the one with the largest doc_id.

    Reads ``doc_id`` and ``text``; texts are compared as they are, and null
    counts as empty.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size`` (rows), ``kept`` and ``text_sha256``.  Rows that repeat a
    doc_id share its verdict; a row without a doc_id stays only where no other
    row of its group has one.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    hashed = stored(
        documents.select(
            "doc_id",
            F.xxhash64(text).alias("key"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("bigint").alias("bytes"),
        ),
        "text_hashes",
    )
    index = stored(text_index(hashed, documents, bucket_bytes), "text_index")
    return hashed.join(index, ["key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
