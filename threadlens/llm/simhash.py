"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of 64 bits are compared without meeting in pairs.  They are cut
into six blocks.  When at most four bits differ, at least two blocks are equal,
and for one such choice the two blocks that follow them differ in two bits at
most.  So each fingerprint gets keys made of two exact blocks and of the number
of a nearby codeword of the binary Golay code for the next two.  Every word of
23 bits lies within three bits of one codeword, and two words that differ in two
bits share a neighbour, so the codewords of a word's neighbours always meet.
Fingerprints that share a key are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import stored, text_function
from threadlens.llm.components import connected_components

MAX_BITS = 4
HASH_SEED = 42
BLOCK_STARTS = (0, 11, 22, 33, 44, 54, 64)
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text over its shingles of words, as signed 64-bit integers."""
    hashes, counts = [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        if len(words) > shingle:
            parts = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
            counts[i] = len(words) - shingle + 1
        elif words:
            parts, counts[i] = [b" ".join(words)], 1
        else:
            continue
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, counts[i]))
    result = np.zeros(len(texts), dtype=np.int64)
    for i, own in zip(np.flatnonzero(counts), hashes):
        bits = np.unpackbits(own.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        majority = 2 * bits.sum(axis=0, dtype=np.int64) > counts[i]
        result[i] = np.packbits(majority, bitorder="little").view("<i8")[0]
    return result


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder of a 23-bit word by the code's polynomial: the bits to flip to reach
    its codeword, and what to flip in the codeword's number to reach those of the neighbours.

    Neighbours lead to one or six codewords; a row repeats its first entry where there is one.
    """
    single = [1 << i for i in range(23)]
    errors = [0, *single, *(a | b for a, b in combinations(single, 2)), *(a | b | c for a, b, c in combinations(single, 3))]
    leaders = np.zeros(2048, dtype=np.int64)
    leaders[_remainder(np.array(errors))] = errors
    near = np.zeros((2048, 6), dtype=np.int64)
    for remainder, leader in enumerate(leaders):
        words = leader ^ np.array([0, *single])
        numbers = np.unique((words ^ leaders[_remainder(words)]) >> 11)
        near[remainder, : len(numbers)] = numbers
    return leaders, near


def _remainder(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys that fingerprints within ``MAX_BITS`` bits of each other share, and each key's fingerprint."""
    leaders, near = golay_tables()
    bits = prints.view(np.uint64)
    blocks = [
        (bits >> np.uint64(low) & np.uint64((1 << high - low) - 1)).astype(np.int64)
        for low, high in zip(BLOCK_STARTS, BLOCK_STARTS[1:])
    ]
    keys, owners = [], []
    for table, (i, j) in enumerate(combinations(range(6), 2)):
        after = [k % 6 for k in range(j + 1, j + 6) if k % 6 != i][:2]
        word = blocks[after[0]] << 11 | blocks[after[1]]
        rest = _remainder(word)
        exact = (table << 22 | blocks[i] << 11 | blocks[j]) << 12
        numbers = (word ^ leaders[rest])[:, None] >> 11 ^ near[rest]
        used = np.ones(numbers.shape, dtype=bool)
        used[:, 1:] = near[rest][:, 1:] != 0
        keys.append((exact[:, None] | numbers)[used])
        owners.append(np.broadcast_to(prints[:, None], numbers.shape)[used])
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between distinct fingerprints of one key that connect all that are connected.

    Each fingerprint is compared only with those not yet reached, so a dense
    group costs about one pass and never gives all its pairs.
    """
    ones, others, left = [], [], prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                close = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits
                if close.any():
                    reached.append(left[close])
                    ones.append(np.full(len(reached[-1]), one))
                    others.append(reached[-1])
                    left = left[~close]
    return np.concatenate([prints[:0], *ones]), np.concatenate([prints[:0], *others])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and their fingerprints, cut so that no key is split."""
    keys = prints = np.zeros(0, dtype=np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        if len(keys) and (whole := int(np.searchsorted(keys, keys[-1]))):
            yield keys[:whole], prints[:whole]
            keys, prints = keys[whole:], prints[whole:]
    if len(keys):
        yield keys, prints


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one column ``fingerprint`` of distinct values.  Pairs that
    other links connect already may be left out.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = search_keys(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(owners)], ["key", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in _whole_keys(batches):
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            sizes = np.diff(starts, append=len(keys))
            first = starts[sizes == 2]
            first = first[np.bitwise_count((values[first] ^ values[first + 1]).view(np.uint64)) <= max_bits]
            runs = [spanning_links(values[i : i + n], max_bits) for i, n in zip(starts[sizes > 2], sizes[sizes > 2])]
            a = np.concatenate([values[first], *(run[0] for run in runs)])
            b = np.concatenate([values[first + 1], *(run[1] for run in runs)])
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    keyed = prints.select("fingerprint").mapInArrow(emit, "key bigint, fingerprint bigint")
    grouped = keyed.repartition("key").sortWithinPartitions("key", "fingerprint")
    return grouped.mapInArrow(link, "a bigint, b bigint")


def document_fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of every row's ``text``."""
    simhash = text_function(lambda texts: {"value": fingerprints(texts, shingle)}, "struct<value: bigint>")
    return documents.select("doc_id", simhash(F.col("text"))["value"].alias("fingerprint"))


def simhash_groups(documents: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints a chain of links of ``max_bits`` bits connects.

    Reads ``doc_id`` and ``text``.  A-Z are lower-cased, words are runs without
    ASCII white space, and every shingle of ``shingle`` words counts with its
    repeats; a shorter text is one shingle.  Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id of the group, the document's own included.  Null, empty and
    blank texts have the fingerprint zero and are linked like any other.  Rows
    without a doc_id keep their row and never name a group unless it has no
    other document.
    """
    return fingerprint_groups(document_fingerprints(documents, shingle), max_bits)


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The groups of ``simhash_groups`` for rows of ``document_fingerprints``."""
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    linked = connected_components(fingerprint_links(prints, max_bits))
    grouped = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
