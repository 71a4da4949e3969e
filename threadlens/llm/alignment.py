"""Aligns the tokens of two tokenizers: byte-level BPE and a SentencePiece model.

Both tokenizations of a text are cut where a token of each ends at the same byte.  The
search divides and conquers: it looks for a shared end near the middle by bisection and
goes on in both halves; an interval without a shared end inside is one group.  The
intervals of many texts are searched side by side.

Tokens of one group are linked.  How many documents link a pair of ids tells which
partner is usual for a token, over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm import bpe
from threadlens.llm.common import stored, text_chunks

SPACE_SIGN = "▁"
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
# Pairs of ids whose counts fit into the memory of every worker (16 bytes each).
MOST_BROADCAST_PAIRS = 4_000_000
PAIRS_HELD = 1_000_000
TOKENS_AT_ONCE = 300_000
# From so many tokens on, equal ids of a group are counted before they are linked.
LARGE_GROUP = 8
SHORT_INTERVAL = 16
FIGURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class TokenizerPair:
    """Both vocabularies.  Tasks are sent the files' contents; each worker builds the tokenizers once."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        self.vocabulary = bpe.Vocabulary.from_file(byte_vocabulary)
        with open(piece_model, "rb") as file:
            self.piece_model = file.read()
        merged = [value & bpe.ID_MASK for value in sorted(self.vocabulary.merges.values())]
        if merged != sorted(merged):
            raise ValueError(f"the merges of {byte_vocabulary} are not in the order of its ids")

    @cached_property
    def encode_a(self):
        special = self.vocabulary.special.values()
        ranks = {token: number for number, token in self.vocabulary.tokens.items() if number not in special}
        return tiktoken.Encoding("plain", pat_str=bpe.WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.piece_model)

    @cached_property
    def bytes_b(self) -> list[bytes]:
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        return [
            bytes([int(name[3:5], 16)]) if self.pieces.is_byte(number) else name.replace(SPACE_SIGN, " ").encode()
            for number, name in enumerate(names)
        ]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each token of both sides."""
        tokens = self.vocabulary.tokens
        return np.array([len(tokens[i]) for i in range(len(tokens))]), np.array(list(map(len, self.bytes_b)))

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and the text; none where the tokens give other bytes, which byte-level ones never do."""
        try:
            plain = text.decode()
        except UnicodeDecodeError:
            plain = ""
        # The piece model puts the space before the text itself.
        b = self.pieces.encode(plain)
        if not b or b"".join(map(self.bytes_b.__getitem__, b)) != b" " + text:
            return (np.zeros(0, dtype=np.int32),) * 2
        return np.array(self.encode_a(" " + plain), dtype=np.int32), np.array(b, dtype=np.int32)


def shared_ends(a: np.ndarray, b: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end where one of the other side ends.

    ``a`` and ``b`` have the ends of all tokens, growing from text to text, and
    ``texts`` the end of each text, which both sides share.
    """
    cut_a, cut_b = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
    last = np.searchsorted(a, texts)
    cut_a[last] = cut_b[np.searchsorted(b, texts)] = True
    # An interval of tokens first..last, whose last end is shared, and how many places near its middle were tried.
    first = np.append(0, last + 1)[: len(last)]
    tried = np.zeros(len(first), dtype=np.int64)
    short = []
    while len(first):
        small = last - first < SHORT_INTERVAL
        short.append((first[small], last[small]))
        first, last, tried = first[~small], last[~small], tried[~small]
        at = (first + last) // 2 + (tried + 1) // 2 * np.where(tried % 2, 1, -1)
        far = tried == SHORT_INTERVAL
        for i in np.flatnonzero(far):
            at[i] = _nearest_shared(a, b, first[i], last[i])
        place = np.searchsorted(b, a[at])
        found = (at < last) & (b[place] == a[at])
        cut_a[at[found]] = cut_b[place[found]] = True
        missed = ~found & ~far
        first, last, tried = (
            np.concatenate([first[found], at[found] + 1, first[missed]]),
            np.concatenate([at[found], last[found], last[missed]]),
            np.concatenate([np.zeros(2 * int(found.sum()), dtype=np.int64), tried[missed] + 1]),
        )
    # Halving short intervals further costs more than looking up each of their ends.
    opened, closed = (np.bincount(np.concatenate(ends), minlength=len(a) + 1) for ends in (zip(*short) if short else ([first], [last])))
    at = np.flatnonzero(np.cumsum(opened[:-1] - np.append(0, closed[:-2])) > 0) if len(a) else first
    place = np.searchsorted(b, a[at])
    found = b[place] == a[at]
    cut_a[at[found]] = cut_b[place[found]] = True
    return cut_a, cut_b


def _nearest_shared(a: np.ndarray, b: np.ndarray, first: int, last: int) -> int:
    """The token nearest to the middle of a long interval whose end is shared; the last one if no other is."""
    ends = a[first:last]
    shared = np.flatnonzero(b[np.searchsorted(b, ends)] == ends)
    return first + int(shared[np.argmin(np.abs(shared - len(ends) // 2))]) if len(shared) else last


def align(pair: TokenizerPair, texts: list[bytes]) -> dict[str, pa.Array]:
    """The ids of both sides of each text, doubled, plus one where a group ends."""
    encoded = list(zip(*map(pair.encode, texts))) or [(), ()]
    counts = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in encoded]
    ids = [np.concatenate([np.zeros(0, dtype=np.int32), *side]) for side in encoded]
    ends = [np.cumsum(sizes[own]) for sizes, own in zip(pair.sizes, ids)]
    cuts = shared_ends(*ends, ends[0][np.cumsum(counts[0])[counts[0] > 0] - 1])
    return {
        name: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)), pa.array((own * 2 + cut).astype(np.int32)))
        for name, count, own, cut in zip("ab", counts, ids, cuts)
    }


class Tokens:
    """The aligned tokens of several texts, from the columns of ``align``."""

    def __init__(self, a: pa.ListArray, b: pa.ListArray):
        sides = [(side.flatten().to_numpy().astype(np.int64), side.value_lengths().to_numpy()) for side in (a, b)]
        self.ids = [values >> 1 for values, _ in sides]
        self.cuts = [values & 1 for values, _ in sides]
        self.counts = [counts.astype(np.int64) for _, counts in sides]
        self.groups = [np.cumsum(cut) - cut for cut in self.cuts]
        self.owners = np.repeat(np.arange(len(a)), self.counts[0])[self.cuts[0] > 0]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, the pair of ids and the number of links, perhaps in several rows for one pair."""
        sides = []
        for ids, groups in zip(self.ids, self.groups):
            sizes = np.bincount(groups, minlength=len(self.owners))
            tokens = groups << ID_BITS | ids
            large = sizes[groups] > LARGE_GROUP
            tokens[large] = np.sort(tokens[large])
            starts = np.flatnonzero(np.diff(tokens, prepend=-1))
            sides.append((tokens[starts] >> ID_BITS, tokens[starts] & ID_MASK, np.diff(starts, append=len(tokens))))
        (groups, a, times_a), (others, b, times_b) = sides
        partners = np.bincount(others, minlength=len(self.owners))
        repeats = partners[groups]
        left = np.repeat(np.arange(len(a)), repeats)
        right = np.arange(len(left)) + np.repeat((np.cumsum(partners) - partners)[groups] - np.cumsum(repeats) + repeats, repeats)
        return self.owners[groups[left]], a[left] << ID_BITS | b[right], times_a[left] * times_b[right]

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same with one row for each pair of a text, by text and pair."""
        owners, pairs, times = self.links()
        keys, places = np.unique(owners << 2 * ID_BITS | pairs, return_inverse=True)
        return keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1, np.bincount(places, times, len(keys)).astype(np.int64)

    def written(self, names: list[str]) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``names`` has each id with a comma, a bar and a semicolon."""
        sizes = [np.bincount(groups, minlength=len(self.owners)) for groups in self.groups]
        before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])
        line = np.zeros(sum(map(len, self.ids)), dtype=np.int64)
        for ids, cuts, groups, others, sign in zip(self.ids, self.cuts, self.groups, before, (1, 2)):
            line[np.arange(len(ids)) + others[groups]] = ids * 3 + cuts * sign
        ends = np.cumsum(self.counts[0] + self.counts[1])
        return ["".join(map(names.__getitem__, own.tolist()))[:-1] for own in np.split(line, ends[:-1])]


def token_chunks(a: pa.Array, b: pa.Array) -> Iterator[Tokens]:
    """The rows of two columns in slices of about ``TOKENS_AT_ONCE`` tokens; no text is cut."""
    ends = np.cumsum(a.value_lengths().to_numpy().astype(np.int64))
    start = 0
    while start < len(a):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + TOKENS_AT_ONCE, side="right")))
        yield Tokens(a.slice(start, stop - start), b.slice(start, stop - start))
        start = stop


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids: ``pair`` and ``documents``.  Counts are added up in the tasks first."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, places = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
        return pairs, np.bincount(places, np.concatenate([part[1] for part in parts]), len(pairs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, dtype=np.int64),) * 2]
        for batch in batches:
            for tokens in token_chunks(*batch.columns):
                parts.append(np.unique(tokens.documents()[1], return_counts=True))
                if sum(len(pairs) for pairs, _ in parts) > PAIRS_HELD:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > PAIRS_HELD // 2:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, parts.pop())), ["pair", "documents"])
        if parts:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, merged(parts))), ["pair", "documents"])

    counted = aligned.select("a", "b").mapInArrow(count, "pair bigint, documents bigint")
    return counted.groupBy("pair").agg(F.sum("documents").alias("documents"))


def joined_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` per ``row``, by a join of the pairs with counts of any size."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for tokens in token_chunks(*batch.columns[1:]):
                owners, pairs, times = tokens.documents()
                rows = batch.column(0).take(pa.array(owners + row))
                row += len(tokens.counts[0])
                yield pa.RecordBatch.from_arrays([rows, pa.array(pairs), pa.array(times)], ["row", "pair", "times"])

    first = F.shiftright("pair", ID_BITS)
    highest = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("highest"))
    judged = counts.withColumn("first", first).join(highest, "first").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    linked = aligned.select("row", "a", "b").mapInArrow(links, "row bigint, pair bigint, times bigint")
    return linked.join(judged, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )


def shared_counts(counts: DataFrame) -> Broadcast:
    """The pairs in order, the documents of each, and the highest number of each first id, on every worker."""
    table = counts.orderBy("pair").toArrow()
    pairs, documents = (table[name].to_numpy() for name in ("pair", "documents"))
    highest = np.zeros(1 << ID_BITS, dtype=np.int64)
    np.maximum.at(highest, pairs >> ID_BITS, documents)
    return counts.sparkSession.sparkContext.broadcast((pairs, documents, highest))


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_model: str, most_pairs: int = MOST_BROADCAST_PAIRS) -> DataFrame:
    """Align both tokenizations of every whole text.

    Reads ``doc_id`` and ``text``.  Special tokens written in a text are plain
    text; both sides encode a space and the text.  Returns one row per input row,
    repeated ones too: ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of tokens in one group), ``n_best`` (links whose pair of ids
    is linked in as many documents as any pair with its first id), ``count_sum``
    (those numbers of documents, added up over the links) and ``groups``, as
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that the tokens don't
    give back byte by byte, have zeros and no groups, and count nowhere.

    Up to ``most_pairs`` counts are sent to the workers; more are joined.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TokenizerPair(byte_vocabulary, piece_model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tokens take several times the memory of their text, so they leave in small batches.
        for batch in batches:
            row = 0
            for texts in text_chunks(batch.column(1)):
                tokens = align(shared.value, texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), *tokens.values()], ["doc_id", *tokens])
                row += len(texts)

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    aligned = texts.mapInArrow(encode, "doc_id bigint, a array<int>, b array<int>")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")
    ids = max(map(len, shared.value.sizes))
    # The tokens are stored, so that the workers can forget the words they have met.
    shared.destroy()
    counts = stored(count_pairs(aligned), "pair_counts")
    known = shared_counts(counts) if counts.count() <= most_pairs else None

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f"{number}{sign}" for number in range(ids) for sign in ",|;"]
        for batch in batches:
            row = 0
            for tokens in token_chunks(*batch.columns[2:]):
                owners, pairs, times = tokens.links()
                best = total = np.zeros(len(pairs), dtype=np.int64)
                if known:
                    ordered, numbers, highest = known.value
                    total = numbers[np.searchsorted(ordered, pairs)]
                    best = total == highest[pairs >> ID_BITS]
                rows = len(tokens.counts[0])
                sums = [np.bincount(owners, times * part, rows) for part in (1, best, total)]
                figures = [*tokens.counts, np.bincount(tokens.owners, minlength=rows), *sums]
                columns = [*(column.slice(row, rows) for column in batch.columns[:2]), *(pa.array(part.astype(np.int64)) for part in figures)]
                row += rows
                yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens.written(names), pa.string())], ["doc_id", "row", *FIGURES, "groups"])

    schema = ", ".join(["doc_id bigint, row bigint", *(f"{name} bigint" for name in FIGURES), "groups string"])
    described = aligned.select("doc_id", "row", "a", "b").mapInArrow(describe, schema)
    if not known:
        described = described.drop("n_best", "count_sum").join(joined_counts(aligned, counts), "row", "left")
    return described.select("doc_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in FIGURES), "groups")


def alignment_digests(aligned: DataFrame) -> DataFrame:
    """A SHA-256 digest in place of the groups of ``align_tokens``; without tokens it is empty."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", *FIGURES, digest.alias("groups_sha256"))
