"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

A short word is held as an array of parts with the rank of every adjacent pair.
The lowest rank is found by scanning, its boundary is deleted and the ranks of the
two neighbours are looked up again, until no pair can merge.  Words are encoded
once per task and remembered.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Callable

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import WordCodes, text_function

# How byte-level vocabularies split a text into words; runs of letters, the most frequent, are tried first.
WORDS = r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 100
NO_MERGE = 1 << 62
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE vocabulary."""

    def __init__(self, tokens: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.special = special
        self.tokens = {number: token for token, number in tokens.items()}
        self.tokens |= {number: token.encode() for token, number in special.items()}
        self.bytes = [tokens[bytes([byte])] for byte in range(256)]
        self.merges = {
            tokens[left] << ID_BITS | tokens[right]: rank << ID_BITS | tokens[left + right]
            for rank, (left, right) in enumerate(merges)
        }

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file of a plain byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model, split = stated["model"], stated["pre_tokenizer"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            (model["type"], split["type"]) != ("BPE", "ByteLevel")
            or stated["normalizer"]
            or split["add_prefix_space"]
            or any(token[flag] for token in stated["added_tokens"] for flag in flags)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        table = byte_characters()
        special = {token["content"]: token["id"] for token in stated["added_tokens"]}

        def raw(token: str) -> bytes:
            return bytes(table[character] for character in token)

        tokens = {raw(token): number for token, number in model["vocab"].items() if token not in special}
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        return cls(tokens, [(raw(left), raw(right)) for left, right in merges], special)


def merge_short(parts: list[int], merges: dict[int, int]) -> list[int]:
    """Merge the parts of a short word, lowest rank first and leftmost among equals."""
    find = merges.get
    ranks = [find(left << ID_BITS | right, NO_MERGE) for left, right in zip(parts, parts[1:])]
    while ranks and (best := min(ranks)) != NO_MERGE:
        at = ranks.index(best)
        parts[at] = best & ID_MASK
        del parts[at + 1], ranks[at]
        if at < len(ranks):
            ranks[at] = find(parts[at] << ID_BITS | parts[at + 1], NO_MERGE)
        if at:
            ranks[at - 1] = find(parts[at - 1] << ID_BITS | parts[at], NO_MERGE)
    return parts


def merge_long(parts: list[int], merges: dict[int, int]) -> list[int]:
    """The same merges for a word of any length, with the waiting pairs in a heap."""
    before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
    waiting: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] >= 0:
            pair = parts[at] << ID_BITS | parts[after[at]]
            if pair in merges:
                heapq.heappush(waiting, (merges[pair], at, pair))

    for at in range(len(parts)):
        offer(at)
    while waiting:
        best, at, pair = heapq.heappop(waiting)
        other = after[at]
        if parts[at] < 0 or other < 0 or parts[at] << ID_BITS | parts[other] != pair:
            continue
        parts[at], parts[other], after[at] = best & ID_MASK, -1, after[other]
        if after[at] >= 0:
            before[after[at]] = at
        offer(before[at])
        offer(at)
    return [part for part in parts if part >= 0]


class Codec:
    """Encodes and decodes texts; ids are held as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = WordCodes(self._encode_word)
        self.split = regex.compile(WORDS).findall
        special = "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = regex.compile(f"({special})").split if special else lambda text: [text]

    def _encode_word(self, word: str) -> bytes:
        parts = list(map(self.vocabulary.bytes.__getitem__, word.encode()))
        merge = merge_short if len(parts) <= SHORT_WORD else merge_long
        merged = merge(parts, self.vocabulary.merges)
        return struct.pack(f"<{len(merged)}I", *merged)

    def encode(self, text: str) -> bytes:
        """The ids of a text; special tokens written in it get their own ids."""
        sections = self.special(text)
        ids = [b"".join(map(self.words.__getitem__, self.split(section))) for section in sections[::2]]
        for i, token in enumerate(sections[1::2]):
            ids[i] += self.vocabulary.special[token].to_bytes(4, "little")
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        tokens = map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(tokens).decode(errors="replace")


_codecs: dict[int, Codec] = {}


def _codec(shared: Broadcast) -> Codec:
    """This worker's codec for a broadcast vocabulary, with the words it has met."""
    if shared.value is not getattr(_codecs.get(0), "vocabulary", None):
        _codecs[0] = Codec(shared.value)
    return _codecs[0]


def tokenize_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode and decode every whole text.

    Reads ``doc_id`` and ``text``; null counts as empty, which has no tokens.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (the token
    ids as little-endian unsigned 32-bit integers) and ``decoded``, the text
    that the ids give.  The vocabulary (a few megabytes, whatever the corpus)
    is read once and sent to the executors.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.from_file(vocabulary_file))

    def encode(texts: list[bytes]) -> dict[str, list]:
        codec = _codec(shared)
        ids = [codec.encode(text.decode(errors="replace")) for text in texts]
        return {"ids": ids, "decoded": list(map(codec.decode, ids))}

    coded = text_function(encode, "struct<ids: binary, decoded: string>")
    return documents.select("doc_id", coded(F.col("text")).alias("coded")).select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"), "coded.ids", "coded.decoded"
    )


def token_digests(tokenized: DataFrame) -> DataFrame:
    """SHA-256 digests in place of the ids and decoded texts of ``tokenize_documents``."""
    return tokenized.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
