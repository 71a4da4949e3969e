"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.config import job_dir

CHUNK_BYTES = 2 << 20
# Keys are marked at so many places of a bitmap; Spark sends it out as a table of 42 MB at most.
KEY_PLACES = 1 << 26


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as Parquet to the session's shared folder and read them back.

    Later steps then start from files that every executor can read, so a lost
    executor never costs the steps before.
    """
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Split a batch of texts into lists of about ``limit`` bytes; a null text is empty.

    Texts are never cut: one above the limit forms a list of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start).to_pylist()
        start = stop


def text_function(compute: Callable[[list[bytes]], dict[str, np.ndarray]], schema: str) -> Callable[[Column], Column]:
    """A column function that computes the struct ``schema`` from whole texts.

    ``compute`` takes a list of UTF-8 texts and returns one array per field.
    The function is marked as nondeterministic so that a filter on one field
    never makes Spark compute the struct twice.
    """

    @F.arrow_udf(schema)
    def apply(texts: pa.Array) -> pa.Array:
        parts = [compute(chunk) for chunk in text_chunks(texts)] or [compute([])]
        names = list(parts[0])
        columns = [pa.concat_arrays([pa.array(part[name]) for part in parts]) for name in names]
        return pa.StructArray.from_arrays(columns, names)

    return apply.asNondeterministic()


class WordCodes(dict):
    """Codes of words, computed once per word and forgotten when too many are held."""

    def __init__(self, code: Callable[[bytes], int], limit: int = 400_000):
        super().__init__()
        self.code, self.limit = code, limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.code(word)
        return value


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int, *ties: str) -> DataFrame:
    """At most ``per_class`` rows of each label: those whose key hashes lowest, rows of one key by ``ties``.

    A first choice within parts of each label leaves few rows for the second,
    however many a label has.
    """
    place = F.xxhash64(F.col(key).cast("string"))
    for within in ([label, F.pmod(place, F.lit(256))], [label]):
        ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*within).orderBy(place, key, *ties)))
        rows = ranked.where(F.col("_rank") <= per_class).drop("_rank")
    return rows


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int, *more: str) -> DataFrame:
    """Labelled documents to learn from: ``doc_id``, ``label``, ``text`` (null is empty) and ``more`` columns.

    At most ``per_class`` rows of each label, those whose doc_id hashes lowest,
    however many rows of either table repeat a doc_id.  Other columns of the
    documents may have any name.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    chosen = F.broadcast(sample_per_class(known, label, "doc_id", per_class).distinct())
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more)
    return sample_per_class(texts.join(chosen, "doc_id"), label, "doc_id", per_class, "text")


def key_remainder(key: str, modulus: int) -> Column:
    """The CRC-32 of a key's digits, modulo ``modulus``: a split that any tool can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows whose key occurs in ``keys`` and few others, found without moving any row.

    Every task gets a bitmap of the keys' hashes.  It never grows beyond
    ``KEY_PLACES`` bits, so very many keys let more of the other rows through; a
    join with the keys has to follow.
    """
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(KEY_PLACES))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(63).cast("int")
    marks = keys.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_mark"))
    bitmap = F.broadcast(marks.groupBy("_word").agg(F.bit_or("_mark").alias("_marks")))
    return rows.join(bitmap, (word == F.col("_word")) & (F.getbit("_marks", bit) == 1), "left_semi")


def keep_once(documents: DataFrame, listed: DataFrame) -> DataFrame:
    """The documents whose key occurs in ``listed``, each once, however many rows repeat its doc_id and text.

    ``listed`` has ``doc_id`` and, where the text decides as well, ``text_sha256``.
    Of rows with the same doc_id and text the one that comes first as JSON
    stays.  All columns keep their values, whatever their names and types.
    """
    # The row travels as one value, so that its columns never meet the names used here.
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rows = documents.select("doc_id", digest.alias("text_sha256"), F.struct("*").alias("document"))
    both = ["doc_id", "text_sha256"]
    repeated = stored(rows.groupBy(*both).count().where("count > 1").select(*both), "repeated_documents")

    def match(keys: DataFrame, names: list[str], how: str, found: DataFrame) -> DataFrame:
        renamed = keys.select(*(F.col(name).alias(f"_{name}") for name in names))
        return found.join(renamed, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in names], how)

    kept = match(listed, [name for name in both if name in listed.columns], "left_semi", rows)
    single = match(repeated, both, "left_anti", kept).select("document")
    grouped = match(repeated, both, "left_semi", kept).groupBy(*both).agg(F.min_by("document", F.to_json("document")).alias("document"))
    return single.unionByName(grouped.select("document")).select("document.*")
