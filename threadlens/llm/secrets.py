"""Secret scans with a random forest that removes false findings.

Patterns find every long run of letters and digits that could be a credential, and
what follows words such as password or key, whatever its length and characters.
The forest then judges each finding by its length, the transitions between its
characters, how much of it frequent words cover, the path of its text and the words
next to it.  It learns from labelled findings, or from those that are clearly
credentials or clearly none, and judges only findings that it has not learned from.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.common import sample_per_class, stored, text_chunks

RUN = rb"A-Za-z0-9+/=_-"
CANDIDATE = re.compile(rb"(?<![%b])(?=[A-Za-z+/=_-]*[0-9])[%b]{16,}" % (RUN, RUN))
# Values and names of a run such as name=value; signs at its end are padding.
PART = re.compile(rb"[^=]+(?:=+\Z)?")
# A credential's name, perhaps as part of a longer one, and what stands between it and its value.
NAME = re.compile(
    rb"(?:[Pp]ass(?:w(?:or)?d|phrase|code)|PASS(?:W(?:OR)?D|PHRASE|CODE)|[Pp]wd|PWD|[Ss]ecret|SECRET|[Tt]oken|TOKEN"
    rb"|[Cc]redential|CREDENTIAL|(?<![A-Za-z])(?:key|pw|PW)|Key|KEY|api_?key)s?(?![a-z])"
    rb"(?:[\w.-]{0,24}[\"')\]]*[ \t]*[:=]+>?\s*|[\"')\]]*[ \t]+(?:(?:is|was)[ \t]+)?)"
)
QUOTED = re.compile(rb"\"[^\"\n]+\"|'[^'\n]+'")
# What ends a value without quotes: a blank or the next parameter of a URL.
VALUE_END = re.compile(rb"\s|&\w+=|\Z")
CLOSING = b".,;:)]}>\"'"
CONTEXT_BYTES = 48
DICTIONARY_WORDS = 2000
WORD_BUCKETS = 16
SAMPLE_PER_CLASS = 1000
# Formats of widespread credentials: hexadecimal digests and keys, access tokens of clouds, repositories and chats, signed web tokens.
KNOWN_FORMATS = (
    r"^(?=.*[a-fA-F])[0-9a-fA-F]{32,}$|^A[KS]IA[0-9A-Z]{16}$|^gh[oprsu]_[A-Za-z0-9]{36}$|^github_pat_[A-Za-z0-9_]{20,}$"
    r"|^glpat-[A-Za-z0-9_-]{20,}$|^sk[-_][A-Za-z0-9_-]{20,}$|^xox[a-z]-[A-Za-z0-9-]{10,}$|^AIza[A-Za-z0-9_-]{35}$|^eyJ[A-Za-z0-9_-]{10,}"
)
# The end of a text in which a credential's name and a sign, or the first line of a private key, announce the next value.
ANNOUNCED = (
    r"(?i)(?:passw(?:or)?d|passphrase|passcode|pwd|\bpw|secret|token|credentials?|(?:\b|_|api|access|private)key)[\w.-]{0,24}"
    r"[\"')\]]*\s*[:=]+>?\s*[\"']?$|PRIVATE KEY(?: BLOCK)?-----\s*$"
)
NUMBER = r"^[0-9+/=_-]+$"
# Possessive, so that the longest candidates are matched in one pass.
WORDS = r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)(?:[+/=_-]++|$))++$"
HALVES = 2
# A forest needs so many labelled findings of each kind to tell them apart.
LEAST_PER_CLASS = 20


def named_values(text: bytes) -> Iterator[tuple[int, int]]:
    """Start and end of what follows each credential's name, in quotes or up to the next blank.

    A value can hold names itself, as in a line of JSON: it counts as a whole, and
    each name in it has what stands before the next one as its value.  So the values
    of a text are never much longer than the text.
    """
    names = [name.span() for name in NAME.finditer(text)]
    plain_end = covered = 0
    for (_, start), (following, _) in zip(names, [*names[1:], (len(text), 0)]):
        if quoted := QUOTED.match(text, start):
            start, end = start + 1, quoted.end() - 1
        else:
            if start >= plain_end:
                plain_end = VALUE_END.search(text, start).start()
            end = plain_end
        if end <= covered:
            end = min(end, following)
        covered = max(covered, end)
        yield start, end if quoted and end == quoted.end() - 1 else start + len(text[start:end].rstrip(CLOSING))


def candidate_spans(text: bytes) -> list[tuple[int, int]]:
    """Start and end of each candidate: long runs, without the name where one has the form name=value, and named values."""
    spans = {(start, end) for start, end in named_values(text) if end > start}
    for run in CANDIDATE.finditer(text):
        for part in PART.finditer(text, *run.span()):
            if part.start() > run.start() or part.end() == run.end() or CANDIDATE.fullmatch(part[0]):
                spans.add(part.span())
    return sorted(spans)


def find_candidates(documents: DataFrame, path: str) -> DataFrame:
    """Every candidate of the whole texts: ``doc_id``, ``path``, ``start`` (byte), ``candidate`` and its context."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, rows, found = 0, [], []
            for texts in text_chunks(batch.column(2)):
                for text in texts:
                    for start, end in candidate_spans(text):
                        near = text[max(0, start - CONTEXT_BYTES) : start], text[end : end + CONTEXT_BYTES]
                        rows.append(row)
                        found.append((start, text[start:end].decode(errors="replace"), *(part.decode(errors="ignore") for part in near)))
                    row += 1
            starts, *strings = zip(*found) if found else ((), (), (), ())
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), batch.column(1).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(starts, pa.int64()), *(pa.array(part, pa.string()) for part in strings)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "path", "start", "candidate", "before", "after"])

    texts = documents.select("doc_id", F.col(path).cast("string").alias("path"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, path string, start bigint, candidate string, before string, after string"
    return texts.mapInArrow(scan, schema)


def frequent_words(findings: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The words of four letters or more that stand next to findings most often."""
    near = F.lower(F.concat_ws(" ", "before", "after"))
    words = findings.select(F.explode(F.regexp_extract_all(near, F.lit(r"(\p{L}{4,})"))).alias("word"))
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count)
    return [row["word"] for row in top.collect()]


def describe(words: list[str]) -> Column:
    """The features of a finding as an array, from its columns."""
    known = re.compile("|".join(map(re.escape, sorted(words, key=len, reverse=True))) or r"(?!)")

    def bucket(text: str) -> int:
        return zlib.crc32(text.lower().encode()) % WORD_BUCKETS

    def features(candidate: str, before: str, after: str, path: str | None) -> np.ndarray:
        codes = np.frombuffer(candidate.encode(), dtype=np.uint8)
        kinds = np.select([codes < 58, codes < 91, codes > 96], [0, 1, 2], 3)
        moves = np.bincount(kinds[:-1] * 4 + kinds[1:], minlength=16) / len(codes)
        covered = sum(map(len, known.findall(candidate.lower()))) / len(codes)
        left, right = re.findall(r"\w+", before)[-1:], re.findall(r"\w+", after)[:1]
        places = np.zeros(3 * WORD_BUCKETS)
        for i, part in enumerate((left, right, [path or ""])):
            places[i * WORD_BUCKETS + bucket(part[0] if part else "")] = 1
        plain = [len(codes), len(set(candidate)) / len(codes), covered, before.rstrip("\"' ").endswith(("=", ":"))]
        return np.concatenate([plain, moves, places])

    @F.arrow_udf("array<double>")
    def apply(candidate: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (candidate, before, after, path)))
        return pa.array([features(*row) for row in rows], pa.list_(pa.float64()))

    return apply("candidate", "before", "after", "path")


def label_clear_findings(findings: DataFrame) -> DataFrame:
    """Labelled findings where no reviewed ones exist; ``is_secret`` is null where neither kind is clear.

    Secrets have a widespread credential format, or follow a credential's name and a
    sign and mix letters with digits or cases as no word does.  Numbers and plain words without these are none.
    """
    announced, candidate = F.col("before").rlike(ANNOUNCED), F.col("candidate")
    mixed = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]") | candidate.rlike("[A-Z][a-z][A-Z].*[A-Z][a-z][A-Z]")
    false = ~announced & (candidate.rlike(NUMBER) | candidate.rlike(WORDS))
    label = F.when(candidate.rlike(KNOWN_FORMATS) | (announced & mixed), 1).when(false, 0)
    return findings.withColumn("is_secret", label)


def fit_forest(sample: DataFrame) -> RandomForestClassificationModel | None:
    """A forest of labelled findings with their ``features``; None with too few of a kind to learn from."""
    kinds = {row["is_secret"]: row["count"] for row in sample.groupBy("is_secret").count().collect()}
    if min(kinds.get(0, 0), kinds.get(1, 0)) < LEAST_PER_CLASS:
        return None
    # Both kinds weigh the same, so that a few secrets are not outvoted by many false findings.
    weight = F.when(F.col("is_secret") == 1, max(kinds.values()) / kinds[1]).otherwise(max(kinds.values()) / kinds[0])
    forest = RandomForestClassifier(
        labelCol="is_secret", weightCol="weight", numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=7
    )
    return forest.fit(sample.withColumn("weight", weight))


def scan_secrets(
    documents: DataFrame, labelled: DataFrame | None = None, path: str = "source", per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Find credentials in whole texts, without the false findings.

    Reads ``doc_id``, ``text`` and the column named by ``path``.  ``labelled``
    has reviewed findings in the columns of ``find_candidates`` and ``is_secret``
    (0 or 1), of which at most ``per_class`` of each kind are learned; by default
    the clear findings serve as such.  Two forests learn from one half of them each,
    parted by the candidate, and a finding is judged by the forest of the other
    half: never by one that has seen it or a copy of it.  Returns one row per
    candidate: ``doc_id``, ``start`` and ``length`` in bytes, ``sha256`` of the
    candidate (never the secret itself), ``score`` and ``is_secret``, true from a
    score of 0.5.  Null and empty texts have no rows; repeated rows are judged
    alike.  A half with fewer than ``LEAST_PER_CLASS`` labels of a kind teaches
    nothing: all findings but clearly false ones stay.
    """
    half = F.pmod(F.xxhash64("candidate"), F.lit(HALVES))
    findings = stored(label_clear_findings(find_candidates(documents, path)).withColumnRenamed("is_secret", "clear"), "findings")
    labelled = findings.withColumnRenamed("clear", "is_secret") if labelled is None else labelled
    sample = sample_per_class(labelled.where("is_secret is not null"), "is_secret", "doc_id", per_class, "start", "candidate")
    vector = array_to_vector(describe(frequent_words(findings))).alias("features")
    sample = stored(sample.select("is_secret", half.alias("half"), vector), "labelled")
    judged = []
    for own in range(HALVES):
        model, rows = fit_forest(sample.where(F.col("half") != own)), findings.where(half == own)
        if model is None:
            judged.append(rows.withColumn("score", F.coalesce(F.col("clear").cast("double"), F.lit(1.0))))
        else:
            scored = model.transform(rows.withColumn("features", vector))
            judged.append(scored.select(*findings.columns, vector_to_array("probability")[1].alias("score")))
    return reduce(DataFrame.unionByName, judged).select(
        "doc_id",
        "start",
        F.octet_length("candidate").alias("length"),
        F.sha2("candidate", 256).alias("sha256"),
        "score",
        (F.col("score") >= 0.5).alias("is_secret"),
    )
