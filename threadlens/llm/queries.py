"""The corpus operators applied to a folder of tables (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.llm import (
    alignment, bpe, exact_dedup, langid, mixing, quality_model, quality_rules, secrets, simhash, substring_dedup, url_filter,
)
from threadlens.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 4-word shingles differ in at most 4 bits."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from character n-grams."""
    return langid.identify_languages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix with the sources' target weights takes from every document."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def found_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in the documents, without false findings."""
    return secrets.scan_secrets(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return bpe.token_digests(bpe.tokenize_documents(read_table(spark, folder, "documents"), vocabulary))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The expected quality grade of every document, learned from the labels."""
    ratings = quality_model.graded_labels(read_table(spark, folder, "labels"))
    return quality_model.rate_quality(read_table(spark, folder, "documents"), ratings)


def identical_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Length and repetition figures of every document, and whether the quality rules keep it."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that start earlier in the corpus."""
    return substring_dedup.kept_digests(substring_dedup.remove_repeats(read_table(spark, folder, "documents")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document.

    Both vocabularies lie in the folder that ``TOKENIZER_DIR`` names.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (VOCABULARY_FILE, PIECE_FILE))
    return alignment.alignment_digests(alignment.align_tokens(read_table(spark, folder, "documents"), *files))
