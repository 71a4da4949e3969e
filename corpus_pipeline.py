"""From raw documents to training tokens, in five stages.

``STAGES`` lists each stage's name and function of ``(spark, docs, folder)``.  A
stage works on all documents that the one before kept.  All but the last return
the columns of ``documents``, whatever other columns there are and however they are
called; ``run`` stores what a stage returns and hands it on.  A null text counts as
empty, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import bpe, exact_dedup, mixing, quality_rules, simhash
from threadlens.llm.common import keep_once, stored
from threadlens.llm.queries import VOCABULARY_FILE
from threadlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them; repeated rows are judged alike."""
    return quality_rules.keep_by_rules(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of identical texts, the one with the largest doc_id, and one of its repeated rows."""
    return keep_once(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and one of its rows with equal texts."""
    groups = simhash.simhash_groups(docs, shingle=4, max_bits=4)
    return keep_once(docs, groups.where("doc_id <=> component_id").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw whole documents until each source has its target share; a document can occur up to three times.

    The rows are written in the order of the mix, so that every file holds all sources
    in their shares.  Texts without words are never drawn; documents without a source
    are a source of their own.
    """
    drawn = mixing.mix_sources(docs).where(F.array_size("places") > 0).groupBy("doc_id").agg(F.max("places").alias("places"))
    drawn = drawn.select(F.col("doc_id").alias("drawn_id"), "places")
    joined = docs.alias("docs").join(drawn.alias("drawn"), F.col("docs.doc_id").eqNullSafe(F.col("drawn.drawn_id")))
    placed = joined.select(F.struct("docs.*").alias("document"), F.explode("drawn.places").alias("place"))
    return placed.orderBy("place", F.xxhash64("document.doc_id")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document and the text that they decode to, one row per input row."""
    return bpe.tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
