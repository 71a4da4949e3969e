"""Mixing sources to target weights with a low-discrepancy schedule.

The mix has as many words as the corpus and is drawn in blocks.  Each source has
its own block length, so that a small source meets its target as closely as a
large one, and its target gives its number of draws.  Multiples of the golden
ratio, rounded so that each place of the schedule is hit once, spread these draws
so that every stretch of the schedule is close to the target mix.  A source's
draws take the blocks of its shuffled documents in order and start again after
the last.  A document's places in the schedule are its places in the mix: written
in their order, every part of the mix holds all sources in their shares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.common import stored

GOLDEN_RATIO = 0.6180339887498949
WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
SLOTS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096


def source_targets(totals: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source, from one row per source with ``source`` and ``source_size``.

    Sources in order of their code points, null last, take the weights in turn
    and share the words of all sources.  A target stops at ``max_passes`` times
    its source's size; the rest is shared again by weight until none is above.
    Adds ``source_no`` and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    numbered = totals.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    weighed = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_passes))
    # In the order of most / weight, each source is full if sharing what is left would give it too much.
    # The first that isn't full sets the level for all after it, which is also the highest level found.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(everyone) - F.coalesce(
        F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level"))).over(everyone)
    )
    targeted = levelled.withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("most")))
    return targeted.select("source_no", "source", "source_size", "target")


def planned_draws(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Cut each source into at most ``slots`` blocks and plan as many draws as come closest to its target.

    Adds ``block_words``, ``blocks``, and ``draw_from`` and ``draw_to``, the
    source's part of the numbers from 0 to the draws of all sources.
    """
    size, rest = F.col("source_size"), F.col("target") - F.col("passes") * F.col("source_size")
    cut = targets.withColumn("block_words", F.greatest(F.ceil(size / slots), F.lit(1)))
    cut = cut.withColumn("blocks", F.ceil(size / F.col("block_words")))
    cut = cut.withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif(size, F.lit(0))), F.lit(0)))
    draws = F.col("passes") * F.col("blocks") + F.round(rest / F.col("block_words")).cast("bigint")
    ended = F.sum("draws").over(Window.orderBy("source_no"))
    return cut.withColumn("draws", draws).select(
        *targets.columns, "block_words", "blocks", (ended - F.col("draws")).alias("draw_from"), ended.alias("draw_to")
    )


def golden_step(total: int) -> int:
    """The number nearest below the golden part of ``total`` whose multiples, modulo ``total``, hit every number once."""
    step = max(1, int(total * GOLDEN_RATIO))
    while math.gcd(step, total) > 1:
        step -= 1
    return step


def scheduled_blocks(planned: DataFrame, total: int) -> DataFrame:
    """The places of the schedule at which the mix draws each block: ``source_no``, ``block`` and ``places``.

    Each of the ``total`` slots falls into one source's part, and each source gets
    exactly its planned draws.  A slot's rank within its source, modulo the
    source's number of blocks, is its block, so a block has a place per pass at most.
    """
    wide = "decimal(19,0)"
    at = F.col("id").cast(wide) * F.lit(golden_step(total)).cast(wide) % F.lit(max(total, 1)).cast(wide)
    slots = planned.sparkSession.range(total).withColumn("at", at.cast("bigint"))

    def cell(place: str) -> Column:
        return F.floor(F.col(place) / float(max(total, 1)) * CELLS)

    parts = planned.where("draw_to > draw_from").withColumn("cell", F.explode(F.sequence(cell("draw_from"), cell("draw_to"))))
    placed = slots.withColumn("cell", cell("at")).join(parts, "cell").where("at >= draw_from and at < draw_to")
    rank = F.row_number().over(Window.partitionBy("source_no").orderBy("id")) - 1
    return placed.withColumn("block", rank % F.col("blocks")).groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list("id")).alias("places")
    )


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES, slots: int = SLOTS
) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id``, ``text`` and ``source``.  A document's size is its number
    of words (null and blank texts: 0, never taken).  ``slots`` is the largest
    number of blocks of a source; blocks are as short as it allows, and a source
    misses its target by half a block at most.  Returns one row per
    input row: ``doc_id``, ``size``, ``source_size``, ``target`` (words of its
    source in the mix), ``taken`` (words taken, with repeats) and ``places``,
    the places of the schedule that take its first word, for mixes of whole
    documents.  The result depends only on the rows, not on their order or partitions.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    shuffled = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    sizes = documents.select("doc_id", "source", size.alias("size"), shuffled.alias("place"))
    sizes = stored(sizes.withColumn("row", F.monotonically_increasing_id()), "document_sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    planned = stored(planned_draws(targets, slots), "targets")
    draws = scheduled_blocks(planned, planned.agg(F.max("draw_to")).first()[0] or 0)

    # Where each document starts among its source's words: the parts before it, then the documents before it.
    known = sizes.withColumnRenamed("source", "own").join(
        planned.drop("blocks", "draw_from", "draw_to"), F.col("own").eqNullSafe(F.col("source"))
    ).withColumn("part", F.shiftrightunsigned("place", 52))
    parts = known.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part",
        F.coalesce(F.sum("words").over(Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
    )
    within = Window.partitionBy("source_no", "part").orderBy("place", "doc_id", "size", "row")
    before = F.coalesce(F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = known.withColumn("before", before).join(parts, ["source_no", "part"]).withColumn(
        "start", F.col("offset") + F.col("before")
    )
    first = F.floor(F.col("start") / F.col("block_words"))
    last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / F.col("block_words"))
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last))).join(draws, ["source_no", "block"], "left")
    overlap = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("block_words")) - F.greatest(
        "start", F.col("block") * F.col("block_words")
    )
    taken = F.coalesce(F.sum(overlap * F.array_size("places")), F.lit(0))
    starts = F.max(F.when((F.col("block") == first) & (F.col("size") > 0), F.col("places")))
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        taken.alias("taken"), F.coalesce(starts, F.array().cast("array<bigint>")).alias("places")
    ).drop("row")
