"""Score-prediction features: posting-time features, community codes, a seeded
exact-size split and min-max scaling fitted on the training half."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.config import ensure_checkpoint_dir
from threadlens.functions.time import epoch_seconds, iso_weekday, utc_hour

FEATURE_COLUMNS = ["id", "author", "num_comments", "score", "subreddit", "month", "hour", "day"]
FEATURE_SCHEMA = (
    "id string, author string, num_comments bigint, score bigint, subreddit string, "
    "month int, hour int, day int"
)
MODEL_FEATURES = ["code", "month", "hour", "day"]
# Community codes are a short table (one row per community); refuse to broadcast beyond this.
CODES_BROADCAST_LIMIT = 1_000_000
# Hash buckets used to locate the cut of the split without a global sort.
SPLIT_BUCKET_BITS = 16


def training_features(submissions: DataFrame, *more: str) -> DataFrame:
    """One feature row per post row: copied fields plus the UTC posting hour and ISO weekday, and ``more`` columns."""
    e = epoch_seconds("created_utc")
    return submissions.select(
        "id", "author", "num_comments", "score", "subreddit", "month",
        utc_hour(e).alias("hour"), iso_weekday(e).alias("day"), *more,
    )


def model_rows(features: DataFrame) -> DataFrame:
    """Feature rows usable for training: subreddit, month, hour, day and score all present."""
    cond = F.lit(True)
    for c in ("subreddit", "month", "hour", "day", "score"):
        cond = cond & F.col(c).isNotNull()
    return features.where(cond)


def community_codes(rows: DataFrame) -> DataFrame:
    """Each distinct community name with its 0-based position in code-point order.

    The window runs over the distinct names only (one row per community).
    """
    names = rows.select("subreddit").where(F.col("subreddit").isNotNull()).distinct()
    return names.select(
        "subreddit", (F.row_number().over(Window.orderBy("subreddit")) - 1).cast("int").alias("code")
    )


def apply_codes(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``code`` to each row by community name; the code table's size is checked before broadcast."""
    n = codes.limit(CODES_BROADCAST_LIMIT + 1).count()
    table = F.broadcast(codes) if n <= CODES_BROADCAST_LIMIT else codes
    return rows.join(table, "subreddit")


def _lex_less(a: tuple[Column, Column], b: tuple[int, int]) -> Column:
    return (a[0] < F.lit(b[0])) | ((a[0] == F.lit(b[0])) & (a[1] < F.lit(b[1])))


def seeded_split(rows: DataFrame, valid_fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(n * valid_fraction)`` rows 'valid', the rest 'train'.

    Rows are ordered by a seeded 128-bit hash of their content, so the
    assignment does not depend on row order or partitioning, and the first
    ``ceil(n * f)`` rows in that order are 'valid'.  The cut is found without
    a global sort: distinct rows are counted (repeats collapse map-side),
    totals per hash bucket locate the bucket holding the cut, and only that
    bucket is ordered.  Identical rows are interchangeable; if the cut falls
    inside a group of repeats, the group is numbered per partition after a
    reliable checkpoint, and exactly the needed copies become 'valid'.
    """
    cols = rows.columns
    h1 = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    h2 = F.xxhash64(F.lit(seed ^ 0x5DEECE66D), *[F.col(c) for c in reversed(cols)])
    keyed = rows.withColumn("_h1", h1).withColumn("_h2", h2)
    distinct = keyed.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_c"))
    shift = 64 - SPLIT_BUCKET_BITS
    distinct = distinct.withColumn("_b", F.shiftright("_h1", shift) + (1 << (SPLIT_BUCKET_BITS - 1)))
    totals = sorted((r["_b"], r["_t"]) for r in distinct.groupBy("_b").agg(F.sum("_c").alias("_t")).collect())
    n = sum(t for _, t in totals)
    m = math.ceil(n * valid_fraction)
    if m <= 0:
        return rows.withColumn("split", F.lit("train"))
    if m >= n:
        return rows.withColumn("split", F.lit("valid"))
    before = 0
    for bucket, total in totals:
        if before + total >= m:
            break
        before += total
    in_bucket = distinct.where(F.col("_b") == bucket)
    w = Window.orderBy("_h1", "_h2").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = in_bucket.withColumn("_cum", F.sum("_c").over(w) + F.lit(before))
    edge = ranked.where(F.col("_cum") >= m).orderBy("_h1", "_h2").first()
    cut = (edge["_h1"], edge["_h2"])
    needed = m - (edge["_cum"] - edge["_c"])
    key = (F.col("_h1"), F.col("_h2"))
    at_cut = (F.col("_h1") == F.lit(cut[0])) & (F.col("_h2") == F.lit(cut[1]))
    others = keyed.where(~at_cut).withColumn(
        "split", F.when(_lex_less(key, cut), F.lit("valid")).otherwise(F.lit("train"))
    )
    straddle = keyed.where(at_cut)
    if needed >= edge["_c"]:
        straddle = straddle.withColumn("split", F.lit("valid"))
    else:
        straddle = _first_copies_valid(straddle, needed)
    return others.unionByName(straddle).drop("_h1", "_h2")


def _first_copies_valid(copies: DataFrame, needed: int) -> DataFrame:
    """Mark exactly ``needed`` of a group of identical rows 'valid', the rest 'train'."""
    ensure_checkpoint_dir(copies.sparkSession)
    fixed = copies.checkpoint(eager=True)
    counts = dict(
        (r["_p"], r["_n"])
        for r in fixed.groupBy(F.spark_partition_id().alias("_p")).agg(F.count(F.lit(1)).alias("_n")).collect()
    )
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), pid + 1) if offsets else F.lit(0)
    return fixed.withColumn(
        "split", F.when(offset + local < F.lit(needed), F.lit("valid")).otherwise(F.lit("train"))
    )


def train_ranges(split_rows: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each feature over the 'train' rows (one aggregate row)."""
    train = split_rows.where(F.col("split") == "train")
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}_lo"), F.max(f).alias(f"{f}_hi")]
    row = train.agg(*aggs).first()
    return {f: (row[f"{f}_lo"], row[f"{f}_hi"]) for f in features}


def min_max_scale(split_rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add ``<feature>_s`` = (x - lo) / (hi - lo) with the training half's range.

    A constant training column uses a range of 1, so its training rows map
    to 0.  Validation values are not clipped.
    """
    ranges = train_ranges(split_rows, features)
    out = split_rows
    for f in features:
        lo, hi = ranges[f]
        if lo is None:
            out = out.withColumn(f"{f}_s", F.lit(None).cast("double"))
            continue
        width = (hi - lo) or 1
        out = out.withColumn(f"{f}_s", (F.col(f) - F.lit(lo)).cast("double") / F.lit(float(width)))
    return out
