"""Join helpers: size-checked broadcasts and a salted equi-join for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.config import ensure_checkpoint_dir

# A side with at most this many rows is broadcast; beyond it Spark shuffles both sides.
BROADCAST_ROWS_LIMIT = 200_000
# Rows one task should handle for a single join key before that key is split.
HOT_KEY_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small derived frame with a reliable checkpoint.

    The checkpoint is written under the session's shared checkpoint folder,
    so a lost executor does not force the upstream work to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it to Spark.

    Pass a materialized frame (a scan or a checkpoint): the row count runs
    a job over it.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    spread: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner equi-join that splits keys holding more than ``hot_rows`` rows of ``big``.

    Keys are counted on ``big`` (a map-side combined aggregate).  Rows of a
    hot key are spread over ``ceil(count / hot_rows)`` salts by a hash of the
    ``spread`` columns, and the matching ``small`` rows are copied once per
    salt, so no task receives more than about ``hot_rows`` rows of one key.
    Without hot keys this is a plain join.
    """
    keys = list(on)
    counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(hot_rows))
    hot = materialize(counts.select(*keys, F.ceil(F.col("_rows") / hot_rows).alias("_n")))
    if hot.isEmpty():
        return big.join(small, keys)
    salt_table = broadcast_if_small(hot)
    big_s = big.join(salt_table, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_n").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_n"))
        ).cast("int"),
    ).drop("_n")
    small_s = small.join(salt_table, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)) - 1))
    ).drop("_n")
    return big_s.join(small_s, [*keys, "_salt"]).drop("_salt")
