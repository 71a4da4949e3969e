"""Counts what a job reads and moves, to test that it reads a table once and shuffles no more than it needs."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame


def counted_rows(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a counter that grows with every row each time they are computed."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def shuffled_bytes(df: DataFrame) -> int:
    """Compute the rows and return how many bytes their shuffles wrote."""

    def written(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        own = metric.get().value() if kind == "ShuffleExchangeExec" and metric.isDefined() else 0
        return own + sum(written(node.children().apply(i)) for i in range(node.children().size()))

    df.collect()
    return written(df._jdf.queryExecution().executedPlan())
