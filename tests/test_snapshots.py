import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from threadlens.operators.snapshots import (
    add_sums,
    complete_bases,
    complete_changes,
    latest_by_key,
    read_snapshot,
    read_sums,
    upsert_latest,
)
from threadlens.plans import snapshots as jobs
from threadlens.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_latest_snapshots_match_sql(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    assert_same(jobs.latest_comment_snapshots(spark, folder, str(tmp_path / "c")), jobs.LATEST_COMMENT_SNAPSHOTS_SQL, folder)
    assert_same(
        jobs.latest_submission_snapshots(spark, folder, str(tmp_path / "s")), jobs.LATEST_SUBMISSION_SNAPSHOTS_SQL, folder
    )


def test_upsert_in_any_batch_order(spark, odd, tmp_path):
    comments = read_table(spark, odd, "comments").withColumn("_b", F.pmod(F.xxhash64("retrieved_on", "score"), F.lit(4)))
    want = rows_of([tuple(r) for r in latest_by_key(comments.drop("_b")).collect()])
    for attempt in range(2):
        order = list(range(4))
        random.Random(attempt).shuffle(order)
        table = str(tmp_path / f"t{attempt}")
        for b in order + order[:1]:
            upsert_latest(spark, comments.where(F.col("_b") == b).drop("_b"), table, compact_after=2)
        assert rows_of([tuple(r) for r in read_snapshot(spark, table).collect()]) == want
        assert complete_changes(spark, table) == list(range(5))
        assert complete_bases(spark, table) == [2]


def test_older_crawl_never_replaces(spark, tmp_path):
    schema = "id string, retrieved_on long, score long"
    table = str(tmp_path / "t")
    upsert_latest(spark, spark.createDataFrame([("a", 5, 50), ("b", 1, 10)], schema), table)
    upsert_latest(spark, spark.createDataFrame([("a", 3, 30), ("a", 5, 50), ("b", 2, 20)], schema), table)
    got = sorted(tuple(r) for r in read_snapshot(spark, table).collect())
    assert got == [("a", 5, 50), ("b", 2, 20)]


def test_unfinished_change_set_is_ignored_and_replays_are_harmless(spark, tmp_path):
    schema = "id string, retrieved_on long"
    table = str(tmp_path / "t")
    upsert_latest(spark, spark.createDataFrame([("a", 1)], schema), table, batch_id=0)
    (tmp_path / "t" / "changes" / "batch=000000000001").mkdir(parents=True)
    assert complete_changes(spark, table) == [0]
    upsert_latest(spark, spark.createDataFrame([("a", 2), ("b", 1)], schema), table, batch_id=1)
    upsert_latest(spark, spark.createDataFrame([("a", 2), ("b", 1)], schema), table, batch_id=1)
    assert sorted(tuple(r) for r in read_snapshot(spark, table).collect()) == [("a", 2), ("b", 1)]
    assert complete_changes(spark, table) == [0, 1]


def test_sums_add_up_once_per_batch(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_sums(spark, table, ["key"]) is None
    batches = [[("a", 1)], [("a", 3), ("b", 1)], [("b", 4), ("b", 1)], [(None, 1)]]
    for b in (0, 1, 1, 2, 2, 3):
        add_sums(spark, spark.createDataFrame(batches[b], "key string, n long"), table, ["key"], b, compact_after=1)
    assert complete_bases(spark, table)
    assert {row["key"]: row["n"] for row in read_sums(spark, table, ["key"]).collect()} == {"a": 4, "b": 6, None: 1}
