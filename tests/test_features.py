import math
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, rows_of
from threadlens.functions.time import epoch_seconds, iso_weekday, utc_hour, utc_timestamp, year_month
from threadlens.operators import features
from threadlens.plans import models


def test_time_parts_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(t,) for t in ["0", "-1", "1609718399", "1609718400", "x", None, "", "1451639622.0"]], "c string")
        e = epoch_seconds("c")
        got = [tuple(r) for r in df.select(utc_hour(e), iso_weekday(e), year_month(utc_timestamp(e))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        (0, 4, "1970-01"), (23, 3, "1969-12"), (23, 7, "2021-01"), (0, 1, "2021-01"),
        (None, None, None), (None, None, None), (None, None, None), (None, None, None),
    ]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_training_features_and_csv_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(models.training_features(spark, folder), models.TRAINING_FEATURES_SQL, folder)
    assert_same(models.features_csv_round_trip(spark, folder), models.TRAINING_FEATURES_SQL, folder)


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up author and community names chosen to stress CSV quoting.
    rows = [
        ("a", "", 1, 2, " spaced ", 1, 0, 1),
        ("b", None, None, None, None, None, None, None),
        ("c", 'quote"d, comma', 3, -4, "line\nbreak", 12, 23, 7),
        ("d", "Ünïcödé 漢字 🙂", 0, 0, "Zeta", 6, 11, 3),
    ]
    df = spark.createDataFrame(rows, features.FEATURE_SCHEMA)
    from threadlens.sources.files import write_csv

    path = str(tmp_path / "f")
    write_csv(df, path, header=True)
    back = models.read_features(spark, path)
    assert back.schema == df.schema
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of(rows)


def test_append_training_year_is_idempotent(spark, sf001, tmp_path):
    from threadlens.sources.tables import read_table

    posts = read_table(spark, sf001, "submissions")
    out = str(tmp_path / "yearly")
    years = sorted(r.year for r in posts.select("year").where("year IS NOT NULL").distinct().collect())
    order = years[::-1] + years[:2]
    for y in order:
        models.append_training_year(spark, posts, y, out)
    got = models.read_yearly_features(spark, out)
    assert_same(got, models.APPEND_TRAINING_YEAR_SQL, sf001)


def test_years_are_replaced_together_in_one_scan(spark, sf001, tmp_path):
    from tests.scans import counted_rows
    from threadlens.sources.tables import read_table

    posts, out = read_table(spark, sf001, "submissions"), str(tmp_path / "yearly")
    models.write_feature_years(posts, out)
    changed, read = counted_rows(posts.where("year <> 2018 and score > 10"))
    models.write_feature_years(changed, out, [2018, 2019, 2020])
    assert read.value == posts.where("year in (2019, 2020) and score > 10").count() or read.value == changed.count()
    rerun = f"SELECT * FROM ({models.APPEND_TRAINING_YEAR_SQL}) WHERE year NOT IN (2018, 2019, 2020) OR year <> 2018 AND score > 10"
    assert_same(models.read_yearly_features(spark, out), rerun, sf001)


def test_community_codes_known_answer(spark):
    rows = spark.createDataFrame([("beta",), ("Zeta",), ("alpha",), ("beta",)], "subreddit string")
    assert sorted(tuple(r) for r in features.community_codes(rows).collect()) == [("Zeta", 0), ("alpha", 1), ("beta", 2)]


def test_community_codes_match_sql(spark, sf01):
    assert_same(models.community_codes(spark, sf01), models.COMMUNITY_CODES_SQL, sf01)


def _split_counts(df):
    return {r.split: r["count"] for r in df.groupBy("split").count().collect()}


def test_split_sizes_and_invariance(spark):
    rows = [(f"id{i}", i % 5, i % 7) for i in range(7)]
    df = spark.createDataFrame(rows, "id string, a int, b int")
    one = features.seeded_split(df, 0.5, 42)
    assert _split_counts(one) == {"train": 3, "valid": 4}
    shuffled = spark.createDataFrame(list(reversed(rows)), "id string, a int, b int").repartition(5)
    two = features.seeded_split(shuffled, 0.5, 42)
    assert rows_of([tuple(r) for r in one.collect()]) == rows_of([tuple(r) for r in two.collect()])
    other = features.seeded_split(df, 0.5, 7)
    assert _split_counts(other) == {"train": 3, "valid": 4}


def test_split_with_many_repeats(spark):
    random.seed(3)
    rows = [("hot", 1, 1)] * 301 + [(f"r{i}", random.randint(0, 3), random.randint(0, 3)) for i in range(200)]
    rows += [("pair", 2, 2)] * 2
    df = spark.createDataFrame(rows, "id string, a int, b int").repartition(7)
    for frac in (0.5, 0.3, 0.9):
        out = features.seeded_split(df, frac, 11)
        counts = _split_counts(out)
        assert counts.get("valid", 0) == math.ceil(len(rows) * frac)
        assert counts.get("valid", 0) + counts.get("train", 0) == len(rows)
        assert rows_of([tuple(r) for r in out.drop("split").collect()]) == rows_of(rows)
        again = features.seeded_split(df.repartition(3), frac, 11)
        assert rows_of([tuple(r) for r in out.collect()]) == rows_of([tuple(r) for r in again.collect()])


def test_min_max_known_answer(spark):
    df = spark.createDataFrame(
        [("a", "train", 2, 5), ("b", "train", 4, 5), ("c", "train", 6, 5), ("d", "valid", 8, 9)],
        "id string, split string, x int, c int",
    )
    got = {r.id: (r.x_s, r.c_s) for r in features.min_max_scale(df, ["x", "c"]).collect()}
    assert got == {"a": (0.0, 0.0), "b": (0.5, 0.0), "c": (1.0, 0.0), "d": (1.5, 4.0)}


def test_split_job_halves(spark, sf01):
    df = models.train_valid_split(spark, sf01)
    n = models.year_model_rows(spark, sf01).count()
    counts = _split_counts(df)
    assert counts["valid"] == math.ceil(n / 2) and counts["train"] == n - math.ceil(n / 2)
    scaled = models.min_max_scaled_features(spark, sf01).where(F.col("split") == "train")
    for c in ("code_s", "month_s", "hour_s", "day_s"):
        lo, hi = scaled.agg(F.min(c), F.max(c)).first()
        assert lo == 0.0 and hi in (0.0, 1.0)


def test_csv_read_matches_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "reordered"
    path.mkdir()
    (path / "part-0.csv").write_text('day,hour,month,subreddit,score,num_comments,author,id\n3,4,5,"x y",-2,,"",p1\n')
    got = models.read_features(spark, str(path)).collect()
    assert [tuple(r) for r in got] == [("p1", "", None, -2, "x y", 5, 4, 3)]
