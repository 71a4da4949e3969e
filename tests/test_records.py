import os

import pytest

from tests.oracle import assert_same
from threadlens.operators import records
from threadlens.plans import records as jobs


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_record_jobs_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(jobs.clean_study_records(spark, folder), jobs.CLEAN_STUDY_RECORDS_SQL, folder)
    assert_same(jobs.honour_deletions(spark, folder), jobs.HONOUR_DELETIONS_SQL, folder)


def test_written_tables_keep_their_fields_and_have_nothing_left_to_wipe(spark, odd, tmp_path):
    once, again, clean = (str(tmp_path / name) for name in ("once", "again", "clean"))
    first = sorted(map(repr, jobs.honour_deletions(spark, odd, once).collect()))
    assert sorted(map(repr, jobs.honour_deletions(spark, once, again).collect())) == first
    jobs.clean_study_records(spark, odd, clean)
    for name in jobs.TABLES:
        source = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        assert spark.read.parquet(os.path.join(once, f"{name}.parquet")).columns == source.columns
        stored = spark.read.parquet(os.path.join(clean, f"{name}.parquet"))
        assert set(source.columns) <= set(stored.columns)
        assert any(entry.startswith("year=") for entry in os.listdir(os.path.join(clean, f"{name}.parquet")))


def test_times_with_a_point_and_zeros_are_read(spark):
    texts = ["1451639622.0", "-5", "12.5", "", None, " 7", "1e3", "7.", "٣"]
    rows = spark.createDataFrame([(text,) for text in texts], "created_utc string").select(records.mended_epoch()).collect()
    assert [row[0] for row in rows] == [1451639622, -5, None, None, None, None, None, None, None]
