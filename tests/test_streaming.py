import random

from pyspark.sql import functions as F

from tests.oracle import rows_of
from threadlens.operators import activity, threads
from threadlens.operators.snapshots import latest_by_key, read_snapshot
from threadlens.schemas import COMMENT_SCHEMA
from threadlens.streaming import jobs

FIELDS = COMMENT_SCHEMA.fieldNames()


def _comments(n=900, seed=4):
    """Made-up comment rows: a busy bot, deleted authors, null keys, repeats and later crawls.

    Rows sharing id and retrieved_on are exact copies, as in the real tables.
    """
    rnd = random.Random(seed)
    subs = ["alpha", "Beta", "beta", None]
    rows = []
    for i in range(n):
        author = rnd.choice(["bot", "bot", "bot", "u1", "u2", "[deleted]", None, f"u{rnd.randint(3, 9)}"])
        year = rnd.choice([2019, 2020, 2021, None])
        month = rnd.choice([1, 2, 3, 10, 11, 12, None])
        rec = dict.fromkeys(FIELDS)
        rec.update(
            id=f"c{rnd.randint(0, 600)}", author=author, year=year, month=month,
            subreddit=rnd.choice(subs), score=rnd.choice([None, -1, 0, 3, 7]),
            controversiality=rnd.choice([0, 1, None]), retrieved_on=1000 + i,
            link_id=f"t3_p{rnd.randint(0, 30)}", subreddit_id="t5_x", name="t1_x", parent_id="t3_x",
        )
        rows.append(tuple(rec[f] for f in FIELDS))
    rows += rows[:50]
    return rows


def _land_and_run(spark, tmp_path, start):
    rows = _comments()
    half = len(rows) // 2
    landing = tmp_path / "landing"
    chunks = [rows[i : i + 150] for i in range(0, len(rows), 150)]
    first = [c for c in chunks if rows.index(c[0]) < half]
    for i, chunk in enumerate(chunks):
        if i == len(first):
            stream = jobs.comment_stream(spark, str(landing / "*"), files_per_batch=1)
            start(stream, str(tmp_path), str(tmp_path / "cp")).awaitTermination()
        spark.createDataFrame(chunk, COMMENT_SCHEMA).coalesce(1).write.parquet(str(landing / f"chunk={i:03d}"))
    stream = jobs.comment_stream(spark, str(landing / "*"), files_per_batch=1)
    start(stream, str(tmp_path), str(tmp_path / "cp")).awaitTermination()
    return spark.createDataFrame(rows, COMMENT_SCHEMA)


def _same(a, b):
    assert rows_of([tuple(r) for r in a.collect()]) == rows_of([tuple(r) for r in b.collect()])


def test_stream_extract(spark, tmp_path):
    allow = spark.createDataFrame([("alpha",), ("Beta",)], "subreddit string")
    out = str(tmp_path / "out")
    table = _land_and_run(spark, tmp_path, lambda s, b, cp: jobs.extract_communities_stream(s, allow, out, cp))
    got = spark.read.schema(COMMENT_SCHEMA).json(out)
    _same(got, table.where(F.col("subreddit").isin("alpha", "Beta")))


def test_stream_monthly_counts(spark, tmp_path):
    t = str(tmp_path / "t")
    table = _land_and_run(spark, tmp_path, lambda s, b, cp: jobs.monthly_comment_counts_stream(s, t, cp))
    want = table.dropna(subset=["subreddit", "year", "month"]).groupBy("subreddit", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    _same(jobs.read_monthly_counts(spark, t).select(*want.columns), want)


def test_stream_latest(spark, tmp_path):
    t = str(tmp_path / "t")
    table = _land_and_run(spark, tmp_path, lambda s, b, cp: jobs.latest_snapshots_stream(s, t, cp))
    _same(read_snapshot(spark, t), latest_by_key(table))


def test_stream_top_commenters(spark, tmp_path):
    t = str(tmp_path / "t")
    table = _land_and_run(spark, tmp_path, lambda s, b, cp: jobs.top_commenters_stream(s, t, cp))
    _same(jobs.read_ranking(spark, t, yearly_threshold=20, k=3).select("rank", "author", "total_comments"), activity.top_commenters(table, 20, 3))


def test_stream_quarterly(spark, tmp_path):
    # Made-up posts: two crawls of p1, one post with a null score.
    posts = spark.createDataFrame(
        [(f"p{i}", i * 2, i % 4, r) for i in range(25) for r in ((1, 2) if i == 1 else (1,))]
        + [("p26", None, 3, 1)],
        "id string, score long, num_comments long, retrieved_on long",
    )
    allow = spark.createDataFrame([("alpha",), ("beta",)], "subreddit string")
    t = str(tmp_path / "t")
    table = _land_and_run(spark, tmp_path, lambda s, b, cp: jobs.quarterly_controversy_stream(s, posts, allow, t, cp))
    want = threads.quarterly_controversy(table.where(F.col("subreddit").isin("alpha", "beta")), posts)
    _same(jobs.read_summary(spark, t).select(*want.columns), want)
