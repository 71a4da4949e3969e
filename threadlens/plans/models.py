"""Score-prediction jobs: post features to CSV, community codes, the seeded split,
scaling and three classifiers compared on one year of posts."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.functions.time import epoch_seconds, iso_weekday, utc_hour
from threadlens.operators import classify, features
from threadlens.operators.joins import broadcast_if_small, materialize
from threadlens.sources.files import read_csv, write_csv
from threadlens.sources.tables import read_table

MODEL_YEAR = 2021
CLASSIFIERS = ("knn", "naive_bayes", "random_forest")
YEARLY_FEATURE_SCHEMA = features.FEATURE_SCHEMA + ", year int"


def training_features(spark: SparkSession, folder: str, out: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Post features written as CSV with a header; returns the features."""
    rows = features.training_features(read_table(spark, folder, "submissions"))
    out = out or os.path.join(job_dir(spark, "training_features"), "features")
    write_csv(rows, out, mode=mode, header=True)
    return rows


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a features CSV by header names with the feature types."""
    return read_csv(spark, path, schema=features.FEATURE_SCHEMA, header=True)


def features_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write post features to CSV with a header and read them back, types and nulls intact."""
    out = os.path.join(job_dir(spark, "features_csv_round_trip"), "features")
    training_features(spark, folder, out)
    return read_features(spark, out)


def write_feature_years(submissions: DataFrame, out: str, years: Sequence[int] | None = None) -> None:
    """Write filing years of post features into ``out/year=<year>/`` as CSV with a header, in one scan of the posts.

    ``years`` names the years of this run, by default all that occur.  Only their
    folders are replaced, and only once all rows are written, so a rerun or a
    restart after a stop never adds to a year, while other years stay untouched.
    A named year without rows becomes empty.
    """
    wanted = F.col("year").isNotNull() if years is None else F.col("year").isin(list(years))
    rows = features.training_features(submissions.where(wanted), "year")
    found = Observation("rows per year")
    if years:
        rows = rows.observe(found, *(F.count(F.when(F.col("year") == year, 1)).alias(str(year)) for year in years))
    _write_features(rows.write.partitionBy("year").option("partitionOverwriteMode", "dynamic"), out)
    for year in [year for year in years or [] if not found.get[str(year)]]:
        empty = submissions.sparkSession.createDataFrame([], features.FEATURE_SCHEMA)
        _write_features(empty.write, os.path.join(out, f"year={year}"))


def _write_features(writer: DataFrameWriter, path: str) -> None:
    quoting = {"nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    writer.mode("overwrite").options(header="true", **quoting).csv(path)


def append_training_year(spark: SparkSession, submissions: DataFrame, year: int, out: str) -> None:
    """Add one filing year of post features to ``out``, replacing what it holds of that year."""
    write_feature_years(submissions, out, [year])


def read_yearly_features(spark: SparkSession, out: str) -> DataFrame:
    """Read a yearly features folder; ``year`` comes from the ``year=Y`` folder names."""
    rows = read_csv(spark, out, schema=YEARLY_FEATURE_SCHEMA, header=True)
    return rows.select("id", "author", "num_comments", "score", "subreddit", "year", "month", "hour", "day")


def append_training_years(
    spark: SparkSession, folder: str, out: str | None = None, years: list[int] | None = None
) -> DataFrame:
    """Add every filing year of post features to a CSV folder, or only ``years``; returns the folder."""
    out = out or os.path.join(job_dir(spark, "append_training_year"), "features")
    write_feature_years(read_table(spark, folder, "submissions"), out, years)
    return read_yearly_features(spark, out)


def year_model_rows(spark: SparkSession, folder: str, year: int = MODEL_YEAR) -> DataFrame:
    """Feature rows of one filing year usable for training."""
    posts = read_table(spark, folder, "submissions").where(F.col("year") == year)
    return features.model_rows(features.training_features(posts))


def community_codes(spark: SparkSession, folder: str, year: int = MODEL_YEAR) -> DataFrame:
    """Community names of one year's model rows with their 0-based code-point positions."""
    return features.community_codes(year_model_rows(spark, folder, year))


def _split(rows: DataFrame, valid_fraction: float, seed: int) -> DataFrame:
    coded = features.apply_codes(rows, features.community_codes(rows))
    return features.seeded_split(coded, valid_fraction, seed)


def train_valid_split(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """One year's model rows split into training and validation halves, reproducibly for a seed."""
    # The split looks at its rows several times, so they are stored first.
    rows = _split(materialize(year_model_rows(spark, folder, year)), valid_fraction, seed)
    return rows.select("id", "subreddit", "code", "month", "hour", "day", "score", "split")


def min_max_scaled_features(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """The four features scaled to the training half's range."""
    scaled = features.min_max_scale(materialize(train_valid_split(spark, folder, year, valid_fraction, seed)))
    return scaled.select("id", "split", "code_s", "month_s", "hour_s", "day_s", "score")


def knn_score_classes(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42, k: int = 62
) -> DataFrame:
    """Score class of each post by majority vote of its k nearest training posts."""
    return classify.knn_predict(materialize(train_valid_split(spark, folder, year, valid_fraction, seed)), k)


def naive_bayes_scores(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Score class of each post from Gaussian naive Bayes on the unscaled features."""
    return classify.naive_bayes_predict(materialize(train_valid_split(spark, folder, year, valid_fraction, seed)))


def random_forest_scores(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Score class of each post from a random forest on the unscaled features."""
    split = materialize(train_valid_split(spark, folder, year, valid_fraction, seed))
    return classify.random_forest_predict(split, seed=seed, majority=True)


def train_classifiers(
    spark: SparkSession, folder: str, out: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42
) -> None:
    """Fit the three classifiers on one year's features and store them under ``out``.

    The features are read from their CSV.  The community codes are fitted on
    all rows before the split, which is stored once so that all models see the
    same halves; k-NN has no other model than the training half itself.
    """
    posts = read_table(spark, folder, "submissions").where(F.col("year") == year)
    csv_path = os.path.join(out, "features")
    write_csv(features.training_features(posts), csv_path, mode="overwrite", header=True)
    rows = features.model_rows(read_features(spark, csv_path))
    features.community_codes(rows).write.mode("overwrite").parquet(os.path.join(out, "codes"))
    coded = features.apply_codes(rows, spark.read.parquet(os.path.join(out, "codes")))
    features.seeded_split(coded, valid_fraction, seed).write.mode("overwrite").parquet(os.path.join(out, "split"))
    train = spark.read.parquet(os.path.join(out, "split")).where(F.col("split") == "train")
    if train.isEmpty():
        return
    model, classes = classify.gaussian_nb_fit(train)
    model.write().overwrite().save(os.path.join(out, "naive_bayes", "model"))
    classes.write.mode("overwrite").parquet(os.path.join(out, "naive_bayes", "classes"))
    nodes = classify.random_forest_fit(train, seed=seed)
    nodes.write.mode("overwrite").parquet(os.path.join(out, "random_forest", "nodes"))


def apply_stored(spark: SparkSession, out: str, name: str, rows: DataFrame, k: int = 62) -> DataFrame:
    """Add the ``prediction`` of a classifier that ``train_classifiers`` stored to coded feature rows."""
    train = spark.read.parquet(os.path.join(out, "split")).where(F.col("split") == "train")
    if train.isEmpty():
        return rows.withColumn("prediction", F.lit(None).cast("long"))
    if name == "knn":
        return classify.knn_apply(train, rows, k)
    if name == "random_forest":
        return classify.random_forest_apply(spark.read.parquet(os.path.join(out, name, "nodes")), rows, majority=True)
    classes = spark.read.parquet(os.path.join(out, name, "classes"))
    return classify.apply_model(NaiveBayesModel.load(os.path.join(out, name, "model")), classes, rows)


def _accuracies(spark: SparkSession, out: str, k: int) -> DataFrame:
    split_rows = spark.read.parquet(os.path.join(out, "split"))

    def of(half: str, figure: str):
        return F.max(F.when(F.col("split") == half, F.col(figure)))

    results = [
        classify.accuracy(apply_stored(spark, out, name, split_rows, k)).agg(
            F.lit(name).alias("model"),
            F.coalesce(of("train", "n"), F.lit(0)).cast("long").alias("n_train"),
            F.coalesce(of("valid", "n"), F.lit(0)).cast("long").alias("n_valid"),
            of("train", "acc").alias("train_accuracy"),
            of("valid", "acc").alias("valid_accuracy"),
        )
        for name in CLASSIFIERS
    ]
    return reduce(DataFrame.unionByName, results)


def compare_classifiers(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42, k: int = 62
) -> DataFrame:
    """Training and validation accuracy of k-NN, naive Bayes and a random forest on one year's posts."""
    out = job_dir(spark, "compare_classifiers")
    train_classifiers(spark, folder, out, year, valid_fraction, seed)
    return _accuracies(spark, out, k)


def predict_next_year_scores(
    spark: SparkSession, folder: str, year: int = MODEL_YEAR, valid_fraction: float = 0.5, seed: int = 42, k: int = 62
) -> DataFrame:
    """Score classes of the posts of the year after ``year``, by the classifier that did best on ``year``.

    The stored model with the highest validation accuracy is read back with its
    community codes.  Posts of communities without a code have a null
    prediction, and posts without a community, month or posting time no row.
    """
    out = job_dir(spark, "predict_next_year_scores")
    train_classifiers(spark, folder, out, year, valid_fraction, seed)
    accuracies = {row["model"]: row["valid_accuracy"] or 0.0 for row in _accuracies(spark, out, k).collect()}
    best = max(CLASSIFIERS, key=accuracies.get)
    e = epoch_seconds("created_utc")
    posts = read_table(spark, folder, "submissions").where(F.col("year") == year + 1).select(
        "id", "retrieved_on", "subreddit", "month", utc_hour(e).alias("hour"), iso_weekday(e).alias("day"), "score"
    ).dropna(subset=["subreddit", "month", "hour", "day"])
    codes = spark.read.parquet(os.path.join(out, "codes"))
    coded = materialize(posts.join(broadcast_if_small(codes), "subreddit", "left"))
    vectors = coded.select(*features.MODEL_FEATURES).where("code is not null").distinct()
    predicted = apply_stored(spark, out, best, vectors, k)
    return coded.join(predicted, features.MODEL_FEATURES, "left").select(
        "id", "retrieved_on", "subreddit", "month", "hour", "day", "score", F.lit(best).alias("model"), "prediction"
    )


TRAINING_FEATURES_SQL = """
SELECT id, author, num_comments, score, subreddit, month,
       CAST(hour(make_timestamp(e * 1000000)) AS INTEGER) AS hour,
       CAST(isodow(make_timestamp(e * 1000000)) AS INTEGER) AS day
FROM (SELECT *, CASE WHEN regexp_full_match(created_utc, '-?[0-9]+')
                     THEN TRY_CAST(created_utc AS BIGINT) END AS e FROM submissions)
"""

APPEND_TRAINING_YEAR_SQL = f"""
SELECT id, author, num_comments, score, subreddit, year, month, hour, day
FROM ({TRAINING_FEATURES_SQL.replace("SELECT id,", "SELECT year, id,", 1)}) WHERE year IS NOT NULL
"""

COMMUNITY_CODES_SQL = f"""
WITH r AS (SELECT * FROM ({TRAINING_FEATURES_SQL.replace("FROM submissions)", "FROM submissions WHERE year = 2021)")})
           WHERE subreddit IS NOT NULL AND month IS NOT NULL AND hour IS NOT NULL
             AND day IS NOT NULL AND score IS NOT NULL)
SELECT subreddit, CAST(row_number() OVER (ORDER BY subreddit COLLATE "C") - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT subreddit FROM r)
"""
