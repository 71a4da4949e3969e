import math
import random

import numpy as np

from threadlens.operators import classify, forest
from threadlens.operators.features import MODEL_FEATURES

SPLIT_SCHEMA = "id string, split string, code int, month int, hour int, day int, score bigint"
SPLIT_SCHEMA_COLUMNS = ["id", "split", "code", "month", "hour", "day", "score"]


def _brute_knn(rows, k):
    train = [r for r in rows if r[1] == "train"]

    def feats(r):
        return r[2:6]

    lo = [min(feats(r)[i] for r in train) for i in range(4)]
    hi = [max(feats(r)[i] for r in train) for i in range(4)]
    width = [(h - l) or 1 for l, h in zip(lo, hi)]
    out = {}
    for q in rows:
        d = []
        for t in train:
            dist = sum(((feats(q)[i] - feats(t)[i]) / width[i]) ** 2 for i in range(4))
            d.append((round(dist, 9), t[0], t[6]))
        d.sort()
        votes = {}
        for _, _, s in d[:k]:
            votes[s] = votes.get(s, 0) + 1
        best = max(votes.values())
        out[(q[0], q[1])] = min(s for s, v in votes.items() if v == best)
    return out


def _random_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        split = "train" if rnd.random() < 0.6 else "valid"
        rows.append((f"p{i:04d}", split, rnd.randint(0, 3), rnd.randint(1, 12), rnd.randint(0, 23), rnd.randint(1, 7), rnd.choice([1, 1, 2, 3, 5, 8])))
    return rows


def test_knn_matches_brute_force(spark):
    rows = _random_rows(300, 5)
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    for k in (1, 5, 62):
        got = {(r.id, r.split): r.prediction for r in classify.knn_predict(df, k).collect()}
        assert got == _brute_knn(rows, k)


def test_knn_known_answer(spark):
    rows = [("a", "train", 0, 1, 1, 1, 7), ("b", "train", 2, 1, 1, 1, 3), ("c", "train", 9, 1, 1, 1, 7), ("q", "valid", 1, 1, 1, 1, 0)]
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    def pred(k):
        return {r.id: r.prediction for r in classify.knn_predict(df, k).collect()}["q"]

    assert pred(2) == 3
    assert pred(3) == 7


def test_knn_dense_vector_and_fewer_rows_than_k(spark):
    rows = [(f"t{i}", "train", 1, 1, 1, 1, i % 3) for i in range(100)] + [("v", "valid", 1, 1, 1, 2, 0)]
    rows += [("far", "train", 3, 12, 23, 7, 9)]
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    got = {(r.id, r.split): r.prediction for r in classify.knn_predict(df, 62).collect()}
    assert got == _brute_knn(rows, 62)
    assert {r.prediction for r in classify.knn_predict(df, 500).collect()} == {0}


def test_naive_bayes_known_answer(spark):
    rows = [("a", "train", 0, 1, 1, 1, 5), ("b", "train", 2, 1, 1, 1, 5), ("c", "train", 10, 1, 1, 1, 9), ("d", "train", 14, 1, 1, 1, 9)]
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    model, classes = classify.gaussian_nb_fit(df.where("split = 'train'"), ["code"])
    assert {r.label: r.score for r in classes.collect()} == {0: 5, 1: 9}
    assert math.isclose(model.sigma[0, 0], 1.00000003275, rel_tol=1e-12)
    assert math.isclose(model.sigma[1, 0], 4.00000003275, rel_tol=1e-12)
    got = {r.id: r.prediction for r in classify.naive_bayes_predict(df, ["code"]).collect()}
    assert got == {"a": 5, "b": 5, "c": 9, "d": 9}


def test_naive_bayes_matches_numpy(spark):
    rows = _random_rows(400, 9)
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    got = {(r.id, r.split): r.prediction for r in classify.naive_bayes_predict(df).collect()}
    train = [r for r in rows if r[1] == "train"]
    x = np.array([r[2:6] for r in train], dtype=float)
    y = np.array([r[6] for r in train])
    eps = 1e-9 * x.var(axis=0).max()
    classes = sorted(set(y))
    for r in rows:
        q = np.array(r[2:6], dtype=float)
        best, best_s = None, None
        for c in classes:
            xc = x[y == c]
            mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
            jll = math.log(len(xc) / len(x)) - 0.5 * np.log(2 * np.pi * var).sum() - 0.5 * (((q - mu) ** 2) / var).sum()
            if best is None or jll > best + 1e-12:
                best, best_s = jll, c
        assert got[(r[0], r[1])] == best_s


def test_random_forest_learns_separable_data(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        code = rnd.randint(0, 3)
        rows.append((f"r{i}", "train" if i % 2 else "valid", code, rnd.randint(1, 12), rnd.randint(0, 23), rnd.randint(1, 7), 10 * code))
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    acc = {r.split: r.acc for r in classify.accuracy(classify.random_forest_predict(df, num_trees=11, seed=3)).collect()}
    assert acc["train"] > 0.95 and acc["valid"] > 0.95


def test_accuracy_counts_halves(spark):
    df = spark.createDataFrame([("a", "train", 1, 1), ("b", "train", 1, 2), ("c", "valid", 3, 3)], "id string, split string, score long, prediction long")
    got = {r.split: (r.n, r.acc) for r in classify.accuracy(df).collect()}
    assert got == {"train": (2, 0.5), "valid": (1, 1.0)}


def test_random_forest_takes_many_classes(spark):
    rows = [(f"r{i}", "train" if i % 3 else "valid", i % 5, i % 12 + 1, i % 24, i % 7 + 1, 1000 + i % 150) for i in range(900)]
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    out = classify.random_forest_predict(df, num_trees=3, seed=1)
    assert out.count() == 900
    assert {r.prediction for r in out.collect()} <= {r[6] for r in rows if r[1] == "train"}


def test_knn_search_grows_until_it_matches_brute_force(spark):
    rows = _random_rows(400, 21)
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    for k in (3, 62):
        got = {(r.id, r.split): r.prediction for r in classify.knn_predict(df, k).collect()}
        assert got == _brute_knn(rows, k)


def test_knn_never_broadcasts_the_cells_around_the_queries(spark, tmp_path, monkeypatch):
    # Spark knows how small a stored file is, but not how many cells each of its rows will look into.
    spark.createDataFrame(_random_rows(400, 3), SPLIT_SCHEMA).write.parquet(str(tmp_path / "split"))
    plans, store = [], classify.materialize

    def stored(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows)

    monkeypatch.setattr(classify, "materialize", stored)
    assert classify.knn_predict(spark.read.parquet(str(tmp_path / "split")), 5).count() == 400
    searches = [plan for plan in plans if "Generate explode" in plan]
    assert searches and not any("BroadcastExchange" in plan for plan in searches)


def test_knn_with_millions_of_communities(spark):
    rows = [(f"c{i}", "train", code, 1 + i % 12, i % 24, 1 + i % 7, i) for i, code in enumerate(range(0, 3_160_000, 79_000))]
    rows += [("near", "valid", 1_580_010, 9, 20, 7, 0), ("far", "valid", 3_159_999, 1, 0, 1, 0)]
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    got = {(r.id, r.split): r.prediction for r in classify.knn_predict(df, 1).collect()}
    assert got == _brute_knn(rows, 1)


def test_knn_and_naive_bayes_on_table_rows(spark, sf01):
    from threadlens.operators.joins import materialize
    from threadlens.plans import models

    split = materialize(models.train_valid_split(spark, sf01))
    rows = [(r.id, r.split, r.code, r.month, r.hour, r.day, r.score) for r in split.collect()]
    got = {(r.id, r.split): r.prediction for r in classify.knn_predict(split.select(*SPLIT_SCHEMA_COLUMNS), 62).collect()}
    assert got == _brute_knn(rows, 62)


def test_classifiers_are_compared_stored_and_applied_to_the_next_year(spark, odd):
    from threadlens.plans import models
    from threadlens.sources.tables import read_table

    split = models.materialize(models.train_valid_split(spark, odd, seed=7))
    compared = {row["model"]: row for row in models.compare_classifiers(spark, odd, seed=7).collect()}
    assert set(compared) == set(models.CLASSIFIERS)
    for name, predict in (("knn", classify.knn_predict), ("naive_bayes", classify.naive_bayes_predict)):
        shares = {row["split"]: row["acc"] for row in classify.accuracy(predict(split)).collect()}
        assert (compared[name]["train_accuracy"], compared[name]["valid_accuracy"]) == (shares["train"], shares["valid"])

    rows = models.predict_next_year_scores(spark, odd, seed=7).collect()
    best = max(models.CLASSIFIERS, key=lambda name: compared[name]["valid_accuracy"])
    scores = {row["score"] for row in read_table(spark, odd, "submissions").where("year = 2021").select("score").collect()}
    assert rows and {row["model"] for row in rows} == {best}
    assert {row["prediction"] for row in rows} <= scores | {None}
    known = {row["subreddit"] for row in models.community_codes(spark, odd).collect()}
    assert all((row["prediction"] is None) == (row["subreddit"] not in known) for row in rows)


def test_forest_cut_by_spark_and_by_tasks_finds_the_same_classes(spark):
    rnd = random.Random(4)
    rows = []
    for i in range(3000):
        code = rnd.randint(0, 7)
        rows.append((f"r{i}", "train" if i % 2 else "valid", code, rnd.randint(1, 12), rnd.randint(0, 23), rnd.randint(1, 7), 100 * code))
    df = spark.createDataFrame(rows, SPLIT_SCHEMA)
    train = df.where("split = 'train'")
    for branch_rows in (600, 50_000):
        nodes = forest.fit_forest(train, MODEL_FEATURES, 11, 30, 26, 3, branch_rows)
        assert (nodes.where("branch = 0").count() > 0) == (branch_rows == 600)
        assert {row["tree"] for row in nodes.select("tree").distinct().collect()} == set(range(11))
        for majority in (True, False):
            found = classify.random_forest_apply(nodes, df, majority=majority)
            assert found.count() == len(rows)
            assert found.where("prediction = score").count() > 0.95 * len(rows)


def test_forest_leaves_list_only_their_own_classes(spark):
    # Every post has a score of its own, so nodes times classes would grow with the square of the posts.
    rows = [(f"r{i}", "train", i % 5, i % 12 + 1, i % 24, i % 7 + 1, i) for i in range(4000)]
    nodes = forest.fit_forest(spark.createDataFrame(rows, SPLIT_SCHEMA), MODEL_FEATURES, 3, 30, 26, 1)
    leaves = nodes.where("feature is null").selectExpr("tree", "size(scores) as classes", "aggregate(shares, 0D, (x, y) -> x + y) as whole").collect()
    assert all(math.isclose(leaf["whole"], 1) for leaf in leaves)
    assert sum(leaf["classes"] for leaf in leaves) <= 3 * len(rows)
    assert len(leaves) > 100
