"""Score classifiers: exact k-nearest neighbours, Gaussian naive Bayes and a random forest.

Features are four small integers (community code, month, hour, weekday), so
rows collapse to distinct feature vectors.  Each distinct vector is scored
once and the predictions are joined back to the rows.  k-NN finds neighbours
by equi-joins on cells of the feature space that grow with the search radius.
Naive Bayes is MLlib's estimator; the forest is a table of nodes (see ``forest``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.features import MODEL_FEATURES, train_ranges
from threadlens.operators.forest import apply_forest, fit_forest
from threadlens.operators.joins import broadcast_if_small, materialize


# ----------------------------------------------------------------------------- k-NN

def integer_distance_weights(ranges: dict[str, tuple[int, int]], features: Sequence[str]) -> list[int]:
    """Integer weights w_i with sum(w_i * dx_i^2) proportional to the squared scaled distance.

    Scaling divides feature i by its training range r_i, so squared scaled
    distance is sum(dx_i^2 / r_i^2); multiplying by lcm(r_i^2) keeps every
    distance an exact integer and ties compare exactly.
    """
    widths = [int((ranges[f][1] - ranges[f][0]) or 1) for f in features]
    lcm = reduce(math.lcm, [w * w for w in widths], 1)
    return [lcm // (w * w) for w in widths]


def _top_rows_per_vector(train: DataFrame, features: Sequence[str], k: int, salts: int = 64) -> DataFrame:
    """The first k training rows of each feature vector by (id, score), in two stages.

    The first stage ranks within (vector, salt) slices so a vector shared by
    very many rows is spread over tasks; the second ranks the survivors.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(salts))
    order = [F.col("id"), F.col("score")]
    first = train.withColumn("_salt", salt).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*features, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    return first.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*features).orderBy(*order))
    ).where(F.col("_r") <= k).select(*features, "id", "score", "_r")


def _near_vectors(
    queries: DataFrame, vectors: DataFrame, weights: list[int], spans: list[int], k: int, feats: list[str]
) -> DataFrame:
    """The training vectors near every query vector, at least enough to hold its k nearest rows.

    Each round cuts the feature space into cells as wide as the search radius,
    so all vectors within the radius lie in the query's cell or one next to
    it, and an equi-join on the cells finds them.  Queries that see k training
    rows within the radius are done: their k nearest rows are among those.  The
    radius doubles for the rest until it covers the whole space.
    """
    q_cols = [f"q_{f}" for f in feats]
    cells = [f"_cell_{f}" for f in feats]
    farthest = sum(w * span**2 for w, span in zip(weights, spans))
    whole = "bigint" if farthest < 1 << 61 else "decimal(38,0)"

    def number(value: int):
        return F.lit(Decimal(value)).cast(whole)

    def reach(radius2: int) -> list[int]:
        return [math.isqrt(radius2 // w) for w in weights]

    vectors = materialize(vectors)
    n_rows = vectors.agg(F.sum("n_v")).first()[0]
    # Start where a box would hold 8 k rows if rows were spread evenly; the ball inside it has about a third of them.
    expected = 8 * k * math.prod(span + 1 for span in spans) / n_rows
    radius2 = min(weights)
    while radius2 < farthest and math.prod(2 * min(h, s) + 1 for h, s in zip(reach(radius2), spans)) < expected:
        radius2 *= 4
    pending, parts = materialize(queries), []
    while not pending.isEmpty():
        around, placed = pending, vectors
        for f, q, cell, half, span in zip(feats, q_cols, cells, reach(radius2), spans):
            width = max(half, 1)
            if half > span:
                around, placed = around.withColumn(cell, F.lit(0)), placed.withColumn(cell, F.lit(0))
                continue
            steps = F.array(*map(F.lit, (-1, 0, 1) if half else (0,)))
            around = around.withColumn(cell, F.explode(steps)).withColumn(cell, F.floor(F.col(q) / width) + F.col(cell))
            placed = placed.withColumn(cell, F.floor(F.col(f) / width))
        gaps = [F.col(q).cast("bigint") - F.col(f) for f, q in zip(feats, q_cols)]
        dist = reduce(lambda x, y: x + y, [number(w) * (gap * gap).cast(whole) for w, gap in zip(weights, gaps)])
        # Every query takes part once per cell around it, far more rows than its size tells; a broadcast would put them all on the driver.
        near = materialize(
            around.join(placed.hint("merge"), cells)
            .withColumn("dist", dist.cast(whole))
            .where(F.col("dist") <= number(min(radius2, farthest)))
            .select(*q_cols, *feats, "dist", "n_v")
        )
        if radius2 >= farthest:
            parts.append(near)
            break
        seen = near.groupBy(*q_cols).agg(F.sum("n_v").alias("_within"))
        done = materialize(seen.where(F.col("_within") >= k).select(*q_cols))
        parts.append(near.join(done, q_cols, "left_semi"))
        pending = materialize(pending.join(done, q_cols, "left_anti"))
        radius2 *= 4
    return reduce(DataFrame.unionByName, parts)


def _spans(rows: DataFrame, feats: list[str]) -> list[int]:
    """Largest possible difference per feature between any two rows."""
    aggs = [F.max(f) - F.min(f) for f in feats]
    row = rows.agg(*aggs).first()
    return [int(v or 0) for v in row]


def knn_predict(split_rows: DataFrame, k: int = 62, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Predict each row's score by majority vote of its k nearest training rows.

    Returns ``id, split, score, prediction`` for every row; see ``knn_apply``.
    """
    train = split_rows.where(F.col("split") == "train")
    if train.isEmpty():
        return _unpredicted(split_rows)
    return knn_apply(train, split_rows, k, features).select("id", "split", "score", "prediction")


def knn_apply(train: DataFrame, rows: DataFrame, k: int = 62, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add the majority vote of the k nearest rows of ``train`` to rows, as ``prediction``.

    Distance is Euclidean over the features scaled to the training range.
    Equal distances at the k-th place go to the smaller id, then the smaller
    score; a tied vote goes to the smallest score; a training row may be its
    own neighbour.
    """
    feats = list(features)
    ranges = train_ranges(train.withColumn("split", F.lit("train")), feats)
    weights = integer_distance_weights(ranges, feats)
    train = train.select("id", "score", *feats)
    tv = train.groupBy(*feats).agg(F.count(F.lit(1)).alias("n_v"))
    q_cols = [f"q_{f}" for f in feats]
    qv = rows.select(*[F.col(f).alias(q) for f, q in zip(feats, q_cols)]).distinct()
    local = _near_vectors(qv, tv, weights, _spans(train.select(*feats).unionByName(rows.select(*feats)), feats), k, feats)
    # Vectors with fewer than k rows nearer to the query take part; where k is passed, only some of the rows at that distance do.
    ordered = Window.partitionBy(*q_cols).orderBy("dist")
    up_to = F.sum("n_v").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    cand = local.withColumn("_cum", up_to).withColumn("_before", up_to - F.sum("n_v").over(ordered.rangeBetween(0, 0)))
    # Stored, because both kinds of votes start from here.
    cand = materialize(cand.where(F.col("_before") < k).select(*q_cols, *feats, "_before", "_cum"))
    full = cand.where(F.col("_cum") <= k)
    edge = cand.where(F.col("_cum") > k).withColumn("_need", F.lit(k) - F.col("_before"))
    hist = train.groupBy(*feats, "score").agg(F.count(F.lit(1)).alias("_votes"))
    full_votes = full.join(hist, feats).select(*q_cols, "score", "_votes")
    edge_vectors = broadcast_if_small(materialize(edge.select(*feats).distinct()))
    tops = _top_rows_per_vector(train.join(edge_vectors, feats, "left_semi"), feats, k)
    edge_rows = edge.join(tops, feats).withColumn(
        "_pick", F.row_number().over(Window.partitionBy(*q_cols).orderBy("id", "score"))
    ).where(F.col("_pick") <= F.col("_need"))
    edge_votes = edge_rows.select(*q_cols, "score", F.lit(1).cast("long").alias("_votes"))
    votes = full_votes.unionByName(edge_votes).groupBy(*q_cols, "score").agg(F.sum("_votes").alias("_v"))
    best = votes.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*q_cols).orderBy(F.desc("_v"), F.asc("score")))
    ).where(F.col("_r") == 1).select(*[F.col(q).alias(f) for q, f in zip(q_cols, feats)], F.col("score").alias("prediction"))
    best = broadcast_if_small(materialize(best))
    return rows.join(best, feats, "left")


# ----------------------------------------------------------------------------- class numbers

def _numbered_classes(train: DataFrame, feats: list[str]) -> tuple[DataFrame, DataFrame]:
    """The distinct training scores with their class numbers (``label``), and the training rows for MLlib.

    Classes are numbered from 0 in ascending order of score.  The label's
    metadata declare their number, so MLlib accepts any number of classes.
    """
    scores = train.select("score").distinct()
    label = (F.row_number().over(Window.orderBy("score")) - 1).cast("double")
    classes = materialize(scores.select("score", label.alias("label")))
    meta = {"ml_attr": {"type": "nominal", "num_vals": classes.count(), "name": "label"}}
    rows = train.join(broadcast_if_small(classes), "score").withColumn("label", F.col("label").alias("label", metadata=meta))
    return classes, VectorAssembler(inputCols=feats, outputCol="features").transform(rows)


def apply_model(
    model: NaiveBayesModel, classes: DataFrame, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add the ``prediction`` of a fitted model to rows; each distinct feature vector is scored once.

    ``classes`` maps the model's class numbers (``label``) to scores.
    """
    feats = list(features)
    vectors = model.transform(VectorAssembler(inputCols=feats, outputCol="features").transform(rows.select(*feats).distinct()))
    votes = vectors.select(*feats, F.col("prediction").alias("vote"))
    best = votes.join(broadcast_if_small(classes), votes["vote"] == classes["label"]).select(
        *feats, F.col("score").cast("long").alias("prediction")
    )
    return rows.join(broadcast_if_small(materialize(best)), feats, "left")


# ----------------------------------------------------------------------------- naive Bayes

def gaussian_nb_fit(train: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> tuple[NaiveBayesModel, DataFrame]:
    """Fit MLlib's Gaussian naive Bayes on the training rows; returns the model and its classes.

    Priors are the class shares of the training rows; per class and feature
    the mean and population variance, plus 1e-9 times the largest feature
    variance over all training rows.
    """
    classes, data = _numbered_classes(train, list(features))
    return NaiveBayes(modelType="gaussian", smoothing=0.0).fit(data), classes


def naive_bayes_predict(split_rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Predict each row's score class with Gaussian naive Bayes fitted on the 'train' rows.

    The class with the largest prior times product of normal densities wins;
    ties go to the smallest score.  Returns ``id, split, score, prediction``.
    """
    train = split_rows.where(F.col("split") == "train")
    if train.isEmpty():
        return _unpredicted(split_rows)
    model, classes = gaussian_nb_fit(train, features)
    return apply_model(model, classes, split_rows, features).select("id", "split", "score", "prediction")


# ----------------------------------------------------------------------------- random forest

def random_forest_fit(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    num_trees: int = 61,
    max_depth: int = 30,
    min_rows_per_leaf: int = 26,
    seed: int = 42,
) -> DataFrame:
    """Fit a random forest on the training rows; returns its nodes (see ``fit_forest``).

    Gini impurity, bootstrap samples, square-root feature subsets per split.
    Every value can part two branches.  The community code enters as a plain
    number.
    """
    return fit_forest(train, features, num_trees, max_depth, min_rows_per_leaf, seed)


def random_forest_apply(
    nodes: DataFrame, rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, majority: bool = False
) -> DataFrame:
    """Add the ``prediction`` of a fitted forest to rows; each distinct feature vector is scored once."""
    feats = list(features)
    best = materialize(apply_forest(nodes, rows.select(*feats).distinct(), feats, majority))
    return rows.join(broadcast_if_small(best), feats, "left")


def random_forest_predict(
    split_rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, majority: bool = False, **settings
) -> DataFrame:
    """Predict each row's score class with a random forest fitted on the 'train' rows.

    With ``majority`` each tree has one vote and the class with the most votes
    wins; otherwise the class with the largest mean share in the leaves
    reached.  ``settings`` go to ``random_forest_fit``.  Without training rows
    predictions are null.
    """
    train = split_rows.where(F.col("split") == "train")
    if train.isEmpty():
        return _unpredicted(split_rows)
    nodes = random_forest_fit(train, features, **settings)
    return random_forest_apply(nodes, split_rows, features, majority).select("id", "split", "score", "prediction")


def _unpredicted(split_rows: DataFrame) -> DataFrame:
    """The rows with null predictions, for a split without training rows."""
    return split_rows.select("id", "split", "score", F.lit(None).cast("long").alias("prediction"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Per split: row count and share of rows whose prediction equals the score."""
    hit = (F.col("prediction") == F.col("score")).cast("double")
    return predictions.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg(F.coalesce(hit, F.lit(0.0))).alias("acc"))
