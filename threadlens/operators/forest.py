"""A random forest for any number of classes, grown on Spark and kept as a table of nodes.

Training rows collapse to counts per feature vector and score, of which every tree
draws its own sample.  Branches with many counts are cut by Spark, one level of all
trees at a time; once a branch is small, one task grows it to its leaves.  A leaf
lists only the scores that occur in it, so the model grows with the training rows
and never with nodes times classes, and no part of it passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_small, materialize

# Counts of one branch that a single task takes.
BRANCH_ROWS = 50_000
NODE_FIELDS = "feature int, cut double, scores array<bigint>, shares array<double>"
NODE_SCHEMA = f"tree int, branch bigint, node bigint, {NODE_FIELDS}"


def _bootstrap(train: DataFrame, feats: list[str], num_trees: int, seed: int) -> DataFrame:
    """How often (``n``) each tree draws each feature vector (``x``) and score; all start at node 1."""
    counts = train.groupBy(*feats, "score").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions(*feats, "score")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed % (1 << 32), TaskContext.get().partitionId()])
        for batch in batches:
            for tree in range(num_trees):
                drawn = random.poisson(batch.column("n").to_numpy())
                kept = np.flatnonzero(drawn)
                own = batch.take(pa.array(kept))
                columns = [pa.array(np.full(len(kept), tree, dtype=np.int32)), own.column("x"), own.column("score"), pa.array(drawn[kept])]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "x", "score", "n"])

    vectors = counts.select(F.array(*(F.col(f).cast("bigint") for f in feats)).alias("x"), F.col("score").cast("bigint"), "n")
    return vectors.mapInArrow(draw, "tree int, x array<bigint>, score bigint, n bigint").withColumn("node", F.lit(1).cast("bigint"))


def _best_cuts(rows: DataFrame, n_features: int, tried: int, least: int, seed: int) -> DataFrame:
    """The cut of each node with the lowest Gini impurity, among ``tried`` random features that can be cut.

    A cut leaves at least ``least`` rows on both sides; nodes of one class have none.  Sums of squared class counts
    follow from the values at which a class gains rows, so classes that a node lacks
    cost nothing.
    """
    node = ["tree", "node", "feature"]
    values = rows.select("tree", "node", "score", "n", F.posexplode("x").alias("feature", "value"))
    values = values.groupBy(*node, "score", "value").agg(F.sum("n").cast("double").alias("n"))
    of_class = Window.partitionBy(*node, "score")
    up_to, total = F.sum("n").over(of_class.orderBy("value")), F.sum("n").over(of_class)
    steps = values.withColumn("low", up_to).withColumn("high", total - F.col("low")).groupBy(*node, "value").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (2 * F.col("low") - F.col("n"))).alias("gained"),
        F.sum(F.col("n") * (2 * F.col("high") + F.col("n"))).alias("lost"),
    )
    whole = Window.partitionBy(*node)
    ordered = whole.orderBy("value")
    below = ordered.rowsBetween(Window.unboundedPreceding, 0)
    cuts = steps.select(
        *node, ((F.col("value") + F.lead("value").over(ordered)) / 2).alias("cut"),
        F.sum("n").over(below).alias("n_low"), (F.sum("n").over(whole) - F.sum("n").over(below)).alias("n_high"),
        F.sum("gained").over(below).alias("low"), (F.sum("lost").over(whole) - F.sum("lost").over(below)).alias("high"),
        (F.sum("lost").over(whole) < F.pow(F.sum("n").over(whole), F.lit(2))).alias("mixed"),
    ).where(F.col("mixed") & (F.col("n_low") >= least) & (F.col("n_high") >= least) & F.col("cut").isNotNull())
    purity = F.col("low") / F.col("n_low") + F.col("high") / F.col("n_high")
    best = cuts.groupBy(*node).agg(F.max(F.struct(purity.alias("purity"), "cut")).alias("best"))
    turn = F.pmod(F.col("feature") - F.col("tree"), F.lit(n_features))
    drawn = Window.partitionBy("tree", "node").orderBy(F.xxhash64(F.lit(seed), F.floor(F.col("tree") / n_features), "node", turn))
    best = best.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= tried)
    chosen = F.max(F.struct("best.purity", "feature", "best.cut"))
    return best.groupBy("tree", "node").agg(chosen.alias("best")).select("tree", "node", "best.feature", "best.cut")


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move rows (``tree``, ``node``, ``x``) one level down where their node has a cut: node i has the children 2i and 2i + 1."""
    above = F.element_at("x", F.col("feature") + 1) > F.col("cut")
    child = F.when(F.col("feature").isNull(), F.col("node")).otherwise(2 * F.col("node") + above.cast("bigint"))
    return rows.join(broadcast_if_small(cuts), ["tree", "node"], "left").withColumn("node", child).drop("feature", "cut")


def _running(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums within runs that begin where ``starts`` is true, and the total of each value's run."""
    sums, first = np.cumsum(values), np.flatnonzero(starts)
    run = np.cumsum(starts) - 1
    before = sums[first] - values[first]
    return sums - before[run], (np.append(before[1:], sums[-1]) - before)[run]


def _changes(*keys: np.ndarray) -> np.ndarray:
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _cut_nodes(x: np.ndarray, classes: np.ndarray, n: np.ndarray, nodes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The best cut of every node (numbered from 0) by one feature, and its purity; -inf where none is possible."""
    purity, cut = np.full(nodes.max() + 1, -np.inf), np.zeros(nodes.max() + 1)
    values, value = np.unique(x, return_inverse=True)
    order = np.argsort((nodes * (classes.max() + 1) + classes) * len(values) + value)
    low, total = _running(n[order], _changes(nodes[order], classes[order]))
    gained, lost = np.empty_like(n), np.empty_like(n)
    gained[order], lost[order] = n[order] * (2 * low - n[order]), n[order] * (2 * (total - low) + n[order])
    order = np.argsort(nodes * len(values) + value)
    node, value = nodes[order], value[order]
    starts = _changes(node)
    (n_low, n_all), (low, _), (lost_low, lost_all) = (_running(part[order], starts) for part in (n, gained, lost))
    last = np.flatnonzero((node[1:] == node[:-1]) & (value[1:] != value[:-1]))
    last = last[(n_low[last] >= least) & (n_all[last] - n_low[last] >= least)]
    found = low[last] / n_low[last] + (lost_all - lost_low)[last] / (n_all - n_low)[last]
    ranked = last[np.lexsort((found, node[last]))]
    np.maximum.at(purity, node[last], found)
    cut[node[ranked]] = (values[value[ranked]] + values[value[ranked + 1]]) / 2
    return purity, cut


def grow_branch(
    x: np.ndarray, scores: np.ndarray, n: np.ndarray, tree: int, root: int, tried: int, least: int, max_depth: int, seed: int
) -> Iterator[tuple[int, int | None, float | None, list[int] | None, list[float] | None]]:
    """Grow the branch below node ``root`` level by level; gives its nodes as ``node`` and ``NODE_FIELDS``."""
    names, classes = np.unique(scores, return_inverse=True)
    random = np.random.default_rng([seed % (1 << 32), root, tree // x.shape[1]])
    n, at = n.astype(np.float64), np.full(len(n), root, dtype=np.int64)
    while len(at):
        ids, nodes = np.unique(at, return_inverse=True)
        purity = np.full((x.shape[1], len(ids)), -np.inf)
        cuts = np.zeros(purity.shape)
        if int(ids[0]).bit_length() <= max_depth:
            for feature in range(x.shape[1]):
                purity[feature], cuts[feature] = _cut_nodes(x[:, feature], classes, n, nodes, least)
        places = np.roll(random.random(purity.shape), tree, axis=0)
        drawn = np.where(np.isfinite(purity), places, 2).argsort(axis=0).argsort(axis=0) < tried
        best = np.where(drawn, purity, -np.inf).argmax(axis=0)
        each = np.arange(len(ids))
        order = np.argsort(nodes * len(names) + classes)
        firsts = np.flatnonzero(_changes(nodes[order], classes[order]))
        owner, own, rows = nodes[order][firsts], classes[order][firsts], np.add.reduceat(n[order], firsts)
        sizes = np.bincount(owner, rows)
        inner = np.isfinite(purity[best, each]) & (np.bincount(owner) > 1)
        for i in np.flatnonzero(inner).tolist():
            yield int(ids[i]), int(best[i]), float(cuts[best[i], i]), None, None
        ranked = np.lexsort((own, -rows, owner))
        bounds = np.searchsorted(owner, np.arange(len(ids) + 1))
        for i in np.flatnonzero(~inner).tolist():
            part = ranked[bounds[i] : bounds[i + 1]]
            yield int(ids[i]), None, None, names[own[part]].tolist(), (rows[part] / sizes[i]).tolist()
        kept = inner[nodes]
        x, classes, n, at, nodes = x[kept], classes[kept], n[kept], at[kept], nodes[kept]
        at = 2 * at + (x[np.arange(len(at)), best[nodes]] > cuts[best[nodes], nodes])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    min_rows_per_leaf: int,
    seed: int,
    branch_rows: int = BRANCH_ROWS,
) -> DataFrame:
    """Grow a forest on rows with integer ``features`` and a ``score``; returns its nodes (``NODE_SCHEMA``).

    Gini impurity, bootstrap samples, and the square root of the number of features
    tried per cut.  The trees take turns, so that as many first cuts try one feature as
    another.  Nodes with a ``feature`` part its values at ``cut``; leaves have
    their ``scores`` with ``shares``, the most frequent first.  ``branch`` is the node
    whose branch one task grew, or 0 for the nodes above those.
    """
    tried = math.ceil(math.sqrt(len(features)))
    rows, above = materialize(_bootstrap(train, list(features), num_trees, seed)), []
    while len(above) < max_depth:
        sizes = rows.groupBy("tree", "node").count()
        large = materialize(sizes.where(F.col("count") > branch_rows).select("tree", "node"))
        if large.isEmpty():
            break
        cuts = materialize(_best_cuts(rows.join(broadcast_if_small(large), ["tree", "node"]), len(features), tried, min_rows_per_leaf, seed))
        if cuts.isEmpty():
            break
        above.append(cuts)
        rows = materialize(_descend(rows, cuts))

    names = [field.split()[0] for field in NODE_SCHEMA.split(", ")]

    def grow(key: tuple[pa.Scalar, ...], branch: pa.Table) -> pa.Table:
        tree, root = (part.as_py() for part in key)
        # Rows arrive in any order; sorted, they give the same branch again.
        x, scores, n = _matrix(branch["x"]), branch["score"].to_numpy(), branch["n"].to_numpy()
        order = np.lexsort((scores, *x.T))
        found = list(zip(*grow_branch(x[order], scores[order], n[order], tree, root, tried, min_rows_per_leaf, max_depth, seed)))
        kinds = (pa.int64(), pa.int32(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.float64()))
        columns = [pa.array(part, kind) for part, kind in zip(found, kinds)]
        keys = [pa.array(np.full(len(found[0]), tree, dtype=np.int32)), pa.array(np.full(len(found[0]), root, dtype=np.int64))]
        return pa.table([*keys, *columns], names)

    nodes = rows.groupBy("tree", "node").applyInArrow(grow, NODE_SCHEMA)
    for cuts in above:
        nodes = nodes.unionByName(cuts.withColumn("branch", F.lit(0).cast("bigint")), allowMissingColumns=True)
    return materialize(nodes)


def apply_forest(nodes: DataFrame, vectors: DataFrame, features: Sequence[str], majority: bool = False) -> DataFrame:
    """The ``prediction`` of a forest from ``fit_forest`` for distinct feature vectors.

    With ``majority`` each tree has one vote for the most frequent score of its leaf;
    of equally many votes the ones from purer leaves win.  Otherwise the score with the
    largest mean share in the leaves wins.  The smaller score wins the ties that remain.
    """
    feats = list(features)
    trees = nodes.select("tree").distinct()
    x = F.array(*(F.col(f).cast("bigint") for f in feats)).alias("x")
    rows = vectors.select(x).crossJoin(F.broadcast(trees)).withColumn("node", F.lit(1).cast("bigint"))
    above = materialize(nodes.where("branch = 0").select("tree", "node", "feature", "cut"))
    for _ in range(int(above.agg(F.max("node")).first()[0] or 0).bit_length()):
        rows = materialize(_descend(rows, above))

    def vote(rows: pa.Table, branch: pa.Table) -> pa.Table:
        branch = branch.sort_by("node")
        x, at = _matrix(rows["x"]), rows["node"].to_numpy()
        ids, cuts = branch["node"].to_numpy(), branch["cut"].to_numpy()
        by = branch["feature"].fill_null(-1).to_numpy()
        place = np.searchsorted(ids, at)
        while (inner := np.flatnonzero(by[place] >= 0)).size:
            own = place[inner]
            place[inner] = np.searchsorted(ids, 2 * ids[own] + (x[inner, by[own]] > cuts[own]))
        scores, shares = (branch[name].combine_chunks().take(pa.array(place)) for name in ("scores", "shares"))
        sizes = scores.value_lengths().to_numpy()
        ends = np.cumsum(sizes)
        kept = ends - sizes if majority else np.arange(sizes.sum())
        owners = pa.array(np.repeat(np.arange(len(sizes)), 1 if majority else sizes))
        return pa.table([rows["x"].take(owners), scores.flatten().take(pa.array(kept)), shares.flatten().take(pa.array(kept))], ["x", "score", "share"])

    branches = nodes.where("branch > 0").select(
        F.col("tree").alias("of_tree"), F.col("branch").alias("of_root"), "node", "feature", "cut", "scores", "shares"
    ).groupBy("of_tree", "of_root")
    found = rows.withColumn("root", F.col("node")).groupBy("tree", "root").cogroup(branches)
    votes = found.applyInArrow(lambda rows, branch: vote(rows, branch) if len(rows) and len(branch) else _NO_VOTES, "x array<bigint>, score bigint, share double")
    votes = votes.groupBy("x", "score").agg(F.count(F.lit(1)).alias("n"), F.sum("share").alias("share"))
    rank = F.struct(*(["n"] if majority else []), F.round("share", 9), -F.col("score"))
    best = votes.groupBy("x").agg(F.max_by("score", rank).alias("prediction"))
    types = dict(vectors.dtypes)
    return best.select(*(F.col("x")[i].cast(types[f]).alias(f) for i, f in enumerate(feats)), "prediction")


_NO_VOTES = pa.table({"x": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.int64()), "share": pa.array([], pa.float64())})
