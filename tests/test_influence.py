import numpy as np

from threadlens.operators import influence
from threadlens.plans import activity


def _exact_ranks(links):
    """PageRank by solving its linear equations."""
    nodes = sorted({node for link in links for node in link[:2]})
    at = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in links:
        weights[at[target], at[source]] += weight
    sent = weights.sum(axis=0)
    moves = np.where(sent > 0, weights / np.where(sent > 0, sent, 1), 1 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moves, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, ranks))


def _assert_close(got, want):
    assert got.keys() == want.keys()
    assert max(abs(got[node] / want[node] - 1) for node in want) < 1e-3
    assert abs(sum(got.values()) - 1) < 1e-9


def test_page_rank_matches_the_exact_solution(spark):
    # A ring fed by many leaves mixes slowly; z has no outgoing link.
    ring = [(f"r{i}", f"r{(i + 1) % 7}", 1) for i in range(7)] + [(f"leaf{i}", "r0", 2) for i in range(40)]
    links = [*ring, ("r3", "z", 3), ("leaf1", "leaf2", 1)]
    ranks = influence.page_rank(spark.createDataFrame(links, "source string, target string, weight long"))
    _assert_close({row["node"]: row["rank"] for row in ranks.collect()}, _exact_ranks(links))


def test_replies_count_once_between_named_authors(spark):
    # Made-up comments: a repeated crawl, a reply to oneself, deleted and null authors.
    comments = [
        ("1", 1, "ann", "t3_p"), ("1", 2, "ann", "t3_p"), ("2", 1, "bob", "t1_1"), ("3", 1, "bob", "t1_1"),
        ("4", 1, "ann", "t1_1"), ("5", 1, "[deleted]", "t1_1"), ("6", 1, None, "t1_1"), ("7", 1, "cat", "t1_5"),
    ]
    comments = spark.createDataFrame(comments, "id string, retrieved_on long, author string, parent_id string")
    posts = spark.createDataFrame([("p", 1, "dan"), ("p", 2, "eve")], "id string, retrieved_on long, author string")
    got = influence.influential_authors(comments, posts).collect()
    assert {row["author"]: row["replies_received"] for row in got} == {"ann": 2, "bob": 0, "eve": 1}
    empty = influence.influential_authors(comments.limit(0), posts)
    assert empty.count() == 0


def test_influential_authors_on_tables(spark, odd):
    rows = activity.influential_authors(spark, odd)
    counts = influence.reply_counts(*(spark.read.parquet(f"{odd}/{name}.parquet") for name in ("comments", "submissions")))
    _assert_close({row["author"]: row["rank"] for row in rows.collect()}, _exact_ranks([tuple(row) for row in counts.collect()]))
