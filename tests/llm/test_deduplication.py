import random
import re

import numpy as np
import pytest
import xxhash

from threadlens.llm import exact_dedup, simhash
from threadlens.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, fingerprint string, kept int"


def words(seed: int, count: int) -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices("abcdefgh", k=random_.randint(2, 7))) for _ in range(count)]


def plain_fingerprint(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(part.encode(), 42) for part in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    base = words(1, 400)
    texts = [" ".join(base)] + [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 400, 10)]
    texts += [" ".join(words(seed, 60)) for seed in range(40)] + ["One two", "one\ttwo\n", "", None, " \n", "É é", "a b c d"]
    return [(i * 3 + 1, text, "other", 7) for i, text in enumerate(texts)]


def test_near_duplicate_groups_match_all_pairs(spark, rows):
    found = {row["doc_id"]: row for row in simhash.simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {key: plain_fingerprint(text or "") for key, text, *_ in rows}
    group = {key: key for key in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {key: (row["fingerprint"], row["component_id"]) for key, row in found.items()} == {
        key: (f"{prints[key]:016x}", group[key]) for key in prints
    }
    assert len(set(group.values())) < len(group)


def test_fingerprints_within_four_bits_share_a_key():
    random_ = np.random.default_rng(3)
    for _ in range(300):
        one = random_.integers(-(2**63), 2**63 - 1, 1)
        flips = sum(1 << int(bit) for bit in random_.choice(64, random_.integers(0, 5), replace=False))
        other = (one.view(np.uint64) ^ np.uint64(flips)).view(np.int64)
        assert np.intersect1d(simhash.search_keys(one)[0], simhash.search_keys(other)[0]).size


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(90, 80), (80, 90), (5, 5)], "a bigint, b bigint")
    found = {row["node"]: row["component"] for row in connected_components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {90: 80}


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["same", "same", "Same", "", None, "x" * 100_000, "x" * 100_000, "same "]
    table = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(texts)] + [(None, "same", "", 0)], SCHEMA)
    found = {row["doc_id"]: row for row in exact_dedup.exact_duplicates(table, bucket_bytes=50).collect()}
    assert {key: (row["keep_id"], row["group_size"], row["kept"]) for key, row in found.items()} == {
        0: (1, 3, False), 1: (1, 3, True), None: (1, 3, False), 2: (2, 1, True), 3: (4, 2, False), 4: (4, 2, True),
        5: (6, 2, False), 6: (6, 2, True), 7: (7, 1, True),
    }
    assert exact_dedup.exact_duplicates(table.limit(0)).count() == 0
    assert simhash.simhash_groups(table.limit(0)).count() == 0


def test_overfull_buckets_split():
    directory = exact_dedup.split_buckets(np.array([9, 1, 0, 0, 1, 1, 1, 1]), 4)
    assert directory.tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
