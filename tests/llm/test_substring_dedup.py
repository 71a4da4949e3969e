import hashlib
import random
import re

import pytest

from threadlens.llm import substring_dedup

SCHEMA = "doc_id bigint, text string, id string, kept int, shared int"


def plain_removal(rows: list[tuple], window: int) -> list[tuple]:
    """The kept words of every document, from a dictionary of the first place of each window."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    words = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in rows]
    first: dict[tuple, tuple] = {}
    removed = [set() for _ in rows]
    for place in order:
        own, key = words[place], (rows[place][0] is None, rows[place][0])
        seen = set()
        for start in range(len(own) - window + 1):
            content = tuple(own[start : start + window])
            if content in seen or first.setdefault(content, key) != key:
                removed[place].update(range(start, start + window))
            seen.add(content)
    return [
        (row[0], len(own), len(gone), " ".join(word for i, word in enumerate(own) if i not in gone))
        for row, own, gone in zip(rows, words, removed)
    ]


@pytest.fixture(scope="module")
def rows():
    random_ = random.Random(6)

    def prose(count: int) -> list[str]:
        return [random_.choice("abcdefghijklmnopqrstuvwxyz") * random_.randint(1, 3) for _ in range(count)]

    passages = [prose(random_.randint(15, 60)) for _ in range(12)]
    texts = []
    for _ in range(160):
        text = prose(random_.randint(0, 40))
        for passage in random_.choices(passages, k=random_.randint(0, 3)):
            start = random_.randint(0, 20)
            text += passage[start:] + prose(random_.randint(0, 15))
        texts.append(random_.choice(["  ", "\n", "\t"]).join(text))
    texts += [" ".join(passages[0])] * 40 + ["la " * 90, "la " * 19, "É x " * 30, "", None, " "]
    ids = random_.sample(range(-50, 1000), len(texts))
    return [(i, text, "own", 1, 2) for i, text in zip(ids, texts)] + [(None, " ".join(passages[1]), None, None, None)] * 2


@pytest.mark.parametrize("bucket_bytes", [substring_dedup.BUCKET_BYTES, 3000])
def test_removed_passages_match_a_dictionary_of_windows(spark, rows, bucket_bytes):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    removed = substring_dedup.remove_repeats(table, bucket_bytes=bucket_bytes)
    want = plain_removal(rows, substring_dedup.WINDOW)
    assert sorted(map(tuple, removed.collect()), key=repr) == sorted(want, key=repr)
    assert sum(gone for *_, gone, _ in want) > 2000
    digests = {row["doc_id"]: row["kept_sha256"] for row in substring_dedup.kept_digests(removed).collect()}
    assert digests == {row[0]: hashlib.sha256(row[3].encode()).hexdigest() for row in want}


def test_equal_keys_are_settled_before_they_travel(monkeypatch, spark):
    # Batches of a few texts: most of the copies are compared inside them, the rest by the owners.
    monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 400)
    passage = " ".join(f"w{i}" for i in range(25))
    table = spark.createDataFrame([(i, f"{'x ' * (i % 7)}{passage} end{i}", "", 0, 0) for i in range(300)], SCHEMA)
    removed = {row["doc_id"]: row["n_removed"] for row in substring_dedup.remove_repeats(table).collect()}
    # Document 2 starts with one x more than document 1, and so on up to document 6.
    assert removed == {0: 0} | {i: 24 + i for i in range(1, 7)} | {i: 25 + i % 7 for i in range(7, 300)}


def test_very_long_text_and_empty_table(spark):
    text = " ".join(map(str, range(150_000)))
    table = spark.createDataFrame([(1, text, "", 0, 0), (2, "x " + text, "", 0, 0)], SCHEMA)
    found = [(row["doc_id"], row["n_removed"]) for row in substring_dedup.remove_repeats(table).collect()]
    assert sorted(found) == [(1, 0), (2, 150_000)]
    assert substring_dedup.remove_repeats(table.limit(0)).count() == 0
