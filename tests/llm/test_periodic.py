import hashlib
import random
import re
from fractions import Fraction

from threadlens.llm import periodic

SCHEMA = "doc_id bigint, text string, runs string, found int"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, end + period - q)) for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def made_up_texts() -> list[str | None]:
    random_ = random.Random(4)
    texts = [" ".join(random_.choices("ab", k=random_.randint(1, 60))) for _ in range(150)]
    for _ in range(120):
        words = random_.choices("abcde", k=random_.randint(0, 20))
        for _ in range(random_.randint(1, 3)):
            words += random_.choices("abcdefg", k=random_.randint(1, 30)) * random_.randint(1, 7)
        texts.append(" ".join(words[: len(words) - random_.randint(0, 5)]))
    # Runs within runs: the word b at every twentieth place ends a run of a and repeats itself.
    return [*texts, ("a " * 19 + "b ") * 9, "x " * 3000, "", None, " \n", "É x\tÉ x\n" * 6]


def test_runs_match_a_direct_search(spark):
    texts = made_up_texts()
    table = spark.createDataFrame([(i, text, "", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row for row in periodic.collapse_runs(table).collect()}
    digests = {row["doc_id"]: row for row in periodic.run_digests(periodic.collapse_runs(table)).collect()}
    held = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        held += len(runs)
        assert [tuple(run) for run in found[i]["runs"]] == runs
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        collapsed = " ".join(word for place, word in enumerate(words) if place not in dropped)
        assert found[i]["collapsed"] == collapsed
        best = min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]), default=(None,) * 3)
        exponent = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        texts_digested = [hashlib.sha256(part.encode()).hexdigest() for part in (lines, collapsed)]
        assert tuple(digests[i]) == (i, len(runs), *best, exponent, *texts_digested)
    assert held > 200


def test_one_word_over_a_very_long_text_is_one_run():
    words = 300_000
    assert periodic.collapse([b"na " * words])["runs"].to_pylist() == [[{"start": 0, "length": words, "period": 1}]]


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "go " * 8, "own", 5)] * 2 + [(None, "go " * 8, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [row["collapsed"] for row in periodic.collapse_runs(table).collect()] == ["go"] * 3
    assert periodic.run_digests(periodic.collapse_runs(table.limit(0))).count() == 0
