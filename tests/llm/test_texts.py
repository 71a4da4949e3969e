import collections
import hashlib
import os
import random
import re
import string

import numpy as np
from tokenizers import Tokenizer

from threadlens.llm import bpe, mixing, quality_rules, secrets, url_filter

SCHEMA = "doc_id bigint, text string, source string, size string, figures int"


def test_tokens_match_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = ["It's 12 o'clock!\n\n  Éa <|endoftext|> x", "", "a" * 3000, " " * 300 + "x", "😀 日本語 \x85\xa0 ½", "ab" * 40_000]
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate([*texts, None])], SCHEMA)
    found = {row["doc_id"]: row for row in bpe.token_digests(bpe.tokenize_documents(table, path)).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        decoded = hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
        assert tuple(found[i])[1:] == (len(ids), packed, decoded)


def test_repetition_figures_match_a_direct_count(spark):
    texts = ["a b c a b c d", "a\n\na\n a\nb|#\nb|#\n", "é ü\v é ü é ü", " ".join("abcdefgh" * 20), "", None, "x " * 70]
    texts.append(" ".join(f"w{i}" for i in range(80)))
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: row for row in quality_rules.quality_report(table).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want = (len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(covered))
        assert tuple(found[i][name] for name in quality_rules.FIGURES) == want
    assert [i for i in found if found[i]["kept"]] == [7]
    kept = quality_rules.keep_by_rules(table)
    assert kept.columns == table.columns and kept.count() == 1


def test_mix_meets_the_targets(spark):
    sizes = [(i, " ".join(["w"] * (i % 90)), name, "", 0) for i, name in enumerate("aaaaaaaabbbcd" * 60)]
    sizes += [(5000, None, None, "", 0), (5001, "one two", None, "", 0)]
    table = spark.createDataFrame(sizes, SCHEMA)
    rows = mixing.mix_sources(table).collect()
    assert len(rows) == len(sizes) and all(row["taken"] <= 3 * row["size"] for row in rows)
    source = {key: name for key, _, name, *_ in sizes}
    taken, target = collections.Counter(), {}
    for row in rows:
        taken[source[row["doc_id"]]] += row["taken"]
        target[source[row["doc_id"]]] = row["target"]
    assert all(abs(taken[name] - target[name]) <= 10 for name in target)
    assert abs(sum(target.values()) - sum(row["size"] for row in rows)) < 1e-3
    assert sorted(map(tuple, mixing.mix_sources(table.repartition(5)).collect())) == sorted(map(tuple, rows))
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_small_sources_meet_their_targets_beside_large_ones(spark):
    lengths = {"a": [7000] * 30, "b": [5, 0, 6], "c": [1], "d": [400] * 50, None: [30] * 10}
    rows = [(name, words) for name, sizes in lengths.items() for words in sizes]
    table = spark.createDataFrame([(i, "w " * words, name, "", 0) for i, (name, words) in enumerate(rows)], SCHEMA)
    taken, target = collections.Counter(), {}
    for row in mixing.mix_sources(table, slots=64).collect():
        name, words = rows[row["doc_id"]]
        assert row["size"] == words and row["taken"] <= 3 * words and (row["places"] or name == "a" or not words)
        taken[name] += row["taken"]
        target[name] = row["target"]
    assert target["b"] == 33 and target["c"] == 3
    for name, sizes in lengths.items():
        assert abs(taken[name] - target[name]) <= -(-sum(sizes) // 64) / 2


def test_every_part_of_the_mix_is_near_the_targets(spark):
    names = "aaaaaaaabbbbcccd" * 250
    table = spark.createDataFrame([(i, "w " * (5 + i % 7), name, "", 0) for i, name in enumerate(names)], SCHEMA)
    rows = mixing.mix_sources(table, slots=512).collect()
    drawn = sorted((place, row["doc_id"], row["size"]) for row in rows for place in row["places"])
    target = {names[row["doc_id"]]: row["target"] / sum(row["size"] for row in rows) for row in rows}
    for part in range(10):
        stretch = drawn[part * len(drawn) // 10 : (part + 1) * len(drawn) // 10]
        words = collections.Counter()
        for _, key, size in stretch:
            words[names[key]] += size
        assert all(abs(words[name] / words.total() - share) <= 0.05 for name, share in target.items())


def test_targets_stop_at_three_times_the_source(spark):
    totals = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), ("d", 90), (None, 0)], "source string, source_size bigint")
    found = {row["source"]: row["target"] for row in mixing.source_targets(totals).collect()}
    assert {name: round(value, 6) for name, value in found.items()} == {"a": 30, "b": 600, "c": 300, "d": 270, None: 0}


def test_url_rules(spark):
    urls = {
        "https://M.Example.org/en/1?x=/": ("m.example.org", "/en/1", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/de/#top": ("a.com", "/de/", "com/de/", "block"),
        "http://cheap-pills.net/": ("cheap-pills.net", "/", None, "block"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id bigint, url string, host string")
    found = {row["page_id"]: tuple(row)[1:] for row in url_filter.filter_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))


def test_colliding_digests_are_told_apart(tmp_path):
    path = tmp_path / "index"
    path.write_bytes(url_filter.pack_index(["ab", "ba", "c"], digest=len))
    assert url_filter.DigestIndex(str(path), digest=len).lists([b"ab", b"ba", b"bb", b"c", b"d"]).tolist() == [
        True, True, False, True, False,
    ]


def test_secret_scan_drops_false_findings(spark):
    # Made-up credentials and order numbers for the test.
    texts = [f'set token = "{hashlib.sha1(bytes([i])).hexdigest()}" here' for i in range(60)]
    texts += [f"order {10**15 + i * 7919} arrived today" for i in range(60)] + ["", None]
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate(texts)], SCHEMA)
    found = {row["doc_id"]: (row["start"], row["is_secret"]) for row in secrets.scan_secrets(table).collect()}
    assert found == {i: (13, True) for i in range(60)} | {i: (6, False) for i in range(60, 120)}
    assert secrets.scan_secrets(table.limit(0)).count() == 0


def test_secrets_are_found_behind_names_and_in_other_formats(spark):
    # Made-up credentials, card numbers and page names for the test.
    def digest(i: int) -> str:
        return hashlib.sha1(bytes([i])).hexdigest()

    values = [digest(1), "AKIA" + "Q7" * 8, "xoxb-" + digest(2)[:24], "eyJ" + digest(3), "Zk9" + "qT/4x+" * 6 + "w=="]
    texts = [f"run TOKEN={value} now" for value in values]
    texts += [f"-----BEGIN PRIVATE KEY-----\n{'MIIEvQ9x' * 8}\n"]
    false = [f"card {4 * 10**15 + i * 7919} or my-page-{i}-of-notes" for i in range(40)]
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate(texts + false)], SCHEMA)
    found = collections.defaultdict(list)
    for row in secrets.scan_secrets(table).collect():
        found[row["doc_id"]].append((row["start"], row["sha256"], row["is_secret"]))
    for i, value in enumerate(values):
        assert found[i] == [(10, hashlib.sha256(value.encode()).hexdigest(), True)]
    assert [row[2] for row in found[len(values)]] == [True]
    assert not any(row[2] for i in range(len(texts), len(texts + false)) for row in found[i])


def test_findings_stay_where_nothing_can_be_learned(spark):
    # Made-up keys and a made-up card number for the test.
    texts = ["see q7Zt+x9LmPw2/RkVb4 there", "card 4000000000000000 here"]
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate(texts)], SCHEMA)
    assert {row["doc_id"]: row["is_secret"] for row in secrets.scan_secrets(table).collect()} == {0: True, 1: False}


def test_short_and_unusual_secrets_are_found_by_their_names(spark):
    # Made-up passwords and keys for the test.
    secret = {
        "my pw: Tr0ub4dor&3, ok": "Tr0ub4dor&3",
        "DB_PASSWORD='größer 4 x'": "größer 4 x",
        '{"apiKey": "QWhTzLpRkVbNmXcD"}': "QWhTzLpRkVbNmXcD",
        "the secret key: a1!": "a1!",
        "/login?token=x9&user=2": "x9",
    }
    prose = ["the key to success", "a token of thanks", "password reset page", "order 4000000000000000"] * 20
    table = spark.createDataFrame([(i, text, "s", "", 0) for i, text in enumerate([*secret, *prose])], SCHEMA)
    found = {(row["doc_id"], row["start"], row["length"]): row["is_secret"] for row in secrets.scan_secrets(table).collect()}
    for i, (text, value) in enumerate(secret.items()):
        start = len(text[: text.index(value)].encode())
        assert found[i, start, len(value.encode())]
    assert not any(judged for (i, *_), judged in found.items() if i >= len(secret))


def test_names_inside_long_values_have_values_too():
    # Made-up passwords for the test.
    text = b'app_key={"user":"alice.longname","team":"a-rather-long-team-name-of-readers","password":"hun!ter"} token=x9 key: "a b"'
    found = [text[start:end] for start, end in secrets.candidate_spans(text)]
    assert {b"hun!ter", b"x9", b"a b"} <= set(found) and any(part.startswith(b'{"user"') for part in found)
    chained = b"token=" * 50_000
    assert sum(end - start for start, end in secrets.named_values(chained)) <= 2 * len(chained)


def test_forest_judges_formats_that_it_never_learned(spark):
    # Made-up credentials for the test. Half of the texts hold known formats, which are learned from; the
    # others hold keys or harmless codes that no pattern labels, so that the forest alone decides.
    random_ = random.Random(5)
    signs = string.ascii_letters + string.digits
    names = ["river", "garden", "window", "Market", "letter", "summer", "Bridge"]

    def name() -> str:
        return "-".join(random_.choices(names, k=3))

    known = [f"use {hashlib.sha1(bytes([i])).hexdigest()} for it" for i in range(150)]
    known += [f"use ghp_{''.join(random_.choices(signs, k=36))} for it" for _ in range(150)]
    known += [f"see {name()}-{random_.randint(1, 999)} for it" for _ in range(300)]
    keys = [f"use {''.join(random_.choices(signs, k=44))} for it" for _ in range(100)]
    codes = [f"see {name()}-{random_.randint(10000, 99999)} for it" for _ in range(100)]
    rows = [(i, text, "s", "", 0) for i, text in enumerate(known + keys + codes)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = secrets.label_clear_findings(secrets.find_candidates(table, "source")).where("is_secret is not null")
    assert labels.where(f"doc_id >= {len(known)}").count() == 0
    said = {row["doc_id"] for row in secrets.scan_secrets(table).collect() if row["is_secret"]}
    planted = set(range(len(known), len(known) + len(keys)))
    unseen = {i for i in said if i >= len(known)}
    assert len(unseen & planted) >= 0.9 * len(planted) and len(unseen & planted) >= 0.9 * len(unseen)
