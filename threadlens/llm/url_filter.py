"""URL filters looked up in a sorted array of digests.

The listed entries form one file: their 64-bit hashes in order, then the entries
themselves.  Every executor gets the file once and maps it into memory, so its
worker processes share one copy.  A URL's hosts and paths that an entry could name
are hashed and found by binary search, and an entry counts only if its stored
string is the same, so that colliding hashes never decide.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.llm.common import text_function

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Words in a host's name that block it where no rule decides.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "escort", "pills", "porn", "spam", "viagra", "xxx")
HOST_END, PATH_END = re.compile(rb"[/?#]"), re.compile(rb"[?#]")


def pack_index(entries: Iterable[str], digest=xxhash.xxh64_intdigest) -> bytes:
    """The index file: number of entries, sorted digests, ends of the strings, strings."""
    rows = sorted((digest(entry), entry) for entry in {entry.encode() for entry in entries})
    digests = np.array([key for key, _ in rows], dtype="<u8")
    ends = np.cumsum([len(entry) for _, entry in rows], dtype="<u8")
    return b"".join([np.array([len(rows)], dtype="<u8").tobytes(), digests.tobytes(), ends.tobytes(), *(e for _, e in rows)])


class DigestIndex:
    """A memory-mapped index file."""

    def __init__(self, path: str, digest=xxhash.xxh64_intdigest):
        self.digest = digest
        data = np.memmap(path, dtype=np.uint8, mode="r")
        count = int(data[:8].view("<u8")[0])
        self.digests, self.ends = data[8 : 8 + 8 * count].view("<u8"), data[8 + 8 * count : 8 + 16 * count].view("<u8")
        self.strings = data[8 + 16 * count :]

    def entry(self, at: int) -> bytes:
        """The stored string at a position."""
        return self.strings[int(self.ends[at - 1]) if at else 0 : int(self.ends[at])].tobytes()

    def lists(self, asked: list[bytes]) -> np.ndarray:
        """Whether each string is an entry."""
        keys = np.fromiter(map(self.digest, asked), np.uint64, len(asked))
        first = np.searchsorted(self.digests, keys, side="left")
        last = np.searchsorted(self.digests, keys, side="right")
        found = np.zeros(len(asked), dtype=bool)
        for i in np.flatnonzero(first < last):
            found[i] = any(self.entry(at) == asked[i] for at in range(first[i], last[i]))
        return found


@cache
def _opened(name: str) -> DigestIndex:
    return DigestIndex(SparkFiles.get(name))


def share_index(spark: SparkSession, entries: Iterable[str]) -> str:
    """Write an index to the session's shared folder for all executors to fetch; returns its file name."""
    path = f"{job_dir(spark, 'url_index')}.bin"
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(context._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(pack_index(entries)))
    stream.close()
    context.addFile(path)
    return os.path.basename(path)


def host_and_path(url: bytes) -> tuple[bytes, bytes]:
    """Host in lower case and path of a URL; both are empty without ``://``."""
    _, _, rest = url.partition(b"://")
    host = HOST_END.split(rest, maxsplit=1)[0]
    return host.lower(), PATH_END.split(rest[len(host) :], maxsplit=1)[0]


def filter_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, blocked_words: Iterable[str] = BLOCKED_WORDS
) -> DataFrame:
    """Allow or block every page by its URL.

    Reads ``page_id`` and ``url``.  A rule such as ``example.org/en/`` names a
    host, which stands for its subdomains too, and the start of a path; of the
    rules that fit, the longest decides.  Where none fits, a URL is blocked if a
    word of its host is one of ``blocked_words``, and allowed otherwise.  Returns
    one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (null if
    none fits) and ``verdict``.  A null URL or one without ``://`` has an empty
    host and path and is allowed.
    """
    actions = {rule.encode(): action for rule, action in rules.items()}
    lengths = sorted({len(rule) - rule.index(b"/") for rule in actions})
    index = share_index(pages.sparkSession, [*rules, *blocked_words])

    def judge(urls: list[bytes]) -> dict[str, list]:
        parts = list(map(host_and_path, urls))
        asked, owners = [], []
        for i, (host, path) in enumerate(parts):
            labels = host.split(b".")
            hosts = [b".".join(labels[k:]) for k in range(len(labels))]
            starts = [path[:length] for length in lengths if length <= len(path)]
            own = [name + start for name in hosts for start in starts] + re.split(rb"[.-]", host)
            asked += own
            owners += [i] * len(own)
        chosen: list[bytes | None] = [None] * len(urls)
        blocked = [False] * len(urls)
        for at in np.flatnonzero(_opened(index).lists(asked)):
            i, entry = owners[at], asked[at]
            if entry not in actions:
                blocked[i] = True
            elif chosen[i] is None or len(entry) > len(chosen[i]):
                chosen[i] = entry
        return {
            "host": [host.decode(errors="replace") for host, _ in parts],
            "path": [path.decode(errors="replace") for _, path in parts],
            "rule": [rule and rule.decode() for rule in chosen],
            "verdict": [actions[rule] if rule else "block" if bad else "allow" for rule, bad in zip(chosen, blocked)],
        }

    judged = text_function(judge, "struct<host: string, path: string, rule: string, verdict: string>")
    return pages.select("page_id", judged(F.col("url")).alias("judged")).select("page_id", "judged.*")
