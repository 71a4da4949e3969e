import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from threadlens.llm import alignment, bpe

SCHEMA = "doc_id bigint, text string, n_a string, found int, row int"


def plain_alignment(texts: list[str | None], byte_file: str, piece_file: str) -> list[tuple]:
    """The same figures from both libraries, whole texts and sets of ends."""
    library, pieces = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    library.encode_special_tokens = True
    characters = bpe.byte_characters()
    grouped = []
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        parts_a = [bytes(characters[c] for c in library.id_to_token(i)) for i in a]
        parts_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            grouped.append([])
            continue
        ends_a, ends_b = (np.cumsum(list(map(len, parts))) for parts in (parts_a, parts_b))
        groups = defaultdict(lambda: ([], []))
        cuts = np.intersect1d(ends_a, ends_b)
        for side, ids, ends in ((0, a, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, ends):
                groups[np.searchsorted(cuts, end)][side].append(i)
        grouped.append([groups[k] for k in sorted(groups)])
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in grouped]
    counts = Counter(pair for own in links for pair in set(own))
    highest = defaultdict(int)
    for (i, _), count in counts.items():
        highest[i] = max(highest[i], count)
    rows = []
    for groups, own in zip(grouped, links):
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        best = sum(counts[pair] == highest[pair[0]] for pair in own)
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        rows.append((*sizes, len(groups), len(own), best, sum(counts[pair] for pair in own), digest))
    return rows


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("most_pairs", [alignment.MOST_BROADCAST_PAIRS, 0])
def test_alignment_matches_whole_text_tokenizations(spark, files, most_pairs):
    random_ = random.Random(2)
    texts = [
        "It's 12 o'clock!\n\n  Éa <|endoftext|> <s> x\t\ty ", " ", "\n", " lead", "a▁b then", "😀 日本語のテキスト \x85\xa0 ½ 　x", "", None,
        "======-" * 50, "\r\n a\n b\n\n\nc   ", "é ﬁ \x00 z", "the same words", "the same words",
    ]
    texts += ["".join(random_.choices("ab é日\n\t=1'sT", k=random_.randint(1, 80))) for _ in range(150)]
    table = spark.createDataFrame([(i, text, "", 0, 7) for i, text in enumerate(texts)], SCHEMA)
    aligned = alignment.alignment_digests(alignment.align_tokens(table, *files, most_pairs=most_pairs))
    found = {row["doc_id"]: tuple(row)[1:] for row in aligned.collect()}
    want = plain_alignment(texts, *files)
    assert [found[i] for i in range(len(texts))] == want
    assert sum(row[0] == 0 for row in want) < 20


def test_very_long_word_and_empty_table(spark, files):
    table = spark.createDataFrame([(1, "=" * 200_000, "", 0, 7)] * 2, SCHEMA)
    rows = alignment.align_tokens(table, *files).collect()
    assert rows[0] == rows[1] and rows[0]["n_a"] > 1000 and rows[0]["n_best"] > 0
    assert alignment.align_tokens(table.limit(0), *files).count() == 0


def test_encoding_new_words_leaves_nothing_in_memory(files):
    pair = alignment.TokenizerPair(*files)
    pair.encode(b"builds both tokenizers")
    random_ = random.Random(3)
    tracemalloc.start()
    for _ in range(30):
        a, b = pair.encode(" ".join("".join(random_.choices("abcdeorst", k=12)) for _ in range(1000)).encode())
        assert len(a) > 1000 and len(b) > 1000
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 1_000_000


def test_shared_ends_are_found_wherever_they_are():
    random_ = random.Random(5)
    a, b, texts, base = [], [], [], 0
    for i in range(400):
        last = random_.randint(1, 300 if i % 9 == 0 else 30)
        for side, step in ((a, 2), (b, random_.choice([1, 2, 3]))):
            side += [base + end for end in sorted({last, *random_.choices(range(1, last + 1, step), k=random_.randint(0, last))})]
        base += last
        texts.append(base)
    cuts = alignment.shared_ends(*map(np.array, (a, b, texts)))
    shared = {*a} & {*b}
    assert [cut.tolist() for cut in cuts] == [[end in shared for end in side] for side in (a, b)]
