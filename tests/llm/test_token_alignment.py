"""Token alignment against whole texts encoded by the tokenizers themselves."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from meridian.llm.token_alignment import TokenAligner, align_tokens, common_ends, rate_links
from meridian.llm.words import WordMemory

# Made-up pieces of text: words, odd white space, scripts, and strings of special tokens.
PIECES = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2003", "\x85", "\x1c", "\u180e", "\u3000", "a", "The", " the",
          "'s", "don't", ".", ", ", "!?", "1", "23", "é", "e\u0301", "ß", "İ", "中文", "👍", "👩\u200d👧", "<s>",
          "<unk>", "<|endoftext|>", "\x00", "ﬁ", "Ⅷ", "²", "\ufeff", " -", "___"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def aligner(files):
    return TokenAligner(*files)


def _expected(aligner, text):
    """(groups, links, n_a, n_b) from the ids of the whole text."""
    if not text:
        return "", [], 0, 0
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text)
    spelt = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
    if any(b"".join(x) != f" {text}".encode() for x in spelt):
        return "", [], 0, 0
    ends_a, ends_b = (list(accumulate(map(len, x))) for x in spelt)
    groups, links, i, j = [], [], 0, 0
    for k, end in enumerate(ends_a, 1):
        if end in ends_b:
            n = ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:n]))}")
            links.append((a[k - 1], b[n - 1]))
            i, j = k, n
    return ";".join(groups), links, len(a), len(b)


def test_alignment_by_word_equals_whole_texts(aligner):
    rng = random.Random(2)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(8000)]
    texts += ["".join(chr(rng.choice((32, rng.randrange(0x800), rng.randrange(0xe000, 0x1f000)))) for _ in range(9))
              for _ in range(2000)] + ["a▁b", "x" * 5000, " ", ""]
    aligned = 0
    for text in texts:
        groups, links, n_a, n_b = aligner.align(text)
        assert (groups, [divmod(x, 2 ** 32) for x in links.tolist()], n_a, n_b) == _expected(aligner, text), text
        aligned += n_a > 0
    assert aligned > 8000 and aligner.align("a▁b")[2] == 0


def test_common_ends():
    assert common_ends([1, 2, 3], [3, 1, 2]) == [(2, 1), (3, 3)]
    assert common_ends([], []) == []


def test_links_are_counted_over_all_documents(spark, files, aligner):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["the", "Running", "tokens", "élan", "42,", "12", "2", "x-y", "中文"]) for _ in range(30))
             for _ in range(60)] + [None, "", "a▁b", " two  spaces "]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y")],
                                 "doc_id long, text string, links string").repartition(3)
    got = sorted(tuple(r) for r in rate_links(align_tokens(docs, *files)).select(
        "doc_id", "groups", "n_a", "n_b", "n_links", "n_best", "count_sum").collect())
    expected = {i: _expected(aligner, t) for i, t in enumerate(texts)}
    counts = Counter(link for i in [*expected, 0] for link in expected[i][1])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = [(i, expected[i][0], *expected[i][2:], len(links := expected[i][1]),
             sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i in [*expected, 0]]
    assert got == sorted(rows) and 0 < sum(r[5] for r in rows) < sum(r[4] for r in rows)
    assert rate_links(align_tokens(docs.where("false"), *files)).count() == 0


def test_word_memory_is_bounded_and_keeps_words_in_use():
    asked = []
    memory = WordMemory(lambda word: asked.append(word) or len(word), most_words=10, longest=5)
    for i in range(100):
        assert memory["often"] == 5 and memory[f"w{i}"] == len(f"w{i}") and memory["longer word"] == 11
    assert asked.count("often") == 1 and asked.count("longer word") == 100
    assert len(memory) + len(memory.older) <= 20
