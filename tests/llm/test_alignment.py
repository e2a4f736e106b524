"""Aligned tokens against a plain merge of both libraries' encodings."""

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caderno.llm.alignment import align, common_ends, rate_links, tokenizer

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "Hello there, world", "  two  spaces\n\nand\tlines ", "naïve café 漢字 🙂🇵🇹", "<|endoftext|> and </s> are plain", "a", " ", "\n",
    "bread and butter " * 3000, "x" * 5000, "\x00\x01", None, "", "▁ is changed", "Hello there, world",
]


def ends(ids, contents):
    return np.cumsum([len(contents[i]) for i in ids]).tolist()


@pytest.fixture(scope="module")
def aligned(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "groups int, text string").withColumnRenamed("groups", "n")
    return align(docs, A, B)


def test_groups_and_links_equal_a_plain_merge(aligned):
    library, pieces = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    library.encode_special_tokens = True
    for row in aligned.collect():
        text = row.text or ""
        a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
        if not text or "▁" in text:
            assert (row.n_a, row.n_b, row.groups, row.links) == (0, 0, "", [])
            continue
        ends_a, ends_b = ends(a, tokenizer(A)[1]), ends(b, tokenizer(B)[1])
        groups, links, from_a, from_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[from_a:to_a], b[from_b:to_b])))
            links.append((a[to_a - 1], b[to_b - 1]))
            from_a, from_b = to_a, to_b
        assert (row.n_a, row.n_b) == (len(a), len(b))
        assert row.groups == ";".join(groups)
        assert [tuple(link) for link in row.links] == links


def test_links_are_rated_by_their_counts_in_all_texts(aligned):
    links = {r.n: [tuple(x) for x in r.links] for r in aligned.collect()}
    counts = Counter(x for found in links.values() for x in found)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in rate_links(aligned).collect():
        found = links[row.n]
        assert row.n_links == len(found)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in found)
        assert row.count_sum == sum(counts[x] for x in found)


def test_common_ends_of_random_lists():
    rng = np.random.default_rng(5)
    for _ in range(50):
        a, b = (np.unique(rng.integers(1, 400, rng.integers(1, 200))) for _ in range(2))
        in_a, in_b = common_ends(a, b, np.arange(0, 400, 37))
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert rate_links(align(docs, A, B)).count() == 0
