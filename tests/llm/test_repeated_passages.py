"""Repeated passages against a brute-force search over every window."""

import os
import random
import tempfile
from collections import Counter

from caderno.llm import repeated_passages
from caderno.llm.repeated_passages import remove_repeated_passages


def brute_force(texts, length):
    """Remaining bytes and number of removed runs of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((bytes(b for b, g in zip(t, gone, strict=True) if not g), runs))
    return out


def made_up_texts():
    """Random texts with copies, edited copies, shared passages of lengths near the threshold, and odd rows."""
    rng = random.Random(7)
    letters = "abcdefgh é\n"
    random_text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passage, base = random_text(420), random_text(900)
    texts = [random_text(rng.randint(0, 700)) for _ in range(30)]
    for n in (90, 150, 178, 185, 195, 199, 200, 201, 230, 300):
        start = rng.randint(0, len(passage) - n)
        texts.append(random_text(60) + passage[start : start + n] + random_text(60))
        texts.append(random_text(rng.randint(0, 50)) + base[start : start + n])
    for _ in range(12):
        edited = list(base)
        for at in rng.sample(range(len(base)), 3):
            edited[at] = "#"
        texts.append("".join(edited))
    line = random_text(120)
    texts += [base, base, line * 4, "ab" * 500, "a" * 199, "a" * 201, "", None, " ", "x", "Ж" * 150, passage]
    return texts


def test_equals_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in remove_repeated_passages(docs).collect()}
    for length, result in ((200, got),):
        want = brute_force(texts, length)
        wrong = [i for i in range(len(texts)) if result[i] != want[i]]
        assert not wrong


def test_other_lengths_repeated_rows_and_empty_input(spark):
    texts = made_up_texts()[20:]
    docs = spark.createDataFrame([(t, "n") for t in [*texts, *texts[-6:]]], "text string, n_spans string")
    got = sorted((bytes(r.kept), r.n_spans) for r in remove_repeated_passages(docs, min_bytes=64).collect())
    assert got == sorted(brute_force([*texts, *texts[-6:]], 64))
    assert remove_repeated_passages(docs.limit(0)).columns == ["text", "kept", "n_bytes", "n_removed", "n_spans"]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_anchors_are_found_once(spark, scratch_dir, monkeypatch):
    find_anchors = repeated_passages.anchor_finder

    def noted(min_bytes):
        find = find_anchors(min_bytes)

        def run(batches):
            tempfile.mkstemp(dir=scratch_dir)
            yield from find(batches)

        return run

    monkeypatch.setattr(repeated_passages, "anchor_finder", noted)
    docs = spark.createDataFrame([(1, "abc " * 100), (2, "abc " * 90)], "doc_id long, text string").coalesce(1)
    assert repeated_passages.remove_repeated_passages(docs).filter("n_removed > 0").count() == 2
    assert len(os.listdir(scratch_dir)) == 1
