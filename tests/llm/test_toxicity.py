"""The two class models against plain counting. Words are made up; "vileword" stands for an insult."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caderno.llm import toxicity
from caderno.llm.scratch import Scratch

CLASSES = (1, 0)


def plain_differences(rows, sentence):
    """Log-likelihood difference of each word of ``sentence``, from dictionaries of counts."""
    excess = lambda own, share, both: max(own - share * both - toxicity.CHANCE * math.sqrt(share * both + 0.5), 0)
    texts, before = defaultdict(lambda: defaultdict(set)), defaultdict(lambda: defaultdict(set))
    pairs = {y: Counter() for y in CLASSES}
    for i, (text, y) in enumerate(rows):
        words = text.split()
        for last, word in zip([None, *words], words):
            for unit in (("stem", word[: toxicity.STEM]), ("word", word)):
                texts[unit][y].add(i)
                before[unit][y].add(last)
        pairs[y].update({(v, w) for v, w in zip(words, words[1:])})
    counts = {u: {y: min(len(texts[u][y]), len(before[u][y])) for y in CLASSES} for u in texts}
    sizes = {k: {y: sum(c[y] for u, c in counts.items() if u[0] == k) for y in CLASSES} for k in ("stem", "word")}
    total = {k: sum(n.values()) for k, n in sizes.items()}
    left = {u: {y: excess(c[y], sizes[u[0]][y] / total[u[0]], sum(c.values())) for y in CLASSES} for u, c in counts.items()}
    weight = {k: {y: 1 - sum(x[y] for u, x in left.items() if u[0] == k) / sizes[k][y] for y in CLASSES} for k in sizes}
    pair_left = {p: {y: excess(pairs[y][p], sizes["word"][y] / total["word"], pairs[0][p] + pairs[1][p]) for y in CLASSES}
                 for p in {*pairs[0], *pairs[1]}}
    out = []
    for last, word in zip([None, *sentence], sentence):
        logs = {}
        for y in CLASSES:
            stem, unit = ("stem", word[: toxicity.STEM]), ("word", word)
            # All probabilities are divided by the word's share of both classes together.
            p = weight["stem"][y]
            if stem in counts:
                p += left[stem][y] / sizes["stem"][y] / (sum(counts[stem].values()) / total["stem"])
            p *= weight["word"][y]
            shared = sum(counts[unit].values()) / total["word"] if unit in counts else 1
            if unit in counts:
                p += left[unit][y] / sizes["word"][y] / shared
            follow = sum(n for (v, _), n in pairs[y].items() if v == last)
            if last and follow:
                p *= 1 - sum(x[y] for (v, _), x in pair_left.items() if v == last) / follow
                p += pair_left.get((last, word), {y: 0})[y] / follow / shared
            logs[y] = math.log(p / weight["stem"][y] / weight["word"][y])
        out.append(logs[1] - logs[0])
    return out


def test_models_equal_plain_counting(spark):
    rng = random.Random(12)
    fill = lambda n: [f"{rng.randint(100, 399)}th" for _ in range(n)]
    rows = []
    for i in range(400):
        words, y = fill(12), int(i % 4 == 0)
        if y:
            words[rng.randint(1, 4)] = "vileword"
            words[rng.randint(5, 6)] = f"grimm{rng.randint(0, 99)}"
            words[8:10] = ["table", "garden"] if i % 3 else ["stone", "window"]
        rows.append((" ".join(words), y))
    made = spark.createDataFrame(rows, "text string, toxic int").repartition(1)
    model = toxicity.estimate(made, Scratch(spark))
    assert len(model.pairs.keys) and len(model.stems.keys) and len(model.words.keys)
    sentence = ["the", "vileword", "table", "garden", "unseen", "grimm777", "stone", "window", "207th"]
    words, stems, before, _ = toxicity.words_and_stems(pa.array([" ".join(sentence)]))
    assert model.differences(words, stems, before) == pytest.approx(plain_differences(rows, sentence))


def test_copies_of_a_toxic_text_do_not_mark_its_ordinary_words(spark):
    rng = random.Random(10)
    common, others = [f"c{i}common" for i in range(40)], [f"o{i}other" for i in range(5000)]
    text = lambda: [w for _ in range(30) for w in (rng.choice(others), rng.choice(common))]
    rows = [(" ".join([*text(), *["vileword"] * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(1800)]
    rows += [(" ".join(text()), 1) for _ in range(5)] * 800
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "toxic"), docs)
    words, stems, before, _ = toxicity.words_and_stems(pa.array([" ".join([*common, "vileword"])]))
    found = model.differences(words, stems, before)
    assert found[:-1] == pytest.approx([0] * len(common), abs=0.02) and found[-1] > 1


def test_expressions_whose_hashes_end_alike_are_all_kept():
    level = toxicity.Level(np.array([7 + (3 << 40), 7, 7 + (1 << 20)], np.uint64), np.array([[1.0] * 2, [2.0] * 2, [3.0] * 2]))
    asked = np.array([7, 8, 7 + (1 << 20), 7 + (3 << 40), 1 << 63], np.uint64)
    assert level.of(asked)[:, 0].tolist() == [2, 0, 3, 1, 0]
    assert toxicity.Level(default=1.0).of(asked).tolist() == [[1, 1]] * 5


def test_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = toxicity.train(labels.filter(~held), docs)
    found = toxicity.score(docs.filter(held).join(labels, "doc_id"), model).groupBy("toxic").agg(F.avg((F.col("score") >= 0.3).cast("int")))
    shares = dict(found.collect())
    assert shares[1] >= 0.9 and shares[0] < 0.02
