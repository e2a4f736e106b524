"""Alignment of two tokenizers' tokens over the same bytes.

Both encodings of a text cut its bytes. Where both cut at the same byte, a group of tokens
of the one stands for a group of the other. All texts of a batch are merged in lockstep:
one vector holds the place of each in its two lists of token ends, every step moves all
places on by one token, and finished texts leave the vector.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from caderno.llm.bpe import byte_letters
from caderno.llm.scratch import Scratch, fresh, keep_columns
from caderno.llm.token_counts import PRE_TOKENS

TEXTS_AT_ONCE = 256
#: A longer text takes several places in the vector, so that no text keeps the others waiting.
SPAN = 1024
LINK = T.StructType().add("a", "integer").add("b", "integer")
RESULT = T.StructType().add("n_a", "long").add("n_b", "long").add("groups", "string").add("links", T.ArrayType(LINK))


@cache
def tokenizer(file: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """Function from texts to ids of the texts after a space, and the bytes of each id.

    Files called ``*.model`` belong to ``sentencepiece``, others to ``tokenizers`` and are byte-level.
    """
    if file.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=file)
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        return partial(pieces.encode, num_threads=1), [
            bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]
    with open(file, encoding="utf-8") as f:
        rules = json.load(f)
    model, before, special = rules["model"], rules["pre_tokenizer"], {t["content"] for t in rules["added_tokens"]}
    made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if before["type"] != "ByteLevel" or not before["use_regex"] or rules["normalizer"] or made != sorted(made):
        raise ValueError(f"{file} holds another kind of tokenizer")
    letters = {c: b for b, c in byte_letters().items()}
    ids = {bytes(letters[c] for c in name): i for name, i in model["vocab"].items() if name not in special}
    contents = [b""] * (max(ids.values()) + 1)
    for content, i in ids.items():
        contents[i] = content
    # As ids follow the order of merges, tiktoken gives the same tokens, in a fourth of the time.
    library = Encoding(file, pat_str=PRE_TOKENS.pattern, mergeable_ranks=ids, special_tokens={})
    return lambda texts: [library.encode_ordinary(" " + t) for t in texts], contents


@cache
def written_ids(count: int) -> list[str]:
    """Ids as text, followed by a comma, then all with a bar, then all with a semicolon."""
    return [f"{i}{sign}" for sign in ",|;" for i in range(count)]


def common_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values of the ascending ``a`` and of the ascending ``b`` the other has too.

    The stretches that begin at ``starts`` are merged side by side.
    """
    in_a, in_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    at_a, at_b = (np.searchsorted(x, starts, "right") for x in (a, b))
    stop_a, stop_b = np.append(at_a[1:], len(a)), np.append(at_b[1:], len(b))
    while len(at_a):
        live = (at_a < stop_a) & (at_b < stop_b)
        if not live.all():
            at_a, at_b, stop_a, stop_b = at_a[live], at_b[live], stop_a[live], stop_b[live]
        end_a, end_b = a[at_a], b[at_b]
        same = end_a == end_b
        in_a[at_a[same]] = True
        in_b[at_b[same]] = True
        at_a = at_a + (end_a <= end_b)
        at_b = at_b + (end_b <= end_a)
    return in_a, in_b


def align_texts(texts: list[str | None], file_a: str, file_b: str) -> pa.StructArray:
    """Token counts, groups and links of each text."""
    (encode_a, bytes_a), (encode_b, bytes_b) = tokenizer(file_a), tokenizer(file_b)
    filled = [t or "" for t in texts]
    ids_a, ids_b = encode_a(filled), encode_b(filled)
    for i, t in enumerate(filled):
        plain = b" " + t.encode()
        if not t or any(b"".join([c[x] for x in ids[i]]) != plain for ids, c in ((ids_a, bytes_a), (ids_b, bytes_b))):
            ids_a[i], ids_b[i] = [], []
    flat, ends, stops = [], [], []
    for ids, contents in ((ids_a, bytes_a), (ids_b, bytes_b)):
        flat.append(np.array([x for one in ids for x in one], np.int64))
        ends.append(np.cumsum(np.array([len(c) for c in contents])[flat[-1]]))
        stops.append(np.cumsum([len(one) for one in ids]))
    bounds = np.concatenate(([0], np.concatenate(([0], ends[0]))[stops[0]]))
    spans = [np.arange(low, high, SPAN) for low, high in zip(bounds, bounds[1:], strict=False)]
    in_a, in_b = common_ends(*ends, np.concatenate([np.zeros(0, np.int64), *spans]))
    # Tokens in the order in which groups are written, with the sign that follows each.
    group_a, group_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    count = max(len(bytes_a), len(bytes_b))
    written = np.concatenate((flat[0] + in_a * count, flat[1] + in_b * 2 * count))[order].tolist()
    names = written_ids(count)
    both = np.concatenate(([0], stops[0] + stops[1])).tolist()
    groups = ["".join([names[x] for x in written[low:high]])[:-1] for low, high in zip(both, both[1:], strict=False)]
    pairs = pa.StructArray.from_arrays(
        [pa.array(flat[0][in_a].astype(np.int32)), pa.array(flat[1][in_b].astype(np.int32))], names=["a", "b"]
    )
    offsets = np.concatenate(([0], np.concatenate(([0], np.cumsum(in_a)))[stops[0]])).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(stops[0], prepend=0)), pa.array(np.diff(stops[1], prepend=0)), pa.array(groups, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets), pairs)],
        names=RESULT.names,
    )


def align(docs: DataFrame, file_a: str, file_b: str, text: str = "text") -> DataFrame:
    """``docs`` with both encodings of each whole text after a space, aligned.

    - ``n_a``, ``n_b``: tokens by ``file_a`` and by ``file_b``
    - ``groups``: ids of tokens that cover the same bytes, as in ``a1,a2|b1;a3|b2,b3``
    - ``links``: the pairs of tokens that end at the same byte, in order

    Special tokens written in a text are plain text. Null and empty texts have no tokens,
    nor have those that an encoding changes. Columns of ``docs`` with these names are replaced.
    """
    kept, content = docs.select(*keep_columns(docs, *RESULT.names)), fresh(docs, "content")
    schema = T.StructType([*kept.schema.fields, *RESULT.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = align_texts(part.column(part.num_columns - 1).to_pylist(), file_a, file_b)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found.flatten()], names=schema.names)

    inputs = docs.select(*keep_columns(docs, *RESULT.names), F.col(f"`{text}`").cast("string").alias(content))
    return inputs.mapInArrow(run, schema)


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links``, but with how common they are among all links.

    - ``n_links``: number of links
    - ``n_best``: those that are the most frequent, or one of them, of their token b
    - ``count_sum``: sum of the frequencies of all links' pairs

    Of two linked tokens one ends with the other. So the different pairs are at most as many
    as the bytes of both vocabularies, and every task can hold their counts.
    """
    row = fresh(aligned, "row")
    aligned = Scratch(aligned.sparkSession).save(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    links = aligned.select(F.col(row).alias("row"), F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("best", (F.col("n") == F.max("n").over(Window.partitionBy("b"))).cast("int"))
    # All links of a text are in one task, which sums them before anything is shuffled.
    names = ("n_links", "n_best", "count_sum")
    sums = [F.sum(c).alias(name) for c, name in zip((F.lit(1), "best", "n"), names, strict=True)]
    rated = links.join(F.broadcast(counts), ["a", "b"]).groupBy("row").agg(*sums).withColumnRenamed("row", row)
    kept = keep_columns(aligned, row, "links", *names)
    return aligned.select(row, *kept).join(rated, row, "left").select(
        *kept, *(F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names)
    )
