"""Byte-pair encoding of whole texts and decoding back, with shared work on shared prefixes.

The distinct words of a batch are visited as the branches of a trie, depth first. For each
prefix the state is its last token alone: the tokens before it are those of the prefix that
is shorter by that token. A token may follow another exactly if the merge rules leave the
two apart, so one state per prefix fixes the whole encoding, and prefixes that many words
share are encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caderno.llm.scratch import fresh, keep_columns

LETTERS_KEPT = 3_000_000
NEVER = 1 << 60


@cache
def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes words by a vocabulary file of the ``tokenizers`` library.

    Covers files that normalise (NFC, white space, lower case), split by one pattern and
    merge byte letters with a word end mark, without a decoder of their own: a decoded text
    is its tokens joined by spaces.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            rules = json.load(f)
        model, splitter = rules["model"], rules["pre_tokenizer"]["pretokenizers"][0]
        steps = [step["type"] for step in rules["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or splitter["type"] != "Split" or rules["decoder"]:
            raise ValueError(f"{file} holds another kind of tokenizer")
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): i for i, pair in enumerate(pairs)}
        made = {a + b: rank for (a, b), rank in self.ranks.items()}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for (a, b), rank in self.ranks.items()):
            raise ValueError(f"{file} merges tokens before it makes them")
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocabulary)
        self.pattern = regex.compile(splitter["pattern"]["Regex"])
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")")
        self.packed = {t: np.int32(i).tobytes() for t, i in self.vocabulary.items()}
        self.forget()
        self.follows = lru_cache(1 << 18)(self._follows)

    def forget(self) -> None:
        """Start with no words known. Ids and tokens lie apart, as plain strings, which take least memory."""
        self.word_ids = {t: np.int32(i).tobytes() for t, i in self.added.items()}
        self.word_tokens = {t: t for t in self.added}
        self.letters = 0

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens stand for themselves."""
        out = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                out.append(part)
            else:
                # A capital sigma is lowered letter by letter, whatever follows it.
                out += self.pattern.findall(normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def merge(self, letters: list[str]) -> list[str]:
        """Apply the merge rules to letters, the most frequent pair first."""
        return self.merge_steps(letters)[0]

    def merge_steps(self, letters: list[str]) -> tuple[list[str], list[tuple[str, int]], list[tuple[str, int]]]:
        """Merged letters, and all tokens that were first and last on the way, each with the rank that ended it."""
        firsts, lasts = [], []
        while len(letters) > 1:
            rank, at = min((self.ranks.get(pair, NEVER), i) for i, pair in enumerate(zip(letters, letters[1:], strict=False)))
            if rank == NEVER:
                break
            if at == 0:
                firsts.append((letters[0], rank))
            if at == len(letters) - 2:
                lasts.append((letters[-1], rank))
            letters = [*letters[:at], letters[at] + letters[at + 1], *letters[at + 2 :]]
        return letters, [*firsts, (letters[0], NEVER)], [*lasts, (letters[-1], NEVER)]

    @cache
    def edges(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]] | None:
        """First and last tokens on the way to a token, or None if the merge rules don't build it."""
        last = token.removesuffix(self.end)
        merged, firsts, lasts = self.merge_steps([*last[:-1], last[-1] + token[len(last) :]])
        return (firsts, lasts) if merged == [token] else None

    def _follows(self, before: str, token: str) -> bool:
        """Whether the merge rules leave ``before`` and ``token`` apart.

        They join them if some last part of the one and first part of the other merge before
        either is gone. Of equal ranks the left one goes first.
        """
        left, right = self.edges(before), self.edges(token)
        if not right:
            return False
        for a, a_ends in left[1]:
            for b, b_ends in right[0]:
                rank = self.ranks.get((a, b), NEVER)
                if rank < a_ends and rank <= b_ends and rank < NEVER:
                    return False
        return True

    def last_token(self, word: str, size: int, states: list[str], end: str) -> str:
        """Last token of the first ``size`` letters, given the last tokens of all shorter prefixes."""
        for start in range(max(size - self.longest, 0), size):
            token = word[start:size] + end
            if token in self.vocabulary and (self.follows(states[start], token) if start else self.edges(token)):
                return token
        raise ValueError(f"the vocabulary lacks letters of {word!r}")

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen before, as branches of a trie in depth-first order."""
        letters = {b: c for b, c in byte_letters().items() if chr(b) != c}
        branches = sorted((w.encode().decode("latin-1").translate(letters), w) for w in words if w not in self.word_ids)
        states, path = [""], ""
        for branch, word in branches:
            shared = len(os.path.commonprefix((path, branch)))
            del states[shared + 1 :]
            for size in range(len(states), len(branch)):
                states.append(self.last_token(branch, size, states, ""))
            tokens, size = [self.last_token(branch, len(branch), states, self.end)], len(branch)
            size -= len(tokens[0]) - len(self.end)
            while size:
                tokens.append(states[size])
                size -= len(states[size])
            tokens.reverse()
            self.word_ids[word] = b"".join([self.packed[t] for t in tokens])
            self.word_tokens[word] = " ".join(tokens)
            self.letters += len(word)
            path = branch[:-1]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids of each text, four bytes each, and the text that they decode to.

        Words stay known until they have ``LETTERS_KEPT`` letters together.
        """
        if self.letters > LETTERS_KEPT:
            self.forget()
        split = [self.words(t) for t in texts]
        self.learn({w for words in split for w in words})
        ids, tokens = self.word_ids, self.word_tokens
        return [b"".join([ids[w] for w in words]) for words in split], [" ".join([tokens[w] for w in words]) for words in split]


@cache
def encoder(file: str) -> WordEncoder:
    """One encoder for each Python worker, so that words stay known between batches."""
    return WordEncoder(file)


def encode(docs: DataFrame, file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded``, the text that the ids decode to.

    ``file`` is a vocabulary file that every executor can open. Special tokens are neither
    added nor skipped; those written in a text count as such. A null or empty text has no
    tokens. Columns of ``docs`` with the result's names are replaced.
    """

    @F.arrow_udf("token_ids array<int>, decoded string")
    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(texts), 500):
            ids, decoded = encoder(file).encode(texts.slice(start, 500).to_pylist())
            offsets = pa.array(np.array([0, *accumulate(len(x) // 4 for x in ids)], np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
            parts.append(pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], names=["token_ids", "decoded"]))
        empty = pa.array([], pa.struct([("token_ids", pa.list_(pa.int32())), ("decoded", pa.string())]))
        return pa.concat_arrays(parts) if parts else empty

    found = fresh(docs, "found")
    out = docs.withColumn(found, run(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))
    return out.select(*keep_columns(docs, "token_ids", "decoded"), f"{found}.token_ids", f"{found}.decoded")
