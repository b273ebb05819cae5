"""Byte-pair encoding that proposes tokens greedily, verifies them, and merges exactly only where that fails."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import Shared, map_rows
from aircask.llm.bpe import Vocabulary, byte_letters, word_cutter

# How byte-level vocabularies cut text into words; nothing is dropped.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
KEPT_WORDS = 400_000
SHORT_WORD = 40
NEVER = int(np.iinfo(np.int64).max)


class Codec:
    """Encoder and decoder for the content of a byte-level tokenizer file."""

    def __init__(self, tokenizer: str):
        self.vocabulary = v = Vocabulary(tokenizer)
        self._words = word_cutter(WORDS)
        self._known: dict[str, list[int]] = {}
        value = {c: b for b, c in enumerate(byte_letters())}
        self.spelled = [b""] * v.size
        for token, i in v.tokens.items():
            self.spelled[i] = bytes(value[c] for c in token)
        self._ids = {spelled: i for i, spelled in enumerate(self.spelled) if spelled}
        for token, i in v.specials.items():
            self.spelled[i] = token.encode()
        self._longest: dict[bytes, int] = {}
        for spelled in self._ids:
            self._longest[spelled[:2]] = max(len(spelled), self._longest.get(spelled[:2], 1))
        # Merge tables as arrays. made[s]: the rule that makes symbol s, -1 for bytes.
        self._made = np.full(v.size + 1, -1)
        self._made[v.merged] = np.arange(len(v.merged))
        keys = np.fromiter(v.ranks, np.int64, len(v.ranks))
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], order
        parts = np.array(v.parts).reshape(-1, 2)
        self._edges = [self._edge(parts[:, side]) for side in (1, 0)]
        self._sound = np.full(v.size, -1, np.int8)
        # Verifying pairs relies on rules that come after the rules making their parts.
        self._in_order = bool((self._made[parts] < np.arange(len(parts))[:, None]).all())

    def _edge(self, part: np.ndarray) -> np.ndarray:
        """For each symbol, itself and then the outermost part of the one before, down to a byte; -1 after that."""
        child = np.full(self.vocabulary.size + 1, -1)
        child[self.vocabulary.merged] = part
        columns = [np.arange(self.vocabulary.size)]
        while (columns[-1] >= 0).any():
            columns.append(child[columns[-1]])
        return np.stack(columns, axis=1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.vocabulary.size + right
        at = np.minimum(np.searchsorted(self._keys, wanted), len(self._keys) - 1)
        return np.where(self._keys[at] == wanted, self._key_ranks[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of each adjacent pair of tokens gives these two tokens again.

        While tokens are built up, the symbols at their common border change.
        The walk follows both borders back in time. The pair fails if a rule
        joins two border symbols before either is absorbed on its own side.
        At equal rank the leftmost merge comes first.
        """
        ends, starts = self._edges
        rows = np.arange(len(left))
        i, j = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        good = np.ones(len(left), bool)
        absorbed_left, absorbed_right = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(rows):
            a, b = ends[left[rows], i[rows]], starts[right[rows], j[rows]]
            rank = self._rank(a, b)
            good[rows] &= ~((rank < absorbed_left[rows]) & (rank <= absorbed_right[rows]) & (rank != NEVER))
            made_a, made_b = self._made[a], self._made[b]
            go_left = made_a >= made_b  # undo the later of the two merges
            rows_left, rows_right = rows[go_left & (made_a >= 0)], rows[~go_left]
            absorbed_left[rows_left], absorbed_right[rows_right] = made_a[go_left & (made_a >= 0)], made_b[~go_left]
            i[rows_left] += 1
            j[rows_right] += 1
            rows = rows[good[rows] & ((made_a >= 0) | (made_b >= 0))]
        return good

    def _propose(self, word: bytes) -> list[int]:
        """Cut a word into the longest tokens from the left."""
        ids, longest, found, start = self._ids, self._longest, [], 0
        while start < len(word):
            end = min(len(word), start + longest.get(word[start:start + 2], 1))
            while word[start:end] not in ids:
                end -= 1
            found.append(ids[word[start:end]])
            start = end
        return found

    def _merge(self, word: bytes) -> list[int]:
        """The word's tokens by exact merging. Short words need no heap to find the lowest rank."""
        vocabulary, symbols = self.vocabulary, self.vocabulary.symbols(word)
        if len(symbols) > SHORT_WORD:
            vocabulary.merge(symbols)
            return [s for s in symbols if s >= 0]
        size, find = vocabulary.size, vocabulary.ranks.get
        ranks = [find(a * size + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while ranks and (lowest := min(ranks)) != NEVER:
            i = ranks.index(lowest)
            symbols[i:i + 2] = [merged := vocabulary.merged[lowest]]
            del ranks[i]
            if i:
                ranks[i - 1] = find(symbols[i - 1] * size + merged, NEVER)
            if i < len(ranks):
                ranks[i] = find(merged * size + symbols[i + 1], NEVER)
        return symbols

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        proposed = [self._propose(w) for w in words]
        if not self._in_order:
            return [self._merge(w) for w in words]
        tokens = np.fromiter(chain.from_iterable(proposed), np.int64)
        owner = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        for token in np.unique(tokens[self._sound[tokens] < 0]).tolist():
            self._sound[token] = self._merge(self.spelled[token]) == [token]
        wrong = owner[self._sound[tokens] == 0]
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(tokens[inside] * self.vocabulary.size + tokens[inside + 1], return_inverse=True)
        good = self.compatible(pairs // self.vocabulary.size, pairs % self.vocabulary.size)
        for i in np.unique(np.concatenate([wrong, owner[inside[~good[back]]]])).tolist():
            proposed[i] = self._merge(words[i])
        return proposed

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text. Special tokens written out in a text become their ids."""
        cut = []
        for text in texts:
            parts = self.vocabulary.split_specials(text)
            words = self._words(parts[0])
            for special, part in zip(parts[1::2], parts[2::2]):
                words += [special, *self._words(part)]
            cut.append(words)
        if len(self._known) > KEPT_WORDS:
            self._known.clear()
        for special, i in self.vocabulary.specials.items():
            self._known[special] = [i]
        new = list(set(chain.from_iterable(cut)) - self._known.keys())
        self._known.update(zip(new, self._encode_words([w.encode() for w in new])))
        return [np.fromiter(chain.from_iterable(map(self._known.__getitem__, words)), np.int32) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD, ids outside the vocabulary give nothing."""
        spelled = self.spelled
        return b"".join([spelled[i] for i in ids if 0 <= i < len(spelled)]).decode("utf-8", "replace")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)])
                                                                          .astype(np.int32)))


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids array<int>) of every row; a null text counts as empty and gives no ids.

    `tokenizer` is the content of a byte-level tokenizer file. Rows with
    repeated or null ids stay; other columns than doc_id and text are ignored.
    """
    shared = Shared(docs.sparkSession, tokenizer)

    def make():
        codec = Codec(shared.value)
        return lambda ids, texts: {"doc_id": ids, "ids": _lists(codec.encode([t or "" for t in texts]))}

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, ids array<int>", make)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, text) from rows of (doc_id, ids); null ids give an empty text."""
    shared = Shared(encoded.sparkSession, tokenizer)

    def make():
        codec = Codec(shared.value)
        return lambda ids, tokens: {"doc_id": ids, "text": [codec.decode(t or []) for t in tokens]}

    return map_rows(encoded.select(F.col("doc_id").cast("long"), "ids"), "doc_id long, text string", make)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): `encode`, and the text that `decode` makes of its ids, in one pass over the texts."""
    shared = Shared(docs.sparkSession, tokenizer)

    def make():
        codec = Codec(shared.value)

        def apply(ids, texts):
            encoded = codec.encode([t or "" for t in texts])
            return {"doc_id": ids, "ids": _lists(encoded), "decoded": [codec.decode(e.tolist()) for e in encoded]}

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, ids array<int>, decoded string", make)
