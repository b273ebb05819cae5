"""Byte-pair vocabularies and the exact merging of a word's symbols."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable

import regex


# Letters and numbers that came into Unicode after the version that tokenizer files are used with, as hexadecimal code points.
# There they count as neither.
LATER = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF
18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F
"""


def tokenizer_json(folder: str | None, name: str) -> str:
    """The text of a tokenizer file in `folder`, which defaults to the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def word_cutter(pattern: str) -> Callable[[str], list[str]]:
    """A function that lists the words of a text.

    In `pattern`, {L}, {N} and {S} stand for letters, numbers and white space
    inside a character class. Texts within Latin-1 take the standard library's
    matcher, with the characters written out, as it is twice as fast.
    """
    classes = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
    latin = {k: "".join(re.escape(chr(c)) for c in range(256) if regex.match(v, chr(c))) for k, v in classes.items()}
    short, full = re.compile(pattern.format(**latin)), regex.compile(pattern.format(**classes))
    later = re.compile("[" + "".join("-".join(chr(int(c, 16)) for c in span.split("-")) for span in LATER.split()) + "]")

    def words(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            if later.search(text):  # cut as if a character without any class stood there
                return [text[slice(*word.span())] for word in full.finditer(later.sub("\uffff", text))]
            return full.findall(text)
        return short.findall(text)

    return words


class Vocabulary:
    """Symbols, merge rules and special tokens of a byte-level tokenizer file.

    `ranks` maps a pair of adjacent symbols, packed as a * size + b, to the rank of
    the rule that merges them, and `merged` holds the symbol that each rule makes.
    """

    def __init__(self, text: str):
        spec = json.loads(text)
        self.tokens: dict[str, int] = spec["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*self.tokens.values(), *self.specials.values()]) + 1
        suffix = spec["model"].get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [self.tokens[c] for c in letters]
        self.final = [self.tokens[c + suffix] for c in letters]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.parts = [(self.tokens[a], self.tokens[b]) for a, b in pairs]
        self.merged = [self.tokens[a + b] for a, b in pairs]
        self.ranks = {a * self.size + b: rank for rank, (a, b) in enumerate(self.parts)}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def split_specials(self, text: str) -> list[str]:
        """Plain text and special tokens in turn: even places hold text, odd places a special token."""
        return self._special.split(text) if self._special else [text]

    def symbols(self, word: bytes) -> list[int]:
        """The word's bytes as symbols, before any merge."""
        inner = self.inner
        return [*(inner[b] for b in word[:-1]), self.final[word[-1]]] if word else []

    def merge(self, symbols: list[int]) -> int:
        """Merge adjacent pairs, lowest rank first and leftmost on ties, and return the number of merges.

        `symbols` is changed in place: a merged pair leaves its symbol at the
        first place and -1 at the second. Live places form a linked list, and a
        heap holds the pairs that may merge, so a word of n bytes takes
        n log n steps.
        """
        n, size, ranks, merged = len(symbols), self.size, self.ranks, self.merged
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [rank << 40 | i for i in range(n - 1)
                if (rank := ranks.get(symbols[i] * size + symbols[i + 1])) is not None]
        heapq.heapify(heap)
        merges = 0
        while heap:
            top = heapq.heappop(heap)
            rank, i = top >> 40, top & 0xFFFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n or ranks.get(symbols[i] * size + symbols[j]) != rank:
                continue  # one side has been merged since
            symbols[i], symbols[j] = merged[rank], -1
            merges += 1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (rank := ranks.get(symbols[i] * size + symbols[k])) is not None:
                    heapq.heappush(heap, rank << 40 | i)
            if h >= 0 and (rank := ranks.get(symbols[h] * size + symbols[i])) is not None:
                heapq.heappush(heap, rank << 40 | h)
        return merges
