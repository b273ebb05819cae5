"""Spelling variants: rare words grouped under the frequent word that is one letter away.

Similar words are found through the letters they are made of. A word is a binary
vector with one place for the first a, one for the second a, and so on. One edit
changes at most two places. The places are dealt to PARTS parts, so two words
that are one edit apart agree on all but two parts, or on all but one if their
lengths differ. Signatures of the parts that may agree are joined on equality,
and each pair found is then compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import rows_of
from aircask.session import materialize, run_dir

PARTS = 5
# Letters from the most to the least common, so that each part gets its share of both.
LETTERS = "etaoinshrdlucmfwypvbgkjqxz"
KEPT_WORDS = 400_000
RUNS = "[a-zÀ-ÿ]"


def word_counts(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """(word, n) of the words in all texts with at least `shortest` letters.

    A word is a run of A-Z, a-z and the characters U+00C0 to U+00FF, with only
    A-Z in lower case. Null texts have none.
    """
    find = re.compile(f"{RUNS}{{{shortest},}}").findall

    def counted(counts):
        return pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def run(batches):
        counts = Counter()
        for (texts,) in rows_of(batches):
            for text in texts:
                counts.update(find((text or "").encode().lower().decode()))
            if len(counts) > KEPT_WORDS:
                yield counted(counts)
                counts.clear()
        yield counted(counts)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Places(dict):
    """The part and the number of each place of the vectors, as (letter, how many of it came before)."""

    def __missing__(self, place: tuple[str, int]) -> tuple[int, int]:
        letter = place[0]
        part = (LETTERS.index(letter) if letter in LETTERS else ord(letter)) % PARTS
        found = self[place] = part, xxhash.xxh64_intdigest(f"{letter}{place[1]}")
        return found


def signatures(words: list[str], places: _Places) -> tuple[np.ndarray, np.ndarray]:
    """A row of signatures for each word, and its vector folded to 64 bits.

    Words of one length that differ in at most two places share one of the
    first, even signatures. A word shares one of the following PARTS odd ones with
    a word that has its letters and one more; that word has it in the last PARTS.
    """
    parts, folded = np.zeros((len(words), PARTS), np.uint64), np.zeros(len(words), np.uint64)
    for row, word in enumerate(words):
        hashes, bits, seen = [0] * PARTS, 0, Counter()
        for letter in word:
            part, number = places[letter, seen[letter]]
            seen[letter] += 1
            hashes[part] ^= number
            bits ^= 1 << (number & 63)
        parts[row], folded[row] = hashes, bits
    size = np.array([len(w) for w in words], np.uint64)
    whole, odd = np.bitwise_xor.reduce(parts, axis=1), np.uint64(1)

    def made(rest, size, number):
        return (rest ^ (size * np.uint64(64) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)) & ~odd

    same = [made(whole ^ parts[:, a] ^ parts[:, b], size, i) for i, (a, b) in enumerate(combinations(range(PARTS), 2))]
    shorter = [made(whole ^ parts[:, a], size, 32 + a) | odd for a in range(PARTS)]
    longer = [made(whole ^ parts[:, a], size - odd, 32 + a) | odd for a in range(PARTS)]
    return np.stack(same + shorter + longer, axis=1), folded


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of (word, n) that differ by one inserted, deleted or replaced letter."""
    def run(batches):
        places = _Places()
        for texts, counts in rows_of(batches, 4096):
            found, folded = signatures(texts, places)
            owner = pa.array(np.repeat(np.arange(len(texts)), found.shape[1]))
            yield pa.RecordBatch.from_pydict({
                "signature": found.ravel().view(np.int64), "letters": pa.array(folded.view(np.int64)).take(owner),
                "word": pa.array(texts, pa.string()).take(owner), "n": pa.array(counts, pa.int64()).take(owner)})

    signed = words.select("word", "n").mapInArrow(run, "signature long, letters long, word string, n long")
    a, b = signed.alias("a"), signed.alias("b")
    once = F.when(F.col("a.signature") % 2 == 0, F.col("a.word") < F.col("b.word")) \
        .otherwise(F.char_length("a.word") < F.char_length("b.word"))
    close = F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2
    # Both sides are as large as the vocabulary, whatever the optimiser makes of their size.
    pairs = a.join(b.hint("merge"), (F.col("a.signature") == F.col("b.signature")) & close & once
                   & (F.levenshtein("a.word", "b.word", 1) == 1)) \
        .select(F.struct("a.word", "a.n").alias("one"), F.struct("b.word", "b.n").alias("other")).distinct()
    return pairs.select(F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other"))))
                        .alias("pair")) \
        .select("pair.one.word", F.col("pair.other.word").alias("near"), F.col("pair.other.n").alias("near_n"))


def _roots(links: DataFrame, steps: int, folder: str) -> DataFrame:
    """(word, root): where each chain of (word, form) links ends, for chains of at most `steps` links."""
    found = links.select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(max(steps, 1)))):  # each pass doubles the links that are followed
        found = materialize(found, f"{folder}/roots-{i}")
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = found.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return found


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word that occurs at least `least` times in `docs`.

    `n_near` words are one edit away. The most frequent of them, at equal counts
    the first in code-point order, is the word's form if it occurs `ratio` times
    as often or more (`ratio` is at least 2); otherwise `form` and `form_n` are
    null. `root` follows the forms to the last one, and is the word itself where
    there is none. Words are those of `word_counts`. Columns other than text
    are ignored, repeated rows count each time, and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent")
    folder = run_dir(docs.sparkSession, "spelling")
    words = materialize(word_counts(docs, shortest).where(F.col("n") >= least), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = materialize(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best), f"{folder}/near")
    is_form = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    # Each link leads to a count at least `ratio` times as high.
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = _roots(formed.where("form is not null"), int(math.log(most, ratio)) + 1, folder)
    return formed.join(roots, "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
