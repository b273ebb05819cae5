"""Phrases whose words occur together more often than apart, mined from whole tables of documents.

Every place of a text starts a suffix of up to LONGEST words. Suffixes are
routed by their leading words, so that those with a common beginning meet, and
sorted there word by word into smaller, equal and larger ones. The size of an
equal part is the count of its words as a phrase. Parts that are too small to hold
a frequent phrase are dropped unsorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq, gt, lt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircask.llm.batches import Shared
from aircask.session import materialize, run_dir

LONGEST = 4
# Pairs are first counted in this many buckets. A pair in a small bucket is rare.
BUCKETS = 1 << 26
TOKENS_AT_ONCE = 2_000_000
BREAK = b"\xff"  # no UTF-8 text has this byte
_PLAIN = bytes(0x20 if b == 0x09 else 0xFF if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if 0x41 <= b <= 0x5A else b
               for b in range(256))
WORD_COLUMNS = [f"w{i}" for i in range(LONGEST)]
SUFFIX = ", ".join(f"{c} long" for c in WORD_COLUMNS) + ", n long"


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and BREAK for each punctuation mark or line end."""
    return (text or "").encode().translate(_PLAIN).replace(BREAK, b" \xff ").split()


class _Keys(dict):
    """A number for each word of one language; 0 stands for a break."""

    def __init__(self, lang: str):
        super().__init__({BREAK: 0})
        self.prefix = lang.encode() + b"\0"

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh64_intdigest(self.prefix + word) | 1
        return key


def _keyed(batches) -> Iterator[tuple[np.ndarray, dict[str, _Keys]]]:
    """The keys of all words of about two million tokens at a time, with a break after each text, and the keys by language."""
    known: dict[str, _Keys] = {}
    parts, total = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = words_and_breaks(text.as_py())
            words.append(BREAK)
            keys = known.get(lang) or known.setdefault(lang, _Keys(lang))
            parts.append(np.fromiter(map(keys.__getitem__, words), np.uint64, len(words)))
            total += len(words)
            if total >= TOKENS_AT_ONCE:
                yield np.concatenate(parts), known
                known, parts, total = {}, [], 0
    if parts:
        yield np.concatenate(parts), known


def _buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
    return (mixed >> np.uint64(32)).astype(np.int64) & (BUCKETS - 1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def _word_counts(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n) of all words."""
    def run(batches):
        for keys, known in _keyed(batches):
            found, counts = np.unique(keys, return_counts=True)
            for lang, words in known.items():
                del words[BREAK]
                numbers = np.fromiter(words.values(), np.uint64, len(words))
                yield pa.RecordBatch.from_pydict({
                    "key": numbers.view(np.int64), "lang": pa.array([lang] * len(words), pa.string()),
                    "word": pa.array(list(words), pa.binary()).cast(pa.string()),
                    "n": counts[np.searchsorted(found, numbers)]})

    return _texts(docs).mapInArrow(run, "key long, lang string, word string, n long") \
        .groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def _frequent_buckets(docs: DataFrame, least: int) -> np.ndarray:
    """Whether each bucket of pairs holds at least `least`, as packed bits: BUCKETS / 8 bytes at any size of `docs`."""
    def run(batches):
        for keys, _ in _keyed(batches):
            inside = (keys[:-1] > 0) & (keys[1:] > 0)
            bucket, n = np.unique(_buckets(keys[:-1][inside], keys[1:][inside]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"bucket": bucket.astype(np.int32), "n": n.astype(np.int32)})

    often = _texts(docs).mapInArrow(run, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bits = often.groupBy(F.shiftright("bucket", 5).alias("word")) \
        .agg(F.expr("bit_or(shiftleft(1, bucket % 32))").alias("bits")).toArrow()
    packed = np.zeros(BUCKETS // 32, np.int32)
    packed[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return packed


def _suffixes(docs: DataFrame, least: int) -> DataFrame:
    """(w0, w1, ..., n): the different suffixes of each batch and how often each occurs there.

    They end before a break, and before a word that makes a rare pair with the one before it: 0 stands for what is cut.
    """
    shared = Shared(docs.sparkSession, _frequent_buckets(docs, least))

    def run(batches):
        bits = shared.value
        for keys, _ in _keyed(batches):
            bucket = _buckets(keys[:-1], keys[1:])
            joined = (keys[:-1] > 0) & (keys[1:] > 0) & (bits[bucket >> 5] >> (bucket & 31) & 1 > 0)
            keys, joined = np.append(keys, np.zeros(LONGEST, np.uint64)), np.append(joined, np.zeros(LONGEST, bool))
            starts = np.flatnonzero(joined)
            columns, going = [keys[starts]], np.ones(len(starts), bool)
            for i in range(1, LONGEST):
                going = going & joined[starts + i - 1]
                columns.append(np.where(going, keys[starts + i], np.uint64(0)))
            order = np.lexsort(columns[::-1])
            columns = [c[order] for c in columns]
            new = np.flatnonzero(np.logical_or.reduce([np.diff(c, prepend=~c[:1]) != 0 for c in columns]))
            yield pa.RecordBatch.from_pydict({**{name: c[new].view(np.int64) for name, c in zip(WORD_COLUMNS, columns)},
                                              "n": np.diff(new, append=len(order))})

    return _texts(docs).mapInArrow(run, SUFFIX)


def sort_phrases(columns: list[np.ndarray], n: np.ndarray, least: int, emit: Callable[[int, int, int], None]) -> None:
    """Call emit(row, length, count) for each phrase of the suffixes that can reach `least`.

    A three-way quicksort of row numbers by the word at one depth after another:
    rows with the same word go on to the next depth, and their summed `n` is the
    count of the phrase so far. Parts below `least` are left unsorted. Phrases that
    begin the lowest or the highest suffix are given at any count, as the
    suffixes next to these may lie elsewhere.
    """
    if not len(n):
        return
    order = np.lexsort(columns[::-1])[[0, -1]]
    edges = [tuple(c[i] for c in columns) for i in order]
    # (rows, depth, whether the lowest and the highest suffix are among them)
    parts = [(np.arange(len(n)), 0, (True, True))]
    while parts:
        rows, depth, on_edge = parts.pop()
        if not len(rows) or n[rows].sum() < least and not any(on_edge):
            continue
        words = columns[depth][rows]
        pivot = np.partition(words[[0, len(words) // 2, -1]], 1)[1]
        lower, on_edge, higher = (tuple(e and side(edge[depth], pivot) for e, edge in zip(on_edge, edges)) for side in (lt, eq, gt))
        parts += [(rows[words < pivot], depth, lower), (rows[words > pivot], depth, higher)]
        same = rows[words == pivot]
        if pivot == 0:
            continue  # the suffix ends here
        count = int(n[same].sum())
        if count >= least or any(on_edge):
            if depth:
                emit(same[0], depth + 1, count)
            if depth + 1 < len(columns):
                parts.append((same, depth + 1, on_edge))


def phrase_counts(docs: DataFrame, least: int, folder: str) -> DataFrame:
    """(words array<long>, n) of each phrase of 2 to LONGEST words that occurs at least `least` times."""
    suffixes = materialize(_suffixes(docs, least), f"{folder}/suffixes")

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        columns, n = [table[c].to_numpy() for c in WORD_COLUMNS], table["n"].to_numpy()
        found: list[tuple[list[int], int]] = []
        sort_phrases(columns, n, least, lambda row, length, count: found.append(([int(c[row]) for c in columns[:length]], count)))
        yield pa.RecordBatch.from_pydict({"words": pa.array([w for w, _ in found], pa.list_(pa.int64())),
                                          "n": pa.array([c for _, c in found], pa.int64())})

    # Ranges of suffixes split even a beginning that very many share. Only phrases at their ends meet again in the sum.
    return suffixes.repartitionByRange(*WORD_COLUMNS).mapInArrow(run, "words array<long>, n long") \
        .groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """`phrases` with the score of their weakest cut and the counts `l` and `r` of its two parts."""
    counts = phrases.select("words", "n").unionByName(words.select(F.array("key").alias("words"), "n"))
    cuts = phrases.select("words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .withColumn("first", F.slice("words", F.lit(1), F.col("k"))) \
        .withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first") \
        .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr("cast(n as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("words", "n").agg(weakest).select("words", "n", "cut.score", "cut.l", "cut.r")


def _within_longer(phrases: DataFrame) -> DataFrame:
    """(words, longer): phrases inside longer ones, and the highest count of those."""
    spans = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    inside = F.array(*[F.when(F.size("words") > F.lit(max(size, start + size - 2)), F.slice("words", start, size)) for start, size in spans])
    return phrases.where(F.size("words") > 2).select(F.explode(inside).alias("words"), "n").where("words is not null") \
        .groupBy("words").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, least: int = 30, best: int = 2000, kept_percent: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `best` phrases of 2 to 4 words.

    Texts have A-Z in lower case and are cut at . , ; : ! ? and line ends;
    phrases don't cross cuts. `a` counts a phrase, at least `least` times, and `n`
    all words of its language. The score is 2,000,000 * a / (l + r), rounded down,
    where `l` and `r` count the two parts of the phrase at the cut that scores
    lowest, the first such cut. A phrase inside a longer one that occurs at least
    `kept_percent` % as often is left out. Ranks go by score, `a` and the phrase's
    bytes. A null language counts as 'und' and a null text as empty. Repeated rows
    each count, other columns are ignored, and an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "collocations")
    words = materialize(_word_counts(docs), f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    phrases = materialize(phrase_counts(docs, least, folder), f"{folder}/phrases")
    often = words.where(F.col("n") >= least)
    kept = _scored(phrases, often).join(_within_longer(phrases), "words", "left") \
        .where(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(n as decimal(20, 0)) * {kept_percent}")
    spelled = kept.select("*", F.posexplode("words").alias("place", "key")).join(often.select("key", "lang", "word"), "key") \
        .groupBy("words", "lang", F.col("n").alias("a"), "l", "r", "score") \
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
