"""Toxicity of documents by a vote of the labelled examples that are nearest to them.

Texts are vectors of TF-IDF weights, and examples are near by their cosine. The
index holds the examples in blocks, with the highest weight of each term in a
block. These bound the cosines that a block can reach, so blocks that can't hold a
nearer example than those found are skipped, and the result stays exact.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import Shared, rows_of
from aircask.session import materialize, run_dir

# Labelled documents that are indexed, chosen by a hash of their ids. All are taken if there are fewer.
MOST_EXAMPLES = 5000
# One in so many examples votes. This and the beginnings were chosen by leave-one-out votes on training labels.
VOTING = 25
# Terms are words and their first letters, for words that are longer.
BEGINNINGS = (4, 6)
IN_BLOCK = 1000
TEXTS_AT_ONCE = 256
# Terms in more than this share of a block are multiplied as a dense matrix.
COMMON = 1 / 16
# A cosine and the number of its example share one integer, so that equal cosines are told apart the same way everywhere.
COSINE_BITS, EXAMPLE_BITS = 40, 20

_WORDS = re.compile(r"[^\W\d_]+")
_NO_LETTERS = {i: " " for i in range(128) if not chr(i).isalpha()}


def _words(text: str) -> list[str]:
    """The runs of letters in a text, in lower case. Without letters beyond ASCII, splitting at blanks finds them faster."""
    return text.lower().translate(_NO_LETTERS).split() if text.isascii() else _WORDS.findall(text.lower())


class _Places(dict):
    """The place of each term among the known ones, or else its key; -1 for terms that aren't known."""

    def __init__(self, known: dict[int, int] | None, mark: str = ""):
        super().__init__()
        self.known, self.mark = known, mark

    def __missing__(self, term: str) -> int:
        key = xxhash.xxh64_intdigest(term + self.mark) >> 1
        place = self[term] = key if self.known is None else self.known.get(key, -1)
        return place


class _Terms(dict):
    """A number for each word met so far. `table` holds its terms: their places among the known terms, or else their keys; -1 for none."""

    def __init__(self, known: np.ndarray | None = None):
        super().__init__()
        self.places = None if known is None else dict(zip(known.tolist(), range(len(known))))
        # Many words share a beginning, so those are looked up once.
        self.beginnings = [_Places(self.places, "-") for _ in BEGINNINGS]
        self.table = np.zeros((0, 1 + len(BEGINNINGS)), np.int64)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number

    def of(self, words: np.ndarray) -> np.ndarray:
        """A row of terms for each word number."""
        if self.new:
            place = _Places(self.places).__missing__
            columns = [list(map(place, self.new))]
            columns += [[found[w[:k]] if len(w) > k else -1 for w in self.new] for k, found in zip(BEGINNINGS, self.beginnings)]
            self.table, self.new = np.concatenate([self.table, np.array(columns, np.int64).T]), []
        return self.table[words]


def count_terms(texts: list[str | None], terms: _Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, n): how often each text has each term, ordered by text and term."""
    words = [Counter(_words(t or "")) for t in texts]
    sizes = [len(w) for w in words]
    term = terms.of(np.fromiter(map(terms.__getitem__, chain.from_iterable(words)), np.int64, sum(sizes))).ravel()
    each = 1 + len(BEGINNINGS)
    n = np.repeat(np.fromiter(chain.from_iterable(w.values() for w in words), np.int64, sum(sizes)), each)
    owner = np.repeat(np.arange(len(texts)), np.array(sizes, np.int64) * each)
    kept = term >= 0
    term, n, owner, keys = term[kept], n[kept], owner[kept], None
    if terms.places is None:  # keys are too long to share a number with their text
        keys, term = np.unique(term, return_inverse=True)
    span, bits = int(term.max(initial=0)) + 1, int(n.max(initial=0)).bit_length()
    # Text, term and count share one number, as plain numbers are sorted fastest.
    both = np.sort((owner * span + term) << bits | n)
    n, both = both & (1 << bits) - 1, both >> bits
    new = np.flatnonzero(np.diff(both, prepend=-1))
    owner, term = np.divmod(both[new], span)
    return owner, term if keys is None else keys[term], np.add.reduceat(n, new) if len(new) else n[:0]


class Vectors:
    """Texts as unit vectors of weighted terms: for each entry its text, its term and its weight, ordered by text."""

    def __init__(self, size: int, owner: np.ndarray, term: np.ndarray, weight: np.ndarray):
        norm = np.sqrt(np.bincount(owner, weight * weight, size))
        norm[norm == 0] = 1
        self.size, self.owner, self.term, self.weight = size, owner, term, weight / norm[owner]

    def rows(self, chosen: np.ndarray) -> Vectors:
        """The vectors at these places, in this order."""
        starts = np.searchsorted(self.owner, chosen)
        sizes = np.searchsorted(self.owner, chosen, "right") - starts
        at, some = _spread(starts, sizes), object.__new__(Vectors)
        some.size, some.owner, some.term, some.weight = len(chosen), np.repeat(np.arange(len(chosen)), sizes), self.term[at], self.weight[at]
        return some


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of slices that start at `starts`, one slice after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block:
    """The entries of some examples by term. Common terms are columns of a dense matrix."""

    def __init__(self, examples: Vectors, n_terms: int):
        order = np.argsort(examples.term, kind="stable")
        term, owner, weight = examples.term[order], examples.owner[order], examples.weight[order]
        self.size, counts = examples.size, np.bincount(term, minlength=n_terms)
        self.highest = np.zeros(n_terms, np.float32)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        if len(first):
            self.highest[term[first]] = np.nextafter(np.maximum.reduceat(weight, first).astype(np.float32), np.float32(2))
        common = np.flatnonzero(counts > COMMON * self.size)
        self.column = np.full(n_terms, -1, np.int32)
        self.column[common] = np.arange(len(common))
        dense = self.column[term] >= 0
        self.common = np.zeros((len(common), self.size))
        self.common[self.column[term[dense]], owner[dense]] = weight[dense]
        self.owner, self.weight = owner[~dense].astype(np.int32), weight[~dense]
        counts[common] = 0
        self.starts = np.append(0, np.cumsum(counts)).astype(np.int32)

    def bounds(self, queries: Vectors) -> np.ndarray:
        """What the cosines of each query to these examples can't exceed."""
        return np.bincount(queries.owner, queries.weight * self.highest[queries.term], queries.size)

    def cosines(self, queries: Vectors) -> np.ndarray:
        """A row for each query, with its cosine to each example."""
        column = self.column[queries.term]
        dense = column >= 0
        matrix = np.zeros((queries.size, len(self.common)))
        matrix[queries.owner[dense], column[dense]] = queries.weight[dense]
        term, owner, weight = queries.term[~dense], queries.owner[~dense], queries.weight[~dense]
        sizes = self.starts[term + 1] - self.starts[term]
        at = _spread(self.starts[term], sizes)
        rest = np.bincount(np.repeat(owner * self.size, sizes) + self.owner[at], np.repeat(weight, sizes) * self.weight[at],
                           queries.size * self.size)
        return matrix @ self.common + rest.reshape(queries.size, self.size)


class Index:
    """All examples in blocks. Those with the same most common term, thus mostly of one language, lie together by length.

    The few terms of short texts weigh much, so blocks of longer ones have lower bounds without them.
    """

    def __init__(self, examples: Vectors, n_terms: int, in_block: int = IN_BLOCK):
        self.size = examples.size
        # Terms ranked from the most to the least common.
        rank = np.empty(n_terms, np.int64)
        rank[np.argsort(-np.bincount(examples.term, minlength=n_terms), kind="stable")] = np.arange(n_terms)
        first = np.flatnonzero(np.diff(examples.owner, prepend=-1))
        leading = np.full(examples.size, -1)
        if len(first):
            leading[examples.owner[first]] = np.minimum.reduceat(rank[examples.term], first)
        order = np.lexsort((np.bincount(examples.owner, minlength=examples.size), leading))
        self.blocks = [(part, Block(examples.rows(part), n_terms)) for part in np.split(order, range(in_block, len(order), in_block))]

    def nearest(self, queries: Vectors, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(cosines, examples): the k nearest examples of each query, nearest first, ties to the lower number.

        `own` gives for each query the example that is the query itself and doesn't count. Missing ones have cosine 0.
        """
        best = np.full((queries.size, k), -1)
        bounds = np.stack([block.bounds(queries) for _, block in self.blocks])
        for at in np.argsort(-bounds.sum(axis=1), kind="stable"):
            part, block = self.blocks[at]
            least = (best.min(axis=1) >> EXAMPLE_BITS) / 2**COSINE_BITS
            rows = np.flatnonzero(bounds[at] * (1 + 1e-6) >= least)
            if not len(rows):
                continue
            found = np.rint(block.cosines(queries.rows(rows)) * 2**COSINE_BITS).astype(np.int64) << EXAMPLE_BITS
            found |= 2**EXAMPLE_BITS - 1 - part
            if own is not None:
                found[own[rows][:, None] == part] = -1
            best[rows] = np.partition(np.concatenate([best[rows], found], axis=1), -k, axis=1)[:, -k:]
        best = -np.sort(-best, axis=1)
        return np.maximum(best >> EXAMPLE_BITS, 0) / 2**COSINE_BITS, 2**EXAMPLE_BITS - 1 - (best & 2**EXAMPLE_BITS - 1)


def calibrated(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the logistic curve that turns votes into probabilities."""
    x, curve = np.stack([np.ones(len(votes)), votes], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        curve += np.linalg.solve(slope, x.T @ (toxic - p) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


class Voter:
    """The labelled examples as counts of terms, in small types, as every executor gets a copy. `ready` makes the index."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, known: np.ndarray, weights: np.ndarray, sizes: np.ndarray, term: np.ndarray, n: np.ndarray):
        self.ids, self.toxic, self.known, self.weights = ids, toxic.astype(np.int8), known, weights.astype(np.float32)
        self.sizes, self.term, self.n = sizes.astype(np.int32), term.astype(np.int32), n.astype(np.int32)
        self.prior, self.k = float(toxic.mean()), max(1, len(ids) // VOTING)

    def vectors(self, size: int, owner: np.ndarray, term: np.ndarray, n: np.ndarray) -> Vectors:
        return Vectors(size, owner, term, (1 + np.log(n)) * self.weights[term])

    def ready(self) -> Voter:
        self.examples = self.vectors(len(self.ids), np.repeat(np.arange(len(self.ids)), self.sizes), self.term, self.n)
        self.index = Index(self.examples, len(self.known))
        return self

    def vote(self, queries: Vectors, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(votes, cosines, examples): the toxic share of each query's nearest examples, weighted by cosine."""
        cosines, examples = self.index.nearest(queries, self.k, own)
        total = cosines.sum(axis=1)
        votes = np.where(total > 0, (cosines * self.toxic[examples % len(self.ids)]).sum(axis=1) / np.where(total > 0, total, 1), self.prior)
        return votes, cosines, examples


def _examples(docs: DataFrame, labels: DataFrame, folder: str) -> pa.Table:
    """(doc_id, toxic, terms, n) of at most MOST_EXAMPLES labelled documents, by doc_id."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    ids = docs.select(F.col("doc_id").cast("long")).join(known, "doc_id").distinct()
    chosen = materialize(ids.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MOST_EXAMPLES), f"{folder}/chosen")

    def count(batches):
        terms = _Terms()
        for ids, texts, toxic in rows_of(batches, TEXTS_AT_ONCE):
            owner, term, n = count_terms(texts, terms)
            ends = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(toxic, pa.int32()),
                "terms": pa.ListArray.from_arrays(ends, term), "n": pa.ListArray.from_arrays(ends, n)})

    # The chosen rows have a fixed bound, so they go to where the texts are.
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
    return texts.mapInArrow(count, "doc_id long, toxic int, terms array<long>, n array<long>").toArrow() \
        .sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()


def _counted(docs: DataFrame, known: np.ndarray, folder: str) -> DataFrame:
    """(doc_id, size, entries) of every row: how many known terms it has, and for each its place and count.

    Texts are taken apart once, here. Places are stored as distances from the one before; these are small and pack well.
    """
    shared = Shared(docs.sparkSession, known)

    def run(batches):
        terms = _Terms(shared.value)
        for ids, texts in rows_of(batches, TEXTS_AT_ONCE):
            owner, term, n = count_terms(texts, terms)
            ends = np.searchsorted(owner, np.arange(len(ids) + 1))
            gaps, first = np.diff(term, prepend=0), np.flatnonzero(np.diff(owner, prepend=-1))
            gaps[first] = term[first]
            entries = np.stack([gaps, n], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "size": np.diff(ends).astype(np.int32),
                "entries": pa.array([pa.compress(entries[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(ends, ends[1:])], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return materialize(texts.mapInArrow(run, "doc_id long, size int, entries binary"), f"{folder}/counted")


def _unpacked(batches):
    """(rows, text, term, n) for a few hundred rows of `_counted` at a time."""
    for part in (b.slice(start, TEXTS_AT_ONCE) for b in batches for start in range(0, b.num_rows, TEXTS_AT_ONCE)):
        sizes = part.column("size").to_numpy()
        entries = np.frombuffer(b"".join(pa.decompress(packed.as_buffer(), 8 * size, "zstd", asbytes=True)
                                         for packed, size in zip(part.column("entries"), sizes.tolist())), np.int32).reshape(-1, 2)
        total = np.append(0, np.cumsum(entries[:, 0], dtype=np.int64))
        yield part, np.repeat(np.arange(len(sizes)), sizes), total[1:] - np.repeat(total[np.cumsum(sizes) - sizes], sizes), entries[:, 1]


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the `size` known terms occurs."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for _, _, term, _ in _unpacked(batches):
            total += np.bincount(term, minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": found.astype(np.int32), "docs": total[found]})

    totals = counted.select("size", "entries").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    frequencies = np.ones(size, np.int64)
    frequencies[totals["term"].to_numpy()] = totals["docs"].to_numpy()
    return frequencies


def train(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, Shared, tuple[float, float]] | None:
    """All documents as `_counted` gives them, the labelled examples, and the curve that calibrates votes; None without examples.

    The curve is learnt from the examples' votes on each other.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "toxicity")
    examples = _examples(docs, labels, folder)
    if not examples.num_rows:
        return None
    entries = {name: examples[name].combine_chunks() for name in ("terms", "n")}
    known, term = np.unique(entries["terms"].flatten().to_numpy(), return_inverse=True)
    counted = _counted(docs, known, folder)
    weights = np.log(1 + counted.count() / _document_frequencies(counted, len(known)))
    toxic = examples["toxic"].to_numpy()
    shared = Shared(spark, Voter(examples["doc_id"].to_numpy(), toxic, known, weights, np.diff(entries["terms"].offsets.to_numpy()),
                                 term, entries["n"].flatten().to_numpy()))

    def run(batches):
        voter = shared.value.ready()
        for (places,) in rows_of(batches, TEXTS_AT_ONCE):
            own = np.array(places)
            yield pa.RecordBatch.from_pydict({"place": own, "vote": voter.vote(voter.examples.rows(own), own)[0]})

    votes = spark.range(len(toxic)).mapInArrow(run, "place long, vote double").toArrow()
    return counted, shared, calibrated(votes["vote"].to_numpy(), toxic[votes["place"].to_numpy()])


def toxicity(docs: DataFrame, labels: DataFrame, evidence: int = 5) -> DataFrame:
    """(doc_id, score, neighbours) of every row: how likely its text is toxic, and the nearest examples.

    One in VOTING labelled examples votes on a text, those with the highest cosine
    of TF-IDF vectors, weighted by that cosine. The score is the probability that
    such a vote means, learnt from the examples' votes on each other. `neighbours`
    are the `evidence` nearest ones. A text without any term of an example, such as
    a null or empty one, has none, and its vote is the toxic share of all examples. Without
    labels the score is 0. At most MOST_EXAMPLES labelled documents are used.
    Every row gives a row, with repeated or null ids too; other columns are ignored.
    """
    trained = train(docs, labels)
    if not trained:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("neighbours"))
    counted, shared, curve = trained

    def run(batches):
        voter = shared.value.ready()
        for part, owner, term, n in _unpacked(batches):
            votes, cosines, examples = voter.vote(voter.vectors(part.num_rows, owner, term, n))
            near = [voter.ids[e[:evidence][c[:evidence] > 0]].tolist() for c, e in zip(cosines, examples)]
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-curve[0] - curve[1] * votes)),
                                              "neighbours": pa.array(near, pa.list_(pa.int64()))})

    return counted.mapInArrow(run, "doc_id long, score double, neighbours array<long>")
