"""A word-pair language model with Katz backoff, learnt from and applied to whole tables of documents.

Every word and every pair of words that occurs is counted, in tables that are
partitioned by hash keys. Those that make up at least SHARE of the training
tokens are frequent. There are at most 1 / SHARE of them, so they fit in memory
everywhere. All other words and pairs are dealt out by key, as packed arrays, so
that counts and lookups of one key meet in one part of bounded size. Lookups
take TURNS, so that only one turn's keys are on disk at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import Shared
from aircask.session import materialize, run_dir, shuffles_removed

SHARE = 1e-6
DISCOUNTED = 5
END = b"\xff"  # no UTF-8 text has this byte
TOKENS_AT_ONCE = 500_000
BYTES_AT_ONCE = 1 << 18
TOKENS_IN_PART = 2_000_000
MOST_PARTS = 1 << 16
TURNS = 2  # a power of 2
ROTATED = 33
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTERS = np.where(_SPACE, 0, np.random.default_rng(1).integers(1, 2**64, 256, np.uint64))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of _BASE modulo 2 ** 64, and their inverses."""
    return tuple(np.multiply.accumulate(np.full(size, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))


def word_keys(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The odd numbers that stand for the words of a text, 63 bits of their hashes, and where they start. Pairs have even keys."""
    text = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[text], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    keys = np.zeros(len(starts), np.uint64)
    cuts = np.unique(np.searchsorted(starts, [*range(0, len(text), BYTES_AT_ONCE), len(text)]))
    for some in map(slice, cuts[:-1], cuts[1:]):
        # A word's hash is a polynomial of its bytes, whatever its place in the text.
        begin, end = starts[some][0], ends[some][-1]
        up, down = _powers(max(2 * BYTES_AT_ONCE, 1 << int(end - begin).bit_length()))
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(_LETTERS[text[begin:end]] * up[:end - begin], out=sums[1:])
        keys[some] = (sums[ends[some] - begin] - sums[starts[some] - begin]) * down[starts[some] - begin]
    keys = (keys ^ keys >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return (keys ^ keys >> np.uint64(32) | np.uint64(1)).view(np.int64), starts


def _tokenised(batches) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_ids, number of tokens, keys of all tokens), about half a million tokens at a time. Each text ends with END."""
    ids, texts, sizes, parts, size, total = [], [], [], [], 0, 0

    def cut() -> int:
        keys, starts = word_keys(b"".join(texts).lower())
        ends = np.searchsorted(starts, np.cumsum([len(t) for t in texts]))
        sizes.append(np.diff(ends, prepend=0))
        parts.append(keys)
        texts.clear()
        return len(keys)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append((text.as_py() or b"") + b" " + END + b" ")
            size += len(texts[-1])
            if size >= BYTES_AT_ONCE:
                total, size = total + cut(), 0
            if total >= TOKENS_AT_ONCE:
                yield pa.array(ids, pa.int64()), np.concatenate(sizes), np.concatenate(parts)
                ids, sizes, parts, total = [], [], [], 0
    if texts:
        cut()
    if ids:
        yield pa.array(ids, pa.int64()), np.concatenate(sizes), np.concatenate(parts)


def _sums(keys: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_pydict({"key": found, "n": n})


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal keys together, and where each key starts in that order."""
    order = np.argsort(keys)
    return order, np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings the keys of each part together, the parts that have any, and where these start in that order."""
    mixed = keys.view(np.uint64) * np.uint64(_BASE) >> np.uint64(32)
    part = (mixed % np.uint64(parts)).astype(np.uint16)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    return order, found.astype(np.int32), starts


def _packed(values: np.ndarray, starts) -> pa.Array:
    """The slices of an array of 8-byte numbers that begin at `starts`. Their first bytes stand together, and so on, to compress well."""
    return pa.array([pa.compress(pa.py_buffer(v.view(np.uint8).reshape(-1, 8).T.copy()), "zstd", asbytes=True)
                     for v in np.split(values, starts[1:])[:len(starts)]], pa.binary())


def _unpacked(packed: pa.BinaryScalar, kind: type = np.int64) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(packed.as_buffer()), "zstd") as stream:
        return np.frombuffer(stream.read(), np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def _lists(values: pa.Array, starts) -> pa.ListArray:
    """The slices of an array that begin at `starts`."""
    return pa.ListArray.from_arrays(pa.array([*starts, len(values)], pa.int32()), values)


def _gathered(batches) -> Iterator[pa.Table]:
    """The rows of many batches together, about half a million at a time."""
    some, total = [], 0
    for batch in batches:
        some.append(batch)
        total += batch.num_rows
        if total >= TOKENS_AT_ONCE:
            yield pa.Table.from_batches(some)
            some, total = [], 0
    if total:
        yield pa.Table.from_batches(some)


def _sorted(offers: list[list[np.ndarray]]) -> list[np.ndarray]:
    """The keys, counts and weights of one part, in the order of the keys. Counts and weights end with those of no entry, 0."""
    if not offers:
        return [np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(1)]
    keys, *values = (np.concatenate(column) for column in zip(*offers))
    order = np.argsort(keys)
    return [keys[order], *(np.append(column[order], 0) for column in values)]


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Even keys of pairs of word codes."""
    first, second = first.view(np.uint64), second.view(np.uint64)
    turned = first << np.uint64(ROTATED) | first >> np.uint64(64 - ROTATED)
    return ((turned ^ second) & np.uint64(2**64 - 2)).view(np.int64)


def _before(codes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The code of the word before each token. A text starts after an END."""
    before = np.roll(codes, 1)
    before[np.cumsum(sizes) - sizes] = end
    return before


def discounts(times: dict[int, int], most: int = DISCOUNTED) -> np.ndarray:
    """Good-Turing factors for counts 1 to `most`; place 0 isn't used.

    `times` says how many pairs occur n times. Where it is too thin for a
    factor between 0 and 1, that count keeps n / (n + 1) of its weight.
    """
    factors = np.ones(most + 1)
    rest = (most + 1) * times.get(most + 1, 0) / max(1, times.get(1, 0))
    for n in range(1, most + 1):
        ratio = (n + 1) * times.get(n + 1, 0) / (n * max(1, times.get(n, 0)))
        factor = (ratio - rest) / (1 - rest) if rest < 1 else 0
        factors[n] = factor if 0 < factor < 1 else n / (n + 1)
    return factors


@dataclass
class Frequent:
    """What every task holds: arrays of at most 1 / SHARE entries each."""

    words: np.ndarray  # sorted keys
    counts: np.ndarray
    backoff: np.ndarray  # log10 weights
    end: int  # the code of END
    pairs: np.ndarray  # sorted keys
    pair_log: np.ndarray
    tokens: int
    distinct: int
    near: np.ndarray | None = None  # the first place for each beginning of a key, made where it is used

    @property
    def parts(self) -> int:
        """How many parts rarer words and pairs are dealt out to."""
        return min(MOST_PARTS, self.tokens // TOKENS_IN_PART + 1)

    @property
    def room(self) -> int:
        """What single words share: their counts, one more for each, and one for all words never seen."""
        return self.tokens + self.distinct + 1

    def codes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word, or -1, and its code: twice the place if it is frequent, else its odd key."""
        # Keys are hashes, so their first bits lead close to their places.
        if self.near is None:
            bits = len(self.words).bit_length() + 2
            self.shift = 64 - bits
            self.near = np.searchsorted(self.words, np.arange(-1 << bits - 1, 1 << bits - 1) << self.shift)
            self.steps = int(np.diff(self.near, append=len(self.words)).max())
        at, places = self.near[(keys >> self.shift) + len(self.near) // 2], np.full(len(keys), -1)
        for step in range(self.steps):
            place = np.minimum(at + step, len(self.words) - 1)
            np.copyto(places, place, where=self.words[place] == keys)
        return places, np.where(places >= 0, 2 * places, keys)


@dataclass
class Model:
    """Tables that are partitioned by their keys, and the frequent entries, which aren't in them.

    A pair that was never seen has the backoff weight of its first word times
    the probability of its second. `log` is the log10 of that weight for words,
    and for pairs that of their probability over what they would have unseen.
    """

    words: DataFrame  # key, n, log
    pairs: DataFrame  # key, log
    frequent: Frequent


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def train(docs: DataFrame, share: float = SHARE) -> Model:
    """Count the words and word pairs of all `docs` and turn them into probabilities.

    Tokens are the words between ASCII white space with A-Z in lower case, and
    one END for each row. A null text counts as empty. Rows are used as they
    are, repeated ones too. Without any rows, the model gives every word the
    same probability.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")

    def count_words(batches):
        for _, _, keys in _tokenised(batches):
            yield _sums(keys)

    with shuffles_removed(spark):
        words = materialize(_texts(docs).mapInArrow(count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                            f"{folder}/words")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end_key = int(word_keys(END)[0][0])
    listed = words.where((F.col("n") >= share * tokens) | (F.col("key") == end_key)).toPandas().sort_values("key")
    keys, counts = listed["key"].to_numpy(np.int64), listed["n"].to_numpy(np.int64)
    if not len(keys):
        keys, counts = np.array([end_key]), np.array([0])
    frequent = Frequent(keys, counts, np.zeros(len(keys)), 2 * int(np.searchsorted(keys, end_key)), np.zeros(0, np.int64),
                        np.zeros(0), int(tokens), int(distinct))
    shared, room = Shared(spark, frequent), frequent.room

    def count_pairs(batches):
        f = shared.value
        for _, sizes, found in _tokenised(batches):
            _, second = f.codes(found)
            first = _before(second, sizes, f.end)
            keys = pair_keys(first, second)
            order, starts = _grouped(keys)
            at, n = order[starts], np.diff(starts, append=len(keys))
            keys, first, second = keys[at], first[at], second[at]
            # All pairs that end in the same rare word meet, which tells how often it occurs.
            order, part, starts = _dealt(np.where(second % 2, second, keys), f.parts)
            yield pa.RecordBatch.from_pydict({"part": part, **{name: _packed(v[order], starts) for name, v in
                                                               {"first": first, "second": second, "n": n}.items()}})

    def add_pairs(packed: pa.Table) -> pa.Table:
        first, second, n = (np.concatenate([*map(_unpacked, packed[name])]) for name in ("first", "second", "n"))
        keys = pair_keys(first, second)
        order, starts = _grouped(keys)
        n, at = np.add.reduceat(n[order], starts), order[starts]
        keys, first, second = keys[at], first[at], second[at]
        rare = second % 2 != 0
        single = np.append(shared.value.counts, 0)[np.where(rare, -1, second // 2)]
        _, word = np.unique(second[rare], return_inverse=True)
        # Each token has one before it, so its pairs add up to the count of the word itself.
        single[rare] = np.bincount(word, n[rare])[word]
        return pa.table({"key": keys, "first": first, "n": n, "single": single + 1})

    with shuffles_removed(spark):
        pairs = materialize(
            _texts(docs).mapInArrow(count_pairs, "part int, first binary, second binary, n binary")
            .groupBy("part").applyInArrow(add_pairs, "key long, first long, n long, single long"),
            f"{folder}/pairs", compression="zstd")
    times = dict(map(tuple, pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()))
    factors = F.array(*[F.lit(float(f)) for f in discounts(times)[1:]])
    kept = F.when(F.col("n") <= DISCOUNTED, F.col("n") * F.element_at(factors, F.col("n").cast("int"))) \
        .otherwise(F.col("n").cast("double"))
    # Where no follower is discounted, one more token stands for all that weren't seen there.
    total = F.when(F.col("kept") < F.col("n"), F.col("n")).otherwise(F.col("n") + 1)
    # Each token has one follower, so n is also the count of the word itself.
    with shuffles_removed(spark):
        weights = materialize(
            pairs.groupBy("first").agg(F.sum("n").alias("n"), F.sum(kept).alias("kept"), F.sum("single").alias("seen"))
            .select("first", "n", F.log10(total).alias("total"),
                    F.log10((total - F.col("kept")) / total * room / (room - F.col("seen"))).alias("backoff")),
            f"{folder}/weights")
    is_frequent = F.col("first") % 2 == 0
    top = weights.where(is_frequent).toPandas()
    frequent.backoff[top["first"].to_numpy(np.int64) // 2] = top["backoff"].to_numpy(float)
    by_first = weights.select("first", (F.col("total") + F.col("backoff")).alias("unseen"))

    def scored(pairs: DataFrame) -> DataFrame:
        # A frequent word begins many pairs, so those aren't shuffled.
        return pairs.where(is_frequent).join(F.broadcast(by_first.where(is_frequent)), "first") \
            .unionByName(pairs.where(~is_frequent).join(by_first.where(~is_frequent), "first")) \
            .select("key", (F.log10(kept) - F.col("unseen") - F.log10(F.col("single") / room)).alias("log"))

    is_often = F.col("n") >= share * tokens
    top = scored(pairs.where(is_often)).toPandas().sort_values("key")
    frequent.pairs, frequent.pair_log = top["key"].to_numpy(np.int64), top["log"].to_numpy(float)
    return Model(weights.where(~is_frequent).select(F.col("first").alias("key"), "n", F.col("backoff").alias("log")),
                 scored(pairs.where(~is_often)), frequent)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row, as log10 probabilities of the whole text.

    A token's probability is that of its pair with the token before it. If the
    pair was never seen, it is the backoff weight of the token before times the
    token's own probability. `base_score` uses single words with one added to
    each count. Rows that share a doc_id are scored together; a null text counts
    as empty.
    """
    shared, room, parts = Shared(docs.sparkSession, model.frequent), model.frequent.room, model.frequent.parts

    def ask(batches, turn):
        f = shared.value
        for block, (ids, sizes, keys) in enumerate(_tokenised(batches), TaskContext.get().partitionId() << 32):
            owner = np.repeat(np.arange(len(ids)), sizes)
            places, codes = f.codes(keys)
            pairs = pair_keys(_before(codes, sizes, f.end), codes)
            # Rarer words and pairs are asked for in their parts, text by text. Each turn has its own.
            keys = np.column_stack([keys, pairs])
            rare = (keys >> 1 & TURNS - 1) == turn
            own = np.flatnonzero(rare[:, 1])
            pair_places = _find(f.pairs, pairs[own])
            rare[own, 1] = pair_places < 0
            rare[:, 0] &= places < 0
            settled = np.zeros((4, len(ids)))
            settled[3] = np.bincount(owner[own], np.append(f.pair_log, 0)[pair_places], len(ids))
            if turn == 0:
                base = np.log10((f.counts + 1) / room)
                # The words before the tokens of a text are its tokens again, as END is before the first and is the last.
                settled += [sizes, *(np.bincount(owner, np.append(values, 0)[places], len(ids))
                                     for values in (f.counts > 0, base, base + f.backoff))]
            # What the frequent entries settle goes along with any part.
            yield pa.RecordBatch.from_pydict({
                "part": np.array([sizes.sum() % parts], np.int32), "block": [block], "ids": _lists(ids, [0]), "owner": pa.nulls(1, pa.binary()),
                "sizes": pa.nulls(1, pa.binary()), "keys": pa.nulls(1, pa.binary()),
                "settled": _packed(settled.ravel(), [0])})
            keys, owner = keys[rare], np.repeat(owner, 2)[rare.ravel()]
            order, part, starts = _dealt(keys, parts)
            owner = owner[order]
            new = np.union1d(np.flatnonzero(np.diff(owner, prepend=-1)), starts)
            bounds = np.searchsorted(new, starts)
            yield pa.RecordBatch.from_pydict({
                "part": part, "block": np.full(len(part), block), "ids": pa.nulls(len(part), pa.list_(pa.int64())),
                "owner": _packed(owner[new], bounds), "sizes": _packed(np.diff(new, append=len(owner)), bounds), "keys": _packed(keys[order], starts), "settled": pa.nulls(len(part), pa.binary())})

    def offer(batches):
        for table in _gathered(batches):
            order, part, starts = _dealt(table["key"].to_numpy(), parts)
            yield pa.RecordBatch.from_pydict({"part": part, **{name: _packed(table[column].to_numpy()[order], starts) for name, column in
                                                               {"keys": "key", "seen": "seen", "log": "log"}.items()}})

    def answer(batches):
        part, table = None, None
        for batch in batches:
            for row in (dict(zip(batch.schema.names, values)) for values in zip(*batch.columns)):
                if row["part"].as_py() != part:
                    part, offers, table = row["part"].as_py(), [], None
                if row["log"].is_valid:
                    offers.append([_unpacked(row["keys"]), _unpacked(row["seen"]), _unpacked(row["log"], float)])
                    continue
                sums = row["settled"].as_py()
                if sums is None:
                    table = table or _sorted(offers)
                    keys, sizes = _unpacked(row["keys"]), _unpacked(row["sizes"])
                    at, word = _find(table[0], keys), keys % 2 != 0
                    seen, log = table[1][at], table[2][at]
                    single = np.where(word, np.log10((seen + 1) / room), 0)
                    sums = _packed(np.concatenate([np.add.reduceat(v, np.cumsum(sizes) - sizes) for v in
                                                   ((word & (seen > 0)) * 1.0, single, single + log)]), [0])[0].as_py()
                yield pa.RecordBatch.from_pydict({"block": [row["block"].as_py()], "ids": _lists(row["ids"].values, [0]) if row["ids"].is_valid
                                                  else pa.nulls(1, pa.list_(pa.int64())), "owner": pa.array([row["owner"].as_py()], pa.binary()),
                                                  "sums": pa.array([sums], pa.binary())})

    def add_answers(table: pa.Table) -> pa.Table:
        texts, answers = table.filter(pc.is_valid(table["ids"])), table.filter(pc.is_null(table["ids"]))
        sums = _unpacked(texts["sums"][0], float).reshape(4, -1).copy()
        for owner, more in zip(answers["owner"], answers["sums"]):
            sums[1:, _unpacked(owner)] += _unpacked(more, float).reshape(3, -1)
        return pa.table({"doc_id": texts["ids"][0].values, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                         "base_score": sums[2], "score": sums[3]})

    def added(sums: DataFrame) -> DataFrame:
        return sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])

    folder, answers = run_dir(docs.sparkSession, "language-model-scores"), []
    for turn in range(TURNS):
        own = F.pmod(F.shiftright("key", 1), F.lit(TURNS)) == turn
        offers = model.words.where(own).unionByName(model.pairs.where(own).withColumn("n", F.lit(0).cast("long"))) \
            .select("key", F.col("n").alias("seen"), "log").mapInArrow(offer, "part int, keys binary, seen binary, log binary")
        asked = _texts(docs).mapInArrow(
            partial(ask, turn=turn), "part int, block long, ids array<long>, owner binary, sizes binary, keys binary, settled binary")
        answered = offers.unionByName(asked, allowMissingColumns=True) \
            .repartitionById(parts, "part").sortWithinPartitions("part", F.col("log").isNull()) \
            .mapInArrow(answer, "block long, ids array<long>, owner binary, sums binary") \
            .groupBy("block").applyInArrow(add_answers, "doc_id long, n_tokens long, n_known long, base_score double, score double")
        with shuffles_removed(docs.sparkSession):
            answers.append(materialize(added(answered), f"{folder}/{turn}"))
    return added(reduce(DataFrame.unionByName, answers))
