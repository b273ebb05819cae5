"""Near-duplicate documents by the bits of their shingles' hashes."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import map_rows
from aircask.llm.components import connected_components
from aircask.session import materialize, run_dir

SEED = 42
SEGMENTS = 8
WIDTH = 64 // SEGMENTS

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256)[None, :]


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    Words are split at ASCII white space after lower-casing A-Z. Bit i is set
    if it is set in more than half of the shingles' hashes, repeats counted. A
    text of fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])] or [digest(joined, SEED)]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    per_byte = np.bincount((octets + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
    majority = (per_byte @ _BYTE_BITS).ravel() * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row; a null text counts as empty."""
    def make():
        return lambda ids, texts: {"doc_id": ids, "fingerprint": [fingerprint(t or b"", shingle) for t in texts]}

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
                    "doc_id long, fingerprint long", make)


def _ring(bits: Column, start: int) -> Column:
    """The 64 bits turned so that segment `start` comes first."""
    turn = start * WIDTH
    return bits if not turn else F.shiftrightunsigned(bits, turn).bitwiseOR(F.shiftleft(bits, 64 - turn))


def _chain_keys(bits: Column, max_bits: int) -> Column:
    """The values of which two fingerprints within `max_bits` share at least one.

    Lay the segments in a ring. Some chain of segments then keeps every prefix
    of length n within n * max_bits / SEGMENTS differing bits. As long as that
    budget is below 1, segments must be equal; while it is below 2, at most one
    of the further segments differs. So one key for each start and each segment
    that may differ covers all such pairs.
    """
    equal = next(n for n in range(SEGMENTS, -1, -1) if n * max_bits < SEGMENTS)
    within_one = next(n for n in range(SEGMENTS, -1, -1) if n * max_bits < 2 * SEGMENTS)
    keys = []
    for start in range(SEGMENTS):
        for free in range(equal, within_one):
            mask = sum(((1 << WIDTH) - 1) << (n * WIDTH) for n in range(within_one) if n != free)
            shared = _ring(bits, start).bitwiseAND(F.lit(mask))
            keys.append(F.struct(F.lit(start).cast("byte").alias("start"), F.lit(free).cast("byte").alias("free"),
                                 shared.alias("shared")))
    return F.array(*keys)


def _chain_holds(differing: Column, start: Column, max_bits: int) -> Column:
    """Whether the chain from `start` keeps every prefix within its proportional budget."""
    cases = F.lit(False)
    for first in range(SEGMENTS):
        turned = _ring(differing, first)
        held = F.lit(True)
        for n in range(1, SEGMENTS):
            part = turned.bitwiseAND(F.lit((1 << (n * WIDTH)) - 1))
            held = held & (F.bit_count(part) <= n * max_bits // SEGMENTS)
        cases = cases | ((start == first) & held)
    return cases


def close_pairs(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of the distinct values in `distinct(fingerprint)` that differ in 1 to `max_bits` bits.

    `max_bits` may be 0 to 7. Chains of segments give the candidates; each is then compared on all 64 bits.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    if max_bits == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a != b")
    keyed = distinct.select("fingerprint", F.explode(_chain_keys(F.col("fingerprint"), max_bits)).alias("key")) \
        .select("fingerprint", "key.*")
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    same = [left[c] == right[c] for c in ("start", "free", "shared")]
    found = left.join(right, [*same, F.col("a") < F.col("b"), F.bit_count(differing) <= max_bits,
                              _chain_holds(differing, left["start"], max_bits)])
    return found.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of linked documents that each document belongs to.

    Documents whose fingerprints differ in at most `max_bits` bits are linked,
    and component_id is the smallest doc_id reachable over links. Copies share
    one fingerprint, so only distinct fingerprints are compared. Every input row
    gives a row: repeated rows repeat, texts without words are linked to each
    other, and a row without doc_id takes the id of its group, if that has one.
    Columns other than doc_id and text are ignored.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    marked = materialize(fingerprints(docs, shingle), f"{folder}/fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{folder}/distinct")
    linked = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    members = distinct.join(linked, distinct.fingerprint == linked.node, "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = materialize(members.join(smallest, "component").select("fingerprint", "component_id"), f"{folder}/groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
