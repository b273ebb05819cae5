"""Packing of tokenised documents into training sequences of one length, with little room left over.

Items are packed in groups. Each group puts its longest item first, every item
into the fullest bin that still has room for it. Nearly full bins are done. The
others enter the next round as items of their own, dealt to fewer groups, until
one group holds all that is left or a round finds nothing more to join.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircask.llm.batches import Shared, map_rows
from aircask.llm.bpe import byte_letters
from aircask.session import materialize, run_dir

# How byte-level vocabularies cut text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ITEMS_AT_ONCE = 50_000
NEARLY_FULL = 0.99


def encoding(tokenizer: str) -> tiktoken.Encoding:
    """An encoder for the content of a byte-level tokenizer file whose ids follow the order of its merges."""
    spec, value = json.loads(tokenizer), {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(value.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row: its token ids in pieces of at most `size`.

    `end` follows the last token of each text; a null text counts as empty and
    has only that. Texts over `size` tokens are cut so that all pieces but the
    first are full. `start` counts the tokens before a piece. `ids` are packed as
    little-endian unsigned 32-bit numbers. Rows with repeated or null ids stay;
    columns other than doc_id and text are ignored.
    """
    shared = Shared(docs.sparkSession, tokenizer)

    def make():
        encode = encoding(shared.value).encode_to_numpy

        def apply(doc_ids, texts):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = np.append(encode(text or "", allowed_special="all"), end).astype("<u4")
                first = (len(ids) - 1) % size + 1
                for piece, start in enumerate([0, *range(first, len(ids), size)]):
                    part = ids[start:start + size if piece else first]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
            return dict(zip(["doc_id", "piece", "start", "length", "ids"], map(list, zip(*rows))))

        return apply

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"),
                    "doc_id long, piece int, start long, length long, ids binary", make)


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item. Items go in the order given, each into the fullest bin with room for it.

    A bin has the number of its first item.
    """
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]  # by room left
    rooms = 0  # bit r is set if a bin has room r
    bins, offsets = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    for item, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            found = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
            bins[item], offsets[item] = found, size - room
        else:
            found, room = item, size
        if room > length:
            open_bins[room - length].append(found)
            rooms |= 1 << room - length
    return bins, offsets


def _packed(groups, size: int):
    """Pack each group of bins (bin, length, item, offset), where rows of one bin stay together."""
    def run(table: pa.Table) -> pa.Table:
        found = {name: table[name].to_numpy() for name in ("bin", "length", "item", "offset")}
        bins, first, inverse = np.unique(found["bin"], return_index=True, return_inverse=True)
        lengths = found["length"][first]
        order = np.lexsort((bins, -lengths))  # the longest first; the same in every run
        place, shift = np.empty(len(bins), np.int64), np.empty(len(bins), np.int64)
        new, offset = best_fit(lengths[order], size)
        place[order], shift[order] = order[new], offset
        filled = np.zeros(len(bins), np.int64)
        np.add.at(filled, place, lengths)
        return pa.table({"bin": bins[place][inverse], "length": filled[place][inverse], "item": found["item"],
                         "offset": found["offset"] + shift[inverse]})

    return groups.applyInArrow(run, "bin long, length long, item long, offset long")


def pack(items: DataFrame, size: int, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """`items` with `sequence_id` and `offset`: where each lies in a sequence of at most `size` tokens.

    `length` says how long an item is, from 1 to `size`; rows with any other or no
    length raise an error, as they fit nowhere. Sequences have no gaps: each item
    starts where another ends. All columns and repeated rows are kept. About
    `at_once` items are packed together in a task.
    """
    folder = run_dir(items.sparkSession, "packing")
    # Once written, the numbers stay the same in every later read.
    numbered = materialize(items.withColumn("_item", F.monotonically_increasing_id()), f"{folder}/items")
    if not numbered.where(f"length is null or length < 1 or length > {size}").isEmpty():
        raise ValueError(f"items must be 1 to {size} long")
    rows = numbered.select(F.col("_item").alias("bin"), F.col("length").cast("long"), F.col("_item").alias("item"),
                           F.lit(0).cast("long").alias("offset"))
    full = F.col("length") >= size * NEARLY_FULL
    done, left, bins, rounds = [rows.where(F.col("length") == size)], rows.where(F.col("length") < size), None, 0
    while True:
        before = bins if bins is not None else left.count()
        groups = max(1, -(-before // at_once))
        dealt = left.withColumn("_group", F.pmod(F.xxhash64("bin", F.lit(rounds)), F.lit(groups)))
        packed = materialize(_packed(dealt.groupBy("_group"), size), f"{folder}/round-{rounds}")
        left, rounds = packed.where(~full), rounds + 1
        bins = left.where("offset = 0").count()
        if groups == 1 or bins > 0.99 * before:
            break
        done.append(packed.where(full))
    placed = packed
    for part in done:
        placed = placed.unionByName(part)
    placed = placed.select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"), "offset")
    return numbered.join(placed, "_item").drop("_item")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the pieces of each sequence, one after another."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    # A hexadecimal join keeps the bytes whole.
    joined = F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part["ids"])), ""))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
