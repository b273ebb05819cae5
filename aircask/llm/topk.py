"""Exact nearest vectors by integer inner product, scored against every vector."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircask.session import materialize, run_dir

SCALE = 64
QUERIES_IN_BLOCK = 512
VECTORS_IN_BLOCK = 4096
# Vector blocks that one task holds, and the number of tasks that small tables are spread over.
BLOCKS_IN_PART = 64
PARTS = 24


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, weights array<long>): floor(64 * x) of each component.

    Vectors that are null, empty or hold a null, NaN or infinite component are left out, as are rows without an id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite) \
        .select(F.col("vec_id").cast("long"), scaled.alias("weights"))


def _blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """One row for each block of about `size` vectors: its number, ids, vector lengths and weights, all packed."""
    count = max(1, math.ceil(rows.count() / size))
    numbered = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    packed = numbered.groupBy("block").agg(F.collect_list(F.struct("vec_id", "weights")).alias("rows"))
    return packed.select(F.col("block").alias(name), F.col("rows.vec_id").alias(f"{name}_ids"),
                         F.transform("rows.weights", F.size).alias(f"{name}_sizes"),
                         F.flatten("rows.weights").alias(f"{name}_weights"))


def _sparse(sizes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of the components that aren't 0, ordered by term."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    term = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = np.flatnonzero(weights)
    kept = kept[np.argsort(term[kept], kind="stable")]
    return row[kept], term[kept], weights[kept]


def scores(query_sizes, query_weights, sizes, weights) -> np.ndarray:
    """Inner products of all queries (rows) with all vectors (columns), accumulated term by term.

    The postings of a term are the vectors that have it. Each query with that
    term adds its weight times theirs to its own row of scores. Where nearly all
    vectors have the term, whole rows are added instead of single places.
    """
    bound = np.abs(query_weights).max(initial=0) * float(np.abs(weights).max(initial=0)) * max([0, *sizes])
    kind = np.int32 if bound < 2**31 else np.int64
    total = np.zeros((len(query_sizes), len(sizes)), kind)
    query_row, query_term, query_weight = _sparse(query_sizes, query_weights)
    row, term, weight = _sparse(sizes, weights.astype(kind))
    query_weight = query_weight.astype(kind)
    for t in np.unique(query_term):
        postings = slice(*np.searchsorted(term, [t, t + 1]))
        places, values = row[postings], weight[postings]
        dense = len(places) * 4 > len(sizes)
        if dense:
            line = np.zeros(len(sizes), kind)
            line[places] = values
        for i in range(*np.searchsorted(query_term, [t, t + 1])):
            if dense:
                total[query_row[i]] += query_weight[i] * line
            else:
                total[query_row[i], places] += query_weight[i] * values
    return total


def _best(score: np.ndarray, ids: np.ndarray, query_id: int, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids, without the query itself."""
    places = np.flatnonzero(ids != query_id)
    if len(places) > k:
        limit = np.partition(score[places], len(places) - k)[len(places) - k]
        places = places[score[places] >= limit]
    return places[np.lexsort((ids[places], -score[places].astype(np.int64)))][:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products over all vectors but its own.

    Both tables hold (vec_id, embedding). Ties go to the smaller vec_id, and a
    query with fewer than k candidates returns them all. Vectors of different
    lengths are compared over the components that both have. Rows with a
    repeated vec_id each count as a candidate. Other columns are ignored.

    Queries and vectors are packed into blocks. Every pair of blocks is scored
    on its own and keeps k results a query; the kept ones are merged at the end.
    Vector blocks are sent once, to parts of bounded size, and the queries, of
    which there are fewer, to each part.
    """
    folder = run_dir(vectors.sparkSession, "topk")
    asked = materialize(_blocks(quantised(queries), QUERIES_IN_BLOCK, "query"), f"{folder}/queries")
    held = materialize(_blocks(quantised(vectors), VECTORS_IN_BLOCK, "vector"), f"{folder}/vectors")
    n_asked, n_held = asked.count(), held.count()
    parts = max(math.ceil(n_held / BLOCKS_IN_PART), min(n_held, PARTS))
    if not n_asked or not n_held:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    left = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = held.withColumn("part", F.col("vector") % parts)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                values = [column[i].values.to_numpy(zero_copy_only=False) for column in batch.columns]
                query_ids, query_sizes, query_weights, ids, sizes, weights = values
                total = scores(query_sizes, query_weights, sizes, weights)
                best = [_best(line, ids, q, k) for line, q in zip(total, query_ids)]
                counts, places = [len(b) for b in best], np.concatenate(best)
                owner = np.repeat(np.arange(len(best)), counts)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[owner], "vec_id": ids[places],
                                                  "score": total[owner, places].astype(np.int64)})

    columns = [f"{side}_{part}" for side in ("query", "vector") for part in ("ids", "sizes", "weights")]
    # Packed blocks look small to the optimiser, but neither side has a size bound, so none is broadcast.
    found = left.join(right.hint("merge"), "part").select(*columns) \
        .mapInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
