"""Exact search for the vectors with the highest inner product.

Vectors are packed into blocks, and every block of queries meets every block
of candidates. Within such a pair, statistics of vector segments bound the
distance from below: for segments of length ``s`` with means ``m`` and
deviations ``d``, the squared distance of two vectors is at least the sum of
``s * ((m1 - m2)**2 + (d1 - d2)**2)``, which bounds their inner product from
above. Few long segments are tried first, then more short ones, and only
candidates that could still be among the best are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 512
#: Blocks of either side that one task compares.
PART_BLOCKS = 64
#: Numbers of segments, from coarse to fine.
RESOLUTIONS = (4, 16)


def _packed(rows: DataFrame, block: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` in blocks of equal vector length: ``size``, ``ids``, ``vectors``, ``name``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def full(size: int) -> pa.RecordBatch:
            own = waiting.pop(size)
            return pa.RecordBatch.from_pydict({
                "size": pa.array([size], pa.int32()), "ids": [np.array([i for i, _ in own], np.int64).tobytes()],
                "vectors": [np.array([v for _, v in own], np.float64).tobytes()]})

        for batch in batches:
            for i, v in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.setdefault(len(v), []).append((i, v))
                if len(waiting[len(v)]) == block:
                    yield full(len(v))
        for size in list(waiting):
            yield full(size)

    return rows.mapInArrow(pack, "size int, ids binary, vectors binary").withColumn("name", F.monotonically_increasing_id())


def _dealt(blocks: DataFrame, tasks: int) -> DataFrame:
    """Stored blocks in parts of at most about ``PART_BLOCKS``, and in ``tasks`` parts or more if there are as many blocks."""
    n = blocks.count()
    return blocks.repartition(max(1, min(n, max(tasks, -(-n // PART_BLOCKS)))))


def segment_features(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled so that inner products bound those of the vectors."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(edges, edges[1:])]
    return np.concatenate([np.stack([p.mean(axis=1) * p.shape[1] ** 0.5 for p in parts], axis=1),
                           np.stack([p.std(axis=1) * p.shape[1] ** 0.5 for p in parts], axis=1)], axis=1)


def best_in_block(query: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """For each query its ``k`` best vectors of the block as (query position, id, score)."""
    bounds = [(segment_features(query, r), segment_features(vectors, r)) for r in RESOLUTIONS]
    # room for rounding in the bounds
    slack = 1e-9 * (1 + np.linalg.norm(query, axis=1) * np.linalg.norm(vectors, axis=1).max())
    coarse = bounds[0][0] @ bounds[0][1].T
    found = []
    for i, q in enumerate(query):
        others = np.flatnonzero(ids != query_ids[i])
        if len(others) > k:
            high = others[np.argpartition(coarse[i, others], -k)[-k:]]
            least = (vectors[high] @ q).min() - slack[i]
            others = others[coarse[i, others] >= least]
            for own, all_ in bounds[1:]:
                others = others[all_[others] @ own[i] >= least]
        scores = vectors[others] @ q
        order = np.lexsort((ids[others], -scores))[:k]
        found += [(i, int(ids[others[j]]), int(scores[j])) for j in order]
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components are scaled and rounded down to whole numbers first, so scores
    are exact up to 2**53. Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores are ordered by the smaller id. Rows with a
    null id, a null vector or a null or non-finite component take no part. A
    query is not compared with rows of its own id, nor with vectors of
    another length; a repeated query row is answered once for each row.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & sound & (F.size(vector) > 0))
    picked = [F.col(vec_id).cast("long").alias("id"), whole.alias("vector")]
    candidates = stored(_packed(rows.select(*picked), CANDIDATE_BLOCK), "candidates")
    queries = stored(_packed(rows.where(is_query).select(*picked), QUERY_BLOCK), "queries")
    own_side = _dealt(queries, 1).select("size", F.col("name").alias("query_block"), F.col("ids").alias("query_ids"),
                                         F.col("vectors").alias("query"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(len(batch)):
                size, block, own_ids, own, ids, all_ = (c[r].as_py() for c in batch.columns)
                own_ids, ids = np.frombuffer(own_ids, np.int64), np.frombuffer(ids, np.int64)
                own, all_ = (np.frombuffer(x, np.float64).reshape(-1, size) for x in (own, all_))
                found = best_in_block(own, own_ids, all_, ids, k)
                at = [x[0] for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(found), pa.int64()), pa.array(at, pa.int32()),
                     pa.array(own_ids[at] if at else [], pa.int64()), pa.array([x[1] for x in found], pa.int64()),
                     pa.array([x[2] for x in found], pa.int64())],
                    names=["query_block", "at", "query_id", "vec_id", "score"])

    # A task reads one part of each side. A broadcast would pass all queries through the driver.
    pairs = _dealt(candidates, vectors.sparkSession.sparkContext.defaultParallelism).join(own_side.hint("shuffle_replicate_nl"), "size")
    best = pairs.select("size", "query_block", "query_ids", "query", "ids", "vectors").mapInArrow(
        compare, "query_block long, at int, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_block", "at").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
