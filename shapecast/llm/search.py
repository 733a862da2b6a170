"""Exact top-k search by inner product with MaxScore pruning over sharded postings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 2**16
NO_ID = np.iinfo(np.int64).max
NO_SCORE = -(2**62)


def max_score(queries: np.ndarray, shard: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k best (ids, scores) of a shard for each query; ties go to the smaller id.

    A component's bound is the most it can add to any score of the shard. Components are
    essential from the highest bound down until the rest could not lift a row over the k-th
    best score known; only rows whose essential sum plus the rest's bound reaches that
    score are probed in the other components. ``known`` holds the k-th best score that each
    query has from other shards. Scores are whole numbers below 2**53, so exact.
    """
    postings = np.ascontiguousarray(shard.T, dtype=np.float64)
    high, low = postings.max(axis=1), postings.min(axis=1)
    out = []
    for query, self_id, least in zip(queries.astype(np.float64), own, known, strict=True):
        bounds = np.maximum(query * high, query * low)
        spread = bounds - np.minimum(query * high, query * low)
        order = np.argsort(-spread, kind="stable")
        rest = np.concatenate((np.cumsum(bounds[order][::-1])[::-1], [0.0]))
        others = np.flatnonzero(ids != self_id)
        probe = others[: max(4 * k, 64)]
        seen = np.sort(query @ postings[:, probe])
        least = max(least, seen[-k]) if len(seen) >= k else least
        essential = min(len(order), max(1, int(np.argmax(rest < least)) if rest[-1] < least else len(order)))
        partial = query[order[:essential]] @ postings[order[:essential]]
        alive = others[partial[others] + rest[essential] >= least]
        scores = partial[alive] + query[order[essential:]] @ postings[np.ix_(order[essential:], alive)]
        best = np.lexsort((ids[alive], -scores))[:k]
        out.append((ids[alive][best], scores[best].astype(np.int64)))
    return out


class BestRows:
    """The ``k`` best rows of all shards shown so far, for each of a group of queries."""

    def __init__(self, own: np.ndarray, queries: np.ndarray, k: int):
        self.own, self.queries, self.k = own, queries, k
        self.ids, self.scores = np.full((len(own), k), NO_ID), np.full((len(own), k), NO_SCORE)

    def show(self, ids: np.ndarray, shard: np.ndarray) -> None:
        new_ids, new_scores = np.full_like(self.ids, NO_ID), np.full_like(self.scores, NO_SCORE)
        for i, (found, scores) in enumerate(max_score(self.queries, shard, ids, self.own, self.k, self.scores[:, -1])):
            new_ids[i, : len(found)], new_scores[i, : len(found)] = found, scores
        ids, scores = np.hstack((self.ids, new_ids)), np.hstack((self.scores, new_scores))
        best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.ids, self.scores = np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero(self.scores > NO_SCORE)
        return pa.RecordBatch.from_pydict({"query_id": self.own[query], "vec_id": self.ids[query, place], "score": self.scores[query, place]})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, np.ndarray, np.ndarray]]:
    """Consecutive rows of one group and kind: (group, whether they are queries, ids, vectors)."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("part", "tile", "width", "kind")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
            for at in range(start, end, SHARD_ROWS):
                rows = batch.slice(at, min(SHARD_ROWS, end - at))
                vectors = rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                yield tuple(keys[at][:3]), keys[at][3] == 0, rows.column("id").to_numpy(), vectors


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest whole-number inner products of each query with any other vector.

    Both frames have ``id`` and ``vector`` (array of whole numbers, no nulls); vectors of another
    width than the query's are not compared, nor is a row with the query's own id. Returns
    query_id, rank from 1, vec_id and score; ties go to the smaller id, and repeated rows
    count once. Vectors are dealt out to as many parts as a shuffle has partitions, and queries
    into tiles of about ``QUERY_ROWS``. Each part meets each tile: the tile's queries are held,
    and the part's vectors stream past them. So memory stays the same however many rows
    there are, and the work is even whatever the vectors hold.
    """
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    queries = queries.distinct()
    tiles = 1 + queries.count() // QUERY_ROWS

    def dealt(among: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(among)).cast("int")

    def all_of(among: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    width = F.size("vector").alias("width")
    asked = queries.select("id", "vector", width, F.lit(0).alias("kind"), dealt(tiles).alias("tile"), all_of(parts).alias("part"))
    known = vectors.distinct().select("id", "vector", width, F.lit(1).alias("kind"), all_of(tiles).alias("tile"), dealt(parts).alias("part"))
    met = asked.unionByName(known).repartition(parts, "part", "tile").sortWithinPartitions("part", "tile", "width", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, best = None, [], None
        for key, are_queries, ids, rows in _runs(batches):
            if key != group:
                if best:
                    yield best.rows()
                group, held, best = key, [], None
            if are_queries:
                held.append((ids, rows))
            elif held:
                best = best or BestRows(*(np.concatenate(side) for side in zip(*held, strict=True)), k)
                best.show(ids, rows)
        if best:
            yield best.rows()

    best = met.mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """(id, vector) with each component x turned into floor(scale * x); rows with a null id or vector, or with a null or non-finite component, are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(F.col(key).cast("long").alias("id"), values.alias("vector"))
