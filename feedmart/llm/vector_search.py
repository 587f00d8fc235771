"""Exact top-k inner products with multi-resolution segment statistics.

Vectors are cut into a few long, then more and shorter segments. The means m and
deviations s of the segments bound the distance of two vectors from below, by the
sum of n * ((m1 - m2)^2 + (s1 - s2)^2) over segments of n components, and so bound
their inner product from above by the sum of n * (m1 * m2 + s1 * s2). Candidates
that no query can want are dropped coarse to fine; the rest are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import bound_batches

SCALE, TOP = 256, 5
#: Queries sent to the tasks at once (their count is checked), and those that are
#: pruned together; segments of the coarse and the fine level.
QUERIES_PER_BLOCK, PRUNED_TOGETHER, LEVELS = 10_000, 64, (4, 16)
FOUND = "query_id long, vec_id long, score long"


def statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that their products are bounds."""
    parts = np.array_split(rows, min(segments, rows.shape[1]) or 1, axis=1)
    return np.concatenate([np.sqrt(p.shape[1]) * np.stack([p.mean(1), p.std(1)], 1) if p.shape[1]
                           else np.zeros((len(p), 2)) for p in parts], axis=1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits count as the nearest
    64-bit integer."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


class BestSoFar:
    """The best candidates of some queries of one length, over many batches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, top: int):
        self.ids, self.vectors, self.top = ids, vectors, top
        self.levels = [statistics(vectors, n) for n in LEVELS]
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def offer(self, ids: np.ndarray, vectors: np.ndarray, levels: list[np.ndarray]) -> None:
        for own, other in zip(self.levels, levels):
            most = own @ other[:len(ids)].T
            wanted = (most + 1e-9 * np.abs(most) + 1e-3 >= self.least[:, None]).any(0)
            if not wanted.all():
                ids, vectors, levels = ids[wanted], vectors[wanted], [x[wanted] for x in levels]
                return self.offer(ids, vectors, levels) if len(ids) else None
        scores = products(self.vectors, vectors)
        for q in np.flatnonzero((scores >= self.least[:, None]).any(1)):
            new = (scores[q] >= self.least[q]) & (ids != self.ids[q])
            score, vec = (np.concatenate(x) for x in zip(self.found[q], (scores[q][new], ids[new])))
            best = np.lexsort((vec, -score))[:self.top]
            self.found[q] = score[best], vec[best]
            if len(best) == self.top:
                self.least[q] = score[best[-1]]


def by_length(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number components of the vectors of each length."""
    ids, sizes = ids.to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(size)]


def search(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of every query with all ``vectors`` (vec_id,
    embedding) but those of its own id, ties to the smaller id: query_id, rank,
    vec_id, score. Components count as whole numbers of 1/256. Rows without id or
    vector, or with null or non-finite components, take no part; vectors of other
    lengths are not compared. Queries go to the tasks in blocks of bounded size."""
    def usable(rows: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: F.coalesce(F.abs(SCALE * x.cast("double")) < float("inf"), F.lit(False)))
        return rows.where(F.col("vec_id").isNotNull() & fine).select("vec_id", "embedding")

    vectors, queries = usable(vectors), usable(queries)
    blocks = -(-2 * queries.count() // QUERIES_PER_BLOCK) or 1
    found = None
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()

        def look(batches: Iterator[pa.RecordBatch], table: pa.Table = table) -> Iterator[pa.RecordBatch]:
            groups: dict[int, list[BestSoFar]] = {}
            for chunk in table.to_batches():
                for ids, rows in by_length(chunk.column(0), chunk.column(1)):
                    for k in range(0, len(ids), PRUNED_TOGETHER):
                        part = slice(k, k + PRUNED_TOGETHER)
                        groups.setdefault(rows.shape[1], []).append(BestSoFar(ids[part], rows[part], top))
            for batch in batches:
                for ids, rows in by_length(batch.column(0), batch.column(1)):
                    levels = [statistics(rows, n) for n in LEVELS]
                    for group in groups.get(rows.shape[1], []):
                        group.offer(ids, rows, levels)
            for group in (g for same in groups.values() for g in same):
                for query, (score, vec) in zip(group.ids, group.found):
                    yield pa.RecordBatch.from_pydict({"query_id": np.full(len(vec), query), "vec_id": vec, "score": score})

        part = vectors.mapInArrow(look, FOUND)
        found = part if found is None else found.unionByName(part)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def search_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings of a folder for those whose id is divisible by 50."""
    bound_batches(spark)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
