"""Near copies among vectors by cross-polytope hashing.

Fast Hadamard transforms with random signs rotate a vector; its hash is the axis it then
lies closest to. Several rotations make one bucket, and a vector also looks into the
buckets of its next best axes. Vectors that meet in a bucket are compared exactly.

A pair may meet in several tables. Each vector carries all its buckets, so a task sees
where two vectors met first and counts the pair only there: links are counted and joined
into groups without any pair leaving the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import bound_batches
from feedmart.llm.components import connected_components
from feedmart.session import shared_root

#: Cosine from which vectors are linked; share of pairs just there that may go unseen.
LEAST_COSINE, MISSED = 0.95, 0.0005
#: Other buckets that a vector looks into, buckets a table has for each vector, and
#: vectors of one bucket that are compared at a time with as many others.
PROBES, BUCKETS_PER_VECTOR, BLOCK = 4, 16, 2048
SEED, CHOICES = 42, 3
VECTOR = "node long, copies long, embedding array<double>"


def rotated(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """``rows`` after sign changes and Hadamard transforms, one for each row of ``signs``."""
    for sign in signs:
        rows, half = rows * sign, 1
        while half < rows.shape[1]:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), -1)
            half *= 2
    return rows


def buckets(rows: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """For every row and table the vector's own bucket and then the next best ones."""
    width = 1 << max(1, (rows.shape[1] - 1).bit_length())
    padded = np.zeros((len(rows), width))
    padded[:, :rows.shape[1]] = rows
    signs = np.random.default_rng(SEED).choice([-1.0, 1.0], size=(tables, rotations, 3, width))
    found = np.zeros((len(rows), tables, PROBES + 1), np.int32)
    for table in range(tables):
        # The cheapest ways to choose an axis per rotation, built up one rotation at a time.
        cost, code = np.zeros((len(rows), 1)), np.full((len(rows), 1), rows.shape[1], np.uint64)
        for sign in signs[table]:
            turned = rotated(padded, sign)
            axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :CHOICES + 1]
            value = np.take_along_axis(turned, axes, 1)
            loss = np.abs(value[:, :1]) - np.abs(value)
            axis = (2 * axes + (value < 0)).astype(np.uint64)
            cost = (cost[:, :, None] + loss[:, None]).reshape(len(rows), -1)
            code = (code[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + axis[:, None] + np.uint64(1)).reshape(len(rows), -1)
            best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES + 1]
            cost, code = np.take_along_axis(cost, best, 1), np.take_along_axis(code, best, 1)
        code = np.pad(code, ((0, 0), (0, PROBES + 1 - code.shape[1])), mode="edge")
        found[:, table] = ((code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return found


def meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bucket in which pairs of (own, next best ...) buckets meet; beyond 32 bits if none."""
    none = np.int64(1 << 40)
    first = np.where((b == a[:, :1]).any(1), a[:, 0].astype(np.int64), none)
    return np.minimum(first, np.where((a == b[:, :1]).any(1), b[:, 0].astype(np.int64), none))


def choose_tables(size: int, count: int) -> tuple[int, int]:
    """Tables and rotations for ``count`` vectors of ``size`` components. Made-up pairs
    right at the least cosine tell how many tables are needed to miss hardly any."""
    rotations = max(1, math.ceil(math.log(max(2, BUCKETS_PER_VECTOR * count)) / math.log(max(4, 2 * size))))
    x, y = np.random.default_rng(SEED).normal(size=(2, 2000, max(2, size)))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y *= math.sqrt(1 - LEAST_COSINE ** 2) / np.linalg.norm(y, axis=1)[:, None]
    met = (meet(buckets(x, 1, rotations)[:, 0], buckets(LEAST_COSINE * x + y, 1, rotations)[:, 0]) < 1 << 40).mean()
    return max(2, math.ceil(math.log(MISSED) / math.log(1 - min(max(met, 0.05), 0.99)))), rotations


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, whatever their size."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors of a list column, vectors of one length at a time."""
    lengths, values = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, unit(values[starts[at, None] + np.arange(n)])


def compare(node: np.ndarray, copies: np.ndarray, rows: np.ndarray, codes: np.ndarray, block: np.ndarray,
            table: int, bucket: int, first: int, second: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links of one bucket's blocks that no earlier bucket has: the linked vectors, the
    smallest one they are joined to here, and how many others each is linked to."""
    a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
    links, left, right = np.zeros(len(node), np.int64), [], []
    for start in range(0, len(a), 256):
        part = a[start:start + 256]
        x, y = np.nonzero(rows[part] @ rows[b].T >= LEAST_COSINE)
        x, y = part[x], b[y]
        if first == second:
            x, y = x[node[x] < node[y]], y[node[x] < node[y]]
        for t in range(table + 1):
            where = meet(codes[x, t], codes[y, t])
            wanted = where == bucket if t == table else where == 1 << 40
            x, y = x[wanted], y[wanted]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        left.append(x)
        right.append(y)
    x, y = np.concatenate(left or [a]), np.concatenate(right or [a])
    order = np.argsort(node, kind="stable")
    root = np.empty(len(node), np.int64)
    root[order] = np.arange(len(node))
    while True:
        least, before = np.minimum(root[x], root[y]), root.copy()
        np.minimum.at(root, x, least)
        np.minimum.at(root, y, least)
        root = np.minimum(root, root[order[root]])
        if (root == before).all():
            break
    linked = np.flatnonzero(links)
    return node[linked], node[order[root[linked]]], links[linked]


def link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each run of rows with one place (table, bucket, first, second)."""
    place = ["table", "bucket", "first", "second"]

    def found(rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        keys = np.stack([rows[c].to_numpy() for c in place], 1).astype(np.int64)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        node, copies, block = (rows[c].to_numpy() for c in ("node", "copies", "block"))
        codes = rows["codes"].combine_chunks()
        codes = codes.flatten().to_numpy().reshape(len(codes), -1, PROBES + 1)
        vectors = rows["embedding"].combine_chunks()
        for start, end in zip(edges, edges[1:]):
            for at, group in by_length(vectors.slice(start, end - start)):
                if len(at) > 1:
                    at = at + start
                    yield compare(node[at], copies[at], group, codes[at], block[at], *keys[start].tolist())

    def batch_of(rows: pa.Table) -> pa.RecordBatch:
        parts = list(found(rows)) or [(np.zeros(0, np.int64),) * 3]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], names=["node", "root", "links"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        last = np.ones(len(rows), bool)
        for c in place:
            last &= rows[c].to_numpy() == rows[c][-1].as_py() if len(rows) else last
        done = len(rows) - int(last.sum())  # rows are sorted: the last place may go on
        held = rows.slice(done)
        if done:
            yield batch_of(rows.slice(0, done))
    if held is not None and len(held):
        yield batch_of(held)


def link_distinct(vectors: DataFrame) -> DataFrame:
    """Links between different vectors (node, copies, embedding), as (node, root, links):
    each vector's count of linked ones in a bucket, and one that it is joined to there.
    Large buckets are compared in blocks by several tasks."""
    size = vectors.agg(F.max(F.size("embedding")), F.count(F.lit(1))).first()
    tables, rotations = choose_tables(size[0] or 1, size[1])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.zeros((len(batch), tables, PROBES + 1), np.int32)
            for at, rows in by_length(batch.column("embedding")):
                codes[at] = buckets(rows, tables, rotations)
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * tables * (PROBES + 1), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    marked = vectors.select("node", "copies", "embedding").mapInArrow(mark, VECTOR + ", codes array<int>").checkpoint()
    step = PROBES + 1
    places = (marked.select("node", F.posexplode("codes").alias("at", "bucket"))
              .groupBy("node", F.expr(f"at div {step}").cast("int").alias("table"), "bucket")
              .agg(F.bool_or(F.col("at") % step == 0).alias("own")))
    shared = (places.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("own"))
              .where("n > 1 and own").select("table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = (places.join(shared, ["table", "bucket"]).withColumn("block", block)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("node", "table", "bucket", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    place = ["table", "bucket", "first", "second"]
    return (tasks.join(marked, "node").repartition(*place).sortWithinPartitions(*place)
            .mapInArrow(link_blocks, "node long, root long, links long"))


def group_near_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links (others within the least cosine), component_id (the smallest id that
    links reach) and kept (whether that is its own) for every id of ``vectors`` (vec_id,
    embedding).

    Vectors that are null, empty or zero, or hold null or non-finite components, are linked
    with nothing, nor are vectors of different lengths. Equal vectors are compared
    once and all linked. Rows without an id are left out; of several usable vectors with
    one id the smallest counts."""
    spark = vectors.sparkSession
    shared_root(spark)
    bound_batches(spark)
    usable = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    one = vectors.groupBy("vec_id").agg(F.min(F.when(usable, F.col("embedding"))).alias("embedding")).checkpoint()
    distinct = (one.where("embedding is not null").groupBy("embedding")
                .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    found = link_distinct(distinct).checkpoint()
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return one.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings of a folder."""
    return group_near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
