"""Near copies by SimHash fingerprints and covering locality-sensitive hashing.

Every bit position carries a vector of radius + 1 bits. Each non-zero vector v
gives a table that keeps the positions whose vector is not orthogonal to v. For
any set of at most `radius` positions some v is orthogonal to all of them, so two
fingerprints that differ only there agree in that table: no link is missed.

Within a table, fingerprints that share a one-bit neighbour are at most two bits
apart, and any two that are so share one. Grouping by neighbour finds all links
without comparing pairs, however large a bucket is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.llm.components import connected_components
from feedmart.session import shared_root

SHINGLE_WORDS, SEED = 3, 42
#: Links join fingerprints with at most this many differing bits.
RADIUS = 2


def covering_masks(radius: int = RADIUS) -> list[int]:
    """The bits that each table keeps, as 64-bit masks."""
    vectors = [1 + i % ((2 << radius) - 1) for i in range(64)]
    return [sum(1 << i for i, u in enumerate(vectors) if (u & v).bit_count() % 2)
            for v in range(1, 2 << radius)]


def fingerprint_text(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = ends[min(size, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_arrow(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(t) for t in texts.to_pylist()], pa.int64())


def fingerprint(text: str | Column) -> Column:
    """The SimHash of every text as a signed 64-bit integer."""
    return F.arrow_udf(fingerprint_arrow, "long")(text)


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprints`` (fp) within two
    bits of each other: members of a neighbour's group hang on its smallest."""
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks()]
    signed = [(1 << i) - (1 << 64) * (i == 63) for i in range(64)]
    tables = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("bucket"))
                       for k, m in enumerate(masks)])
    kept = fingerprints.select("fp", F.explode(tables).alias("t")).select("fp", "t.*")
    shared = (kept.groupBy("table", "bucket").agg(F.min("fp").alias("x"), F.max("fp").alias("y"))
              .where("x != y").select("table", "bucket"))
    flips = F.array(*[F.array(F.lit(0), *[F.lit(b) for i, b in enumerate(signed) if not m >> i & 1])
                      for m in covering_masks()])
    near = (kept.join(shared, ["table", "bucket"])
            .select("table", "fp", F.explode(F.get(flips, F.col("table"))).alias("flip"))
            .select("table", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near")))
    groups = (near.groupBy("table", "near").agg(F.collect_list("fp").alias("fps"))  # a neighbour has 64 at most
              .where(F.size("fps") > 1))
    return (groups.select(F.array_min("fps").alias("b"), F.explode("fps").alias("a"))
            .where("a != b").distinct())


def group_near_copies(documents: DataFrame) -> DataFrame:
    """doc_id, fp and component_id (the smallest id that links reach) for every row
    of ``documents`` (doc_id, text). A text without words has fingerprint zero
    and is linked like any other; rows without an id get their group's."""
    shared_root(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint("text").alias("fp")).checkpoint()
    first = marked.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(link_fingerprints(first.select("fp"))).select(
        F.col("node").alias("fp"), "component")
    named = first.join(parts, "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    ids = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(ids, "component").select("fp", "component_id").checkpoint()
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document of a folder."""
    return group_near_copies(read_documents(spark, folder)).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
