"""Joins on keys of which a few hold very many rows.

All rows of a key meet in one task of a join. Here the frequent keys are found first, with
sketches of fixed size that every task fills and that merge into one. The rows of such a
key are dealt over several parts on one side and copied to each part on the other, so every
pair still arises exactly once, from several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task of a join is meant to take, and the most parts of a key.
ROWS_PER_PART, MOST_PARTS = 100_000, 1024
#: Frequent keys that are looked for, and counters a sketch has for them. A key with more
#: than a hundredth of all rows is never missed.
KEYS_SOUGHT, COUNTERS = 100, 10_000


def frequent_keys(rows: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``keys`` that hold more than ``rows_per_part`` of ``rows``, and ``_parts``, over how many
    parts to deal them. At most ``KEYS_SOUGHT`` rows."""
    found = rows.where(" and ".join(f"`{k}` is not null" for k in keys)).agg(
        F.expr(f"approx_top_k(to_json(struct({', '.join(f'`{k}`' for k in keys)})), {KEYS_SOUGHT}, {COUNTERS})").alias("top"))
    schema = ", ".join(f"`{k}` {dict(rows.dtypes)[k]}" for k in keys)
    return (found.select(F.explode("top").alias("top")).where(F.col("top.count") > rows_per_part)
            .select(F.from_json("top.item", schema).alias("key"),
                    F.least(F.ceil(F.col("top.count") / rows_per_part), F.lit(MOST_PARTS)).cast("int").alias("_parts"))
            .select("key.*", "_parts"))


def deal_and_copy(dealt: DataFrame, copied: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART,
                  counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``keys`` with a column ``_part`` to join on as well: the rows of
    frequent keys of ``dealt`` lie in one part each, those of ``copied`` in all.

    Keys are counted in ``dealt``, or in ``counted`` where that is cheaper to read: rows with
    some of the keys that are frequent where those of ``dealt`` are."""
    counted = dealt if counted is None else counted
    keys = [k for k in keys if k in counted.columns]
    rows = frequent_keys(counted, keys, rows_per_part).collect()  # KEYS_SOUGHT rows at most
    if not rows:
        return dealt.withColumn("_part", F.lit(0)), copied.withColumn("_part", F.lit(0))
    schema = ", ".join(f"`{k}` {dict(dealt.dtypes)[k]}" for k in keys) + ", _parts int"
    parts = F.broadcast(dealt.sparkSession.createDataFrame([tuple(r) for r in rows], schema))
    # The part follows from the row, so that a repeated task deals its rows alike.
    place = F.pmod(F.xxhash64(*[F.col(c) for c in dealt.columns if c not in keys]), F.coalesce("_parts", F.lit(1))).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    return (dealt.join(parts, list(keys), "left").withColumn("_part", place).drop("_parts"),
            copied.join(parts, list(keys), "left").withColumn("_part", every).drop("_parts"))
