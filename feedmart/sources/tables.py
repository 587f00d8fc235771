"""The input tables of the feed jobs, read from one folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("feed_lines", "feed_files", "feed_clients", "region_lov", "outlet_regions",
               "customer_increments")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class FeedTables:
    """Raw feed lines, delivered file versions, the client registry, lookups and
    the customer dimension stored by the previous system."""

    lines: DataFrame
    files: DataFrame
    clients: DataFrame
    regions: DataFrame
    outlets: DataFrame
    increments: DataFrame
    # Gated and staged current content, when computed once for many reports.
    validated: DataFrame | None = None
    staged: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeedTables":
        t = {name: read_table(spark, folder, name) for name in FEED_TABLES}
        return cls(lines=t["feed_lines"], files=t["feed_files"], clients=t["feed_clients"],
                   regions=t["region_lov"], outlets=t["outlet_regions"],
                   increments=t["customer_increments"])
