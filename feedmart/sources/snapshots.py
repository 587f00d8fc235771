"""A warehouse that publishes its loads as snapshots.

Every load writes new folders, ``<area>/load=<id>/client_code=<client>/period=<YYYY-MM>/``,
and none is ever changed. A snapshot is a small table that names the load to read for each
client and month. It is written aside and becomes visible by one rename, after all outputs
of the load: readers see all of them or none, and earlier snapshots stay as they were.

The file system must rename folders atomically, as HDFS and local disks do, and one job
publishes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedmart.operators.sizing import bounded_broadcast
from feedmart.sources.warehouse import AREAS, PARTITION_COLUMNS, TEXT_AREAS, TEXT_SCHEMA, Warehouse, hadoop_path

MANIFEST = "client_code string, period string, load string"
LEAF = [*PARTITION_COLUMNS, "load"]


class SnapshotWarehouse(Warehouse):
    """Reads come from one published snapshot: the one named ``snapshot``, else the latest
    when they are planned. Writes go to a load that nobody reads until :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        super().__init__(spark, root)
        self.snapshot = snapshot
        if snapshot is not None and snapshot not in self.published():
            raise ValueError(f"no snapshot {snapshot!r} is published")
        self.begin()

    def begin(self) -> str:
        """Start a new load, leaving what the last one wrote aside; returns its id."""
        self.load = uuid.uuid4().hex
        return self.load

    def area_path(self, area: str) -> str:
        return f"{self.root}/{area}/load={self.load}"

    def published(self) -> dict[str, str]:
        """The published snapshots, oldest first, with the folders of their manifests."""
        fs, pattern = hadoop_path(self.spark, f"{self.root}/snapshots/*")
        folders = sorted((s.getPath().getName(), s.getPath().toString()) for s in fs.globStatus(pattern) or [])
        return {name.split("_", 1)[1]: path for name, path in folders}

    def manifest(self) -> DataFrame:
        """The load that this warehouse reads for each client and month."""
        found = self.published()
        if not found:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(found[self.snapshot or list(found)[-1]])

    def stored(self, area: str, client: str | None = None, loads: list[str] | None = None) -> DataFrame:
        """Rows of an area from the given loads (default: all), with their ``load``."""
        schema = TEXT_SCHEMA if area in TEXT_AREAS else AREAS[area]
        schema = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in LEAF]])
        inside = "" if client is None else f"/client_code={client}"
        fs, pattern = hadoop_path(self.spark, f"{self.root}/{area}/load=*{inside}")
        paths = [s.getPath() for s in fs.globStatus(pattern) or []]
        paths = [str(p) for p in paths if loads is None or any(f"/load={x}" in str(p) for x in loads)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{area}")
        return reader.text(paths, lineSep="\n") if area in TEXT_AREAS else reader.parquet(*paths)

    def read(self, area: str, client: str | None = None) -> DataFrame:
        manifest = self.manifest()
        loads = [r[0] for r in manifest.select("load").distinct().collect()]  # one for each load job
        return self.stored(area, client, loads).join(bounded_broadcast(manifest), LEAF, "left_semi").drop("load")

    def publish(self, name: str, leaves: DataFrame) -> None:
        """Publish a snapshot: the latest one with ``leaves`` (client_code, period, load) in
        place of what it had for the same clients and months. A name is used once."""
        found = self.published()
        if name in found:
            raise ValueError(f"snapshot {name!r} is published already")
        if self.snapshot is not None:
            raise ValueError("a warehouse opened at an earlier snapshot can't publish")
        rows = self.manifest().join(leaves, [*PARTITION_COLUMNS], "left_anti").unionByName(leaves.select(*LEAF))
        aside = f"{self.root}/pending/{uuid.uuid4().hex}"
        rows.coalesce(1).write.parquet(aside)
        number = 1 + max((int(path.rsplit("/", 1)[1].split("_")[0]) for path in found.values()), default=0)
        fs, source = hadoop_path(self.spark, aside)
        _, target = hadoop_path(self.spark, f"{self.root}/snapshots/{number:08d}_{name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not publish snapshot {name!r}")

    def all_manifests(self) -> DataFrame:
        """The manifests of all snapshots, with the ``snapshot`` they belong to."""
        found = self.published()
        if not found:
            return self.spark.createDataFrame([], f"snapshot string, {MANIFEST}")
        name = F.regexp_extract(F.col("_metadata.file_path"), r"/snapshots/[0-9]+_([^/]+)/", 1)
        return self.spark.read.schema(MANIFEST).parquet(*found.values()).select(name.alias("snapshot"), *LEAF)
