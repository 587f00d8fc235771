"""The warehouse: one folder per area, partitioned by client and period.

Layout: ``<root>/<area>/client_code=<client>/period=<YYYY-MM>/part-*``. Client
and period are attributes of the path, read back as STRING partition columns
(declared, never inferred, so a client ``007`` stays distinct from ``7``).

Each (client, period) leaf is replaced as a whole when its load reruns, and
writes never touch other leaves. An area or client folder that is missing,
or holds only temporary or marker files left by a stopped run, reads as empty.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedmart.sources.dimension import CUSTOMER_SCHEMA

PARTITION_COLUMNS = ("client_code", "period")

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("failed_rule", T.StringType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("orders_cnt", T.IntegerType()),
    T.StructField("payment_sum", T.DoubleType()),
])
MART_SCHEMA = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("orders_cnt", T.IntegerType()),
    T.StructField("payment_sum", T.DoubleType()),
    T.StructField("days_old", T.IntegerType()),
    T.StructField("region_id", T.IntegerType()),
])
STATS_SCHEMA = T.StructType([
    T.StructField("rows", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("null_payments", T.LongType()),
    T.StructField("unknown_regions", T.LongType()),
    T.StructField("negative_counts", T.LongType()),
    T.StructField("negative_payments", T.LongType()),
    T.StructField("min_reg_date", T.DateType()),
    T.StructField("max_reg_date", T.DateType()),
    T.StructField("min_orders", T.IntegerType()),
    T.StructField("max_orders", T.IntegerType()),
    T.StructField("sum_orders", T.LongType()),
    T.StructField("min_payment", T.DoubleType()),
    T.StructField("max_payment", T.DoubleType()),
    T.StructField("sum_payment", T.DoubleType()),
])
SHIFT_SCHEMA = T.StructType([
    T.StructField("previous_period", T.StringType()),
    T.StructField("orders_shift", T.DoubleType()),
    T.StructField("payment_shift", T.DoubleType()),
])
MART_CHANGE_SCHEMA = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("reg_date", T.DateType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("orders_cnt", T.IntegerType()),
    T.StructField("payment_sum", T.DoubleType()),
    T.StructField("change", T.StringType()),
    T.StructField("copies", T.LongType()),
])
TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

# Area name -> row schema (without the partition columns).
AREAS = {
    "bad_data": QUARANTINE_SCHEMA,
    "dim": CUSTOMER_SCHEMA,
    "fact": FACT_SCHEMA,
    "mart": MART_SCHEMA,
    "mart_changes": MART_CHANGE_SCHEMA,
    "stats": STATS_SCHEMA,
    "stats_shift": SHIFT_SCHEMA,
}
TEXT_AREAS = ("bad_data_text", "dim_text", "fact_text", "mart_text")


def _with_partitions(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(c, T.StringType())
                                               for c in PARTITION_COLUMNS])


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


class Warehouse:
    """Partitioned storage of quarantine, dimension, facts, mart and statistics."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----- paths
    def area_path(self, area: str) -> str:
        return f"{self.root}/{area}"

    def leaf_path(self, area: str, client: str, period: str) -> str:
        return f"{self.area_path(area)}/client_code={client}/period={period}"

    # ----- reads
    def read(self, area: str, client: str | None = None) -> DataFrame:
        """All stored rows of an area (one client's when given), with
        ``client_code`` and ``period`` columns."""
        schema = _with_partitions(TEXT_SCHEMA if area in TEXT_AREAS else AREAS[area])
        base = self.area_path(area)
        path = base if client is None else f"{base}/client_code={client}"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", base)
        df = reader.text(path, lineSep="\n") if area in TEXT_AREAS else reader.parquet(path)
        return df if df.inputFiles() else self.spark.createDataFrame([], schema)

    def _exists(self, path: str) -> bool:
        fs, found = hadoop_path(self.spark, path)
        return fs.exists(found)

    # ----- writes
    def write_leaf(self, df: DataFrame, area: str, client: str, period: str) -> None:
        """Replace one (client, period) leaf with ``df``; an empty ``df`` empties it."""
        rows = df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])
        writer = rows.write.mode("overwrite")
        if area in TEXT_AREAS:
            writer.text(self.leaf_path(area, client, period))
        else:
            writer.parquet(self.leaf_path(area, client, period))

    def write_partitions(self, df: DataFrame, area: str,
                         targets: Iterable[tuple[str, str]] | None = None) -> None:
        """Replace every (client, period) leaf present in ``df``, in one job.

        Only leaves that receive rows are replaced (dynamic partition
        overwrite). Each of ``targets`` that gets no rows but already has a
        leaf is emptied with its own leaf write, so an empty result still
        clears what an earlier run stored.
        """
        before = self._leaf_files(area) if targets else {}
        # REBALANCE groups rows by leaf so each leaf gets few files, while
        # adaptive execution still splits a hot client-month across tasks.
        writer = (df.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITION_COLUMNS))
        if area in TEXT_AREAS:
            writer.text(self.area_path(area))
        else:
            writer.parquet(self.area_path(area))
        stale = [leaf for leaf in set(targets or ()) if leaf in before]
        if stale:  # a leaf that got rows has new files only
            after = self._leaf_files(area)
            empty = self.spark.createDataFrame([], df.schema)
            for client, period in sorted(leaf for leaf in stale if before[leaf] & after.get(leaf, set())):
                self.write_leaf(empty, area, client, period)

    def _leaf_files(self, area: str) -> dict[tuple[str, str], set[str]]:
        """Names of the data files of every (client, period) leaf of an area, from one listing."""
        leaves: dict[tuple[str, str], set[str]] = {}
        fs, pattern = hadoop_path(self.spark, f"{self.area_path(area)}/client_code=*/period=*/part-*")
        for status in fs.globStatus(pattern) or []:
            path = status.getPath()
            leaf = path.getParent()
            key = (leaf.getParent().getName().split("=", 1)[1], leaf.getName().split("=", 1)[1])
            leaves.setdefault(key, set()).add(path.getName())
        return leaves

    def existing_leaves(self, area: str) -> set[tuple[str, str]]:
        """(client, period) leaves that an area stores."""
        return set(self._leaf_files(area))

    def read_log(self, name: str, schema: str) -> DataFrame:
        """Rows that jobs have added to a log of this warehouse."""
        path = self.area_path(name)
        return self.spark.read.schema(schema).parquet(path) if self._exists(path) else self.spark.createDataFrame([], schema)

    def add_to_log(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.area_path(name))

    def loaded_files(self) -> DataFrame:
        """Ids of the file versions that finished catch-up loads logged."""
        return self.read_log("loaded_files", "file_id long")

    def log_loaded_files(self, files: DataFrame) -> None:
        """Add the ids of ``files`` to the log."""
        self.add_to_log("loaded_files", files.select("file_id").coalesce(1))

    def seed_dimension(self, stored: DataFrame) -> None:
        """Store parsed dimension rows under their own client and period."""
        self.write_partitions(
            stored.select("cust_id", "reg_date", "region_id", *PARTITION_COLUMNS), "dim")


def write_areas(wh: Warehouse, outputs: dict[str, DataFrame],
                targets: Iterable[tuple[str, str]] | None = None) -> None:
    """Write independent areas as concurrent Spark jobs.

    Each area's write is its own job; submitting them together keeps the
    cluster busy while one job waits on its commit. The first failure is
    raised after all writes have finished. ``targets`` is passed on to each
    :meth:`Warehouse.write_partitions`.
    """
    targets = list(targets) if targets is not None else None
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        futures = [pool.submit(wh.write_partitions, df, area, targets)
                   for area, df in outputs.items()]
    for f in futures:
        f.result()
