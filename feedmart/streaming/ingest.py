"""Continuous ingestion of feed lines with Structured Streaming.

The source is a folder of arriving Parquet files of feed lines (optionally
narrowed by a file-name glob). Each micro-batch is processed with ordinary
DataFrame code in ``foreachBatch`` and written under a folder named after its
batch id, replacing that folder. The checkpoint records which files each
batch id covers, so a restart replays an unfinished batch with the same
input into the same folders: nothing is lost and nothing counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedmart.operators.delivery import data_lines
from feedmart.operators.feeds import stage, stage_columns, validate
from feedmart.plans.sql_base import STAGED_CURRENT_WITH, gate_cte, stage_cte
from feedmart.session import new_run_dir
from feedmart.sources.tables import read_table
from feedmart.sources.warehouse import Warehouse, hadoop_path

BATCH = "batch_id"


@dataclass(frozen=True)
class StreamSource:
    """Where feed lines arrive: ``folder`` (and files matching ``glob``)."""

    folder: str
    glob: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader: DataStreamReader = spark.readStream.schema(schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)


def table_source(spark: SparkSession, folder: str) -> StreamSource:
    """The ``feed_lines`` table of a folder of Parquet tables, read as a stream. The
    table is one file or a folder of part files."""
    table = f"{folder.rstrip('/')}/feed_lines.parquet"
    if _is_folder(spark, table):
        return StreamSource(table)
    return StreamSource(folder, glob="feed_lines.parquet")


@dataclass(frozen=True)
class Lookups:
    """The client registry, lookups and delivered file versions of a folder. Each use
    reads the table as it is by then, so a running stream follows new entries."""

    spark: SparkSession
    folder: str

    @property
    def clients(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_clients")

    @property
    def regions(self) -> DataFrame:
        return read_table(self.spark, self.folder, "region_lov")

    @property
    def outlets(self) -> DataFrame:
        return read_table(self.spark, self.folder, "outlet_regions")

    @property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "feed_files")


def _run(spark: SparkSession, source: StreamSource, schema, handle, checkpoint: str,
         every: str | None = None):
    """Start the stream. By default it processes everything available and
    stops; with ``every`` (such as ``"5 minutes"``) it keeps running on that
    schedule and the running query is returned."""
    writer = (source.read(spark, schema).writeStream
              .foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _line_schema(spark: SparkSession, folder: str):
    return read_table(spark, folder, "feed_lines").schema


INGEST_COLUMNS = ["file_id", "line_no", "client_code", "period", "cust_id", "region_id",
                  "reg_date", "orders_cnt", "payment_sum"]


def ingest_stream(spark: SparkSession, source: StreamSource, lookups: Lookups, schema,
                  output: str, every: str | None = None):
    """Gate and stage every arriving data line (every file version counts);
    accepted rows go to ``output/staged``, rejected lines with their first
    failed rule to ``output/quarantine``. Restartable on the same ``output``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = validate(data_lines(batch), lookups.clients).persist()
        try:
            _write_batch(stage(validated, lookups.regions, lookups.outlets).select(*INGEST_COLUMNS),
                         f"{output}/staged", batch_id)
            _write_batch(validated.where(~F.col("accepted")).select(
                "file_id", "line_no", "client_code", "period", "line", "failed_rule"),
                f"{output}/quarantine", batch_id)
        finally:
            validated.unpersist()
    return _run(spark, source, schema, handle, f"{output}/checkpoint", every)


def stream_feed_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Stream the feed lines of ``folder`` through the gate and staging; returns
    the staged rows stored so far."""
    output = output or new_run_dir(spark, "stream-ingest")
    schema = _line_schema(spark, folder)
    ingest_stream(spark, table_source(spark, folder), Lookups(spark, folder), schema, output)
    staged = spark.read.parquet(f"{output}/staged")
    return staged.select(*INGEST_COLUMNS)


def reject_count_stream(spark: SparkSession, source: StreamSource, lookups: Lookups, schema,
                        output: str, every: str | None = None):
    """Per batch, data lines and rejected lines per client and UTC arrival day,
    stored as partial counts by batch id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = validate(data_lines(batch), lookups.clients)
        # The UTC calendar day, independent of the session time zone.
        day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
        partial = judged.groupBy("client_code", day.alias("received_date")).agg(
            F.count(F.lit(1)).alias("data_lines"), F.count_if(~F.col("accepted")).alias("rejected"))
        _write_batch(partial, f"{output}/partials", batch_id)
    return _run(spark, source, schema, handle, f"{output}/checkpoint", every)


def reject_counts(spark: SparkSession, output: str) -> DataFrame:
    """Running totals: the sum of all stored partial counts."""
    return (spark.read.parquet(f"{output}/partials")
            .groupBy("client_code", "received_date")
            .agg(F.sum("data_lines").cast("bigint").alias("data_lines"),
                 F.sum("rejected").cast("bigint").alias("rejected")))


def stream_reject_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Received and rejected feed lines per client and UTC arrival day, kept
    up to date by a stream; late files are counted on the day they arrived."""
    output = output or new_run_dir(spark, "stream-rejects")
    reject_count_stream(spark, table_source(spark, folder), Lookups(spark, folder),
                        _line_schema(spark, folder), output)
    return reject_counts(spark, output)


EMITTED = ("cust_id string, first_received_at timestamp, period string, file_id bigint, line_no int, "
           f"client_code string, {BATCH} bigint")


def _emitted(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(EMITTED).parquet(f"{output}/emitted")


def _first_lines(rows: DataFrame) -> DataFrame:
    """The first row of each (client, key) by received_at, file_id and line_no."""
    first = F.min(F.struct("first_received_at", "file_id", "line_no", "period"))
    return rows.groupBy("client_code", "cust_id").agg(first.alias("f")).select(
        "client_code", "cust_id", "f.first_received_at", "f.period", "f.file_id", "f.line_no")


def new_customers_so_far(spark: SparkSession, output: str) -> DataFrame:
    """One row per key, the same for every order in which files arrived."""
    return _first_lines(_emitted(spark, output))


def new_customer_stream(spark: SparkSession, source: StreamSource, lookups: Lookups, schema,
                        output: str, every: str | None = None):
    """Emit each (client, key) with its first accepted line by received_at, file_id
    and line_no. A key that earlier batches emitted is emitted again only if an
    earlier line turns up; :func:`new_customers_so_far` gives the row that counts.
    Emitted rows are stored by client, so a batch reads only the clients it brings."""
    emitted_path = f"{output}/emitted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage(validate(data_lines(batch), lookups.clients), lookups.regions,
                       lookups.outlets, extra=("received_at",))
        found = _first_lines(staged.withColumnRenamed("received_at", "first_received_at"))
        if _exists(spark, emitted_path):
            clients = [r[0] for r in batch.select("client_code").distinct().collect()]
            known = _first_lines(_emitted(spark, output).where(
                (F.col(BATCH) < batch_id) & F.col("client_code").isin(clients)))
            order = ("first_received_at", "file_id", "line_no")
            found = (found.alias("n").join(known.alias("k"), ["client_code", "cust_id"], "left")
                     .where(F.col("k.file_id").isNull() | (F.struct(*[f"n.{c}" for c in order])
                                                           < F.struct(*[f"k.{c}" for c in order])))
                     .select("client_code", "cust_id", "n.first_received_at", "n.period", "n.file_id", "n.line_no"))
        (found.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("client_code", BATCH).parquet(emitted_path))
    return _run(spark, source, schema, handle, f"{output}/checkpoint", every)


def stream_new_customers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Each customer key with its first accepted line, in whatever order files come."""
    output = output or new_run_dir(spark, "stream-new-customers")
    new_customer_stream(spark, table_source(spark, folder), Lookups(spark, folder),
                        _line_schema(spark, folder), output)
    return new_customers_so_far(spark, output)


KPI_KEYS = ["client_code", "period"]


def monthly_kpi_stream(spark: SparkSession, source: StreamSource, lookups: Lookups, schema,
                       output: str, every: str | None = None):
    """Keep per-client monthly totals current as file versions arrive.

    Each batch appends its staged rows and the file versions it saw to logs
    partitioned by client, period and batch; then the totals of the months the
    batch touched are recomputed from the current version of each of their
    file names and replace those months' leaves. A month whose current
    versions hold only headers ends with no row.
    """
    log, versions = f"{output}/log", f"{output}/versions"

    def handle(batch: DataFrame, batch_id: int) -> None:
        names = lookups.files.select("file_id", "file_name")
        seen = (batch.select("file_id", "client_code", "period", "received_at").distinct()
                .join(names, "file_id", "left").withColumn(BATCH, F.lit(batch_id)))
        if not seen.where(F.col("file_name").isNull()).isEmpty():
            raise ValueError("lines arrived before their file version was registered; "
                             "restart the stream once feed_files lists it")
        judged = (stage_columns(validate(data_lines(batch), lookups.clients), lookups.regions,
                                lookups.outlets)
                  .select(*KPI_KEYS, "file_id", "line_no", "accepted", "cust_id", "orders_cnt",
                          "payment_sum")
                  .withColumn(BATCH, F.lit(batch_id)))
        # File versions are small metadata: one folder per batch. Staged lines
        # are partitioned by month too, so a recompute reads only the months
        # a batch touched.
        _write_batch(seen.drop(BATCH), versions, batch_id)
        (judged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("client_code", "period", BATCH).parquet(log))
        touched = [(r[0], r[1]) for r in seen.select(*KPI_KEYS).distinct().collect()]
        if not touched:
            return
        months = F.broadcast(spark.createDataFrame(touched, "client_code string, period string"))
        all_versions = spark.read.parquet(versions).join(months, KPI_KEYS, "left_semi")
        current = (all_versions.groupBy("file_name")
                   .agg(F.max_by("file_id", F.struct("received_at", "file_id")).alias("file_id")))
        rows = (spark.read.parquet(log).join(months, KPI_KEYS, "left_semi")
                .dropDuplicates(["file_id", "line_no"])
                .join(F.broadcast(current.select("file_id")), "file_id", "left_semi"))
        ok = F.col("accepted")
        totals = rows.groupBy(*KPI_KEYS).agg(
            F.count_if(ok).alias("accepted_lines"),
            F.count_distinct(F.when(ok, F.col("cust_id"))).alias("active_customers"),
            F.coalesce(F.sum(F.when(ok, F.col("orders_cnt").cast("bigint"))),
                       F.lit(0).cast("bigint")).alias("orders_total"),
            F.coalesce(F.sum(F.when(ok, F.col("payment_sum"))), F.lit(0.0)).alias("payment_total"))
        Warehouse(spark, output).write_partitions(totals, "kpis", touched)
    return _run(spark, source, schema, handle, f"{output}/checkpoint", every)


def monthly_kpis(spark: SparkSession, output: str) -> DataFrame:
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("accepted_lines", T.LongType()), T.StructField("active_customers", T.LongType()),
        T.StructField("orders_total", T.LongType()), T.StructField("payment_total", T.DoubleType()),
        T.StructField("client_code", T.StringType()), T.StructField("period", T.StringType())])
    df = spark.read.schema(schema).parquet(f"{output}/kpis")
    return df.select("client_code", "period", "accepted_lines", "active_customers", "orders_total",
                     "payment_total")


def stream_monthly_kpis(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per-client monthly totals over current content, maintained by a stream
    in which each new file version replaces the earlier ones."""
    output = output or new_run_dir(spark, "stream-kpis")
    monthly_kpi_stream(spark, table_source(spark, folder), Lookups(spark, folder),
                       _line_schema(spark, folder), output)
    return monthly_kpis(spark, output)


# DuckDB statements for the final results of the streams over a whole table.
_ALL_LINES = """WITH all_content AS (
  SELECT client_code, period, file_id, line_no, line, received_at FROM feed_lines WHERE line_no > 1
)"""

STREAM_FEED_INGEST_SQL = _ALL_LINES + gate_cte("all_content") + stage_cte() + """
SELECT file_id, line_no, client_code, period, cust_id, region_id, reg_date, orders_cnt, payment_sum
FROM staged"""

STREAM_REJECT_COUNTS_SQL = _ALL_LINES + gate_cte("all_content") + """
SELECT client_code, CAST(timezone('UTC', received_at) AS DATE) AS received_date,
  count(*)::BIGINT AS data_lines, count(*) FILTER (WHERE NOT accepted)::BIGINT AS rejected
FROM validated GROUP BY 1, 2"""

STREAM_NEW_CUSTOMERS_SQL = _ALL_LINES + gate_cte("all_content") + stage_cte() + """
SELECT client_code, cust_id, received_at AS first_received_at, period, file_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY client_code, cust_id
                               ORDER BY received_at, file_id, line_no) AS rn FROM staged)
WHERE rn = 1"""

STREAM_MONTHLY_KPIS_SQL = STAGED_CURRENT_WITH + """
SELECT v.client_code, v.period, count(*) FILTER (WHERE v.accepted)::BIGINT AS accepted_lines,
  count(DISTINCT s.cust_id)::BIGINT AS active_customers,
  coalesce(sum(s.orders_cnt), 0)::BIGINT AS orders_total,
  coalesce(sum(s.payment_sum), 0.0)::DOUBLE AS payment_total
FROM validated v LEFT JOIN staged s ON s.file_id = v.file_id AND s.line_no = v.line_no
GROUP BY v.client_code, v.period"""
