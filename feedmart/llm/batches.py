"""Input tables and Arrow batch sizes shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

#: Rows per Arrow batch: a thousand whole texts fit a Python worker's memory
#: even where many of them are long.
TEXTS_PER_BATCH = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder: doc_id, text, lang, source, n_chars."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def bound_batches(spark: SparkSession, rows: int = TEXTS_PER_BATCH) -> None:
    """Keep the batches sent to Python workers small; a smaller setting stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def delete_old_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of checkpointed steps. It does so once their
    plans are collected, which Python objects that wait for collection themselves prevent."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
