"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import bound_batches, read_documents
from feedmart.llm.language import fit_dictionaries, predict_language
from feedmart.llm.mixing import mix_documents
from feedmart.llm.near_copies import group_near_copies
from feedmart.llm.packing import pack_documents
from feedmart.llm.surrogates import replace_entities
from feedmart.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain; it becomes their ``lang``. Those without
    letters, or that two languages fit equally well, go."""
    bound_batches(spark)
    predicted = docs.select(F.struct("*").alias("document"), predict_language("text", fit_dictionaries(docs)).alias("found"))
    return (predicted.where("not found.rejected")
            .select(*[F.col("found.lang_pred").alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    bound_batches(spark)
    first = group_near_copies(docs).select(F.col("component_id").alias("doc_id")).distinct()
    return docs.join(first, "doc_id", "left_semi")


def protect_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by surrogates; ``n_chars`` follows the new text. The key is
    drawn anew and not kept."""
    return replace_entities(docs, secrets.token_hex(32)).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as, and in the order in which, training takes them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", protect_people),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder, docs = new_run_dir(spark, "corpus"), read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
