"""How document filters interact: what each one removes in every possible order.

Every document is reduced to a mask of the filters that it fails, and documents are
counted by mask. A recursive query extends each order of filters by the letters it
has not used, carries the bits applied so far for every mask, and so tells for each
step which masks it removes. The counts of real documents are joined to that, so the
work after counting depends on the number of filters and parts, not of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.session import shared_root

#: Thresholds of the built-in filters: words a text has at least, distinct words and
#: capital letters in per cent.
LEAST_WORDS, DISTINCT_SHARE, CAPITAL_SHARE = 200, 50, 2
COPY = "E"

ORDERS_SQL = """
WITH RECURSIVE steps AS (
  SELECT '' AS prefix, 0 AS earlier, 0 AS bit, cast(id AS int) AS failed FROM range({masks})
  UNION ALL
  SELECT concat(prefix, filter.letter), earlier | steps.bit, filter.bit, failed
  FROM steps LATERAL VIEW explode({filters}) AS filter
  WHERE (earlier | steps.bit) & filter.bit = 0)
SELECT prefix, earlier, bit, failed FROM steps WHERE bit > 0"""


def failed_text_filters(text: Column) -> dict[str, Column]:
    """Whether a text (null: empty) fails each filter that needs no other document:
    A too few words, B too few different words, C too many capitals, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < LEAST_WORDS, "B": 100 * F.size(F.array_distinct(words)) < DISTINCT_SHARE * n,
            "C": 100 * capitals.cast("long") > CAPITAL_SHARE * F.length(text), "D": text.rlike("[#$%&*|]")}


def filter_steps(spark: SparkSession, letters: str) -> DataFrame:
    """Every step of every order of the filters, for every mask of failed ones: prefix (the
    filters applied, this one last), earlier and bit (those before it, and itself), failed."""
    filters = ", ".join(f"struct('{x}' AS letter, {1 << i} AS bit)" for i, x in enumerate(letters))
    return spark.sql(ORDERS_SQL.format(masks=1 << len(letters), filters=f"array({filters})"))


def audit_masks(cells: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of all filters and step.

    ``cells`` counts documents (``n``; ``good`` and ``toxic`` among them) by ``part`` and
    ``failed``, the mask of failed filters with the first letter in the lowest bit. An
    empty table gives no rows."""
    spark = cells.sparkSession
    shared_root(spark)
    steps = filter_steps(spark, letters).checkpoint()  # a few thousand rows for five filters
    fails, before = F.expr("failed & bit > 0"), F.expr("failed & earlier > 0")
    total = lambda when, what="n": F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0)).cast("long")
    metrics = cells.join(F.broadcast(steps), "failed").groupBy("part", "prefix").agg(
        total(F.expr("failed & (earlier | bit) = 0")).alias("kept"), total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"), total(F.expr("failed = bit")).alias("unique_fails"),
        total(fails & ~before, "good").alias("good_lost"), total(fails & ~before, "toxic").alias("toxic_lost"))
    orders = (steps.where((F.length("prefix") == len(letters)) & (F.col("failed") == 0))
              .select(F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    everywhere = Window.partitionBy("part", F.expr("right(prefix, 1)"))  # a part's orders
    return (metrics.join(F.broadcast(orders), "prefix")
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", F.sum("removed").over(everywhere).alias("shapley")))


def count_masks(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (doc_id, text, source) by part and mask of the filters A to E they fail.

    E fails for every text that a document with a smaller id has too, wherever that is;
    of rows that share both id and text one counts as the first, and rows without an id
    come last. The part is the source, '' where it is null. A document is good or toxic
    if any of its ``labels`` (doc_id, quality, toxic) says so."""
    shared_root(documents.sparkSession)
    mask = sum((F.when(failed, F.lit(1 << i)).otherwise(0)
                for i, failed in enumerate(failed_text_filters(F.col("text")).values())), F.lit(0))
    marked = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                          F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    cell = ["part", "failed", "good", "toxic"]
    facts = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), mask.alias("failed"),
                              F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("same"))
             .join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint())
    # All documents count as copies; then the first one of each text moves to the others.
    first = (facts.groupBy("same").agg(F.min(F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", *cell)).alias("first"))
             .select("first.*"))
    copy = F.lit(1 << "ABCDE".index(COPY))
    copied = F.col("failed").bitwiseOR(copy).alias("failed")
    rows = [(facts, copied, 1), (first, copied, -1), (first, F.col("failed"), 1)]
    counted = [df.select("part", failed, F.lit(n).alias("n"), (n * F.col("good")).alias("good"), (n * F.col("toxic")).alias("toxic"))
               for df, failed, n in rows]
    return (counted[0].unionByName(counted[1]).unionByName(counted[2]).groupBy("part", "failed")
            .agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]))


def audit_corpus_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the five filters over all documents and labels of a folder."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return audit_masks(count_masks(read_documents(spark, folder), labels), "ABCDE")
