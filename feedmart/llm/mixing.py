"""A training mix whose source weights change over time.

Each source has a weight that moves linearly from the start of training to its
end. Its integral gives the source's share of all words; inverting the cumulative
demand gives each document its position in training. A source short of words is
repeated, up to three times, and what it can't supply goes to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.session import shared_root

#: Weights at the start and end of training, for sources in order, repeating; on
#: average 5, 2 and 1.
SCHEDULE = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
MOST_REPEATS = 3
#: Each source's documents are mixed by hash into this many runs, so that no task
#: has to put a large source in order by itself.
RUNS = 1024
WORD = r"[^\x20\x09-\x0D]++"


def count_words(text: str | Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedule: tuple = SCHEDULE) -> DataFrame:
    """Words wanted from each source of ``sizes`` (mix_key, source, source_size).

    Sources in code-point order, null last, get the schedule's weights in turn.
    All shares together make up all words. In order of how soon they run out, the
    sources that would be repeated too often keep their most, and the others share
    the rest by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("w0"), F.lit(float(b)).alias("w1")) for a, b in schedule])
    rows = (sizes.withColumn("w", F.get(pairs, (F.row_number().over(order) - 1) % len(schedule)))
            .select("*", "w.*", ((F.col("w.w0") + F.col("w.w1")) / 2).alias("weight"),
                    (F.lit(float(MOST_REPEATS)) * F.col("source_size")).alias("most")).drop("w"))
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("most") / F.col("weight"), "mix_key")
    earlier = soonest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / weights)
    # The level rises while sources run out and falls after that.
    level = F.max("level").over(everything)
    return rows.withColumn("target", F.least("most", level * F.col("weight"))).drop("level", "most", "weight")


def position(words: Column, target: Column, start: Column, end: Column) -> Column:
    """When (0 to 1) a source has supplied ``words`` of its ``target``: the inverse of
    the integral of a weight that moves from ``start`` to ``end``."""
    supplied = F.try_divide(words, target) * (start + end) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (end - start) * supplied, F.lit(0.0)))
    return F.coalesce(F.try_divide(2 * supplied, start + root), F.lit(0.0))


def plan_mix(documents: DataFrame, schedule: tuple = SCHEDULE, keep: tuple = ("*",)) -> DataFrame:
    """The columns to ``keep`` of ``documents`` (doc_id, text, source and any more) as the
    struct column ``document``, with size, source_size, target,
    taken (words the mix takes, repeats counted) and position (of the first pass;
    null if nothing is taken) in the struct column ``mix``.

    Documents of a source follow each other in an order mixed by hash, which reruns
    repeat. Whole passes come first; the last pass stops at the target."""
    shared_root(documents.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    hashed = F.xxhash64("doc_id", "source", F.length("text"))
    rows = documents.select(
        F.struct(*keep).alias("document"), "source", count_words("text").alias("size"), key.alias("mix_key"),
        F.pmod(hashed, F.lit(RUNS)).alias("run"), F.xxhash64(hashed).alias("turn"), F.col("doc_id").alias("id"))
    runs = rows.groupBy("mix_key", "source", "run").agg(F.sum("size").alias("words")).checkpoint()
    sources = source_targets(runs.groupBy("mix_key", "source").agg(F.sum("words").alias("source_size")), schedule)
    before = Window.partitionBy("mix_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (runs.drop("source").withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
               .drop("words").join(sources.drop("source"), "mix_key"))
    within = Window.partitionBy("mix_key", "run").orderBy("turn", "id", "size")
    rows = (rows.join(offsets, ["mix_key", "run"])
            .withColumn("begin", F.col("offset") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")))
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("begin")))
    taken = (passes * F.col("size") + last).cast("long")
    place = F.when(taken > 0, position(F.col("begin"), F.col("target"), F.col("w0"), F.col("w1")))
    return rows.select("document", F.struct(
        "size", "source_size", "target", taken.alias("taken"), place.alias("position"),
        "begin", "w0", "w1").alias("mix"))


def mix_documents(documents: DataFrame, schedule: tuple = SCHEDULE) -> DataFrame:
    """The mix itself: whole documents with the columns of ``documents``, repeated as
    often as the mix takes them (a part counts from half on), in training order."""
    times = F.round(F.try_divide("mix.taken", "mix.size")).cast("int")
    again = F.explode(F.sequence(F.lit(0), times - 1)).alias("pass")
    words = F.col("pass") * F.col("mix.source_size") + F.col("mix.begin")
    return (plan_mix(documents, schedule).where(times > 0).select("*", again)
            .withColumn("place", position(words, F.col("mix.target"), F.col("mix.w0"), F.col("mix.w1")))
            .orderBy("place", "document.doc_id").select("document.*"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of a folder, in training order."""
    documents = read_documents(spark, folder).select("doc_id", "text", "source")
    return (plan_mix(documents, keep=("doc_id",)).orderBy(F.col("mix.position").asc_nulls_last(), "document.doc_id")
            .select("document.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.position"))
