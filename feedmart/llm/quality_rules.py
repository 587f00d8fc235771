"""Learned quality rules over text statistics.

Sequential covering learns an ordered list of threshold conjunctions that
recognise poor texts: each rule grows condition by condition on one part of the
labelled rows, is pruned on the other, and its rows leave before the next. The
list becomes an ordered ``CASE WHEN`` expression that a reader can check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.session import shared_root

#: Words in a repeated window, and labelled rows that rules are learned from.
WINDOW, LABELLED_ROWS = 8, 20_000
#: A rule must be right on this share of the rows it rejects, and reject so many.
LEAST_PRECISION, LEAST_ROWS, MOST_RULES, MOST_CONDITIONS = 0.9, 8, 12, 4
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = {
    "n_words": "cast(n_words as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}
MULTIPLIERS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(WINDOW)], dtype=np.uint64)
Rule = list[tuple[str, str, float]]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that occur twice or more."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(words) - WINDOW + 1
    windows = np.zeros(n, np.uint64)
    for k, multiplier in enumerate(MULTIPLIERS):
        windows += hashes[k:k + n] * multiplier
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    hit = np.flatnonzero(np.isin(windows, twice))
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The five counts of one text; a missing text has none of anything."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    lines, seen = 0, set()
    for line in text.split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            lines += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
            sum(map(text.count, "#*$%&|<>")), lines, repeated_words(words))


def count_arrow(texts: pa.Array) -> pa.Array:
    rows = [text_counts(t) for t in texts.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                                      names=list(COUNTS))


def count_texts(text: str | Column) -> Column:
    """A struct of the five counts of every text."""
    return F.arrow_udf(count_arrow, ", ".join(f"{c} long" for c in COUNTS))(text)


def grow_rule(rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until none helps."""
    rule, inside = [], np.ones(len(rows), bool)
    while len(rule) < MOST_CONDITIONS and poor[inside].any() and not poor[inside].all():
        p, n = poor[inside].sum(), inside.sum()
        best = (0.0, None, None)
        for name in FEATURES:
            values = rows[name].to_numpy()
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, 65))):
                for sign, test in ((">", values > cut), ("<=", values <= cut)):
                    kept = inside & test
                    if (hits := poor[kept].sum()) >= LEAST_ROWS:
                        gain = hits * (np.log2(hits / kept.sum()) - np.log2(p / n))
                        if gain > best[0] + 1e-9:
                            best = (gain, (name, sign, float(cut)), kept)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def matches(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    inside = np.ones(len(rows), bool)
    for name, sign, cut in rule:
        inside &= (rows[name] > cut) if sign == ">" else (rows[name] <= cut)
    return inside


def learn_rules(rows: pd.DataFrame, poor: np.ndarray) -> list[Rule]:
    """An ordered decision list for the poor rows; two thirds grow each rule and
    the rest prunes and accepts it."""
    rules: list[Rule] = []
    prune = np.arange(len(rows)) % 3 == 0
    while len(rules) < MOST_RULES:
        rule = grow_rule(rows[~prune], poor[~prune])
        scored = []
        for length in range(1, len(rule) + 1):
            hit = matches(rule[:length], rows) & prune
            p, n = poor[hit].sum(), hit.sum()
            scored.append(((2 * p - n) / n if n else -1, -length))
        if not scored:
            break
        rule = rule[:-max(scored)[1]]
        hit = matches(rule, rows)
        checked = hit & prune
        if checked.sum() < LEAST_ROWS // 2 or poor[checked].mean() < LEAST_PRECISION or poor[hit].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        rows, poor, prune = rows[~hit], poor[~hit], prune[~hit]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as ``CASE WHEN rule THEN false ... ELSE true``."""
    case = None
    for rule in rules:
        test = F.lit(True)
        for name, sign, cut in rule:
            value = F.expr(FEATURES[name])
            test &= value > cut if sign == ">" else value <= cut
        case = F.when(test, False) if case is None else case.when(test, False)
    return F.lit(True) if case is None else case.otherwise(True)


def fit_rules(counts: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> list[Rule]:
    """Learn from at most ``most`` labelled documents, picked by the hash of
    their id. Without labels of both kinds there are no rules."""
    labelled = (counts.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
                .select(*[F.expr(v).alias(k) for k, v in FEATURES.items()], "quality", "doc_id")
                .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most).toPandas())
    return learn_rules(labelled, labelled["quality"].to_numpy() == 0) if len(labelled) else []


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, the base rule and the learned verdict for every document."""
    shared_root(spark)
    counts = (read_documents(spark, folder).select("doc_id", count_texts("text").alias("c"))
              .select("doc_id", "c.*").checkpoint())
    rules = fit_rules(counts, spark.read.parquet(f"{folder}/labels.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
