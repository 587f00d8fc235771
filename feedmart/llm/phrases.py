"""Phrases whose words belong together, by language.

A phrase scores high if its parts hardly occur without each other. All counts that takes
are phrase counts themselves: of the words before a cut, of those after it, and of the
phrase with one word more. So the counted phrases are kept in two sorted streams, in prefix
order (by their words) and in suffix order (by their words from the end), and merged in
lockstep with the parts that are looked up; no table of counts has to fit in memory.

A phrase is never more frequent than any part of it. One pass over the texts therefore
finds the frequent words and pairs, a second one the frequent phrases made of them, both by
hash; only these are then counted by their text. Bitmaps of fixed size carry the
hashes over; when they fill up, more is counted, never less.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import bound_batches, read_documents
from feedmart.operators.sizing import bounded_broadcast
from feedmart.session import shared_root

LONGEST, LEAST_COUNT, TOP = 4, 30, 2000
#: A phrase goes if a longer one with its words has this share of its count, in per cent.
WITHIN_SHARE = 80
#: Bits of the bitmap that carries the frequent phrases' hashes (16 MB).
BITS = 27
#: A text in bytes: small letters, one kind of space, and a full stop for every break.
BREAK = b"."
FOLDED = bytes(0x2E if chr(b) in ".,;:!?\n\v\f\r" else 0x20 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


class Words:
    """Texts of one language as numbers: ``codes`` of all words in order, 0 for a break."""

    def __init__(self, lang: str, texts: list[str]):
        raw = BREAK.join(t.encode() for t in texts).translate(FOLDED).replace(BREAK, b" . ")
        self.split = raw.split(b" ")
        numbers = defaultdict(count(2).__next__, {BREAK: 0, b"": 1})
        codes = np.fromiter(map(numbers.__getitem__, self.split), np.int64, len(self.split))
        self.at = np.flatnonzero(codes != 1)  # a double space leaves an empty word
        self.codes = codes[self.at]
        seed = xxhash.xxh64_intdigest(lang)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in numbers), np.uint64, len(numbers))

    def grams(self, frequent: np.ndarray | None = None, known: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Sizes from one word on, the places where phrases start and their hashes. Phrases of
        up to ``known`` words must be in the bitmap ``frequent``, longer ones consist of pairs
        that are."""
        starts, hashes = np.flatnonzero(self.codes), self.hashes[self.codes[self.codes > 0]]
        pairs = np.ones(len(self.codes), bool)
        for size in range(1, LONGEST + 1):
            if size > 1:
                on = starts + size - 1 < len(self.codes)
                on[on] = (self.codes[starts[on] + size - 1] > 0) & pairs[starts[on] + size - 2]
                starts = starts[on]
                hashes = hashes[on] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.codes[starts + size - 1]]
                hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            if size <= known:
                bit = hashes >> np.uint64(64 - BITS)
                on = frequent[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
                starts, hashes = starts[on], hashes[on]
                if size == 2:
                    pairs[:] = False
                    pairs[starts] = True
            yield size, starts, hashes

    def phrases(self, frequent: np.ndarray) -> Iterator[tuple[int, bytes, int]]:
        """Words, text and count of every phrase in the bitmap ``frequent``."""
        ids = self.codes
        for size, starts, _ in self.grams(frequent, LONGEST):
            keys = ids[starts] if size == 1 else ids[starts] * len(self.hashes) + self.codes[starts + size - 1]
            _, first, same, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            for k, times in zip(starts[first].tolist(), n.tolist()):
                yield size, b" ".join([self.split[i] for i in self.at[k:k + size].tolist()]), times
            ids = np.zeros(len(self.codes), np.int64)
            ids[starts] = same


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang].append(text)
        for lang, group in texts.items():
            yield lang, Words(lang, group)


def frequent_grams(texts: DataFrame, least: int, known: np.ndarray | None = None) -> np.ndarray:
    """The bitmap of all words and pairs that occur ``least`` times in a language; given that
    one, the bitmap of longer phrases too."""
    sizes = (1, 2) if known is None else range(3, LONGEST + 1)
    held = texts.sparkSession.sparkContext.broadcast(known)

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in by_language(batches):
            for size, _, hashes in words.grams(held.value, 0 if held.value is None else 2):
                if size in sizes:
                    # 40 bits tell phrases apart well enough: a clash only has more of them counted.
                    found, n = np.unique(hashes >> np.uint64(24), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n, pa.int64())], names=["gram", "n"])
                if size == sizes[-1]:
                    break

    place = F.expr(f"1 + shiftright(gram, {40 - BITS})")  # Spark's bitmaps count from 1
    parts = (texts.mapInArrow(count_grams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least)
             .groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    bitmap = np.zeros((1 << BITS >> 15, 4096), np.uint8)
    for part, bits in parts.collect():  # 4096 parts of 4 KB at most
        bitmap[part - 1] = np.frombuffer(bytes(bits), np.uint8)
    return bitmap.ravel() if known is None else bitmap.ravel() | known


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, size (its words) and a (its count) of all phrases of up to four words
    that occur ``least`` times in a language; the phrase '' of size 0 counts all its words."""
    spark = documents.sparkSession
    shared_root(spark)
    bound_batches(spark)
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_grams(texts, least, frequent_grams(texts, least)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in by_language(batches):
            rows = [(0, b"", int((words.codes > 0).sum())), *words.phrases(frequent.value)]
            size, phrase, n = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(rows)), pa.array(size, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()),
                 pa.array(n, pa.int64())], names=["lang", "size", "phrase", "a"])

    return (texts.mapInArrow(counted, "lang string, size int, phrase string, a long")
            .groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))
            .where((F.col("a") >= least) | (F.col("size") == 0)).checkpoint())


def score_phrases(counted: DataFrame) -> DataFrame:
    """Every phrase of two words or more with l, r and score of its weakest cut; phrases that
    hardly occur outside a longer one are left out."""
    words, ends = "split(phrase, ' ')", "reverse(split(phrase, ' '))"
    phrases = counted.where("size > 1")
    prefix_order = counted.selectExpr("lang", f"{words} as left", "a as l").hint("merge")
    suffix_order = counted.selectExpr("lang", f"{ends} as right", "a as r").hint("merge")
    cuts = (phrases.selectExpr("lang", "phrase", "size", "a", "explode(sequence(1, size - 1)) as k")
            .withColumn("left", F.expr(f"slice({words}, 1, k)")).join(prefix_order, ["lang", "left"]).drop("left")
            .withColumn("right", F.expr(f"slice({ends}, 1, size - k)")).join(suffix_order, ["lang", "right"]))
    # Decimals: the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # The most frequent phrase around another one has one word more, at its end or its start.
    for order in (words, ends):
        longer = (phrases.where("size > 2").groupBy("lang", F.expr(f"slice({order}, 1, size - 1)").alias("part"))
                  .agg(F.max("a").alias("longer")).hint("merge"))
        scored = (scored.withColumn("part", F.expr(order)).join(longer, ["lang", "part"], "left")
                  .where(f"coalesce(cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {WITHIN_SHARE}, true)")
                  .drop("part", "longer"))
    return scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def mine_phrases(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``documents`` (text, lang) with their counts.

    Words are lower-cased (A-Z) and phrases don't reach across punctuation or line breaks. A
    null language is 'und', a null text empty; an empty table gives no phrases. Equal scores
    are ranked by count, then by the phrase's bytes."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    counted = count_phrases(documents, least)
    words = counted.where("size = 0").select("lang", F.col("a").alias("n"))
    return (score_phrases(counted).withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(bounded_broadcast(words), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all documents of a folder."""
    return mine_phrases(read_documents(spark, folder))
