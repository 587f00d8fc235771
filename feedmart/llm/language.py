"""Language identification by compression.

Every language has a raw-content Zstandard dictionary cut from labelled texts.
A text belongs to the language whose dictionary compresses it best; where the
runner-up compresses it almost as well, the prediction counts as rejected.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents

#: The labelled sample: texts per language and bytes of each one's dictionary.
TEXTS_PER_LANGUAGE, DICTIONARY_BYTES = 200, 100_000
#: Texts are compressed in parts of this size, so that a long text keeps drawing
#: on the dictionary instead of on its own beginning.
PART_BYTES = 8192
#: Matches from four bytes on, looked for over the whole dictionary.
SETTINGS = zstandard.ZstdCompressionParameters(
    window_log=18, hash_log=17, chain_log=17, search_log=4, min_match=4,
    strategy=zstandard.STRATEGY_LAZY, write_content_size=False)
#: Least relative saving of the best dictionary over the second.
LEAST_MARGIN = 0.002
NO_WORDS = b"!\"#$%&'()*+,-./0123456789:;<=>?@[\\]^_`{|}~"
UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, rejected boolean"


def fit_dictionaries(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE,
                     size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """One dictionary per language of ``labelled`` (text, lang), from at most
    ``texts`` texts each, picked by the hash of their content. Rows without a
    text or language teach nothing."""
    rows = (labelled.where("text is not null and lang is not null and trim(text) != ''")
            .select("text", "lang", F.xxhash64("text").alias("pick")))
    first = Window.partitionBy("lang").orderBy("pick")
    picked = (rows.select("lang", "pick").distinct().withColumn("n", F.row_number().over(first))
              .where(F.col("n") <= texts).drop("n"))
    share = size // texts
    samples = (rows.join(F.broadcast(picked), ["lang", "pick"])  # `texts` rows per language
               .select("lang", "pick", F.substring("text", 1, share * 2).alias("text"))
               .distinct().orderBy("lang", "pick").collect())
    content: dict[str, bytes] = {}
    for row in samples:
        content[row["lang"]] = content.get(row["lang"], b"") + plain_words(row["text"]) + b" "
    return {lang: text[-size:] for lang, text in content.items()}


def plain_words(text: str) -> bytes:
    """Lower-case words without ASCII punctuation and digits."""
    return b" ".join(text.lower().encode().translate(None, NO_WORDS).split())


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=SETTINGS)
        made.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=SETTINGS)))
    return made


def classify(text: str | None, by_language: list, margin: float) -> tuple[str, float, bool]:
    """Language, relative margin and whether the margin is too narrow."""
    if not by_language or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, True
    raw = plain_words(text)
    parts = [raw[i:i + PART_BYTES] for i in range(0, len(raw), PART_BYTES)]
    sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in by_language)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, False
    score = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], score, score < margin


def predict_language(text: str | Column, dictionaries: dict[str, bytes],
                     margin: float = LEAST_MARGIN) -> Column:
    """A struct of lang_pred, score (0 to 1) and rejected for every text. A null
    text, or one without a letter, is ``und`` and rejected."""
    fitted = tuple(sorted(dictionaries.items()))

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        rows = [classify(t, compressors(fitted), margin) for t in texts.to_pylist()]
        lang, score, rejected = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
            names=["lang_pred", "score", "rejected"])

    return predict(text)


def held_out() -> Column:
    """True for the fifth of the documents that never teaches."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from the labelled ones
    that are not held out."""
    documents = read_documents(spark, folder)
    fitted = fit_dictionaries(documents.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"),
                             predict_language("text", fitted).alias("p"))
            .select("doc_id", "held_out", "p.*"))
