"""Token ids in Arrow files of equal-length sequences.

Documents are sorted by id over the cluster; every task writes one shard:

* ``<shard>.arrow``: an Arrow stream with file footer whose record batches hold
  fixed-size lists: ``ids`` (the shard's tokens in document order, cut into
  equal-length sequences) and ``mask`` (false on the padding at the very end).
  A memory-mapped file gives any sequence without copying or decoding.
* ``<shard>.docs.arrow``: where each document starts in the shard.

A Parquet manifest, which Spark commits, names the files of the attempts that
succeeded, so retried tasks leave no duplicates behind in what readers see.
Null texts count as empty, null ids sort first, repeated ids are kept, and an
empty table gives an empty manifest.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.llm.tokens import END_ID, default_tokenizer, encoder
from feedmart.session import new_run_dir

#: Tokens per sequence and sequences per record batch.
SEQUENCE_LENGTH, BATCH_SEQUENCES = 2048, 256
END = np.array([END_ID], dtype="<u4").tobytes()
DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder name or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class ShardWriter:
    """Writes one shard, holding at most a record batch of tokens in memory."""

    def __init__(self, path: str, wide: bool, length: int):
        self.dtype, self.length = np.dtype("<u4" if wide else "<u2"), length
        items = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("ids", pa.list_(items, length)), ("mask", pa.list_(pa.bool_(), length))])
        system, self.path = open_folder(path)
        self.sinks = [system.open_output_stream(f"{self.path}{end}") for end in (".arrow", ".docs.arrow")]
        self.ids = pa.ipc.new_file(self.sinks[0], self.schema)
        self.docs = pa.ipc.new_file(self.sinks[1], DOCS)
        self.pending, self.tokens, self.documents = bytearray(), 0, 0

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        sizes = np.array([len(t) // 4 for t in texts], dtype=np.int64)
        starts = self.tokens + np.cumsum(sizes) - sizes
        self.docs.write(pa.record_batch([doc_ids.cast(pa.int64()), pa.array(starts), pa.array(sizes)], schema=DOCS))
        self.tokens += int(sizes.sum())
        self.documents += len(texts)
        for text in texts:
            self.pending += text
            self._flush(4 * self.length * BATCH_SEQUENCES)

    def _flush(self, size: int) -> None:
        while self.pending and len(self.pending) >= size:
            part = np.frombuffer(bytes(self.pending[:size or None]), dtype="<u4")
            del self.pending[:size or None]
            rows = -(-len(part) // self.length)
            ids = np.zeros(rows * self.length, dtype=self.dtype)
            ids[:len(part)] = part
            mask = np.arange(len(ids)) < len(part)
            self.ids.write(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                                            for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        self._flush(0)
        for out in (self.ids, self.docs, *self.sinks):
            out.close()


class TokenFile:
    """Random access to one shard: ``sequence(i)`` without copies, ``tokens(start, n)``."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        if isinstance(system, fs.LocalFileSystem):
            source = pa.memory_map(f"{name}.arrow")
        else:
            source = system.open_input_file(f"{name}.arrow")
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("ids").type.list_size
        with system.open_input_file(f"{name}.docs.arrow") as docs:
            self.documents = pa.ipc.open_file(docs).read_all()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        batch, row = divmod(i, BATCH_SEQUENCES)
        ids, mask = (self.reader.get_batch(batch).column(k)[row].values for k in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from position ``start`` of the shard, over sequence borders."""
        size, parts, end = self.length * BATCH_SEQUENCES, [], start + n
        while start < end:
            ids = self.reader.get_batch(start // size).column(0).flatten().to_numpy()
            parts.append(ids[start % size:][:end - start])
            start += len(parts[-1])
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None,
                      length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write ``documents`` (doc_id, text) below ``path``; returns the manifest:
    one row per shard with its file, documents, tokens and first position."""
    tokenizer = tokenizer or default_tokenizer()
    spark = documents.sparkSession
    system, folder = open_folder(path)
    system.create_dir(f"{folder}/shards", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer = encoder(tokenizer), None
        shard = TaskContext.get().partitionId()
        name = f"shards/{shard:06d}-{uuid.uuid4().hex[:8]}"
        for batch in batches:
            if writer is None:
                wide = encode.tokenizer.get_vocab_size() > 1 << 16
                writer = ShardWriter(f"{path}/{name}", wide, length)
            writer.add(batch.column(0), [ids + END for ids in encode.encode(batch.column(1).to_pylist())])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "file": [name],
                                              "documents": [writer.documents], "tokens": [writer.tokens]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, "shard int, file string, documents long, tokens long")
     .write.parquet(f"{path}/manifest"))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a token folder in order, with the position of each one's first token."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/manifest").withColumn(
        "first", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document as stored: doc_id, start (tokens of all documents before
    it), n_tokens and ids_crc32 (over its ids as little-endian 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, first in zip(*(c.to_pylist() for c in batch.columns)):
                shard = TokenFile(f"{path}/{file}")
                for docs in shard.documents.to_batches():
                    start, size = (docs.column(k).to_numpy() for k in (1, 2))
                    crc = [zlib.crc32(shard.tokens(s, n).astype("<u4")) for s, n in zip(start.tolist(), size.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [docs.column(0), pa.array(start + first), docs.column(2), pa.array(crc, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = read_manifest(spark, path).select("file", "first")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of a folder as token files and read them back."""
    path = new_run_dir(spark, "tokens")
    write_token_files(read_documents(spark, folder), path)
    return read_token_files(spark, path)
