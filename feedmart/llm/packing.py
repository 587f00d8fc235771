"""Best-fit packing of documents into training sequences.

Each task packs its pieces online with a fixed number of open sequences. A
bitset keyed by free space finds the tightest open sequence that still takes a
piece; when all are in use, the fullest closes to make room for a new one.
Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.batches import read_documents
from feedmart.llm.token_files import END
from feedmart.llm.tokens import default_tokenizer, encoder
from feedmart.session import shared_root

SEQUENCE_TOKENS, OPEN_SEQUENCES = 4096, 1024
#: Pieces per packing task: each task leaves a few sequences part-filled, so
#: tasks are large; a piece is a row of a few numbers.
PIECES_PER_TASK = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenSequences:
    """Open sequences by free space; ``place`` gives (sequence, offset) of a piece."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.free, self.by_free = 0, defaultdict(list)  # bit f: one with f tokens free
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            free, sequence = self.size, self.started
            self.started += 1
        if left := free - length:
            self.free |= 1 << left
            self.by_free[left].append(sequence)
            self.open += 1
        return sequence, self.size - free


def cut_documents(documents: DataFrame, tokenizer: str | None = None,
                  size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``size`` tokens; a null text counts as empty, and every
    document ends with the end id, so each has at least one piece."""
    tokenizer = tokenizer or default_tokenizer()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
                ids += END
                for k, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    rows.append((doc, k, start // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS,
                open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with sequence_id and offset. Tasks see their pieces in a fixed
    mixed order, so a repeated task packs them alike."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenSequences(size, open_sequences), TaskContext.get().partitionId() << 36
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    return (pieces.repartition(tasks)
            .sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "start", "ids_crc32")
            .mapInArrow(pack, PIECES + ", sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack whole documents (doc_id, text); other columns are ignored."""
    shared_root(documents.sparkSession)
    return pack_pieces(cut_documents(documents, tokenizer).checkpoint())


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder."""
    return pack_documents(read_documents(spark, folder))
