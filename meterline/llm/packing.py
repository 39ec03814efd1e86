"""Packing token sequences into fixed training windows.

Each partition keeps a few windows open. A document goes where it leaves the
least room; if it fits nowhere, its head fills the fullest window, which is
then complete. What stays open at the end is merged, first within a
partition and then between partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.tokens import encoder, tokenizer_file
from meterline.session import scratch_path

PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
#: Partitions whose last, partly filled windows are merged in one task.
MERGED_PARTITIONS = 256
#: Sequence ids of a partition start at its number times this.
_IDS_PER_PARTITION = 1 << 32
_FIRST_MERGED = 1 << 30
_BATCH_PIECES = 2048


class Piece(NamedTuple):
    """A run of one document's ids (four bytes each)."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


class Packer:
    """The open windows of one partition."""

    def __init__(self, window: int, open_windows: int):
        self.window = window
        self._open: list[list[Piece]] = [[] for _ in range(open_windows)]
        self._free = [window] * open_windows

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document and return the windows that became full."""
        while piece.length >= self.window:
            head, piece = piece.cut(self.window)
            yield [head]
        while piece.length:
            fits = [free for free in self._free if free >= piece.length]
            at = self._free.index(min(fits or self._free))
            head, piece = piece.cut(min(piece.length, self._free[at]))
            self._open[at].append(head)
            self._free[at] -= head.length
            if not self._free[at]:
                yield self._open[at]
                self._open[at], self._free[at] = [], self.window

    def rest(self) -> list[Piece]:
        """What the open windows hold, the fullest first."""
        order = sorted(range(len(self._free)), key=self._free.__getitem__)
        return [piece for at in order for piece in self._open[at]]


def fill(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Cut pieces end to end into sequences of the given sizes; the last one
    takes what is left."""
    sequence, free = [], next(sizes, 0)
    for piece in pieces:
        while piece.length:
            head, piece = piece.cut(min(free, piece.length))
            sequence.append(head)
            free -= head.length
            if not free:
                yield sequence
                sequence, free = [], next(sizes, 0)
    if sequence:
        yield sequence


def unpadded_sizes(total: int, window: int) -> Iterator[int]:
    """Full windows, then the powers of two that add up to the rest."""
    yield from [window] * (total // window)
    rest = total % window
    yield from (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1)


def _batches(sequences: Iterator[tuple[int, list[Piece]]]) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        types = [pa.int64()] * 6 + [pa.binary()]
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in PIECE.split(", ")])

    rows: list[tuple] = []
    for sequence_id, sequence in sequences:
        offset = 0
        for piece in sequence:
            rows.append((piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids))
            offset += piece.length
        if len(rows) >= _BATCH_PIECES:
            yield batch()
            rows = []
    if rows:
        yield batch()


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int, window: int = 1024, open_windows: int = 64,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into training windows.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and ``ids`` (little-endian unsigned 32-bit).
    Every sequence has ``window`` ids, but for a few last ones whose sizes
    are powers of two, so none needs padding; ``window`` must be a power of
    two. Null and empty texts consist of the end id; repeated rows are packed
    as often as they occur.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, end_id.to_bytes(4, "little")
        partition = TaskContext.get().partitionId()

        def sequences() -> Iterator[tuple[int, list[Piece]]]:
            packer, number = Packer(window, open_windows), partition * _IDS_PER_PARTITION
            for batch in batches:
                texts = encode(text.as_py() for text in batch.column(1))
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                    for full in packer.add(Piece(doc_id, 0, len(ids) // 4 + 1, ids + end)):
                        yield number, full
                        number += 1
            rest = packer.rest()
            total = sum(piece.length for piece in rest)
            for sequence in fill(rest, iter([window] * (total // window + 1))):
                partly = sum(piece.length for piece in sequence) < window
                yield -1 - partition if partly else number, sequence
                number += 1

        yield from _batches(sequences())

    def merge(left: pa.Table) -> pa.Table:
        rows = sorted(left.to_pylist(), key=lambda row: (-row["sequence_id"], row["offset"]))
        pieces = [Piece(row["doc_id"], row["start"], row["doc_tokens"], row["ids"]) for row in rows]
        first = (_FIRST_MERGED + (-1 - rows[0]["sequence_id"]) // MERGED_PARTITIONS) * _IDS_PER_PARTITION
        sizes = unpadded_sizes(sum(piece.length for piece in pieces), window)
        return pa.Table.from_batches(_batches(enumerate(fill(pieces, sizes), first)))

    spark = docs.sparkSession
    path = scratch_path(spark, "packed")
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chosen.mapInArrow(pack, PIECE).write.option("compression", "zstd").parquet(path)
    packed = spark.read.schema(PIECE).parquet(path)
    group = F.floor((-1 - F.col("sequence_id")) / MERGED_PARTITIONS)
    return packed.where("sequence_id >= 0").unionByName(
        packed.where("sequence_id < 0").groupBy(group.alias("merged_in")).applyInArrow(merge, PIECE)
    )


def run_packing(spark: SparkSession, tables_dir: str, end_id: int = 0) -> DataFrame:
    """Pack all documents into windows of 1024 ids."""
    packed = pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_file(), end_id)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
