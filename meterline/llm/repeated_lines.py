"""Dropping lines that many documents share: menus, notices, licence lines.

Most lines occur once, so their text need not travel to be counted. Documents
are dealt into chunks. Each chunk sends the hashes of its lines to the tasks
that hold each range of hashes. These keep two Bloom filters, of hashes seen
once and seen twice, and return those that may have been seen twice. Only for
such lines does a chunk send a digest, a number of documents and the
largest id, from which the lines to drop are decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Chunks of documents per shuffle partition.
CHUNKS_PER_PARTITION = 2
#: About 2 % of the hashes that a filter of this size lacks seem to be in it.
FILTER_BITS, FILTER_PROBES = 8, 4


class BloomFilter:
    """A set of 64-bit hashes that may seem to have a few more."""

    def __init__(self, expected: int):
        self._mask = np.uint64((1 << max(6, (FILTER_BITS * expected - 1).bit_length())) - 1)
        self._bytes = np.zeros((int(self._mask) + 1) // 8, np.uint8)

    def _bits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = (hashes >> np.uint64(32)) | np.uint64(1)
        for probe in range(FILTER_PROBES):
            place = (hashes + np.uint64(probe) * step) & self._mask
            yield place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for place, bit in self._bits(hashes):
            np.bitwise_or.at(self._bytes, place, bit)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place, bit in self._bits(hashes):
            found &= self._bytes[place] & bit > 0
        return found


def seen_twice(groups: list[np.ndarray], repeated: list[np.ndarray]) -> list[np.ndarray]:
    """Which hashes of each group are in two groups, or marked as repeated in
    one. A few others may be among them. No group has a hash twice."""
    size = sum(map(len, groups))
    once, twice = BloomFilter(size), BloomFilter(size)
    for hashes, several in zip(groups, repeated, strict=True):
        twice.add(hashes[several | once.has(hashes)])
        once.add(hashes)
    return [twice.has(hashes) for hashes in groups]


def _texts(table: pa.Table) -> Iterator[tuple[int | None, bytes]]:
    yield from zip(table.column("doc_id").to_pylist(), (text or b"" for text in table.column("text").cast(pa.binary()).to_pylist()), strict=True)


def _key(line: bytes, least_length: int) -> bytes:
    """What equal lines have in common, or nothing for a short line."""
    key = line.strip().lower()  # of bytes: the six ASCII white spaces, and A-Z
    return key if len(key) >= 4 * least_length or len(key.decode()) >= least_length else b""


def _hashes(text: bytes, least_length: int) -> dict[int, list[bytes]]:
    """The distinct keys of a document's lines by their hash."""
    found: dict[int, list[bytes]] = {}
    for key in {_key(line, least_length) for line in text.split(b"\n")} - {b""}:
        found.setdefault(xxh64_intdigest(key), []).append(key)
    return found


def _digest(key: bytes) -> bytes:
    return sha256(key).digest()[:16]


def drop_repeated_lines(
    docs: DataFrame, least_length: int = 40, least_documents: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the lines that at least ``least_documents`` have,
    which stay only in the document with the largest id.

    Lines are equal if they are so without white space at their ends and
    whatever the case of A-Z; shorter ones than ``least_length`` characters
    all stay. Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_text``.
    A null or empty text is one empty line. Each row counts as a document,
    and all rows with the largest id keep the line. Rows without an id
    lose the line like others, but if no row that has it has an id, all keep it.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(partitions * CHUNKS_PER_PARTITION)).alias("chunk")
    placed = chosen.select(chunk, "doc_id", "text").repartition(partitions, "chunk")  # one shuffle for all three readings
    width = (1 << 64) // partitions + 1

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        own = [np.fromiter(found, np.uint64, len(found)) for _, text in _texts(table) if (found := _hashes(text, least_length))]
        hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_counts=True)
        parts, starts = np.unique(hashes // np.uint64(width), return_index=True)
        ends = pa.array(np.append(starts, len(hashes)).astype(np.int32))
        return pa.table({
            "part": pa.array(parts.astype(np.int32)), "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "hashes": pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64))), "several": pa.ListArray.from_arrays(ends, pa.array(counts > 1)),
        })

    def answer(rows: pa.Table) -> pa.Table:
        groups = [np.array(values.values.to_numpy()).view(np.uint64) for values in rows.column("hashes")]
        repeated = [values.values.to_numpy(zero_copy_only=False) for values in rows.column("several")]
        found = [hashes[suspected].view(np.int64) for hashes, suspected in zip(groups, seen_twice(groups, repeated), strict=True)]
        return pa.table({"chunk": rows.column("chunk"), "hashes": pa.array(found, pa.list_(pa.int64()))})

    def count(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        suspected = {value & (1 << 64) - 1 for values in answers.column("hashes") for value in values.values.to_numpy().tolist()}
        documents: dict[bytes, int] = {}
        last: dict[bytes, int | None] = {}
        for doc_id, text in _texts(table) if suspected else ():
            found = _hashes(text, least_length)
            for own in (own for value in found.keys() & suspected for own in found[value]):
                documents[own] = documents.get(own, 0) + 1
                if doc_id is not None:
                    last[own] = max(doc_id, last.get(own, doc_id))
        return pa.table({
            "chunk": pa.array([key[0].as_py()] * len(documents), pa.int64()), "line": pa.array(map(_digest, documents), pa.binary()),
            "documents": pa.array(documents.values(), pa.int64()), "last_id": pa.array(map(last.get, documents), pa.int64()),
        })

    def drop(table: pa.Table, lines: pa.Table) -> pa.Table:
        last = dict(zip(lines.column("line").to_pylist(), lines.column("last_id").to_pylist(), strict=True))
        known: dict[bytes, int | None] = {}  # by key: the id that keeps the line, or None if all do

        def stays(line: bytes, doc_id: int | None) -> bool:
            key = _key(line, least_length)
            if key and key not in known:
                known[key] = last.get(_digest(key))
            return not key or known[key] is None or known[key] == doc_id

        rows = []
        for doc_id, text in _texts(table):
            before = text.split(b"\n")
            kept = [line for line in before if stays(line, doc_id)] if last else before
            rows.append((doc_id, len(before), len(before) - len(kept), b"\n".join(kept).decode()))
        types = {"doc_id": pa.int64(), "n_lines": pa.int64(), "n_dropped": pa.int64(), "kept_text": pa.string()}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})

    chunks = placed.groupBy("chunk")
    asked = chunks.applyInArrow(ask, "part int, chunk long, hashes array<long>, several array<boolean>")
    answers = asked.groupBy("part").applyInArrow(answer, "chunk long, hashes array<long>")
    counted = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(count, "chunk long, line binary, documents long, last_id long")
    line = Window.partitionBy("line")  # at most one row per chunk
    shared = counted.withColumns({"documents": F.sum("documents").over(line), "last_id": F.max("last_id").over(line)})
    shared = shared.where(F.col("documents") >= least_documents)
    return chunks.cogroup(shared.groupBy("chunk")).applyInArrow(drop, "doc_id long, n_lines long, n_dropped long, kept_text string")


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines of 40 characters and more that five documents share."""
    kept = drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
