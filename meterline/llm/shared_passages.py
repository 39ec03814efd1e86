"""Removing passages that an earlier document already has.

A passage of N words that occurs in two documents contains, in either of
them, a whole block of N/2 words counted from the document's start. So the
blocks of every document are indexed, every run of N/2 words of every
document is looked up, and only around hits are the windows of N words
compared and merged into maximal repeats.

Documents are dealt into chunks. A chunk sends its hashes, sorted and
without repeats, to the tasks that hold each range of hashes, and gets one
bit back for each. It finds the same hashes in the same order again when the
bits arrive, so neither texts nor positions travel with them. With the hash of
a window goes the smallest id of its documents in the chunk, which compares
these documents among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Chunks of documents per shuffle partition. There is one range of hashes per
#: partition, so chunks exchange about as many rows as a shuffle has blocks.
CHUNKS_PER_PARTITION = 2
#: Bytes of text per partition at most, on average. More text than the session's
#: shuffle partitions hold makes more partitions, not larger ones.
TEXT_PER_PARTITION = 64 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_ANSWER = "chunk long, question int, part int, bits binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, np.uint64)]), dtype=np.uint64)


class WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxh64_intdigest(word)
        return found


class Chunk:
    """The words of some documents, end to end, in a fixed order."""

    def __init__(self, table: pa.Table, window: int):
        rows = zip(table.column("doc_id").to_pylist(), table.column("text").to_pylist(), strict=True)
        rows = sorted(((doc_id, (text or "").encode()) for doc_id, text in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        self.doc_ids = [doc_id for doc_id, _ in rows]
        self._texts = [text for _, text in rows]
        self.window, self.block = window, (window + 1) // 2
        known_words = WordHashes()
        own = [np.fromiter(map(known_words.__getitem__, text.split()), np.uint64) for text in self._texts]
        self._hashes = np.concatenate([np.zeros(0, np.uint64), *own])
        sizes = np.array([len(hashes) for hashes in own], np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        known = np.array([doc_id is not None for doc_id in self.doc_ids], bool)
        self._long = (sizes >= window) & known  # shorter ones have no window
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(self._hashes * _powers(_MULTIPLIER, len(self._hashes))[:-1], dtype=np.uint64)])

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of some words starts, and its hash."""
        at = np.flatnonzero((np.arange(len(self.doc)) + length <= self.ends[self.doc]) & self._long[self.doc])
        back = _powers(np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64)), len(self._hashes))
        return at, _mixed((self._sums[at + length] - self._sums[at]) * back[at])

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct hashes of all runs of half a window; whether each is
        an indexed block here; whether two documents here have it."""
        at, hashes = self.runs(self.block)
        order = np.argsort(hashes, kind="stable")
        at, hashes = at[order], hashes[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
        if not len(first):
            return hashes, np.zeros(0, bool), np.zeros(0, bool)
        indexed = np.logical_or.reduceat((at - self.starts[self.doc[at]]) % self.block == 0, first)
        docs = self.doc[at]
        several = np.maximum.reduceat(docs, first) != np.minimum.reduceat(docs, first)
        return hashes[first], indexed, several

    def windows(self, shared_blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes, in the order of the hashes, of the windows
        that contain a shared block."""
        at, hashes = self.runs(self.block)
        hit = np.zeros(len(self.doc) + self.window + 1, np.int64)
        hit[at[np.isin(hashes, shared_blocks, kind="sort")] + 1] = 1
        hits = np.cumsum(hit)
        at, hashes = self.runs(self.window)
        near = hits[at + self.window - self.block + 1] > hits[at]
        at, hashes = at[near], hashes[near]
        order = np.lexsort((at, hashes))
        return at[order], hashes[order]

    def first_windows(self, shared_blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The starts of these windows and, for each, which distinct hash it
        has; the distinct hashes, and the smallest document id of each."""
        at, hashes = self.windows(shared_blocks)
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        # Documents lie in the order of their ids, so the first start has the smallest.
        return at, np.cumsum(first) - 1, hashes[first], self.ids_at(at[first])

    def ids_at(self, at: np.ndarray) -> np.ndarray:
        """The ids of the documents that have words at some places."""
        return np.array([doc_id or 0 for doc_id in self.doc_ids], np.int64)[self.doc[at]]

    def results(self, removed_windows: np.ndarray) -> Iterator[tuple]:
        """Each document without the words that a removed window covers."""
        change = np.zeros(len(self.doc) + 1, np.int64)
        np.add.at(change, removed_windows, 1)
        np.add.at(change, removed_windows + self.window, -1)
        kept = np.cumsum(change)[:-1] == 0
        for doc_id, text, start, end in zip(self.doc_ids, self._texts, self.starts, self.ends, strict=True):
            words, own = text.split(), kept[start:end]
            left = int(own.sum())
            rest = words if left == len(words) else [words[i] for i in np.flatnonzero(own)]
            yield doc_id, len(words), len(words) - left, b" ".join(rest).decode()


def _split(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """The part of the ascending hashes that each range of values has."""
    edges = np.searchsorted(hashes, (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)))
    edges = [0, *edges.tolist(), len(hashes)]
    for part in range(parts):
        if edges[part] < edges[part + 1]:
            yield part, slice(edges[part], edges[part + 1])


def _planes(values: np.ndarray) -> bytes:
    """Numbers by byte place: the leading bytes of sorted numbers repeat and
    so compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _gathered(rows: pa.Table, column: str, read: Callable[[bytes], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """One column of all rows, each row's own and end to end."""
    own = [read(value) for value in rows.column(column).to_pylist()]
    return own, np.concatenate(own)


def _answer(rows: pa.Table, question: int, sizes: list[int], bits: np.ndarray) -> pa.Table:
    ends = np.cumsum(sizes)
    packed = [np.packbits(bits[end - size : end]).tobytes() for size, end in zip(sizes, ends, strict=True)]
    columns = [rows.column("chunk"), pa.array([question] * len(sizes), pa.int32()), rows.column("part"), pa.array(packed, pa.binary())]
    return pa.table(columns, names=["chunk", "question", "part", "bits"])


def _which_are_shared(rows: pa.Table) -> pa.Table:
    """For each hash: is it an indexed block that two documents have?"""
    own, hashes = _gathered(rows, "hashes", _values)
    sizes = [len(values) for values in own]
    _, flags = _gathered(rows, "flags", lambda value: np.frombuffer(value, np.uint8))
    _, which, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    indexed = np.bincount(which, flags & 1) > 0
    several = (np.bincount(which, flags & 2) > 0) | (counts > 1)
    return _answer(rows, 0, sizes, (indexed & several)[which])


def _which_came_earlier(rows: pa.Table) -> pa.Table:
    """For each chunk's window: does another chunk have it in a document with
    a smaller id?"""
    own, hashes = _gathered(rows, "hashes", _values)
    sizes = [len(values) for values in own]
    _, doc_ids = _gathered(rows, "doc_ids", lambda value: _values(value).view(np.int64))
    order = np.lexsort((doc_ids, hashes))
    first = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    least = doc_ids[order][first][np.cumsum(first) - 1]
    earlier = np.zeros(len(hashes), bool)
    earlier[order] = least < doc_ids[order]
    return _answer(rows, 1, sizes, earlier)


def _bits(answers: pa.Table, question: int, hashes: np.ndarray, parts: int) -> np.ndarray:
    """The answers to one question, for the hashes in ascending order."""
    by_part = {row["part"]: row["bits"] for row in answers.to_pylist() if row["question"] == question}
    found = np.zeros(len(hashes), bool)
    for part, own in _split(hashes, parts):
        found[own] = np.unpackbits(np.frombuffer(by_part[part], np.uint8), count=own.stop - own.start)
    return found


def remove_shared_passages(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the passages that one with a smaller id has.

    A word goes if it is covered by ``window`` consecutive words that also
    stand, in the same order, in a document with a smaller id. All documents
    are judged as they came. Returns ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text`` (the other words with single spaces). Null and empty
    texts have no words; documents without an id and rows that repeat an id
    are returned, but neither take words from one another.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // TEXT_PER_PARTITION))
    chunks, parts = partitions * CHUNKS_PER_PARTITION, partitions
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chunk = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).alias("chunk")
    placed = chosen.select(chunk, "doc_id", "text").repartition(partitions, "chunk")  # one shuffle for all three readings

    def ask_blocks(key: tuple, table: pa.Table) -> pa.Table:
        hashes, indexed, several = Chunk(table, window).blocks()
        flags = indexed + 2 * several.astype(np.uint8)
        rows = [(key[0].as_py(), part, _planes(hashes[own]), flags[own].astype(np.uint8).tobytes()) for part, own in _split(hashes, parts)]
        types = {"chunk": pa.int64(), "part": pa.int32(), "hashes": pa.binary(), "flags": pa.binary()}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})

    def ask_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        hashes = chunk.blocks()[0]
        _, _, found, doc_ids = chunk.first_windows(hashes[_bits(answers, 0, hashes, parts)])
        rows = [(key[0].as_py(), part, _planes(found[own]), _planes(doc_ids[own].view(np.uint64))) for part, own in _split(found, parts)]
        types = {"chunk": pa.int64(), "part": pa.int32(), "hashes": pa.binary(), "doc_ids": pa.binary()}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        hashes = chunk.blocks()[0]
        at, which, found, least = chunk.first_windows(hashes[_bits(answers, 0, hashes, parts)])
        earlier = _bits(answers, 1, found, parts)[which] | (least[which] < chunk.ids_at(at))
        rows = list(chunk.results(at[earlier]))
        types = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(types.items())})

    def by(column: str, rows: DataFrame) -> GroupedData:
        return rows.repartition(partitions, column).groupBy(column)

    grouped = placed.groupBy("chunk")
    blocks = grouped.applyInArrow(ask_blocks, "chunk long, part int, hashes binary, flags binary")
    shared = by("part", blocks).applyInArrow(_which_are_shared, _ANSWER)
    windows = grouped.cogroup(by("chunk", shared)).applyInArrow(ask_windows, "chunk long, part int, hashes binary, doc_ids binary")
    earlier = by("part", windows).applyInArrow(_which_came_earlier, _ANSWER)
    return grouped.cogroup(by("chunk", shared.union(earlier))).applyInArrow(remove, RESULT)


def run_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 words and more from all documents."""
    kept = remove_shared_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
