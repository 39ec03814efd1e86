"""Near-copies of documents, by SimHash fingerprints.

Documents whose fingerprints differ in few bits are linked, and linked
documents form groups. Pairs of close fingerprints are found by a self-join
of binary tries: pairs of trie nodes are followed down together, and a pair
is dropped as soon as its prefixes differ in too many bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterline.llm.components import connected_components, label_components
from meterline.session import scratch_path, work_root

HASH_SEED = 42
#: Fingerprints with equal leading bits joined in one task; larger groups are
#: dealt out by the next bits.
GROUP_LIMIT = 1_000_000
_SPLIT_BITS = 8
#: Fingerprints joined at once in a task.
_JOINED_ROWS = 200_000
#: Row v has the eight bits of byte v.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: bit i is set if more than half of
    the shingles' 64-bit hashes have it. Case of A-Z does not count; a text
    without words has 0, one with fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False)
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    by_byte = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = by_byte @ _BITS_OF_BYTE
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.view(np.int64))], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(compute, "doc_id long, fingerprint long")


def trie_pairs(keys: np.ndarray, starts: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of keys of one group that differ in at most
    ``max_distance`` bits.

    ``keys`` (unsigned 64-bit) are distinct and ascending within each group;
    ``starts`` are the groups' first positions. A trie node is a range of
    keys with a common prefix. All groups are followed down bit by bit at
    once.
    """
    ends = np.append(starts[1:], len(keys))
    several = ends - starts > 1
    lo = hi = np.stack([starts[several], ends[several]], axis=1)
    spent = np.zeros(len(lo), np.int8)
    for bit in range(63, -1, -1):
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])

        def halves(nodes: np.ndarray, ones: np.ndarray = ones) -> tuple[np.ndarray, np.ndarray]:
            middle = nodes[:, 1] - (ones[nodes[:, 1]] - ones[nodes[:, 0]])
            return np.stack([nodes[:, 0], middle], axis=1), np.stack([middle, nodes[:, 1]], axis=1)

        (lo0, lo1), (hi0, hi1) = halves(lo), halves(hi)
        same = lo[:, 0] == hi[:, 0]  # a node paired with itself gives the mixed pair once
        lo = np.concatenate([lo0, lo1, lo0, lo1[~same]])
        hi = np.concatenate([hi0, hi1, hi1, hi0[~same]])
        spent = np.concatenate([spent, spent, spent + 1, spent[~same] + 1])
        left, right = lo[:, 1] - lo[:, 0], hi[:, 1] - hi[:, 0]
        alone = (lo[:, 0] == hi[:, 0]) & (left == 1)
        alive = (spent <= max_distance) & (left > 0) & (right > 0) & ~alone
        lo, hi, spent = lo[alive], hi[alive], spent[alive]
    return lo[:, 0], hi[:, 0]


def _turned(value: Column, by: int) -> Column:
    """A 64-bit value with its bits moved up by some places, round the end."""
    return value if not by else F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))


def close_links(distinct: DataFrame, max_distance: int, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints within
    ``max_distance`` bits of each other, directly or through others.

    Two such fingerprints agree on at least one of ``max_distance + 1``
    blocks of bits. Each block in turn is moved to the top, where it is the
    part of the trie that the shuffle resolves: rows with an equal block
    meet in one task. Groups above ``group_limit`` are dealt out by pairs of
    the next bits' values that are within the distance.
    """
    blocks = max_distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    width = [edges[i + 1] - edges[i] for i in range(blocks)]
    copies = F.explode(F.array(*[
        F.struct(F.lit(i).alias("block"), _turned(F.col("fingerprint"), edges[i]).alias("key")) for i in range(blocks)
    ]))
    top = F.expr(
        "shiftrightunsigned(key, CASE block " + " ".join(f"WHEN {i} THEN {64 - w}" for i, w in enumerate(width)) + " END)"
    )
    rows = distinct.select(copies.alias("c")).select("c.*").withColumn("top", top)
    large = rows.groupBy("block", "top").count().where(F.col("count") > group_limit).select("block", "top", F.lit(True).alias("large"))
    masks = [m for m in range(1 << _SPLIT_BITS) if m.bit_count() <= max_distance]
    next_bits = F.expr(
        "CAST(shiftrightunsigned(shiftleft(key, CASE block "
        + " ".join(f"WHEN {i} THEN {w}" for i, w in enumerate(width)) + f" END), {64 - _SPLIT_BITS}) AS INT)"
    )
    pairs = F.transform(
        F.array(*map(F.lit, masks)),
        lambda m: F.least(next_bits, next_bits.bitwiseXOR(m)) * (1 << _SPLIT_BITS) + F.greatest(next_bits, next_bits.bitwiseXOR(m)),
    )
    cells = F.explode(F.when(F.col("large"), pairs).otherwise(F.array(F.lit(0))))
    dealt = rows.join(large, ["block", "top"], "left").select("block", "top", cells.alias("cell"), "key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
            keys = rows[:, 3].copy().view(np.uint64)
            labels = label_components(len(keys), *trie_pairs(keys, starts, max_distance))
            linked = np.flatnonzero(labels != np.arange(len(keys)))
            by = np.array(edges, np.uint64)[rows[:, 0]]

            def back(at: np.ndarray, of: np.ndarray) -> pa.Array:  # the bits in their own places
                turned = (keys[at] >> by[of]) | np.where(by[of] > 0, keys[at] << ((64 - by[of]) % 64), 0).astype(np.uint64)
                return pa.array(turned.view(np.int64))

            return pa.RecordBatch.from_arrays([back(linked, linked), back(labels[linked], linked)], ["a", "b"])

        held: list[np.ndarray] = []
        size = 0
        for batch in _with_end(batches):
            if batch is not None:
                held.append(np.stack([column.to_numpy().astype(np.int64) for column in batch.columns], axis=1))
                size += batch.num_rows
                if size < _JOINED_ROWS:
                    continue
            if not held:
                break
            rows = np.concatenate(held)
            new = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1]) if len(rows) else np.zeros(0, np.int64)
            cut = len(rows) if batch is None else int(starts[-1])  # the last group may go on
            if cut:
                yield found(rows[:cut], starts[starts < cut])
            held, size = [rows[cut:]], len(rows) - cut

    placed = dealt.repartition("block", "top", "cell").sortWithinPartitions("block", "top", "cell", "key")
    return placed.mapInArrow(join, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable over links
    between fingerprints of at most ``max_distance`` different bits.

    Equal fingerprints are one node, so a text that occurs a million times
    costs one row per task. Texts without words (null, empty, white space)
    have fingerprint zero and are linked like others. Rows without an id take
    part; their group's id is null only if no member has one. Repeated rows
    are returned as often as they occur.
    """
    spark = docs.sparkSession
    work_root(spark)  # where checkpoints go
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, shingle_words, id_column, text_column).write.parquet(path)
    own = spark.read.schema("doc_id long, fingerprint long").parquet(path)
    nodes = own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(nodes.select("fingerprint"), max_distance))
    nodes = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = nodes.join(groups, "root").select("fingerprint", "component_id")
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return own.join(members, "fingerprint").select("doc_id", shown.alias("fingerprint"), "component_id")


def keep_first_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One document of each near-copy group, the one with the smallest id,
    with all its columns. Rows that repeat an id and its text stay once.
    Documents without an id stay if their group has no document with one."""
    groups = near_copy_groups(docs, shingle_words, max_distance, id_column, text_column)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first")).distinct()
    kept = docs.join(first, docs[id_column].cast("long").eqNullSafe(first["__first"]), "left_semi")
    ids = docs.groupBy(F.col(id_column).cast("long").alias("__again")).count()
    repeated = ids.where(F.col("count") > 1).select("__again")
    if repeated.isEmpty():
        return kept
    is_repeated = kept[id_column].cast("long").eqNullSafe(repeated["__again"])  # only these rows' texts are compared
    once = kept.join(repeated, is_repeated, "left_semi").dropDuplicates([id_column, text_column])
    return kept.join(repeated, is_repeated, "left_anti").union(once)


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents by fingerprints of three-word shingles."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
