"""Nearest vectors by cosine, approximately.

Vectors are grouped around centres into lists, whose number grows with the
square root of the table, and a query looks into the lists nearest to it. How
many are needed is measured: some vectors are compared with the whole table,
and the rest look into as many lists as would have found these ones' neighbours.

In a list the distance is summed over blocks of columns of randomly rotated
vectors; since each block is then a fair sample of the whole distance, a test
on the sum so far abandons most candidates early. What is left is compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.session import scratch_path

#: Lists per square root of the number of vectors.
LISTS_PER_ROOT = 4
#: At most so many vectors are used to place the centres, and at least so many for each.
TRAINING_VECTORS, VECTORS_PER_CENTRE = 100_000, 8
#: Vectors that are compared with all others, to measure how many lists find
#: this share of their neighbours.
MEASURED_VECTORS, WANTED_RECALL = 200, 0.95
#: Vectors whose distances give each query a first bound.
_BOUND_VECTORS = 2_000
#: Vectors of the lists that one task holds while queries pass by.
TASK_VECTORS = 50_000
BLOCK_COLUMNS = 16
#: Width of the test: larger values abandon fewer candidates wrongly.
TEST_WIDTH = 2.1
#: Below this share of candidates, the others are no longer summed.
FEW_LEFT = 0.1
_PAIRS_AT_ONCE = 4_000_000


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, computed row by row, so that equal
    vectors get equal values."""
    return (a * b).sum(axis=1) / (np.sqrt((a**2).sum(axis=1)) * np.sqrt((b**2).sum(axis=1)))


def _slices(rows: int, columns: int) -> Iterator[slice]:
    step = max(1, _PAIRS_AT_ONCE // max(1, columns))
    return (slice(start, start + step) for start in range(0, rows, step))


def _nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = [(rows[part] @ centres.T).argmax(axis=1) for part in _slices(len(rows), len(centres))]
    return np.concatenate([np.zeros(0, np.int64), *found])


def train_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of a sample of unit vectors, by spherical k-means."""
    chosen = np.random.default_rng(0).permutation(len(sample))[:lists]
    centres = sample[chosen]
    for _ in range(rounds):
        sums = np.zeros_like(centres)
        np.add.at(sums, _nearest_centre(sample, centres), sample)
        size = np.sqrt((sums * sums).sum(axis=1))
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-12)[:, None], centres)
    return centres


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same one in every task."""
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]


def close_pairs(q: np.ndarray, v: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, vector, squared distance) of rotated unit vectors that are
    within each query's limit, but those the tests abandon wrongly."""
    size, i = v.shape[1], None
    sums = np.zeros((len(q), len(v)))
    for at in range(0, size, BLOCK_COLUMNS):
        seen = min(at + BLOCK_COLUMNS, size)
        width = 1 if seen == size else 1 + TEST_WIDTH / math.sqrt(seen)
        bound = limit * (width**2 * seen / size)
        if i is None:  # most are still candidates: the block is summed for all at once
            a, b = q[:, at:seen], v[:, at:seen]
            sums += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
            stays = sums <= bound[:, None]
            if seen == size or stays.mean() < FEW_LEFT:
                i, j = np.nonzero(stays)
                total = sums[i, j]
        else:
            total = total + ((q[i, at:seen] - v[j, at:seen]) ** 2).sum(axis=1)
            stays = total <= bound[i]
            i, j, total = i[stays], j[stays], total[stays]
    return i, j, total


def _first_of_each(group: np.ndarray, ids: np.ndarray, value: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the rows (group, id, value), each group's ``wanted`` smallest values
    of different ids, smaller ids first if equal; and their places in the group."""
    order = np.lexsort((value, ids, group))
    new = np.concatenate([[True], (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)])[: len(order)]
    order = order[new]
    order = order[np.lexsort((ids[order], value[order], group[order]))]
    place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[place < wanted], place[place < wanted]


class Lists:
    """The vectors of some lists, ready for queries."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, lists: np.ndarray):
        order = np.argsort(lists, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.lists, starts = np.unique(lists[order], return_index=True)
        self.edges = np.append(starts, len(order))
        self.turn = rotation(rows.shape[1])
        self.turned = _unit(self.rows) @ self.turn

    def nearest(self, ids: np.ndarray, rows: np.ndarray, probed: tuple[np.ndarray, np.ndarray], limit: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
        """For queries: pairs (query id, vector id, cosine) with the nearest
        vectors in the lists each one looks into. ``probed`` has the pairs of a
        query's place and a list; ``limit`` a squared distance within which each
        query surely has enough neighbours."""
        turned = _unit(rows) @ self.turn
        limit = limit.copy()
        best_ids, best = np.full((len(ids), wanted), -1), np.full((len(ids), wanted), np.inf)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        who, where = probed
        order = np.argsort(where, kind="stable")
        cuts = np.searchsorted(where[order], np.append(self.lists, np.iinfo(np.int64).max))
        for at, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
            own = slice(self.edges[at], self.edges[at + 1])
            asking = who[order[start:end]]
            for part in _slices(len(asking), own.stop - own.start):
                some = asking[part]
                i, j, squared = close_pairs(turned[some], self.turned[own], limit[some])
                other = self.ids[own][j] != ids[some[i]]
                i, j, squared = i[other], j[other] + own.start, squared[other]
                if not len(i):
                    continue
                found.append((some[i], j, squared))
                # The best so far, each id once, set a new limit.
                rank = np.arange(len(some)).repeat(wanted)
                group = np.concatenate([rank, i])
                all_ids, values = np.concatenate([best_ids[some].ravel(), self.ids[j]]), np.concatenate([best[some].ravel(), squared])
                known = np.isfinite(values)
                group, all_ids, values = group[known], all_ids[known], values[known]
                chosen, place = _first_of_each(group, all_ids, values, wanted)
                best[some[group[chosen]], place], best_ids[some[group[chosen]], place] = values[chosen], all_ids[chosen]
                limit[some] = np.minimum(limit[some], best[some, -1] * (1 + 1e-9) + 1e-9)  # rounding must not cost a tie
        i, j, squared = (np.concatenate(parts) for parts in zip(*found, strict=True))
        near = squared <= limit[i]
        i, j = i[near], j[near]
        score = cosines(rows[i], self.rows[j])
        chosen, _ = _first_of_each(i, self.ids[j], -score, wanted)
        return ids[i[chosen]], self.ids[j[chosen]], score[chosen]


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = vectors.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    return chosen.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks]
    return np.concatenate(flat or [np.zeros(0)]).reshape(-1, size)


def _probes(placed: DataFrame, ids: np.ndarray, units: np.ndarray, centres: np.ndarray, wanted: int) -> int:
    """How many of the nearest lists hold the wanted share of the neighbours
    that the vectors ``units`` have in the whole table."""
    size = units.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = units @ _unit(_matrix(batch.column(1), size)).T
            own, lists = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            near[ids[:, None] == own] = -2
            best = np.argpartition(-near, min(wanted, near.shape[1]) - 1, axis=1)[:, :wanted]
            query = np.arange(len(ids)).repeat(best.shape[1])
            columns = [pa.array(query), pa.array(lists[best.ravel()]), pa.array(near[query, best.ravel()])]
            yield pa.RecordBatch.from_arrays(columns, ["query", "list", "score"])

    found = placed.mapInArrow(compare, "query long, list long, score double").where("score > -2")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    found = found.withColumn("place", place).where(F.col("place") <= wanted).toArrow()  # a few per measured vector
    if not found.num_rows:
        return 1
    query, lists = found["query"].to_numpy(), found["list"].to_numpy()
    near = units @ centres.T
    rank = (near[query] > near[query, lists][:, None]).sum(axis=1)
    return int(np.quantile(rank, WANTED_RECALL, method="higher")) + 1


def nearest(
    vectors: DataFrame, is_query: Column, wanted: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The nearest other vectors of each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine of the original vectors.

    ``is_query`` is a condition on ``vec_id``. Ties go to the smaller id.
    Rows without an id and vectors that are null, zero or have null or
    non-finite components take no part, nor do those of another length than
    most. Rows that repeat an id are one item, of which the nearest vector
    counts. With fewer candidates than wanted, all are returned; an
    empty table gives no rows.

    Of equal vectors, only as many as can be wanted are kept in the lists, so
    one that a third of all rows have costs no more than others. Tasks hold
    some lists, and queries pass by in batches.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_column, vector_column)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = sizes
    usable = usable.where(F.size("vector") == size)
    lists = max(1, min(round(LISTS_PER_ROOT * math.sqrt(count)), min(count, TRAINING_VECTORS) // VECTORS_PER_CENTRE))
    training = min(TRAINING_VECTORS, max(20_000, VECTORS_PER_CENTRE * lists))
    sample = usable.sample(min(1.0, 1.2 * training / count), seed=0).limit(training).toArrow()
    if not sample.num_rows:  # a tiny table whose few rows the sample missed
        sample = usable.limit(training).toArrow()
    sample_ids, units = sample.column(0).to_numpy(), _unit(_matrix(sample.column(1), size))
    centres = train_centres(units, lists)
    bound_ids, first = np.unique(sample_ids[:_BOUND_VECTORS], return_index=True)
    bound_units, bound_rows = units[first], _matrix(sample.column(1), size)[first]

    def with_list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _nearest_centre(_unit(_matrix(batch.column(1), size)), centres)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(own)], ["vec_id", "vector", "list"])

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = usable.withColumn("copy", copy).where(F.col("copy") <= wanted + 1).drop("copy")
    path = scratch_path(spark, "vectors")
    distinct.mapInArrow(with_list, "vec_id long, vector array<double>, list long").write.parquet(path)
    placed = spark.read.schema("vec_id long, vector array<double>, list long").parquet(path)
    probes = _probes(placed, sample_ids[:MEASURED_VECTORS], units[:MEASURED_VECTORS], centres, wanted)

    held = np.zeros(len(centres), np.int64)
    for own, rows in placed.groupBy("list").count().collect():  # a row per list
        held[own] = rows
    splits = np.maximum(1, -(-held // TASK_VECTORS))  # a list too large for one task is dealt out
    group = np.zeros(len(centres), np.int64)
    last, filled = 0, 0
    for own in range(len(centres)):
        if filled and (filled + held[own] > TASK_VECTORS):
            last, filled = last + 1, 0
        group[own] = last
        filled += held[own]
        if splits[own] > 1:
            last, filled = last + splits[own], 0

    row = "group long, asks boolean, vec_id long, vector array<double>, lists array<long>, bound double"

    def apart(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distances between queries and the vectors that bound them."""
        squared = 2 - 2 * _unit(rows) @ bound_units.T
        squared[ids[:, None] == bound_ids] = np.inf
        return squared

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of these vectors, which no query is left without."""
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), size)
            for part in _slices(len(ids), len(bound_ids)):
                squared = apart(ids[part], rows[part])
                i, j = np.nonzero(np.isfinite(squared) & (squared <= np.partition(squared, min(wanted, squared.shape[1]) - 1, axis=1)[:, [min(wanted, squared.shape[1]) - 1]]))
                found = ids[part][i], bound_ids[j], cosines(rows[part][i], bound_rows[j])
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query and group of lists that it looks into."""
        for batch in batches:
            ids, rows = batch.column(0).to_numpy(), _unit(_matrix(batch.column(1), size))
            for part in _slices(len(ids), len(centres)):
                order = np.argsort(-(rows[part] @ centres.T), axis=1, kind="stable")
                enough = (np.cumsum(held[order], axis=1) <= wanted).sum(axis=1) + 1  # lists may be empty
                squared = apart(ids[part], rows[part])
                bound = np.partition(squared, wanted - 1, axis=1)[:, wanted - 1] if squared.shape[1] >= wanted else np.full(len(squared), np.inf)
                out = []
                for at, (near, few) in enumerate(zip(order, enough, strict=True), part.start):
                    near = near[: max(probes, few)]
                    near = near[held[near] > 0]
                    groups = group[near].repeat(splits[near]) + np.concatenate([np.arange(n) for n in splits[near]] or [np.zeros(0, np.int64)])
                    near = near.repeat(splits[near])
                    out += [(one, at, near[groups == one]) for one in np.unique(groups).tolist()]
                at = np.array([at for _, at, _ in out], np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([one for one, _, _ in out], pa.int64()), pa.array(np.ones(len(out), bool)), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)),
                    pa.array([near for _, _, near in out], pa.list_(pa.int64())), pa.array(bound[at - part.start] * (1 + 1e-9) + 1e-9),
                ], ["group", "asks", "vec_id", "vector", "lists", "bound"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, ready = None, [], None
        for batch in batches:
            groups, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(groups) != 0) | (np.diff(asks.astype(int)) != 0)) + 1).tolist(), len(groups)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if start == end:
                    continue
                own = batch.slice(start, end - start)
                ids, rows, lists = own.column(2).to_numpy(), _matrix(own.column(3), size), own.column(4)
                if groups[start] != current:
                    current, parts, ready = groups[start], [], None
                if not asks[start]:
                    parts.append((ids, rows, lists.flatten().to_numpy()))
                elif parts:
                    ready = ready or Lists(*(np.concatenate(column) for column in zip(*parts, strict=True)))
                    who = np.arange(len(ids)).repeat(lists.value_lengths().to_numpy())
                    found = ready.nearest(ids, rows, (who, lists.flatten().to_numpy()), own.column(5).to_numpy(), wanted)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    group_of, splits_of = (F.array(*(F.lit(int(value)) for value in values)) for values in (group, splits))
    own_group = F.get(group_of, F.col("list").cast("int")) + F.pmod(F.xxhash64("vec_id"), F.get(splits_of, F.col("list").cast("int")))
    stored = placed.select(own_group.cast("long").alias("group"), F.lit(False).alias("asks"), "vec_id", "vector", F.array("list").alias("lists"), F.lit(None).cast("double").alias("bound"))
    queries = usable.where(is_query)
    asked = queries.mapInArrow(ask, row)
    met = stored.union(asked).repartition("group").sortWithinPartitions("group", "asks")
    pair = "query_id long, vec_id long, score double"
    found = met.mapInArrow(compare, pair).union(queries.mapInArrow(begin, pair))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def run_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
