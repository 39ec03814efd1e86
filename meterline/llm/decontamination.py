"""Finding benchmark items inside training documents.

An item counts as found if some part of a document differs from it in few
characters. With an error budget of k, at least one of k + 1 pieces of the
item must occur unchanged; pieces are searched exactly, all at once, and each
hit is verified by bit-parallel edit distance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Characters of items that one pass over the documents searches for.
BLOCK_CHARS = 4_000_000

_WORD = re.compile(r"\w+")
MATCH = "doc_id long, item_id long, distance long, matched string"


def normal_form(text: str | None) -> str:
    """Lower-case words with single spaces, without punctuation."""
    return " ".join(_WORD.findall((text or "").lower()))


def least_distance(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any part of ``text``, and
    where the first such part ends (Myers' bit-parallel algorithm)."""
    places: dict[str, int] = {}
    for i, letter in enumerate(pattern):
        places[letter] = places.get(letter, 0) | 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = full, 0, len(pattern)
    best, best_end = distance, 0
    for end, letter in enumerate(text, 1):
        equal = places.get(letter, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(across | up) & full, up & across
        distance += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(equal | down | rise)) & full, rise & (equal | down)
        if distance < best:
            best, best_end = distance, end
    return best, best_end


class ItemFinder:
    """Searches texts for a set of items."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        import ahocorasick

        self._items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            if not (item := normal_form(text)):
                continue
            budget = int(error_rate * len(item))
            item = f" {item} "  # whole words only
            edges = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(edges, edges[1:], strict=False):
                pieces.setdefault(item[start:end], []).append((len(self._items), end))
            self._items.append((item_id, item, budget))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, str]]:
        """Each item found in a text, once: its id, distance and the part
        of the text (in normal form) where it is nearest."""
        text = f" {normal_form(text)} "
        starts: dict[int, set[int]] = {}
        if self._items:
            for last, places in self._pieces.iter(text):
                for item, end in places:
                    starts.setdefault(item, set()).add(last + 1 - end)
        found = []
        for at, begins in starts.items():
            item_id, item, budget = self._items[at]
            exact = text.find(item)
            if exact >= 0:
                found.append((item_id, 0, item.strip()))
                continue
            best, checked = (budget + 1, 0), -len(text)
            for begin in sorted(begins):
                if begin - checked <= budget:
                    continue  # the part around the last hit covers this one
                low = max(0, begin - budget)
                distance, end = least_distance(item, text[low : begin + len(item) + 2 * budget])
                best, checked = min(best, (distance, low + end)), begin
            if best[0] <= budget:
                found.append((item_id, best[0], text[max(0, best[1] - len(item)) : best[1]].strip()))
        return found


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], error_rate: float) -> ItemFinder:
    return ItemFinder(items, error_rate)


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters, so that
    neither the driver nor a task ever holds a whole large benchmark."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    count = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    for block in range(count):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        yield tuple(sorted((tuple(row) for row in own.collect()), key=str))


def _each_block(benchmark: DataFrame, error_rate: float, id_column: str, text_column: str) -> Iterator[Callable]:
    sc = benchmark.sparkSession.sparkContext
    for items in _blocks(benchmark, id_column, text_column):
        sent = sc.broadcast(items)
        yield lambda text, sent=sent: _finder(sent.value, error_rate).find(text)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Every pair of a document and a benchmark item found in it: ``doc_id``,
    ``item_id``, ``distance`` in characters and the ``matched`` text.

    Case, punctuation and line breaks do not count, and items are not found
    inside words. Null and empty texts
    match nothing; repeated documents are reported as often as they occur,
    repeated items once. An empty benchmark gives no rows.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    result = None
    for find in _each_block(benchmark, error_rate, item_column, item_text_column):

        def search(batches: Iterator[pa.RecordBatch], find: Callable = find) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for match in find(text.as_py())
                ]
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
                arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in MATCH.split(", ")])

        found = chosen.mapInArrow(search, MATCH)
        result = found if result is None else result.unionByName(found)
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """The documents, with all their columns, in which no item is found."""
    for find in _each_block(benchmark, error_rate, item_column, item_text_column):
        place = docs.columns.index(text_column)

        def keep(batches: Iterator[pa.RecordBatch], find: Callable = find, place: int = place) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not find(text.as_py()) for text in batch.column(place)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all benchmark items in all documents."""
    return find_benchmark_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
