"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in a codebook of its own.

Codebooks are learned by Lloyd's rounds over all vectors, in whole numbers,
so the result is the same however the rows are spread. Every task arranges its
vectors' parts in cover trees once; each round then assigns whole subtrees at
a time and returns one sum per entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.cover_trees import CoverTrees
from meterline.session import scratch_path

#: Vector components are rounded down to whole multiples of 1 / SCALE.
SCALE = 256
#: Components up to this size have exact sums and squares in 64 bits.
LARGEST = float(1 << 19)
#: Trees per file: a reader holds the rows of one file at a time.
_TREES_PER_FILE = 16


@dataclass(frozen=True)
class VectorCodes:
    """``codes`` has ``vec_id``, ``label``, ``code`` (a byte per part) and
    ``error``, the squared distance between the vector and its entries.
    ``codebooks`` has the entries' components by part, entry and place."""

    codes: DataFrame
    codebooks: np.ndarray


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """The scaled vectors of a column by part, row and place."""
    rows = np.floor(_flat(column) * SCALE).astype(np.int64)
    return rows.reshape(len(column), parts, -1).swapaxes(0, 1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))


def encode_vectors(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str | None = None,
) -> VectorCodes:
    """Learn a codebook of at most 256 entries for each part and encode all vectors.

    The codebooks start as the parts of the vectors with the smallest ids. A
    part goes to the nearest entry, the lower one if two are equally near, and
    entries that no part goes to stay as they are. Vectors take no part that
    are null, have a null or non-finite component or one above ``LARGEST``, or
    have another length than most; so do those whose length ``parts`` does
    not divide. Rows that repeat an id are encoded each, rows without an id
    as well. An empty table gives no codes and empty codebooks.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    label = F.col(label_column) if label_column else F.lit(None).cast("int")
    usable = vectors.select(F.struct(F.col(id_column).cast("long").alias("vec_id"), label.alias("label")).alias("row"), vector.alias("vector"))
    usable = usable.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)))
    lengths = usable.where((F.size("vector") > 0) & (F.size("vector") % parts == 0)).groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == (usual.length if usual else 0))
    smallest = usable.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).toArrow()
    if not smallest.num_rows:
        empty = usable.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return VectorCodes(empty, np.zeros((parts, 0, 0), np.int64))
    codebooks = _parts(smallest.column(0).combine_chunks(), parts)

    row_type = usable.schema["row"].dataType
    whole, real = T.ArrayType(T.IntegerType()), T.ArrayType(T.DoubleType())
    tree_type = T.StructType([
        T.StructField("rows", T.ArrayType(row_type)), *(T.StructField(name, whole) for name in ("points", "source", "first", "last", "child")),
        T.StructField("radius", real),
    ])

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                trees = CoverTrees.build(_parts(batch.column(1), parts))
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                whole_numbers = [_lists(getattr(trees, name).ravel(), pa.int32()) for name in ("points", "source", "first", "last", "child")]
                yield pa.RecordBatch.from_arrays([rows, *whole_numbers, _lists(trees.radius, pa.float64())], tree_type.names)

    path = scratch_path(spark, "cover-trees")
    usable.mapInArrow(plant, tree_type).write.option("maxRecordsPerFile", _TREES_PER_FILE).parquet(path)
    forest = spark.read.schema(tree_type).parquet(path)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, CoverTrees]]:
        for batch in batches:
            for at in range(batch.num_rows):
                own = {name: column for name, column in zip(batch.schema.names, batch.slice(at, 1).columns, strict=True)}
                values = {name: _flat(own[name]) for name in tree_type.names[1:]}
                points = values.pop("points").astype(np.int64).reshape(len(values["source"]), -1)
                yield own["rows"].flatten() if "rows" in own else None, CoverTrees(parts, points, **values)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            sums = 0
            for _, trees in stored(batches):
                sums = sums + trees.entry_sums(codebooks)
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.ravel(sums)[places], pa.int64())], ["place", "total"])

        found = forest.drop("rows").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect()  # a row per number in the codebooks
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for place, total in found:
            sums.ravel()[place] = total
        count = sums[..., -1:]
        codebooks = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, trees in stored(batches):
            codes, errors = trees.codes(codebooks)
            columns = [rows, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "code", "error"])

    code_type = T.StructType([T.StructField("row", row_type), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return VectorCodes(forest.mapInArrow(encode, code_type).select("row.*", "code", "error"), codebooks)


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings in 16 parts of 64 entries, with each one's error
    and that of all vectors with the same label."""
    found = encode_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), label_column="label")
    path = scratch_path(spark, "vector-codes")
    found.codes.write.parquet(path)
    codes = spark.read.schema(found.codes.schema).parquet(path)
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, found.codebooks.ravel().tolist()))), 256)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
