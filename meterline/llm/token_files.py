"""Binary token files for training: the ids of all documents end to end.

A data set is a folder of shards. Each shard has an ``.ids`` file with the
token ids of its documents, one after another, and a ``.docs`` file with
the documents' ids and where each one ends, both as Elias-Fano lists. A
``manifest`` table lists the shards in document order, so a reader finds any
document without a table of 64-bit offsets.
"""

from __future__ import annotations

import json
import struct
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.elias_fano import SortedNumbers
from meterline.llm.shared_files import create, make_folder, open_file
from meterline.llm.tokens import encoder, tokenizer_file
from meterline.session import scratch_path

_SHARD = "shard long, ids_path string, docs_path string, n_docs long, n_tokens long, id_bytes long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
_DOCS_HEAD = "<qq"
#: Bytes of ids that a reader holds at once, unless one document has more.
_READ_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every document, add ``end_id`` and write the shards to ``folder``.

    Documents are written in ascending order of their id, those without an
    id first and equal ids in order of their text. A null or empty text has
    the end id alone. An empty table gives an empty data set. Ids take two
    bytes each if the vocabulary allows it, else four.
    """
    make_folder(folder)
    vocabulary = json.loads(tokenizer_json)
    ids = [*vocabulary["model"]["vocab"].values(), *(t["id"] for t in vocabulary.get("added_tokens", [])), end_id]
    id_type = "<u2" if max(ids) < 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        shard, ends, doc_ids, total = TaskContext.get().partitionId(), [], [], 0
        ids_path, out = create(folder, f"shard-{shard:06d}", ".ids")
        with out:
            for batch in batches:
                doc_ids += batch.column(0).to_pylist()
                for ids in encode(text.as_py() for text in batch.column(1)):
                    tokens = np.frombuffer(ids + end, "<u4").astype(id_type)
                    total += len(tokens)
                    ends.append(total)
                    out.write(tokens.tobytes())
        if ends:
            known = np.array([i for i in doc_ids if i is not None], np.int64)
            first = int(known[0]) if len(known) else 0
            docs_path, out = create(folder, f"shard-{shard:06d}", ".docs")
            with out:
                out.write(struct.pack(_DOCS_HEAD, len(doc_ids) - len(known), first))
                out.write(SortedNumbers.encode(known - first).to_bytes())
                out.write(SortedNumbers.encode(np.array(ends)).to_bytes())
            row = [shard, ids_path, docs_path, len(ends), total, int(id_type[-1])]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], _names(_SHARD))

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, _SHARD).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a data set: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit)."""
    shards = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = shards.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            doc_ids, ends = read_boundaries(shard["docs_path"])
            width, at, start = shard["id_bytes"], 0, 0
            with open_file(shard["ids_path"]) as file:
                while at < ends.size:
                    # The documents that end within one read, or the next one if it is longer.
                    to = max(at + 1, bisect_right(range(ends.size), start + _READ_BYTES // width, at, key=ends.select))
                    own_ends = ends.part(at, to) - start
                    data = file.read_at(int(own_ends[-1]) * width, start * width)
                    tokens = np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()
                    own_starts = np.concatenate([[0], own_ends[:-1]])
                    own = [tokens[4 * a : 4 * b] for a, b in zip(own_starts, own_ends, strict=True)]
                    columns = [pa.array(doc_ids(at, to), pa.int64()), pa.array(own_starts + start + shard["first"]), pa.array(own_ends - own_starts), pa.array(own, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, _names(_DOCUMENT))
                    at, start = to, start + int(own_ends[-1])

    return shards.repartition(max(1, shards.count())).mapInArrow(read, _DOCUMENT)


def read_boundaries(docs_path: str) -> tuple[Callable[[int, int], list[int | None]], SortedNumbers]:
    """The ids of some of a shard's documents, given the first place and the one
    after the last; and where each document ends in it. Both stay as they
    are stored until some part is asked for."""
    with open_file(docs_path) as file:
        data = file.read()
    without_id, first = struct.unpack_from(_DOCS_HEAD, data)
    known, at = SortedNumbers.from_bytes(data, struct.calcsize(_DOCS_HEAD))

    def doc_ids(start: int, end: int) -> list[int | None]:
        own = known.part(max(0, start - without_id), max(0, end - without_id))
        return [None] * (end - start - len(own)) + (own + first).tolist()

    return doc_ids, SortedNumbers.from_bytes(data, at)[0]


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def run_token_files(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write all documents to token files and describe what is read back."""
    folder = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_file(), end_id)
    found = read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
