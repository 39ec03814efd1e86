"""Web pages in WARC files, found again through a two-level index.

Each task writes an archive of compressed records. The index lists all
records by host, most general part first, so that pages of a site lie
together. Its lines are stored in compressed blocks, and a small directory
holds the first line of each block. To find a page, the directory and then
one block are searched by bisection, and one range of an archive is read.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.shared_files import create, make_folder, open_file
from meterline.session import scratch_path

#: Payloads from this size on are stored once and revisited.
SHARED_FROM_BYTES = 1000
#: Index lines per compressed block.
BLOCK_LINES = 3000
RECORD_TIME = "1970-01-01T00:00:00Z"  # the pages carry no time of capture
_ENTRY = "url_key string, page_id long, archive string, offset long, length long"
_BLOCK = "part long, number long, first_line string, index_file string, offset long, length long"
_PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
#: Neighbouring records are read together up to this many bytes.
_READ_BYTES = 4 << 20


def url_key(url: str | None) -> str:
    """``https://www.a.example.com/x?y`` as ``com,example,a)/x?y``: scheme,
    ``www.`` and upper case of the host do not count. What cannot be read as
    a URL is its own key, with escapes."""
    try:
        parts = urlsplit(url or "")
    except ValueError:
        return quote(url)
    host = (parts.hostname or "").removeprefix("www.")
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _identifier(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header, which has the
    payload's size, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    address = "".join(letter for letter in url or "" if letter >= " ")
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_identifier(page_id)}",
        f"WARC-Target-URI: {address}", f"WARC-Date: {RECORD_TIME}",
        f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}",
    ]
    if revisit:
        fields += [
            f"WARC-Refers-To: {_identifier(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    body = http if revisit else http + payload
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> tuple:
    """The page in a WARC record: id, URL, full payload size and digest,
    record type, the page it refers to, and the payload it holds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])

    def page(field: str) -> int | None:
        value = fields.get(field, "")[len("<urn:page:") : -1]
        return int(value) if value else None

    revisit = fields["WARC-Type"] == "revisit"
    return (
        page("WARC-Record-ID"), fields["WARC-Target-URI"], size, fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        fields["WARC-Type"], page("WARC-Refers-To"), None if revisit else payload,
    )


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write every page to WARC files in ``folder``, and their index.

    Of pages with equal payloads of at least ``SHARED_FROM_BYTES``, the one
    with the largest id is stored as a response and the others as revisits
    of it. A null page has an empty payload. Of rows that repeat an id and
    its payload, one is the response. An empty table gives an empty archive.
    """
    spark = pages.sparkSession
    make_folder(folder)
    own = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"), F.coalesce(html_column, F.lit("")).alias("html"))
    keyed = own.select("page_id", F.when(F.octet_length("html") >= SHARED_FROM_BYTES, F.sha1("html")).alias("digest")).where("digest IS NOT NULL")
    last = keyed.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("pages")).where("pages > 1").drop("pages")
    revisits = keyed.join(last, "digest").select("page_id", "digest", "last").distinct()
    digest = F.when(F.octet_length("html") >= SHARED_FROM_BYTES, F.sha1("html"))
    # A merge join brings rows that repeat an id and its payload into one task.
    joined = own.join(
        revisits.withColumnRenamed("page_id", "of").hint("merge"), F.col("page_id").eqNullSafe(F.col("of")) & (digest == F.col("digest")), "left"
    ).select("page_id", "url", "html", "last")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, out = create(folder, f"pages-{TaskContext.get().partitionId():06d}", ".warc.gz")
        offset, stored = 0, set()
        with out:
            for batch in batches:
                entries = []
                for row in batch.to_pylist():
                    payload, revisit = row["html"].encode(), row["last"] is not None
                    if revisit and row["last"] == row["page_id"]:
                        key = (row["page_id"], zlib.crc32(payload), len(payload))
                        revisit = key in stored
                        stored.add(key)
                    record = gzip.compress(warc_record(row["page_id"], row["url"], payload, row["last"], revisit), 4, mtime=0)
                    out.write(record)
                    entries.append((url_key(row["url"]), row["page_id"], archive, offset, len(record)))
                    offset += len(record)
                yield _table(entries, _ENTRY)

    entries = scratch_path(spark, "archive-entries")
    joined.mapInArrow(write, _ENTRY).write.parquet(entries)

    def write_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        index_file, out = create(folder, f"index-{part:06d}", ".gz")
        offset, blocks, lines = 0, [], []

        def close() -> int:
            block = gzip.compress("\n".join(lines).encode(), mtime=0)
            out.write(block)
            blocks.append((part, len(blocks), lines[0], index_file, offset, len(block)))
            lines.clear()
            return offset + len(block)

        with out:
            for row in (row for batch in batches for row in batch.to_pylist()):
                lines.append("\t".join([row["url_key"], "" if row["page_id"] is None else str(row["page_id"]), row["archive"], str(row["offset"]), str(row["length"])]))
                if len(lines) == BLOCK_LINES:
                    offset = close()
            if lines:
                close()
        yield _table(blocks, _BLOCK)

    ordered = spark.read.schema(_ENTRY).parquet(entries).repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(write_index, _BLOCK).write.parquet(f"{folder}/directory")


def _lines(index_file: str, offset: int, length: int) -> list[list[str]]:
    with open_file(index_file) as file:
        return [line.split("\t") for line in gzip.decompress(file.read_at(length, offset)).decode().split("\n")]


class Archive:
    """Looks up single pages. Only the directory is held in memory, a line
    for every ``BLOCK_LINES`` pages."""

    def __init__(self, spark: SparkSession, folder: str):
        self._blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/directory").orderBy("part", "number").collect()
        self._keys = [block.first_line.split("\t")[0] for block in self._blocks]

    def find(self, url: str) -> list[tuple]:
        """All captures of a URL, as ``read_record`` gives them."""
        key, found = url_key(url), []
        for block in self._blocks[max(0, bisect_left(self._keys, key) - 1) : bisect_right(self._keys, key)]:
            lines = _lines(block.index_file, block.offset, block.length)
            at, end = (bisect(lines, key, key=lambda line: line[0]) for bisect in (bisect_left, bisect_right))
            for _, _, archive, offset, length in lines[at:end]:
                with open_file(archive) as file:
                    found.append(read_record(gzip.decompress(file.read_at(int(length), int(offset)))))
        return found


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of an archive, found through the index and read from the
    WARC files: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type``, ``refers_to`` and, for responses, ``payload``."""

    def read_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            lines = _lines(block["index_file"], block["offset"], block["length"])
            rows = [(key, int(page_id) if page_id else None, archive, int(at), int(size)) for key, page_id, archive, at, size in lines]
            yield _table(rows, _ENTRY)

    def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges() -> Iterator[list[dict]]:
            together: list[dict] = []
            for row in (row for batch in batches for row in batch.to_pylist()):
                if together and (
                    row["archive"] != together[0]["archive"]
                    or row["offset"] != together[-1]["offset"] + together[-1]["length"]
                    or row["offset"] - together[0]["offset"] > _READ_BYTES
                ):
                    yield together
                    together = []
                together.append(row)
            if together:
                yield together

        for rows in ranges():
            start, end = rows[0]["offset"], rows[-1]["offset"] + rows[-1]["length"]
            with open_file(rows[0]["archive"]) as file:
                data = file.read_at(end - start, start)
            records = (data[row["offset"] - start : row["offset"] - start + row["length"]] for row in rows)
            yield _table([read_record(gzip.decompress(record)) for record in records], _PAGE)

    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/directory")
    blocks = blocks.repartition(max(1, blocks.count()))
    # Neighbours in an archive are read by one task, in stretches of some MB.
    stretch = F.floor(F.col("offset") / (4 * _READ_BYTES))
    entries = blocks.mapInArrow(read_index, _ENTRY).repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return entries.mapInArrow(read_pages, _PAGE)


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe what is read back."""
    folder = scratch_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).drop("url", "payload")
