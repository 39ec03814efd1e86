"""The month-partitioned trip table: create, append, retire, reload, compact.

The table is a managed, partitioned Parquet table in the session catalog.
Every change is a Spark write or a catalog command, so the work is spread
over the cluster and whole partitions are dropped without rewriting data.

A ``month`` partition holds the rows whose pickup falls in that month,
whichever batch file brought them; a null pickup gives a null month, which
is stored as its own partition.

Readers use a view. A change that rewrites the table writes a new one beside
it and then points the view there, so a reader sees the old rows or the new
ones, never something between, and a change that stops leaves all as it was.
Batches and streams can fill the same table. One change runs at a time; loads
of streams that one program runs wait for each other.

Every new partition gets a folder of its own, so files that an earlier state of
the table left behind are never read again.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.functions.columns import month_key

PARTITION_COLUMN = "month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: The property of a view that names the table with its rows.
_ROWS_IN = "rows_in"
#: The property with a condition for the rows of a load that has not finished.
_UNFINISHED = "unfinished"
#: Properties with the number of the last batch that each stream has loaded.
_LOADED_FROM = "loaded_from."
#: Names the stream's batch that brought a row. Readers do not see this column.
LOAD_COLUMN = "__load_id"
_STREAM_LOADS = threading.RLock()

# Type changes a batch may bring into an existing column: only those that
# lose nothing.
_WIDENING = {
    (T.ByteType, T.ShortType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.IntegerType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.ByteType, T.DoubleType),
    (T.ShortType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
}


class BatchSchemaError(ValueError):
    """A batch does not fit the table it is appended to; nothing was written."""


def with_month(df: DataFrame, ts_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Add ``month``, the ``yyyy-MM`` of the pickup's wall time."""
    return df.withColumn(PARTITION_COLUMN, month_key(ts_col))


def _rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    # REBALANCE lets adaptive execution split a hot month over several tasks
    # and merge small ones, so each partition gets a few large files.
    return df.hint("rebalance", *cols)


def _new_files(spark: SparkSession, table: str) -> str:
    """An unused folder for files of ``table``, beside the table's own."""
    database, _, name = table.replace("`", "").rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{name}_files/{uuid.uuid4().hex}"


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {table}").collect()))


def _is_view(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType == "VIEW"


def stored_table(spark: SparkSession, table: str) -> str:
    """The table that holds the rows which the view ``table`` shows."""
    return _properties(spark, table)[_ROWS_IN] if _is_view(spark, table) else table


def _show(
    spark: SparkSession, table: str, stored: str, all_but: str | None = None, loaded: dict[str, str] | None = None
) -> None:
    """Let the view ``table`` show the rows of ``stored``, in one catalog update.

    Rows for which the condition ``all_but`` is true are hidden. The same update
    notes the batches ``loaded`` from streams and keeps what was noted before.
    """
    noted = {}
    if _is_view(spark, table):
        noted = {key: value for key, value in _properties(spark, table).items() if key.startswith(_LOADED_FROM)}
    elif spark.catalog.tableExists(table):
        # A table without a view, as made by other programs, keeps its rows under another name.
        own = _new_name(table)
        spark.sql(f"ALTER TABLE {table} RENAME TO {own}")
        stored = own if stored == table else stored
    noted |= {_ROWS_IN: stored} | ({_UNFINISHED: all_but} if all_but else {}) | (loaded or {})
    properties = ", ".join(f"{sql_text(key)} = {sql_text(value)}" for key, value in noted.items())
    columns = f"* EXCEPT ({LOAD_COLUMN})" if LOAD_COLUMN in spark.table(stored).columns else "*"
    rows = f"SELECT {columns} FROM {stored}" + (f" WHERE NOT ({all_but})" if all_but else "")
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({properties}) AS {rows}")


def _new_name(table: str) -> str:
    return f"{table.replace('`', '')}__{uuid.uuid4().hex[:12]}"


def _refresh(spark: SparkSession, table: str) -> None:
    for name in (stored_table(spark, table), table):  # the view is read through the table
        spark.catalog.refreshTable(name)


def month_files(rows: DataFrame) -> dict[str | None, list[str]]:
    """The data files of each month that ``rows`` may read. Only the list of
    files is looked at."""
    found: dict[str | None, list[str]] = {}
    for path in rows.inputFiles():
        month = unquote(re.search(f"/{PARTITION_COLUMN}=([^/]*)/", path)[1])
        found.setdefault(None if month == NULL_PARTITION else month, []).append(path)
    return found


def in_months(months: Collection[str | None]) -> Column:
    """A condition that lets Spark skip the partitions of all other months."""
    column = F.col(PARTITION_COLUMN)
    known = column.isin([month for month in months if month is not None])
    return known | column.isNull() if None in months else known


def _month_clause(month: str | None) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {'NULL' if month is None else sql_text(month)})"


def _staged(spark: SparkSession, rows: DataFrame, stored: str) -> tuple[DataFrame, dict[str | None, str]]:
    """Write rows for the table ``stored`` to a new folder, and return them
    with the folder of each of their months."""
    files = _new_files(spark, stored)
    _rebalanced(rows, PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(files)
    written = spark.read.schema(rows.schema).parquet(files)
    return written, {month: own[0].rsplit("/", 1)[0] for month, own in month_files(written).items()}


def _have_months(spark: SparkSession, stored: str) -> set[str | None]:
    names = {unquote(row[0].split("=", 1)[1]) for row in spark.sql(f"SHOW PARTITIONS {stored}").collect()}
    return {None if name == NULL_PARTITION else name for name in names}


def create_or_replace(df: DataFrame, table: str, partition_by: Sequence[str] = (PARTITION_COLUMN,)) -> None:
    """Create ``table`` from ``df`` partitioned by month, replacing any earlier
    table together with its rows and schema.

    The new rows are written before readers see any of them. What the old table
    held stays in the catalog under the name :func:`stored_table` gave for it,
    for readers still running, until someone drops it.
    """
    spark = df.sparkSession
    stored = _new_name(table)
    rows = df.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
    _rebalanced(rows, *partition_by).write.format("parquet").partitionBy(*partition_by).saveAsTable(stored)
    _show(spark, table, stored)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of the table, all partitions."""
    _refresh(spark, table)
    return spark.table(table)


def _fitted(batch: DataFrame, table: T.StructType) -> DataFrame:
    """The batch with the table's columns, names and types.

    Names match whatever their order and letter case. An unknown, missing or
    doubled column and a type that could lose values raise
    :class:`BatchSchemaError`.
    """
    if LOAD_COLUMN in table.names and LOAD_COLUMN not in batch.columns:
        batch = batch.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
    table_fields = {f.name.lower(): f for f in table.fields}
    names = [f.name.lower() for f in batch.schema.fields]
    if doubled := sorted({n for n in names if names.count(n) > 1}):
        raise BatchSchemaError(f"batch has columns more than once: {doubled}")
    if extra := [n for n in names if n not in table_fields]:
        raise BatchSchemaError(f"batch has columns the table lacks: {extra}")
    if missing := [f.name for n, f in table_fields.items() if n not in names]:
        raise BatchSchemaError(f"batch lacks table columns: {missing}")
    for field in batch.schema.fields:
        target = table_fields[field.name.lower()].dataType
        if field.dataType == target or isinstance(field.dataType, T.NullType):
            continue
        if (type(field.dataType), type(target)) not in _WIDENING:
            raise BatchSchemaError(
                f"column {field.name}: {field.dataType.simpleString()} does not fit {target.simpleString()}"
            )
    return batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table.fields])


def append_batch(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append a batch to an existing table, matching columns by name.

    The batch is checked before anything is written: a missing table, an
    extra or missing column, or a type that would narrow a column raises
    :class:`BatchSchemaError` (or ``AnalysisException`` for the table). Rows
    are not de-duplicated; appending the same batch twice doubles it.
    """
    if not spark.catalog.tableExists(table):
        raise BatchSchemaError(f"table {table} does not exist")
    stored = stored_table(spark, table)
    batch, folders = _staged(spark, _fitted(df, spark.table(stored).schema), stored)
    have = _have_months(spark, stored)
    if late := have & set(folders):  # few rows of a monthly batch
        _rebalanced(batch.where(in_months(late)), PARTITION_COLUMN).write.insertInto(stored)
    if new := set(folders) - have:
        spark.sql(f"ALTER TABLE {stored} ADD " + " ".join(f"{_month_clause(month)} LOCATION {sql_text(folders[month])}" for month in new))
    _refresh(spark, table)


def retire_month(spark: SparkSession, table: str, month: str) -> None:
    """Delete every row of one month, whichever batch brought it.

    The month's partition is dropped from the catalog together with its
    files; no other partition is read or rewritten. An absent month is a
    no-op, and the table keeps its schema even when it becomes empty.
    """
    spark.sql(f"ALTER TABLE {stored_table(spark, table)} DROP IF EXISTS {_month_clause(month)}")
    _refresh(spark, table)


def reload_month(spark: SparkSession, table: str, batch: DataFrame, month: str) -> None:
    """Restate one month from its own batch file.

    Afterwards the month holds exactly the batch rows of that month, also if
    there are none; other months are left untouched. The rows are written
    first, and the month's partition then switches to them in one catalog
    update. The batch is checked like one that is appended.
    """
    stored = stored_table(spark, table)
    rows = _fitted(batch, spark.table(stored).schema).where(F.col(PARTITION_COLUMN) == F.lit(month))
    _, folders = _staged(spark, rows, stored)
    if month not in folders:
        return retire_month(spark, table, month)
    change = f"{_month_clause(month)} SET" if month in _have_months(spark, stored) else f"ADD {_month_clause(month)}"
    spark.sql(f"ALTER TABLE {stored} {change} LOCATION {sql_text(folders[month])}")
    _refresh(spark, table)


def replace_rows(spark: SparkSession, table: str, rows: DataFrame, target_file_bytes: int | None = None) -> None:
    """Replace the rows of ``table`` by ``rows``, which may read the table
    itself, without readers ever seeing a partial state.

    The rows are written once, laid out like the table, which then switches to
    them in one catalog update. Old files are left in place for readers still
    running. ``target_file_bytes`` sets the adaptive partition size, and so
    the size of the new files.
    """
    _refresh(spark, table)
    stored = stored_table(spark, table)
    parts = _partition_columns(spark, stored)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key, None)
    if target_file_bytes is not None:
        spark.conf.set(key, str(target_file_bytes))
    try:
        fields = [f for f in spark.table(stored).schema.fields if f.name != LOAD_COLUMN]
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
        if parts:
            create_or_replace(out, table, parts)
        else:
            files = _new_files(spark, stored)
            out.hint("rebalance").write.parquet(files)
            spark.sql(f"ALTER TABLE {stored} SET LOCATION {sql_text(files)}")
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    _refresh(spark, table)


def compact(spark: SparkSession, table: str, target_file_bytes: int = 256 * 1024 * 1024) -> None:
    """Rewrite each partition into a few large files without changing its rows.

    The rows are written once, rebalanced by partition so that a large
    month is split into roughly ``target_file_bytes`` pieces and small ones
    share a task (:func:`replace_rows`).
    """
    replace_rows(spark, table, spark.table(table), target_file_bytes)


def sql_text(value: str) -> str:
    """A text as a literal of a SQL statement."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# --- Loading batches at most once -------------------------------------------

LEDGER_SUFFIX = "__loaded_batches"
BATCH_COLUMN = "source_batch"


def _ledger(table: str) -> str:
    return f"{table}{LEDGER_SUFFIX}"


def loaded_batches(spark: SparkSession, table: str) -> DataFrame:
    """The record of batches whose load has completed."""
    return spark.table(_ledger(table))


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _take_out(spark: SparkSession, stored: str, unwanted: str) -> None:
    """Delete the rows for which a condition is true. Only months that have
    such rows are written anew."""
    rows = spark.table(stored)
    months = {row[0] for row in rows.where(unwanted).select(PARTITION_COLUMN).distinct().collect()}  # a row per month
    if not months:
        return
    _, folders = _staged(spark, rows.where(in_months(months)).where(f"NOT ({unwanted})"), stored)
    for month in months:
        if month in folders:
            spark.sql(f"ALTER TABLE {stored} {_month_clause(month)} SET LOCATION {sql_text(folders[month])}")
        else:
            spark.sql(f"ALTER TABLE {stored} DROP {_month_clause(month)}")
    spark.catalog.refreshTable(stored)


def _clear_unfinished(spark: SparkSession, table: str) -> None:
    """Delete what a load that was stopped has left in the table."""
    if left := _properties(spark, table).get(_UNFINISHED):
        _take_out(spark, stored_table(spark, table), left)


def _append_hidden(spark: SparkSession, table: str, rows: DataFrame, own: str, loaded: dict[str, str] | None = None) -> None:
    """Append rows, which are those for which the condition ``own`` is true.
    Readers see none of them until all are there."""
    _show(spark, table, stored_table(spark, table), all_but=own)
    append_batch(spark, rows, table)
    _show(spark, table, stored_table(spark, table), loaded=loaded)
    _refresh(spark, table)


def _is_batch(column: str, batch_id: str | None) -> str:
    return f"`{column}` <=> {'NULL' if batch_id is None else sql_text(batch_id)}"


def _ready_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Create a missing table for such rows, without any, so that the first load is like all others."""
    if not spark.catalog.tableExists(table):
        create_or_replace(rows.limit(0), table)
    if (have := _partition_columns(spark, stored_table(spark, table))) != [PARTITION_COLUMN]:
        raise BatchSchemaError(f"table {table} is partitioned by {have}, not by month")
    _refresh(spark, table)


def load_batch_once(spark: SparkSession, table: str, batch_id: str | None, batch: DataFrame) -> bool:
    """Load one batch into ``table`` unless it is already recorded as loaded.

    The column ``source_batch`` gets the batch id, which is null for the rows
    that belong to no batch. The batch is recorded in a ledger table kept next
    to the trip table only after its write has committed, and until then readers
    see none of it. Rows of the batch that are in the table without being
    recorded come from a load that was stopped, or from a stream, and are
    replaced; rows of other batches are never touched. Returns whether the batch
    was written.

    A missing table is created, partitioned by month. A table with other
    partition columns raises :class:`BatchSchemaError`.
    """
    ledger = _ledger(table)
    if not spark.catalog.tableExists(ledger):
        spark.createDataFrame([], "batch_id string, loaded_at timestamp").write.format(
            "parquet"
        ).saveAsTable(ledger)
    spark.catalog.refreshTable(ledger)
    if spark.table(ledger).where(F.col("batch_id").eqNullSafe(batch_id)).limit(1).count() > 0:
        return False
    rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("string"))
    _ready_table(spark, table, rows)
    _clear_unfinished(spark, table)
    own = _is_batch(BATCH_COLUMN, batch_id)
    _take_out(spark, stored_table(spark, table), own)
    _append_hidden(spark, table, rows, own)
    spark.createDataFrame([(batch_id,)], "batch_id string").withColumn(
        "loaded_at", F.current_timestamp()
    ).write.insertInto(ledger)
    spark.catalog.refreshTable(ledger)
    return True


def load_from_stream(spark: SparkSession, table: str, stream: str, number: int, batch: DataFrame) -> bool:
    """Append a stream's batch to ``table`` unless it is there already.

    A stream numbers its batches in ascending order, and repeats one only if
    it was stopped before the next. The catalog update that lets readers see a
    batch also notes its number, so a batch is either complete and noted, or
    hidden and loaded again. Batches bring no columns and partitions of their
    own, so the table may be one that other jobs fill too. A missing table is
    created. Returns whether the batch was written.
    """
    with _STREAM_LOADS:
        _ready_table(spark, table, batch)
        last = _properties(spark, table).get(_LOADED_FROM + stream)
        if last is not None and number <= int(last):
            return False
        _clear_unfinished(spark, table)
        if LOAD_COLUMN not in spark.table(stored_table(spark, table)).columns:  # made by another program
            _show(spark, table, stored_table(spark, table))
            spark.sql(f"ALTER TABLE {stored_table(spark, table)} ADD COLUMNS ({LOAD_COLUMN} string)")
        load_id = f"{stream}-{number}"
        rows = batch.withColumn(LOAD_COLUMN, F.lit(load_id))
        _append_hidden(spark, table, rows, _is_batch(LOAD_COLUMN, load_id), {_LOADED_FROM + stream: str(number)})
    return True


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Write the partitions that ``rows`` have and leave all others alone."""
    stored = stored_table(spark, table)
    fitted = _fitted(rows, spark.table(stored).schema)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        _rebalanced(fitted, PARTITION_COLUMN).write.insertInto(stored, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
