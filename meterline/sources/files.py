"""Readers and writers for the batch files the jobs consume and produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw trip columns, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "source_batch",
]

# The five text fields of the usage log, in header order.
RUN_LOG_COLUMNS = ["run_id", "job_type", "batch_id", "duration_seconds", "total_dcu_hours"]

# The usage log as written: every field is text until parsed.
RUN_LOG_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RUN_LOG_COLUMNS])

# The usage log with numeric measures.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), True),
        T.StructField("job_type", T.StringType(), True),
        T.StructField("batch_id", T.StringType(), True),
        T.StructField("duration_seconds", T.DoubleType(), True),
        T.StructField("total_dcu_hours", T.DoubleType(), True),
    ]
)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet file or folder with its own schema."""
    return spark.read.parquet(path)


def read_table_file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw trip records of ``tables_dir``."""
    return read_table_file(spark, tables_dir, "trip_records")


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text zone lookup of ``tables_dir``."""
    return read_table_file(spark, tables_dir, "zone_lookup")


def job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch-job records of ``tables_dir``."""
    return read_table_file(spark, tables_dir, "job_runs")


def table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed states of each workflow's trip table in ``tables_dir``."""
    return read_table_file(spark, tables_dir, "table_snapshots")


def usage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text usage log of ``tables_dir``."""
    return read_table_file(spark, tables_dir, "usage_log")


def read_zone_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup as a header CSV: every column stays text.

    No schema inference, so ``'07'`` and ``'N/A'`` survive as written and an
    empty field is null.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing whatever was at ``path``."""
    df.write.mode("overwrite").parquet(path)


def append_run_log(df: DataFrame, path: str) -> None:
    """Append usage rows to the CSV log folder, creating it when absent.
    Earlier part files are never touched."""
    write_run_log(df, path, "append")


def write_run_log(df: DataFrame, path: str, mode: str) -> None:
    """Write usage rows as CSV in the form of the usage log.

    Each part file carries its own header and every field is quoted, so a
    comma inside a run id cannot shift later fields; blanks around a value
    are kept as written.
    """
    (
        df.select(*RUN_LOG_COLUMNS)
        .write.mode(mode)
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_run_log(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """Read the CSV usage log written by :func:`append_run_log`, with the
    parts that streams keep in folders of their own.

    A missing log is an error. With ``typed`` the two measures are read as
    doubles; otherwise every field stays text for :mod:`meterline.plans.run_log`
    to parse and quarantine.
    """
    schema = RUN_LOG_SCHEMA if typed else RUN_LOG_TEXT_SCHEMA
    reader = spark.read.schema(schema).option("header", True).option("escape", '"')
    return reader.option("recursiveFileLookup", True).csv(path)
