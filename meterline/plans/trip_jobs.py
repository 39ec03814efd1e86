"""The four daily analytic jobs over the trip table.

Each job has a transformation (DataFrames in, DataFrame out) and a runner
that reads the tables from a folder, writes the result as Parquet to an
output folder (replacing what was there) and returns the result read back.

The ``*_SQL`` constants state each result in DuckDB SQL over the raw
tables, for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.columns import money_sum
from meterline.operators.lookup import join_lookup_inner
from meterline.operators.windows import running_sum
from meterline.session import scratch_path
from meterline.sources import files
from meterline.sources.trip_table import with_month

# Month of the pickup wall time, as DuckDB text; shared by the statements below.
MONTH_SQL = "strftime(tpep_pickup_datetime, '%Y-%m')"
# Whole-number zone id from trimmed lookup text, as DuckDB SQL.
ZONE_ID_SQL = (
    "CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(LocationID) AS BIGINT) END"
)

ENRICH_PICKUP_BOROUGH_SQL = f"""
SELECT t.*, {MONTH_SQL} AS month, z.Borough AS PickupBorough
FROM trip_records t
JOIN (SELECT {ZONE_ID_SQL} AS zid, Borough FROM zone_lookup) z ON t.PULocationID = z.zid
"""

REVENUE_BY_ZONE_PAYMENT_SQL = """
SELECT PULocationID, payment_type,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
       count(*) AS trip_count
FROM trip_records GROUP BY PULocationID, payment_type
"""

TIPS_BY_PAYMENT_SQL = """
SELECT payment_type, avg(tip_amount) AS average_tip, count(*) AS trip_count
FROM trip_records GROUP BY payment_type
"""

RUNNING_FARE_BY_ZONE_SQL = """
SELECT PULocationID, tpep_pickup_datetime, fare_amount,
       CAST(sum(CAST(fare_amount AS DECIMAL(18, 2))) OVER (
           PARTITION BY PULocationID ORDER BY tpep_pickup_datetime NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total_fare
FROM trip_records
"""


def enrich_pickup_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip whose pickup zone is in the lookup, with its ``PickupBorough``.

    Trips keep all their columns (a trip column named like a lookup column
    survives); the lookup contributes only ``Borough``. Unknown zones drop
    the trip, and a zone listed twice yields the trip twice.
    """
    return join_lookup_inner(trips, zones, "PULocationID", "LocationID", {"Borough": "PickupBorough"})


def revenue_by_zone_payment(trips: DataFrame) -> DataFrame:
    """Revenue (exact to the cent) and trip count per pickup zone and payment type.

    A partial aggregate runs before the shuffle, so only one row per key
    and task crosses the network.
    """
    return trips.groupBy("PULocationID", "payment_type").agg(
        money_sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def tips_by_payment(trips: DataFrame) -> DataFrame:
    """Average tip (nulls skipped) and trip count (all rows) per payment type.

    The payment key is heavily skewed, which partial aggregation absorbs:
    each task sends one row per payment type.
    """
    return trips.groupBy("payment_type").agg(
        F.avg("tip_amount").alias("average_tip"),
        F.count(F.lit(1)).alias("trip_count"),
    )


def running_fare_by_zone(trips: DataFrame) -> DataFrame:
    """Running fare total per pickup zone in pickup-time order, one row per trip."""
    cols = trips.select("PULocationID", "tpep_pickup_datetime", "fare_amount")
    out = running_sum(
        cols, ["PULocationID"], "tpep_pickup_datetime", "fare_amount", "running_total_fare"
    )
    return out.select("PULocationID", "tpep_pickup_datetime", "fare_amount", "running_total_fare")


def _write_and_read(spark: SparkSession, result: DataFrame, output_dir: str | None, label: str) -> DataFrame:
    path = output_dir or scratch_path(spark, label)
    files.write_parquet(result, path)
    return spark.read.parquet(path)


def run_enrich_pickup_borough(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Add the pickup month to the trips, enrich them, write the result to
    ``output_dir`` (replacing it) and read it back."""
    trips = with_month(files.trip_records(spark, tables_dir))
    result = enrich_pickup_borough(trips, files.zone_lookup(spark, tables_dir))
    return _write_and_read(spark, result, output_dir, "enrich_pickup_borough")


def run_revenue_by_zone_payment(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute revenue by zone and payment type, write it to ``output_dir``
    (replacing it) and read it back."""
    result = revenue_by_zone_payment(files.trip_records(spark, tables_dir))
    return _write_and_read(spark, result, output_dir, "revenue_by_zone_payment")


def run_tips_by_payment(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute tips by payment type, write them to ``output_dir`` (replacing
    it) and read them back."""
    result = tips_by_payment(files.trip_records(spark, tables_dir))
    return _write_and_read(spark, result, output_dir, "tips_by_payment")


def run_running_fare_by_zone(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute running fares per zone, write them to ``output_dir`` (replacing
    it) and read them back."""
    result = running_fare_by_zone(files.trip_records(spark, tables_dir))
    return _write_and_read(spark, result, output_dir, "running_fare_by_zone")
