"""Keeping an enriched copy of the trip table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.table_jobs import monthly_batch
from meterline.plans.trip_jobs import enrich_pickup_borough
from meterline.session import database_for
from meterline.sources import files
from meterline.sources import trip_table as tt

ENRICH_NEW_PARTITIONS_SQL = """
SELECT t.*, strftime(t.tpep_pickup_datetime, '%Y-%m') AS month, z.Borough AS PickupBorough
FROM trip_records t JOIN zone_lookup z
  ON regexp_full_match(trim(z.LocationID), '[0-9]+') AND TRY_CAST(trim(z.LocationID) AS BIGINT) = t.PULocationID
"""


def enrich_new_batches(spark: SparkSession, table: str, zones: DataFrame, enriched: str) -> list[str | None]:
    """Add the pickup borough to the batches of ``table`` that ``enriched``
    lacks, and append them there.

    A batch's rows are new wherever they fall, also in months enriched
    before. Trips without a batch count as one more. Which batches are new is
    read from the records of the batches loaded into either table, not from
    their rows. Each batch is recorded once it is written, so a run repeated
    after a stop adds nothing twice. Returns the batches added.
    """
    new = tt.loaded_batches(spark, table).select("batch_id")
    if spark.catalog.tableExists(enriched):
        new = new.exceptAll(tt.loaded_batches(spark, enriched).select("batch_id"))
    batches = [row[0] for row in new.orderBy("batch_id").collect()]  # one per batch file
    trips = tt.read_table(spark, table)
    return [
        batch
        for batch in batches
        if tt.load_batch_once(
            spark, enriched, batch, enrich_pickup_borough(trips.where(F.col("source_batch").eqNullSafe(batch)), zones)
        )
    ]


def enrich_new_partitions(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Fill the trip table batch by batch, enrich what is new after each one,
    and return the enriched table."""
    name = database_for(spark, database, "enrich_new_partitions")
    trips, zones = files.trip_records(spark, tables_dir), files.zone_lookup(spark, tables_dir)
    batches = trips.select("source_batch").distinct().orderBy("source_batch")
    for (batch,) in batches.collect():  # one per batch file
        tt.load_batch_once(spark, f"{name}.trips", batch, monthly_batch(trips, batch))
        enrich_new_batches(spark, f"{name}.trips", zones, f"{name}.trips_enriched")
    return tt.read_table(spark, f"{name}.trips_enriched").select(*files.TRIP_COLUMNS, "month", "PickupBorough")
