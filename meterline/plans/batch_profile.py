"""A profile of every column of each batch file: how empty, how varied and how
skewed it is, to see what changes from one batch to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.plans.table_jobs import next_batch
from meterline.sources import files

_COLUMNS_SQL = ", ".join(files.TRIP_COLUMNS[:-1])

BATCH_COLUMN_PROFILE_SQL = f"""
WITH b AS (
    SELECT source_batch, {_COLUMNS_SQL} FROM trip_records
    UNION ALL SELECT '2023-04', {_COLUMNS_SQL} FROM next_trip_batch
), v AS (
    {" UNION ALL ".join(
        f"SELECT source_batch, '{name}' AS column_name, CAST({name} AS VARCHAR) AS v, count(*) AS n FROM b GROUP BY source_batch, {name}"
        for name in files.TRIP_COLUMNS[:-1]
    )}
)
SELECT source_batch, column_name, sum(n) AS rows, coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS nulls,
       count(v) AS distinct_values, max(n) FILTER (WHERE v IS NOT NULL) / sum(n) AS top_share
FROM v GROUP BY 1, 2
"""


def column_profile(rows: DataFrame, batch_column: str = "source_batch") -> DataFrame:
    """Rows, nulls, distinct values and the most frequent value of every column
    in each batch.

    One pass counts the values of all columns, whatever their types: each
    task first adds up equal values, so a frequent one costs a row per task.
    ``top_value`` is that value as text, the last in order if several are
    equally frequent, and ``top_share`` its share of the batch's rows; both are
    null if the column has no value.
    """
    columns = [name for name in rows.columns if name != batch_column]
    numbered = {f"c{place}": name for place, name in enumerate(columns)}  # no name of the batch can clash
    plain = rows.select(F.col(batch_column).alias("batch"), *(F.col(name).alias(new) for new, name in numbered.items()))
    counted = plain.groupingSets([["batch", new] for new in numbered], "batch", *numbered).agg(F.grouping_id().alias("others"), F.count("*").alias("n"))
    # A column's bit is set where it is not the one counted.
    own = [F.when(F.col("others").bitwiseAND(1 << place) == 0, F.lit(name)) for place, name in enumerate(reversed(columns))]
    value = F.coalesce(*(F.col(new).cast("string") for new in numbered))
    values = counted.select("batch", F.coalesce(*own).alias("column_name"), value.alias("value"), "n")
    known = F.col("value").isNotNull()
    profile = values.groupBy("batch", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.struct("n", "value"))).alias("top"),
    )
    top_share = F.col("top.n") / F.col("rows")
    return profile.select(
        F.col("batch").alias(batch_column), "column_name", "rows", "nulls", "distinct_values", F.col("top.value").alias("top_value"), top_share.alias("top_share")
    )


def run_batch_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the batches delivered and the next one."""
    delivered = files.trip_records(spark, tables_dir)
    return column_profile(delivered.unionByName(next_batch(spark, tables_dir)))
