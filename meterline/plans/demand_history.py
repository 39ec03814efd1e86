"""Trips on a gapless calendar: hourly demand with its recent history, and
the number of taxis on the road.

Hours and marks without trips are rows too. Trips are reduced to one row per
zone and hour, or per mark, before anything is put in order, so the
windows run on a summary that the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import hour_start, wall_time
from meterline.sources import files

#: The months of the batches delivered so far.
FIRST_TIME, END_TIME = dt.datetime(2023, 1, 1), dt.datetime(2023, 4, 1)
MARK_MINUTES = 15

ZONE_HOUR_FEATURES_SQL = """
WITH t AS (
    SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour, count(*) AS n, sum(fare_amount) AS fares, count(fare_amount) AS fared
    FROM trip_records
    WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2023-01-01' AND tpep_pickup_datetime < TIMESTAMP '2023-04-01'
    GROUP BY 1, 2
), g AS (
    SELECT zone, hour FROM (SELECT DISTINCT zone FROM t), generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-31 23:00', INTERVAL 1 HOUR) s(hour)
), d AS (
    SELECT g.zone, g.hour, sum(fares) / nullif(sum(fared), 0) AS fare
    FROM g JOIN t ON t.zone = g.zone AND t.hour >= g.hour - INTERVAL 24 HOUR AND t.hour < g.hour GROUP BY 1, 2
)
SELECT g.zone AS PULocationID, g.hour AS hour_start, coalesce(now.n, 0) AS trips,
       CASE WHEN g.hour >= TIMESTAMP '2023-01-01 01:00' THEN coalesce(h.n, 0) END AS trips_prev_hour,
       CASE WHEN g.hour >= TIMESTAMP '2023-01-02' THEN coalesce(y.n, 0) END AS trips_prev_day,
       CASE WHEN g.hour >= TIMESTAMP '2023-01-08' THEN coalesce(w.n, 0) END AS trips_prev_week,
       d.fare AS avg_fare_prev_day
FROM g LEFT JOIN t now ON now.zone = g.zone AND now.hour = g.hour
LEFT JOIN t h ON h.zone = g.zone AND h.hour = g.hour - INTERVAL 1 HOUR
LEFT JOIN t y ON y.zone = g.zone AND y.hour = g.hour - INTERVAL 24 HOUR
LEFT JOIN t w ON w.zone = g.zone AND w.hour = g.hour - INTERVAL 168 HOUR
LEFT JOIN d ON d.zone = g.zone AND d.hour = g.hour
"""

TAXIS_ON_THE_ROAD_SQL = """
SELECT mark, (SELECT count(*) FROM trip_records WHERE tpep_pickup_datetime <= mark AND tpep_dropoff_datetime > mark) AS trips_under_way
FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-03-31 23:45', INTERVAL 15 MINUTE) s(mark)
"""


def zone_hour_features(trips: DataFrame, start: dt.datetime = FIRST_TIME, end: dt.datetime = END_TIME) -> DataFrame:
    """Hourly pickups of each zone with the demand that came before, for
    training demand models.

    One row per zone with a trip from ``start`` to before ``end`` and hour of
    that span, both whole hours. ``trips_prev_hour``, ``_day`` and ``_week`` are
    null where the hour they look back to lies before ``start``.
    ``avg_fare_prev_day`` is the mean fare of the 24 hours before the hour, null
    without trips in them. Apart from ``trips``, nothing in a row depends on
    pickups at or after ``hour_start``.
    """
    pickup = F.col("tpep_pickup_datetime")
    counted = trips.where(F.col("PULocationID").isNotNull() & (pickup >= wall_time(start)) & (pickup < wall_time(end)))
    hourly = counted.groupBy("PULocationID", hour_start(pickup).alias("hour_start")).agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fares"), F.count("fare_amount").alias("fared")
    )
    hours = F.sequence(F.lit(0), F.lit(int((end - start).total_seconds() // 3600) - 1))
    grid = hourly.select("PULocationID").distinct().select("PULocationID", F.explode(hours).alias("hour"))
    grid = grid.select("PULocationID", F.timestamp_add("HOUR", F.col("hour"), wall_time(start)).alias("hour_start"))
    series = grid.join(hourly, ["PULocationID", "hour_start"], "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    in_order = Window.partitionBy("PULocationID").orderBy("hour_start")
    day_before = in_order.rowsBetween(-24, -1)
    return series.select(
        "PULocationID",
        "hour_start",
        "trips",
        *(F.lag("trips", back).over(in_order).alias(f"trips_prev_{name}") for name, back in (("hour", 1), ("day", 24), ("week", 168))),
        F.try_divide(F.sum("fares").over(day_before), F.sum("fared").over(day_before)).alias("avg_fare_prev_day"),
    )


def trips_under_way(trips: DataFrame, start: dt.datetime = FIRST_TIME, end: dt.datetime = END_TIME, minutes: int = MARK_MINUTES) -> DataFrame:
    """How many trips are under way at each mark from ``start`` to before ``end``.

    A trip counts at every mark from its pickup to before its dropoff. It adds
    one at the first of these marks and takes one away at the first mark after
    them, so it costs two numbers however long it lasts, and a running
    sum over the marks gives the result. A trip whose dropoff is not after
    its pickup counts nowhere.
    """
    marks = int((end - start).total_seconds() // (60 * minutes))

    def next_mark(time: Column) -> Column:
        late = F.timestamp_diff("MICROSECOND", wall_time(start), time) / (60_000_000 * minutes)
        return F.greatest(F.ceil(late), F.lit(0)).cast("long")

    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    changes = F.array(
        F.struct(next_mark(pickup).alias("at"), F.lit(1).alias("change")), F.struct(next_mark(dropoff).alias("at"), F.lit(-1).alias("change"))
    )
    swept = trips.where(dropoff > pickup).select(F.inline(changes)).where(F.col("at") < marks)
    calendar = trips.sparkSession.range(marks).select(F.col("id").alias("at"), F.lit(0).alias("change"))
    per_mark = swept.union(calendar).groupBy("at").agg(F.sum("change").alias("change"))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per mark
    mark = F.timestamp_add("MINUTE", (F.col("at") * minutes).cast("int"), wall_time(start))
    return per_mark.select(mark.alias("mark"), F.sum("change").over(so_far).alias("trips_under_way"))


def run_zone_hour_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features of all zones over the months delivered."""
    return zone_hour_features(files.trip_records(spark, tables_dir))


def run_taxis_on_the_road(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way at every quarter hour of the months delivered."""
    return trips_under_way(files.trip_records(spark, tables_dir))
