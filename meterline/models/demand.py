"""Zone demand: clusters of hourly demand profiles and a next-day forecast.

Both start from per-(zone, day, hour) pickup counts, a partial aggregate
of the trips, so the learning and forecasting steps run on summaries whose
size is bounded by zones x calendar hours, not by trips.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources import files

HOURS = list(range(24))

HOURLY_DEMAND_FORECAST_SQL = """
WITH m AS (SELECT DISTINCT source_batch AS month FROM trip_records WHERE source_batch IS NOT NULL), c AS (
    SELECT PULocationID AS z, CAST(tpep_pickup_datetime AS DATE) AS d, hour(tpep_pickup_datetime) AS h, count(*) AS n
    FROM trip_records WHERE strftime(tpep_pickup_datetime, '%Y-%m') IN (SELECT month FROM m) GROUP BY 1, 2, 3
), g AS (
    SELECT z, f, h FROM (SELECT DISTINCT z, d + CAST(k AS INTEGER) AS f FROM c, range(1, 8) t(k)), range(24) r(h)
    WHERE strftime(f - 1, '%Y-%m') IN (SELECT month FROM m)
), e AS (
    SELECT g.z, g.f, g.h, coalesce(sum(n) FILTER (WHERE d < f), 0) / 7.0 AS forecast_trips,
           CASE WHEN strftime(f, '%Y-%m') IN (SELECT month FROM m)
                THEN CAST(coalesce(sum(n) FILTER (WHERE d = f), 0) AS BIGINT) END AS actual_trips
    FROM g LEFT JOIN c ON c.z IS NOT DISTINCT FROM g.z AND c.h = g.h AND d BETWEEN f - 7 AND f GROUP BY 1, 2, 3
)
SELECT z AS PULocationID, f AS forecast_day, CAST(h AS INTEGER) AS hour, forecast_trips, actual_trips,
       abs(forecast_trips - actual_trips) AS abs_error FROM e
"""


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its trips in each hour of day
    (columns ``h0`` .. ``h23``), from one conditional-count aggregation."""
    ts = F.col("tpep_pickup_datetime")
    rows = trips.where(ts.isNotNull() & F.col("PULocationID").isNotNull())
    hour = F.hour(ts)
    agg = rows.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), *[F.count_if(hour == h).alias(f"h{h}") for h in HOURS]
    )
    return agg.select("PULocationID", "trips", *[(F.col(f"h{h}") / F.col("trips")).alias(f"h{h}") for h in HOURS])


def zone_demand_clusters(trips: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """Cluster pickup zones by the shape of their hourly demand (k-means on
    hour-of-day shares). Returns zone, cluster, trips and peak hour."""
    profile = hourly_profile(trips)
    vec = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profile)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    clustered = model.transform(vec)
    shares = F.array(*[F.col(f"h{h}") for h in HOURS])
    peak = F.array_position(shares, F.array_max(shares)) - 1
    return clustered.select(
        "PULocationID", F.col("cluster").cast("int").alias("cluster"), "trips", peak.cast("int").alias("peak_hour")
    )


def hourly_demand_forecast(trips: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast each zone's pickups per hour of the next day as the mean of
    the same hour over the last ``history_days`` days (hours without trips
    count 0), next to the actual count where that day is known.

    A day is known if a batch of its month was delivered (``source_batch``);
    misdated pickups outside those months take no part. The day after each
    known day has all 24 hours of every zone with a trip in the history
    window. ``actual_trips`` and ``abs_error`` are null where the forecast
    day is not known.
    """
    ts = F.col("tpep_pickup_datetime")
    months = trips.select(F.col("source_batch").alias("month")).where("month IS NOT NULL").distinct()

    def in_month(day: Column) -> Column:
        return F.date_format(day, "yyyy-MM") == F.col("month")

    days = (
        trips.where(ts.isNotNull())
        .groupBy("PULocationID", F.to_date(ts).alias("day"))
        .agg(F.array(*[F.count_if(F.hour(ts) == h) for h in HOURS]).alias("by_hour"))
        .join(months, in_month(F.col("day")), "left_semi")
    )
    # Each day counts towards the days it precedes and, 0 days ahead, as its own outcome.
    ahead = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(history_days))).alias("ahead"))
    hours = ahead.select(
        "PULocationID", F.date_add("day", F.col("ahead")).alias("forecast_day"), "ahead", F.posexplode("by_hour").alias("hour", "trips")
    )
    counts = hours.groupBy("PULocationID", "forecast_day", "hour").agg(
        (F.sum(F.when(F.col("ahead") > 0, F.col("trips"))) / float(history_days)).alias("forecast_trips"),
        F.sum(F.when(F.col("ahead") == 0, F.col("trips"))).alias("own_trips"),
    )
    forecasts = counts.where(F.col("forecast_trips").isNotNull()).join(
        months, in_month(F.date_sub("forecast_day", 1)), "left_semi"
    )
    actual = F.when(F.col("month").isNotNull(), F.coalesce("own_trips", F.lit(0)))
    return forecasts.join(months, in_month(F.col("forecast_day")), "left").select(
        "PULocationID",
        "forecast_day",
        "hour",
        "forecast_trips",
        actual.alias("actual_trips"),
        F.abs(F.col("forecast_trips") - actual).alias("abs_error"),
    )


def run_zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips from ``tables_dir`` and compute
    :func:`zone_demand_clusters`."""
    return zone_demand_clusters(files.trip_records(spark, tables_dir))


def run_hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the trips from ``tables_dir`` and compute
    :func:`hourly_demand_forecast`."""
    return hourly_demand_forecast(files.trip_records(spark, tables_dir))
