"""Reports over the raw trip records: profiles, distributions, shares and
rankings.

Every report is a grouped aggregation with a partial (map-side) step, so a
hot zone or payment type costs one row per task in the shuffle. Ratios over
a group's total are taken on the aggregated rows, never on raw trips, and a
global threshold (a top-k cut-off, the total trip count) enters as a scalar
subquery rather than as a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import (
    hour_start,
    iso_weekday,
    minutes_between,
    money_sum,
    month_key,
    safe_ratio,
)
from meterline.operators.aggregates import exact_percentiles
from meterline.session import work_root
from meterline.sources import files

_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"


def _dec_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18, 2))) AS DOUBLE)"


HOUR_WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

TRIP_DURATION_STATS_SQL = """
SELECT PULocationID, count(*) AS trips, avg(d) AS avg_minutes,
       quantile_cont(d, 0.5) AS median_minutes, max(d) AS max_minutes
FROM (SELECT PULocationID,
             epoch_us(tpep_dropoff_datetime) / 60e6 - epoch_us(tpep_pickup_datetime) / 60e6 AS d
      FROM trip_records
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime >= tpep_pickup_datetime)
GROUP BY 1
"""

AVG_SPEED_BY_HOUR_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trips,
       avg(trip_distance / ((epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 3600e6))
           AS avg_mph
FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
  AND trip_distance > 0 AND trip_distance < 100
GROUP BY 1
"""

FARE_PER_MILE_BY_RATECODE_SQL = f"""
SELECT RatecodeID, count(*) AS trips, {_dec_sum('fare_amount')} AS total_fare,
       {_dec_sum('trip_distance')} AS total_miles,
       {_dec_sum('fare_amount')} / {_dec_sum('trip_distance')} AS fare_per_mile
FROM trip_records WHERE trip_distance > 0 AND fare_amount IS NOT NULL GROUP BY 1
"""

TIP_RATE_BY_PAYMENT_SQL = f"""
SELECT payment_type, count(*) AS trips, {_dec_sum('tip_amount')} AS total_tip,
       {_dec_sum('fare_amount')} AS total_fare,
       {_dec_sum('tip_amount')} / {_dec_sum('fare_amount')} AS tip_rate
FROM trip_records WHERE fare_amount > 0 GROUP BY 1
"""

TIP_PERCENTILES_BY_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips,
       quantile_cont(tip_amount, 0.25) AS p25, quantile_cont(tip_amount, 0.5) AS p50,
       quantile_cont(tip_amount, 0.75) AS p75, quantile_cont(tip_amount, 0.9) AS p90
FROM trip_records WHERE payment_type = 1 AND tip_amount IS NOT NULL GROUP BY 1
"""

TOP_ROUTES_SQL = """
SELECT * FROM (
    SELECT PULocationID, DOLocationID, count(*) AS trip_count,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS route_rank
    FROM trip_records GROUP BY 1, 2
) WHERE route_rank <= 20
"""

AIRPORT_TRIP_SHARE_SQL = f"""
SELECT {_MONTH} AS month, count(*) AS trips, count(*) FILTER (WHERE airport_fee > 0) AS airport_trips,
       count(*) FILTER (WHERE airport_fee > 0) / count(*) AS share
FROM trip_records GROUP BY 1
"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""
SELECT VendorID, {_MONTH} AS month, count(*) AS trips, {_dec_sum('total_amount')} AS total_revenue,
       avg(trip_distance) AS avg_distance
FROM trip_records GROUP BY 1, 2
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = f"""
SELECT month, passenger_count, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, passenger_count, count(*) AS trips FROM trip_records GROUP BY 1, 2)
"""

STORE_AND_FORWARD_SHARE_SQL = """
SELECT VendorID, count(*) AS trips,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS flagged,
       count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS unknown,
       CASE WHEN count(store_and_fwd_flag) > 0
            THEN count(*) FILTER (WHERE store_and_fwd_flag = 'Y') / count(store_and_fwd_flag) END
           AS flagged_share
FROM trip_records GROUP BY 1
"""

DISTANCE_HISTOGRAM_SQL = """
SELECT band, count(*) AS trips, avg(fare_amount) AS avg_fare FROM (
    SELECT fare_amount, CASE
        WHEN trip_distance <= 0 THEN 'zero' WHEN trip_distance < 1 THEN '0-1'
        WHEN trip_distance < 2 THEN '1-2' WHEN trip_distance < 5 THEN '2-5'
        WHEN trip_distance < 10 THEN '5-10' WHEN trip_distance < 20 THEN '10-20'
        WHEN trip_distance < 50 THEN '20-50' WHEN trip_distance < 100 THEN '50-100'
        WHEN trip_distance >= 100 THEN '100+' END AS band
    FROM trip_records
) GROUP BY 1
"""

PAYMENT_SHARE_BY_MONTH_SQL = f"""
SELECT month, payment_type, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM (SELECT {_MONTH} AS month, payment_type, count(*) AS trips FROM trip_records GROUP BY 1, 2)
"""

PAYMENT_MIX_PIVOT_SQL = """
SELECT PULocationID,
       count(*) FILTER (WHERE payment_type = 0) AS type_0,
       count(*) FILTER (WHERE payment_type = 1) AS type_1,
       count(*) FILTER (WHERE payment_type = 2) AS type_2,
       count(*) FILTER (WHERE payment_type = 3) AS type_3,
       count(*) FILTER (WHERE payment_type = 4) AS type_4,
       count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN (0, 1, 2, 3, 4)) AS type_other,
       count(*) AS total
FROM trip_records GROUP BY 1
"""

ROUTE_PAIR_RETURNS_SQL = """
WITH c AS (
    SELECT PULocationID AS s, DOLocationID AS d, count(*) AS n FROM trip_records
    WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND PULocationID <> DOLocationID
    GROUP BY 1, 2
)
SELECT x.s AS zone_a, x.d AS zone_b, x.n AS a_to_b, y.n AS b_to_a,
       least(x.n, y.n) / greatest(x.n, y.n) AS balance
FROM c x JOIN c y ON x.s = y.d AND x.d = y.s WHERE x.s < x.d
"""

MONTHLY_ZONE_RANK_CHANGE_SQL = f"""
WITH m AS (
    SELECT {_MONTH} AS month, PULocationID, count(*) AS trips FROM trip_records
    WHERE PULocationID IS NOT NULL AND {_MONTH} IN ('2023-01', '2023-02', '2023-03') GROUP BY 1, 2
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY trips DESC) AS INTEGER) AS trip_rank FROM m
)
SELECT r.month, r.PULocationID, r.trips, r.trip_rank, p.trip_rank AS prev_rank,
       p.trip_rank - r.trip_rank AS rank_change
FROM r LEFT JOIN r p ON p.PULocationID = r.PULocationID
 AND p.month = strftime(CAST(r.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


ZONE_PAIR_FARE_MATRIX_SQL = """
SELECT PULocationID, DOLocationID, RatecodeID, count(*) AS trips,
       quantile_cont(fare_amount, 0.5) AS median_fare, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM trip_records WHERE fare_amount IS NOT NULL GROUP BY 1, 2, 3
"""


def hour_weekday_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean fare by ISO weekday (1 Monday .. 7 Sunday) and pickup
    hour; null pickups left out."""
    ts = F.col("tpep_pickup_datetime")
    return (
        trips.where(ts.isNotNull())
        .groupBy(iso_weekday(ts).alias("weekday"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
    )


def trip_duration_stats(trips: DataFrame) -> DataFrame:
    """Trip minutes per pickup zone; the median is exact, interpolated.

    Trips are counted per (zone, duration) first, so a hot zone is spread
    over many reducers; count, mean, median and maximum are then read from
    those counts (:func:`meterline.operators.aggregates.exact_percentiles`).
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rows = trips.where(pickup.isNotNull() & dropoff.isNotNull() & (dropoff >= pickup)).select(
        "PULocationID", minutes_between(pickup, dropoff).alias("d")
    )
    stats = exact_percentiles(
        rows, ["PULocationID"], "d", {"median_minutes": 0.5}, count_name="trips",
        mean_name="avg_minutes", max_name="max_minutes",
    )
    return stats.select("PULocationID", "trips", "avg_minutes", "median_minutes", "max_minutes")


def avg_speed_by_hour(trips: DataFrame, max_miles: float = 100.0) -> DataFrame:
    """Trips and mean speed (mph) by pickup hour over plausible trips: dropoff
    after pickup, 0 < distance < ``max_miles``."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    dist = F.col("trip_distance")
    ok = pickup.isNotNull() & dropoff.isNotNull() & (dropoff > pickup) & (dist > 0) & (dist < max_miles)
    speed = dist / (minutes_between(pickup, dropoff) / 60.0)
    return (
        trips.where(ok)
        .groupBy(F.hour(pickup).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg(speed).alias("avg_mph"))
    )


def fare_per_mile_by_ratecode(trips: DataFrame) -> DataFrame:
    """Per rate code (null included), over trips with distance above 0 and a
    fare: trips, exact fare and mile sums, and fare per mile."""
    agg = (
        trips.where((F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
        .groupBy("RatecodeID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("fare_amount").alias("total_fare"),
            money_sum("trip_distance").alias("total_miles"),
        )
    )
    return agg.withColumn("fare_per_mile", safe_ratio("total_fare", "total_miles"))


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type, over trips with a positive fare: trips, exact tip and
    fare sums, and tips as a share of fares."""
    agg = (
        trips.where(F.col("fare_amount") > 0)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            money_sum("tip_amount").alias("total_tip"),
            money_sum("fare_amount").alias("total_fare"),
        )
    )
    return agg.withColumn("tip_rate", safe_ratio("total_tip", "total_fare"))


def tip_percentiles_by_zone(trips: DataFrame) -> DataFrame:
    """Exact, interpolated tip percentiles of card-paid trips per pickup zone,
    read from per-(zone, tip) counts so a hot zone is spread over reducers."""
    card = trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    return exact_percentiles(
        card, ["PULocationID"], "tip_amount", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}, count_name="trips"
    )


# KLL sketch size: rank error about 0.2 %, well inside one percent.
QUANTILE_SKETCH_K = 2_000
# Map tasks are spread over this many groups per zone for the first merge.
QUANTILE_MERGE_GROUPS = 64


def approx_fare_quantiles_by_zone(
    trips: DataFrame, k: int = QUANTILE_SKETCH_K, merge_groups: int = QUANTILE_MERGE_GROUPS
) -> DataFrame:
    """Median, 90th and 99th percentile fare per zone from mergeable KLL
    sketches; each reported value is a fare of the zone.

    Sketches are merged in two levels: a zone's per-task sketches go to one
    of ``merge_groups`` groups (by task), whose merges are merged again per
    zone. So even a zone present in every task is never merged by a single
    reducer from all of them. Trip counts are exact.
    """
    fares = trips.where(F.col("fare_amount").isNotNull())
    partial = fares.groupBy("PULocationID", (F.spark_partition_id() % merge_groups).alias("group")).agg(
        F.kll_sketch_agg_double("fare_amount", k).alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    merged = partial.groupBy("PULocationID").agg(
        F.kll_merge_agg_double("sketch", k).alias("sketch"), F.sum("n").alias("trips")
    )
    return merged.select(
        "PULocationID",
        "trips",
        *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
            for name, q in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99))
        ],
    )


# HyperLogLog size (log2 of the register count): relative error about 0.8 %.
DISTINCT_SKETCH_LG_K = 14
# Map tasks are spread over this many groups per month for the first merge.
DISTINCT_MERGE_GROUPS = 64


def approx_distinct_route_hours(
    trips: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K, merge_groups: int = DISTINCT_MERGE_GROUPS
) -> DataFrame:
    """Distinct (pickup zone, dropoff zone, hour) triples per month, from
    HyperLogLog sketches (relative error about 0.8 %).

    Sketches are merged in two levels: each map task's sketch goes to one of
    ``merge_groups`` groups of its month (by task), whose unions are then
    unioned per month. So no reducer merges a sketch from every task, and
    each task still sends one sketch per month.
    """
    ts = F.col("tpep_pickup_datetime")
    triple = F.concat_ws(
        "|",
        F.coalesce(F.col("PULocationID").cast("string"), F.lit("")),
        F.coalesce(F.col("DOLocationID").cast("string"), F.lit("")),
        hour_start(ts).cast("string"),
    )
    partial = (
        trips.where(ts.isNotNull())
        .select(month_key(ts).alias("month"), triple.alias("triple"))
        .groupBy("month", (F.spark_partition_id() % merge_groups).alias("group"))
        .agg(F.hll_sketch_agg("triple", lg_k).alias("sketch"))
    )
    return partial.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate")
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder (reliable
    storage that survives a lost executor) and cut its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint()


def route_counts(trips: DataFrame) -> DataFrame:
    """Trips per (pickup zone, dropoff zone) pair, null zones as values."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trip_count"))


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest zone pairs, ties kept.

    The pair counts are computed once and checkpointed (one row per pair).
    The k-th largest count is found with a bounded top-k (each task keeps
    ``k`` rows); pairs at or above it, a small set, are then ranked.
    """
    counts = _checkpointed(route_counts(trips))
    cutoff = counts.orderBy(F.col("trip_count").desc()).limit(k).agg(F.min("trip_count")).scalar()
    top = counts.where(F.col("trip_count") >= cutoff)
    ranked = top.withColumn("route_rank", F.rank().over(Window.orderBy(F.col("trip_count").desc())))
    return ranked.where(F.col("route_rank") <= k).withColumn("route_rank", F.col("route_rank").cast("int"))


# Frequent-items sketch size: the sketch's error is at most 3.5 / size of the
# trips it sees, here about 0.0027 %, well inside the 0.01 % the shares may
# be off.
HEAVY_HITTER_SKETCH_ITEMS = 131_072
# Pairs are hashed into this many buckets, each with its own sketch, so the
# sketches are merged by many tasks instead of one.
HEAVY_HITTER_BUCKETS = 64


def heavy_hitter_routes(
    trips: DataFrame,
    min_share: float = 0.001,
    sketch_items: int = HEAVY_HITTER_SKETCH_ITEMS,
    buckets: int = HEAVY_HITTER_BUCKETS,
) -> DataFrame:
    """Zone pairs carrying at least ``min_share`` of all trips, in one pass.

    Pairs are encoded as ``'pickup|dropoff'`` text (empty text for a null
    zone) and hashed into ``buckets``; one aggregation per bucket counts its
    trips and feeds a frequent-items sketch (``approx_top_k``) of at most
    ``sketch_items`` entries. A pair's trips all fall in one bucket, so its
    estimate is as good as a single sketch's, while the sketches of the map
    tasks are merged in parallel, one bucket per task. Memory stays bounded
    however many trips or pairs there are. The total is the sum of the
    bucket counts; pairs whose estimate reaches ``min_share`` less the
    sketch's error are kept, which includes every pair at or above it.
    """
    error_share = 3.5 / sketch_items
    floor_share = min_share - error_share
    k = int(math.ceil(1.0 / floor_share)) + 1
    pu = F.coalesce(F.col("PULocationID").cast("string"), F.lit(""))
    do = F.coalesce(F.col("DOLocationID").cast("string"), F.lit(""))
    pair = F.concat_ws("|", pu, do)
    sketches = (
        trips.select(pair.alias("pair"))
        .groupBy(F.pmod(F.xxhash64("pair"), F.lit(buckets)).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(pair, {k}, {sketch_items})").alias("top"))
    )
    # The total is summed over the bucket rows (one per bucket) before the
    # sketches are exploded into items.
    totals = sketches.select(F.sum("n").over(Window.partitionBy()).alias("total"), "top")
    items = totals.select("total", F.explode("top").alias("t"))
    parts = F.split(F.col("t.item"), r"\|")
    return items.where(F.col("t.count") >= F.lit(floor_share) * F.col("total")).select(
        F.element_at(parts, 1).try_cast("long").alias("PULocationID"),
        F.element_at(parts, 2).try_cast("long").alias("DOLocationID"),
        (F.col("t.count") / F.col("total")).alias("share_estimate"),
    )


def airport_trip_share(trips: DataFrame) -> DataFrame:
    """Per pickup month (null its own group): trips, trips charged an airport
    fee, and their share."""
    agg = trips.groupBy(month_key("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("airport_fee") > 0).alias("airport_trips")
    )
    return agg.withColumn("share", F.col("airport_trips") / F.col("trips"))


def vendor_monthly_summary(trips: DataFrame) -> DataFrame:
    """Per meter vendor and pickup month: trips, exact revenue and mean
    distance."""
    return trips.groupBy("VendorID", month_key("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def _share_within(df: DataFrame, group: str, count: str = "trips") -> DataFrame:
    # ``df`` is already aggregated, so the per-group total is a window over few rows.
    return df.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(group)))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per (month, passenger count) and their share of the month's trips."""
    agg = trips.groupBy(month_key("tpep_pickup_datetime").alias("month"), "passenger_count").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return _share_within(agg, "month")


def store_and_forward_share(trips: DataFrame) -> DataFrame:
    """Per vendor: trips, trips held in the vehicle before sending ('Y'), trips
    with no flag, and the held share among flagged trips."""
    flag = F.col("store_and_fwd_flag")
    agg = trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(flag == "Y").alias("flagged"),
        F.count_if(flag.isNull()).alias("unknown"),
    )
    known = F.col("trips") - F.col("unknown")
    return agg.withColumn("flagged_share", F.when(known > 0, F.col("flagged") / known))


# Distance bands in miles: label and upper bound (exclusive); each band starts
# where the previous one ends. 'zero' is 0 or below, '100+' is 100 and above.
DISTANCE_BANDS = [("0-1", 1.0), ("1-2", 2.0), ("2-5", 5.0), ("5-10", 10.0), ("10-20", 20.0),
                  ("20-50", 50.0), ("50-100", 100.0)]


def distance_band(distance: str = "trip_distance") -> Column:
    """The distance band label of a trip; null for a null distance."""
    d = F.col(distance)
    band = F.when(d <= 0, F.lit("zero"))
    for label, upper in DISTANCE_BANDS:
        band = band.when(d < upper, F.lit(label))
    return band.when(d >= DISTANCE_BANDS[-1][1], F.lit("100+"))


def distance_histogram(trips: DataFrame) -> DataFrame:
    """Trips and mean fare per distance band (see ``DISTANCE_BANDS``)."""
    return trips.groupBy(distance_band().alias("band")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare")
    )


def payment_share_by_month(trips: DataFrame) -> DataFrame:
    """Trips per (month, payment type) and their share of the month's trips;
    shows how skewed the payment key is."""
    agg = trips.groupBy(month_key("tpep_pickup_datetime").alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    return _share_within(agg, "month")


# Payment codes that get their own column in the payment mix.
PAYMENT_CODES = [0, 1, 2, 3, 4]


def payment_mix_pivot(trips: DataFrame) -> DataFrame:
    """Trip counts per pickup zone, one column per payment code.

    Conditional counts in one aggregation: no second pass to discover the
    pivot values, and every count is present (0 when none).
    """
    p = F.col("payment_type")
    return trips.groupBy("PULocationID").agg(
        *[F.count_if(p == c).alias(f"type_{c}") for c in PAYMENT_CODES],
        F.count_if(p.isNull() | ~p.isin(PAYMENT_CODES)).alias("type_other"),
        F.count(F.lit(1)).alias("total"),
    )


def route_pair_returns(trips: DataFrame) -> DataFrame:
    """Unordered zone pairs with trips both ways, folded in one aggregation."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    a, b = F.least(pu, do), F.greatest(pu, do)
    agg = (
        trips.where(pu.isNotNull() & do.isNotNull() & (pu != do))
        .groupBy(a.alias("zone_a"), b.alias("zone_b"))
        .agg(F.count_if(pu < do).alias("a_to_b"), F.count_if(pu > do).alias("b_to_a"))
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )
    return agg.withColumn(
        "balance", F.least("a_to_b", "b_to_a") / F.greatest("a_to_b", "b_to_a")
    )


REPORT_MONTHS = ("2023-01", "2023-02", "2023-03")


def monthly_zone_rank_change(trips: DataFrame, months=REPORT_MONTHS) -> DataFrame:
    """Rank of each pickup zone by trips in each of ``months`` (ties share a
    rank), its rank the month before and the change."""
    month = month_key("tpep_pickup_datetime")
    agg = (
        trips.where(F.col("PULocationID").isNotNull())
        .select(month.alias("month"), "PULocationID")
        .where(F.col("month").isin(list(months)))
        .groupBy("month", "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ranked = agg.withColumn(
        "trip_rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("trips").desc())).cast("int")
    )
    idx = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int"))
    prev = Window.partitionBy("PULocationID").orderBy(idx).rangeBetween(-1, -1)
    out = ranked.withColumn("prev_rank", F.max("trip_rank").over(prev).cast("int"))
    return out.withColumn("rank_change", (F.col("prev_rank") - F.col("trip_rank")).cast("int"))


def zone_pair_fare_matrix(trips: DataFrame) -> DataFrame:
    """Typical fares per pickup zone, dropoff zone and rate code: trips with
    a fare, their exact median fare (interpolated), mean fare and mean
    distance, all from one pass. Null keys are their own values."""
    keys = ["PULocationID", "DOLocationID", "RatecodeID"]
    fares = trips.where(F.col("fare_amount").isNotNull())
    return exact_percentiles(
        fares, keys, "fare_amount", {"median_fare": 0.5}, count_name="trips", mean_name="avg_fare",
        extra_means={"avg_distance": "trip_distance"},
    )


def _runner(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(files.trip_records(spark, tables_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read the raw trip records from ``tables_dir`` and compute :func:`{fn.__name__}`."
    return run


run_hour_weekday_profile = _runner(hour_weekday_profile)
run_trip_duration_stats = _runner(trip_duration_stats)
run_avg_speed_by_hour = _runner(avg_speed_by_hour)
run_fare_per_mile_by_ratecode = _runner(fare_per_mile_by_ratecode)
run_tip_rate_by_payment = _runner(tip_rate_by_payment)
run_tip_percentiles_by_zone = _runner(tip_percentiles_by_zone)
run_approx_fare_quantiles_by_zone = _runner(approx_fare_quantiles_by_zone)
run_approx_distinct_route_hours = _runner(approx_distinct_route_hours)
run_top_routes = _runner(top_routes)
run_heavy_hitter_routes_approx = _runner(heavy_hitter_routes)
run_airport_trip_share = _runner(airport_trip_share)
run_vendor_monthly_summary = _runner(vendor_monthly_summary)
run_passenger_count_distribution = _runner(passenger_count_distribution)
run_store_and_forward_share = _runner(store_and_forward_share)
run_distance_histogram = _runner(distance_histogram)
run_payment_share_by_month = _runner(payment_share_by_month)
run_payment_mix_pivot = _runner(payment_mix_pivot)
run_route_pair_returns = _runner(route_pair_returns)
run_monthly_zone_rank_change = _runner(monthly_zone_rank_change)
run_zone_pair_fare_matrix = _runner(zone_pair_fare_matrix)
