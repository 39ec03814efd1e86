"""Jobs over the zone lookup and the trips' pickup and dropoff zones.

The lookup is a small dimension (one row per zone, a few hundred rows).
Trip-side work is aggregated by zone id first, so joins to the lookup and
roll-ups by borough run on per-zone summaries rather than on raw trips.
Where the trips themselves are enriched, the per-zone attribute table is
broadcast after a size check and the trips are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions.columns import cents, month_key, zone_id_from_text
from meterline.operators.lookup import (
    attach_zone_attributes,
    bounded_broadcast,
    fits_broadcast,
    known_zone_ids,
    zone_attribute,
    zone_attributes,
)
from meterline.sources import files

_ZID = (
    "CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim(LocationID) AS BIGINT) END"
)
# Unambiguous borough and zone name per zone id, as DuckDB SQL.
ZONE_ATTRIBUTES_SQL = f"""
SELECT zid,
       CASE WHEN count(DISTINCT b) = 1 THEN max(b) END AS borough,
       CASE WHEN count(DISTINCT z) = 1 THEN max(z) END AS zone
FROM (SELECT {_ZID} AS zid, trim(Borough) AS b, trim(Zone) AS z FROM zone_lookup)
WHERE zid IS NOT NULL GROUP BY zid
"""
_MONTH = "strftime(tpep_pickup_datetime, '%Y-%m')"
_REV = "CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE)"

ZONE_LOOKUP_CLEAN_SQL = f"""
SELECT LocationID, Borough, Zone, service_zone, count(*) OVER (PARTITION BY LocationID) > 1 AS conflict
FROM (SELECT DISTINCT {_ZID} AS LocationID, trim(Borough) AS Borough, trim(Zone) AS Zone,
             trim(service_zone) AS service_zone
      FROM zone_lookup WHERE {_ZID} IS NOT NULL)
"""

ZONE_KEY_CONFLICTS_SQL = f"""
SELECT zid AS LocationID, count(*) AS listings, count(DISTINCT b) AS distinct_boroughs,
       count(DISTINCT (b, z, s)) = 1 AS agree
FROM (SELECT {_ZID} AS zid, trim(Borough) AS b, trim(Zone) AS z, trim(service_zone) AS s FROM zone_lookup)
WHERE zid IS NOT NULL GROUP BY zid HAVING count(*) > 1
"""

UNMATCHED_PICKUP_ZONES_SQL = f"""
SELECT PULocationID, count(*) AS trip_count FROM trip_records
WHERE PULocationID IS NULL
   OR PULocationID NOT IN (SELECT {_ZID} FROM zone_lookup WHERE {_ZID} IS NOT NULL)
GROUP BY 1
"""

ENRICH_PICKUP_DROPOFF_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL})
SELECT t.*, p.borough AS PickupBorough, p.zone AS PickupZone,
       d.borough AS DropoffBorough, d.zone AS DropoffZone
FROM trip_records t LEFT JOIN a p ON t.PULocationID = p.zid LEFT JOIN a d ON t.DOLocationID = d.zid
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL})
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trip_count, {_REV} AS total_revenue
FROM trip_records t LEFT JOIN a p ON t.PULocationID = p.zid LEFT JOIN a d ON t.DOLocationID = d.zid
GROUP BY 1, 2
"""

REVENUE_BY_BOROUGH_MONTH_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL})
SELECT p.borough AS borough, {_MONTH} AS month, count(*) AS trip_count, {_REV} AS total_revenue
FROM trip_records t LEFT JOIN a p ON t.PULocationID = p.zid GROUP BY 1, 2
"""

REVENUE_ROLLUP_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL})
SELECT CAST(3 - grouping(p.borough) - grouping(PULocationID) - grouping(payment_type) AS INTEGER) AS level,
       p.borough AS borough, PULocationID, payment_type, count(*) AS trip_count, {_REV} AS total_revenue
FROM trip_records t LEFT JOIN a p ON t.PULocationID = p.zid
GROUP BY ROLLUP (p.borough, PULocationID, payment_type)
"""

ZONES_WITHOUT_PICKUPS_SQL = f"""
SELECT m.month, k.zid AS LocationID
FROM (SELECT DISTINCT {_ZID} AS zid FROM zone_lookup WHERE {_ZID} IS NOT NULL) k
CROSS JOIN (VALUES ('2023-01'), ('2023-02'), ('2023-03')) m(month)
WHERE NOT EXISTS (SELECT 1 FROM trip_records t
                  WHERE t.PULocationID = k.zid AND {_MONTH} = m.month)
"""

TOP_ZONES_BY_REVENUE_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL}),
z AS (SELECT PULocationID, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev
      FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1),
r AS (SELECT a.borough, z.PULocationID, CAST(z.rev AS DOUBLE) AS total_revenue,
             CAST(rank() OVER (PARTITION BY a.borough ORDER BY z.rev DESC) AS INTEGER) AS revenue_rank
      FROM z LEFT JOIN a ON z.PULocationID = a.zid)
SELECT * FROM r WHERE revenue_rank <= 5
"""

ZONE_REVENUE_SHARE_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL}),
z AS (SELECT PULocationID, sum(CAST(total_amount AS DECIMAL(18, 2))) AS rev FROM trip_records GROUP BY 1),
j AS (SELECT z.PULocationID, a.borough, z.rev,
             sum(z.rev) OVER (PARTITION BY a.borough) AS brev
      FROM z LEFT JOIN a ON z.PULocationID = a.zid)
SELECT PULocationID, borough, CAST(rev AS DOUBLE) AS zone_revenue, CAST(brev AS DOUBLE) AS borough_revenue,
       CASE WHEN brev <> 0 THEN CAST(rev AS DOUBLE) / CAST(brev AS DOUBLE) END AS share
FROM j
"""

BOROUGH_MONTH_SHARE_CHANGE_SQL = f"""
WITH a AS ({ZONE_ATTRIBUTES_SQL}),
m AS (SELECT p.borough AS borough, {_MONTH} AS month, count(*) AS trips
      FROM trip_records t LEFT JOIN a p ON t.PULocationID = p.zid
      WHERE {_MONTH} IN ('2023-01', '2023-02', '2023-03') GROUP BY 1, 2),
s AS (SELECT *, trips / sum(trips) OVER (PARTITION BY month) AS share FROM m)
SELECT s.borough, s.month, s.trips, s.share,
       CASE WHEN s.month = '2023-01' THEN NULL ELSE coalesce(p.share, 0) END AS prev_share,
       s.share - CASE WHEN s.month = '2023-01' THEN NULL ELSE coalesce(p.share, 0) END AS share_change
FROM s LEFT JOIN s p ON p.borough IS NOT DISTINCT FROM s.borough
 AND p.month = strftime(CAST(s.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def zone_lookup_clean(zones: DataFrame) -> DataFrame:
    """Integer-keyed, trimmed lookup rows, identical rows collapsed, with a
    ``conflict`` flag for ids that still have several rows."""
    clean = (
        zones.select(
            zone_id_from_text("LocationID").alias("LocationID"),
            *[F.trim(F.col(c)).alias(c) for c in ("Borough", "Zone", "service_zone")],
        )
        .where(F.col("LocationID").isNotNull())
        .distinct()
    )
    return clean.withColumn("conflict", F.count(F.lit(1)).over(Window.partitionBy("LocationID")) > 1)


def zone_key_conflicts(zones: DataFrame) -> DataFrame:
    """Ids listed more than once, how many boroughs they name and whether
    all their listings agree after trimming."""
    rows = zones.select(
        zone_id_from_text("LocationID").alias("LocationID"),
        F.trim("Borough").alias("b"),
        F.struct(F.trim("Borough"), F.trim("Zone"), F.trim("service_zone")).alias("row"),
    ).where(F.col("LocationID").isNotNull())
    return (
        rows.groupBy("LocationID")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("b").alias("distinct_boroughs"),
            (F.count_distinct("row") == 1).alias("agree"),
        )
        .where(F.col("listings") > 1)
    )


def unmatched_pickup_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip counts of pickup zone ids (null included) with no usable lookup row.

    Trips are counted per zone first; only those per-zone counts meet the
    (broadcast) set of known ids.
    """
    counts = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    known = bounded_broadcast(known_zone_ids(zones))
    return counts.join(known, counts["PULocationID"] == known["zone_id"], "left_anti")


def enrich_pickup_dropoff(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Borough and zone name of pickup and dropoff for every trip, null where
    the lookup gives no single answer; trips are never dropped or multiplied."""
    attrs = zone_attributes(zones, {"Borough": "borough", "Zone": "zone"})
    small = fits_broadcast(attrs)
    out = attach_zone_attributes(
        trips, attrs, "PULocationID", {"borough": "PickupBorough", "zone": "PickupZone"}, small
    )
    return attach_zone_attributes(
        out, attrs, "DOLocationID", {"borough": "DropoffBorough", "zone": "DropoffZone"}, small
    )


def _boroughs(zones: DataFrame) -> DataFrame:
    return zone_attribute(zones, "Borough", "borough")


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs.

    Trips are first reduced to one row per zone pair (count and cents),
    then both zones are mapped to boroughs and summed again.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("c")
    )
    b = _boroughs(zones)
    small = fits_broadcast(b)
    pairs = attach_zone_attributes(pairs, b, "PULocationID", {"borough": "pickup_borough"}, small)
    pairs = attach_zone_attributes(pairs, b, "DOLocationID", {"borough": "dropoff_borough"}, small)
    return pairs.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trip_count"), (F.sum("c") / 100.0).alias("total_revenue")
    )


def revenue_by_borough_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact revenue per pickup borough and month; trips are summed
    per zone first, then mapped to boroughs."""
    per_zone = trips.groupBy("PULocationID", month_key("tpep_pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("c")
    )
    per_zone = attach_zone_attributes(per_zone, _boroughs(zones), "PULocationID", {"borough": "borough"})
    return per_zone.groupBy("borough", "month").agg(
        F.sum("n").alias("trip_count"), (F.sum("c") / 100.0).alias("total_revenue")
    )


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue subtotals at every level of borough > pickup zone > payment type.

    ``level`` 3 is the finest grouping and 0 the grand total; it tells a
    rolled-up null from a real null key.
    """
    per_key = trips.groupBy("PULocationID", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("total_amount")).alias("c")
    )
    per_key = attach_zone_attributes(per_key, _boroughs(zones), "PULocationID", {"borough": "borough"})
    rolled = per_key.rollup("borough", "PULocationID", "payment_type").agg(
        (F.lit(3) - F.grouping("borough") - F.grouping("PULocationID") - F.grouping("payment_type"))
        .cast("int")
        .alias("level"),
        F.sum("n").alias("trip_count"),
        (F.sum("c") / 100.0).alias("total_revenue"),
    )
    return rolled.select("level", "borough", "PULocationID", "payment_type", "trip_count", "total_revenue")


REPORT_MONTHS = ("2023-01", "2023-02", "2023-03")


def zones_without_pickups(trips: DataFrame, zones: DataFrame, months=REPORT_MONTHS) -> DataFrame:
    """Known zone ids with no pickup in each of ``months``.

    The (month, id) candidates are the known ids repeated once per month (an
    explode, not a join); the pickups are reduced to distinct (month, zone)
    pairs before the anti-join.
    """
    candidates = known_zone_ids(zones).select(
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month"), F.col("zone_id").alias("LocationID")
    )
    seen = (
        trips.select(month_key("tpep_pickup_datetime").alias("m"), F.col("PULocationID").alias("z"))
        .where(F.col("m").isin(list(months)) & F.col("z").isNotNull())
        .distinct()
    )
    cond = (candidates["month"] == seen["m"]) & (candidates["LocationID"] == seen["z"])
    return candidates.join(seen, cond, "left_anti")


def _zone_revenue_cents(trips: DataFrame) -> DataFrame:
    return trips.groupBy("PULocationID").agg(F.sum(cents("total_amount")).alias("rev_cents"))


def top_zones_by_revenue(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue pickup zones of each borough, ties kept.

    Ranking uses exact cents, so equal revenues tie exactly.
    """
    rev = _zone_revenue_cents(trips.where(F.col("PULocationID").isNotNull()))
    rev = attach_zone_attributes(rev, _boroughs(zones), "PULocationID", {"borough": "borough"})
    w = Window.partitionBy("borough").orderBy(F.col("rev_cents").desc())
    ranked = rev.withColumn("revenue_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("revenue_rank") <= k).select(
        "borough", "PULocationID", (F.col("rev_cents") / 100.0).alias("total_revenue"), "revenue_rank"
    )


def zone_revenue_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each pickup zone's exact revenue, its borough's revenue and the zone's
    share of it (null when the borough's revenue is 0)."""
    rev = _zone_revenue_cents(trips)
    rev = attach_zone_attributes(rev, _boroughs(zones), "PULocationID", {"borough": "borough"})
    brev = F.sum("rev_cents").over(Window.partitionBy("borough"))
    out = rev.withColumn("b_cents", brev)
    return out.select(
        "PULocationID",
        "borough",
        (F.col("rev_cents") / 100.0).alias("zone_revenue"),
        (F.col("b_cents") / 100.0).alias("borough_revenue"),
        F.when(F.col("b_cents") != 0, F.col("rev_cents") / F.col("b_cents")).alias("share"),
    )


def borough_month_share_change(trips: DataFrame, zones: DataFrame, months=REPORT_MONTHS) -> DataFrame:
    """Each pickup borough's share of the month's trips in ``months`` and the
    change from the previous month (null for the first month)."""
    per_zone = (
        trips.select("PULocationID", month_key("tpep_pickup_datetime").alias("month"))
        .where(F.col("month").isin(list(months)))
        .groupBy("PULocationID", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_zone = attach_zone_attributes(per_zone, _boroughs(zones), "PULocationID", {"borough": "borough"})
    agg = per_zone.groupBy("borough", "month").agg(F.sum("n").alias("trips"))
    agg = agg.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month")))
    idx = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    prev = F.max("share").over(Window.partitionBy("borough").orderBy(idx).rangeBetween(-1, -1))
    first = F.col("month") == F.lit(min(months))
    agg = agg.withColumn("prev_share", F.when(~first, F.coalesce(prev, F.lit(0.0))))
    return agg.withColumn("share_change", F.col("share") - F.col("prev_share"))


def _with_lookup(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(files.trip_records(spark, tables_dir), files.zone_lookup(spark, tables_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Read trips and the zone lookup from ``tables_dir`` and compute :func:`{fn.__name__}`."
    return run


def run_zone_lookup_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the zone lookup from ``tables_dir`` and compute
    :func:`zone_lookup_clean`."""
    return zone_lookup_clean(files.zone_lookup(spark, tables_dir))


def run_zone_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the zone lookup from ``tables_dir`` and compute
    :func:`zone_key_conflicts`."""
    return zone_key_conflicts(files.zone_lookup(spark, tables_dir))


run_unmatched_pickup_zones = _with_lookup(unmatched_pickup_zones)
run_enrich_pickup_dropoff = _with_lookup(enrich_pickup_dropoff)
run_borough_flow_matrix = _with_lookup(borough_flow_matrix)
run_revenue_by_borough_month = _with_lookup(revenue_by_borough_month)
run_revenue_rollup = _with_lookup(revenue_rollup)
run_zones_without_pickups = _with_lookup(zones_without_pickups)
run_top_zones_by_revenue = _with_lookup(top_zones_by_revenue)
run_zone_revenue_share = _with_lookup(zone_revenue_share)
run_borough_month_share_change = _with_lookup(borough_month_share_change)
