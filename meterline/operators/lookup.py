"""Joining trips to the text zone lookup.

The lookup keys are text (``'07'``, ``' 12 '``, ``'1.7'``, ``'x'``) while
trip zone ids are numbers. Keys are compared as whole numbers after
trimming, so a malformed key simply matches nothing, in ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.columns import zone_id_from_text

# Lookup tables up to this many rows are broadcast to every task; larger
# ones are joined by shuffle (adaptive execution may still broadcast them).
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; counts at most
    ``max_rows + 1`` rows, so the check's own cost is bounded."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    Above the limit the frame is returned as is and the planner chooses a
    shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def with_zone_id(lookup: DataFrame, key: str = "LocationID", out: str = "zone_id") -> DataFrame:
    """Add the numeric zone id of each lookup row (null for malformed keys)."""
    return lookup.withColumn(out, zone_id_from_text(key))


def join_lookup_inner(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    lookup_columns: dict[str, str],
) -> DataFrame:
    """Inner-join facts to a text-keyed lookup on ``fact_key = whole(lookup_key)``.

    ``lookup_columns`` maps lookup columns to their output names; only these
    come along, so a fact column sharing a name with a lookup column
    survives. Facts without a match are dropped and a key listed twice
    yields its facts twice. The lookup side is broadcast after a size check,
    so the facts are never shuffled for the join.
    """
    key = "__lookup_zone_id"
    side = lookup.select(
        zone_id_from_text(lookup_key).alias(key),
        *[F.col(src).alias(dst) for src, dst in lookup_columns.items()],
    ).where(F.col(key).isNotNull())
    side = bounded_broadcast(side)
    return facts.join(side, facts[fact_key] == side[key], "inner").drop(key)


def zone_attribute(lookup: DataFrame, column: str, out: str, key: str = "LocationID") -> DataFrame:
    """One row per zone id: the single distinct trimmed non-null value of
    ``column`` among its lookup rows, or null when there is none or several.
    """
    value = F.trim(F.col(column))
    return (
        lookup.select(zone_id_from_text(key).alias("zone_id"), value.alias("v"))
        .where(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.count_distinct("v").alias("n"), F.max("v").alias("v"))
        .select("zone_id", F.when(F.col("n") == 1, F.col("v")).alias(out))
    )


def zone_attributes(lookup: DataFrame, columns: dict[str, str], key: str = "LocationID") -> DataFrame:
    """Several unambiguous zone attributes at once, one row per zone id."""
    parts = lookup.select(
        zone_id_from_text(key).alias("zone_id"),
        *[F.trim(F.col(src)).alias(dst) for src, dst in columns.items()],
    ).where(F.col("zone_id").isNotNull())
    aggs = []
    for dst in columns.values():
        aggs += [F.count_distinct(dst).alias(f"__n_{dst}"), F.max(dst).alias(f"__v_{dst}")]
    grouped = parts.groupBy("zone_id").agg(*aggs)
    return grouped.select(
        "zone_id",
        *[F.when(F.col(f"__n_{d}") == 1, F.col(f"__v_{d}")).alias(d) for d in columns.values()],
    )


def attach_zone_attributes(
    facts: DataFrame,
    attributes: DataFrame,
    fact_key: str,
    names: dict[str, str],
    small: bool | None = None,
) -> DataFrame:
    """Left-join per-zone attributes (one row per zone id) onto facts.

    ``names`` maps attribute columns to output names. The attribute table
    has one row per zone id, so facts are never multiplied; it is broadcast
    when ``small`` (the result of :func:`fits_broadcast`, checked here when
    not given).
    """
    side = attributes.select(
        F.col("zone_id").alias("__zid"), *[F.col(s).alias(d) for s, d in names.items()]
    )
    if small is None:
        small = fits_broadcast(attributes)
    if small:
        side = F.broadcast(side)
    return facts.join(side, facts[fact_key] == side["__zid"], "left").drop("__zid")


def known_zone_ids(lookup: DataFrame, key: str = "LocationID") -> DataFrame:
    """Distinct zone ids defined by whole-number lookup keys."""
    return (
        lookup.select(zone_id_from_text(key).alias("zone_id"))
        .where(F.col("zone_id").isNotNull())
        .distinct()
    )
