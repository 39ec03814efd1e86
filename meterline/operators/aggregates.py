"""Exact percentiles that scale with a hot group.

Spark's exact ``percentile`` keeps a value-to-count map per group and task,
and one reducer merges the maps of every task for a group; for a group that
holds a third of all rows that reducer does most of the work. Here the
counting is a plain two-key aggregation instead: rows are counted per
``(group, value)`` (partially in each task, then spread over reducers by
both keys), and the percentile is read off the running counts of each
group's sorted distinct values. The per-group window holds one row per
distinct value, not per row.

The result equals ``percentile``: the value at position ``p * (n - 1)`` of
the group's ascending values (0-based), linearly interpolated between the
two closest ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    count_name: str = "n",
    mean_name: str | None = None,
    max_name: str | None = None,
    min_name: str | None = None,
    extra_means: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with ``count_name`` (non-null values)
    and one column per entry of ``percentiles`` (output name -> fraction),
    followed by the mean, maximum and minimum when their names are given
    (taken from the same value counts, so the rows are read once).
    ``extra_means`` maps output names to other columns whose mean over the
    group's rows (nulls skipped) is carried through the same aggregation.

    Null values are ignored; groups without a non-null value are absent.
    Null keys form their own groups.
    """
    keys = list(keys)
    freq = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("__v"))
        .agg(
            F.count(F.lit(1)).alias("__c"),
            *[F.sum(src).alias(f"__s_{out}") for out, src in (extra_means or {}).items()],
            *[F.count(src).alias(f"__k_{out}") for out, src in (extra_means or {}).items()],
        )
    )
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    freq = freq.withColumn("__cum", F.sum("__c").over(ordered)).withColumn("__n", F.sum("__c").over(group))
    aggs = [F.first("__n").alias(count_name)]
    for name, p in percentiles.items():
        pos = F.lit(float(p)) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value at 0-based rank r is the smallest value whose running count exceeds r.
        aggs += [
            F.min(F.when(F.col("__cum") > lo, F.col("__v"))).alias(f"__lo_{name}"),
            F.min(F.when(F.col("__cum") > hi, F.col("__v"))).alias(f"__hi_{name}"),
            F.first(pos - lo).alias(f"__f_{name}"),
        ]
    if mean_name:
        aggs.append((F.sum(F.col("__v") * F.col("__c")) / F.first("__n")).alias(mean_name))
    if max_name:
        aggs.append(F.max("__v").alias(max_name))
    if min_name:
        aggs.append(F.min("__v").alias(min_name))
    for out in extra_means or {}:
        aggs.append((F.sum(f"__s_{out}") / F.sum(f"__k_{out}")).alias(out))
    picked = freq.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(count_name)]
    for name in percentiles:
        lo, hi, frac = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__f_{name}")
        out.append((lo + frac * (hi - lo)).alias(name))
    out += [F.col(n) for n in (mean_name, max_name, min_name) if n]
    out += [F.col(n) for n in extra_means or {}]
    return picked.select(*out)
