"""Level changes in series, and differences between table states."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from meterline.operators.differences import row_differences
from meterline.operators.levels import level_changes
from meterline.plans import table_jobs, usage_changes
from oracle import assert_same_rows


def test_planted_jumps_are_found_and_steady_series_have_none():
    chance = np.random.default_rng(0)
    for _ in range(50):
        noise = chance.normal(0, 0.15, 90)
        assert level_changes(np.repeat([6.0, 5.0, 5.6], 30) + noise / 2) == pytest.approx([30, 60], abs=1)
    steady = [level_changes(6 + chance.normal(0, 0.3, 90)) for _ in range(200)]
    assert sum(map(bool, steady)) < 10
    assert level_changes(np.full(90, 4.2)) == level_changes(np.zeros(0)) == level_changes(np.array([1.0, 9.0])) == []
    assert level_changes(np.repeat([1.0, 2.0], 40)) == [40]
    one_day = np.full(60, 3.0)
    one_day[20] = 9.0  # not a level of its own
    assert all(later - earlier >= 3 for earlier, later in zip([0, *level_changes(one_day)], [*level_changes(one_day), 60]))


def test_usage_changes_of_planted_jobs(spark):
    first = dt.datetime(2023, 1, 1, 2, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(40):
        for job, seconds in (("trip_enrich", 100.0 if day < 25 else 160.0), ("zone_revenue", 80.0)):
            for _ in range(2):  # fetched twice
                rows.append((f"{job}{day}", "flow", job, "SUCCEEDED", first + dt.timedelta(days=day), ((int(1000 * seconds),), None)))
        rows.append((f"failed{day}", "flow", "zone_revenue", "FAILED", first + dt.timedelta(days=day), ((day * 1000,), None)))
        rows.append((f"none{day}", "flow", "zone_revenue", "SUCCEEDED", first + dt.timedelta(days=day), None))
    schema = (
        "uuid string, dag_id string, job_type string, state string, create_time timestamp, "
        "runtime_info struct<approximate_usage: struct<milli_dcu_seconds: bigint>, usage_metrics: struct<total_dcu_hours: double>>"
    )
    frame = spark.createDataFrame(rows, schema)
    (change,) = usage_changes.usage_change_points(frame, ("dag_id", "job_type")).collect()
    assert tuple(change)[:4] == ("flow", "trip_enrich", dt.date(2023, 1, 26), 25) and change.days_after == 15
    assert (change.usage_before, change.usage_after) == pytest.approx((100, 160))
    assert usage_changes.usage_change_points(frame.limit(0)).count() == 0


def test_differences_equal_those_of_whole_rows(spark):
    before = [(1, "a", 0.0), (1, "a", 0.0), (1, "a", 0.0), (2, None, None), (None, None, None), (3, "x", float("nan")), (4, "gone", 1.0)]
    after = [(1, "a", -0.0), (2, None, None), (2, None, None), (3, "x", float("nan")), (None, "", None), (5, "new", 1.0), (5, "new", 1.0)]
    schema = "added long, side string, value double"
    old, new = (spark.createDataFrame(rows, schema).withColumnRenamed("added", "id") for rows in (before, after))
    found = Counter({tuple(row)[:3]: row.added for row in row_differences(old, new.select("value", "side", "id")).collect()})
    expected = Counter(map(tuple, new.exceptAll(old).collect()))
    expected.subtract(Counter(map(tuple, old.exceptAll(new).collect())))
    assert found == expected and sum(map(abs, found.values())) == 8
    assert row_differences(old, old).count() == 0 and row_differences(old, new.limit(0)).count() == 5
    with pytest.raises(ValueError):
        row_differences(old, new.drop("value"))


def test_blocks_do_not_change_the_differences(spark):
    """Block a is the same in another order, b has other copies, null and c are on one side only."""
    old = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("b", 3), ("b", 3), ("b", 4), (None, 5)], "block string, value long")
    new = spark.createDataFrame([("a", 2), ("a", 1), ("a", 2), ("b", 3), ("b", 4), ("b", 4), ("c", None)], "block string, value long")
    whole, by_block = (Counter(map(tuple, row_differences(old, new, blocks).collect())) for blocks in ((), ["block"]))
    assert whole == by_block == Counter([("b", 3, -1), ("b", 4, 1), (None, 5, -1), ("c", None, 1)])
    assert row_differences(old, old.repartition(3), ["block"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_of_the_trip_table_match_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(table_jobs.trip_table_changes(spark, tables), tables, table_jobs.TRIP_TABLE_CHANGES_SQL) > 0


def test_usage_levels_of_the_recorded_runs(spark, data_root):
    changes = usage_changes.run_usage_change_points(spark, f"{data_root}/sf0.1").collect()
    # Usage falls through January and jumps in March.
    assert {row.job_type for row in changes if row.usage_after > row.usage_before and abs((row.changed_on - dt.date(2023, 3, 1)).days) < 5} == {
        "trip_enrich", "zone_revenue", "payment_tips", "zone_running_fare"
    }
    assert all(row.usage_after < row.usage_before for row in changes if row.changed_on < dt.date(2023, 2, 20))
