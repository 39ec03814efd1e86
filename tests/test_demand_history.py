"""Calendar features and trips under way, against DuckDB and plain counts."""

import datetime as dt
import random

import pytest

from meterline.plans import demand_history as dh
from oracle import assert_same_rows

START = dt.datetime(2024, 3, 9)
SCHEMA = "PULocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_duckdb(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(dh.run_zone_hour_features(spark, tables), tables, dh.ZONE_HOUR_FEATURES_SQL) > 2160
    assert assert_same_rows(dh.run_taxis_on_the_road(spark, tables), tables, dh.TAXIS_ON_THE_ROAD_SQL) == 8640


@pytest.fixture(scope="module")
def trips():
    chance = random.Random(7)
    rows = []
    for _ in range(400):
        pickup = START + dt.timedelta(seconds=chance.choice([900, 1]) * chance.randint(-90_000, 300_000) // chance.choice([1, 900]))
        lasts = chance.choice([0, -60, 1, 600, 900, 4000, 86_400 * 2])
        rows.append((chance.choice([1, 1, 2, None]), pickup, pickup + dt.timedelta(seconds=lasts), chance.choice([None, -5.0, 7.25, 30.0])))
    return rows


def test_trips_under_way_match_a_plain_count(spark, trips):
    end = START + dt.timedelta(days=3)
    found = dh.trips_under_way(spark.createDataFrame(trips, SCHEMA), START, end).collect()
    assert len(found) == 3 * 96 and max(row.trips_under_way for row in found) > 10
    for row in found:
        assert row.trips_under_way == sum(pickup <= row.mark < dropoff for _, pickup, dropoff, _ in trips)
    assert {row.trips_under_way for row in dh.trips_under_way(spark.createDataFrame([], SCHEMA), START, end).collect()} == {0}


def test_features_never_look_ahead(spark, trips):
    end, moment = START + dt.timedelta(days=9), START + dt.timedelta(hours=50)
    changed = [row for row in trips if row[1] < moment] + [(1, moment + dt.timedelta(minutes=5), moment, 500.0)] * 40 + [(2, moment, moment, -9.0)]
    before, after = ({(row.PULocationID, row.hour_start): tuple(row) for row in dh.zone_hour_features(spark.createDataFrame(rows, SCHEMA), START, end).collect()} for rows in (trips, changed))
    assert len(before) == 2 * 9 * 24
    for key, row in before.items():
        if key[1] < moment:
            assert after[key] == row
        elif key[1] == moment:
            assert after[key][3:] == row[3:] and after[key][2] != row[2]
