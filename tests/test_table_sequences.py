"""The trip table stays right whatever order its changes come in."""

import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterline.plans import daily, enrichment, table_jobs
from meterline.session import fresh_database
from meterline.sources import files
from meterline.sources import trip_table as tt
from oracle import assert_same_rows


def _rows(df):
    return Counter(tuple(row) for row in df.select(*table_jobs.TABLE_COLUMNS).collect())


def test_one_table_through_every_change(spark, sf0001):
    trips = files.trip_records(spark, sf0001).cache()
    table = f"{fresh_database(spark, 'sequence')}.trips"
    batch = {name: table_jobs.monthly_batch(trips, name) for name in ("2023-01", "2023-02", "2023-03")}
    rows = {name: _rows(df) for name, df in batch.items()}

    def check(expected):
        assert _rows(tt.read_table(spark, table)) == expected

    def without(counted, month):
        return Counter({row: n for row, n in counted.items() if row[-1] != month})

    tt.create_or_replace(batch["2023-01"], table)
    check(rows["2023-01"])
    tt.append_batch(spark, batch["2023-02"], table)
    check(expected := rows["2023-01"] + rows["2023-02"])
    tt.compact(spark, table)
    check(expected)
    tt.retire_month(spark, table, "2023-01")
    check(expected := without(expected, "2023-01"))
    tt.append_batch(spark, batch["2023-03"], table)  # brings late rows of January
    check(expected := expected + rows["2023-03"])
    assert tt.load_batch_once(spark, table, "2023-02", batch["2023-02"])
    # What the table had of the batch was not recorded as loaded, so it is replaced.
    others = Counter({row: n for row, n in expected.items() if row[-2] != "2023-02"})
    check(expected := others + rows["2023-02"])
    assert not tt.load_batch_once(spark, table, "2023-02", batch["2023-02"])
    check(expected)
    tt.reload_month(spark, table, batch["2023-02"], "2023-02")
    own = Counter({row: n for row, n in rows["2023-02"].items() if row[-1] == "2023-02"})
    check(without(expected, "2023-02") + own)


def test_a_batch_of_an_unknown_month_is_kept(spark, sf0001):
    trips = files.trip_records(spark, sf0001)
    more = trips.where("source_batch = '2023-03'").withColumn("source_batch", F.lit("2023-04"))
    table = f"{fresh_database(spark, 'fourth_batch')}.trips"
    table_jobs.load_full_table(spark, trips.unionByName(more), table)
    assert tt.read_table(spark, table).count() == trips.count() + more.count()


def test_batches_fit_by_name_and_lossless_type(spark, sf0001):
    trips = files.trip_records(spark, sf0001)
    table = f"{fresh_database(spark, 'fitting')}.trips"
    first = table_jobs.monthly_batch(trips, "2023-01")
    tt.create_or_replace(first, table)
    other = first.withColumnRenamed("airport_fee", "Airport_fee").withColumn("RatecodeID", F.col("RatecodeID").cast("int"))
    tt.append_batch(spark, other.select(*reversed(other.columns)), table)
    assert tt.read_table(spark, table).count() == 2 * first.count()
    lossy = first.withColumn("payment_type", F.col("payment_type") + 0.7)
    for load in (tt.append_batch, lambda *args: tt.reload_month(args[0], args[2], args[1], "2023-01")):
        with pytest.raises(tt.BatchSchemaError):
            load(spark, lossy, table)
    assert tt.read_table(spark, table).count() == 2 * first.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (table_jobs.monthly_table_rollover, table_jobs.MONTHLY_TABLE_ROLLOVER_SQL),
    (daily.run_five_day_schedule, daily.FIVE_DAY_SCHEDULE_SQL),
    (enrichment.enrich_new_partitions, enrichment.ENRICH_NEW_PARTITIONS_SQL),
])
def test_workflows_match_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) > 0


def test_trips_without_a_batch_are_enriched_once(spark, sf0001, tmp_path):
    trips = pq.read_table(f"{sf0001}/trip_records.parquet")
    batches = [None if at % 5 == 0 else batch for at, batch in enumerate(trips.column("source_batch").to_pylist())]
    at = trips.column_names.index("source_batch")
    pq.write_table(trips.set_column(at, "source_batch", pa.array(batches, pa.string())), tmp_path / "trip_records.parquet")
    pq.write_table(pq.read_table(f"{sf0001}/zone_lookup.parquet"), tmp_path / "zone_lookup.parquet")
    database = fresh_database(spark, "without_batch")
    found = enrichment.enrich_new_partitions(spark, str(tmp_path), database)
    assert assert_same_rows(found, str(tmp_path), enrichment.ENRICH_NEW_PARTITIONS_SQL) > 0
    zones = files.zone_lookup(spark, str(tmp_path))
    assert enrichment.enrich_new_batches(spark, f"{database}.trips", zones, f"{database}.trips_enriched") == []


def test_command_line_starts_as_its_own_process():
    done = subprocess.run([sys.executable, "-m", "meterline.cli", "--help"], capture_output=True, text=True, check=True)
    assert "log-usage" in done.stdout


def _failing(rows, spark):
    """The same rows, whose writing fails after a first part."""
    return rows.withColumn("fare_amount", F.when(F.rand() < 2, F.raise_error(F.lit("stopped for the test")).cast("double")))


def test_readers_see_the_old_rows_or_the_new_ones(spark, sf0001, monkeypatch):
    trips = files.trip_records(spark, sf0001)
    table = f"{fresh_database(spark, 'switch')}.trips"
    first, second = (table_jobs.monthly_batch(trips, name) for name in ("2023-01", "2023-02"))
    tt.create_or_replace(first, table)
    old = spark.table(table)
    seen = []
    show = tt._show
    monkeypatch.setattr(tt, "_show", lambda *args, **kw: (seen.append(_rows(spark.table(table))), show(*args, **kw)))
    tt.create_or_replace(second, table)
    assert seen == [_rows(first)] and _rows(tt.read_table(spark, table)) == _rows(second)
    assert _rows(old) == _rows(first)  # a reader that had already begun
    for change in (tt.create_or_replace, lambda rows, name: tt.append_batch(spark, rows, name), lambda rows, name: tt.reload_month(spark, name, rows, "2023-02")):
        with pytest.raises(Exception, match="stopped for the test"):
            change(_failing(second, spark), table)
        assert _rows(tt.read_table(spark, table)) == _rows(second)


def test_a_stopped_load_shows_no_part_of_its_batch(spark, sf0001, monkeypatch):
    trips = files.trip_records(spark, sf0001)
    table = f"{fresh_database(spark, 'stopped_load')}.trips"
    first, second = (table_jobs.monthly_batch(trips, name) for name in ("2023-01", "2023-02"))
    assert tt.load_batch_once(spark, table, "2023-01", first)
    append = tt.append_batch

    def stops(session, rows, name):
        append(session, rows.where("day(tpep_pickup_datetime) < 9"), name)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(tt, "append_batch", stops)
    with pytest.raises(RuntimeError):
        tt.load_batch_once(spark, table, "2023-02", second)
    assert _rows(spark.table(table)) == _rows(first)
    monkeypatch.undo()
    assert tt.load_batch_once(spark, table, "2023-02", second)
    assert _rows(tt.read_table(spark, table)) == _rows(first) + _rows(second)
