from meterline.plans import batch_profile
from oracle import assert_same_rows, duckdb_rows


def test_profile_matches_duckdb_and_names_a_most_frequent_value(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        profile = batch_profile.run_batch_column_profile(spark, tables)
        assert assert_same_rows(profile.drop("top_value"), tables, batch_profile.BATCH_COLUMN_PROFILE_SQL) == 4 * 19
    for row in profile.where("source_batch = '2023-02'").collect():
        _, (counted,) = duckdb_rows(tables, f"SELECT count(*) FROM trip_records WHERE source_batch = '2023-02' AND {row.column_name} = '{row.top_value}'")
        assert counted[0] == round(row.top_share * row.rows)


def test_profile_of_odd_values(spark):
    rows = [("a", 0.0, "x", None), ("a", -0.0, "x ", None), ("a", float("nan"), None, None), ("a", float("nan"), "X", None), ("a", None, "x", None), (None, 1.5, "", 3)]
    frame = spark.createDataFrame(rows, "source_batch string, amount double, flag string, left_out int")
    found = {(row.source_batch, row.column_name): tuple(row[2:]) for row in batch_profile.column_profile(frame).collect()}
    assert found["a", "amount"][:3] == (5, 1, 2) and found["a", "amount"][4] == 0.4
    assert found["a", "flag"] == (5, 1, 3, "x", 0.4) and found["a", "left_out"] == (5, 5, 0, None, None)
    assert found[None, "amount"] == (1, 0, 1, "1.5", 1.0) and found[None, "flag"] == (1, 0, 1, "", 1.0)
    assert batch_profile.column_profile(frame.limit(0)).count() == 0
