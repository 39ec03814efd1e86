import pytest

from meterline.plans import blocks as b
from oracle import assert_same_rows

CASES = [
    (b.scan_parquet, b.SCAN_PARQUET_SQL),
    (b.scan_table, b.SCAN_TABLE_SQL),
    (b.sink_parquet_overwrite, b.SINK_PARQUET_OVERWRITE_SQL),
    (b.project_add_column, b.PROJECT_ADD_COLUMN_SQL),
    (b.project_rename, b.PROJECT_RENAME_SQL),
    (b.project_drop, b.PROJECT_DROP_SQL),
    (b.project_select, b.PROJECT_SELECT_SQL),
    (b.filter_job_type, b.FILTER_JOB_TYPE_SQL),
    (b.filter_has_batch_id, b.FILTER_HAS_BATCH_ID_SQL),
    (b.fn_month_key, b.FN_MONTH_KEY_SQL),
    (b.fn_batch_id, b.FN_BATCH_ID_SQL),
    (b.fn_run_number, b.FN_RUN_NUMBER_SQL),
    (b.fn_usage_seconds, b.FN_USAGE_SECONDS_SQL),
    (b.fn_usage_hours, b.FN_USAGE_HOURS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_block_matches_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert assert_same_rows(job(spark, tables), tables, sql) > 0
