"""Jobs against their expected-result SQL (DuckDB) on the small and the odd tables."""

import glob
import os

import duckdb
import pytest

from loadwright.jobs import account_history, audit_reports, current_transactions, dimension, operations, quality, stage_files, transactions, type3
from tests.helpers import bag, rows_of

CASES = {
    "region_of": (transactions.region_of, transactions.REGION_OF_SQL),
    "region_totals": (transactions.region_totals, transactions.REGION_TOTALS_SQL),
    "to_zone": (transactions.to_zone, transactions.TO_ZONE_SQL),
    "heavy_account_keys": (transactions.heavy_account_keys, transactions.HEAVY_ACCOUNT_KEYS_SQL),
    "approx_heavy_keys": (transactions.approx_heavy_keys, transactions.HEAVY_KEYS_ABOVE_ONE_PERCENT_SQL),
    "landing_quality_report": (transactions.landing_quality_report, transactions.LANDING_QUALITY_SQL),
    "orphan_count": (transactions.orphan_count, transactions.ORPHAN_COUNT_SQL),
    "delete_snapshot": (transactions.delete_snapshot, transactions.DELETE_SNAPSHOT_SQL),
    "delete_by_key": (transactions.delete_by_key, transactions.DELETE_BY_KEY_SQL),
    "stamp_rows": (transactions.stamp_rows, transactions.STAMP_ROWS_SQL),
    "stage_to_integration_load": (transactions.stage_to_integration_load, transactions.STAGE_TO_INTEGRATION_SQL),
    "stage_to_stage_load": (transactions.stage_to_stage_load, transactions.STAGE_TO_STAGE_SQL),
    "scd1_full_refresh_load": (transactions.scd1_full_refresh_load, transactions.SCD1_FULL_REFRESH_SQL),
    "scd1_snapshot_load": (transactions.scd1_snapshot_load, transactions.SCD1_SNAPSHOT_SQL),
    "scd1_keyed_upsert": (transactions.scd1_keyed_upsert, transactions.SCD1_KEYED_UPSERT_SQL),
    "scd1_snapshot_replay": (transactions.scd1_snapshot_replay, transactions.SCD1_SNAPSHOT_REPLAY_SQL),
    "append_rows": (transactions.append_rows, transactions.APPEND_ROWS_SQL),
    "purge_table": (transactions.purge_table, transactions.PURGE_TABLE_SQL),
    "reconcile_stored_hashes": (transactions.reconcile_stored_hashes, transactions.RECONCILE_STORED_HASHES_SQL),
    "variant_to_table_load": (transactions.variant_to_table_load, transactions.VARIANT_TO_TABLE_SQL),
    "scd2_delta_load": (dimension.scd2_delta_load, dimension.SCD2_DELTA_LOAD_SQL),
    "scd2_full_load": (dimension.scd2_full_load, dimension.SCD2_FULL_LOAD_SQL),
    "load_counts": (dimension.load_counts, dimension.LOAD_COUNTS_SQL),
    "expire_changed": (dimension.expire_changed, dimension.EXPIRE_CHANGED_SQL),
    "expire_missing": (dimension.expire_missing, dimension.EXPIRE_MISSING_SQL),
    "absent_rows_scd2": (dimension.absent_rows_scd2, dimension.ABSENT_ROWS_SCD2_SQL),
    "surrogate_keys": (dimension.surrogate_keys, dimension.SURROGATE_KEYS_SQL),
    "reconcile_contained": (dimension.reconcile_contained, dimension.RECONCILE_CONTAINED_SQL),
    "reconcile_active": (dimension.reconcile_active, dimension.RECONCILE_ACTIVE_SQL),
    "current_dimension": (dimension.current_dimension, dimension.CURRENT_DIMENSION_SQL),
    "dimension_as_of": (dimension.dimension_as_of, dimension.DIMENSION_AS_OF_SQL),
    "duplicate_active_keys": (dimension.duplicate_active_keys, dimension.DUPLICATE_ACTIVE_KEYS_SQL),
    "scd2_history_integrity": (dimension.scd2_history_integrity, dimension.SCD2_HISTORY_INTEGRITY_SQL),
    "fact_surrogate_lookup": (dimension.fact_surrogate_lookup, dimension.FACT_SURROGATE_LOOKUP_SQL),
    "schema_drift_check": (dimension.schema_drift_check, dimension.SCHEMA_DRIFT_CHECK_SQL),
    "tracked_columns": (dimension.tracked_columns, dimension.TRACKED_COLUMNS_SQL),
    "scd3_load": (type3.scd3_load, type3.SCD3_LOAD_SQL),
    "scd3_add_history_load": (type3.scd3_add_history_load, type3.SCD3_ADD_HISTORY_LOAD_SQL),
    "shift_history": (type3.shift_history, type3.SHIFT_HISTORY_SQL),
    "change_flags": (type3.change_flags, type3.CHANGE_FLAGS_SQL),
    "absent_rows_scd3": (type3.absent_rows_scd3, type3.ABSENT_ROWS_SCD3_SQL),
    "row_hash_safe": (quality.row_hash_safe, quality.ROW_HASH_SAFE_SQL),
    "row_hash_plain": (quality.row_hash_plain, quality.ROW_HASH_PLAIN_SQL),
    "key_value_hashes": (quality.key_value_hashes, quality.KEY_VALUE_HASHES_SQL),
    "hash_collision_report": (quality.hash_collision_report, quality.HASH_COLLISION_REPORT_SQL),
    "duplicate_keys": (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "reconcile_contents": (quality.reconcile_contents, quality.RECONCILE_CONTENTS_SQL),
    "row_count": (quality.row_count, quality.ROW_COUNT_SQL),
    "key_columns_exist": (quality.key_columns_exist, quality.KEY_COLUMNS_EXIST_SQL),
    "audit_run_summary": (audit_reports.audit_run_summary, audit_reports.AUDIT_RUN_SUMMARY_SQL),
    "latest_load_status": (audit_reports.latest_load_status, audit_reports.LATEST_LOAD_STATUS_SQL),
    "new_files": (stage_files.new_files, stage_files.NEW_FILES_SQL),
    "ledger_reconcile": (stage_files.ledger_reconcile, stage_files.LEDGER_RECONCILE_SQL),
    "scd2_initial_build": (account_history.initial_build, account_history.INITIAL_BUILD_SQL),
    "scd2_full_duplicate_check": (account_history.duplicate_check_report, account_history.DUPLICATE_CHECK_SQL),
    "scd2_late_extract_load": (lambda *a: account_history.late_extract_load(*a).drop("account_sk"),
                               account_history.LATE_EXTRACT_VERSIONS_SQL),
    "scd2_history_repair": (account_history.repaired_history, account_history.REPAIRED_HISTORY_SQL),
    "segment_history_by_day": (account_history.segments_by_day, account_history.SEGMENTS_BY_DAY_SQL),
    "txn_latest_load": (current_transactions.latest_transactions, current_transactions.LATEST_TRANSACTIONS_SQL),
    "load_preview": (current_transactions.load_preview, current_transactions.LOAD_PREVIEW_SQL),
    "stage_query": (current_transactions.account_activity, current_transactions.ACCOUNT_ACTIVITY_SQL),
    "variant_array_load": (current_transactions.transaction_tags, current_transactions.TRANSACTION_TAGS_SQL),
    "quarantine_report": (operations.quarantine_report, operations.QUARANTINE_REPORT_SQL),
    "audit_gap_report": (operations.audit_gap_report, operations.AUDIT_GAP_REPORT_SQL),
    "late_arrival_report": (operations.late_arrival_report, operations.LATE_ARRIVAL_REPORT_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder)
    ref = con.sql(sql)
    assert got.columns == ref.columns
    assert rows_of(got) == bag(ref.fetchall())


def test_duration_percentiles_within_rank_bounds(spark, tables):
    folder, con = tables
    got = {r["model_name"]: r for r in audit_reports.load_duration_percentiles(spark, folder).collect()}
    exact = con.sql("""SELECT model_name, list(epoch(model_exec_end_time) - epoch(model_exec_start_time)) AS d
                       FROM etl_audit WHERE model_exec_end_time IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _ in exact}
    for model, durations in exact:
        ds = sorted(durations)
        n = len(ds)
        assert got[model]["runs"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s")):
            v = got[model][col]
            ranks = [i for i, x in enumerate(ds) if abs(x - v) < 1e-6]
            assert ranks, (model, col, v)
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= max(1.0, 0.01 * n), (model, col)


def test_distinct_accounts_within_five_percent(spark, tables):
    folder, con = tables
    got = {r["txn_date"]: (r["accounts"], r["rows"]) for r in transactions.approx_distinct_accounts(spark, folder).collect()}
    exact = {d: (a, n) for d, a, n in con.sql(
        "SELECT txn_date, count(DISTINCT account_no), count(*) FROM txn_landing GROUP BY 1").fetchall()}
    assert set(got) == set(exact)
    assert all(got[d][1] == exact[d][1] for d in exact)
    close = sum(1 for d in exact if abs(got[d][0] - exact[d][0]) <= 0.05 * exact[d][0])
    assert close >= 0.95 * len(exact)
