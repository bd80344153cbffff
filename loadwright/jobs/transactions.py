"""Jobs on landed transactions (``txn_landing``) and the history table (``txn_history``).

``txn_history`` is both the integration table (every landed row with a
stored row hash and load time) and a Type 1 table refreshed by date or by
``txn_id``. Its nine business columns are ``txn_id`` through
``nation_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.columns import region_of as region_label
from loadwright.functions.columns import to_zone as zone_time
from loadwright.functions.hashing import stamp_rows as stamp
from loadwright.jobs import sql_text as sql
from loadwright.jobs.warehouse import (PROJECT_ZONE, RUN_AS_OF, RUN_DATE, TXN_COLUMNS, TXN_STAGE_COLUMNS,
                                       Workspace, read_table, run_context)
from loadwright.operators import checks, profiling, scd1
from loadwright.plans.loads import append_rows as append_listed
from loadwright.plans.loads import scd1_load, stage_to_integration, stage_to_stage
from loadwright.plans.replay import replay_snapshots
from loadwright.sources.variant import variant_columns

TXN_KEYS = ["txn_id"]
LANDING_FIRST = dt.date(2024, 1, 1)
LANDING_LAST = dt.date(2024, 1, 15)


def _landing(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "txn_landing")


def _stamped_day(landing: DataFrame, day: dt.date, as_of) -> DataFrame:
    batch = landing.filter(F.col("txn_date") == F.lit(day).cast("date")).select(*TXN_COLUMNS)
    return stamp(batch, as_of)


# ---- Type 1 -------------------------------------------------------------

def scd1_full_refresh_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "scd1_full")
    target = ws.adopt("txn_history")
    ctx = run_context()
    model = stamp(_landing(spark, sf_dir).select(*TXN_COLUMNS), RUN_AS_OF)
    # full refresh wins even when a snapshot is asked for as well
    scd1_load(target, model, ctx, ws.audit("snap_txn_daily", ctx), full_refresh=True, snapshot=True,
              date_col="txn_date")
    return target.read()


def scd1_snapshot_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "scd1_snapshot")
    target = ws.adopt("txn_history")
    ctx = run_context()
    model = _stamped_day(_landing(spark, sf_dir), RUN_DATE, RUN_AS_OF)
    scd1_load(target, model, ctx, ws.audit("snap_txn_daily", ctx), snapshot=True, date_col="txn_date")
    return target.read()


def scd1_keyed_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "scd1_keyed")
    target = ws.adopt("txn_history")
    ctx = run_context()
    model = _stamped_day(_landing(spark, sf_dir), RUN_DATE, RUN_AS_OF)
    scd1_load(target, model, ctx, ws.audit("upsert_txn_keyed", ctx), snapshot=False, keys=TXN_KEYS)
    return target.read()


def scd1_snapshot_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily snapshot loads for 2024-01-01..2024-01-15, each day's landed rows stamped at that day."""
    ws = Workspace(spark, sf_dir, "scd1_replay")
    target = ws.adopt("txn_history")
    replay_snapshots(target, _landing(spark, sf_dir), "txn_date", LANDING_FIRST, LANDING_LAST,
                     TXN_COLUMNS, ws.adopt("etl_audit"), "snap_txn_daily")
    return target.read()


def delete_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scd1.delete_snapshot(read_table(spark, sf_dir, "txn_history"), "txn_date", RUN_DATE)


def delete_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    batch = _landing(spark, sf_dir).select(*TXN_KEYS).distinct()
    return scd1.delete_by_key(read_table(spark, sf_dir, "txn_history"), batch, TXN_KEYS)


def append_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """txn_history after appending the landed rows' listed columns (NULL hash and stamp)."""
    ws = Workspace(spark, sf_dir, "append_rows")
    target = ws.adopt("txn_history")
    append_listed(target, _landing(spark, sf_dir), TXN_COLUMNS)
    return target.read()


def purge_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "purge")
    target = ws.adopt("txn_history")
    target.truncate()
    return target.read()


# ---- staging and integration -------------------------------------------

def stage_to_stage_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace a staging table (the landed columns) with the landing model, then reconcile."""
    ws = Workspace(spark, sf_dir, "stage_to_stage")
    landing = _landing(spark, sf_dir)
    target = ws.empty("stg_txn_landing", landing.select(*TXN_STAGE_COLUMNS).schema)
    ctx = run_context()
    stage_to_stage(target, landing, ctx, ws.audit("stg_txn_landing", ctx))
    return target.read()


def stage_to_integration_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "stage_to_integration")
    target = ws.adopt("txn_history")
    ctx = run_context()
    stage_to_integration(target, _landing(spark, sf_dir), ctx, ws.audit("int_txn_history", ctx))
    return target.read()


def stamp_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stamp(_landing(spark, sf_dir).select(*TXN_STAGE_COLUMNS), RUN_AS_OF)


def reconcile_stored_hashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored hashes of the integration load against the stamped source: 0 when correct."""
    loaded = stage_to_integration_load(spark, sf_dir)
    source = stamp(_landing(spark, sf_dir).select(*TXN_COLUMNS), RUN_AS_OF)
    return checks.reconcile_stored_hashes(source, loaded)


# ---- derived columns and profiles --------------------------------------

def to_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    landing = _landing(spark, sf_dir)
    return landing.select("txn_id", "src_file", "src_line", "txn_ts",
                          zone_time("txn_ts", PROJECT_ZONE).alias("local_ts"))


def region_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    keys = _landing(spark, sf_dir).select("nation_key").distinct()
    return keys.select("nation_key", region_label("nation_key").alias("region"))


def region_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.region_totals(_landing(spark, sf_dir))


def approx_distinct_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.approx_distinct_by(_landing(spark, sf_dir), "txn_date", "account_no")


def heavy_account_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.heavy_keys_top(_landing(spark, sf_dir), "account_no", 10)


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.heavy_keys_above(_landing(spark, sf_dir), "account_no", 0.01)


def landing_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.file_quality(_landing(spark, sf_dir))


def orphan_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.orphan_count(_landing(spark, sf_dir), read_table(spark, sf_dir, "dim_account"),
                               "account_no", "account_no")


# Paths read from the payload and the type each must have.
PAYLOAD_FIELDS = {
    "k": ("$.k", "int"),
    "device_os": ("$.device.os", "string"),
    "device_ver": ("$.device.ver", "string"),
    "risk_score": ("$.risk.score", "double"),
    "tags": ("$.tags", "array<string>"),
}


def variant_to_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return variant_columns(_landing(spark, sf_dir), "payload", PAYLOAD_FIELDS,
                           ["txn_id", "src_file", "src_line"])



# ---- expected-result SQL --------------------------------------------------------

_TXN = ", ".join(TXN_COLUMNS)
_STAGED = ", ".join(TXN_STAGE_COLUMNS)
_TXN_HASH = sql.safe_hash(TXN_COLUMNS)

REGION_OF_SQL = f"""
SELECT nation_key, {sql.region_case('nation_key')} AS region
FROM (SELECT DISTINCT nation_key FROM txn_landing)
"""

REGION_TOTALS_SQL = f"""
SELECT {sql.region_case('nation_key')} AS region, currency, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM txn_landing GROUP BY 1, 2
"""

TO_ZONE_SQL = """
SELECT txn_id, src_file, src_line, txn_ts,
       CAST(timezone('America/Chicago', timezone('UTC', txn_ts)) AS TIMESTAMP) AS local_ts
FROM txn_landing
"""

HEAVY_ACCOUNT_KEYS_SQL = """
WITH c AS (SELECT account_no, count(*) AS rows FROM txn_landing WHERE account_no IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, account_no) AS INTEGER) AS rank, account_no, rows,
       rows / (SELECT count(*) FROM txn_landing)::DOUBLE AS share
FROM c ORDER BY rows DESC, account_no LIMIT 10
"""

HEAVY_KEYS_ABOVE_ONE_PERCENT_SQL = """
SELECT account_no, count(*) AS est_rows FROM txn_landing WHERE account_no IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM txn_landing)
"""

LANDING_QUALITY_SQL = """
WITH d AS (SELECT src_file, count(*) AS n FROM (SELECT DISTINCT * FROM txn_landing) GROUP BY 1)
SELECT t.src_file, count(*) AS rows, any_value(d.n) AS distinct_rows,
       count(*) FILTER (WHERE txn_id IS NULL) AS null_txn_id,
       count(*) FILTER (WHERE account_no IS NULL) AS null_account_no,
       count(*) FILTER (WHERE payload IS NULL OR NOT json_valid(payload)
                        OR json_type(CASE WHEN json_valid(payload) THEN payload END) <> 'OBJECT') AS bad_payload,
       count(*) FILTER (WHERE nation_key IS NULL OR nation_key NOT BETWEEN 0 AND 24) AS bad_nation_key
FROM txn_landing t JOIN d USING (src_file) GROUP BY t.src_file
"""

ORPHAN_COUNT_SQL = """
SELECT count(*) AS orphans FROM txn_landing c
WHERE c.account_no IS NULL OR NOT EXISTS (SELECT 1 FROM dim_account p WHERE p.account_no = c.account_no)
"""

DELETE_SNAPSHOT_SQL = """
SELECT * FROM txn_history WHERE txn_date IS DISTINCT FROM DATE '2024-01-15'
"""

DELETE_BY_KEY_SQL = """
SELECT * FROM txn_history h
WHERE NOT EXISTS (SELECT 1 FROM txn_landing l WHERE l.txn_id IS NOT DISTINCT FROM h.txn_id)
"""

STAMP_ROWS_SQL = f"""
SELECT {_STAGED}, {sql.safe_hash(TXN_STAGE_COLUMNS)} AS hash_key,
       TIMESTAMP '2024-01-15 00:00:00' AS etl_recorded_ts
FROM txn_landing
"""

STAGE_TO_INTEGRATION_SQL = f"""
SELECT {_TXN}, {_TXN_HASH} AS hash_key, TIMESTAMP '2024-01-15 00:00:00' AS etl_recorded_ts
FROM txn_landing
"""

STAGE_TO_STAGE_SQL = f"SELECT {_STAGED} FROM txn_landing"

SCD1_FULL_REFRESH_SQL = STAGE_TO_INTEGRATION_SQL

SCD1_SNAPSHOT_SQL = f"""
SELECT * FROM txn_history WHERE txn_date IS DISTINCT FROM DATE '2024-01-15'
UNION ALL
SELECT {_TXN}, {_TXN_HASH}, TIMESTAMP '2024-01-15 00:00:00' FROM txn_landing
WHERE txn_date = DATE '2024-01-15'
"""

SCD1_KEYED_UPSERT_SQL = f"""
WITH b AS (SELECT {_TXN}, {_TXN_HASH} AS hash_key, TIMESTAMP '2024-01-15 00:00:00' AS etl_recorded_ts
           FROM txn_landing WHERE txn_date = DATE '2024-01-15')
SELECT * FROM txn_history h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.txn_id IS NOT DISTINCT FROM h.txn_id)
UNION ALL SELECT * FROM b
"""

SCD1_SNAPSHOT_REPLAY_SQL = f"""
SELECT * FROM txn_history
WHERE txn_date IS NULL OR txn_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-01-15'
UNION ALL
SELECT {_TXN}, {_TXN_HASH}, CAST(txn_date AS TIMESTAMP) FROM txn_landing
WHERE txn_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-15'
"""

SCD1_STREAM_UPSERT_SQL = f"""
WITH f AS (SELECT src_file, min(etl_loaded_ts) AS t FROM txn_landing GROUP BY 1),
l AS (SELECT x.*, f.t FROM txn_landing x JOIN f USING (src_file)),
last AS (SELECT txn_id, max({{'t': t, 'f': src_file}}) AS k FROM l GROUP BY txn_id)
SELECT * FROM txn_history h WHERE NOT EXISTS (SELECT 1 FROM txn_landing x WHERE x.txn_id IS NOT DISTINCT FROM h.txn_id)
UNION ALL
SELECT {", ".join("l." + c for c in TXN_COLUMNS)}, {sql.safe_hash(TXN_COLUMNS, "l.")}, l.etl_loaded_ts
FROM l JOIN last ON l.txn_id IS NOT DISTINCT FROM last.txn_id AND l.t = last.k.t AND l.src_file = last.k.f
"""

APPEND_ROWS_SQL = f"""
SELECT * FROM txn_history
UNION ALL SELECT {_TXN}, CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP) FROM txn_landing
"""

PURGE_TABLE_SQL = "SELECT * FROM txn_history WHERE FALSE"

RECONCILE_STORED_HASHES_SQL = "SELECT CAST(0 AS BIGINT) AS mismatches"

VARIANT_TO_TABLE_SQL = """
WITH p AS (SELECT txn_id, src_file, src_line, CASE WHEN json_valid(payload) THEN payload END AS j FROM txn_landing)
SELECT txn_id, src_file, src_line,
  CASE WHEN json_type(j, '$.k') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.k') AS INTEGER) END AS k,
  CASE WHEN json_type(j, '$.device.os') = 'VARCHAR' THEN json_extract_string(j, '$.device.os') END AS device_os,
  CASE WHEN json_type(j, '$.device.ver') = 'VARCHAR' THEN json_extract_string(j, '$.device.ver') END AS device_ver,
  CASE WHEN json_type(j, '$.risk.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.risk.score') AS DOUBLE) END AS risk_score,
  CASE WHEN json_type(j, '$.tags') = 'ARRAY' THEN CAST(json_extract(j, '$.tags') AS VARCHAR[]) END AS tags
FROM p
"""
