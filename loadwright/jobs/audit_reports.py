"""Reports over the audit log (``etl_audit``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.warehouse import read_table
from loadwright.operators import audit


def audit_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.run_summary(read_table(spark, sf_dir, "etl_audit"))


def latest_load_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.latest_status(read_table(spark, sf_dir, "etl_audit"))


def load_duration_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audit.duration_percentiles(read_table(spark, sf_dir, "etl_audit"))


# ---- expected-result SQL --------------------------------------------------------

AUDIT_RUN_SUMMARY_SQL = """
SELECT model_name, count(*) AS runs, count(*) FILTER (WHERE model_status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE model_status = 'ABORTED') AS aborted,
       CAST(coalesce(sum(ins_rec_cnts), 0) AS BIGINT) AS inserted,
       CAST(coalesce(sum(upd_rec_cnts), 0) AS BIGINT) AS updated,
       CAST(coalesce(sum(del_rec_cnts), 0) AS BIGINT) AS deleted,
       min(etl_run_dt) AS first_run_dt, max(etl_run_dt) AS last_run_dt
FROM etl_audit GROUP BY model_name
"""

LATEST_LOAD_STATUS_SQL = """
SELECT model_name, etl_run_dt, invocation_id, model_status, audit_chk_fl, audit_chk_desc, model_exec_start_time
FROM (SELECT *, row_number() OVER (PARTITION BY model_name
        ORDER BY model_exec_start_time DESC, audit_sk DESC, invocation_id DESC) AS rn FROM etl_audit)
WHERE rn = 1
"""
