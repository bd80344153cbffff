"""Operational reports a loading team runs before and after the daily loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.jobs.warehouse import ACCOUNT_COLUMNS, read_table

PERIOD_FIRST = dt.date(2024, 1, 1)
PERIOD_LAST = dt.date(2024, 1, 15)


def quarantine_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract date, the account numbers a load rejects: several distinct rows that day."""
    extract = read_table(spark, sf_dir, "account_extract")
    distinct_rows = extract.select("extract_date", *ACCOUNT_COLUMNS).distinct()
    return (distinct_rows.groupBy("extract_date", "account_no")
            .agg(F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("distinct_rows") > 1))


def audit_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model, the business dates of the landing period with no successful load."""
    audit = read_table(spark, sf_dir, "etl_audit")
    days = F.explode(F.sequence(F.lit(PERIOD_FIRST), F.lit(PERIOD_LAST))).alias("etl_run_dt")
    expected = audit.select("model_name").distinct().select("model_name", days)
    done = audit.filter(F.col("model_status") == "SUCCESS").select("model_name", "etl_run_dt").distinct()
    return expected.join(done, ["model_name", "etl_run_dt"], "left_anti")


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: its date (from the path), rows dated earlier, and the largest delay in days."""
    landing = read_table(spark, sf_dir, "txn_landing")
    file_day = F.to_date(F.regexp_extract("src_file", r"(\d{4}/\d{2}/\d{2})/[^/]*$", 1), "yyyy/MM/dd")
    rows = landing.select("src_file", file_day.alias("file_date"), "txn_date")
    late = F.col("txn_date") < F.col("file_date")
    return rows.groupBy("src_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("file_date", "txn_date"))), F.lit(0)).alias("max_delay_days"))


# ---- expected-result SQL --------------------------------------------------------

QUARANTINE_REPORT_SQL = f"""
SELECT extract_date, account_no, count(*) AS distinct_rows
FROM (SELECT DISTINCT extract_date, {", ".join(ACCOUNT_COLUMNS)} FROM account_extract)
GROUP BY extract_date, account_no HAVING count(*) > 1
"""

AUDIT_GAP_REPORT_SQL = """
SELECT m.model_name, CAST(d.day AS DATE) AS etl_run_dt
FROM (SELECT DISTINCT model_name FROM etl_audit) m,
     (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-01-15', INTERVAL 1 DAY)) AS day) d
WHERE NOT EXISTS (SELECT 1 FROM etl_audit a WHERE a.model_name = m.model_name AND a.etl_run_dt = CAST(d.day AS DATE)
                  AND a.model_status = 'SUCCESS')
"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH r AS (SELECT src_file, CAST(strptime(regexp_extract(src_file, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1), '%Y/%m/%d') AS DATE)
                  AS file_date, txn_date FROM txn_landing)
SELECT src_file, file_date, count(*) AS rows, count(*) FILTER (WHERE txn_date < file_date) AS late_rows,
       CAST(coalesce(max(CASE WHEN txn_date < file_date THEN date_diff('day', txn_date, file_date) END), 0) AS INTEGER)
       AS max_delay_days
FROM r GROUP BY src_file, file_date
"""
