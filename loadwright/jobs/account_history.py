"""Jobs that build, check, take back and extend the history of the account dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.context import RunContext
from loadwright.jobs import sql_text as sql
from loadwright.jobs.dimension import SCD2_FULL_LOAD_SQL, TYPE6_COLUMNS, rejects_table
from loadwright.jobs.warehouse import (ACCOUNT_COLUMNS, ACCOUNT_KEYS, RUN_DATE, Workspace, account_batch, extract_dates,
                                       read_table, run_context)
from loadwright.operators.scd2_repair import totals_by_day
from loadwright.plans.history import scd2_build_load, scd2_late_load, scd2_repair_load, scd2_undo_load
from loadwright.plans.loads import LoadAborted, scd2_load
from loadwright.plans.replay import replay_scd2
from loadwright.sources.tables import ParquetTable


LATE_DATE = dt.date(2024, 1, 13)


def _built(ws: Workspace, extract: DataFrame) -> ParquetTable:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in extract.select(*ACCOUNT_COLUMNS).schema)
    target = ws.empty("built_account", f"account_sk bigint, {columns}, hash_key string, active_ind string, "
                                       "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
    ctx = run_context()
    scd2_build_load(target, extract, "extract_date", ACCOUNT_KEYS, ctx, ws.audit("dim_account", ctx), rejects_table(ws))
    return target


def initial_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account dimension built from scratch out of all archived daily extracts."""
    return _built(Workspace(spark, sf_dir, "scd2_build"), read_table(spark, sf_dir, "account_extract")).read()


def late_extract_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account dimension built without the extract of 2024-01-13, which then arrives late."""
    extract = read_table(spark, sf_dir, "account_extract")
    on_time, late = extract.filter(F.col("extract_date") != LATE_DATE), extract.filter(F.col("extract_date") == LATE_DATE)
    target = _built(Workspace(spark, sf_dir, "scd2_on_time"), on_time)
    ws, ctx = Workspace(spark, sf_dir, "scd2_late"), run_context(LATE_DATE)
    scd2_late_load(target, on_time, late, "extract_date", ACCOUNT_KEYS, ctx, ws.audit("dim_account", ctx), rejects_table(ws))
    return target.read()


def repaired_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account dimension without overlapping, empty or wrongly flagged versions."""
    ws, ctx = Workspace(spark, sf_dir, "scd2_repair"), run_context()
    target = ws.adopt("dim_account")
    removed = ws.empty("removed_versions", target.read().withColumns({"odate": F.lit(ctx.odate), "invocation_id": F.lit("")}).schema)
    scd2_repair_load(target, ACCOUNT_KEYS, ctx, ws.audit("dim_account", ctx), removed)
    return target.read()


def segments_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts and credit limit of each segment on every day."""
    found = totals_by_day(read_table(spark, sf_dir, "dim_account"), "account_no", "segment", "credit_limit", RUN_DATE)
    return found.select("day", "segment", F.col("keys").alias("accounts"), F.col("credit_limit").cast("decimal(28,2)").alias("credit_limit"))


def undo_latest_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The account dimension after all daily loads, the last of which has been taken back."""
    ws = Workspace(spark, sf_dir, "scd2_undo")
    target, log = ws.adopt("dim_account"), ws.adopt("etl_audit")
    extract = read_table(spark, sf_dir, "account_extract")
    days = extract_dates(extract)
    replay_scd2(target, extract, days, ACCOUNT_KEYS, log, "dim_account", quarantine=rejects_table(ws))
    if days:
        ctx = RunContext.for_date(days[-1])
        scd2_undo_load(target, ctx, ws.audit("dim_account", ctx, log))
    return target.read()


def type6_full_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Type 6 account table after a FULL load for each extract date."""
    ws = Workspace(spark, sf_dir, "scd6_replay")
    target = ws.adopt("dim_account")
    extract = read_table(spark, sf_dir, "account_extract")
    replay_scd2(target, extract, extract_dates(extract), ACCOUNT_KEYS, ws.adopt("etl_audit"), "dim_account_t6",
                quarantine=rejects_table(ws), full=True, type6_columns=TYPE6_COLUMNS)
    return target.read()


def duplicate_check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accounts that the day's FULL load would leave with several active versions.

    With any such account the load aborts and the dimension stays as it is; else it is loaded.
    """
    ws = Workspace(spark, sf_dir, "scd2_duplicates")
    ctx = run_context()
    batch = account_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    try:
        return scd2_load(ws.adopt("dim_account"), batch, ACCOUNT_KEYS, ctx, ws.audit("dim_account", ctx), full=True,
                         quarantine=rejects_table(ws), duplicate_check=True).report
    except LoadAborted as failed:
        if failed.report is None:
            raise
        return failed.report


# ---- expected-result SQL --------------------------------------------------------

_VALUES = "{" + ", ".join(f"'{c}': {c}" for c in ACCOUNT_COLUMNS[1:]) + "}"

# Day by day: what each key had to say on each date, rejected dates skipped, then the days on which that changed.
INITIAL_BUILD_SQL = f"""
WITH days AS (SELECT extract_date AS d FROM account_extract GROUP BY 1),
keys AS (SELECT DISTINCT account_no FROM account_extract),
said AS (SELECT account_no, extract_date AS d, count(DISTINCT {_VALUES}) AS n, any_value({_VALUES}) AS v
         FROM account_extract GROUP BY 1, 2),
grid AS (SELECT k.account_no, days.d, s.n, s.v FROM keys k CROSS JOIN days
         LEFT JOIN said s ON s.account_no IS NOT DISTINCT FROM k.account_no AND s.d = days.d
         WHERE coalesce(s.n, 0) <= 1),
steps AS (SELECT *, lag(n) OVER w AS n0, lag(v) OVER w AS v0 FROM grid WINDOW w AS (PARTITION BY account_no ORDER BY d)),
changes AS (SELECT *, lead(d) OVER (PARTITION BY account_no ORDER BY d) AS until FROM steps
            WHERE n IS DISTINCT FROM n0 OR v IS DISTINCT FROM v0),
versions AS (SELECT account_no, {", ".join(f"v.{c} AS {c}" for c in ACCOUNT_COLUMNS[1:])}, d, until FROM changes WHERE n = 1)
SELECT row_number() OVER (ORDER BY d, account_no NULLS FIRST) AS account_sk, {", ".join(ACCOUNT_COLUMNS)},
       {sql.safe_hash(ACCOUNT_COLUMNS)} AS hash_key, CASE WHEN until IS NULL THEN 'Y' ELSE 'N' END AS active_ind,
       CAST(d AS TIMESTAMP) AS valid_from_ts, CAST(until AS TIMESTAMP) AS valid_to_ts
FROM versions
"""

DUPLICATE_CHECK_SQL = f"""
SELECT account_no, count(*) AS active_rows FROM ({SCD2_FULL_LOAD_SQL.strip()})
WHERE active_ind = 'Y' GROUP BY account_no HAVING count(*) > 1
"""

REPAIRED_HISTORY_SQL = f"""
WITH a AS (SELECT *, lead(valid_from_ts) OVER (PARTITION BY account_no ORDER BY valid_from_ts, account_sk) AS following
           FROM dim_account WHERE valid_to_ts IS NULL OR valid_to_ts > valid_from_ts),
b AS (SELECT *, CASE WHEN valid_to_ts IS NULL OR following < valid_to_ts THEN following ELSE valid_to_ts END AS until FROM a)
SELECT account_sk, {", ".join(ACCOUNT_COLUMNS)}, {sql.safe_hash(ACCOUNT_COLUMNS)} AS hash_key,
       CASE WHEN until IS NULL THEN 'Y' ELSE 'N' END AS active_ind, valid_from_ts, until AS valid_to_ts
FROM b WHERE until IS NULL OR until > valid_from_ts
"""

SEGMENTS_BY_DAY_SQL = """
WITH days AS (SELECT unnest(generate_series((SELECT min(valid_from_ts)::DATE FROM dim_account), DATE '2024-01-15', INTERVAL 1 DAY))::DATE AS day),
v AS (SELECT day, d.* FROM days JOIN dim_account d ON valid_from_ts <= day AND (valid_to_ts IS NULL OR day < valid_to_ts)
      QUALIFY row_number() OVER (PARTITION BY day, account_no ORDER BY valid_from_ts DESC, account_sk DESC) = 1)
SELECT day, segment, count(*) AS accounts, CAST(sum(credit_limit) AS DECIMAL(28,2)) AS credit_limit FROM v GROUP BY 1, 2
"""

# The late load, its surrogate keys left out: the versions that all extracts give.
LATE_EXTRACT_VERSIONS_SQL = f"SELECT * EXCLUDE (account_sk) FROM ({INITIAL_BUILD_SQL.strip()})"
