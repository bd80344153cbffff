"""Jobs on the Type 2 account dimension (``dim_account``) and its daily extract.

The day's batch is the 2024-01-15 ``account_extract`` rows, business
columns only: exact repeats count once, and an account number carrying
several distinct rows that day is rejected (quarantined, left untouched).
All seven non-key business columns are tracked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.context import timestamp_literal
from loadwright.jobs import sql_text as sql
from loadwright.jobs.warehouse import (ACCOUNT_CONTROLS, ACCOUNT_KEYS, RUN_AS_OF,
                                       RUN_DATE, Workspace, account_batch, extract_dates, read_table,
                                       run_context, table_path)
from loadwright.operators import checks, scd2
from loadwright.operators.batch import PreparedBatch, null_safe_match, prepare_batch, select_tracked
from loadwright.operators.keys import assign_dense_keys, max_key
from loadwright.operators.lookup import version_lookup
from loadwright.plans import loads
from loadwright.plans.loads import LoadAborted, LoadOutcome, scd2_load
from loadwright.plans.replay import replay_scd2
from loadwright.plans.validation import scd2_validation_report
from loadwright.sources.tables import HadoopFiles, ParquetTable

TYPE6_COLUMNS = ["segment", "city"]


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, PreparedBatch, list[str]]:
    dim = read_table(spark, sf_dir, "dim_account")
    extract = read_table(spark, sf_dir, "account_extract")
    batch = account_batch(extract, RUN_DATE)
    tracked = select_tracked(dim.columns, ACCOUNT_KEYS, "ALL")
    return dim, batch, prepare_batch(batch, ACCOUNT_KEYS), tracked


def rejects_table(ws: Workspace) -> ParquetTable:
    return ws.empty("account_rejects", "account_no string, account_name string, city string, "
                    "country_code string, segment string, credit_limit decimal(18,2), email string, "
                    "opened_on date, odate date, invocation_id string")


def run_scd2(spark: SparkSession, sf_dir: str, full: bool, model: str = "dim_account",
             batch: DataFrame | None = None, force: bool = False) -> tuple[Workspace, ParquetTable, LoadOutcome]:
    ws = Workspace(spark, sf_dir, model)
    target = ws.adopt("dim_account")
    ctx = run_context()
    if batch is None:
        batch = account_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    outcome = scd2_load(target, batch, ACCOUNT_KEYS, ctx, ws.audit(model, ctx), full=full, force=force,
                        quarantine=rejects_table(ws))
    return ws, target, outcome


# ---- loads ----------------------------------------------------------------

def scd2_delta_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 DELTA load of the day's extract: the whole dimension afterwards."""
    _, target, _ = run_scd2(spark, sf_dir, full=False)
    return target.read()


def scd2_full_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 FULL load: also closes accounts missing from the extract."""
    _, target, _ = run_scd2(spark, sf_dir, full=True)
    return target.read()


def load_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inserted, updated and deleted rows of the day's FULL load, counted in one pass."""
    dim, batch, prepared, tracked = _inputs(spark, sf_dir)
    plan = scd2.scd2_next_state(dim, batch, ACCOUNT_KEYS, tracked, RUN_AS_OF, full=True,
                                prepared=prepared, cache=False)
    return plan.next_state.agg(*scd2.action_metrics())


def append_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit log after the day's FULL load appended its row."""
    ws = Workspace(spark, sf_dir, "append_audit")
    target = ws.adopt("dim_account")
    audit_table = ws.adopt("etl_audit")
    ctx = run_context()
    extract = read_table(spark, sf_dir, "account_extract")
    scd2_load(target, account_batch(extract, RUN_DATE), ACCOUNT_KEYS, ctx,
              ws.audit("dim_account", ctx, audit_table), full=True)
    return audit_table.read()


def scd6_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 2 delta load, then current and previous segment and city on every version."""
    ws = Workspace(spark, sf_dir, "scd6")
    target = ws.adopt("dim_account")
    ctx = run_context()
    batch = account_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    loads.scd6_load(target, batch, ACCOUNT_KEYS, TYPE6_COLUMNS, ctx, ws.audit("dim_account_t6", ctx))
    return target.read()


def scd2_daily_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each extract date applied in order as a DELTA load on the previous result."""
    ws = Workspace(spark, sf_dir, "scd2_replay")
    target = ws.adopt("dim_account")
    extract = read_table(spark, sf_dir, "account_extract")
    replay_scd2(target, extract, extract_dates(extract), ACCOUNT_KEYS, ws.adopt("etl_audit"),
                "dim_account", quarantine=rejects_table(ws))
    return target.read()


def change_rate_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per extract date: new, changed, unchanged, absent and rejected accounts before that day's load."""
    ws = Workspace(spark, sf_dir, "change_rate")
    target = ws.adopt("dim_account")
    extract = read_table(spark, sf_dir, "account_extract")
    summaries = replay_scd2(target, extract, extract_dates(extract), ACCOUNT_KEYS, ws.adopt("etl_audit"),
                            "dim_account", summarize=True)
    out = None
    for day, summary in summaries:
        row = summary.select(F.lit(day).cast("date").alias("extract_date"), "*")
        out = row if out is None else out.unionByName(row)
    return out


# ---- single operators -------------------------------------------------------

def tracked_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tracked columns of dim_account under ALL, EXCEPT [email] and ONLY [segment, city]."""
    dim = read_table(spark, sf_dir, "dim_account")
    rows = []
    for strategy, cols in (("ALL", None), ("EXCEPT", ["email"]), ("ONLY", ["segment", "city"])):
        for i, c in enumerate(select_tracked(dim.columns, ACCOUNT_KEYS, strategy, cols)):
            rows.append((strategy, i + 1, c))
    return spark.createDataFrame(rows, "strategy string, position int, column_name string")


def expire_changed(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim, _, prepared, tracked = _inputs(spark, sf_dir)
    return scd2.expire_changed(dim, prepared, ACCOUNT_KEYS, tracked, RUN_AS_OF)


def expire_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim, _, prepared, _ = _inputs(spark, sf_dir)
    return scd2.expire_missing(dim, prepared, ACCOUNT_KEYS, RUN_AS_OF)


def absent_rows_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim, _, prepared, tracked = _inputs(spark, sf_dir)
    return scd2.absent_rows(dim, prepared, ACCOUNT_KEYS, tracked)


def surrogate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dense surrogate keys for the rows the day's load would insert."""
    dim, _, prepared, tracked = _inputs(spark, sf_dir)
    new_rows = scd2.absent_rows(dim, prepared, ACCOUNT_KEYS, tracked).select(*ACCOUNT_KEYS)
    return assign_dense_keys(new_rows, ACCOUNT_KEYS, max_key(dim, "account_sk"), "account_sk")


def reconcile_contained(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch rows whose key and tracked values no active version holds (before the load)."""
    dim, _, prepared, tracked = _inputs(spark, sf_dir)
    active = dim.filter(scd2.is_active())
    return checks.reconcile_contained(prepared.accepted, active, ACCOUNT_KEYS + tracked)


def reconcile_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After the FULL load: active rows and batch rows that do not match each other."""
    _, target, _ = run_scd2(spark, sf_dir, full=True)
    dim, _, prepared, tracked = _inputs(spark, sf_dir)
    active = target.read().filter(scd2.is_active())
    rejected = prepared.rejected
    active = active.join(rejected, null_safe_match(active, rejected, ACCOUNT_KEYS), "left_anti")
    return checks.reconcile_both_ways(prepared.accepted, active, ACCOUNT_KEYS + tracked)


def validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pre- and post-load check of the day's DELTA load, with violations and flag."""
    files = HadoopFiles(spark, sf_dir)
    dim = read_table(spark, sf_dir, "dim_account") if files.exists(table_path(sf_dir, "dim_account")) else None
    extract = (read_table(spark, sf_dir, "account_extract")
               if files.exists(table_path(sf_dir, "account_extract")) else None)
    batch = account_batch(extract, RUN_DATE) if extract is not None else None
    loaded = None
    if dim is not None and batch is not None:
        try:
            _, target, _ = run_scd2(spark, sf_dir, full=False, model="validation_report")
            loaded = target.read()
        except LoadAborted:  # its failed check is a row of the report
            loaded = None
    return scd2_validation_report(spark, dim, batch, ACCOUNT_KEYS, loaded)


def schema_drift_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Columns on one side only between the extract (model) and dim_account (target)."""
    extract = read_table(spark, sf_dir, "account_extract")
    dim = read_table(spark, sf_dir, "dim_account")
    return checks.schema_drift(spark, extract.schema, dim.schema, ACCOUNT_CONTROLS)


# ---- views of the dimension ---------------------------------------------

def current_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    dim = read_table(spark, sf_dir, "dim_account")
    return dim.filter(F.col("active_ind") == F.lit("Y"))


AS_OF_MOMENT = dt.datetime(2024, 1, 1, 0, 0, 0)


def dimension_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Versions valid at 2024-01-01 00:00:00 (half-open ranges)."""
    dim = read_table(spark, sf_dir, "dim_account")
    t = timestamp_literal(AS_OF_MOMENT)
    return dim.filter((F.col("valid_from_ts") <= t)
                      & (F.col("valid_to_ts").isNull() | (t < F.col("valid_to_ts"))))


def duplicate_active_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_active_keys(read_table(spark, sf_dir, "dim_account"), ACCOUNT_KEYS)


def scd2_history_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.scd2_history_integrity(read_table(spark, sf_dir, "dim_account"), ACCOUNT_KEYS)


def fact_surrogate_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landed transaction with the account version valid at its event time."""
    facts = read_table(spark, sf_dir, "txn_landing").select(
        "txn_id", "src_file", "src_line", "account_no", "txn_ts")
    dim = read_table(spark, sf_dir, "dim_account")
    return version_lookup(facts, dim, "account_no", "txn_ts")



# ---- expected-result SQL --------------------------------------------------------

_BIZ = ["account_no", "account_name", "city", "country_code", "segment", "credit_limit", "email", "opened_on"]
_VALS = _BIZ[1:]
_DIM = ("account_sk, account_no, account_name, city, country_code, segment, credit_limit, email, opened_on, "
        "hash_key, active_ind, valid_from_ts, valid_to_ts")

# The day's batch: distinct rows, keys with one distinct row accepted, the others rejected.
_BATCH = f"""
b0 AS (SELECT DISTINCT {", ".join(_BIZ)} FROM account_extract WHERE extract_date = DATE '2024-01-15'),
kc AS (SELECT account_no, count(*) AS n FROM b0 GROUP BY account_no),
b AS (SELECT b0.* FROM b0 JOIN kc ON b0.account_no IS NOT DISTINCT FROM kc.account_no WHERE kc.n = 1),
a AS (SELECT * FROM dim_account WHERE active_ind = 'Y')
"""


def _scd2_sql(full: bool) -> str:
    absent = ("NOT EXISTS (SELECT 1 FROM kc WHERE kc.account_no IS NOT DISTINCT FROM a.account_no)"
              if full else "FALSE")
    return f"""
WITH {_BATCH},
a2 AS (SELECT a.*, (EXISTS (SELECT 1 FROM b WHERE b.account_no IS NOT DISTINCT FROM a.account_no
                            AND NOT ({sql.same(_VALS, "a", "b")})) OR {absent}) AS closing FROM a),
ins AS (SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {sql.same(_BIZ, "a", "b")})),
m AS (SELECT coalesce(max(account_sk), 0) AS m FROM dim_account)
SELECT {_DIM} FROM dim_account WHERE active_ind IS DISTINCT FROM 'Y'
UNION ALL
SELECT account_sk, {", ".join(_BIZ)}, hash_key, CASE WHEN closing THEN 'N' ELSE active_ind END, valid_from_ts,
       CASE WHEN closing THEN TIMESTAMP '2024-01-15 00:00:00' ELSE valid_to_ts END FROM a2
UNION ALL
SELECT m + row_number() OVER (ORDER BY account_no NULLS FIRST), {", ".join(_BIZ)}, {sql.safe_hash(_BIZ)}, 'Y',
       TIMESTAMP '2024-01-15 00:00:00', CAST(NULL AS TIMESTAMP) FROM ins, m
"""


SCD2_DELTA_LOAD_SQL = _scd2_sql(False)
SCD2_FULL_LOAD_SQL = _scd2_sql(True)

LOAD_COUNTS_SQL = f"""
WITH {_BATCH},
changed AS (SELECT count(*) AS n FROM a WHERE EXISTS (SELECT 1 FROM b WHERE b.account_no IS NOT DISTINCT FROM
            a.account_no AND NOT ({sql.same(_VALS, "a", "b")}))),
gone AS (SELECT count(*) AS n FROM a WHERE NOT EXISTS (SELECT 1 FROM kc WHERE kc.account_no IS NOT DISTINCT FROM a.account_no)),
ins AS (SELECT count(*) AS n FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {sql.same(_BIZ, "a", "b")}))
SELECT ins.n AS inserted, changed.n AS updated, gone.n AS deleted FROM ins, changed, gone
"""

EXPIRE_CHANGED_SQL = f"""
WITH {_BATCH}
SELECT account_sk, {", ".join(_BIZ)}, hash_key, 'N' AS active_ind, valid_from_ts,
       TIMESTAMP '2024-01-15 00:00:00' AS valid_to_ts
FROM a WHERE EXISTS (SELECT 1 FROM b WHERE b.account_no IS NOT DISTINCT FROM a.account_no
                     AND NOT ({sql.same(_VALS, "a", "b")}))
"""

EXPIRE_MISSING_SQL = f"""
WITH {_BATCH}
SELECT account_sk, {", ".join(_BIZ)}, hash_key, 'N' AS active_ind, valid_from_ts,
       TIMESTAMP '2024-01-15 00:00:00' AS valid_to_ts
FROM a WHERE NOT EXISTS (SELECT 1 FROM kc WHERE kc.account_no IS NOT DISTINCT FROM a.account_no)
"""

ABSENT_ROWS_SCD2_SQL = f"""
WITH {_BATCH}
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {sql.same(_BIZ, "a", "b")})
"""

SURROGATE_KEYS_SQL = f"""
WITH {_BATCH},
ins AS (SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE {sql.same(_BIZ, "a", "b")}))
SELECT account_no, (SELECT coalesce(max(account_sk), 0) FROM dim_account)
       + row_number() OVER (ORDER BY account_no NULLS FIRST) AS account_sk FROM ins
"""

RECONCILE_CONTAINED_SQL = f"""
WITH {_BATCH}
SELECT count(*) AS missing FROM b
WHERE {sql.safe_hash(_BIZ, "b.")} NOT IN (SELECT {sql.safe_hash(_BIZ, "a.")} FROM a)
"""

RECONCILE_ACTIVE_SQL = f"""
WITH {_BATCH},
loaded AS (SELECT * FROM ({SCD2_FULL_LOAD_SQL.strip()})),
t AS (SELECT {sql.safe_hash(_BIZ)} AS h, count(*) AS n FROM loaded l WHERE active_ind = 'Y'
      AND NOT EXISTS (SELECT 1 FROM kc WHERE kc.n > 1 AND kc.account_no IS NOT DISTINCT FROM l.account_no) GROUP BY 1),
s AS (SELECT {sql.safe_hash(_BIZ)} AS h, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(coalesce(sum(greatest(coalesce(s.n, 0) - coalesce(t.n, 0), 0)), 0) AS BIGINT) AS missing_in_target,
       CAST(coalesce(sum(greatest(coalesce(t.n, 0) - coalesce(s.n, 0), 0)), 0) AS BIGINT) AS missing_in_source
FROM s FULL OUTER JOIN t ON s.h IS NOT DISTINCT FROM t.h
"""

CURRENT_DIMENSION_SQL = "SELECT * FROM dim_account WHERE active_ind = 'Y'"

DIMENSION_AS_OF_SQL = """
SELECT * FROM dim_account WHERE valid_from_ts <= TIMESTAMP '2024-01-01 00:00:00'
AND (valid_to_ts IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to_ts)
"""

DUPLICATE_ACTIVE_KEYS_SQL = """
SELECT account_no, count(*) AS active_rows FROM dim_account WHERE active_ind = 'Y'
GROUP BY account_no HAVING count(*) > 1
"""

SCD2_HISTORY_INTEGRITY_SQL = """
WITH v AS (SELECT * FROM dim_account),
per AS (SELECT account_no,
          greatest(count(*) FILTER (WHERE active_ind = 'Y') - 1, 0) AS multiple_active,
          count(*) FILTER (WHERE active_ind = 'N' AND valid_to_ts IS NULL) AS open_closed_row,
          count(*) FILTER (WHERE active_ind = 'Y' AND valid_to_ts IS NOT NULL) AS closed_active_row,
          count(*) FILTER (WHERE valid_to_ts <= valid_from_ts) AS empty_range
        FROM v GROUP BY account_no),
ov AS (SELECT x.account_no, count(*) AS overlap FROM v x JOIN v y
         ON x.account_no = y.account_no AND x.account_sk < y.account_sk
        AND x.valid_from_ts < coalesce(y.valid_to_ts, TIMESTAMP '9999-12-31')
        AND y.valid_from_ts < coalesce(x.valid_to_ts, TIMESTAMP '9999-12-31')
        AND (x.valid_to_ts IS NULL OR x.valid_to_ts > x.valid_from_ts)
        AND (y.valid_to_ts IS NULL OR y.valid_to_ts > y.valid_from_ts)
       GROUP BY x.account_no),
w AS (SELECT per.*, coalesce(ov.overlap, 0) AS overlap FROM per LEFT JOIN ov USING (account_no))
SELECT account_no, rule, violations FROM (
  SELECT account_no, 'multiple_active' AS rule, multiple_active AS violations FROM w UNION ALL
  SELECT account_no, 'overlap', overlap FROM w UNION ALL
  SELECT account_no, 'open_closed_row', open_closed_row FROM w UNION ALL
  SELECT account_no, 'closed_active_row', closed_active_row FROM w UNION ALL
  SELECT account_no, 'empty_range', empty_range FROM w) WHERE violations > 0
"""

FACT_SURROGATE_LOOKUP_SQL = """
SELECT t.txn_id, t.src_file, t.src_line, t.account_no, t.txn_ts,
  (SELECT d.account_sk FROM dim_account d WHERE d.account_no = t.account_no AND d.valid_from_ts <= t.txn_ts
     AND (d.valid_to_ts IS NULL OR t.txn_ts < d.valid_to_ts)
   ORDER BY d.valid_from_ts DESC, d.account_sk DESC LIMIT 1) AS account_sk
FROM txn_landing t
"""

SCHEMA_DRIFT_CHECK_SQL = """
SELECT * FROM (VALUES ('extract_date', 'target'), ('src_file', 'target')) AS t(column_name, missing_from)
"""

TRACKED_COLUMNS_SQL = """
SELECT * FROM (VALUES
 ('ALL', 1, 'account_name'), ('ALL', 2, 'city'), ('ALL', 3, 'country_code'), ('ALL', 4, 'segment'),
 ('ALL', 5, 'credit_limit'), ('ALL', 6, 'email'), ('ALL', 7, 'opened_on'),
 ('EXCEPT', 1, 'account_name'), ('EXCEPT', 2, 'city'), ('EXCEPT', 3, 'country_code'), ('EXCEPT', 4, 'segment'),
 ('EXCEPT', 5, 'credit_limit'), ('EXCEPT', 6, 'opened_on'),
 ('ONLY', 1, 'segment'), ('ONLY', 2, 'city')) AS t(strategy, position, column_name)
"""
