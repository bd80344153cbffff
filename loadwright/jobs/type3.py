"""Jobs on the Type 3 account table (``account_type3``).

Segment and city are tracked with two prior values each (``_h1`` oldest,
``_h2`` newest); the day's batch is the 2024-01-15 extract's account
number, name, country, segment, city and credit limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs import sql_text as sql
from loadwright.jobs.warehouse import (ACCOUNT_KEYS, RUN_DATE, TYPE3_COLUMNS, TYPE3_DEPTH, TYPE3_HISTORY,
                                       Workspace, extract_dates, read_table, run_context, type3_batch)
from loadwright.operators import scd3
from loadwright.operators.batch import prepare_batch
from loadwright.plans.loads import LoadAborted
from loadwright.plans.loads import scd3_load as load_type3
from loadwright.plans.replay import replay_scd3
from loadwright.sources.tables import ParquetTable

TRACKED = list(TYPE3_HISTORY)
# A newly tracked column whose history the load adds itself.
CREDIT_HISTORY = {"credit_limit": ["credit_limit_h1", "credit_limit_h2"]}


def _inputs(spark: SparkSession, sf_dir: str):
    t3 = read_table(spark, sf_dir, "account_type3")
    batch = type3_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    return t3, prepare_batch(batch, ACCOUNT_KEYS)


def _quarantine(ws: Workspace):
    return ws.empty("account_type3_rejects", "account_no string, account_name string, country_code string, "
                    "segment string, city string, credit_limit decimal(18,2), odate date, invocation_id string")


def scd3_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 3 load of the day's extract: the whole table afterwards."""
    ws = Workspace(spark, sf_dir, "scd3")
    target = ws.adopt("account_type3")
    ctx = run_context()
    batch = type3_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    load_type3(target, batch, ACCOUNT_KEYS, TYPE3_HISTORY, TYPE3_DEPTH, TYPE3_COLUMNS, ctx,
               ws.audit("dim_account_t3", ctx), quarantine=_quarantine(ws))
    return target.read()


def scd3_add_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type 3 load that first adds history columns for credit_limit, then tracks it too."""
    ws = Workspace(spark, sf_dir, "scd3_add_history")
    target = ws.adopt("account_type3")
    ctx = run_context()
    batch = type3_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    history = {**TYPE3_HISTORY, **CREDIT_HISTORY}
    load_type3(target, batch, ACCOUNT_KEYS, history, TYPE3_DEPTH, TYPE3_COLUMNS, ctx,
               ws.audit("dim_account_t3", ctx), add_missing_history=True, quarantine=_quarantine(ws))
    return target.read()


def duplicate_check_report(spark: SparkSession, sf_dir: str, accounts: DataFrame) -> DataFrame:
    """Keys that ``accounts``, a Type 3 table, would hold more than once after the day's load.

    With any such key the load aborts and the table stays as it is; else it is loaded.
    """
    ws = Workspace(spark, sf_dir, "scd3_duplicates")
    target = ParquetTable.from_frame(spark, f"{ws.root}/accounts", accounts)
    ctx = run_context()
    batch = type3_batch(read_table(spark, sf_dir, "account_extract"), RUN_DATE)
    try:
        return load_type3(target, batch, ACCOUNT_KEYS, TYPE3_HISTORY, TYPE3_DEPTH, TYPE3_COLUMNS, ctx,
                          ws.audit("dim_account_t3", ctx), quarantine=_quarantine(ws), duplicate_check=True).report
    except LoadAborted as failed:
        if failed.report is None:
            raise
        return failed.report


def scd3_daily_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    ws = Workspace(spark, sf_dir, "scd3_replay")
    target = ws.adopt("account_type3")
    extract = read_table(spark, sf_dir, "account_extract")
    replay_scd3(target, extract, extract_dates(extract), ACCOUNT_KEYS, TYPE3_HISTORY, TYPE3_DEPTH,
                TYPE3_COLUMNS, TYPE3_COLUMNS, ws.adopt("etl_audit"), "dim_account_t3", _quarantine(ws))
    return target.read()


def change_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    t3, prepared = _inputs(spark, sf_dir)
    return scd3.change_flags(t3, prepared, ACCOUNT_KEYS, TRACKED)


def shift_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Matched rows after the shift (unchanged rows as they were)."""
    t3, prepared = _inputs(spark, sf_dir)
    plan = scd3.scd3_next_state(t3, prepared.accepted, ACCOUNT_KEYS, TYPE3_HISTORY, RUN_DATE, TYPE3_COLUMNS,
                                prepared=prepared, matched_only=True)
    return plan.next_state.drop(scd3.ACTION)


def absent_rows_scd3(spark: SparkSession, sf_dir: str) -> DataFrame:
    t3, prepared = _inputs(spark, sf_dir)
    return scd3.absent_rows_scd3(t3, prepared, ACCOUNT_KEYS)


# ---- expected-result SQL --------------------------------------------------------

_T3 = ["account_no", "account_name", "country_code", "segment", "city", "credit_limit"]
_T3_BATCH = f"""
b0 AS (SELECT DISTINCT {", ".join(_T3)} FROM account_extract WHERE extract_date = DATE '2024-01-15'),
kc AS (SELECT account_no, count(*) AS n FROM b0 GROUP BY account_no),
b AS (SELECT b0.* FROM b0 JOIN kc ON b0.account_no IS NOT DISTINCT FROM kc.account_no WHERE kc.n = 1)
"""


def _shift_sql(matched_only: bool, credit: bool = False) -> str:
    tracked = ["segment", "city"] + (["credit_limit"] if credit else [])
    flags = ", ".join(f"(coalesce(b._bm, FALSE) AND t.{c} IS DISTINCT FROM b.{c}) AS ch_{c}" for c in tracked)
    any_ch = " OR ".join(f"ch_{c}" for c in tracked)

    def col(c: str) -> str:
        for cur in tracked:
            if c == cur:
                return f"CASE WHEN ch_{cur} THEN b_{cur} ELSE {cur} END"
            if c == f"{cur}_h1":
                return f"CASE WHEN ch_{cur} THEN {cur}_h2 ELSE {cur}_h1 END"
            if c == f"{cur}_h2":
                return f"CASE WHEN ch_{cur} THEN {cur} ELSE {cur}_h2 END"
        return c

    base = ["account_sk", "account_no", "account_name", "country_code", "segment", "segment_h1", "segment_h2",
            "city", "city_h1", "city_h2", "credit_limit"]
    tail = ["credit_limit_h1", "credit_limit_h2"] if credit else []
    bvals = ", ".join(f"b.{c} AS b_{c}" for c in tracked)
    shifted_cols = ", ".join(f"{col(c)} AS {c}" for c in base)
    new_vals = {c: col(c) for c in _T3}
    new_hash = "md5(" + " || ".join(
        sql.token(new_vals[c], sql.KINDS[c]) for c in _T3) + ")"
    joined = "JOIN" if matched_only else "LEFT JOIN"
    source = ("(SELECT *, CAST(NULL AS DECIMAL(18,2)) AS credit_limit_h1, "
              "CAST(NULL AS DECIMAL(18,2)) AS credit_limit_h2 FROM account_type3)" if credit else "account_type3")
    body = f"""
WITH {_T3_BATCH},
j AS (SELECT t.*, {bvals}, {flags}
      FROM {source} t {joined} (SELECT *, TRUE AS _bm FROM b) b ON t.account_no IS NOT DISTINCT FROM b.account_no)
SELECT {shifted_cols},
       CASE WHEN coalesce({any_ch}, FALSE) THEN DATE '2024-01-15' ELSE update_date END AS update_date,
       CASE WHEN coalesce({any_ch}, FALSE) THEN {new_hash} ELSE hash_key END AS hash_key
       {", " + ", ".join(f"{col(c)} AS {c}" for c in tail) if tail else ""}
FROM j"""
    if matched_only:
        return body
    nulls = "CAST(NULL AS VARCHAR)"
    extra = ", CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2))" if credit else ""
    return body + f"""
UNION ALL
SELECT (SELECT max(account_sk) FROM account_type3) + row_number() OVER (ORDER BY b.account_no NULLS FIRST),
       b.account_no, b.account_name, b.country_code, b.segment, {nulls}, {nulls}, b.city, {nulls}, {nulls},
       b.credit_limit, DATE '2024-01-15', {sql.safe_hash(_T3, "b.")}{extra}
FROM b WHERE NOT EXISTS (SELECT 1 FROM account_type3 t WHERE t.account_no IS NOT DISTINCT FROM b.account_no)
"""


SCD3_LOAD_SQL = _shift_sql(False)
SCD3_ADD_HISTORY_LOAD_SQL = _shift_sql(False, credit=True)
SHIFT_HISTORY_SQL = _shift_sql(True)

CHANGE_FLAGS_SQL = f"""
WITH {_T3_BATCH}
SELECT b.account_no, b.segment,
       CASE WHEN t.account_sk IS NOT NULL AND t.segment IS DISTINCT FROM b.segment THEN 'Y' ELSE 'N' END AS segment_ind,
       b.city, CASE WHEN t.account_sk IS NOT NULL AND t.city IS DISTINCT FROM b.city THEN 'Y' ELSE 'N' END AS city_ind
FROM b LEFT JOIN account_type3 t ON t.account_no IS NOT DISTINCT FROM b.account_no
"""

ABSENT_ROWS_SCD3_SQL = f"""
WITH {_T3_BATCH}
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM account_type3 t WHERE t.account_no IS NOT DISTINCT FROM b.account_no)
"""
