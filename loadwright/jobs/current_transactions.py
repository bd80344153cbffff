"""Jobs on the current state of each transaction, and the chain of loads that ends in the fact table.

A transaction can be landed several times: lines are sent twice, and corrections come in later files. The
integration table of these jobs holds one row per transaction, the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.hashing import row_hash
from loadwright.jobs import sql_text as sql
from loadwright.jobs.dimension import rejects_table
from loadwright.jobs.warehouse import ACCOUNT_KEYS, TXN_COLUMNS, Workspace, extract_dates, read_table, run_context
from loadwright.operators.compare import changed_rows
from loadwright.operators.latest import latest_rows
from loadwright.plans.facts import fact_load, latest_load
from loadwright.plans.loads import stage_to_stage, stored_model
from loadwright.plans.replay import replay_scd2
from loadwright.sources.tables import ParquetTable
from loadwright.sources.variant import text_elements

TXN_KEY = ["txn_id"]
FACT_SCHEMA = ("txn_id bigint, account_sk bigint, txn_ts timestamp_ntz, txn_date date, amount decimal(18,2), "
               "currency string, channel string, status string, nation_key int")
ACTIVITY_SCHEMA = "account_no string, txns bigint, total_amount decimal(28,2), last_txn_ts timestamp_ntz, versions bigint"
TAG_SCHEMA = "txn_id bigint, src_file string, src_line bigint, position int, tag string"


def _by_arrival(landed: DataFrame) -> list:
    return ["etl_loaded_ts", "src_file", "src_line", row_hash(landed, TXN_COLUMNS)]


def _load_latest(ws: Workspace, log: ParquetTable) -> ParquetTable:
    landed = read_table(ws.spark, ws.sf_dir, "txn_landing")
    target, ctx = ws.adopt("txn_history"), run_context()
    rejects = ws.empty("txn_rejects", landed.withColumns({"odate": F.lit(ctx.odate), "invocation_id": F.lit("")}).schema)
    latest_load(target, landed, TXN_KEY, _by_arrival(landed), ctx, ws.audit("int_txn_latest", ctx, log), rejects)
    return target


def latest_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The integration table with one current row per landed transaction."""
    ws = Workspace(spark, sf_dir, "txn_latest")
    return _load_latest(ws, ws.adopt("etl_audit")).read()


def load_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What that load would add, drop and change, per transaction; nothing is loaded."""
    landed, history = read_table(spark, sf_dir, "txn_landing"), read_table(spark, sf_dir, "txn_history")
    new = latest_rows(landed, TXN_KEY, _by_arrival(landed), TXN_COLUMNS[1:])
    old = latest_rows(history, TXN_KEY, ["etl_recorded_ts", row_hash(history, TXN_COLUMNS)], TXN_COLUMNS[1:])
    return changed_rows(old, new, TXN_KEY, TXN_COLUMNS[1:])


def warehouse_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after the whole chain: transactions, then the account dimension, then facts from both.

    Each load leaves an audit row. A failed one raises, so those after it don't run and their tables stay as they are.
    """
    ws = Workspace(spark, sf_dir, "refresh")
    log = ws.adopt("etl_audit")
    transactions = _load_latest(ws, log)
    accounts, extract = ws.adopt("dim_account"), read_table(spark, sf_dir, "account_extract")
    replay_scd2(accounts, extract, extract_dates(extract), ACCOUNT_KEYS, log, "dim_account", quarantine=rejects_table(ws))
    facts, ctx = ws.empty("fact_txn", FACT_SCHEMA), run_context()
    fact_load(facts, transactions.read().select(*TXN_COLUMNS), accounts.read(), "account_no", "txn_ts", TXN_KEY, ctx,
              ws.audit("fact_txn", ctx, log))
    return facts.read()


def account_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed transactions and dimension versions per account, from a model that is evaluated once."""
    landed, accounts = read_table(spark, sf_dir, "txn_landing"), read_table(spark, sf_dir, "dim_account")
    activity = landed.groupBy("account_no").agg(
        F.count("*").alias("txns"), F.sum("amount").alias("total_amount"), F.max("txn_ts").alias("last_txn_ts"))
    versions = accounts.groupBy("account_no").agg(F.count("*").alias("versions"))
    model = activity.join(versions, "account_no", "left").fillna(0, ["versions"])
    ws = Workspace(spark, sf_dir, "account_activity")
    target, ctx = ws.empty("account_activity", ACTIVITY_SCHEMA), run_context()
    with stored_model(model, "activity") as rows:
        stage_to_stage(target, rows, ctx, ws.audit("account_activity", ctx), duplicate_keys=ACCOUNT_KEYS)
    return target.read()


def transaction_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tags of each landed transaction's payload as rows, in order."""
    ws = Workspace(spark, sf_dir, "txn_tags")
    target, ctx = ws.empty("txn_tags", TAG_SCHEMA), run_context()
    model = text_elements(read_table(spark, sf_dir, "txn_landing"), "payload", "tags", ["txn_id", "src_file", "src_line"], "tag")
    stage_to_stage(target, model, ctx, ws.audit("txn_tags", ctx))
    return target.read()


# ---- expected-result SQL --------------------------------------------------------

_HASH = sql.safe_hash(TXN_COLUMNS)

LATEST_TRANSACTIONS_SQL = f"""
SELECT {", ".join(TXN_COLUMNS)}, {_HASH} AS hash_key, TIMESTAMP '2024-01-15 00:00:00' AS etl_recorded_ts
FROM txn_landing WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY etl_loaded_ts DESC, src_file DESC, src_line DESC, {_HASH} DESC) = 1
"""

LOAD_PREVIEW_SQL = f"""
WITH n AS ({LATEST_TRANSACTIONS_SQL.strip()}),
o AS (SELECT * FROM txn_history WHERE txn_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY etl_recorded_ts DESC, {_HASH} DESC) = 1),
j AS (SELECT coalesce(n.txn_id, o.txn_id) AS txn_id,
             CASE WHEN o.txn_id IS NULL THEN 'ADDED' WHEN n.txn_id IS NULL THEN 'DROPPED' ELSE 'CHANGED' END AS change,
             CASE WHEN o.txn_id IS NULL OR n.txn_id IS NULL THEN [] ELSE list_filter(
                 [{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in TXN_COLUMNS[1:])}],
                 lambda x: x IS NOT NULL) END AS changed_columns
      FROM n FULL OUTER JOIN o ON n.txn_id = o.txn_id)
SELECT * FROM j WHERE change <> 'CHANGED' OR len(changed_columns) > 0
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT account_no, count(*) AS txns, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, max(txn_ts) AS last_txn_ts,
       (SELECT count(*) FROM dim_account d WHERE d.account_no = t.account_no) AS versions
FROM txn_landing t GROUP BY account_no
"""

TRANSACTION_TAGS_SQL = """
WITH p AS (SELECT txn_id, src_file, src_line, CASE WHEN json_valid(payload) THEN payload END AS j FROM txn_landing),
t AS (SELECT * EXCLUDE (j), CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.tags') = 'ARRAY'
                                 THEN json_extract(j, '$.tags[*]') ELSE [] END AS tags FROM p)
SELECT txn_id, src_file, src_line, CAST(i - 1 AS INTEGER) AS position,
       CASE WHEN json_type(tags[i]) = 'VARCHAR' THEN tags[i] ->> '$' END AS tag
FROM (SELECT *, unnest(generate_series(1, len(tags))) AS i FROM t WHERE len(tags) > 0)
UNION ALL SELECT txn_id, src_file, src_line, NULL, NULL FROM t WHERE len(tags) = 0
"""
