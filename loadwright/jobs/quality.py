"""Hashing and data-quality jobs over the account extract and other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.hashing import with_key_value_hashes, with_row_hash
from loadwright.jobs import sql_text as sql
from loadwright.jobs.warehouse import (ACCOUNT_COLUMNS, ACCOUNT_KEYS, RUN_DATE, WAREHOUSE_TABLES,
                                       read_table)
from loadwright.operators import checks, profiling

# Key column names a load is configured with; the padded and unknown ones must be reported absent.
CONFIGURED_KEYS = ["account_no", "extract_date", "ACCOUNT_NO", "account_no ", "account_id"]


def _extract(spark, sf_dir) -> DataFrame:
    return read_table(spark, sf_dir, "account_extract")


def row_hash_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_row_hash(_extract(spark, sf_dir), "row_hash", encoding="safe")


def row_hash_plain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_row_hash(_extract(spark, sf_dir), "row_hash", encoding="plain")


def key_value_hashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    day = _extract(spark, sf_dir).filter(F.col("extract_date") == F.lit(RUN_DATE)).select(*ACCOUNT_COLUMNS)
    tracked = [c for c in ACCOUNT_COLUMNS if c not in ACCOUNT_KEYS]
    return with_key_value_hashes(day, ACCOUNT_KEYS, tracked)


def hash_collision_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profiling.hash_collisions(read_table(spark, sf_dir, "lineitem"), "l_partkey", "l_suppkey")


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.duplicate_keys(_extract(spark, sf_dir), ["account_no", "extract_date"])


def reconcile_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The day's extract against its own distinct rows: the number of extra repeats."""
    source = _extract(spark, sf_dir).filter(F.col("extract_date") == F.lit(RUN_DATE)).select(*ACCOUNT_COLUMNS)
    return checks.reconcile_contents(source, source.distinct(), ACCOUNT_COLUMNS)


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.row_counts(spark, {name: read_table(spark, sf_dir, name) for name in WAREHOUSE_TABLES})


def key_columns_exist(spark: SparkSession, sf_dir: str) -> DataFrame:
    return checks.key_columns_exist(spark, _extract(spark, sf_dir).schema, CONFIGURED_KEYS)


# ---- expected-result SQL --------------------------------------------------------

_EXTRACT = ["account_no", "extract_date", "account_name", "city", "country_code", "segment", "credit_limit",
            "email", "opened_on", "src_file"]
_VALUES = [c for c in ACCOUNT_COLUMNS if c not in ACCOUNT_KEYS]

ROW_HASH_SAFE_SQL = f"SELECT *, {sql.safe_hash(_EXTRACT)} AS row_hash FROM account_extract"
ROW_HASH_PLAIN_SQL = f"SELECT *, {sql.plain_hash(_EXTRACT)} AS row_hash FROM account_extract"

KEY_VALUE_HASHES_SQL = f"""
SELECT {", ".join(ACCOUNT_COLUMNS)}, {sql.safe_hash(ACCOUNT_KEYS)} AS key_hash_key,
       {sql.safe_hash(_VALUES)} AS value_hash_key
FROM account_extract WHERE extract_date = DATE '2024-01-15'
"""

HASH_COLLISION_REPORT_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT l_partkey, l_suppkey FROM lineitem)) AS distinct_pairs,
       count(DISTINCT {sql.plain_hash(["l_partkey", "l_suppkey"])[4:-1]}) AS plain_texts,
       count(DISTINCT {sql.safe_text(["l_partkey", "l_suppkey"])}) AS safe_texts
FROM lineitem
"""

DUPLICATE_KEYS_SQL = """
SELECT account_no, extract_date, count(*) AS rows FROM account_extract
GROUP BY account_no, extract_date HAVING count(*) > 1
"""

RECONCILE_CONTENTS_SQL = f"""
SELECT (SELECT count(*) FROM account_extract WHERE extract_date = DATE '2024-01-15')
     - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(ACCOUNT_COLUMNS)} FROM account_extract
                              WHERE extract_date = DATE '2024-01-15')) AS mismatches
"""

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in WAREHOUSE_TABLES)

KEY_COLUMNS_EXIST_SQL = """
SELECT * FROM (VALUES (1, 'account_no', TRUE), (2, 'extract_date', TRUE), (3, 'ACCOUNT_NO', TRUE),
                      (4, 'account_no ', FALSE), (5, 'account_id', FALSE)) AS t(position, column_name, present)
"""
