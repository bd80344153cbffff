"""The retail-payments warehouse these jobs maintain.

Tables (Parquet, one dataset per name under a warehouse folder):
``stage_listing`` and ``load_ledger`` describe the landing stage and
earlier file loads; ``txn_landing`` holds transaction rows copied from
landed files; ``account_extract`` is the daily account master extract;
``dim_account`` (Type 2) and ``account_type3`` (Type 3) are the account
dimensions; ``txn_history`` is the integration and daily snapshot table
for transactions; ``etl_audit`` is the audit log.

Jobs read these tables in place and never modify them. A job that loads
a table works on a :class:`Workspace`: its targets start as the given
tables (read in place, no copy) and each load publishes new versions
under a fresh folder in the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.context import RunContext
from loadwright.plans.loads import AuditLog
from loadwright.session import new_work_dir
from loadwright.sources.tables import ParquetTable

RUN_DATE = dt.date(2024, 1, 15)
RUN_AS_OF = dt.datetime(2024, 1, 15, 0, 0, 0)
RUN_ID = "run-1"
PROJECT_ZONE = "America/Chicago"

ACCOUNT_KEYS = ["account_no"]
# Business columns of the account dimension, in table order.
ACCOUNT_COLUMNS = ["account_no", "account_name", "city", "country_code", "segment", "credit_limit",
                   "email", "opened_on"]
ACCOUNT_CONTROLS = ["account_sk", "hash_key", "active_ind", "valid_from_ts", "valid_to_ts"]

# The Type 3 account table: model columns, tracked history (oldest first), hash columns.
TYPE3_COLUMNS = ["account_no", "account_name", "country_code", "segment", "city", "credit_limit"]
TYPE3_HISTORY = {"segment": ["segment_h1", "segment_h2"], "city": ["city_h1", "city_h2"]}
TYPE3_DEPTH = 2

# Business columns of the transaction history table, in table order.
TXN_COLUMNS = ["txn_id", "account_no", "txn_ts", "txn_date", "amount", "currency", "channel",
               "status", "nation_key"]
# Landed transaction columns a staging load carries, in landing table order.
TXN_STAGE_COLUMNS = ["txn_id", "src_file", "account_no", "txn_ts", "txn_date", "amount", "currency",
                     "channel", "status", "nation_key", "merchant_ref", "payload"]
# Columns of a landed transaction file (everything but file, line and copy time).
TXN_FILE_SCHEMA = ("txn_id bigint, account_no string, txn_ts timestamp_ntz, txn_date date, "
                   "amount decimal(18,2), currency string, channel string, status string, "
                   "nation_key int, merchant_ref string, payload string")

# Columns of an account extract file.
ACCOUNT_FILE_SCHEMA = ("account_no string, extract_date date, account_name string, city string, country_code string, "
                       "segment string, credit_limit decimal(18,2), email string, opened_on date")

WAREHOUSE_TABLES = ["stage_listing", "load_ledger", "txn_landing", "account_extract", "dim_account",
                    "account_type3", "txn_history", "etl_audit"]


def table_path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def run_context(odate: dt.date = RUN_DATE, invocation_id: str = RUN_ID) -> RunContext:
    return RunContext.for_date(odate, invocation_id)


def account_batch(extract: DataFrame, day: dt.date | str) -> DataFrame:
    """The day's extract as a Type 2 batch (business columns, repeats kept)."""
    return extract.filter(F.col("extract_date") == F.lit(day).cast("date")).select(*ACCOUNT_COLUMNS)


def type3_batch(extract: DataFrame, day: dt.date | str) -> DataFrame:
    return extract.filter(F.col("extract_date") == F.lit(day).cast("date")).select(*TYPE3_COLUMNS)


def extract_dates(extract: DataFrame) -> list[dt.date]:
    """Distinct extract dates, ascending (a handful of values)."""
    return [r[0] for r in extract.select("extract_date").distinct().orderBy("extract_date").collect()]


class Workspace:
    """Load targets for one job run, starting from the warehouse tables."""

    def __init__(self, spark: SparkSession, sf_dir: str, purpose: str):
        self.spark, self.sf_dir = spark, sf_dir
        self.root = new_work_dir(spark, purpose)

    def adopt(self, name: str) -> ParquetTable:
        return ParquetTable.adopt(self.spark, f"{self.root}/{name}", table_path(self.sf_dir, name))

    def empty(self, name: str, schema) -> ParquetTable:
        if isinstance(schema, str):
            schema = self.spark.createDataFrame([], schema).schema
        return ParquetTable.create(self.spark, f"{self.root}/{name}", schema)

    def audit(self, model_name: str, ctx: RunContext, table: ParquetTable | None = None) -> AuditLog:
        return AuditLog(table or self.adopt("etl_audit"), model_name, ctx)
