"""Type 2 maintenance from a stream of files, and reading adopted datasets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadwright.context import RunContext
from loadwright.plans.loads import scd1_load
from loadwright.sources import tables
from loadwright.sources.tables import ParquetTable

DIMENSION = ("account_sk long, account_no string, city string, hash_key string, active_ind string, "
             "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
BATCH = "account_no string, city string, extract_date date"


def test_an_adopted_dataset_keeps_its_partition_column(spark, work):
    rows = [(i, dt.date(2024, 1, 13 + i % 3)) for i in range(9)]
    spark.createDataFrame(rows, "id long, day date").write.partitionBy("day").parquet(f"{work}/source")
    table = ParquetTable.adopt(spark, f"{work}/table", f"{work}/source")
    assert table.read().filter(F.col("day").isNull()).count() == 0
    model = spark.createDataFrame([(100, dt.date(2024, 1, 15))], "id long, day date")
    scd1_load(table, model, RunContext.for_date("2024-01-15", "run"), date_col="day")
    assert sorted(map(tuple, table.read().select("id", "day").collect())) == sorted(
        [r for r in rows if r[1] != dt.date(2024, 1, 15)] + [(100, dt.date(2024, 1, 15))])


UPSERTS = "id long, city string, landed timestamp_ntz"


def _changed(table):
    return sorted(((r["id"], r["city"]) for r in table.read().filter("city != 'Bonn'").collect()), key=str)


def _counts(audit):
    return [tuple(r) for r in audit.read().orderBy("audit_sk").select("audit_sk", "invocation_id", "ins_rec_cnts", "del_rec_cnts").collect()]
