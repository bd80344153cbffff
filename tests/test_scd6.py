import datetime as dt

from loadwright.context import RunContext
from loadwright.plans.loads import scd6_load
from loadwright.sources.tables import ParquetTable

DIM = ("account_sk bigint, id int, city string, hash_key string, active_ind string, "
       "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")


def test_current_and_previous_values(spark, work):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15)
    rows = [(1, 1, "Oslo", None, "Y", t0, None), (2, 2, "Rome", None, "Y", t0, None)]
    target = ParquetTable.from_frame(spark, f"{work}/dim", spark.createDataFrame(rows, DIM))
    ctx = RunContext.for_date("2024-01-15", "run-1", as_of=t1)
    scd6_load(target, spark.createDataFrame([(1, "Oslo"), (2, "Kyiv")], "id int, city string"), ["id"], ["city"], ctx)
    got = {r["account_sk"]: (r["id"], r["city"], r["current_city"], r["previous_city"]) for r in target.read().collect()}
    assert got == {1: (1, "Oslo", "Oslo", None), 2: (2, "Rome", "Kyiv", None), 3: (2, "Kyiv", "Kyiv", "Rome")}
