import datetime as dt

import pytest

from loadwright.context import RunContext
from loadwright.plans.loads import scd3_load
from loadwright.sources.tables import ParquetTable

SCHEMA = ("account_sk bigint, id int, city string, city_h1 string, city_h2 string, seg string, seg_h1 string, "
          "seg_h2 string, update_date date, hash_key string")
HISTORY = {"city": ["city_h1", "city_h2"]}


def _load(target, spark, day, rows, history=HISTORY, cols="id int, city string"):
    ctx = RunContext.for_date(day, f"run-{day}")
    return scd3_load(target, spark.createDataFrame(rows, cols), ["id"], history, 2,
                     ["id", "city"], ctx)


def test_golden_sequence_with_repeat(spark, work):
    target = ParquetTable.create(spark, f"{work}/t3", spark.createDataFrame([], SCHEMA).schema)
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    expected = [("Oslo", None, None, days[0]), ("Rome", "Oslo", None, days[1]), ("Rome", "Oslo", None, days[1]),
                ("Lima", "Rome", "Oslo", days[3]), ("Kyiv", "Lima", "Rome", days[4])]
    for day, city, exp in zip(days, ["Oslo", "Rome", "Rome", "Lima", "Kyiv"], expected):
        _load(target, spark, day, [(1, city)])
        r = target.read().first()
        assert (r["city"], r["city_h2"], r["city_h1"], r["update_date"]) == exp
        assert r["account_sk"] == 1
    assert target.read().count() == 1


def test_columns_shift_independently(spark, work):
    rows = [(1, 1, "Oslo", "a1", "a2", "S", "s1", "s2", dt.date(2023, 1, 1), "h")]
    target = ParquetTable.from_frame(spark, f"{work}/t3", spark.createDataFrame(rows, SCHEMA))
    history = {"city": ["city_h1", "city_h2"], "seg": ["seg_h1", "seg_h2"]}
    ctx = RunContext.for_date("2024-01-15", "run-1")
    out = scd3_load(target, spark.createDataFrame([(1, "Rome", "S")], "id int, city string, seg string"), ["id"],
                    history, 2, ["id", "city", "seg"], ctx)
    r = target.read().first()
    assert (r["city"], r["city_h2"], r["city_h1"]) == ("Rome", "Oslo", "a2")
    assert (r["seg"], r["seg_h2"], r["seg_h1"]) == ("S", "s2", "s1")
    assert r["update_date"] == dt.date(2024, 1, 15) and r["hash_key"] != "h"
    assert out.counts == {"inserted": 0, "updated": 1, "deleted": 0}


def test_change_to_null_shifts(spark, work):
    rows = [(1, 1, "Oslo", None, None, "S", None, None, dt.date(2023, 1, 1), "h")]
    target = ParquetTable.from_frame(spark, f"{work}/t3", spark.createDataFrame(rows, SCHEMA))
    _load(target, spark, dt.date(2024, 1, 15), [(1, None)])
    r = target.read().first()
    assert (r["city"], r["city_h2"]) == (None, "Oslo")


def test_history_columns_added_during_load(spark, work):
    rows = [(1, 1, "Oslo", None, None, "S", None, None, dt.date(2023, 1, 1), "h")]
    target = ParquetTable.from_frame(spark, f"{work}/t3", spark.createDataFrame(rows, SCHEMA))
    history = {"city": ["city_h1", "city_h2"], "seg": ["seg_new_h1", "seg_new_h2"]}
    ctx = RunContext.for_date("2024-01-15", "run-1")
    scd3_load(target, spark.createDataFrame([(1, "Oslo", "T")], "id int, city string, seg string"), ["id"],
              history, 2, ["id", "city", "seg"], ctx, add_missing_history=True)
    r = target.read().first()
    assert target.read().columns[-2:] == ["seg_new_h1", "seg_new_h2"]
    assert (r["seg"], r["seg_new_h2"], r["seg_new_h1"]) == ("T", "S", None)


def test_wrong_history_depth_is_an_error(spark, work):
    target = ParquetTable.create(spark, f"{work}/t3", spark.createDataFrame([], SCHEMA).schema)
    with pytest.raises(ValueError):
        _load(target, spark, dt.date(2024, 1, 1), [(1, "Oslo")], history={"city": ["city_h1"]})
