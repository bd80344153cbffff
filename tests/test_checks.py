import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.operators import checks


def test_repeat_row_is_one_mismatch(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    tgt = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert checks.reconcile_contents(src, tgt).first()["mismatches"] == 1
    r = checks.reconcile_both_ways(src, tgt, ["k", "v"]).first()
    assert (r["missing_in_target"], r["missing_in_source"]) == (1, 0)


def test_orphans_include_null_children(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "c int")
    parent = spark.createDataFrame([(1,)], "p int")
    assert checks.orphan_count(child, parent, "c", "p").first()["orphans"] == 3


def test_stored_hash_null_is_one_value(spark):
    src = spark.createDataFrame([(None,), (None,), ("x",)], "hash_key string")
    tgt = spark.createDataFrame([(None,), ("x",), ("y",)], "hash_key string")
    assert checks.reconcile_stored_hashes(src, tgt).first()["mismatches"] == 2


def test_duplicate_keys_null_is_a_value(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("A", 1)], "k string, d int")
    assert sorted(tuple(r) for r in checks.duplicate_keys(df, ["k", "d"]).collect()) == [(None, 1, 2)]


def test_schema_drift_and_key_columns(spark):
    model = spark.createDataFrame([], "a int, B int, c int").schema
    target = spark.createDataFrame([], "A int, b int, d int, sk bigint").schema
    drift = sorted(tuple(r) for r in checks.schema_drift(spark, model, target, ["sk"]).collect())
    assert drift == [("c", "target"), ("d", "model")]
    keys = [tuple(r) for r in checks.key_columns_exist(spark, model, ["a", "A", "a ", "z"]).orderBy("position").collect()]
    assert keys == [(1, "a", True), (2, "A", True), (3, "a ", False), (4, "z", False)]


def _brute_overlaps(ranges):
    live = [(f, t) for f, t in ranges if t is None or t > f]
    n = 0
    for (f1, t1), (f2, t2) in itertools.combinations(live, 2):
        end1 = t1 if t1 is not None else 10 ** 9
        end2 = t2 if t2 is not None else 10 ** 9
        if f1 < end2 and f2 < end1:
            n += 1
    return n


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 25))), max_size=8))
def test_overlap_sweep_matches_pair_count(spark, ranges):
    base = dt.datetime(2024, 1, 1)
    rows = [("k", i, "Y" if t is None else "N", base + dt.timedelta(days=f),
             None if t is None else base + dt.timedelta(days=t)) for i, (f, t) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "account_no string, account_sk int, active_ind string, "
                                     "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
    got = {r["rule"]: r["violations"] for r in checks.scd2_history_integrity(df, ["account_no"]).collect()}
    assert got.get("overlap", 0) == _brute_overlaps(ranges)
    assert got.get("empty_range", 0) == sum(1 for f, t in ranges if t is not None and t <= f)
    assert got.get("multiple_active", 0) == max(0, sum(1 for _, t in ranges if t is None) - 1)
