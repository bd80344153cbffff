from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.operators.keys import assign_dense_keys, max_key


def test_empty_target_then_max_ten(spark):
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = sorted((r["k"], r["sk"]) for r in assign_dense_keys(new, ["k"], 0, "sk").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3)]
    got = sorted((r["k"], r["sk"]) for r in assign_dense_keys(new, ["k"], 10, "sk").collect())
    assert got == [("a", 11), ("b", 12), ("c", 13)]


def test_null_first_and_code_point_order(spark):
    new = spark.createDataFrame([("b",), (None,), ("B",), ("ä",), (" a",)], "k string")
    got = [r["k"] for r in assign_dense_keys(new, ["k"], 0, "sk").orderBy("sk").collect()]
    assert got == [None, " a", "B", "b", "ä"]


def test_max_key_of_empty_table(spark):
    assert max_key(spark.createDataFrame([], "sk bigint"), "sk") == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10_000), unique=True, max_size=300),
       st.integers(min_value=0, max_value=1_000))
def test_keys_dense_unique_and_ordered(spark, values, start):
    new = spark.createDataFrame([(v,) for v in values], "k int").repartition(5)
    out = assign_dense_keys(new, ["k"], start, "sk").collect()
    pairs = sorted((r["k"], r["sk"]) for r in out)
    assert [sk for _, sk in pairs] == list(range(start + 1, start + 1 + len(values)))
