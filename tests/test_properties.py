"""Properties of Type 2 loads over random histories and batches."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.context import RunContext
from loadwright.plans.loads import scd2_load
from loadwright.session import new_work_dir
from loadwright.sources.tables import ParquetTable

DIM = ("account_sk bigint, id int, city string, hash_key string, active_ind string, "
       "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
CITIES = st.one_of(st.none(), st.sampled_from(["Oslo", "Rome", "Lima", "oslo", " Oslo"]))
batches = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 12)), CITIES), max_size=14)


def _clean_dim(spark, root, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(i + 1, k, c, None, "Y", t0, None) for i, (k, c) in enumerate(rows)]
    return ParquetTable.from_frame(spark, root, spark.createDataFrame(data, DIM))


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(st.integers(0, 12), CITIES, max_size=10), batches, st.booleans())
def test_type2_invariants(spark, start, batch_rows, full):
    root = new_work_dir(spark, "prop")
    target = _clean_dim(spark, f"{root}/dim", list(start.items()))
    ctx = RunContext.for_date("2024-01-15", "p", as_of=dt.datetime(2024, 1, 15))
    batch = spark.createDataFrame(batch_rows, "id int, city string")
    if full and not batch_rows:
        return
    out = scd2_load(target, batch, ["id"], ctx, full=full)
    rows = [r.asDict() for r in target.read().collect()]
    # surrogate keys unique and dense
    sks = sorted(r["account_sk"] for r in rows)
    assert sks == list(range(1, len(rows) + 1))
    # at most one active version per key, validity consistent
    active = [r for r in rows if r["active_ind"] == "Y"]
    assert len({r["id"] for r in active}) == len(active)
    assert all((r["active_ind"] == "Y") == (r["valid_to_ts"] is None) for r in rows)
    # accepted batch rows are exactly the active versions of their keys
    by_key: dict = {}
    for k, c in batch_rows:
        by_key.setdefault(k, set()).add(c)
    accepted = {k: next(iter(cs)) for k, cs in by_key.items() if len(cs) == 1}
    for k, c in accepted.items():
        assert [(r["id"], r["city"]) for r in active if r["id"] == k] == [(k, c)]
    if full:
        assert {r["id"] for r in active} <= set(by_key)
    # reloading the same batch changes nothing
    before = sorted(tuple(sorted(r.items(), key=str)) for r in rows)
    again = scd2_load(target, batch, ["id"], ctx, full=full)
    after = sorted(tuple(sorted(r.asDict().items(), key=str)) for r in target.read().collect())
    assert after == before and again.counts == {"inserted": 0, "updated": 0, "deleted": 0}
    assert out.counts["inserted"] == len(rows) - len(start)
