import datetime as dt
import random

import pytest

from loadwright.operators.lookup import version_lookup

D = dt.datetime(2024, 1, 1)


def _brute(facts, dims):
    out = []
    for fid, key, ts in facts:
        best = None
        for sk, k, vf, vt in dims:
            if key is not None and k == key and ts is not None and vf <= ts and (vt is None or ts < vt):
                if best is None or (vf, sk) > (best[1], best[0]):
                    best = (sk, vf)
        out.append((fid, key, ts, None if best is None else best[0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast_max_rows", [2_000_000, 0])
def test_lookup_matches_brute_force_with_a_hot_key(spark, broadcast_max_rows):
    rnd = random.Random(7)
    dims = [(1, "hot", D, D + dt.timedelta(days=10)), (2, "hot", D + dt.timedelta(days=10), None),
            (3, "a", D, None), (4, "a", D + dt.timedelta(days=5), None),      # two open versions
            (5, "b", D, D + dt.timedelta(days=20)), (6, "b", D + dt.timedelta(days=3), D + dt.timedelta(days=4)),
            (7, "c", D + dt.timedelta(days=2), D + dt.timedelta(days=2))]     # empty range
    facts = []
    for i in range(600):
        key = "hot" if i % 3 else rnd.choice(["a", "b", "c", "zz", None])
        ts = None if i % 97 == 0 else D + dt.timedelta(hours=rnd.randint(-24, 24 * 25))
        facts.append((i, key, ts))
    facts += [facts[0], facts[1]]  # repeated rows are kept
    fdf = spark.createDataFrame(facts, "fid int, account_no string, txn_ts timestamp_ntz")
    ddf = spark.createDataFrame(dims, "account_sk bigint, account_no string, valid_from_ts timestamp_ntz, "
                                      "valid_to_ts timestamp_ntz")
    got = version_lookup(fdf, ddf, "account_no", "txn_ts", broadcast_max_rows=broadcast_max_rows, salts=4)
    rows = sorted(((r["fid"], r["account_no"], r["txn_ts"], r["account_sk"]) for r in got.collect()), key=str)
    assert rows == _brute(facts, dims)
