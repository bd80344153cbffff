import datetime as dt

import pytest

from loadwright.context import RunContext
from loadwright.operators.audit import AUDIT_SCHEMA
from loadwright.plans.loads import AuditLog, LoadAborted, scd2_load
from loadwright.sources.tables import ParquetTable

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 1, 15)
DIM = ("account_sk bigint, id int, city string, hash_key string, active_ind string, "
       "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
START = [(1, 1, "Oslo"), (2, 2, "Rome"), (3, 3, "Lima"), (4, 4, None)]
BATCH = [(1, "Oslo"), (2, "Kyiv"), (4, "Baku"), (5, "Doha")]


def _target(spark, work):
    rows = [(sk, i, c, None, "Y", T0, None) for sk, i, c in START]
    target = ParquetTable.from_frame(spark, f"{work}/dim", spark.createDataFrame(rows, DIM))
    audit = ParquetTable.create(spark, f"{work}/audit", spark.createDataFrame([], AUDIT_SCHEMA).schema)
    return target, audit


def _state(target):
    return sorted((r["account_sk"], r["id"], r["city"], r["active_ind"], r["valid_from_ts"], r["valid_to_ts"])
                  for r in target.read().collect())


def _ctx():
    return RunContext.for_date("2024-01-15", "run-1", as_of=T1)


@pytest.mark.parametrize("full", [False, True])
def test_golden_type2(spark, work, full):
    target, audit = _target(spark, work)
    out = scd2_load(target, spark.createDataFrame(BATCH, "id int, city string"), ["id"], _ctx(),
                    AuditLog(audit, "dim", _ctx()), full=full)
    lima = (3, 3, "Lima", "N", T0, T1) if full else (3, 3, "Lima", "Y", T0, None)
    assert _state(target) == [
        (1, 1, "Oslo", "Y", T0, None), (2, 2, "Rome", "N", T0, T1), lima, (4, 4, None, "N", T0, T1),
        (5, 2, "Kyiv", "Y", T1, None), (6, 4, "Baku", "Y", T1, None), (7, 5, "Doha", "Y", T1, None)]
    assert out.counts == {"inserted": 3, "updated": 2, "deleted": 1 if full else 0}
    a = audit.read().first()
    assert (a["model_status"], a["ins_rec_cnts"], a["upd_rec_cnts"], a["del_rec_cnts"]) == \
        ("SUCCESS", 3, 2, 1 if full else 0)


def test_rerun_changes_nothing(spark, work):
    target, _ = _target(spark, work)
    batch = spark.createDataFrame(BATCH, "id int, city string")
    scd2_load(target, batch, ["id"], _ctx(), full=True)
    first = _state(target)
    out = scd2_load(target, batch, ["id"], _ctx(), full=True)
    assert _state(target) == first
    assert out.counts == {"inserted": 0, "updated": 0, "deleted": 0}


def test_new_hash_covers_business_columns(spark, work):
    target, _ = _target(spark, work)
    scd2_load(target, spark.createDataFrame(BATCH, "id int, city string"), ["id"], _ctx())
    doha = target.read().filter("id = 5").first()
    assert doha["hash_key"] == spark.sql("select md5('1:54:Doha')").first()[0]


def test_conflicting_batch_key_is_rejected_and_left_alone(spark, work):
    target, _ = _target(spark, work)
    quarantine = ParquetTable.create(spark, f"{work}/q", spark.createDataFrame(
        [], "id int, city string, odate date, invocation_id string").schema)
    batch = spark.createDataFrame([(2, "Kyiv"), (2, "Pisa"), (1, "Oslo"), (1, "Oslo")], "id int, city string")
    out = scd2_load(target, batch, ["id"], _ctx(), full=True, quarantine=quarantine)
    state = {(r[0], r[3]) for r in _state(target)}
    assert (2, "Y") in state            # rejected key untouched, even in a full load
    assert out.counts == {"inserted": 0, "updated": 0, "deleted": 2}
    assert sorted(r["city"] for r in quarantine.read().collect()) == ["Kyiv", "Pisa"]


def test_empty_full_load_aborts_unless_forced(spark, work):
    target, audit = _target(spark, work)
    empty = spark.createDataFrame([], "id int, city string")
    before = _state(target)
    with pytest.raises(LoadAborted):
        scd2_load(target, empty, ["id"], _ctx(), AuditLog(audit, "dim", _ctx()), full=True)
    assert _state(target) == before
    assert audit.read().first()["model_status"] == "ABORTED"
    out = scd2_load(target, empty, ["id"], _ctx(), AuditLog(audit, "dim", _ctx()), full=True, force=True)
    assert out.counts["deleted"] == 4
    assert all(r[3] == "N" for r in _state(target))
    assert sorted(r["audit_sk"] for r in audit.read().collect()) == [1, 2]


def test_null_change_is_detected(spark, work):
    target, _ = _target(spark, work)
    out = scd2_load(target, spark.createDataFrame([(4, None), (1, None)], "id int, city string"), ["id"], _ctx())
    assert out.counts == {"inserted": 1, "updated": 1, "deleted": 0}


def test_batch_column_missing_from_target_aborts(spark, work):
    target, _ = _target(spark, work)
    with pytest.raises(LoadAborted):
        scd2_load(target, spark.createDataFrame([(1, "x", 3)], "id int, city string, extra int"), ["id"], _ctx())


def test_second_load_reuses_closed_folders(spark, work):
    target, _ = _target(spark, work)
    scd2_load(target, spark.createDataFrame(BATCH, "id int, city string"), ["id"], _ctx(), full=True)
    closed_before = set(target.split()[1]["N"])
    t2 = dt.datetime(2024, 1, 16)
    ctx2 = RunContext.for_date("2024-01-16", "run-2", as_of=t2)
    out = scd2_load(target, spark.createDataFrame([(2, "Kyiv"), (5, "Doha"), (6, "Nice")], "id int, city string"),
                    ["id"], ctx2, full=True)
    by, folders = target.split()
    assert by == "active_ind" and closed_before <= set(folders["N"])
    assert out.counts == {"inserted": 1, "updated": 0, "deleted": 2}
    assert _state(target) == [
        (1, 1, "Oslo", "N", T0, t2), (2, 2, "Rome", "N", T0, T1), (3, 3, "Lima", "N", T0, T1),
        (4, 4, None, "N", T0, T1), (5, 2, "Kyiv", "Y", T1, None), (6, 4, "Baku", "N", T1, t2),
        (7, 5, "Doha", "Y", T1, None), (8, 6, "Nice", "Y", t2, None)]


def test_staged_model_is_evaluated_once(spark, work):
    from loadwright.plans.loads import stage_query

    acc = spark.sparkContext.accumulator(0)

    def count_rows(rows):
        for r in rows:
            acc.add(1)
            yield r

    model = spark.createDataFrame(BATCH, "id int, city string").rdd.mapPartitions(count_rows).toDF("id int, city string")
    staged = stage_query(model, "test")
    target, _ = _target(spark, work)
    scd2_load(target, staged, ["id"], _ctx(), full=True)
    assert acc.value == len(BATCH)
