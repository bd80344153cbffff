import datetime as dt

import pytest

from loadwright.context import RunContext
from loadwright.plans.loads import AuditLog, LoadAborted, scd1_load, stage_to_stage
from loadwright.sources.tables import ParquetTable
from loadwright.operators.audit import AUDIT_SCHEMA
from tests.helpers import rows_of

SCHEMA = "id int, city string"
TARGET = [(1, "Oslo"), (2, "Rome"), (3, "Lima"), (4, None)]
BATCH = [(1, "Oslo"), (2, "Kyiv"), (4, "Baku"), (5, "Doha")]


def _setup(spark, work, rows, schema=SCHEMA):
    target = ParquetTable.from_frame(spark, f"{work}/t", spark.createDataFrame(rows, schema))
    audit = ParquetTable.create(spark, f"{work}/audit", spark.createDataFrame([], AUDIT_SCHEMA).schema)
    return target, audit


def test_full_refresh_gives_the_batch(spark, work):
    target, audit = _setup(spark, work, TARGET)
    ctx = RunContext.for_date("2024-01-15", "run-1")
    out = scd1_load(target, spark.createDataFrame(BATCH, SCHEMA), ctx, AuditLog(audit, "m", ctx),
                    full_refresh=True, snapshot=True, date_col="city")
    assert rows_of(target.read()) == sorted(BATCH, key=lambda t: tuple((x is None, str(x)) for x in t))
    assert out.counts == {"inserted": 4, "updated": 0, "deleted": 4}
    a = audit.read().first()
    assert (a["model_status"], a["audit_chk_fl"], a["ins_rec_cnts"], a["del_rec_cnts"], a["audit_sk"]) == \
        ("SUCCESS", "P", 4, 4, 1)


def test_failed_cast_leaves_the_target_and_one_aborted_row(spark, work):
    target, audit = _setup(spark, work, TARGET)
    ctx = RunContext.for_date("2024-01-15", "run-1")
    bad = spark.createDataFrame([("one", "Oslo")], "id string, city string")
    for load in (lambda log: scd1_load(target, bad, ctx, log, full_refresh=True), lambda log: stage_to_stage(target, bad, ctx, log)):
        before = audit.read().count()
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            load(AuditLog(audit, "m", ctx))
        assert target.read().count() == len(TARGET)
        assert [r["model_status"] for r in audit.read().collect()] == ["ABORTED"] * (before + 1)


def test_keyed_upsert_keeps_unmatched_rows(spark, work):
    target, audit = _setup(spark, work, TARGET)
    ctx = RunContext.for_date("2024-01-15", "run-1")
    out = scd1_load(target, spark.createDataFrame(BATCH, SCHEMA), ctx, None, snapshot=False, keys=["id"])
    assert sorted(tuple(r) for r in target.read().collect()) == sorted(BATCH + [(3, "Lima")])
    assert out.counts == {"inserted": 4, "updated": 0, "deleted": 3}
    # rerunning the same batch changes nothing
    scd1_load(target, spark.createDataFrame(BATCH, SCHEMA), ctx, None, snapshot=False, keys=["id"])
    assert sorted(tuple(r) for r in target.read().collect()) == sorted(BATCH + [(3, "Lima")])


def test_keyed_upsert_null_key_matches_null(spark, work):
    target, _ = _setup(spark, work, [(None, "x"), (1, "y")])
    ctx = RunContext.for_date("2024-01-15", "run-1")
    scd1_load(target, spark.createDataFrame([(None, "z"), (None, "z")], SCHEMA), ctx, None, snapshot=False, keys=["id"])
    assert sorted((tuple(r) for r in target.read().collect()), key=str) == sorted(
        [(1, "y"), (None, "z"), (None, "z")], key=str)


SNAP = "id int, d date"


def test_snapshot_empty_batch_clears_the_date(spark, work):
    day = dt.date(2024, 1, 15)
    rows = [(1, day), (2, dt.date(2024, 1, 14)), (3, None), (4, day)]
    target, _ = _setup(spark, work, rows, SNAP)
    ctx = RunContext.for_date(day, "run-1")
    out = scd1_load(target, spark.createDataFrame([], SNAP), ctx, None, snapshot=True, date_col="d")
    assert sorted(r["id"] for r in target.read().collect()) == [2, 3]
    assert out.counts["deleted"] == 2 and out.counts["inserted"] == 0


def test_snapshot_rejects_off_date_rows_unless_allowed(spark, work):
    day = dt.date(2024, 1, 15)
    target, audit = _setup(spark, work, [(1, day)], SNAP)
    ctx = RunContext.for_date(day, "run-1")
    batch = spark.createDataFrame([(5, day), (6, dt.date(2024, 1, 1))], SNAP)
    before = target.version().number
    with pytest.raises(LoadAborted):
        scd1_load(target, batch, ctx, AuditLog(audit, "m", ctx), snapshot=True, date_col="d")
    assert target.version().number == before
    assert audit.read().first()["model_status"] == "ABORTED"
    scd1_load(target, batch, ctx, None, snapshot=True, date_col="d", allow_other_dates=True)
    assert sorted(r["id"] for r in target.read().collect()) == [5, 6]


def test_second_snapshot_load_touches_only_its_date(spark, work):
    d1, d2 = dt.date(2024, 1, 14), dt.date(2024, 1, 15)
    target, _ = _setup(spark, work, [(1, d1), (2, d2), (3, None)], SNAP)
    scd1_load(target, spark.createDataFrame([(4, d2)], SNAP), RunContext.for_date(d2, "r1"), None,
              snapshot=True, date_col="d")
    by, first = target.split()
    out = scd1_load(target, spark.createDataFrame([(5, d1), (6, d1)], SNAP), RunContext.for_date(d1, "r2"), None,
                    snapshot=True, date_col="d")
    by, second = target.split()
    assert by == "d" and second["2024-01-15"] == first["2024-01-15"]
    assert second["__HIVE_DEFAULT_PARTITION__"] == first["__HIVE_DEFAULT_PARTITION__"]
    assert second["2024-01-14"] != first["2024-01-14"]
    assert sorted(r["id"] for r in target.read().collect()) == [3, 4, 5, 6]
    assert out.counts == {"inserted": 2, "updated": 0, "deleted": 1}
