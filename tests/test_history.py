"""Versions built in one pass, loads taken back, Type 6 tables, duplicate checks and failed quarantines."""

import datetime as dt
import random

import pytest

from loadwright.context import RunContext
from loadwright.operators.audit import AUDIT_SCHEMA
from loadwright.plans.history import scd2_build_load, scd2_late_load, scd2_repair_load, scd2_undo_load
from loadwright.plans.loads import AuditLog, LoadAborted, scd2_load, scd3_load, scd6_load
from loadwright.plans.replay import replay_scd2
from loadwright.sources.tables import ParquetTable
from tests.helpers import rows_of

DIM = ("account_sk bigint, id int, city string, hash_key string, active_ind string, "
       "valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 4, 5, 9)]


def _table(spark, path, schema):
    return ParquetTable.create(spark, path, spark.createDataFrame([], schema).schema)


def _extracts(spark, seed, n_keys=60, gaps=True):
    """Made-up extracts in which keys stay away, change, come back and conflict."""
    rng, rows = random.Random(seed), []
    for day in DAYS:
        for key in [None, *range(n_keys)]:
            if gaps and rng.random() < 0.25:
                continue
            cities = rng.sample(["Oslo", "Rome", None], 2 if rng.random() < 0.2 else 1)
            rows += [(day, key, city) for city in cities for _ in range(rng.randint(1, 2))]
    return spark.createDataFrame(rows, "extract_date date, id int, city string")


def _ctx(day, run="run-1"):
    return RunContext.for_date(day, run)


def _audit(spark, work):
    return _table(spark, f"{work}/audit", AUDIT_SCHEMA)


def test_build_equals_full_loads_in_date_order(spark, work):
    extracts, log = _extracts(spark, 1), _audit(spark, work)
    built, replayed = _table(spark, f"{work}/built", DIM), _table(spark, f"{work}/replayed", DIM)
    rejects = _table(spark, f"{work}/q", "id int, city string, odate date, invocation_id string")
    other = _table(spark, f"{work}/q2", "id int, city string, odate date, invocation_id string")
    out = scd2_build_load(built, extracts, "extract_date", ["id"], _ctx(DAYS[-1]), AuditLog(log, "dim", _ctx(DAYS[-1])), rejects)
    replay_scd2(replayed, extracts, DAYS, ["id"], log, "dim", quarantine=other, full=True)
    assert rows_of(built.read()) == rows_of(replayed.read())
    assert out.counts["inserted"] == built.read().count() > 100
    assert rows_of(rejects.read().drop("invocation_id")) == rows_of(other.read().drop("invocation_id"))
    with pytest.raises(LoadAborted):
        scd2_build_load(built, extracts, "extract_date", ["id"], _ctx(DAYS[-1]))
    # a table built this way takes the next load
    scd2_load(built, extracts.filter("extract_date = '2024-01-04'").select("id", "city"), ["id"], _ctx("2024-02-01"), full=True)


def test_undo_gives_the_table_before_and_the_load_can_be_repeated(spark, work):
    extracts, log = _extracts(spark, 2), _audit(spark, work)
    target = _table(spark, f"{work}/dim", DIM)
    replay_scd2(target, extracts, DAYS[:-1], ["id"], log, "dim", full=True)
    before, version = rows_of(target.read()), target.version().number
    last = extracts.filter("extract_date = '2024-01-09'").select("id", "city")
    scd2_load(target, last, ["id"], _ctx(DAYS[-1]), full=True)
    after = rows_of(target.read())
    with pytest.raises(LoadAborted):
        scd2_undo_load(target, _ctx(DAYS[-2]), AuditLog(log, "dim", _ctx(DAYS[-2])))
    assert rows_of(target.read()) == after != before
    out = scd2_undo_load(target, _ctx(DAYS[-1]), AuditLog(log, "dim", _ctx(DAYS[-1])))
    assert rows_of(target.read()) == before == rows_of(target.read(version))
    row = log.read().orderBy("audit_sk", ascending=False).first()
    assert (row["model_status"], row["ins_rec_cnts"], row["upd_rec_cnts"], row["del_rec_cnts"]) == \
        ("SUCCESS", 0, out.counts["updated"], out.counts["deleted"]) and out.counts["deleted"] > 0
    scd2_load(target, last, ["id"], _ctx(DAYS[-1]), full=True)
    assert rows_of(target.read()) == after


def test_undo_of_a_table_loaded_elsewhere(spark, work):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 9)
    rows = [(1, 1, "Oslo", None, "N", old, new), (2, 1, "Rome", None, "Y", new, None), (3, 2, None, None, "Y", old, None)]
    target = ParquetTable.from_frame(spark, f"{work}/dim", spark.createDataFrame(rows, DIM))
    with pytest.raises(LoadAborted):
        scd2_undo_load(target, _ctx("2024-01-01"))
    scd2_undo_load(target, _ctx("2024-01-09"))
    assert rows_of(target.read()) == rows_of(spark.createDataFrame(
        [(1, 1, "Oslo", None, "Y", old, None), (3, 2, None, None, "Y", old, None)], DIM))


def test_type6_versions_equal_plain_full_loads(spark, work):
    extracts, log = _extracts(spark, 3, 25), _audit(spark, work)
    plain, wide = _table(spark, f"{work}/plain", DIM), _table(spark, f"{work}/wide", DIM)
    replay_scd2(plain, extracts, DAYS, ["id"], log, "dim", full=True)
    for day in DAYS:
        batch = extracts.filter(f"extract_date = '{day}'").select("id", "city")
        if day == DAYS[-1]:  # a plain load on the table keeps it one of Type 6
            scd2_load(wide, batch, ["id"], _ctx(day), full=True)
        else:
            scd6_load(wide, batch, ["id"], ["city"], _ctx(day), full=True)
    assert wide.schema.fieldNames()[-2:] == ["current_city", "previous_city"]
    assert rows_of(wide.read().drop("current_city", "previous_city")) == rows_of(plain.read())
    versions = {}
    for r in sorted(wide.read().collect(), key=lambda r: (r["valid_from_ts"], r["account_sk"])):
        versions.setdefault(r["id"], []).append(r)
    for rows in versions.values():
        assert {r["current_city"] for r in rows} == {rows[-1]["city"]}
        assert [r["previous_city"] for r in rows] == [None, *[r["city"] for r in rows[:-1]]]


class FailingTable:
    def append(self, *_):
        raise OSError("disk full")


def test_failed_quarantine_leaves_the_target_unchanged(spark, work):
    batch = spark.createDataFrame([(1, "Rome"), (2, "Oslo"), (2, "Rome")], "id int, city string")
    log, start = _audit(spark, work), dt.datetime(2024, 1, 1)
    dim = ParquetTable.from_frame(spark, f"{work}/t2", spark.createDataFrame([(1, 1, "Oslo", None, "Y", start, None)], DIM))
    wide = ParquetTable.from_frame(spark, f"{work}/t3", spark.createDataFrame(
        [(1, 1, "Oslo", None, start.date(), None)], "account_sk bigint, id int, city string, city_h1 string, update_date date, hash_key string"))
    ctx = _ctx("2024-01-15")
    for target, load in ((dim, lambda **o: scd2_load(dim, batch, ["id"], ctx, **o)),
                         (wide, lambda **o: scd3_load(wide, batch, ["id"], {"city": ["city_h1"]}, 1, ["id", "city"], ctx, **o))):
        before, number = rows_of(target.read()), target.version().number
        with pytest.raises(OSError):
            load(quarantine=FailingTable(), audit=AuditLog(log, "dim", ctx))
        assert (rows_of(target.read()), target.refresh().number) == (before, number)
    assert [(r["model_status"], r["ins_rec_cnts"]) for r in log.read().collect()] == [("ABORTED", 0)] * 2


def test_duplicate_check_reports_keys_and_keeps_the_target(spark, work):
    start, log, ctx = dt.datetime(2024, 1, 1), _audit(spark, work), _ctx("2024-01-15")
    rows = [(1, 1, "Oslo", None, "Y", start, None), (2, 1, "Oslo", None, "Y", start, None), (3, 2, "Oslo", None, "Y", start, None),
            (4, 2, "Rome", None, "Y", start, None)]
    target = ParquetTable.from_frame(spark, f"{work}/dim", spark.createDataFrame(rows, DIM))
    batch = spark.createDataFrame([(1, "Oslo"), (2, "Oslo"), (3, "Kyiv")], "id int, city string")
    with pytest.raises(LoadAborted) as failed:
        scd2_load(target, batch, ["id"], ctx, AuditLog(log, "dim", ctx), full=True, duplicate_check=True)
    assert rows_of(failed.value.report) == [(1, 2)]  # the load itself closes the surplus version of key 2
    assert target.refresh().number == 1
    audit = log.read().first()
    assert (audit["model_status"], audit["audit_chk_fl"], audit["audit_chk_desc"]) == ("ABORTED", "F", "DUPLICATE VALUE EXISTS IN SOURCE")
    clean = ParquetTable.from_frame(spark, f"{work}/clean", spark.createDataFrame(rows[1:], DIM))
    out = scd2_load(clean, batch, ["id"], ctx, full=True, duplicate_check=True)
    assert out.report.count() == 0 and clean.read().filter("id = 3").count() == 1


def test_late_extract_keeps_the_surrogate_keys_in_use(spark, work):
    extracts = _extracts(spark, 6)
    late, on_time = extracts.filter("extract_date = '2024-01-04'"), extracts.filter("extract_date != '2024-01-04'")
    target, whole = _table(spark, f"{work}/dim", DIM), _table(spark, f"{work}/whole", DIM)
    ctx = _ctx("2024-01-04")
    scd2_build_load(whole, extracts, "extract_date", ["id"], ctx)
    scd2_build_load(target, on_time, "extract_date", ["id"], ctx)
    before = {(r["id"], r["valid_from_ts"]): r["account_sk"] for r in target.read().collect()}
    scd2_late_load(target, on_time, late, "extract_date", ["id"], ctx)
    after = target.read().collect()
    assert rows_of(target.read().drop("account_sk")) == rows_of(whole.read().drop("account_sk"))
    for (key, start), sk in before.items():
        held = [r for r in after if r["id"] == key and r["valid_from_ts"] <= start < (r["valid_to_ts"] or dt.datetime.max)]
        assert [r["account_sk"] for r in held] == [sk]
    new = sorted((r for r in after if r["account_sk"] > len(before)), key=lambda r: r["account_sk"])
    assert [r["account_sk"] for r in new] == list(range(len(before) + 1, len(after) + 1)) and new
    assert [(r["valid_from_ts"], r["id"] or -1) for r in new] == sorted((r["valid_from_ts"], r["id"] or -1) for r in new)
    scd2_late_load(target, on_time, late, "extract_date", ["id"], ctx)
    assert rows_of(target.read()) == rows_of(spark.createDataFrame(after, target.schema))


def test_repair_leaves_a_history_that_needs_none(spark, work):
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    rows = [(1, 1, "a", "x", "Y", day[0], None), (2, 1, "b", "x", "Y", day[2], day[5]), (3, 1, "c", "x", "Y", day[2], None),
            (4, 1, "d", "x", "N", day[3], day[3]), (5, 1, "e", "x", "N", day[6], None), (6, 2, None, None, "N", day[1], day[4])]
    target = ParquetTable.from_frame(spark, f"{work}/dim", spark.createDataFrame(rows, DIM))
    removed = _table(spark, f"{work}/removed", f"{DIM}, odate date, invocation_id string")
    out = scd2_repair_load(target, ["id"], _ctx("2024-01-15"), quarantine=removed)
    got = {r["account_sk"]: (r["active_ind"], r["valid_from_ts"], r["valid_to_ts"]) for r in target.read().collect()}
    assert got == {1: ("N", day[0], day[2]), 3: ("N", day[2], day[6]), 5: ("Y", day[6], None), 6: ("N", day[1], day[4])}
    assert sorted(r["account_sk"] for r in removed.read().collect()) == [2, 4]
    assert out.counts == {"inserted": 0, "updated": 4, "deleted": 2}
    assert scd2_repair_load(target, ["id"], _ctx("2024-01-15")).counts == {"inserted": 0, "updated": 0, "deleted": 0}
