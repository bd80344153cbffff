"""The latest row per transaction, the chain of loads that ends in facts, and stored models."""

import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from loadwright.context import RunContext
from loadwright.jobs import current_transactions, dimension
from loadwright.jobs.warehouse import Workspace, read_table
from loadwright.operators.audit import AUDIT_SCHEMA
from loadwright.operators.latest import latest_rows
from loadwright.plans import loads
from loadwright.plans.facts import fact_load, latest_load
from loadwright.plans.loads import AuditLog, LoadAborted, stage_to_stage, stored_model
from loadwright.sources.tables import HadoopFiles, ParquetTable
from tests.helpers import bag, rows_of

TARGET = "id bigint, amount int, status string, hash_key string, etl_recorded_ts timestamp_ntz"


def _table(spark, path, schema):
    return ParquetTable.create(spark, path, spark.createDataFrame([], schema).schema)


def test_latest_row_wins_whole_whatever_the_order_of_rows(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, 5, 6]), rng.choice([None, "a", "é"]), rng.choice([None, "x", "y"])) for _ in range(300)]

    def rank(row):  # NULL first, text by code point
        return tuple((v is not None, v if v is not None else 0) for v in (row[1], row[2], row[3]))
    want = {k: max((r for r in rows if r[0] == k), key=rank) for k in (1, 2, 3)}
    for _ in range(2):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "id long, at int, file string, value string").repartition(5)
        assert rows_of(latest_rows(df, ["id"], ["at", "file"], ["at", "value"])) == bag((k, r[1], r[3]) for k, r in want.items())


def test_rows_without_a_key_are_quarantined(spark, work):
    ctx = RunContext.for_date("2024-01-15", "run-1")
    landed = spark.createDataFrame([(1, 5, "new", 2), (1, None, None, 3), (None, 7, "lost", 1), (2, 1, "old", 1)],
                                   "id long, amount int, status string, line int")
    target = _table(spark, f"{work}/int", TARGET)
    rejects = _table(spark, f"{work}/q", "id bigint, amount int, status string, line int, odate date, invocation_id string")
    log = _table(spark, f"{work}/audit", AUDIT_SCHEMA)
    latest_load(target, landed, ["id"], ["line"], ctx, AuditLog(log, "int", ctx), rejects)
    assert rows_of(target.read().select("id", "amount", "status")) == bag([(1, None, None), (2, 1, "old")])
    assert rows_of(rejects.read().select("amount", "odate", "invocation_id")) == bag([(7, ctx.odate, "run-1")])
    assert [(r["model_status"], r["ins_rec_cnts"]) for r in log.read().collect()] == [("SUCCESS", 2)]


def test_fact_load_aborts_when_rows_multiply(spark, work, monkeypatch):
    ctx = RunContext.for_date("2024-01-15", "run-1")
    facts = spark.createDataFrame([(1, "a", None), (2, None, None)], "id long, k string, ts timestamp_ntz")
    dim = spark.createDataFrame([], "account_sk long, k string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz")
    target = _table(spark, f"{work}/fact", "id long, account_sk long, k string")
    fact_load(target, facts, dim, "k", "ts", ["id"], ctx)
    assert rows_of(target.read()) == bag([(1, None, "a"), (2, None, None)])
    monkeypatch.setattr("loadwright.plans.facts.version_lookup",
                        lambda rows, *_, **__: rows.unionByName(rows).withColumn("account_sk", F.lit(1).cast("long")))
    with pytest.raises(LoadAborted):
        fact_load(target, facts, dim, "k", "ts", ["id"], ctx)
    target.refresh()
    assert target.read().count() == 2


def test_refresh_gives_every_transaction_the_version_of_its_time(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    facts = current_transactions.warehouse_refresh(spark, folder).toPandas()
    latest = current_transactions.latest_transactions(spark, folder).toPandas()
    dim = dimension.scd2_daily_replay(spark, folder).toPandas()
    con = duckdb.connect()
    for name, table in (("facts", facts), ("latest", latest), ("dim", dim)):
        con.register(name, table)
    wrong = con.sql("""
        WITH want AS (SELECT l.txn_id, (SELECT account_sk FROM dim d WHERE d.account_no = l.account_no AND d.valid_from_ts <= l.txn_ts
                        AND (d.valid_to_ts IS NULL OR l.txn_ts < d.valid_to_ts)
                      ORDER BY valid_from_ts DESC, account_sk DESC LIMIT 1) AS account_sk FROM latest l)
        SELECT count(*) FROM want FULL OUTER JOIN facts USING (txn_id)
        WHERE want.account_sk IS DISTINCT FROM facts.account_sk OR facts.txn_id IS NULL OR want.txn_id IS NULL""").fetchall()[0][0]
    assert (wrong, len(facts)) == (0, len(latest)) and facts["account_sk"].notna().any()


def test_after_a_failed_load_the_later_ones_do_not_run(spark, data_root, monkeypatch):
    made = {}
    adopt = Workspace.adopt
    monkeypatch.setattr(Workspace, "adopt", lambda self, name: made.setdefault(name, adopt(self, name)))
    monkeypatch.setattr(Workspace, "empty", lambda self, name, schema, empty=Workspace.empty: made.setdefault(name, empty(self, name, schema)))
    monkeypatch.setattr(loads.checks, "reconcile_contained",
                        lambda *_: spark.range(1).select(F.lit(5).alias("missing")))
    with pytest.raises(LoadAborted):
        current_transactions.warehouse_refresh(spark, os.path.join(data_root, "sf0.001"))
    assert made["txn_history"].version().number == 1 and made["dim_account"].version().number == 0
    assert "fact_txn" not in made
    rows = made["etl_audit"].read().orderBy(F.desc("audit_sk")).limit(2).collect()
    assert [(r["model_name"], r["model_status"]) for r in rows] == [("dim_account", "ABORTED"), ("int_txn_latest", "SUCCESS")]


def test_stored_model_is_evaluated_once_and_removed(spark, work):
    calls = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            calls.add(len(batch))
            yield batch

    model = spark.range(10).mapInPandas(counted, "id long")
    target = _table(spark, f"{work}/t", "id long")
    ctx = RunContext.for_date("2024-01-15", "run-1")
    with stored_model(model) as rows:
        stage_to_stage(target, rows, ctx)
        folder = os.path.dirname(rows.inputFiles()[0])
        assert HadoopFiles(spark, folder).exists(folder)
    assert (calls.value, target.read().count(), HadoopFiles(spark, folder).exists(folder)) == (10, 10, False)
    with pytest.raises(ValueError), stored_model(model) as rows:
        folder = os.path.dirname(rows.inputFiles()[0])
        raise ValueError("the load failed")
    assert not HadoopFiles(spark, folder).exists(folder)


def test_preview_writes_nothing(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(ParquetTable, "_write_version", lambda *_: pytest.fail("a preview must not publish"))
    changes = {r[0]: r[1] for r in current_transactions.load_preview(spark, folder).groupBy("change").count().collect()}
    assert set(changes) == {"ADDED", "DROPPED", "CHANGED"}
    assert changes["DROPPED"] <= read_table(spark, folder, "txn_history").select("txn_id").distinct().count()
