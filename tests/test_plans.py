"""Plan checks: no Python UDFs, no Cartesian products, filters and columns pushed to the scan."""

import os

import pytest
from pyspark.sql import functions as F

from loadwright.jobs import dimension, quality, stage_files, transactions, type3
from loadwright.operators import profiling, scd2
from loadwright.operators.batch import prepare_batch, select_tracked
from loadwright.jobs.warehouse import ACCOUNT_KEYS, RUN_AS_OF, RUN_DATE, account_batch, read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

PURE_JOBS = [transactions.region_totals, transactions.landing_quality_report, transactions.orphan_count,
             transactions.delete_by_key, transactions.variant_to_table_load, transactions.stamp_rows,
             dimension.expire_changed, dimension.expire_missing, dimension.absent_rows_scd2,
             dimension.scd2_history_integrity, dimension.fact_surrogate_lookup, type3.change_flags,
             type3.shift_history, quality.hash_collision_report, quality.reconcile_contents,
             stage_files.ledger_reconcile, stage_files.new_files]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {job.__name__}"


def test_snapshot_delete_pushes_the_date_filter(spark, data_root):
    df = transactions.delete_snapshot(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters" in plan and "txn_date" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = transactions.region_totals(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "merchant_ref" not in scan and "payload" not in scan


def test_type2_plan_joins_on_the_key_without_python_or_cartesian(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    dim = read_table(spark, sf, "dim_account")
    batch = account_batch(read_table(spark, sf, "account_extract"), RUN_DATE)
    tracked = select_tracked(dim.columns, ACCOUNT_KEYS, "ALL")
    plan = scd2.scd2_next_state(dim, batch, ACCOUNT_KEYS, tracked, RUN_AS_OF, True,
                                prepared=prepare_batch(batch, ACCOUNT_KEYS), cache=False)
    text = _plan(plan.next_state)
    assert "LeftOuter" in text  # the only window left numbers the per-partition offsets
    for op in FORBIDDEN:
        assert op not in text


def test_counting_collisions_takes_more_tasks_for_more_rows(spark):
    def counted(rows):
        pairs = spark.range(rows).select((F.col("id") % 100).alias("a"), (F.col("id") % 7).alias("b"))
        return profiling.hash_collisions(pairs.unionByName(spark.createDataFrame([(None, 1)], pairs.schema)), "a", "b")

    small, large = counted(1000), counted(1_200_000)
    assert small.collect() == large.collect() == [(701, 700, 701)]
    plan = large._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [a" in plan and ", 3" in plan.split("RepartitionByExpression [a")[1].splitlines()[0]
