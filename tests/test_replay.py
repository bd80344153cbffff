"""Laws of the daily replays over the small warehouse tables."""

import os

from pyspark.sql import functions as F

from loadwright.jobs import type3
from loadwright.jobs.warehouse import (ACCOUNT_COLUMNS, ACCOUNT_KEYS, TYPE3_COLUMNS, Workspace, account_batch,
                                       extract_dates, read_table)
from loadwright.operators.batch import null_safe_match, prepare_batch
from loadwright.plans.loads import scd2_load
from loadwright.plans.replay import day_context, replay_scd2
from tests.helpers import rows_of


def test_type2_replay_laws(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    dim = read_table(spark, sf, "dim_account")
    extract = read_table(spark, sf, "account_extract")
    ws = Workspace(spark, sf, "replay-test")
    target = ws.adopt("dim_account")
    days = extract_dates(extract)
    replay_scd2(target, extract, days, ACCOUNT_KEYS, ws.adopt("etl_audit"), "dim_account")
    out = target.read()
    # closed versions never change
    closed = dim.filter("active_ind = 'N'")
    assert rows_of(closed.join(out, closed.columns, "left_semi")) == rows_of(closed)
    # every accepted key of the last day has exactly one active version, equal to its batch row
    last = prepare_batch(account_batch(extract, days[-1]), ACCOUNT_KEYS).accepted
    active = out.filter("active_ind = 'Y'")
    per_key = active.join(last, "account_no", "left_semi").groupBy("account_no").count()
    assert per_key.filter("count <> 1").count() == 0
    act = active.select(*ACCOUNT_COLUMNS)
    assert last.join(act, null_safe_match(last, act, ACCOUNT_COLUMNS), "left_anti").count() == 0
    # rerunning the last day changes nothing
    again = scd2_load(target, account_batch(extract, days[-1]), ACCOUNT_KEYS, day_context(days[-1], "rerun"))
    assert again.counts == {"inserted": 0, "updated": 0, "deleted": 0}
    assert rows_of(target.read()) == rows_of(out)


def test_type3_replay_keeps_one_row_per_key(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    out = type3.scd3_daily_replay(spark, sf)
    t3 = read_table(spark, sf, "account_type3")
    extract = read_table(spark, sf, "account_extract")
    assert out.groupBy("account_no").count().filter("count > 1").count() == 0
    assert out.select("account_sk").distinct().count() == out.count()
    seen = extract.select(*TYPE3_COLUMNS).distinct().groupBy("account_no").count()
    new_keys = seen.join(t3, "account_no", "left_anti").count()
    # new keys are added once each, unless every day rejected them
    assert t3.count() <= out.count() <= t3.count() + new_keys
    assert out.filter(F.col("update_date") > F.lit("2024-01-15")).count() == 0
