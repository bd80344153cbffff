"""The audit log: one row per load, and reports over it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.context import RunContext, timestamp_literal

AUDIT_SCHEMA = ("audit_sk bigint, etl_run_dt date, invocation_id string, model_name string, "
                "model_status string, model_exec_start_time timestamp_ntz, "
                "model_exec_end_time timestamp_ntz, ins_rec_cnts bigint, upd_rec_cnts bigint, "
                "del_rec_cnts bigint, audit_chk_desc string, audit_chk_fl string")

SUCCESS, ABORTED = "SUCCESS", "ABORTED"
PASSED_DESC = "ALL CONTROLS PASSED"
DUPLICATES_DESC = "DUPLICATE VALUE EXISTS IN SOURCE"


def audit_row(audit: DataFrame, ctx: RunContext, model_name: str, status: str,
              counts: dict[str, int], description: str, flag: str,
              ended_at: dt.datetime, known_max: int | None = None) -> DataFrame:
    """The next audit row: key ``max(audit_sk) + 1`` (1 for an empty log), run details, counts.

    ``known_max`` is the log's largest key when it is already known, which
    saves scanning the log.
    """
    started = ctx.start_time()
    ended = max(ended_at, started)
    if known_max is not None:
        nxt = audit.sparkSession.range(1).select(F.lit(known_max + 1).cast("bigint").alias("audit_sk"))
    else:
        nxt = audit.agg((F.coalesce(F.max("audit_sk"), F.lit(0)) + 1).cast("bigint").alias("audit_sk"))
    return nxt.select(
        "audit_sk",
        F.lit(ctx.odate).cast("date").alias("etl_run_dt"),
        F.lit(ctx.invocation_id).alias("invocation_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(status).alias("model_status"),
        timestamp_literal(started).alias("model_exec_start_time"),
        timestamp_literal(ended).alias("model_exec_end_time"),
        F.lit(int(counts.get("inserted", 0))).cast("bigint").alias("ins_rec_cnts"),
        F.lit(int(counts.get("updated", 0))).cast("bigint").alias("upd_rec_cnts"),
        F.lit(int(counts.get("deleted", 0))).cast("bigint").alias("del_rec_cnts"),
        F.lit(description).alias("audit_chk_desc"),
        F.lit(flag).alias("audit_chk_fl"))


def run_summary(audit: DataFrame) -> DataFrame:
    """Per model: runs, successes, aborts, total counts, first and last run date."""
    return audit.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("model_status") == SUCCESS).alias("succeeded"),
        F.count_if(F.col("model_status") == ABORTED).alias("aborted"),
        F.coalesce(F.sum("ins_rec_cnts"), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum("upd_rec_cnts"), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum("del_rec_cnts"), F.lit(0)).cast("bigint").alias("deleted"),
        F.min("etl_run_dt").alias("first_run_dt"),
        F.max("etl_run_dt").alias("last_run_dt"))


def latest_status(audit: DataFrame) -> DataFrame:
    """Per model, the row with the latest start (ties: greatest audit_sk, then invocation id)."""
    latest = F.max(F.struct("model_exec_start_time", "audit_sk", "invocation_id", "etl_run_dt",
                            "model_status", "audit_chk_fl", "audit_chk_desc")).alias("_m")
    return audit.groupBy("model_name").agg(latest).select(
        "model_name", "_m.etl_run_dt", "_m.invocation_id", "_m.model_status", "_m.audit_chk_fl",
        "_m.audit_chk_desc", "_m.model_exec_start_time")


def duration_percentiles(audit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: recorded durations (end - start, seconds, negatives kept), their count, p50, p95."""
    secs = (F.unix_micros(F.col("model_exec_end_time").cast("timestamp"))
            - F.unix_micros(F.col("model_exec_start_time").cast("timestamp"))) / F.lit(1e6)
    d = audit.filter(F.col("model_exec_end_time").isNotNull()).select("model_name", secs.alias("_s"))
    q = F.percentile_approx("_s", [0.5, 0.95], accuracy)
    return d.groupBy("model_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "model_name", "runs", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"))
