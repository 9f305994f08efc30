"""One business day: intake, promotion, retention and the error report, chained.

Each step reads the tables the previous step wrote (staging appended by
intake, the ledger appended by promotion, everything retention rewrote) and
writes its own outputs under one run folder.  The summary lists what every
step did, as (step, item, rows).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.context import RunContext
from topupflow.operators.analytics import control_totals
from topupflow.plans.intake import INTAKE_TABLES, IntakeRun, run_intake
from topupflow.plans.promotion import DEFAULT_CONTEXT, PromotionRun, run_promotion
from topupflow.plans.reporting import REPORT_TABLES, run_error_report
from topupflow.plans.retention import (DEFAULT_LEDGER_MONTHS, DEFAULT_STAGING_MONTHS,
                                       RetentionRun, run_retention)
from topupflow.sources import Tables, new_run_dir, write_table

log = logging.getLogger(__name__)

CYCLE_TABLES = sorted(set(INTAKE_TABLES + REPORT_TABLES))


# Default run of the control totals: mid-January 2026.
CONTROL_CONTEXT = DEFAULT_CONTEXT.at(datetime(2026, 1, 15, 12, 0, 0))


@dataclass
class CycleRun:
    summary: DataFrame
    tables: Tables       # every table as the day left it
    out_dir: str


def _summary(step: str, df: DataFrame, item: str) -> DataFrame:
    return df.groupBy(F.coalesce(F.col(item).cast("string"), F.lit("accepted")).alias("item")) \
        .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), "item", "rows")


def _move_topups(tables: Tables, ctx: RunContext, staging_months: int, ledger_months: int,
                 out_dir: str) -> tuple[IntakeRun, PromotionRun, RetentionRun]:
    """Intake, promotion and retention, each on the tables the one before left."""
    intake = run_intake(tables, out_dir=f"{out_dir}/1-intake")
    promotion = run_promotion(intake.tables, ctx, f"{out_dir}/2-promotion")
    if promotion.return_code != 0:
        raise RuntimeError(f"promotion failed: {promotion.message}")
    retention = run_retention(promotion.tables, ctx, staging_months, ledger_months,
                              f"{out_dir}/3-retention")
    if retention.return_code != 0:
        raise RuntimeError(f"retention failed: {retention.message}")
    return intake, promotion, retention


def run_daily_cycle(tables: Tables, ctx: RunContext = DEFAULT_CONTEXT,
                    staging_months: int = DEFAULT_STAGING_MONTHS,
                    ledger_months: int = DEFAULT_LEDGER_MONTHS,
                    out_dir: str | None = None) -> CycleRun:
    out_dir = out_dir or new_run_dir(tables.spark, "daily_topup_cycle")
    intake, promotion, retention = _move_topups(tables, ctx, staging_months, ledger_months, out_dir)
    report = run_error_report(retention.tables, ctx.as_of, program=ctx.program,
                              out_dir=f"{out_dir}/4-report")
    summary = (_summary("intake", intake.responses, "reason")
               .unionByName(_summary("promotion", promotion.outcomes, "outcome"))
               .unionByName(_summary("retention", retention.actions, "action"))
               .unionByName(report.outbox.join(report.manifest.select("owner", "rows"), "owner")
                            .select(F.lit("report").alias("step"),
                                    F.concat(F.col("owner"), F.lit(":"), F.col("routing"))
                                    .alias("item"), "rows")))
    return CycleRun(summary, retention.tables, out_dir)


def run_control_totals(tables: Tables, ctx: RunContext = CONTROL_CONTEXT,
                       staging_months: int = DEFAULT_STAGING_MONTHS,
                       ledger_months: int = DEFAULT_LEDGER_MONTHS) -> DataFrame:
    """Moves the top-ups through a cycle and balances staging, ledger and archive.

    Every part is counted where it can be seen: the tables as given and as
    left, the rows each job appended, and the rows retention took out.  A
    table that does not balance is logged as an error.
    """
    spark = tables.spark
    out_dir = new_run_dir(spark, "control_totals")
    intake, promotion, retention = _move_topups(tables, ctx, staging_months, ledger_months, out_dir)
    done = spark.read.parquet
    names = ["staging", "ledger", "archive"]
    parts = {(n, "opening"): tables.df(f"topup_{n}") for n in names} \
        | {(n, "closing"): retention.tables.df(f"topup_{n}") for n in names} \
        | {("staging", "added"): intake.staged,
           ("ledger", "added"): done(f"{promotion.out_dir}/topup_ledger_appended"),
           ("archive", "added"): done(f"{retention.out_dir}/topup_archive_appended"),
           ("staging", "removed"): done(f"{retention.out_dir}/staging_reconciliation")
           .filter(F.col("action") == "purge"),
           ("ledger", "removed"): done(f"{retention.out_dir}/archive_candidates")
           .filter(F.col("action") == "archived")}
    write_table(control_totals(names, parts), f"{out_dir}/control_totals")
    totals = done(f"{out_dir}/control_totals")
    for t in totals.collect():
        for unit in ("rows", "amount"):
            expected = t[f"opening_{unit}"] + t[f"added_{unit}"] - t[f"removed_{unit}"]
            if t[f"closing_{unit}"] != expected:
                log.error("%s does not balance: %s %s, expected %s", t["table_name"], t[f"closing_{unit}"], unit,
                          expected)
    return totals


def daily_topup_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs one day's cycle over the folder's tables and returns its summary."""
    return run_daily_cycle(Tables.from_dir(spark, base_dir, CYCLE_TABLES)).summary


def cycle_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs a cycle over the folder's tables and returns its control totals."""
    return run_control_totals(Tables.from_dir(spark, base_dir, CYCLE_TABLES))
