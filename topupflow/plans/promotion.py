"""Promotion job: staged top-ups to the ledger, with row-level errors.

``run_promotion`` clears the program's earlier promotion errors, decides every
pending row, appends the inserted rows to the ledger (a new location next to
the existing ones), then writes the months of staging that hold pending rows,
and the error log, to new locations.  The destination is written before the source changes, so a run
that stops half-way is retried from the same inputs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.context import PROMOTE_PROCEDURE, RunContext
from topupflow.operators import promotion as ops
from topupflow.operators.errors import reset_errors
from topupflow.operators.validation import quarantine_rows
from topupflow.sources import Tables, month_location, months_touched, new_run_dir, scan_table, write_table
from topupflow.sources.schemas import ERRORS, LEDGER

log = logging.getLogger(__name__)

# Default run: the last evening of December 2025, user 1, request 100.
DEFAULT_AS_OF = datetime(2025, 12, 31, 23, 0, 0)
DEFAULT_CONTEXT = RunContext(as_of=DEFAULT_AS_OF, user_id=1, request_id=100)

PROMOTION_TABLES = ["topup_staging", "topup_ledger", "error_log"]
OUTCOME_COLUMNS = ["id_record", "transaction_id", "outcome", "new_status"]



@dataclass
class PromotionRun:
    return_code: int                      # 0 success, 2 failure
    outcomes: DataFrame | None = None     # one row per attempted staging row
    inserted: int = 0
    tables: Tables | None = None          # the tables as the run left them
    out_dir: str = ""
    message: str = ""
    counts: dict = field(default_factory=dict)


def run_promotion(tables: Tables, ctx: RunContext = DEFAULT_CONTEXT,
                  out_dir: str | None = None) -> PromotionRun:
    spark = tables.spark
    out_dir = out_dir or new_run_dir(spark, "promote_staging")
    try:
        cleared = reset_errors(tables.df("error_log"), ctx.program, PROMOTE_PROCEDURE)
        staging = tables.with_stored_month("topup_staging")
        outcomes_path = f"{out_dir}/promotion_outcomes"
        write_table(ops.decide_promotion(ops.select_pending(staging), tables.df("topup_ledger")),
                    outcomes_path)
        decided = spark.read.parquet(outcomes_path)

        # All of these rows are created now, so later jobs need not split them by month.
        ledger_path = month_location(f"{out_dir}/topup_ledger_appended", ctx.as_of)
        write_table(ops.ledger_rows(decided.filter(F.col("outcome") == "inserted"), ctx),
                    ledger_path)
        months = months_touched(decided)
        changed = ops.updated_staging(tables.in_months("topup_staging", months), decided, ctx)
        after = tables.with_months_rewritten("topup_staging", months, changed, f"{out_dir}/topup_staging")
        errors_path = f"{out_dir}/error_log"
        write_table(cleared.unionByName(ops.promotion_errors(decided, ctx)), errors_path)

        counts = ops.promotion_counts(decided).first().asDict()
        log.info("promotion inserted %s of %s pending rows", counts["inserted"],
                 counts["attempted"])
        after = after.appended("topup_ledger", ledger_path).replaced("error_log", errors_path)
        return PromotionRun(0, decided, counts["inserted"], after, out_dir, counts=counts)
    except Exception as exc:  # the job reports failure through its return code
        log.exception("promotion failed")
        return PromotionRun(2, out_dir=out_dir, message=str(exc))


def _checked(run: PromotionRun) -> PromotionRun:
    if run.return_code != 0:
        raise RuntimeError(f"promotion failed: {run.message}")
    return run


def promote_until_stable_run(tables: Tables, ctx: RunContext = DEFAULT_CONTEXT,
                             out_dir: str | None = None) -> tuple[Tables, int]:
    """Reruns promotion on its own output until a run inserts nothing."""
    out_dir = out_dir or new_run_dir(tables.spark, "promote_until_stable")
    runs = 0
    while True:
        runs += 1
        run = _checked(run_promotion(tables, ctx, f"{out_dir}/run-{runs:03d}"))
        tables = run.tables
        if run.inserted == 0:
            return tables, runs


# ---- entry points over a folder of tables ---------------------------------

def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.from_dir(spark, base_dir, PROMOTION_TABLES)


def _decided(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.decide_promotion(ops.select_pending(t.df("topup_staging")), t.df("topup_ledger"))


def promote_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs promotion and returns one outcome per attempted row."""
    return _checked(run_promotion(_tables(spark, base_dir))).outcomes.select(*OUTCOME_COLUMNS)


def select_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.select_pending(_tables(spark, base_dir).df("topup_staging")) \
        .select("id_record", "transaction_id", "status")


def flag_ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.flag_ledger_duplicates(ops.select_pending(t.df("topup_staging")),
                                      t.df("topup_ledger")) \
        .select("id_record", "transaction_id", "ledger_rows", "in_ledger")


def ledger_constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    pending = ops.select_pending(_tables(spark, base_dir).df("topup_staging"))
    return quarantine_rows(pending).select("id_record", "accepted", "violation")


def append_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs promotion and returns the ledger rows it appended."""
    run = _checked(run_promotion(_tables(spark, base_dir)))
    appended = scan_table(spark, f"{run.out_dir}/topup_ledger_appended", LEDGER)
    return appended.select("id_record", "transaction_id", "overall_id", "billing_account",
                           "refill_date", "refill_amount", "creation_date", "created_by",
                           "request_id")


def update_staging_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs promotion and returns the staging table it wrote."""
    run = _checked(run_promotion(_tables(spark, base_dir)))
    return run.tables.df("topup_staging").select("id_record", "status", "last_updated_by",
                                                 "last_update_date")


def log_promotion_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs promotion and returns the error rows it appended to the log."""
    run = _checked(run_promotion(_tables(spark, base_dir)))
    return ops.promotion_errors(run.outcomes, DEFAULT_CONTEXT)


def reset_errors_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the error log without promotion's earlier rows to a new location."""
    path = f"{new_run_dir(spark, 'reset_errors')}/error_log"
    cleared = reset_errors(_tables(spark, base_dir).df("error_log"), DEFAULT_CONTEXT.program,
                           PROMOTE_PROCEDURE)
    write_table(cleared, path)
    return scan_table(spark, path, ERRORS)


def promotion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.promotion_counts(_decided(spark, base_dir))


def promote_until_stable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every original staging row after reruns settle, and the run count."""
    final, runs = promote_until_stable_run(_tables(spark, base_dir))
    # Promotion keeps every staging row, so the final table has one row per original row.
    return final.df("topup_staging").select("id_record", F.col("status").alias("final_status"),
                                            F.lit(runs).alias("runs"))


def intake_then_promote(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intake, then promotion over the staging intake wrote; one row per accepted request."""
    from topupflow.plans.intake import INTAKE_TABLES, run_intake

    tables = Tables.from_dir(spark, base_dir, INTAKE_TABLES + ["error_log"])
    intake = run_intake(tables)
    promoted = _checked(run_promotion(intake.tables))
    accepted = intake.responses.filter(F.col("result_code") == 0).select("arrival_seq",
                                                                        "id_record")
    return (accepted.join(promoted.outcomes.select("id_record", "transaction_id", "outcome"),
                          "id_record")
            .select("arrival_seq", "transaction_id", "outcome"))

