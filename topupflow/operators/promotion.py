"""Promotion of pending staged top-ups to the ledger.

Pending rows (status NULL or ``E``, retried without limit) are decided per
transaction id as a row-at-a-time loop in ``id_record`` order would: if the
ledger already holds the id, every pending row of it is E001; otherwise the
lowest row the ledger accepts (``w``) is inserted, rows before it are E002
(refused) and rows after it E001 (duplicates of ``w``); with no acceptable
row all are E002.  A NULL id matches nothing, so such rows are inserted when
accepted and never enter the keyed shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.context import PROMOTE_PROCEDURE, RunContext
from topupflow.functions import join_to_keys, key_text, ts_literal, written
from topupflow.operators.errors import LEDGER_TABLE, STAGING_TABLE, error_rows
from topupflow.operators.keys import counts_of_keys
from topupflow.operators.validation import LEDGER_CONSTRAINTS, quarantine_rows
from topupflow.sources.schemas import LEDGER, STAGING

PAYLOAD = ["id_record", "transaction_id", "overall_id", "billing_account", "refill_date",
           "refill_amount"]


def is_pending() -> F.Column:
    return F.col("status").isNull() | (F.col("status") == F.lit("E"))


def select_pending(staging: DataFrame) -> DataFrame:
    """Staged rows promotion must attempt: status NULL or exactly ``E``."""
    return staging.filter(is_pending())


def flag_ledger_duplicates(pending: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``ledger_rows`` (ledger rows with the same id, 0 for NULL) and ``in_ledger``."""
    keyed = pending.filter(F.col("transaction_id").isNotNull())
    ids = written(keyed.select("transaction_id").distinct(), "pending_ids")
    counts = counts_of_keys(ledger.select("transaction_id"), ids, "transaction_id", "ledger_rows")
    keyed = join_to_keys(keyed, counts, "transaction_id", "left")
    unkeyed = pending.filter(F.col("transaction_id").isNull()) \
        .withColumn("ledger_rows", F.lit(None).cast("bigint"))
    out = keyed.unionByName(unkeyed)
    return out.withColumn("ledger_rows", F.coalesce("ledger_rows", F.lit(0)).cast("bigint")) \
        .withColumn("in_ledger", F.col("ledger_rows") >= 1)


def decide_promotion(pending: DataFrame, ledger: DataFrame,
                     constraints=LEDGER_CONSTRAINTS) -> DataFrame:
    """:func:`decide_against` the rows of ``ledger``."""
    return decide_against(pending, lambda ids: counts_of_keys(ledger.select("transaction_id"), ids,
                                                              "transaction_id", "ledger_rows"), constraints)


def decide_against(pending: DataFrame, ledger_counts: Callable[[DataFrame], DataFrame],
                   constraints=LEDGER_CONSTRAINTS) -> DataFrame:
    """Adds ``accepted``, ``violation``, ``outcome`` (inserted / E001 / E002) and ``new_status``.

    Per id, one aggregation finds ``w`` (map-side combined, so a hot id costs
    one row per partition before the shuffle), joined with the ledger's count
    for the id; the result is joined back to the pending rows on the id, where
    Spark can split a hot one.  ``ledger_counts`` is given a table with a row
    for each ``transaction_id`` asked for, and returns the ``ledger_rows`` of
    those that the ledger holds.
    """
    checked = quarantine_rows(pending, constraints)
    keyed = checked.filter(F.col("transaction_id").isNotNull())
    per_id = written(keyed.groupBy("transaction_id")
                     .agg(F.min(F.when(F.col("accepted"), F.col("id_record"))).alias("winner")), "per_id")
    per_id = per_id.join(ledger_counts(per_id.select("transaction_id")), "transaction_id", "left")
    decided = join_to_keys(keyed, per_id, "transaction_id")
    keyed_outcome = (F.when(F.coalesce("ledger_rows", F.lit(0)) >= 1, F.lit("E001"))
                     .when(F.col("winner").isNull(), F.lit("E002"))
                     .when(F.col("id_record") < F.col("winner"), F.lit("E002"))
                     .when(F.col("id_record") == F.col("winner"), F.lit("inserted"))
                     .otherwise(F.lit("E001")))
    decided = decided.withColumn("outcome", keyed_outcome).drop("winner", "ledger_rows")
    unkeyed = checked.filter(F.col("transaction_id").isNull()).withColumn(
        "outcome", F.when(F.col("accepted"), F.lit("inserted")).otherwise(F.lit("E002")))
    return decided.unionByName(unkeyed).withColumn(
        "new_status", F.when(F.col("outcome") == "inserted", F.lit("S")).otherwise(F.lit("E")))


def ledger_rows(inserted: DataFrame, ctx: RunContext) -> DataFrame:
    """Full 41-column ledger rows for inserted staging rows.

    The payload is copied unchanged, creation time, user and request come
    from the run, and every other column is NULL.
    """
    stamped = {
        "creation_date": ts_literal(ctx.as_of),
        "created_by": F.lit(ctx.user_id),
        "request_id": F.lit(ctx.request_id),
    }
    cols = []
    for f in LEDGER.fields:
        if f.name in PAYLOAD:
            value = F.col(f.name)
        elif f.name in stamped:
            value = stamped[f.name]
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return inserted.select(*cols)


def updated_staging(staging: DataFrame, decided: DataFrame, ctx: RunContext) -> DataFrame:
    """The staging table after the run, row count kept.

    Attempted rows carry their new status and the run's user and time; the
    rest are passed through.  The decided rows already hold every staging
    column, so no join back to staging is needed.
    """
    untouched = staging.filter(~F.coalesce(is_pending(), F.lit(False)))
    attempted = decided.withColumns({
        "status": F.col("new_status"),
        "last_updated_by": F.lit(ctx.user_id).cast("bigint"),
        "last_update_date": ts_literal(ctx.as_of),
    })
    names = [f.name for f in STAGING.fields]
    return untouched.select(*names).unionByName(attempted.select(*names))


def promotion_errors(decided: DataFrame, ctx: RunContext) -> DataFrame:
    """One error row per pending row that was not inserted, keyed by transaction id."""
    failed = decided.filter(F.col("outcome") != "inserted")
    return error_rows(failed, F.col("outcome"), key_text("TRANSACTION_ID = ", "transaction_id"),
                      LEDGER_TABLE, STAGING_TABLE, PROMOTE_PROCEDURE, ctx)


def promotion_counts(decided: DataFrame) -> DataFrame:
    """``attempted, inserted, e001, e002`` over one run's outcomes."""
    o = F.col("outcome")
    return decided.agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "E001").alias("e001"), F.count_if(o == "E002").alias("e002"))
