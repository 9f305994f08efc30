"""Retention: purge old promoted staging rows and archive old settled ledger rows.

Staging is reconciled against the ledger as given, before any archiving: an
old promoted staging row may go only when the ledger holds its id_record;
otherwise it stays and is reported (E004).  Old ledger rows settled by any of
four success marks move to the archive with audit columns, unless the archive
already holds the id, in which case they stay and are reported (E003), so a
row is never lost.  Whether a table holds an ``id_record`` is read from bitmaps,
as record ids are dense whole numbers: the large table shrinks to a bit for
each id before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.context import RETENTION_PROCEDURE, RunContext
from topupflow.functions import any_true, created_on_or_before, key_text, retention_cutoff, \
    ts_literal
from topupflow.operators.errors import (ARCHIVE_TABLE, LEDGER_TABLE, STAGING_TABLE, error_rows)
from topupflow.sources.schemas import ARCHIVE, LEDGER


def is_settled() -> Column:
    """Settled by any one mark; a NULL mark never settles."""
    return any_true(F.col("ar_status") == "S", F.col("mtfs_result") == "OK",
                    F.col("ko_ar_status") == "S", F.col("gl_status") == "S")


def _counts_true(condition: Column) -> Column:
    """NULL counts as false."""
    return F.coalesce(condition, F.lit(False))


def _is_expired(as_of, months: int) -> Column:
    cutoff = retention_cutoff(as_of, months)
    return (F.col("status") == "S") & created_on_or_before("creation_date", cutoff)


def _is_old_and_settled(as_of, months: int) -> Column:
    return created_on_or_before("creation_date", retention_cutoff(as_of, months)) & is_settled()


def select_expired_staging(staging: DataFrame, as_of, months: int) -> DataFrame:
    """Promoted (status exactly ``S``) staging rows created on or before the cutoff day."""
    return staging.filter(_is_expired(as_of, months))


def select_settled_ledger(ledger: DataFrame, as_of, months: int) -> DataFrame:
    """Ledger rows promoted on or before the cutoff day and settled."""
    return ledger.filter(_is_old_and_settled(as_of, months))


def with_presence(rows: DataFrame, table: DataFrame, flag: str) -> DataFrame:
    """Adds ``flag``: whether ``table`` holds the row's ``id_record``.

    Each bitmap covers a fixed range of ids, so no range has many rows.
    """
    bits = (table.filter(F.col("id_record").isNotNull())
            .groupBy(F.bitmap_bucket_number("id_record").alias("_ids"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id_record")).alias("_bits")))
    place = F.bitmap_bit_position("id_record")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_ids", F.bitmap_bucket_number("id_record")).join(bits, "_ids", "left")
            .withColumn(flag, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)))
            .drop("_ids", "_bits"))


def reconcile_staging(expired: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``in_ledger`` and ``action`` (purge, or E004 for orphans) by id_record."""
    return (with_presence(expired, ledger, "in_ledger")
            .withColumn("action", F.when(F.col("in_ledger"), F.lit("purge"))
                        .otherwise(F.lit("E004"))))


def purge_staging(staging: DataFrame, reconciled: DataFrame, as_of, months: int) -> DataFrame:
    """Staging without the rows confirmed for purge; all columns unchanged.

    That is every row not old enough, and the orphans among ``reconciled``, the
    whole expired rows.  So the table is filtered, not joined.
    """
    stay = staging.filter(~_counts_true(_is_expired(as_of, months)))
    orphans = reconciled.filter(F.col("action") != "purge")
    return stay.unionByName(orphans.select(*staging.columns))


def orphan_repairs(reconciled: DataFrame, archive: DataFrame) -> DataFrame:
    """Adds ``repair`` to reconciled rows: what becomes of an orphan, NULL for confirmed rows.

    An orphan whose id the archive holds was archived before its staging row
    expired, so it is ``purged``.  Any other never reached the ledger and is
    ``reopened`` for promotion.
    """
    return (with_presence(reconciled, archive, "archived")
            .withColumn("repair", F.when(F.col("action") == "E004", F.when(F.col("archived"), F.lit("purged"))
                                         .otherwise(F.lit("reopened"))))
            .drop("archived"))


def reopened_staging(staging: DataFrame, repairs: DataFrame, as_of, months: int) -> DataFrame:
    """Staging without purged orphans and with status NULL on reopened ones; no join is needed."""
    stay = staging.filter(~_counts_true(_is_expired(as_of, months)))
    status = F.when(F.col("repair").isNull(), F.col("status"))
    expired = repairs.filter(F.coalesce("repair", F.lit("")) != "purged").withColumn("status", status)
    return stay.unionByName(expired.select(*staging.columns))


def archive_candidates(settled: DataFrame, archive: DataFrame) -> DataFrame:
    """Adds ``action``: archived, or E003 when the archive already holds the id."""
    return (with_presence(settled, archive, "already_archived")
            .withColumn("action", F.when(F.col("already_archived"), F.lit("E003"))
                        .otherwise(F.lit("archived")))
            .drop("already_archived"))


def archive_rows(candidates: DataFrame, ctx: RunContext) -> DataFrame:
    """Archive rows: the 41 ledger columns unchanged plus when, by whom and in which run."""
    added = candidates.filter(F.col("action") == "archived")
    audit = {"creation_date_bck": ts_literal(ctx.as_of),
             "created_by_bck": F.lit(ctx.user_id).cast("bigint"),
             "request_id_bck": F.lit(ctx.request_id).cast("bigint")}
    return added.select(*[F.col(f.name) for f in LEDGER.fields],
                        *[value.cast(ARCHIVE[name].dataType).alias(name)
                          for name, value in audit.items()])


def remaining_ledger(ledger: DataFrame, candidates: DataFrame, as_of, months: int) -> DataFrame:
    """The ledger without the rows just archived: the others, and those the archive refused."""
    stay = ledger.filter(~_counts_true(_is_old_and_settled(as_of, months)))
    refused = candidates.filter(F.col("action") != "archived")
    return stay.unionByName(refused.select(*ledger.columns))


def retention_errors(reconciled: DataFrame, candidates: DataFrame, ctx: RunContext) -> DataFrame:
    """E004 per orphaned staging row and E003 per ledger row the archive refused."""
    key = key_text("ID_RECORD = ", "id_record")
    orphans = error_rows(reconciled.filter(F.col("action") == "E004"), F.lit("E004"), key,
                         LEDGER_TABLE, STAGING_TABLE, RETENTION_PROCEDURE, ctx)
    refused = error_rows(candidates.filter(F.col("action") == "E003"), F.lit("E003"), key,
                         ARCHIVE_TABLE, LEDGER_TABLE, RETENTION_PROCEDURE, ctx)
    return orphans.unionByName(refused)


def retention_actions(reconciled: DataFrame, candidates: DataFrame) -> DataFrame:
    """``table_name, id_record, action`` for every row the run acted on."""
    staging = reconciled.select(F.lit("staging").alias("table_name"), "id_record",
                                F.when(F.col("action") == "purge", F.lit("purged"))
                                .otherwise(F.col("action")).alias("action"))
    ledger = candidates.select(F.lit("ledger").alias("table_name"), "id_record", "action")
    return staging.unionByName(ledger)


def retention_counts(actions: DataFrame) -> DataFrame:
    """``purged, e004, archived, e003`` over one run's actions."""
    a = F.col("action")
    return actions.agg(F.count_if(a == "purged").alias("purged"),
                       F.count_if(a == "E004").alias("e004"),
                       F.count_if(a == "archived").alias("archived"),
                       F.count_if(a == "E003").alias("e003"))


def first_run_index(created: str, cutoffs: list) -> Column:
    """Index of the first run whose last old day ``created`` falls on or before; else NULL.

    ``cutoffs`` must not decrease, as they do not for run times in order.
    """
    index = F.lit(None).cast("int")
    for i in reversed(range(len(cutoffs))):
        index = F.when(created_on_or_before(created, cutoffs[i]), F.lit(i)).otherwise(index)
    return index


def retention_preview(staging: DataFrame, ledger: DataFrame, archive: DataFrame, runs: list,
                      staging_months: int, ledger_months: int) -> DataFrame:
    """``run_as_of, table_name, action, rows``: what a retention run at each time would do.

    Every run is judged on the tables as given, not on what an earlier run
    would leave; the catch-up job chains runs.  Cutoffs only grow with the
    run time, so a row old enough for one run is old enough for every later
    one.  Each row therefore gets the first run it falls under, rows are
    counted per first run, table and action, and a running sum over that
    small table gives each run's totals; no row is ever paired with a run.
    """
    runs = sorted(runs)
    staging_cutoffs = [retention_cutoff(r, staging_months) for r in runs]
    ledger_cutoffs = [retention_cutoff(r, ledger_months) for r in runs]
    old_staging = staging.filter((F.col("status") == "S")
                                 & created_on_or_before("creation_date", staging_cutoffs[-1]))
    staged = reconcile_staging(old_staging, ledger).select(
        F.lit("staging").alias("table_name"),
        first_run_index("creation_date", staging_cutoffs).alias("_first"),
        F.when(F.col("action") == "purge", F.lit("purged")).otherwise(F.col("action"))
        .alias("action"))
    old_ledger = select_settled_ledger(ledger, runs[-1], ledger_months)
    ledgered = archive_candidates(old_ledger, archive).select(
        F.lit("ledger").alias("table_name"),
        first_run_index("creation_date", ledger_cutoffs).alias("_first"), "action")
    firsts = (staged.unionByName(ledgered)
              .groupBy("table_name", "_first", "action").agg(F.count(F.lit(1)).alias("_rows")))
    run_times = F.array(*[ts_literal(r) for r in runs])
    later = F.explode(F.sequence(F.col("_first"), F.lit(len(runs) - 1)))
    return (firsts.withColumn("_run", later)
            .groupBy(F.element_at(run_times, F.col("_run") + 1).alias("run_as_of"),
                     "table_name", "action")
            .agg(F.sum("_rows").cast("bigint").alias("rows")))


def repeated_orphans(actions: DataFrame) -> DataFrame:
    """``id_record, runs, first_run, last_run``: staging rows two runs or more call orphans.

    Reads per-run actions (``run_as_of, table_name, id_record, action``) as
    the catch-up returns them.  An orphan stays in staging, so each later run
    reports it again until its ledger row appears.  One aggregation on
    ``id_record``, which holds one row per run.
    """
    return (actions.filter((F.col("table_name") == "staging") & (F.col("action") == "E004"))
            .groupBy("id_record")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("run_as_of").alias("first_run"),
                 F.max("run_as_of").alias("last_run"))
            .filter(F.col("runs") >= 2))
