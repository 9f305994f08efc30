"""Batch intake: answer every request, stage the accepted ones.

A request is handled as if requests ran one at a time in ``arrival_seq``
order against the staging table: the first failing field check answers it;
otherwise an id already staged once is a ``duplicate`` and one staged twice or
more is ``duplicate_ambiguous``; among the remaining requests of one id the
earliest arrival is accepted and the rest are duplicates of it.  A rejected
request does not use up its id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.functions import join_to_keys, written
from topupflow.operators.keys import counts_of_keys
from topupflow.operators.validation import validate_requests
from topupflow.sources.schemas import STAGING

CLASSIFIED_COLUMNS = ["arrival_seq", "received_at", "transaction_id", "overall_id",
                      "billing_account", "refill_date", "refill_amount", "reason", "accepted"]

# created_by written on rows staged by intake.
INTAKE_USER = "SOA"


def classify_intake(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """:func:`classify_against` the rows of ``staging``."""
    return classify_against(requests, lambda ids: counts_of_keys(staging.select("transaction_id"), ids,
                                                                 "transaction_id", "staged_count"))


def classify_against(requests: DataFrame, staged_counts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row per request with its final ``reason`` and ``accepted`` flag.

    ``staged_counts`` is given a table with a row for each ``transaction_id``
    asked for, and returns the ``staged_count`` of those that are staged.

    Requests that fail a field check are answered at once.  Every valid
    request carries a non-NULL id, and all requests of one id share its
    staging count, so one aggregation per id gives both that count and the
    id's first valid arrival, and a single join back answers every valid
    request: staged twice or more is ``duplicate_ambiguous``, once is
    ``duplicate``, and otherwise only the first arrival is accepted.  Only
    valid requests take part in the shuffle keyed on the id, and Spark can
    split a hot id when the answers are joined back.
    """
    checked = validate_requests(requests)
    failed = checked.filter(F.col("reason").isNotNull()).withColumn("accepted", F.lit(False))
    valid = checked.filter(F.col("reason").isNull())
    per_id = written(valid.groupBy("transaction_id").agg(F.min("arrival_seq").alias("first_arrival")), "per_id")
    per_id = per_id.join(staged_counts(per_id.select("transaction_id")), "transaction_id", "left")
    staged = F.coalesce(F.col("staged_count"), F.lit(0))
    reason = (F.when(staged >= 2, F.lit("duplicate_ambiguous"))
              .when(staged == 1, F.lit("duplicate"))
              .when(F.col("arrival_seq") != F.col("first_arrival"), F.lit("duplicate")))
    answered = (join_to_keys(valid, per_id, "transaction_id")
                .withColumn("reason", reason)
                .withColumn("accepted", F.col("reason").isNull()))
    return (failed.select(*CLASSIFIED_COLUMNS)
            .unionByName(answered.select(*CLASSIFIED_COLUMNS)))


def classify_with_history(requests: DataFrame, archive: DataFrame, ledger: DataFrame,
                          staging: DataFrame) -> DataFrame:
    """Like :func:`classify_intake`, but an id is known for ever once any table has held it.

    Purges and archiving take rows out of staging, so staging alone would let a
    replay of an old request in, and it would be billed twice.  Every known id
    is a ``duplicate``; ``known_in`` names the first of archive, ledger,
    staging and feed (accepted earlier in this run) that holds it.
    """
    checked = validate_requests(requests)
    failed = checked.filter(F.col("reason").isNotNull()).withColumns(
        {"accepted": F.lit(False), "known_in": F.lit(None).cast("string")})
    valid = checked.filter(F.col("reason").isNull())
    places = {"archive": archive, "ledger": ledger, "staging": staging}
    ids = [df.filter(F.col("transaction_id").isNotNull()).select("transaction_id", F.lit(name).alias("place"))
           for name, df in places.items()]
    # The places happen to be in alphabetical order, so the least name is the first place.
    known = (ids[0].unionByName(ids[1]).unionByName(ids[2])
             .groupBy("transaction_id").agg(F.min("place").alias("place")))
    per_id = (valid.groupBy("transaction_id").agg(F.min("arrival_seq").alias("first_arrival"))
              .join(known, "transaction_id", "left"))
    known_in = F.coalesce("place", F.when(F.col("arrival_seq") != F.col("first_arrival"), F.lit("feed")))
    answered = (join_to_keys(valid, per_id, "transaction_id")
                .withColumn("known_in", known_in)
                .withColumn("accepted", F.col("known_in").isNull())
                .withColumn("reason", F.when(~F.col("accepted"), F.lit("duplicate"))))
    columns = [*CLASSIFIED_COLUMNS, "known_in"]
    return failed.select(*columns).unionByName(answered.select(*columns))


def stage_rows(numbered: DataFrame) -> DataFrame:
    """Staging rows for accepted, numbered requests: text unchanged, status NULL."""
    return numbered.select(
        F.col("id_record").cast("bigint"), "transaction_id", "overall_id", "billing_account",
        "refill_date", "refill_amount", F.lit(None).cast("string").alias("status"),
        F.lit(INTAKE_USER).alias("created_by"), F.col("received_at").alias("creation_date"),
        F.lit(None).cast("bigint").alias("last_updated_by"),
        F.lit(None).cast("timestamp_ntz").alias("last_update_date"),
    ).select([F.col(f.name).cast(f.dataType) for f in STAGING.fields])


def intake_responses(classified: DataFrame, numbered: DataFrame) -> DataFrame:
    """``arrival_seq, result_code, reason, id_record``: 0 for accepted, 1 otherwise.

    ``known_in`` is kept where the classification has it.
    """
    extra = [c for c in ("known_in",) if c in classified.columns]
    rejected = classified.filter(~F.col("accepted")).select(
        "arrival_seq", F.lit(1).alias("result_code"), "reason",
        F.lit(None).cast("bigint").alias("id_record"), *extra)
    accepted = numbered.select("arrival_seq", F.lit(0).alias("result_code"),
                               F.lit(None).cast("string").alias("reason"), "id_record", *extra)
    return rejected.unionByName(accepted)


def intake_counts(classified: DataFrame) -> DataFrame:
    """``received_day, reason, requests``: outcomes per receipt day (NULL reason = accepted)."""
    return classified.groupBy(F.to_date("received_at").alias("received_day"), "reason") \
        .agg(F.count(F.lit(1)).alias("requests"))
