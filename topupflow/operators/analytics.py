"""Operational reports over requests, staging, ledger and archive.

All of these are grouped aggregations (partial aggregation before the
shuffle, so a hot account or id costs one row per partition), semi/anti joins
on ``id_record`` (unique), or approximate sketches where the exact answer is
not needed.  None collects rows to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupflow.functions import blank_to_null, hours_between, month_of, ts_literal
from topupflow.operators.retention import is_settled
from topupflow.operators.validation import validate_requests
from topupflow.sources.schemas import AMOUNT

# Relative standard deviation of the distinct-account sketch; the estimate
# stays well inside 5% of the exact count.
DISTINCT_ACCOUNTS_RSD = 0.01
# Accuracy of the lag quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000

PAYLOAD_COMPARED = ["transaction_id", "billing_account", "refill_date", "refill_amount"]


def _same(a: str, b: str, columns: list[str]) -> F.Column:
    out = F.lit(True)
    for c in columns:
        out = out & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return out


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that pass every field check, with parsed date and amount."""
    return validate_requests(requests).filter(F.col("reason").isNull())


def refill_lag_days() -> F.Column:
    """Whole days from the refill date to the calendar day of receipt."""
    return F.datediff(F.to_date("received_at"), F.to_date("refill_date"))


def settlement_status_by_month(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    cols = lambda place: [F.lit(place).alias("place"), month_of("creation_date").alias("month"),
                          is_settled().alias("settled"), "refill_amount"]
    both = ledger.select(*cols("ledger")).unionByName(archive.select(*cols("archive")))
    return both.groupBy("place", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("settled").alias("settled"),
        F.sum("refill_amount").alias("amount"))


def account_refill_summary(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Per account over ledger and archive; an id in both counts once, with its ledger values."""
    cols = ["id_record", "billing_account", "refill_amount", "refill_date"]
    only_archived = archive.select(*cols).join(ledger.select("id_record"), "id_record",
                                               "left_anti")
    rows = ledger.select(*cols).unionByName(only_archived)
    return rows.groupBy("billing_account").agg(
        F.count(F.lit(1)).alias("topups"), F.sum("refill_amount").alias("amount"),
        F.min("refill_date").alias("first_refill"), F.max("refill_date").alias("last_refill"))


def approx_distinct_accounts_by_day(requests: DataFrame) -> DataFrame:
    """Estimated distinct accounts (HyperLogLog++) and exact request count per receipt day."""
    return requests.groupBy(F.to_date("received_at").alias("day")).agg(
        F.approx_count_distinct(blank_to_null("billing_account"), DISTINCT_ACCOUNTS_RSD)
        .cast("double").alias("accounts"),
        F.count(F.lit(1)).alias("requests"))


def approx_refill_lag_quantiles(requests: DataFrame) -> DataFrame:
    """Approximate 0.5 / 0.9 / 0.99 quantiles of refill lag per receipt month."""
    q = F.percentile_approx(refill_lag_days(), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_month = valid_requests(requests).groupBy(month_of("received_at").alias("month")) \
        .agg(q.alias("q"), F.count(F.lit(1)).alias("requests"))
    return per_month.select("month", *[F.col("q")[i].cast("double").alias(name)
                                       for i, name in enumerate(["p50", "p90", "p99"])],
                            "requests")


def promotion_latency_by_month(staging: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hours from staging to ledger creation for the same id_record, per intake month."""
    pairs = staging.select("id_record", F.col("creation_date").alias("staged_at")).join(
        ledger.select("id_record", F.col("creation_date").alias("promoted_at")), "id_record")
    return (pairs.withColumn("hours", hours_between("staged_at", "promoted_at"))
            .groupBy(month_of("staged_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("pairs"), F.avg("hours").alias("avg_hours"),
                 F.max("hours").alias("max_hours")))


def staged_amount_by_day(staging: DataFrame) -> DataFrame:
    return staging.groupBy(F.to_date("refill_date").alias("refill_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("refill_amount").alias("amount"),
        F.count_distinct("billing_account").alias("accounts"))


def gl_period_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("period_name", "gl_status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("refill_amount").alias("amount"),
        F.count_distinct("je_header_id").alias("journals"))


def late_refill_requests(requests: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Valid requests received at least ``min_lag_days`` after their refill date."""
    return (valid_requests(requests).withColumn("lag_days", refill_lag_days().cast("int"))
            .filter(F.col("lag_days") >= min_lag_days)
            .select("arrival_seq", "transaction_id", "refill_date", "received_at", "lag_days"))


def duplicate_payload_conflicts(requests: DataFrame, staging: DataFrame) -> DataFrame:
    """Ids sent or staged at least twice whose payloads (account, date, amount) disagree."""
    payload = F.struct("billing_account", "refill_date", "refill_amount")
    sent = valid_requests(requests).select("transaction_id", payload.alias("payload"),
                                           F.lit(1).alias("is_request"))
    staged = staging.filter(F.col("transaction_id").isNotNull()) \
        .select("transaction_id", payload.alias("payload"), F.lit(0).alias("is_request"))
    return (sent.unionByName(staged).groupBy("transaction_id")
            .agg(F.sum("is_request").cast("bigint").alias("requests"),
                 F.count_if(F.col("is_request") == 0).alias("staged"),
                 F.count_distinct("payload").alias("payloads"))
            .filter((F.col("requests") + F.col("staged") >= 2) & (F.col("payloads") > 1)))


def hot_accounts_top_k(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with most requests; ties by account, byte order.

    The counts are partial-aggregated, the top ``k`` taken per partition and
    merged, and only those ``k`` rows are ranked; the total is a scalar
    subquery, not a join.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    counts = (requests.filter(blank_to_null("billing_account").isNotNull())
              .groupBy("billing_account").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.desc("requests"), F.asc("billing_account")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("requests"), F.asc("billing_account")))
    return top.select(rank.cast("int").alias("rank"), "billing_account", "requests",
                      (F.col("requests") / total).cast("double").alias("share"))


def staging_duplicate_transactions(staging: DataFrame) -> DataFrame:
    return (staging.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("status") == "S").alias("promoted"),
                 F.min("id_record").alias("first_id"), F.max("id_record").alias("last_id"))
            .filter(F.col("rows") >= 2))


def ledger_duplicate_transactions(ledger: DataFrame) -> DataFrame:
    return (ledger.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("id_record").alias("first_id"),
                 F.max("id_record").alias("last_id"),
                 F.count_distinct("refill_amount").alias("amounts"))
            .filter(F.col("rows") >= 2))


def staging_ledger_reconciliation(staging: DataFrame, ledger: DataFrame,
                                  archive: DataFrame) -> DataFrame:
    """Staging rows with a finding: promoted_missing, status_lag or payload_mismatch."""
    s = staging.select("id_record", "status", *PAYLOAD_COMPARED).alias("s")
    lg = ledger.select("id_record", *PAYLOAD_COMPARED).withColumn("in_ledger", F.lit(True)) \
        .alias("l")
    ar = archive.select("id_record").distinct().withColumn("in_archive", F.lit(True)).alias("a")
    joined = (s.join(lg, F.col("s.id_record") == F.col("l.id_record"), "left")
              .join(ar, F.col("s.id_record") == F.col("a.id_record"), "left"))
    in_ledger = F.coalesce(F.col("l.in_ledger"), F.lit(False))
    in_archive = F.coalesce(F.col("a.in_archive"), F.lit(False))
    status = F.col("s.status")
    finding = (F.when((status == "S") & ~in_ledger & ~in_archive, F.lit("promoted_missing"))
               .when((status.isNull() | (status == "E")) & in_ledger, F.lit("status_lag"))
               .when(in_ledger & ~_same("s", "l", PAYLOAD_COMPARED), F.lit("payload_mismatch")))
    return (joined.select(F.col("s.id_record").alias("id_record"), status.alias("status"),
                          finding.alias("finding"))
            .filter(F.col("finding").isNotNull()))


def pending_backlog_age(staging: DataFrame, as_of: datetime) -> DataFrame:
    """Pending rows per status and age bucket (0-1, 2-7, 8-30, 31+ days) with amounts."""
    age = F.datediff(F.to_date(ts_literal(as_of)), F.to_date("creation_date"))
    bucket = (F.when(age <= 1, F.lit("0-1")).when(age <= 7, F.lit("2-7"))
              .when(age <= 30, F.lit("8-30")).otherwise(F.lit("31+")))
    pending = staging.filter(F.col("status").isNull() | (F.col("status") == "E"))
    return pending.groupBy("status", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("refill_amount").alias("amount"))


def archive_ledger_overlap(ledger: DataFrame, archive: DataFrame) -> DataFrame:
    """Ids in both ledger and archive, with both dates and whether the payloads agree."""
    lg = ledger.select("id_record", "creation_date", *PAYLOAD_COMPARED).alias("l")
    ar = archive.select("id_record", "creation_date_bck", *PAYLOAD_COMPARED).alias("a")
    return lg.join(ar, F.col("l.id_record") == F.col("a.id_record")).select(
        F.col("l.id_record").alias("id_record"), F.col("l.creation_date").alias("ledger_created"),
        F.col("a.creation_date_bck").alias("archived_at"),
        _same("l", "a", PAYLOAD_COMPARED).alias("same_payload"))


def promotion_retry_backlog(staging: DataFrame, errors: DataFrame) -> DataFrame:
    """``error_code, runs, rows, amount``: staged rows that still fail promotion.

    Promotion retries a failed row without limit, so this shows what keeps
    failing, why, and for how many runs.  The log names a row only by its
    transaction id; rows that share one share its entries, and rows without
    one have none (NULL code, 0 runs).  The code is that of the latest entry.
    Both sides are reduced to one row per id before they meet.
    """
    prefix = "TRANSACTION_ID = "
    latest = F.max(F.struct("start_date", (F.col("error_code") == "E001").alias("replay")))
    logged = (errors.filter(F.col("error_code").isin("E001", "E002") & F.col("event_key").startswith(prefix))
              .groupBy(F.expr(f"substring(event_key, {len(prefix) + 1})").alias("transaction_id"))
              .agg(F.countDistinct("request_id").alias("runs"), latest.alias("latest"))
              .select("transaction_id", "runs",
                      F.when(F.col("latest.replay"), F.lit("E001")).otherwise(F.lit("E002")).alias("error_code")))
    failed = (staging.filter(F.col("status") == "E")
              .groupBy(blank_to_null("transaction_id").alias("transaction_id"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("refill_amount").alias("amount")))
    return (failed.join(logged, "transaction_id", "left")
            .groupBy("error_code", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"))
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("amount").cast(AMOUNT).alias("amount")))


def open_rejections(requests: DataFrame, *known: DataFrame) -> DataFrame:
    """Requests that failed a field check and were never delivered correctly since.

    A rejection is settled once its transaction id is in one of the ``known``
    tables, on a valid request, or on a later one (which then speaks for the
    id).  So each id leaves at most its last request, found by one
    aggregation.  Requests without an id match nothing and always stay open.
    ``attempts`` counts all requests with the id.
    """
    sent = ["received_at", "billing_account", "reason", "refill_amount"]
    columns = ["arrival_seq", "received_at", "billing_account", "transaction_id", "reason", "refill_amount",
               "attempts"]
    checked = validate_requests(requests)
    has_id = blank_to_null("transaction_id").isNotNull()
    nameless = checked.filter(~has_id).withColumn("attempts", F.lit(1).cast("bigint"))
    last = (checked.filter(has_id).groupBy("transaction_id")
            .agg(F.max(F.struct("arrival_seq", *sent)).alias("last"), F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("reason").isNull()).alias("valid"))
            .filter(F.col("valid") == 0).select("transaction_id", "attempts", "last.*"))
    for table in known:
        last = last.join(table.select("transaction_id").distinct(), "transaction_id", "left_anti")
    return nameless.select(*columns).unionByName(last.select(*columns))


CONTROL_PARTS = ["opening", "added", "removed", "closing"]


def control_totals(tables: list[str], parts: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows and amounts of each table before, during and after a business cycle.

    ``parts`` maps (table, part) to top-ups, where part is one of opening,
    added, removed and closing.  A table balances when closing is opening plus
    added minus removed.  Tables without rows get zeros.
    """
    spark = next(iter(parts.values())).sparkSession
    rows = spark.createDataFrame([(t, None, None) for t in tables], "table_name string, part string, refill_amount decimal(38,10)")
    for (table, part), df in parts.items():
        rows = rows.unionByName(df.select(F.lit(table).alias("table_name"), F.lit(part).alias("part"),
                                          "refill_amount"))
    own = lambda part: F.coalesce(F.col("part") == part, F.lit(False))
    counts = [F.count_if(own(p)).alias(f"{p}_rows") for p in CONTROL_PARTS]
    amounts = [F.coalesce(F.sum(F.when(own(p), F.col("refill_amount"))), F.lit(0)).cast(AMOUNT).alias(f"{p}_amount")
               for p in CONTROL_PARTS]
    return rows.groupBy("table_name").agg(*counts, *amounts)
