"""Promotion and retention rules on small hand-built tables (all values made up)."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from topupflow.context import RunContext
from topupflow.functions import retention_cutoff, shift_months
from topupflow.operators import promotion as promo
from topupflow.operators import retention as ret
from topupflow.plans.promotion import promote_until_stable_run
from topupflow.plans.retention import run_retention
from topupflow.sources import Tables, new_run_dir, write_table
from topupflow.sources.schemas import ARCHIVE, ERRORS, LEDGER, STAGING

T0 = datetime(2024, 1, 10, 9, 0, 0)
CTX = RunContext(as_of=datetime(2024, 4, 30, 12, 0, 0), user_id=7, request_id=55)


def staging_row(id_record, tid, account="BA", status=None, created=T0):
    return (id_record, tid, f"O{id_record}", account, T0, Decimal(10), status, "SOA", created, None,
            None)


def ledger_row(id_record, tid="L", created=T0, ar=None, mtfs=None, ko=None, gl=None):
    values = {f.name: None for f in LEDGER}
    values.update(id_record=id_record, transaction_id=tid, billing_account="BA",
                  creation_date=created, created_by=1, ar_status=ar, mtfs_result=mtfs,
                  ko_ar_status=ko, gl_status=gl)
    return tuple(values[f.name] for f in LEDGER)


PROMOTION_STAGING = [
    staging_row(1, "ONE"),                          # inserted
    staging_row(2, "DONE", status="S"),             # untouched
    staging_row(3, "TRIPLE"), staging_row(4, "TRIPLE"), staging_row(5, "TRIPLE", status="E"),
    staging_row(6, "MIX", account=None), staging_row(7, "MIX"), staging_row(8, "MIX", account=None),
    staging_row(9, "INLEDGER"),
    staging_row(10, "TWICE"), staging_row(11, "TWICE"),
    staging_row(12, None), staging_row(13, None),   # NULL ids: both inserted
    staging_row(14, None, account=None),            # NULL id, refused
    staging_row(15, "ALLBAD", account=None), staging_row(16, "ALLBAD", account=None),
    staging_row(17, "ODD", status="X"),             # unknown status: not pending
]
PROMOTION_LEDGER = [ledger_row(100, "INLEDGER"), ledger_row(101, "TWICE"),
                    ledger_row(102, "TWICE")]
EXPECTED_OUTCOMES = {
    1: "inserted", 3: "inserted", 4: "E001", 5: "E001", 6: "E002", 7: "inserted", 8: "E001",
    9: "E001", 10: "E001", 11: "E001", 12: "inserted", 13: "inserted", 14: "E002",
    15: "E002", 16: "E002",
}


@pytest.fixture(scope="module")
def decided(spark):
    staging = spark.createDataFrame(PROMOTION_STAGING, STAGING)
    ledger = spark.createDataFrame(PROMOTION_LEDGER, LEDGER)
    return promo.decide_promotion(promo.select_pending(staging), ledger)


def test_promotion_outcomes(decided):
    assert {r.id_record: r.outcome for r in decided.collect()} == EXPECTED_OUTCOMES


def test_ledger_rows_copy_payload_and_stamp_the_run(decided):
    rows = promo.ledger_rows(decided.filter(F.col("outcome") == "inserted"), CTX).collect()
    assert len(rows) == 5 and len(rows[0]) == 41
    one = next(r for r in rows if r.id_record == 1)
    assert (one.transaction_id, one.overall_id, one.refill_amount) == ("ONE", "O1", 10)
    assert (one.creation_date, one.created_by, one.request_id) == (CTX.as_of, 7, 55)
    assert one.ar_status is None and one.last_update_date is None


def test_staging_keeps_every_row(spark, decided):
    staging = spark.createDataFrame(PROMOTION_STAGING, STAGING)
    after = {r.id_record: r for r in promo.updated_staging(staging, decided, CTX).collect()}
    assert len(after) == len(PROMOTION_STAGING)
    assert after[2].status == "S" and after[2].last_updated_by is None
    assert after[17].status == "X"
    assert after[1].status == "S" and after[1].last_update_date == CTX.as_of
    assert after[4].status == "E" and after[4].last_updated_by == 7


def test_error_rows_keyed_by_transaction(decided):
    errors = promo.promotion_errors(decided, CTX).collect()
    assert len(errors) == sum(1 for o in EXPECTED_OUTCOMES.values() if o != "inserted")
    keys = {e.event_key for e in errors}
    assert "TRANSACTION_ID = MIX" in keys and "TRANSACTION_ID = " in keys
    assert all(e.current_table == "TOPUP_LEDGER" and e.event_table == "TOPUP_STAGING"
               for e in errors)


def _tables(spark, staging, ledger, archive=(), errors=()):
    root = new_run_dir(spark, "test-input")
    paths = {}
    for name, rows, schema in (("topup_staging", staging, STAGING),
                               ("topup_ledger", ledger, LEDGER),
                               ("topup_archive", archive, ARCHIVE),
                               ("error_log", errors, ERRORS)):
        write_table(spark.createDataFrame(list(rows), schema), f"{root}/{name}")
        paths[name] = [f"{root}/{name}"]
    return Tables(spark, paths)


def test_second_promotion_inserts_nothing(spark):
    tables = _tables(spark, PROMOTION_STAGING, PROMOTION_LEDGER)
    final, runs = promote_until_stable_run(tables, CTX)
    assert runs == 2
    statuses = {r.id_record: r.status for r in final.df("topup_staging").collect()}
    assert statuses[6] == "E" and statuses[1] == "S"
    ledger_ids = [r.transaction_id for r in final.df("topup_ledger").collect()]
    assert ledger_ids.count("TRIPLE") == 1 and ledger_ids.count("MIX") == 1


# ---- retention -----------------------------------------------------------

def test_month_end_maps_to_month_end():
    assert shift_months(date(2024, 4, 30), -1) == date(2024, 3, 31)
    assert shift_months(date(2024, 5, 31), -3) == date(2024, 2, 29)
    assert shift_months(date(2023, 5, 31), -3) == date(2023, 2, 28)
    assert shift_months(date(2024, 3, 15), -1) == date(2024, 2, 15)
    assert shift_months(date(2024, 3, 30), -1) == date(2024, 2, 29)
    assert shift_months(date(2024, 1, 31), -13) == date(2022, 12, 31)
    assert retention_cutoff(datetime(2024, 4, 30, 12), 1) == date(2024, 3, 31)


RET_STAGING = [
    staging_row(1, "A", status="S", created=datetime(2024, 3, 31, 23, 59, 59)),  # purged
    staging_row(2, "B", status="S", created=datetime(2024, 4, 1, 0, 0, 0)),      # kept
    staging_row(3, "C", status="E", created=datetime(2020, 1, 1)),               # kept
    staging_row(4, "D", status=None, created=datetime(2020, 1, 1)),              # kept
    staging_row(5, "E", status="S", created=datetime(2020, 1, 1)),               # orphan: E004
    staging_row(6, "F", status="S", created=datetime(2020, 1, 1)),               # ledger archived now
]
OLD = datetime(2024, 3, 1)
RET_LEDGER = [
    ledger_row(1), ledger_row(2),
    ledger_row(6, created=OLD, gl="S"),                       # archived, staging 6 still purged
    ledger_row(10, created=OLD, ar="S"), ledger_row(11, created=OLD, mtfs="OK"),
    ledger_row(12, created=OLD, ko="S"),
    ledger_row(13, created=OLD),                               # all marks NULL: kept
    ledger_row(14, created=OLD, ar="E", mtfs="KO"),            # other values: kept
    ledger_row(15, created=OLD, ar="S"),                       # already archived: E003, kept
    ledger_row(16, created=datetime(2024, 4, 1), ar="S"),      # too young
]
RET_ARCHIVE = [tuple(list(ledger_row(15)) + [datetime(2023, 1, 1), 1, 9])]


def test_retention_actions(spark):
    tables = _tables(spark, RET_STAGING, RET_LEDGER, RET_ARCHIVE)
    run = run_retention(tables, CTX, staging_months=1, ledger_months=1)
    assert run.return_code == 0
    actions = {(r.table_name, r.id_record): r.action for r in run.actions.collect()}
    assert actions == {
        ("staging", 1): "purged", ("staging", 5): "E004", ("staging", 6): "purged",
        ("ledger", 6): "archived", ("ledger", 10): "archived", ("ledger", 11): "archived",
        ("ledger", 12): "archived", ("ledger", 15): "E003",
    }
    staging_ids = {r.id_record for r in run.tables.df("topup_staging").collect()}
    assert staging_ids == {2, 3, 4, 5}
    ledger_ids = {r.id_record for r in run.tables.df("topup_ledger").collect()}
    assert ledger_ids == {1, 2, 13, 14, 15, 16}
    archive = run.tables.df("topup_archive")
    assert archive.count() == 1 + 4
    added = archive.filter(F.col("request_id_bck") == 55).collect()
    assert {r.created_by_bck for r in added} == {7} and {r.creation_date_bck for r in added} == {
        CTX.as_of}
    errors = run.tables.df("error_log").collect()
    assert sorted((e.error_code, e.event_key) for e in errors) == [
        ("E003", "ID_RECORD = 15"), ("E004", "ID_RECORD = 5")]
    # every ledger row is either kept or archived, never both or neither
    archived_now = {r.id_record for r in added}
    assert ledger_ids.isdisjoint(archived_now)
    assert ledger_ids | archived_now == {r[0] for r in RET_LEDGER}


def test_missing_month_count_changes_nothing(spark):
    tables = _tables(spark, RET_STAGING, RET_LEDGER, RET_ARCHIVE)
    run = run_retention(tables, CTX, staging_months=None, ledger_months=1)
    assert run.return_code == 1 and run.tables is tables


def test_expired_selection_is_a_pushed_range(spark):
    staging = spark.createDataFrame(RET_STAGING, STAGING)
    expired = ret.select_expired_staging(staging, CTX.as_of, 1)
    assert {r.id_record for r in expired.collect()} == {1, 5, 6}
