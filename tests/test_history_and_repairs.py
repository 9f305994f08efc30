"""Intake against history, orphan repair, open rejections and control totals; all rows are made up."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from topupflow.context import RunContext
from topupflow.operators.analytics import open_rejections
from topupflow.plans import cycle
from topupflow.plans.retention import run_orphan_repair, run_retention
from topupflow.sources import Tables, new_run_dir, write_table
from topupflow.sources.schemas import ARCHIVE, ERRORS, LEDGER, REQUESTS, STAGING

OLD, NEW = datetime(2023, 1, 10), datetime(2024, 4, 20)
CTX = RunContext(as_of=datetime(2024, 4, 30, 12, 0, 0), user_id=7, request_id=55)


def request(seq, transaction, account="BA", amount="5"):
    values = dict(arrival_seq=seq, received_at=NEW, billing_account=account, refill_date_raw="1/4/2024",
                  refill_amount_raw=amount, transaction_id=transaction, overall_id="O")
    return tuple(values[f.name] for f in REQUESTS)


def staged(number, transaction, status="S", created=OLD, account="BA"):
    return (number, transaction, "O", account, OLD, Decimal(10), status, "SOA", created, None, None)


def kept(schema, number, transaction, **more):
    values = {f.name: None for f in schema} | dict(
        id_record=number, transaction_id=transaction, billing_account="BA", refill_amount=Decimal(10),
        creation_date=OLD, created_by=1) | more
    if schema is ARCHIVE:
        values |= dict(creation_date_bck=OLD, created_by_bck=1, request_id_bck=1)
    return tuple(values[f.name] for f in schema)


def tables(spark, requests=(), staging=(), ledger=(), archive=()):
    root, out = new_run_dir(spark, "history_test"), Tables(spark)
    for name, rows, schema in (("topup_requests", requests, REQUESTS), ("topup_staging", staging, STAGING),
                               ("topup_ledger", ledger, LEDGER), ("topup_archive", archive, ARCHIVE),
                               ("error_log", (), ERRORS)):
        write_table(spark.createDataFrame(list(rows), schema), f"{root}/{name}")
        out = out.replaced(name, f"{root}/{name}")
    return out


def test_orphans_are_purged_or_promoted_and_not_reported_again(spark):
    given = tables(spark, staging=[
        staged(1, "FINE"), staged(2, "GONE"), staged(3, "LOST"), staged(4, "LOST"), staged(5, "REFUSED", account=None),
        staged(6, "FINE"), staged(7, None), staged(8, "YOUNG", created=NEW), staged(9, "WAITS", status=None)],
        ledger=[kept(LEDGER, 1, "FINE")], archive=[kept(ARCHIVE, 2, "GONE")])
    actions, after = run_orphan_repair(given, CTX)
    assert {r.id_record: (r.transaction_id, r.action) for r in actions.collect()} == {
        2: ("GONE", "purged"), 3: ("LOST", "inserted"), 4: ("LOST", "E001"), 5: ("REFUSED", "E002"),
        6: ("FINE", "E001"), 7: (None, "inserted")}
    status = {r.id_record: r.status for r in after.df("topup_staging").collect()}
    assert status == {1: "S", 3: "S", 4: "E", 5: "E", 6: "E", 7: "S", 8: "S", 9: "S"}
    assert run_retention(after, CTX).counts["e004"] == 0


def test_a_rejection_is_open_until_its_id_is_delivered(spark):
    given = tables(spark,
                   [request(1, "TWICE", amount="x"), request(2, "TWICE", account=None), request(3, "FIXED", amount="x"),
                    request(4, "FIXED"), request(5, "BROKEN"), request(6, "BROKEN", amount="x"), request(7, None),
                    request(8, ""), request(9, "STAG", amount="x"), request(10, "stag", amount=None),
                    request(11, "ARCH", amount="x")],
                   [staged(1, "STAG"), staged(2, None)], archive=[kept(ARCHIVE, 9, "ARCH")])
    rows = open_rejections(*(given.df(f"topup_{n}") for n in ("requests", "staging", "ledger", "archive"))).collect()
    assert {r.arrival_seq: (r.transaction_id, r.reason, r.refill_amount, r.attempts) for r in rows} == {
        2: ("TWICE", "account_missing", Decimal(5), 2), 7: (None, "transaction_id_missing", Decimal(5), 1),
        8: ("", "transaction_id_missing", Decimal(5), 1), 10: ("stag", "amount_missing", None, 1)}


def test_control_totals_balance_by_hand(spark):
    given = tables(spark, [request(1, "A"), request(2, "A"), request(3, "B", amount="7")],
                   [staged(1, "OLD"), staged(2, "LEFT"), staged(3, "OLD2", status=None, created=NEW)],
                   [kept(LEDGER, 1, "OLD", ar_status="S"), kept(LEDGER, 9, "OPEN", refill_amount=None)])
    rows = cycle.run_control_totals(given, CTX, 12, 12).collect()
    units = [f"{part}_{unit}" for unit in ("rows", "amount") for part in ("opening", "added", "removed", "closing")]
    assert {r.table_name: [int(r[u]) for u in units] for r in rows} == {
        "staging": [3, 2, 1, 4, 30, 12, 10, 32], "ledger": [2, 3, 1, 4, 10, 22, 10, 22],
        "archive": [0, 1, 0, 1, 0, 10, 0, 10]}
