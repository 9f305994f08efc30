"""Jobs rewrite the months that they change and pass the others on; all rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from topupflow.context import RunContext
from topupflow.operators.retention import with_presence
from topupflow.plans.promotion import run_promotion
from topupflow.plans.retention import run_retention
from topupflow.sources import Tables, new_run_dir, write_table
from topupflow.sources.schemas import TABLES

CTX = RunContext(as_of=datetime(2025, 6, 30, 23), user_id=1, request_id=5)


def _row(name, **values):
    return tuple(values.get(f.name) for f in TABLES[name])


def _staged(number, month, status="S"):
    return _row("topup_staging", id_record=number, transaction_id=f"T{number}", overall_id="O", billing_account="BA",
                refill_date=datetime(2024, 1, 1), refill_amount=Decimal(1), status=status, created_by="SOA",
                creation_date=datetime(*month, 15))


def _promoted(number, month, settled):
    return _row("topup_ledger", id_record=number, transaction_id=f"T{number}", creation_date=datetime(*month, 15),
                created_by=1, gl_status="S" if settled else None)


@pytest.fixture
def tables(spark):
    rows = {
        "topup_staging": [_staged(1, (2024, 3)), _staged(2, (2024, 4)), _staged(3, (2024, 5)), _staged(4, (2025, 1)),
                          _staged(5, (2025, 6), None)],
        "topup_ledger": [_promoted(1, (2024, 3), False), _promoted(3, (2024, 5), True), _promoted(4, (2025, 1), True)],
        "topup_archive": [], "error_log": []}
    root, found = new_run_dir(spark, "months"), Tables(spark, {})
    for name, own in rows.items():
        write_table(spark.createDataFrame(own, TABLES[name]), f"{root}/{name}")
        found = found.appended(name, f"{root}/{name}")
    return found


def _ids(tables, name):
    return sorted(r.id_record for r in tables.df(name).collect())


def test_untouched_months_stay_where_they_are(tables):
    first = run_retention(tables, CTX.at(datetime(2025, 3, 31, 23)), 12, 18)
    assert first.counts == {"purged": 1, "e004": 0, "archived": 0, "e003": 0}
    # The ledger lost nothing, so it is still the table as given.
    assert first.tables.paths["topup_ledger"] == tables.paths["topup_ledger"]
    months = {p.rsplit("=")[-1]: p for p in first.tables.paths["topup_staging"]}
    assert sorted(months) == ["202404", "202405", "202501", "202506"]

    second = run_retention(first.tables, CTX, 12, 13)
    assert second.counts == {"purged": 1, "e004": 1, "archived": 1, "e003": 0}
    later = {p.rsplit("=")[-1]: p for p in second.tables.paths["topup_staging"]}
    # May lost its only row.  April has an orphan that stays, so nobody writes it again.
    assert later == {m: p for m, p in months.items() if m != "202405"}
    assert _ids(second.tables, "topup_staging") == [2, 4, 5]
    assert _ids(second.tables, "topup_ledger") == [1, 4] and _ids(second.tables, "topup_archive") == [3]

    promoted = run_promotion(second.tables, CTX)
    last = {p.rsplit("=")[-1]: p for p in promoted.tables.paths["topup_staging"]}
    assert {m for m in last if last[m] != later[m]} == {"202506"}
    assert {r.id_record: r.status for r in promoted.tables.df("topup_staging").collect()} == {2: "S", 4: "S", 5: "S"}


def test_promoted_rows_are_not_written_again_by_retention(tables):
    promoted = run_promotion(tables, CTX)
    [added] = set(promoted.tables.paths["topup_ledger"]) - set(tables.paths["topup_ledger"])
    kept = run_retention(promoted.tables, CTX, 12, 13)
    assert kept.counts["archived"] == 1
    # The month of May is written again with the table as given, the new rows stay where promotion put them.
    assert added in kept.tables.paths["topup_ledger"]
    assert _ids(kept.tables, "topup_ledger") == [1, 4, 5]


def test_a_table_may_lose_every_row(spark, tables):
    root = new_run_dir(spark, "months")
    write_table(spark.createDataFrame([_staged(1, (2024, 3))], TABLES["topup_staging"]), root)
    run = run_retention(tables.replaced("topup_staging", root), CTX, 12, 18)
    assert run.counts["purged"] == 1 and _ids(run.tables, "topup_staging") == []


def test_presence_is_exact_across_bitmap_ranges(spark):
    held = {1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 65_537, 9_999_999_999}
    table = spark.createDataFrame([(k,) for k in held for _ in range(2)] + [(None,)], "id_record long")
    asked = sorted({k + d for k in held for d in (-1, 0, 1)} | {0})
    rows = spark.createDataFrame([(k,) for k in asked] + [(None,)], "id_record long")
    found = {r.id_record: r.held for r in with_presence(rows, table, "held").collect()}
    assert found == {k: k in held for k in asked} | {None: False}
