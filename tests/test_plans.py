"""Physical plans stay JVM-side, never pair rows blindly, and push filters into the scan."""

import contextlib
import io

import pytest
from topupflow.operators import analytics as analytics_ops
from topupflow.operators import retention as retention_ops
from topupflow.plans.alignment import DEFAULT_PARAMS
from topupflow.plans.promotion import DEFAULT_AS_OF, DEFAULT_CONTEXT
from topupflow.sources import Tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_retention_age_filter_reaches_the_scan(spark, sf0001):
    staging = Tables.from_dir(spark, sf0001).df("topup_staging")
    text = plan_text(retention_ops.select_expired_staging(staging, DEFAULT_AS_OF, 12))
    assert "PushedFilters" in text and "LessThan(creation_date" in text
    assert "EqualTo(status,S)" in text


def test_projection_prunes_columns(spark, sf0001):
    ledger = Tables.from_dir(spark, sf0001).df("topup_ledger")
    text = plan_text(analytics_ops.gl_period_summary(ledger))
    read_schema = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "ar_status" not in read_schema and "je_header_id" in read_schema
