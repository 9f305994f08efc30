"""Approximate reports stay within their allowed error of the exact answers."""

import math

import duckdb

from topupflow.plans import analytics as plan
from topupflow.plans.intake_sql import INTAKE_CTES


def _con(base_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW topup_requests AS SELECT * FROM '{base_dir}/topup_requests.parquet'")
    for name in ("topup_staging", "topup_ledger", "topup_archive"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{base_dir}/{name}.parquet'")
    return con


def test_distinct_accounts_within_five_percent(spark, sf001):
    exact = dict((d, (n, r)) for d, n, r in _con(sf001).execute("""
        SELECT CAST(received_at AS DATE), count(DISTINCT nullif(billing_account, '')), count(*)
        FROM topup_requests GROUP BY 1""").fetchall())
    rows = plan.approx_distinct_accounts_by_day(spark, sf001).collect()
    assert {r.day for r in rows} == set(exact)
    for r in rows:
        accounts, requests = exact[r.day]
        assert r.requests == requests
        assert abs(r.accounts - accounts) <= 0.05 * accounts


def test_lag_quantiles_within_rank_error(spark, sf001):
    lags = {}
    for month, lag in _con(sf001).execute(INTAKE_CTES + """
        SELECT CAST(date_trunc('month', received_at) AS DATE),
               date_diff('day', CAST(refill_date AS DATE), CAST(received_at AS DATE))
        FROM checked WHERE check_reason IS NULL""").fetchall():
        lags.setdefault(month, []).append(lag)
    rows = plan.approx_refill_lag_quantiles(spark, sf001).collect()
    assert {r.month for r in rows} == set(lags)

    def exact(values, q):
        q = min(max(q, 0.0), 1.0)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in rows:
        values = sorted(lags[r.month])
        assert r.requests == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact(values, q - 0.01) <= got <= exact(values, q + 0.01)
