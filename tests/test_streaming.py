"""Streams over several ordered files, with a stop, a restart and a replayed batch."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from topupflow.operators import promotion as promo
from topupflow.plans.promotion import DEFAULT_CONTEXT, PROMOTION_TABLES
from topupflow.sources import Tables, new_run_dir
from topupflow.sources.schemas import STAGING
from topupflow.streaming.promote_stream import PromoteStream, start_promote_stream


def _split(table_path, order, parts, folder):
    """Write the table as ``parts`` files in ``order``, with increasing modification times."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def base_dir(sf0001):
    return sf0001


def _drain(query):
    query.awaitTermination()


def test_promote_stream_equals_batch_promotion(spark, base_dir):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _split(f"{base_dir}/topup_staging.parquet", "id_record", 3, source)
    run_dir = new_run_dir(spark, "test-stream-promote")
    base = Tables.from_dir(spark, base_dir, PROMOTION_TABLES)
    stream = PromoteStream(base, DEFAULT_CONTEXT, f"{run_dir}/outputs")
    _drain(start_promote_stream(spark, source, stream, f"{run_dir}/checkpoint",
                                max_files_per_trigger=1))
    assert stream.outputs.commits().count() == 3
    stream.handle(spark.read.schema(STAGING).parquet(source), 1)

    expected = promo.decide_promotion(promo.select_pending(base.df("topup_staging")),
                                      base.df("topup_ledger"))
    cols = ["id_record", "transaction_id", "outcome", "new_status"]
    got = stream.outcomes().select(cols)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(cols)).count() == 0
    inserted = expected.filter("outcome = 'inserted'").count()
    assert stream.appended().count() == inserted

    # per-batch counts add up to the batch outcomes, and the running totals end there
    counts = stream.counts().collect()
    want = {r.outcome: r["count"] for r in expected.groupBy("outcome").count().collect()}
    totals = {}
    for r in sorted(counts, key=lambda r: r.batch_id):
        totals[r.outcome] = totals.get(r.outcome, 0) + r.rows
        assert r.running_rows == totals[r.outcome]
    assert totals == want and {r.batch_id for r in counts} <= {0, 1, 2}
    assert stream.staging().count() == base.df("topup_staging").count()
