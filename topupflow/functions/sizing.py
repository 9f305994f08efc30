"""Join-strategy helpers: broadcasts behind a size check, and joins that Spark can split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupflow.sources import new_run_dir, write_table

# Dimension tables (sequence assignments, types, sources, lookups, address
# book) are small by nature; beyond this many rows they are joined by shuffle.
DIMENSION_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when it really holds at most ``max_rows`` rows.

    The count is one cheap job on a dimension table.  Larger tables keep the
    default plan, where adaptive execution may still broadcast them if the
    shuffled size turns out small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_to_keys(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows.join(per_key, key, how)`` for a ``per_key`` with one row per key.

    ``per_key`` usually comes out of an aggregation that has already
    partitioned it by ``key``.  Joined in the same plan, Spark could not split
    a key that holds many of the rows.  It is therefore written first, so that
    adaptive execution can split any skewed partition of the join.
    """
    return rows.join(written(per_key, "per_key"), key, how)
