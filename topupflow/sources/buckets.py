"""Tables stored in sorted hash buckets of a key.

Joins and aggregations on the key read such a table without a shuffle.

Spark keeps the bucket layout in its catalog, so each table is registered
there under a name of its own.

A union of such tables needs a shuffle to be grouped by the key.  Spark takes it
for partitioned already, but joins up the wrong parts, so that a key comes out
several times.  :func:`write_bucketed` switches that off for what it writes, so
group a union only there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Makes Spark take a union of tables partitioned alike for partitioned, which is wrong for buckets.
TRUST_UNIONS = "spark.sql.unionOutputPartitioning"


def default_buckets(spark: SparkSession) -> int:
    """As many buckets as shuffle partitions, so that what meets the table is shuffled once."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(df: DataFrame, path: str, keys: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` to a new location in buckets of ``keys`` and return it read back.

    Rows should already be partitioned by ``keys``, as an aggregation leaves
    them; otherwise every task writes a file for every bucket.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    before = spark.conf.get(TRUST_UNIONS)
    spark.conf.set(TRUST_UNIONS, "false")
    try:
        (df.write.mode("errorifexists").format("parquet").option("path", path)
         .bucketBy(buckets or default_buckets(spark), *keys).sortBy(*keys).saveAsTable(name))
    finally:
        spark.conf.set(TRUST_UNIONS, before)
    return spark.table(name)


def read_bucketed(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int) -> DataFrame:
    """A table that :func:`write_bucketed` wrote in an earlier session."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)
