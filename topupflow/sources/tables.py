"""Reading and writing the job tables.

A table is one or more Parquet locations read with its declared schema.  Jobs
never update a location in place: every run writes its outputs to a new folder
and hands the next step a :class:`Tables` that points there.  Appends are
expressed the same way, as the earlier locations plus the new one, so an
append never rewrites old files.

Jobs that change rows write them in a location for each month of their
creation date.  The next such job then rewrites the months that it changes and
passes the others on where they are.  A table without such a date is rewritten
file by file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topupflow.sources.schemas import TABLES


# The month in the path of a location that holds one month, as yyyyMM; 0 stands for NULL dates.
MONTH_FOLDER = "month"
# Column that tells which location a row was read from; NULL where it is not split by month.
STORED_MONTH = "stored_month"
# Column that tells which file a row was read from.
STORED_FILE = "stored_file"


def table_path(base_dir: str, name: str) -> str:
    """Location of a table in a folder of ``<name>.parquet`` files."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, paths: str | list[str], schema: StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Read a table with its declared schema, optionally projected.

    Projection and later filters reach the Parquet scan through Catalyst's
    column pruning and predicate pushdown.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(schema).parquet(*paths)
    return df.select(*columns) if columns else df


@dataclass
class Tables:
    """Where each named table lives; a table may span several locations."""

    spark: SparkSession
    paths: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str,
                 names: list[str] | None = None) -> "Tables":
        """Tables stored as ``<base_dir>/<name>.parquet``."""
        names = names or list(TABLES)
        return cls(spark, {n: [table_path(base_dir, n)] for n in names})

    def df(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.paths[name], TABLES[name])

    def with_stored_month(self, name: str) -> DataFrame:
        """The table with ``STORED_MONTH``, which :meth:`with_months_rewritten` asks for."""
        month = F.regexp_extract(F.col("_metadata.file_path"), f"/{MONTH_FOLDER}=([0-9]+)/[^/]*$", 1)
        return self.df(name).select("*", F.nullif(month, F.lit("")).cast("int").alias(STORED_MONTH))

    def in_months(self, name: str, months: Iterable[int | None]) -> DataFrame:
        """Only the rows stored in these months; None means locations that are not split."""
        wanted = set(months)
        paths = [p for p in self.paths[name] if stored_month(p) in wanted]
        return scan_table(self.spark, paths, TABLES[name]) if paths else self.spark.createDataFrame([], TABLES[name])

    def with_months_rewritten(self, name: str, months: Iterable[int | None], rows: DataFrame, path: str) -> "Tables":
        """The table with ``rows`` in place of all that was stored in ``months``.

        ``rows`` are written under ``path``, a location for each month of
        their creation date.  Other months stay where they are.
        """
        replaced = set(months)
        if not replaced:
            return self
        month = F.coalesce(F.date_format("creation_date", "yyyyMM").cast("int"), F.lit(0))
        write_table(rows.withColumn(MONTH_FOLDER, month), path, [MONTH_FOLDER])
        written = self.spark.read.schema(f"{MONTH_FOLDER} int").parquet(path).distinct().collect()
        kept = [p for p in self.paths[name] if stored_month(p) not in replaced]
        added = [f"{path}/{MONTH_FOLDER}={r[0]}" for r in written]
        if not kept and not added:
            # The table is empty now, but it still needs a location.
            added = [f"{path}-empty"]
            write_table(rows.limit(0), added[0])
        return Tables(self.spark, {**self.paths, name: kept + sorted(added)})

    def with_stored_file(self, name: str) -> DataFrame:
        """The table with ``STORED_FILE``, which :func:`files_touched` asks for."""
        return self.df(name).select("*", F.col("_metadata.file_path").alias(STORED_FILE))

    def in_files(self, name: str, files: list[str]) -> DataFrame:
        """Only the rows stored in these files."""
        return scan_table(self.spark, files, TABLES[name]) if files else self.spark.createDataFrame([], TABLES[name])

    def with_files_rewritten(self, name: str, files: Iterable[str], path: str) -> "Tables":
        """The table with what is stored at ``path`` in place of these files; others stay where they are."""
        replaced, kept = set(files), []
        for location in self.paths[name]:
            own = [_plain_path(f) for f in scan_table(self.spark, location, TABLES[name]).inputFiles()]
            left = [f for f in own if f not in replaced]
            kept += [location] if len(left) == len(own) else left
        return Tables(self.spark, {**self.paths, name: [*kept, path]})

    def replaced(self, name: str, path: str) -> "Tables":
        """The same tables with ``name`` now stored at ``path``."""
        return Tables(self.spark, {**self.paths, name: [path]})

    def appended(self, name: str, path: str) -> "Tables":
        """The same tables with ``path`` added to ``name``'s locations."""
        return Tables(self.spark, {**self.paths, name: self.paths.get(name, []) + [path]})


def stored_month(path: str) -> int | None:
    """The month that a location holds, or None if it is not split by month."""
    found = re.search(f"/{MONTH_FOLDER}=([0-9]+)/?$", path)
    return int(found[1]) if found else None


def month_location(path: str, created: datetime) -> str:
    """The location under ``path`` for rows that are all created at ``created``."""
    return f"{path}/{MONTH_FOLDER}={created:%Y%m}"


def months_touched(rows: DataFrame) -> list[int | None]:
    """The distinct ``STORED_MONTH`` of changed rows; there are no more than months."""
    return [r[0] for r in rows.select(STORED_MONTH).distinct().collect()]


def _plain_path(uri: str) -> str:
    """Spark encodes file names, and writes local ones with one slash or three."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def files_touched(rows: DataFrame) -> list[str]:
    """The distinct ``STORED_FILE`` of changed rows."""
    return [_plain_path(r[0]) for r in rows.select(STORED_FILE).distinct().collect()]


def work_root(spark: SparkSession) -> str:
    """The shared folder that job outputs go under.

    ``spark.topupflow.warehouse`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  Both must name storage every executor can
    reach; a machine-local folder would lose outputs with the machine.
    """
    for key in ("spark.topupflow.warehouse", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise ValueError("set spark.checkpoint.dir (or spark.topupflow.warehouse) to a shared folder")


def ensure_work_root(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` for job outputs only when the session names no shared folder.

    ``spark.checkpoint.dir`` can only be set before the session starts, so
    the fallback goes into ``spark.topupflow.warehouse``, and checkpoints go
    there too.
    """
    if not any(spark.conf.get(k, None) for k in ("spark.topupflow.warehouse",
                                                 "spark.checkpoint.dir")):
        spark.conf.set("spark.topupflow.warehouse", fallback)
        spark.sparkContext.setCheckpointDir(fallback)
    return work_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing is ever written twice."""
    stamp = datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/topupflow/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write ``df`` to a new location; fails rather than overwrite.

    ``compression`` names a Parquet codec; by default the session's is used.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Write ``df`` and return it read back, which also cuts its lineage."""
    write_table(df, path)
    return scan_table(spark, path, schema)
