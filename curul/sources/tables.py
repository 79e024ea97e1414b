"""Reading the stored tables and resolving raw snapshots.

Raw profile snapshots are stored as one table with the snapshot name ``run_ts`` and the term
name ``term`` as columns (partition columns when the table is written partitioned), so choosing
a snapshot or a set of terms is a filter that Spark prunes at the scan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Setting that names the partitions to deal scans out to before CPU-heavy work on each row.
SCAN_PARTITIONS = "spark.curul.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """A scan dealt out to the number of partitions in ``SCAN_PARTITIONS``; as it is where that is unset.

    Meant for small files on one machine, where a single split would keep all but one core idle.
    """
    n = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df if n is None or df.isStreaming else df.repartition(int(n))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data folder by name."""
    return spark.read.parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema) -> DataFrame:
    """A table without rows; ``schema`` is a schema or its text form."""
    return spark.createDataFrame([], schema)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table that a job wrote, also if it had no rows, and so left no file that tells its columns."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return empty_table(spark, schema)


def raw_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_profiles")


def profile_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_pages")


def latest_run_ts(raw: DataFrame) -> str | None:
    """Greatest snapshot name, by text; None for an empty table.

    Reads only the ``run_ts`` column and returns one value to the driver.
    """
    row = raw.select(F.max("run_ts").alias("m")).first()
    return row["m"] if row else None


def greatest_two_runs(raw: DataFrame) -> list[str]:
    """The two greatest snapshot names, newest first."""
    rows = raw.select("run_ts").distinct().orderBy(F.col("run_ts").desc()).limit(2).collect()
    return [r["run_ts"] for r in rows]


def snapshot(raw: DataFrame, run_ts: str | None = None, require_rows: bool = False) -> DataFrame:
    """Rows of one snapshot, by default the greatest one.

    Naming a snapshot that holds no rows is an error when ``require_rows`` is set.
    """
    if run_ts is None:
        run_ts = latest_run_ts(raw)
        if run_ts is None:
            return raw.limit(0)
    elif require_rows and raw.where(F.col("run_ts") == F.lit(run_ts)).limit(1).count() == 0:
        raise ValueError(f"snapshot {run_ts!r} holds no rows")
    return raw.where(F.col("run_ts") == F.lit(run_ts))
