"""Snapshot files: raw profile CSVs per snapshot and term, and feature runs.

CSV is the exchange format of the scraper: UTF-8, a header, every cell quoted, inner quotes
doubled and embedded newlines kept. Spark's CSV defaults would trim spaces on write, treat
backslash as the escape and split rows at newlines on read, so every option is set here.
Multi-line CSV cannot be split, so each file is one read task; Parquet is the format to use
at scale.
"""

from __future__ import annotations

import csv
import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curul.functions.text import null_tokens
from curul.schema import FEATURE_COLUMNS, LONG_FEATURES, RAW_COLUMNS, REGION_COLUMN, STRING_FEATURES
from curul.sources.tables import read_stored

#: Folder value of rows whose partition column is null.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "emptyValue": "",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def write_raw_profiles(rows: DataFrame, base: str, mode: str = "append") -> None:
    """Write raw rows as CSV folders ``run_ts=<run>/term=<TERM>/``, 32 columns in fixed order.

    Extra columns are dropped and absent ones written empty. ``append`` adds files next to the
    existing ones; ``overwrite`` replaces only the (run_ts, term) folders being written.
    """
    cols = set(rows.columns)
    out = rows.select(
        *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS],
        "run_ts", "term")
    writer = out.write.partitionBy("run_ts", "term").options(**CSV_WRITE_OPTIONS)
    if mode == "overwrite":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.csv(base)


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under a folder by the column names of their first line.

    Only the first line of each file reaches the driver; empty files have no layout.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("nth")).where("block_start = 0")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "nth").alias("header")).orderBy("file").collect():
        names = tuple(next(csv.reader([r["header"].removeprefix("\ufeff")])))
        layouts.setdefault(names, []).append(unquote(r["file"]))
    return layouts


def read_raw_csv(spark: SparkSession, base: str, run_ts: str | None = None, term: str | None = None,
                 null_values: bool = True, region: bool = False, own_files: bool = False) -> DataFrame:
    """Read raw profile CSVs stored by snapshot and term as all-string columns.

    Values go to the columns that their file's header names, so files may differ in column order;
    a column that a file lacks is missing, and names that are not raw columns are left out. With
    ``run_ts`` and ``term`` a single snapshot/term folder is read, and its absence is an error.
    Missing-value tokens become nulls unless ``null_values`` is False, in which case nulls read back
    as ''. ``region`` adds the election region, which only some layouts have. ``own_files`` says that
    :func:`write_raw_profiles` wrote all files, whose headers are then known and not read first.
    """
    path = base
    if run_ts is not None:
        path = os.path.join(path, f"run_ts={run_ts}")
    if term is not None:
        path = os.path.join(path, f"term={term}")
    columns = RAW_COLUMNS + [REGION_COLUMN] * region
    meta = F.col("_metadata.file_path")
    tags = {
        "run_ts": F.lit(run_ts) if run_ts is not None else F.regexp_extract(meta, r"run_ts=([^/]+)", 1),
        "term": F.lit(term) if term is not None else F.nullif(F.regexp_extract(meta, r"term=([^/]+)", 1), F.lit(NO_VALUE)),
    }

    def value(c: str, names: tuple[str, ...]) -> Column:
        v = F.col(c) if c in names else F.lit(None).cast("string")
        return null_tokens(v) if null_values else F.coalesce(v, F.lit(""))

    parts = []
    layouts = {tuple(RAW_COLUMNS): [path]} if own_files else csv_layouts(spark, path)
    for names, files in layouts.items():
        if not {"referencia", "legislatura_num"} <= set(names):
            raise ValueError(f"{files[0]} has no header with referencia and legislatura_num")
        schema = StructType([StructField(n, StringType()) for n in names])
        parts.append(spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(files).select(
            *[value(c, names).alias(c) for c in columns], *[v.alias(k) for k, v in tags.items()]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*columns, *tags]))
    return reduce(DataFrame.unionByName, parts)


def write_feature_run(features: DataFrame, base: str, run_name: str, fmt: str = "parquet") -> str:
    """Write a feature table under a new run folder, partitioned by term, with its processing time.

    The run folder must not exist yet, so an earlier run is never overwritten. ``processed_ts``
    is the same for every row of a run.
    """
    path = os.path.join(base, f"run={run_name}")
    out = features.withColumn("processed_ts", F.current_timestamp())
    out.write.partitionBy("term").mode("errorifexists").format(fmt).save(path)
    return path


def read_feature_run(spark: SparkSession, base: str, run_name: str) -> DataFrame:
    """A stored feature run; one without rows has the columns of the feature table."""
    kinds = dict.fromkeys(FEATURE_COLUMNS, "int") | dict.fromkeys(STRING_FEATURES, "string") | dict.fromkeys(LONG_FEATURES, "bigint")
    schema = ", ".join(f"{c} {k}" for c, k in kinds.items()) + ", processed_ts timestamp, term string"
    return read_stored(spark, os.path.join(base, f"run={run_name}"), schema)
