"""Stored tables: snapshot merges are idempotent and feature runs never replace earlier runs."""

import os
from collections import Counter

import pytest
from curul.plans import jobs


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_a_second_feature_run_keeps_the_first(spark, data_dir, tmp_path):
    out = str(tmp_path / "features")
    first = rows(jobs.build_feature_table(spark, data_dir, output_dir=out, run_name="20260101_000000"))
    jobs.build_feature_table(spark, data_dir, output_dir=out, run_name="20260102_000000")
    back = spark.read.parquet(os.path.join(out, "run=20260101_000000")).select(*jobs.FEATURE_SUMMARY_COLUMNS)
    assert rows(back) == first
    assert spark.read.parquet(os.path.join(out, "run=20260101_000000")).select("processed_ts").distinct().count() == 1
