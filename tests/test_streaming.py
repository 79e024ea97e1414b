"""Streaming jobs end with exactly the rows of their batch counterparts."""

from collections import Counter

from pyspark.sql import functions as F

from curul.plans import jobs
from curul.sources.tables import profile_pages, raw_profiles
from curul.streaming import jobs as streaming


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_streamed_features_equal_batch_features(spark, data_dir):
    assert rows(streaming.stream_raw_profile_features(spark, data_dir)) == rows(jobs.build_features_job(spark, data_dir))


def test_streamed_page_extraction_keeps_the_latest_fetch(spark, data_dir):
    got = streaming.stream_page_extraction(spark, data_dir)
    want = jobs.extract_profiles_from_pages(spark, data_dir).select(*got.columns)
    assert rows(got) == rows(want)


def land(df, folder, part):
    """Add one file to a folder that a stream reads."""
    df.coalesce(1).write.mode("append").parquet(str(folder))
    assert len(list(folder.glob("part-*"))) == part


def test_pages_in_several_files_with_a_late_one_and_a_restart(spark, data_dir, tmp_path):
    pages = profile_pages(spark, data_dir).where("kind = 'profile'")
    newest = pages.groupBy("legislatura_num", "referencia").agg(F.max("fetched_at").alias("fetched_at"))
    last = pages.join(newest, ["legislatura_num", "referencia", "fetched_at"], "left_semi").select(*pages.columns)
    source, out, checkpoint = tmp_path / "pages", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    half = F.pmod(F.xxhash64("page_id"), F.lit(2)) == 0
    for part, rows_ in enumerate([last.where(half), last.where(~half), pages.exceptAll(last)], 1):
        land(rows_, source, part)  # the oldest fetches arrive last
        if part > 1:
            streaming.run_available(streaming.start_page_stream(spark, str(source), out, checkpoint, max_files=1))
    got = streaming.current_pages(spark, out).select("legislatura_num", "referencia", "nombre", "comisiones", "error")
    assert rows(got) == rows(jobs.extract_profiles_from_pages(spark, data_dir).select(*got.columns))


def test_quality_counts_in_several_files_equal_those_of_one(spark, data_dir, tmp_path):
    raw = raw_profiles(spark, data_dir)
    source, out, checkpoint = tmp_path / "raw", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in range(3):  # repeats of a row may land in different files
        land(raw.where(F.pmod(F.xxhash64("run_ts", "referencia") + F.length("term"), F.lit(3)) == part), source, part + 1)
        streaming.run_available(streaming.start_quality_stream(spark, str(source), out, checkpoint, max_files=1))
    land(raw.limit(5), source, 4)
    streaming.run_available(streaming.start_quality_stream(spark, str(source), out, checkpoint, max_files=1))
    got = streaming.current_quality_counts(spark, out)
    once = streaming.stream_quality_counts(spark, data_dir)
    sums = [F.sum(c) for c in ("n_rows", "n_repeats")]
    n, repeats = once.agg(*sums).first()
    assert tuple(got.agg(*sums).first()) == (n + 5, repeats + 5)
    # A restart from the same checkpoint finds nothing new and changes nothing.
    before = rows(got)
    streaming.run_available(streaming.start_quality_stream(spark, str(source), out, checkpoint, max_files=1))
    assert rows(streaming.current_quality_counts(spark, out)) == before
