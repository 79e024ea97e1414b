"""Structured Streaming jobs over appended raw rows and fetched pages.

Every job reads files as they land in a folder, keeps its progress in a checkpoint folder, and
writes through a sink that is exactly-once across restarts (the file sink's commit log, or a
``foreachBatch`` writer that replaces the files of a batch id when that batch is replayed).
``run_available`` processes what has arrived and stops, which is how the jobs run on a
schedule; the same queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.rules import COMPATIBLE, RuleSet
from curul.functions.vocab import Vocabularies
from curul.operators import quality
from curul.plans.features import build_features
from curul.schema import RAW_COLUMNS
from curul.session import checkpoint_dir
from curul.sources.merged_table import current_rows, merge_rows
from curul.sources.tables import read_stored


def _stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Parquet files landing in a folder, as a stream.

    ``source`` is a folder, a single file, or ``folder/name-pattern`` to take only the matching files of a
    folder that holds other tables too.
    """
    folder, pattern = os.path.split(source)
    if any(ch in pattern for ch in "*?["):
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    else:
        table = spark.read.parquet(source)
        schema = table.schema
        if [os.path.basename(f) for f in table.inputFiles()] != [pattern]:
            folder, pattern = source, None
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def run_available(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- features -------------------------------------------------------------------------------

def start_feature_stream(spark: SparkSession, raw_path: str, vocab: Vocabularies, output: str,
                         checkpoint: str, rules: RuleSet = COMPATIBLE, available_now: bool = True,
                         max_files: int | None = None):
    """Featurise raw rows as they arrive and append them to a Parquet feature table.

    The feature plan is a stateless projection, so any arrival order or batch split gives the
    same rows; the file sink's commit log makes a restart neither lose nor repeat rows.
    """
    features = build_features(_stream(spark, raw_path, max_files), vocab, rules)
    writer = (features.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- pages ----------------------------------------------------------------------------------

def _append_batches(source: DataFrame, summarise, output: str, checkpoint: str, available_now: bool):
    """Append ``summarise(batch)`` of every micro-batch to a log at ``output``.

    A batch goes to ``batch_id=<id>``, which a replay replaces. The stream itself keeps no state:
    readers of the log combine the batches.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (summarise(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))

    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PAGE_COLUMNS = RAW_COLUMNS + ["page_id", "fetched_at"]


def start_page_stream(spark: SparkSession, pages_path: str, output: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None):
    """Extract raw profiles from profile pages as they are fetched, and keep the current one of each profile.

    Every batch is merged into the table at ``output`` (see :mod:`curul.sources.merged_table`). The latest
    fetch wins, by (fetched_at, page_id), so neither a late, older page nor a replayed batch changes it.
    """
    from curul.operators.pages import assemble_profiles, page_digests

    checkpoint_dir(spark)

    def merge(pages: DataFrame, _batch: int) -> None:
        records = assemble_profiles(page_digests(pages, ["profile"])).select(*PAGE_COLUMNS).checkpoint()
        merge_rows(spark, output, records, ["legislatura_num", "referencia"], F.struct("fetched_at", "page_id"))

    writer = _stream(spark, pages_path, max_files).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_pages(spark: SparkSession, output: str) -> DataFrame:
    """The current raw row of each profile in the table that :func:`start_page_stream` keeps."""
    return current_rows(spark, output).withColumns({c: F.coalesce(c, F.lit("")) for c in RAW_COLUMNS})  # as in a stored snapshot


# ---- quality counts -------------------------------------------------------------------------

def start_quality_stream(spark: SparkSession, raw_path: str, output: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    """Running per-snapshot, per-term quality counts.

    Each batch appends its counts by distinct row to a log, under a SHA-256 of the row, so that
    :func:`current_quality_counts` can tell repeats in later batches without the rows themselves.
    """
    def count(raw: DataFrame) -> DataFrame:
        row_hash = F.sha2(F.to_json(F.struct(*raw.columns)), 256)
        return (raw.select("run_ts", "term", row_hash.alias("row_hash"),
                           *[v.alias(k) for k, v in quality.stream_row_counts(raw).items()])
                .groupBy("run_ts", "term", "row_hash")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("failed").alias("failed"),
                     F.sum("bad_lists").alias("bad_lists"), F.sum("blank_id").alias("blank_id")))

    return _append_batches(_stream(spark, raw_path, max_files), count, output, checkpoint, available_now)


def current_quality_counts(spark: SparkSession, output: str) -> DataFrame:
    """The counts over all batches so far."""
    counts = ["n", "failed", "bad_lists", "blank_id"]
    rows = read_stored(spark, output, f"run_ts string, term string, row_hash string, {', '.join(f'{c} bigint' for c in counts)}").groupBy(
        "run_ts", "term", "row_hash").agg(*[F.sum(c).alias(c) for c in counts])
    return rows.groupBy("run_ts", "term").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("failed").cast("bigint").alias("n_failed"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.sum("bad_lists").cast("bigint").alias("n_bad_lists"),
        F.sum("blank_id").cast("bigint").alias("n_blank_id"))


# ---- jobs over a data folder ----------------------------------------------------------------

def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from curul.session import work_dir

    base = work_dir(spark, name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def stream_raw_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from curul.functions.vocab import vocabularies_from_dir
    from curul.plans.jobs import FEATURE_SUMMARY_COLUMNS
    from curul.sources.tables import table_path

    out, ckpt = _folders(spark, "stream-features")
    run_available(start_feature_stream(spark, table_path(data_dir, "raw_profiles"),
                                       vocabularies_from_dir(spark, data_dir), out, ckpt))
    return spark.read.parquet(out).select("run_ts", "term", *FEATURE_SUMMARY_COLUMNS)


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    from curul.sources.tables import table_path

    out, ckpt = _folders(spark, "stream-pages")
    run_available(start_page_stream(spark, table_path(data_dir, "profile_pages"), out, ckpt))
    return current_pages(spark, out).select("legislatura_num", "referencia", "nombre", "partido",
                                            "nacimiento", "error", "diputado_id")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from curul.sources.tables import table_path

    out, ckpt = _folders(spark, "stream-quality")
    run_available(start_quality_stream(spark, table_path(data_dir, "raw_profiles"), out, ckpt))
    return current_quality_counts(spark, out)
