"""Taking in raw snapshots and page archives, and the history they add up to."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from curul.functions.lists import parse_list
from curul.functions.vocab import vocabularies_from_dir
from curul.operators import pages, quality
from curul.operators.encoding import whole_number
from curul.operators.identity import KEY, not_failed, raw_values
from curul.plans.features import build_features
from curul.plans.jobs import FEATURE_SUMMARY_COLUMNS, new_run_name, store_profiles
from curul.schema import FEATURE_COLUMNS, LIST_COLUMNS, RAW_COLUMNS
from curul.session import work_dir
from curul.sources.archive import archive_index, archived_pages
from curul.sources.merged_table import merge_rows
from curul.sources.snapshots import write_feature_run
from curul.sources.tables import raw_profiles, read_stored, spread

LOG = logging.getLogger("curul.intake")

def refresh_current_features(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Take in raw snapshots end to end: check rows, merge the clean ones, build the current features.

    Under ``output_dir`` (default: a new folder under the shared checkpoint folder) go the clean rows and
    those in quarantine with their failed checks (``validated``), the current profile of each key
    (``current``), kept from run to run, and a feature run by term (``features``). A clean row replaces an
    older one of its key, whatever the order in which snapshots come in. Returns the written features.
    """
    base, run = output_dir or work_dir(spark, "refresh"), new_run_name()
    vocab = vocabularies_from_dir(spark, data_dir)
    checked = quality.validate_raw_profiles(raw_profiles(spark, data_dir), vocab)
    seen = Observation("validated")
    failing = F.size("failed_checks") > 0
    quality.write_validated(checked.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(failing).alias("failing")), f"{base}/validated/run={run}")
    LOG.info("%d rows taken in, %d of them quarantined", seen.get["n"], seen.get["failing"])

    clean = read_stored(spark, f"{base}/validated/run={run}", checked.schema).where(~failing).select(
        *checked.drop("failed_checks").columns, whole_number("legislatura_num", "int").alias("term_key"), whole_number("referencia").alias("profile_key"))
    current = merge_rows(spark, f"{base}/current", clean, ["term_key", "profile_key"], F.struct(F.col("run_ts"), raw_values()))
    features = build_features(spread(current), vocab).select("term", *FEATURE_COLUMNS, "run_ts")
    return read_stored(spark, write_feature_run(features, f"{base}/features", run), features.schema).select("run_ts", *FEATURE_SUMMARY_COLUMNS)


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each profile over all snapshots, when it was valid and what changed.

    A version starts in the snapshot in which a profile first has its values or changes them; snapshots that
    lack the profile, or failed to fetch it, change nothing. The current version has no ``valid_to``.
    """
    states = (not_failed(raw_profiles(spark, data_dir)).repartition(*KEY)
              .groupBy(*KEY, "run_ts").agg(F.max(raw_values()).alias("state")))
    by_time = Window.partitionBy(*KEY).orderBy("run_ts")
    before = F.lag("state").over(by_time)
    versions = states.withColumn("before", before).where(F.col("before").isNull() | (F.col("state") != F.col("before")))
    changed = F.filter(F.array(*[F.when(F.col(f"state.{c}") != F.col(f"before.{c}"), F.lit(c)) for c in sorted(RAW_COLUMNS)]), lambda c: c.isNotNull())
    return versions.select(
        "state.*", F.row_number().over(by_time).alias("version"), F.col("run_ts").alias("valid_from"),
        F.lead("run_ts").over(by_time).alias("valid_to"), changed.alias("changed_columns"))


def profiles_from_archive(spark: SparkSession, data_dir: str, archive: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild a raw snapshot from an archive of pages, and return its rows with their lists parsed.

    Of each profile the latest archived page counts. Pages are read once and reduced to their profiles before
    anything is joined; ``data_dir`` holds the vocabularies.
    """
    index = archive_index(spark, archive).select("page_id", "referencia", F.col("legislatura_num").cast("string").alias("legislatura_num"),
                                                 F.col("url").alias("profile_url"), "fetched_at")
    unnamed = {c: F.lit(None).cast("string") for c in ("referencia", "legislatura_num", "url", "fetched_at")}
    contents = pages.assemble_profiles(pages.page_digests(archived_pages(spark, archive, "profile")).withColumns(unnamed))
    profiles = contents.drop(*[c for c in index.columns if c != "page_id"]).join(index, "page_id")
    stored = store_profiles(spark, data_dir, pages.latest_profiles(profiles), output_dir)
    return stored.select(*[parse_list(c).alias(c) if c in LIST_COLUMNS else F.col(c) for c in RAW_COLUMNS])
