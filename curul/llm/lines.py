"""Boilerplate lines by how much of a site repeats them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small
from curul.llm.simhash import simhash_components
from curul.session import checkpoint_dir


def _line_hash(line: Column) -> Column:
    """Lines that differ in white space at their ends only are the same line."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\t\r]", " ")))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 4) -> DataFrame:
    """``site`` and ``line`` (its hash) of the lines on more than ``max_ratio`` of a site's pages.

    Copies and near copies of a page count as one, so they don't turn its prose into boilerplate.
    A line must be on ``min_pages`` pages, as every line of a tiny site is on a large share of it.
    """
    texts = docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), "text")
    groups = simhash_components(texts.select(F.col("page").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("page"), F.col("component_id").alias("copies")).distinct()
    # Equal pages have equal lines: the least row of lines stands for all of them.
    pages = (texts.select("site", "page", F.array_distinct(F.transform(F.split("text", "\n"), _line_hash)).alias("lines"))
             .groupBy("site", "page").agg(F.min("lines").alias("lines")).join(groups, "page"))
    totals = pages.select("site", "copies").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    blank = _line_hash(F.lit(""))
    counts = (pages.select("site", "copies", F.explode("lines").alias("line")).where(F.col("line") != blank).distinct()
              .groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages))
    return (counts.withColumnRenamed("site", "s").join(totals, F.col("s").eqNullSafe(F.col("site")))
            .where(F.col("n") > max_ratio * F.col("pages")).select("site", "line"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 4) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, and ``n_dropped_lines``.

    Lines are cut at ``\\n``; the others keep their order and spelling. All rows and columns stay:
    null and empty texts as they are, and a text of boilerplate alone becomes empty. Rows without a
    site form a site of their own. An existing column ``n_dropped_lines`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    # A site has at most (mean lines of a page / max_ratio) such lines, so one row can hold them.
    found = (boilerplate_lines(docs, site, max_ratio, min_pages).groupBy("site")
             .agg(F.collect_set("line").alias("boilerplate_lines")).checkpoint())
    found = found.select(F.col("site").alias("boilerplate_site"), "boilerplate_lines")
    joined = docs.join(broadcast_if_small(found, 2_000), F.col(site).eqNullSafe(F.col("boilerplate_site")), "left")
    lines = F.split("text", "\n")
    rest = F.filter(lines, lambda x: ~F.array_contains("boilerplate_lines", _line_hash(x)))
    hit = F.col("boilerplate_lines").isNotNull() & F.col("text").isNotNull()
    return joined.withColumns({
        "n_dropped_lines": F.when(hit, F.size(lines) - F.size(rest)).otherwise(0).cast("bigint"),
        "text": F.when(hit, F.array_join(rest, "\n")).otherwise(F.col("text")),
    }).drop("boilerplate_site", "boilerplate_lines")
