"""Archives of site pages, kept as files in the site's own encoding.

An archive folder holds ``pages/kind=<kind>/<page_id>.html``, the bytes as the site sent them, and
``index``, a Parquet table of what else is known of each page (``page_id``, ``legislatura_num``,
``referencia``, ``url``, ``fetched_at``).
"""

from __future__ import annotations

from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.sources.tables import empty_table

#: Pages that a task reads, and the tasks up to which a smaller archive is left as Spark cuts it.
TASK_PAGES = 1000
FEW_TASKS = 200

FILES = "path string, modificationTime timestamp, length bigint, content binary, kind string"


def archived_pages(spark: SparkSession, archive: str, kind: str) -> DataFrame:
    """``page_id``, ``kind`` and ``content`` (bytes) of the archive's pages of one kind; other files aren't opened.

    Spark gives a task some thirty small files at most, so the tasks of a large archive are joined.
    """
    try:
        files = spark.read.format("binaryFile").schema(FILES).load(f"{archive}/pages")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        files = empty_table(spark, FILES)
    tasks = max(FEW_TASKS, ceil(archive_index(spark, archive).count() / TASK_PAGES))
    page_id = F.regexp_extract("path", r"([0-9]+)\.html$", 1).cast("bigint")
    return files.where(F.col("kind") == kind).select(page_id.alias("page_id"), "kind", "content").coalesce(tasks)


def archive_index(spark: SparkSession, archive: str) -> DataFrame:
    """What is known of each archived page besides its content."""
    return spark.read.parquet(f"{archive}/index")
