"""From raw documents to packed training sequences: filter, clean, deduplicate, mix, pack.

Every stage takes all documents that the stage before it kept and returns a table of the same
columns; the last returns the packed sequences. ``run`` stores each stage's result as Parquet in
the shared working folder and reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curul.llm.lines import drop_boilerplate
from curul.llm.mixing import mix_sources
from curul.llm.packing import pack_documents
from curul.llm.quality import drop_low_quality
from curul.llm.simhash import drop_near_duplicates
from curul.llm.tokens import default_tokenizer
from curul.session import work_dir
from curul.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return drop_low_quality(docs)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without their sites' boilerplate lines."""
    return drop_boilerplate(docs).select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", clean_lines),
    ("near-duplicate removal", deduplicate),
    ("source mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of all documents of a folder of tables."""
    base = work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{base}/{i}")
        docs = spark.read.parquet(f"{base}/{i}")
    return docs
