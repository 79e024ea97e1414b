"""The corpus jobs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.llm.centroids import cluster_vectors
from curul.llm.grid_join import similar_vectors
from curul.llm.licences import licence_notices
from curul.llm.lines import drop_boilerplate
from curul.llm.manifest import fold, merkle_manifest, proof_text, row_digest
from curul.llm.mixing import mix_sources
from curul.llm.packing import pack_documents
from curul.llm.prefix_forest import nearest_vectors
from curul.llm.pseudonyms import pseudonymise
from curul.llm.quality import quality_rules
from curul.llm.simhash import simhash_components
from curul.llm.token_store import read_token_store, write_token_store
from curul.llm.tokens import default_tokenizer
from curul.session import work_dir
from curul.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_components(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its site repeats on a hundredth of its pages."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text", "n_dropped_lines")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to entropy-coded files and list the documents as read back from them."""
    path = work_dir(spark, "token-store")
    write_token_store(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and quality verdict of every document."""
    return quality_rules(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are read so that small sources weigh more, each read twice at most."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "source", "epoch", "position")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def documents_with_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal values replaced, under the key in CORPUS_PII_KEY or else one for trials."""
    docs = pseudonymise(read_table(spark, data_dir, "documents"), os.environ.get("CORPUS_PII_KEY", "trial key"))
    return docs.select("doc_id", "text", "n_replaced")


def neighbour_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the distances in it and a checksum of its centroid."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all documents by language, and an audit of a copy whose character counts were altered.

    In the copy a seventh of the documents have one character more in ``n_chars``; ``verified`` is false
    for exactly these.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = (read_table(spark, data_dir, "documents").select(*columns, row_digest(columns).alias("leaf"), altered.alias("altered"))
              .withColumn("n_chars", F.when(F.col("altered"), F.try_add("n_chars", F.lit(1))).otherwise(F.col("n_chars")))
              .select("doc_id", "lang", "leaf", F.when(F.col("altered"), row_digest(columns)).otherwise(F.col("leaf")).alias("found")))
    return (merkle_manifest(leaves, "lang", ["doc_id"])
            .select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("siblings")), 256).alias("proof_sha256"),
                    fold(F.col("found"), F.col("siblings")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
