"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits. Two fingerprints at most two bits apart, cut into two halves, have one
half that differs by at most one bit. Each half is therefore indexed under its one-wildcard
variants (the half with one bit deleted), and fingerprints that share no variant with another one
are out. The others are verified without pairing up the members of a bucket, which may be
thousands of copies: two fingerprints are at most two bits apart exactly if some 64-bit value is
at most one bit from both, so each is joined on its 65 nearest values. Work stays in proportion
to the number of distinct fingerprints, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small, text_slices
from curul.operators.components import connected_components
from curul.session import checkpoint_dir

#: Seed of the shingles' hash.
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' hashes have it set.

    Words are runs without ASCII white space, A-Z lower-cased. A text with fewer words than a
    shingle counts as one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())],
                      dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        octets = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text").cast(pa.binary()), b"")
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits bigint")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes with fingerprints at most two bits apart.

    ``prints`` has one row per distinct fingerprint: ``node`` and ``bits``. Of the links among a
    group only those to the smallest node at each shared value are made, so groups stay connected
    without all their pairs.
    """
    checkpoint_dir(prints.sparkSession)
    # Slot i deletes bit i of the 64; the key holds the slot and what is left of that bit's half.
    variants = prints.select("node", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot")).select(
        "node", "bits", F.expr(
            "shiftleft(cast(slot as bigint), 32) | "
            "((shiftrightunsigned(bits, if(slot < 32, 0, 32)) & 4294967295L) & ~shiftleft(1L, slot % 32))").alias("variant"))
    shared = variants.groupBy("variant").count().where("count > 1").select("variant").checkpoint()
    near = (variants.join(broadcast_if_small(shared), "variant", "left_semi")
            .select("node", "bits").distinct().checkpoint())
    values = near.select("node", F.explode(F.expr(
        "concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")).alias("value"))
    least = values.groupBy("value").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (values.join(least, "value").where("node != least")
            .select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents whose fingerprints differ by at most two bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included. Documents without words
    (null, empty or blank texts) have fingerprint zero and link like any other. Repeated rows keep
    their number; an empty table gives an empty one. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node")).checkpoint()
    found = connected_components(near_fingerprints(distinct)).withColumnRenamed("component", "found")
    named = (distinct.join(found, "node", "left")
             .select("bits", F.coalesce("found", "node").alias("component_id")))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``, all columns kept.

    Rows are told apart by id and text: a row without an id stays unless another one has nearly its
    text, and so do rows that share an id but not their text. Rows with an id go before those without.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    keyed = docs.withColumn("near_duplicate_key", key)
    kept = (simhash_components(keyed.select(F.col("near_duplicate_key").alias("doc_id"), "text"), shingle_words)
            .where("doc_id = component_id").select(F.col("doc_id").alias("near_duplicate_key")).distinct())
    return keyed.join(kept, "near_duplicate_key", "left_semi").dropDuplicates(["near_duplicate_key"]).select(*docs.columns)
