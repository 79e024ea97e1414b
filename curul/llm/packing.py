"""Packing documents into training sequences without padding: power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the longest sequence length, as often
as it fits, and the powers of two that make up the rest. Every piece is a sequence of its own, so
none crosses documents and none needs padding; a training job draws each batch from one bucket of
equal lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.llm.common import binary_column, text_slices
from curul.llm.tokens import encoder


def piece_lengths(tokens: np.ndarray, max_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces, document by document and longest first, and the number of each document's pieces."""
    sizes = max_tokens >> np.arange(max_tokens.bit_length())
    counts = (tokens[:, None] // sizes) & 1
    counts[:, 0] = tokens // max_tokens
    return np.repeat(np.tile(sizes, len(tokens)), counts.ravel()), counts.sum(axis=1)


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents, one row and one sequence each.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit ids), ``doc_tokens`` (``end_id`` included),
    ``sequence_id`` (unique) and ``offset`` in the sequence, always 0. ``max_tokens`` is a power of
    two. A null or empty text is one piece holding ``end_id``. Each row is packed by itself, also
    when a ``doc_id`` is repeated; an empty table gives an empty one, and other columns are ignored.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, tokens = encoder(tokenizer).encode(part.column("text"), end_id)
            lengths, pieces = piece_lengths(tokens, max_tokens)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            before = np.cumsum(lengths) - lengths - np.repeat(np.cumsum(tokens) - tokens, pieces)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc)), pa.array(before), pa.array(lengths),
                 binary_column(ids, lengths), pa.array(tokens[doc])],
                ["doc_id", "start", "length", "token_ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(run, f"doc_id {kind}, start bigint, length bigint, token_ids binary, doc_tokens bigint")
            .withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")}))


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Store sequences by length, one folder per bucket, for batches of equal shape."""
    pieces.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)
