"""Files of entropy-coded token ids in document order.

A store is a Parquet data set with one row per segment: about four million ids of whole documents,
coded with one frequency table (see ``curul.llm.ans``), and the documents' ids and lengths. Each
task writes the segments of one range of document ids; Spark commits its file as a whole, so a lost
executor leaves no half-written segment. Segments can be read in any order and in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.llm import ans
from curul.llm.common import binary_column, text_slices
from curul.llm.tokens import encoder

SEGMENT_TOKENS = 1 << 22


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2,
                      segment_tokens: int = SEGMENT_TOKENS) -> None:
    """Encode every text, ``end_id`` after each, and store the ids in ascending ``doc_id`` order.

    A null text is empty, rows that repeat a ``doc_id`` follow each other, and an empty table gives
    an empty store. A segment ends with the document that fills it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, docs_held, total = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            names = pa.concat_arrays([x for x, _ in docs_held])
            lengths = np.concatenate([x for _, x in docs_held])
            coded = ans.encode(np.concatenate(held))
            whole = pa.array([0, len(names)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                 pa.ListArray.from_arrays(whole, names), pa.ListArray.from_arrays(whole, pa.array(lengths)),
                 *(pa.array([x]) for x in coded)], ["part", "before", "doc_ids", "doc_tokens", *ans.Segment._fields])

        for rows in text_slices(batches):
            ids, lengths = encoder(tokenizer).encode(rows.column("text"), end_id)
            held.append(ids)
            docs_held.append((rows.column("doc_id"), lengths))
            total += len(ids)
            if total >= segment_tokens:
                yield segment()
                before, held, docs_held, total = before + total, [], [], 0
        if total:
            yield segment()

    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = ", ".join(f"{x} binary" for x in ans.Segment._fields[1:])
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, f"part int, before bigint, doc_ids array<{kind}>, doc_tokens array<bigint>, n bigint, {coded}")
     .write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit ids. Segments are checked against their
    checksums as they are decoded.
    """
    stored = spark.read.parquet(path)
    totals = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n").alias("n")).collect()}  # a row per writing task
    first, ids_before = {}, 0
    for part in sorted(totals):
        first[part] = ids_before
        ids_before += totals[part]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = ans.decode(ans.Segment(*(row.column(x)[0].as_py() for x in ans.Segment._fields)))
                lengths = row.column("doc_tokens").flatten().to_numpy()
                start = first[row.column("part")[0].as_py()] + row.column("before")[0].as_py() + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array(start), pa.array(lengths), binary_column(ids, lengths)],
                    ["doc_id", "start", "n_tokens", "token_ids"])

    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    return stored.mapInArrow(run, f"doc_id {kind}, start bigint, n_tokens bigint, token_ids binary")
