"""Near-duplicate vectors: an epsilon grid order join on cosine similarity.

Unit vectors with a cosine of at least s lie within epsilon = sqrt(2 - 2 s) of each other. Vectors
are sorted by their grid cells of that width on the leading principal dimensions, cut into blocks and
stored in parts of some blocks. Each task joins two parts, which it reads from storage, so that no
pair of blocks is ever shuffled: pairs whose bounding boxes are more than epsilon apart are skipped,
the vectors of the others are compared with one matrix product. A pair of blocks returns a row
for each linked vector, not for each link, so a large group of near copies stays small.

Leading dimensions only tell vectors apart that differ there: if the variance is spread evenly over
many dimensions, few blocks are skipped and the work grows with the square of the table. What is
written grows with the table only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.llm.common import binary_column
from curul.operators.components import connected_components
from curul.session import checkpoint_dir

LEADING = 4
BLOCK_ROWS = 2048
#: Blocks of a part, of which a task holds one in memory, and the parts that a smaller table is cut into.
PART_BLOCKS = 32
LEAST_PARTS = 8


def _unit_rows(data: bytes, rows: int) -> np.ndarray:
    x = np.frombuffer(data, dtype=np.float64).reshape(rows, -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def linked_groups(links: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a matrix of links, the smallest id reachable over them from each row and each column with a link."""
    rows, columns = row_ids.copy(), column_ids.copy()
    none = np.iinfo(np.int64).max
    while True:
        down = np.minimum(columns, np.where(links, rows[:, None], none).min(axis=0))
        across = np.minimum(rows, np.where(links, down, none).min(axis=1))
        if (across == rows).all() and (down == columns).all():
            return rows, columns
        rows, columns = across, down


def compare_blocks(x: np.ndarray, x_ids: np.ndarray, y: np.ndarray | None, y_ids: np.ndarray, least: float):
    """Ids with links between two blocks of unit vectors (``y`` None: inside one), their number of links, and smallest id reached."""
    links = x @ (x if y is None else y).T >= least
    if y is None:
        np.fill_diagonal(links, False)
    n_rows, n_columns = links.sum(axis=1), links.sum(axis=0)
    some_rows, some_columns = np.flatnonzero(n_rows), np.flatnonzero(n_columns)
    if not len(some_rows):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, columns = linked_groups(links[np.ix_(some_rows, some_columns)], x_ids[some_rows], y_ids[some_columns])
    if y is None:
        return x_ids[some_rows], n_rows[some_rows], np.minimum(rows, columns)
    return (np.concatenate([x_ids[some_rows], y_ids[some_columns]]),
            np.concatenate([n_rows[some_rows], n_columns[some_columns]]), np.concatenate([rows, columns]))


def _blocks(vectors: DataFrame, cell: float, block_rows: int) -> DataFrame:
    """Vectors in grid order, a block a row: ``block``, ``n``, ``ids``, ``data`` and the box ``low_i``, ``high_i``."""
    size = vectors.agg(F.max(F.size("embedding"))).first()[0]
    leading = min(LEADING, size)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    padded = F.concat(F.transform("embedding", lambda x: x / norm), F.array_repeat(F.lit(0.0), F.lit(size) - F.size("embedding")))
    unit = vectors.select("vec_id", padded.alias("unit"))
    axes = PCA(k=leading, inputCol="v").fit(unit.select(array_to_vector("unit").alias("v"))).pc.toArray()
    for i in range(leading):
        dot = F.aggregate(F.zip_with("unit", F.lit(axes[:, i].tolist()), lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x)
        unit = unit.withColumn(f"p{i}", dot)
    cells = [F.floor(F.col(f"p{i}") / cell) for i in range(leading)]
    boxes = [f"{side}_{i}" for side in ("low", "high") for i in range(leading)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held = TaskContext.get().partitionId(), 0, []

        def row(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            data = rows.column("unit").combine_chunks().flatten().to_numpy()
            p = [rows.column(f"p{i}").to_numpy() for i in range(leading)]
            return pa.RecordBatch.from_pydict({
                "block": pa.array([(part << 32) + block], pa.int64()),
                "n": pa.array([rows.num_rows], pa.int32()),
                "ids": binary_column(rows.column("vec_id").to_numpy().astype(np.int64), np.array([rows.num_rows])),
                "data": binary_column(data, np.array([len(data)])),
                **{c: pa.array([float(v)]) for c, v in zip(boxes, [x.min() for x in p] + [x.max() for x in p])}})

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= block_rows:
                rows = pa.Table.from_batches(held)
                yield row(rows.slice(0, block_rows))
                block, held = block + 1, rows.slice(block_rows).to_batches()
        if sum(b.num_rows for b in held):
            yield row(pa.Table.from_batches(held))

    order = [*cells, F.col("p0"), F.col("vec_id")]
    full = max(1, ceil(vectors.count() / block_rows))
    parts = min(full, max(LEAST_PARTS, ceil(full / PART_BLOCKS)))
    return (unit.repartitionByRange(parts, *order).coalesce(parts).sortWithinPartitions(*order)
            .mapInArrow(pack, "block bigint, n int, ids binary, data binary, " + ", ".join(f"{b} double" for b in boxes)))


def near_blocks(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of stored blocks that may hold vectors within ``epsilon``, with the columns ``a_*`` and ``b_*`` of both.

    The hint makes every task read its two parts where they are stored, without a shuffle.
    """
    leading = sum(c.startswith("low_") for c in blocks.columns)
    a, b = (blocks.select(*(F.col(c).alias(f"{side}_{c}") for c in blocks.columns)) for side in "ab")
    gaps = [F.greatest(F.col(f"a_low_{i}") - F.col(f"b_high_{i}"), F.col(f"b_low_{i}") - F.col(f"a_high_{i}"), F.lit(0.0))
            for i in range(leading)]
    apart = reduce(lambda s, g: s + g * g, gaps, F.lit(0.0))
    return a.join(b.hint("shuffle_replicate_nl"), (F.col("a_block") <= F.col("b_block")) & (apart <= epsilon ** 2 + 1e-9))


def similar_vectors(embeddings: DataFrame, least: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and group of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link if their cosine, in double precision, is at least ``least``. ``component_id`` is the
    smallest ``vec_id`` reachable over links, and ``kept`` marks the vector that has it. Null, empty
    and zero vectors, and those with a null or non-finite component, link with nothing. A vector
    shorter than others counts as padded with zeros. A repeated ``vec_id`` is one vector, the least
    of its rows; an empty table gives an empty one. Other columns are ignored.
    """
    checkpoint_dir(embeddings.sparkSession)
    vectors = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
               .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint())
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("embedding", lambda x: x != 0))
    if sound.limit(2).count() < 2:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    epsilon = sqrt(2 - 2 * least)
    blocks = _blocks(sound, epsilon, block_rows).checkpoint()
    pairs = near_blocks(blocks, epsilon).select(*(f"{side}_{c}" for side in "ab" for c in ("block", "n", "ids", "data")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                r = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                same = r["a_block"] == r["b_block"]
                found = compare_blocks(_unit_rows(r["a_data"], r["a_n"]), np.frombuffer(r["a_ids"], np.int64),
                                       None if same else _unit_rows(r["b_data"], r["b_n"]), np.frombuffer(r["b_ids"], np.int64), least)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["vec_id", "n", "least"])

    links = pairs.mapInArrow(compare, "vec_id bigint, n bigint, least bigint").checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected_components(links, "vec_id", "least").withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
