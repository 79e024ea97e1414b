"""Nearest neighbours by inner product: a forest of sorted hash strings.

A hash string holds the sides of random planes that a vector lies on, so vectors in similar directions
share long prefixes. Each tree has planes of its own and is a sorted array of its vectors' strings, in
which a prefix is one interval. A search descends every tree to the longest prefix that any vector
shares with the query, a length that varies by query, and then ascends all trees in step, a bit at a
time, until their intervals hold enough candidates. These are scored exactly on the original vectors.

Vectors are dealt into blocks of bounded size, each with a forest of its own, and every block of queries
meets every block of vectors. So the share of vectors scored, and with it the recall, is the same
whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curul.session import checkpoint_dir

BLOCK_ROWS = 16_384
#: Trees of a block, bits of a hash string, and the candidates that all trees of a block should hold together.
TREES = 32
BITS = 32
CANDIDATES = 24_000
#: Queries scored together.
BATCH = 64


def planes(dimensions: int, seed: int = 0) -> np.ndarray:
    """Normals of the planes of all trees: for ``dimensions`` components and one for the length."""
    return np.random.default_rng(seed).normal(size=(dimensions + 1, TREES * BITS))


def hash_strings(x: np.ndarray, rest: np.ndarray, normals: np.ndarray) -> np.ndarray:
    """The hash string of each vector in each tree (tree, vector), the first bit highest.

    ``rest`` is a further component that makes vectors equally long: the angle between vectors so
    extended and a query then orders them by inner product, however long they are.
    """
    bits = (x @ normals[:-1] + rest[:, None] * normals[-1] > 0).reshape(len(x), TREES, BITS)
    return (bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).T


class Forest:
    """The sorted hash strings of a block of vectors."""

    def __init__(self, x: np.ndarray, normals: np.ndarray):
        length = np.sqrt((x * x).sum(axis=1))
        longest = length.max(initial=0) or 1.0
        strings = hash_strings(x / longest, np.sqrt(np.maximum(0, 1 - (length / longest) ** 2)), normals)
        self.rows = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.rows, axis=1)

    def intervals(self, queries: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree's vectors that share the first ``depth`` bits of a query begin and end (tree, query)."""
        rest = (1 << (BITS - depth)) - 1
        ends = [(np.searchsorted(s, q & ~rest, "left"), np.searchsorted(s, q | rest, "right")) for s, q in zip(self.strings, queries)]
        return np.array([a for a, _ in ends]), np.array([b for _, b in ends])

    def search(self, queries: np.ndarray, candidates: int) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of each query once the trees hold ``candidates`` vectors together, or all of them."""
        n = self.strings.shape[1]
        longest = np.zeros(queries.shape[1], dtype=np.int64)
        for s, q in zip(self.strings, queries):  # a longest match is a neighbour in sorted order
            at = np.searchsorted(s, q)
            for near in (np.maximum(at - 1, 0), np.minimum(at, n - 1)):
                differing = np.frexp((s[near] ^ q).astype(float))[1]  # bits from the first difference on
                longest = np.maximum(longest, BITS - differing)
        depth = longest
        begin, end = self.intervals(queries, depth)
        while True:
            short = np.flatnonzero(((end - begin).sum(axis=0) < candidates) & (depth > 0))
            if not len(short):
                return begin, end
            depth[short] -= 1
            begin[:, short], end[:, short] = self.intervals(queries[:, short], depth[short])


def nearest_in_block(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
                     normals: np.ndarray, candidates: int = CANDIDATES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products of the ``k`` nearest vectors that the block's forest finds."""
    forest = Forest(x, normals)
    lengths = np.sqrt((queries * queries).sum(axis=1))
    begin, end = forest.search(hash_strings(queries / lengths[:, None], np.zeros(len(queries)), normals), candidates)
    found = []
    for first in range(0, len(queries), BATCH):
        part = slice(first, first + BATCH)
        reached = np.zeros((len(queries[part]), len(x)), dtype=bool)
        for i in range(len(reached)):
            for tree in range(TREES):
                reached[i, forest.rows[tree, begin[tree, first + i]:end[tree, first + i]]] = True
        reached &= query_ids[part, None] != ids
        scores = np.where(reached, queries[part] @ x.T, -np.inf)
        for i, row in enumerate(scores):
            # Equal vectors may differ in the last bits of a matrix product: leave a margin, then score one by one.
            least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            near = np.flatnonzero(reached[i] & (row >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else reached[i]))
            exact = (x[near] * queries[first + i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_ids[first + i]), ids[near[best]], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*found))


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20, block_rows: int = BLOCK_ROWS,
                    candidates: int = CANDIDATES, seed: int = 0) -> DataFrame:
    """The ``k`` nearest vectors found for each vector whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision; the smaller ``vec_id`` wins ties, and a vector is not its own neighbour.
    More ``candidates`` raise the recall and the work.

    Null, empty and zero vectors, those with a null or non-finite component and those without an id
    take no part. A vector shorter than others counts as padded with zeros, and a repeated ``vec_id`` is
    one vector, the least of its rows. Other columns are ignored; an empty table gives an empty one.
    """
    checkpoint_dir(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
               .where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
               .where(finite & F.exists("embedding", lambda x: x != 0)).checkpoint())
    rows, size = vectors.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    asked = vectors.where(F.col("vec_id") % every == 0)
    blocks, query_blocks = (max(1, -(-n // block_rows)) for n in (rows, asked.count()))
    normals = planes(size or 0, seed)

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each vector in its block, once for every block of the other side."""
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"),
                                  other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table.column("embedding").combine_chunks()
        counts = lists.value_lengths().to_numpy()
        out = np.zeros((len(counts), size))
        out[np.arange(size) < counts[:, None]] = lists.flatten().to_numpy()
        return table.column("vec_id").to_numpy(), out

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = ([], [], [])
        if queries.num_rows and block.num_rows:
            found = nearest_in_block(*matrix(block), *matrix(queries), k, normals, candidates)
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                        ["query_id", "vec_id", "score"])

    keys = ["block", "query_block"]
    near = (dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*keys)
            .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(*keys))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
