"""Near-duplicate careers: an exact Jaccard similarity join over sets of entry texts.

Comparing every pair of profiles is quadratic, so candidates come from prefix filtering:
tokens (distinct entry texts) are ranked globally from rarest to most common, and two sets
can reach a Jaccard similarity t only if they share a token among the first
``n - ceil(t * n) + 1`` tokens of each. Candidate pairs are then verified exactly, so no
qualifying pair is missed. Identical sets are collapsed to one representative first, so a
large group of copies is joined once and expanded only in the output.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a block of a large group of copies, or of sets that share a token.
BLOCK_ROWS = 1000


def _prefix_length(n, t: float):
    return n - F.ceil(F.lit(t) * n).cast("int") + 1


def similar_sets(nodes: DataFrame, threshold: float = 0.8, checkpoint: bool = True) -> DataFrame:
    """Pairs of nodes whose token sets have Jaccard similarity >= threshold.

    ``nodes`` has ``node`` (a struct that orders the output pair) and ``tokens`` (array of
    strings, non-empty). Returns ``a``, ``b`` (a < b) and ``jaccard``.

    Tokens are ordered by (global frequency, text), a total order that needs no global
    ranking pass. Members of a set are kept as a (set, node) table, never collected, so a
    large group of identical sets stays spread over tasks until the output is expanded.
    """
    sets = nodes.select("node", F.array_sort(F.array_distinct("tokens")).alias("tokens"))
    sets = sets.withColumn("set_id", F.sha2(F.array_join("tokens", "\u0001"), 256))
    if checkpoint:
        from curul.session import checkpoint_dir

        checkpoint_dir(nodes.sparkSession)
        sets = sets.checkpoint()
    reps = sets.groupBy("set_id").agg(F.first("tokens").alias("tokens"), _blocks(F.count(F.lit(1))).alias("blocks"))
    members = (sets.select("set_id", "node").join(reps.select("set_id", "blocks"), "set_id")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    freq = (reps.select(F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("freq")))
    ordered = (reps.select("set_id", F.explode("tokens").alias("token")).join(freq, "token")
               .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("freq", "token"))).alias("ordered")))
    # Sets carry their tokens' hashes along, so that only similar ones leave the task in which they meet.
    n = F.size("ordered")
    prefix = (ordered.select("set_id", n.alias("n"), F.transform("ordered", lambda t: F.xxhash64(t["token"])).alias("hashes"), F.explode(F.slice("ordered", F.lit(1), _prefix_length(n, threshold))).alias("p"))
              .select("set_id", "n", "hashes", "p.token", _blocks(F.col("p.freq")).alias("blocks"))
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))))
    lo = F.lit(threshold)
    shared = F.size(F.array_intersect("x.hashes", "y.hashes"))
    cand = (_pairs_within(prefix, "token")
            .where((F.col("x.set_id") < F.col("y.set_id")) & (F.col("y.n") >= F.ceil(lo * F.col("x.n")))
                   & (F.col("x.n") >= F.ceil(lo * F.col("y.n"))))
            .where(shared / (F.col("x.n") + F.col("y.n") - shared) >= threshold)
            .select(F.col("x.set_id").alias("sa"), F.col("y.set_id").alias("sb")).distinct())
    sides = [reps.select(F.col("set_id").alias(f"s{i}"), F.col("tokens").alias(f"t{i}"), F.col("blocks").alias(f"blocks_{i}"))
             for i in "ab"]
    inter = F.size(F.array_intersect("ta", "tb"))
    verified = (cand.join(sides[0], "sa").join(sides[1], "sb")
                .withColumn("jaccard", inter / (F.size("ta") + F.size("tb") - inter))
                .where(F.col("jaccard") >= threshold).drop("ta", "tb"))
    across = verified
    for i in "ab":
        copies = members.select(F.col("set_id").alias(f"s{i}"), F.col("block").alias(f"block_{i}"), F.col("node").alias(f"node_{i}"))
        across = (across.withColumn(f"block_{i}", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"blocks_{i}") - 1)))
                  .join(copies, [f"s{i}", f"block_{i}"]))
    within = (_pairs_within(members, "set_id").where(F.col("x.node") < F.col("y.node"))
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.lit(1.0).alias("jaccard")))
    return across.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"), "jaccard").unionByName(within)


def _blocks(n: Column) -> Column:
    """Blocks that a group of ``n`` rows is dealt into."""
    return F.ceil(n / BLOCK_ROWS).cast("bigint")


def _pairs_within(rows: DataFrame, group: str) -> DataFrame:
    """All ordered pairs ``x``, ``y`` of rows of the same ``group``, a task for each pair of its blocks.

    ``rows`` has the number of ``blocks`` of its group and the row's own ``block``. So a group that
    holds a large share of all rows is spread over many tasks.
    """
    met = rows.withColumn("met", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    x, y = met.alias("x"), met.alias("y")
    return x.join(y, (F.col(f"x.{group}") == F.col(f"y.{group}")) & (F.col("x.block") == F.col("y.met"))
                  & (F.col("x.met") == F.col("y.block")))


def minimum_prefix(n: int, threshold: float) -> int:
    """Prefix length used for a set of n tokens (exposed for tests)."""
    return n - math.ceil(threshold * n) + 1
