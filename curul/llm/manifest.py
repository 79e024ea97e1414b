"""Merkle manifest of a table: proofs that a row belongs to a stored data set.

Every row is a leaf, every group of rows a tree, and the groups' roots are the leaves of one more
tree. Parents are built by slot pivots: conditional aggregates spread the nodes below a parent over
columns, the columns in turn are hashed run by run, and leaving out a node's own column gives its
siblings. One pivot covers several levels of a tree, and the way down, which collects the siblings,
meets the same rows again, so only hashes are shuffled and no task sees a whole group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small
from curul.session import checkpoint_dir

#: Columns that one pivot spreads nodes over, at most (if ``fanout`` isn't larger).
SLOTS = 16
#: Bits of a row's number within its task in ``monotonically_increasing_id``.
ROW_BITS = 33

SIBLINGS = "array<struct<left:string,right:string>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over a row's values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    def part(c: str) -> Column:
        text = F.col(c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf's digest leads to over its siblings, level by level."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def proof_text(siblings: Column) -> Column:
    """All sibling digests in turn, from the leaf's level to the root, left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their ``position`` (from 0) and number of rows (``size``) in their ``tree``.

    Rows are sorted by ranges, so a large tree is spread over tasks; each task's rows then start at
    the number of rows of the same tree in the tasks before it.
    """
    ranked = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    task = F.shiftright("at", ROW_BITS)
    whole = Window.partitionBy("tree")
    parts = (ranked.groupBy("tree", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
             .select("tree", "task", F.sum("n").over(whole).alias("size"), (
                 F.sum("n").over(whole.orderBy("task")) - F.col("n") - F.col("first")).alias("shift")).checkpoint())
    return (ranked.withColumn("task", task).join(broadcast_if_small(parts), ["tree", "task"])
            .withColumn("position", F.col("at") + F.col("shift")).drop("task", "at", "shift"))


def _pivot(nodes: DataFrame, fanout: int, steps: int) -> DataFrame:
    """One row per ``tree`` and ``parent`` with the nodes up to ``steps`` levels below it.

    ``nodes`` has ``tree``, ``position``, ``size`` and ``node``, a struct with ``digest``. Returned are
    the nodes as ``slot_<i>``, the digests of level k as ``level_<k>_<i>``, and ``top``, the digest that
    stands for them all: of the last level that the tree still has.
    """
    span = fanout ** steps
    slot = F.col("position") % span
    found = nodes.groupBy("tree", F.expr(f"position div {span}").alias("parent")).agg(
        F.max("size").alias("size"), *[F.max(F.when(slot == i, F.col("node"))).alias(f"slot_{i}") for i in range(span)])
    found = found.withColumns({f"level_0_{i}": F.col(f"slot_{i}.digest") for i in range(span)})
    for k in range(steps):
        below = [F.col(f"level_{k}_{i}") for i in range(fanout ** (steps - k))]
        runs = [below[i:i + fanout] for i in range(0, len(below), fanout)]
        found = found.withColumns({f"level_{k + 1}_{i}": F.when(run[0].isNotNull(), F.sha2(F.concat_ws("", *run), 256))
                                   for i, run in enumerate(runs)})
    top = reduce(lambda rest, k: F.when(F.col("size") <= fanout ** k, F.col(f"level_{k}_0")).otherwise(rest),
                 range(steps - 1, -1, -1), F.col(f"level_{steps}_0"))
    return found.withColumn("top", top)


def _siblings(slot: int, fanout: int, steps: int) -> Column:
    """What stands left and right of a slot's node on each level that its tree has."""
    levels = []
    for k in range(steps):
        at = slot // fanout ** k
        begin = at - at % fanout
        side = [F.concat_ws("", *(F.col(f"level_{k}_{i}") for i in r)) for r in (range(begin, at), range(at + 1, begin + fanout))]
        levels.append(F.when(F.col("size") > fanout ** k, F.struct(side[0].alias("left"), side[1].alias("right"))))
    return F.filter(F.array(*levels), lambda s: s.isNotNull())


def _climb(nodes: DataFrame, fanout: int, steps: int) -> tuple[list[DataFrame], DataFrame]:
    """The pivots from the leaves to the roots, and ``tree`` and ``top`` of every tree."""
    span, pivots = fanout ** steps, []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        pivots.append(_pivot(nodes, fanout, steps).checkpoint())
        nodes = pivots[-1].select("tree", F.col("parent").alias("position"), F.ceil(F.col("size") / span).alias("size"),
                                  F.struct(F.col("top").alias("digest")).alias("node"))
        if largest <= span:
            return pivots, pivots[-1].select("tree", "top")
        largest = -(-largest // span)


def _descend(pivots: list[DataFrame], above: DataFrame, fanout: int, steps: int) -> DataFrame:
    """``node`` and ``siblings`` of every leaf, with the columns of ``above`` (a row per ``tree``)."""
    span = fanout ** steps
    kept = [c for c in above.columns if c not in ("tree", "siblings")]
    above = above.withColumn("parent", F.lit(0).cast("bigint"))
    for pivot in reversed(pivots):
        below = F.array(*[F.struct((F.col("parent") * span + i).alias("position"), F.col(f"slot_{i}").alias("node"),
                                   _siblings(i, fanout, steps).alias("beside")) for i in range(span)])
        leaves = (pivot.join(above, ["tree", "parent"]).select("tree", *kept, "siblings", F.inline(below)).where("node is not null")
                  .withColumn("siblings", F.concat("beside", "siblings")))
        above = leaves.select("tree", F.col("position").alias("parent"), "siblings", *kept)
    return leaves.select("node", "siblings", *kept)


def merkle_manifest(leaves: DataFrame, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Every row of ``leaves`` with its proof: ``subroot``, ``root`` and ``siblings``.

    ``leaves`` has the rows' digests in ``leaf`` (see :func:`row_digest`) and should be narrow. The
    rows of a ``group`` (text) form a tree in the order of the columns ``order``, then of ``leaf``;
    every ``fanout`` consecutive nodes become their parent, the last ones of a level also if they are
    fewer, until one is left, the ``subroot``. The subroots, ordered by group, form the tree under
    ``root`` in the same way. ``siblings`` lists for each level up to the root the digests before and
    after the row's own node, so ``fold(leaf, siblings)`` equals ``root`` exactly if the row is
    unchanged.

    A null group is a group and comes first, as nulls do in ``order``. Repeated rows are leaves of
    their own. Columns of ``leaves`` named as the returned ones are replaced; an empty table gives an
    empty one.
    """
    checkpoint_dir(leaves.sparkSession)
    steps = 1
    while fanout ** (steps + 1) <= SLOTS:
        steps += 1
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    # Keys are never null and sort as groups do, a missing one first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    sort = [F.col(c).alias(f"order_{i}") for i, c in enumerate([*order, "leaf"])]
    rows = leaves.select(tree.alias("tree"), *sort, F.struct(F.col("leaf").alias("digest"), F.struct(*kept).alias("row")).alias("node"))
    placed = numbered(rows.checkpoint(), [f"order_{i}" for i in range(len(sort))])
    pivots, subroots = _climb(placed.select("tree", "position", "size", "node"), fanout, steps)

    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("top").alias("subroot")), ["group"])
    top_pivots, root = _climb(tops.select("tree", "position", "size", F.struct(
        F.col("subroot").alias("digest"), "group").alias("node")), fanout, steps)
    root = root.select("tree", F.col("top").alias("root"), F.array().cast(SIBLINGS).alias("siblings"))
    above = _descend(top_pivots, root, fanout, steps).select(
        F.col("node.group").alias("tree"), F.col("node.digest").alias("subroot"), "root", "siblings")
    return _descend(pivots, above, fanout, steps).select("node.row.*", "subroot", "root", "siblings")
