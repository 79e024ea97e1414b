"""Mixing sources to target weights: temperature, then permutations of blocks within a budget."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small
from curul.session import checkpoint_dir

#: Blocks that a source is dealt into.
BLOCKS = 512


def mixture_exponent(tokens: DataFrame, max_epochs: float | None = None, entropy: float | None = None) -> float:
    """The exponent between 0 and 1 that flattens source shares as far as the targets allow.

    ``tokens`` has a row per source with its positive number of ``tokens``. Shares raised to the
    exponent and normalised are the weights. ``max_epochs`` limits how often the smallest source is
    read while the largest is read once; ``entropy`` (nats) limits the entropy of the weights. The
    bisection reads one aggregated row a step, so there may be any number of sources. Without
    sources or targets the exponent is 0.
    """
    total = tokens.agg(F.sum("tokens")).first()[0]
    if not total or max_epochs is None and entropy is None:
        return 0.0
    share = F.log(F.col("tokens") / F.lit(total))
    low, high = 0.0, 1.0
    for _ in range(24):
        middle = (low + high) / 2
        power = F.exp(share * middle)
        r = tokens.agg(F.sum(power).alias("z"), F.sum(power * share).alias("s"), (F.max(share) - F.min(share)).alias("range")).first()
        too_flat = (max_epochs is not None and (1 - middle) * r["range"] > log(max_epochs)
                    or entropy is not None and log(r["z"]) - middle * r["s"] / r["z"] > entropy)
        low, high = (middle, high) if too_flat else (low, middle)
    return high


def mix_sources(docs: DataFrame, max_epochs: float | None = 2.0, entropy: float | None = None,
                source: str = "source", tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """``docs`` repeated so that sources have their tempered weights, with ``epoch`` and ``position``.

    The token budget is the smallest at which every source is read whole at least once, so no
    document is lost: the largest source is read once, smaller ones up to ``max_epochs`` times. A
    source is dealt into blocks by a hash of ``doc_id``; each epoch puts its blocks in another
    order, and the last, partial one takes blocks until the source's budget is met, to half a
    block. Rows read in order of ``position`` (0 to 1) hold the weights throughout.

    ``tokens`` measures a document, by default its words. Rows without a source are a source of
    their own; null and empty texts have no tokens and are read with their block. Repeated rows
    count as often as they occur, existing columns ``epoch`` and ``position`` are replaced, and an
    empty table gives an empty one.
    """
    checkpoint_dir(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) if tokens is None else tokens
    keys = {"mix_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
            "mix_block": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS)).cast("int")}
    blocks = (docs.select(words.alias("tokens"), *(v.alias(k) for k, v in keys.items()))
              .groupBy("mix_source", "mix_block").agg(F.sum("tokens").alias("tokens")).checkpoint())
    sources = blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = mixture_exponent(sources.where("tokens > 0"), max_epochs, entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    # Weight over share, relative to the largest source: how often a source is read.
    epochs = F.when(F.col("tokens") > 0, F.pow(F.lit(largest) / F.col("tokens"), F.lit(1 - exponent))).otherwise(1.0)
    budgets = sources.select("mix_source", epochs.alias("epochs"), F.col("tokens").alias("source_tokens"))

    turns = (blocks.join(budgets, "mix_source")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("epochs")).cast("int") - 1))))
    before = F.sum("tokens").over(
        Window.partitionBy("mix_source", "epoch").orderBy(F.xxhash64("mix_block", "epoch", F.lit(seed + 1)), "mix_block")
        .rowsBetween(Window.unboundedPreceding, -1))  # at most BLOCKS rows
    place = F.col("epoch") + (F.coalesce("before", F.lit(0)) + F.col("tokens") / 2) / F.greatest("source_tokens", F.lit(1))
    plan = (turns.withColumn("before", before).withColumn("place", place)
            .where((F.col("epoch") == 0) | (F.col("place") <= F.col("epochs")))
            .groupBy("mix_source", "mix_block").agg(F.collect_list(F.struct(
                "epoch", F.least(F.col("place") / F.col("epochs"), F.lit(1.0)).alias("position"))).alias("mix_turns"))
            .checkpoint())
    kept = [c for c in docs.columns if c not in ("epoch", "position")]
    return (docs.select(*kept).withColumns(keys).join(broadcast_if_small(plan), ["mix_source", "mix_block"])
            .select(*kept, F.inline("mix_turns")))
