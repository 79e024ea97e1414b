"""Frequent patterns over profiles: sets of committees and sequences of roles."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.session import checkpoint_dir
from curul.sources.tables import empty_table

#: A pattern is frequent if so many profiles, and this share of them, show it.
LEAST_PROFILES = 5
LEAST_SHARE = 0.01


def _support(n: int) -> float:
    """The smallest support of a frequent pattern among ``n`` profiles, clear of rounding."""
    return (max(LEAST_PROFILES, ceil(round(LEAST_SHARE * n, 6))) - 0.5) / n


def combination_rules(held: DataFrame) -> DataFrame:
    """Rules between items that the same profiles hold: ``antecedent``, ``consequent``, ``n_both``, ``support``,
    ``confidence`` and ``lift``.

    ``held`` has a row per profile with its distinct ``items``. Every frequent set of two or more gives a
    rule for each member as the consequent, however weak; the other members, sorted and joined by " | ",
    are the antecedent.
    """
    checkpoint_dir(held.sparkSession)
    held = held.select("items").checkpoint()
    n = held.count()
    if n < LEAST_PROFILES:
        return empty_table(held.sparkSession, "antecedent string, consequent string, n_both bigint, support double, confidence double, lift double")
    found = FPGrowth(itemsCol="items", minSupport=_support(n)).fit(held).freqItemsets.select(
        F.array_sort("items").alias("items"), "freq").checkpoint()
    rules = found.where(F.size("items") > 1).select("items", F.col("freq").alias("n_both"), F.explode("items").alias("consequent")).withColumn(
        "rest", F.array_remove("items", F.col("consequent")))
    part = found.select(F.col("items").alias("rest"), F.col("freq").alias("n_rest"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("n_both") / F.col("n_rest")
    return rules.join(part, "rest").join(single, "consequent").select(
        F.array_join("rest", " | ").alias("antecedent"), "consequent", "n_both", (F.col("n_both") / n).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / n)).alias("lift"))


def frequent_paths(steps: DataFrame) -> DataFrame:
    """Sequences that many profiles go through: ``path``, ``n_steps``, ``n_profiles`` and ``share``.

    ``steps`` has a row per ``profile``, ``year`` and ``role``. A profile follows a path if it has its roles
    in strictly increasing years, whatever lies between. Paths have two or more roles and may have any
    length; ``share`` is that of the profiles with any role.
    """
    checkpoint_dir(steps.sparkSession)
    years = steps.groupBy("profile", "year").agg(F.collect_set("role").alias("roles"))
    careers = years.groupBy("profile").agg(F.array_sort(F.collect_list(F.struct("year", "roles"))).alias("years")).select(
        F.transform("years", lambda y: y["roles"]).alias("sequence")).checkpoint()
    n, longest = careers.agg(F.count(F.lit(1)), F.max(F.size(F.flatten("sequence")))).first()
    if n < LEAST_PROFILES:
        return empty_table(steps.sparkSession, "path string, n_steps int, n_profiles bigint, share double")
    found = PrefixSpan(minSupport=_support(n), maxPatternLength=longest).findFrequentSequentialPatterns(careers)
    # Patterns may also ask for several roles within a year; these aren't paths.
    return found.where((F.size("sequence") > 1) & F.forall("sequence", lambda s: F.size(s) == 1)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("n_steps"),
        F.col("freq").alias("n_profiles"), (F.col("freq") / n).alias("share"))
