"""Texts a few edits apart, found without comparing all pairs."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def fold_spelling(values: pd.Series) -> pd.Series:
    """Lower-case texts without accents, with single spaces."""
    def fold(text: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
        return " ".join(plain.lower().split())

    return values.map(fold, na_action="ignore")


def _begin(length: Column, part: Column, edits: int) -> Column:
    """Where a part of a text begins that is cut into ``edits`` + 1 parts of nearly equal length."""
    return F.floor(length * part / (edits + 1)).cast("int")


def within_edits(left: DataFrame, right: DataFrame, group: str, text: str, edits: int = 2) -> DataFrame:
    """Pairs of rows of the same ``group`` whose ``text`` is at most ``edits`` single-character changes apart.

    Returns the columns ``left`` and ``right`` (structs of the rows, equal rows being one) and ``distance``. A text that is cut into
    one part more than there are edits has at least one part that no edit touches; the other text holds it,
    shifted by ``edits`` places at most. So texts are joined on their parts and only those pairs are
    measured. Null texts match nothing.
    """
    def texts(table: DataFrame, name: str) -> DataFrame:
        return table.where(F.col(text).isNotNull()).select(F.struct(*table.columns).alias(name), F.col(group).alias("group"), F.col(text).alias("t"))

    parts, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    n, length, shift = F.length("t"), F.col("length"), F.col("shift")
    begin, end = (_begin(length, F.col("part") + i, edits) for i in (0, 1))
    indexed = (texts(right, "right").select("*", n.alias("length"), F.explode(parts).alias("part"))
               .select("right", "group", "part", "length", F.substring("t", begin + 1, end - begin).alias("piece")))
    probes = (texts(left, "left").select("*", F.explode(F.sequence(F.greatest(n - edits, F.lit(0)), n + edits)).alias("length"))
              .select("*", F.explode(parts).alias("part")).select("*", F.explode(shifts).alias("shift"))
              .where((begin + shift >= 0) & (end + shift <= n))
              .select("left", "group", "part", "length", F.substring("t", begin + shift + 1, end - begin).alias("piece")).distinct())
    # Measured where two texts meet, so that only near ones are shuffled; -1 is any greater distance.
    distance = F.levenshtein(F.col(f"left.{text}"), F.col(f"right.{text}"), edits)
    return (probes.join(indexed, ["group", "part", "length", "piece"]).select("left", "right", distance.alias("distance"))
            .where("distance >= 0").distinct())
