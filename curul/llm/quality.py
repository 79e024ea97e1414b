"""Quality rules: repetition checks and a band of n-gram perplexity for each language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small, text_slices
from curul.llm.language_model import RANGE_ENTRIES, SLICE_BYTES, HashRange, count_grams, hash_ranges, kneser_ney
from curul.session import checkpoint_dir

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: What tells rows apart: equal rows have equal results.
ROW = ["doc_id", "lang", "text_hash"]

#: What a range of the model adds to, and the values that have a band.
SCORES = ["stretches", "sure"]
BANDS = ["log_perplexity", "sure_share"]

#: Texts of this many characters have a band wider by the root of two; the least spread of a band.
SHORT_CHARS = 600
LEAST_SPREAD = 0.01


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that occur twice or more, the first occurrence included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number = {w: i for i, w in enumerate(words)}
    ids = np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))
    span = 1
    while span < WINDOW:  # numbers of equal runs of twice the length
        runs, ids, times = np.unique(ids[:-span] * len(words) + ids[span:], return_inverse=True, return_counts=True)
        if len(runs) == len(ids):
            return 0
        span *= 2
    at = np.flatnonzero(times[ids] > 1)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + WINDOW, -1)
    return int((np.cumsum(edge) > 0).sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    words = text.encode().split()
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _pass(docs: DataFrame, model: HashRange | None, nth: int = 0) -> DataFrame:
    """One pass over all texts, stored: their counts, or with a range of the model what it adds to their scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            if shared.value:
                stretches, sure = shared.value.score(part)
                found = [stretches, pa.array(sure)]
            else:
                found = [pa.array(c) for c in np.array([text_counts(t or "") for t in part.column("text").to_pylist()], dtype=np.int64).T.copy()]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ROW), *found], [*ROW, *(SCORES if model else COUNTS)])

    kinds = {"doc_id": docs.schema["doc_id"].dataType.simpleString(), "lang": "string", "text_hash": "bigint"}
    kinds |= {"stretches": "array<double>", "sure": "bigint"} if model else dict.fromkeys(COUNTS, "bigint")
    # Equal rows have equal results: one of them stands for all.
    found = (docs.mapInArrow(run, ", ".join(f"{c} {k}" for c, k in kinds.items())).groupBy(*ROW)
             .agg(F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in kinds if c not in ROW]).withColumn("nth", F.lit(nth)).checkpoint())
    shared.destroy()
    return found


def _in_band(value: str, width: float) -> dict[str, Column]:
    """The language's band around the median of ``value``, wider for short texts, whose values vary more."""
    # 1.4826 median deviations are a standard deviation of normal values.
    half = F.lit(width * 1.4826) * F.greatest(f"{value}_spread", F.lit(LEAST_SPREAD)) * F.sqrt(1 + SHORT_CHARS / F.greatest("word_chars", F.lit(1)))
    return {f"{value}_low": F.col(f"{value}_middle") - half, f"{value}_high": F.col(f"{value}_middle") + half}


def _lang_key() -> Column:
    """The language as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def quality_rules(docs: DataFrame, width: float = 5.0, range_entries: int = RANGE_ENTRIES) -> DataFrame:
    """Counts, perplexity and verdict for every document.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one, blank lines aside), ``n_repeat_words`` (words in
    8-word windows found twice or more), ``base_failed`` (under 20 words, or over 30 % of them
    repeated), ``kept``, ``log_perplexity`` and ``sure_share``, each with its band (``_low``, ``_high``).

    A document is kept if it passes the base rules and is neither too surprising nor too predictable under
    the model of its own language (see :mod:`curul.llm.language_model`). ``log_perplexity`` is that of the
    first quartile of its stretches, so a passage in another language doesn't condemn a text, and
    ``sure_share`` the share of characters that the model is sure of, which templates and markup raise.
    Both must lie in the language's bands: ``width`` robust standard deviations around the median of all
    documents that pass the base rules.

    A null text is an empty one and fails. Documents without a language have a model and bands of their
    own. Repeated rows are judged alike and keep their number, other columns are ignored, and an empty
    table gives an empty one. ``range_entries`` bounds the part of the model that a task holds at a time.
    """
    return _judged(docs, width, range_entries).drop("lang", "text_hash")


def _judged(docs: DataFrame, width: float, range_entries: int) -> DataFrame:
    """The columns of :func:`quality_rules` and those that tell rows apart."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", _lang_key().alias("lang"), _text_hash().alias("text_hash"), "text")
    model = kneser_ney(count_grams(texts).checkpoint()).checkpoint()
    counts = _pass(texts, None)
    ranges = [_pass(texts, part, i) for i, part in enumerate(hash_ranges(model, range_entries))]
    if not ranges:  # no text has a character
        ranges = [counts.select(*ROW, F.array(F.lit(0.0)).alias("stretches"), F.lit(0).cast("bigint").alias("sure"), "nth")]
    added = (reduce(DataFrame.unionByName, [r.select(*ROW, *SCORES, "nth") for r in ranges]).groupBy(*ROW)
             .agg(F.array_sort(F.collect_list(F.struct("nth", "stretches")))["stretches"].alias("parts"), F.sum("sure").alias("sure")))
    stretches = F.array_sort(F.aggregate(F.slice("parts", F.lit(2), F.size("parts")), F.col("parts")[0], lambda s, x: F.zip_with(s, x, lambda a, b: a + b)))
    same = reduce(lambda a, c: a & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), ROW, F.lit(True))
    scored = (counts.alias("a").join(added.alias("b"), same).select(*[F.col(f"a.{c}").alias(c) for c in (*ROW, *COUNTS, "copies")], "parts", "sure")
              .withColumn("stretches", stretches)
              .select(*ROW, *COUNTS, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy"),
                      F.col("stretches")[F.floor((F.size("stretches") - 1) / 4).cast("int")].alias("log_perplexity"),
                      (F.col("sure") / F.greatest("word_chars", F.lit(1))).alias("sure_share"),
                      F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words").alias("base_failed")).checkpoint())
    sound = scored.where("not base_failed")
    middles = sound.groupBy("lang").agg(*[F.percentile_approx(c, 0.5, 10_000).alias(f"{c}_middle") for c in BANDS]).checkpoint()
    spreads = sound.join(broadcast_if_small(middles), "lang").groupBy("lang", *[f"{c}_middle" for c in BANDS]).agg(
        *[F.percentile_approx(F.abs(F.col(c) - F.col(f"{c}_middle")), 0.5, 10_000).alias(f"{c}_spread") for c in BANDS]).checkpoint()
    banded = scored.join(broadcast_if_small(spreads), "lang", "left").withColumns(reduce(lambda a, c: a | _in_band(c, width), BANDS, {}))
    inside = reduce(lambda a, c: a & F.col(c).between(F.col(f"{c}_low"), F.col(f"{c}_high")), BANDS, ~F.col("base_failed"))
    return banded.select(*ROW, *COUNTS, "base_failed", F.coalesce(inside, F.lit(False)).alias("kept"),
                         *[f"{c}{end}" for c in BANDS for end in ("", "_low", "_high")])


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows that ``quality_rules`` keeps, all columns; rows that share a ``doc_id`` are judged by their own texts."""
    rejected = _judged(docs, 5.0, RANGE_ENTRIES).where("not kept").select(
        F.struct(*ROW).alias("rejected_row")).distinct().checkpoint()
    same = (F.col("doc_id").eqNullSafe(F.col("rejected_row.doc_id")) & (_lang_key() == F.col("rejected_row.lang"))
            & (_text_hash() == F.col("rejected_row.text_hash")))
    return docs.join(broadcast_if_small(rejected), same, "left_anti")
