"""Character n-gram models of all languages of a corpus, counted by Spark and kept in sorted hash arrays.

An n-gram is four UTF-16 units, so any script counts in full, packed into one 64-bit number. The models of
all languages are one table of hashes and log probabilities, cut into ranges of hashes of bounded size.
Texts are scored against one range after the other, so neither a task nor the driver ever holds the
whole model, however many languages and n-grams there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.llm.common import broadcast_if_small, text_slices

ORDER = 4
#: Entries of a range of hashes: 12 bytes each.
RANGE_ENTRIES = 2_000_000
#: Units of a text that are scored together.
STRETCH = 64
#: A unit that a model is sure of has a log perplexity below this.
SURE = 0.05
#: Bytes of text, and n-grams counted in a task before they are handed on.
SLICE_BYTES = 1 << 20
HELD_GRAMS = 2_000_000


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that ends at each unit of all texts, and where each text begins and ends.

    The first unit of an n-gram is the highest. Zeros keep texts apart, so no n-gram crosses them.
    """
    gap = "\0" * (ORDER - 1)
    units = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-16-le", "surrogatepass"), dtype="<u2").astype(np.uint64)
    found = units[ORDER - 1:].copy()
    for back in range(1, ORDER):
        found |= units[ORDER - 1 - back: len(units) - back] << np.uint64(16 * back)
    length = np.array([len(t.encode("utf-16-le", "surrogatepass")) // 2 for t in texts], dtype=np.int64)
    begin = np.cumsum(length + ORDER - 1) - length - (ORDER - 1)
    return found, begin, begin + length


def hashes(found: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Hashes of n-grams under the seeds of their languages: evenly spread, and different for different n-grams of a language."""
    x = (found ^ languages) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def language_seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang)


def _hashed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of a batch with their hashes, the text each belongs to, and where texts begin and end."""
    found, begin, end = grams([t or "" for t in part.column("text").to_pylist()])
    seeds = np.array([language_seed(x) for x in part.column("lang").to_pylist()], dtype=np.uint64)
    of = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(found))))
    return found, hashes(found, seeds[of]), of, begin, end


def count_grams(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, ``hash`` and ``n`` of every n-gram of all texts. ``lang`` must not be null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(held: list) -> list:
            key, gram, lang, n = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(key, kind="stable")
            first = np.flatnonzero(np.diff(key[order], prepend=key[order][:1] - 1))
            return [(key[order][first], gram[order][first], lang[order][first], np.add.reduceat(n[order], first))]

        def rows(held: list) -> pa.RecordBatch:
            key, gram, lang, n = held[0]
            return pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in lang], pa.string()), pa.array(gram.view(np.int64)), pa.array(key), pa.array(n)],
                ["lang", "gram", "hash", "n"])

        number, names, held = {}, [], []
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            found, key, of, begin, end = _hashed(part)
            for x in part.column("lang").to_pylist():
                if x not in number:
                    number[x] = len(names)
                    names.append(x)
            lang = np.array([number[x] for x in part.column("lang").to_pylist()], dtype=np.int64)
            inside = np.arange(len(found)) - begin[of] < (end - begin)[of]
            if inside.any():
                key, first, n = np.unique(key[inside], return_index=True, return_counts=True)
                held.append((key, found[inside][first], lang[of[inside][first]], n))
            if sum(len(h[0]) for h in held) > HELD_GRAMS:
                held = merged(held)
                if len(held[0][0]) > HELD_GRAMS // 2:
                    yield rows(held)
                    held = []
        if held:
            yield rows(merged(held))

    return (docs.select("lang", "text").mapInArrow(run, "lang string, gram bigint, hash bigint, n bigint")
            .groupBy("lang", "gram").agg(F.first("hash").alias("hash"), F.sum("n").alias("n")))


def _discounts() -> dict[str, Column]:
    """Discounts of counts of two and of three or more, from how many n-grams occur one to four times."""
    n1, n2, n3, n4 = (F.greatest(F.count_if(F.col("n") == i), F.lit(1)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return {"d2": F.greatest(F.lit(0.1), F.least(F.lit(2.0), 2 - 3 * y * n3 / n2)),
            "d3": F.greatest(F.lit(0.1), F.least(F.lit(3.0), 3 - 4 * y * n4 / n3))}


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``hash`` and ``log_p`` of every n-gram: a modified Kneser-Ney model of each language.

    Lower orders count the distinct units before an n-gram, and each order and language has its own
    discounts. An n-gram seen once gives its whole weight to the lower order, as in a pruned model: else
    a text would vouch for its own rare n-grams.
    """
    mask = lambda k: F.lit((1 << 16 * k) - 1)
    orders = [counts]
    for k in range(ORDER - 1, 0, -1):
        orders.append(orders[-1].groupBy("lang", F.col("gram").bitwiseAND(mask(k)).alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    lower = orders[-1].groupBy("lang").agg((1 / (F.count(F.lit(1)) + 1)).alias("lower_p")).withColumn("suffix", F.lit(0).cast("bigint"))
    for k, rows in enumerate(reversed(orders), 1):
        rates = rows.groupBy("lang").agg(*[d.alias(name) for name, d in _discounts().items()]).checkpoint()
        rows = (rows.withColumns({"context": F.shiftrightunsigned("gram", 16), "suffix": F.col("gram").bitwiseAND(mask(k - 1))})
                .join(broadcast_if_small(rates), "lang").withColumn("discount", F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))))
        totals = rows.groupBy("lang", "context").agg(F.sum("n").alias("total"), F.sum("discount").alias("free"))
        p = (F.col("n") - F.col("discount") + F.col("free") * F.col("lower_p")) / F.col("total")
        rows = rows.join(totals, ["lang", "context"]).join(lower, ["lang", "suffix"]).withColumn("p", p)
        if k < ORDER:
            lower = rows.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("lower_p")).checkpoint()
    return rows.select("hash", F.log("p").cast("float").alias("log_p"))


class HashRange:
    """The part of a model whose hashes lie between two bounds, as sorted arrays."""

    def __init__(self, low: int, high: int, key: np.ndarray, log_p: np.ndarray):
        order = np.argsort(key)
        self.low, self.high, self.key, self.log_p = low, high, key[order], log_p[order]

    def _bucket(self, key: np.ndarray) -> np.ndarray:
        """The place of hashes among evenly spaced bounds, one to two for each entry."""
        shift = max(0, (self.high - self.low).bit_length() - len(self.key).bit_length())
        return ((key.view(np.uint64) - np.uint64(self.low % (1 << 64))) >> np.uint64(shift)).view(np.int64)

    @cached_property
    def _first(self) -> np.ndarray:
        """The first entry of each bucket or a later one."""
        own = self._bucket(self.key)
        return np.searchsorted(own, np.arange(self._bucket(np.array([self.high]))[0] + 1)).astype(np.int32)

    def find(self, key: np.ndarray) -> np.ndarray:
        """The entry of each hash, or any entry if there is none; hashes are spread evenly, so few steps lead to it."""
        last = len(self.key) - 1
        at = np.minimum(self._first[self._bucket(key)], last)
        left = np.flatnonzero(self.key[at] < key)
        while len(left):
            at[left] = np.minimum(at[left] + 1, last)
            left = left[(self.key[at[left]] < key[left]) & (at[left] < last)]
        return at

    def score(self, part: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        """What this range adds to the scores of each text.

        These are the mean log perplexity of each stretch of about ``STRETCH`` units, and the number of
        units that the model is sure of. N-grams of other ranges add nothing.
        """
        _, key, _, begin, end = _hashed(part)
        here = np.flatnonzero((key >= self.low) & (key <= self.high))
        at = self.find(key[here])
        surprise, sure = np.zeros(len(key) + 1), np.zeros(len(key) + 1, dtype=np.int64)
        known = self.key[at] == key[here]
        surprise[here + 1] = np.where(known, -self.log_p[at], 0.0)
        sure[here + 1] = known & (self.log_p[at] > -SURE)
        surprise, sure = np.cumsum(surprise), np.cumsum(sure)
        length = end - begin
        parts = np.maximum(1, (length + STRETCH // 2) // STRETCH)
        of = np.repeat(np.arange(len(parts)), parts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        first, last = (begin[of] + n * length[of] // parts[of] for n in (nth, nth + 1))
        means = (surprise[last] - surprise[first]) / np.maximum(last - first, 1)
        offsets = pa.array(np.append(0, np.cumsum(parts)), pa.int32())
        return pa.ListArray.from_arrays(offsets, pa.array(means)), sure[end] - sure[begin]


def hash_ranges(model: DataFrame, entries: int = RANGE_ENTRIES) -> Iterator[HashRange]:
    """The ranges of a stored model one after the other, each with about ``entries`` n-grams."""
    count = max(1, -(-model.count() // entries))
    bounds = [-(1 << 63) + (i << 64) // count for i in range(count + 1)]
    for low, above in zip(bounds, bounds[1:]):
        part = model.where(F.col("hash").between(low, above - 1)).toArrow()
        if part.num_rows:
            yield HashRange(low, above - 1, part.column("hash").to_numpy(), part.column("log_p").to_numpy())
