"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` before it. What a message quotes at the first level is
the text of the message it answers, which is found by the hash of the normalised passage: first
together with the second level, which tells equal short answers apart, then alone, then by its
longest line that is a line of another message. Of equal originals the latest before the answer
counts, so conversations that share a greeting stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curul.operators.components import connected_components
from curul.session import checkpoint_dir

MARKS = r"^[ \t]*(?:>[ \t]*)+"
#: A line that announces a quotation, such as "On Monday, Ana wrote:"; the next line with text is quoted once more.
ANNOUNCES = r"(?m)^((?:[ \t]*>)*+)[ \t]*(?:On|Am|Le|El)\b.{0,200}:[ \t\r]*\n(?=(?:[ \t\r>]*+\n)*+\1[ \t]*>)"
#: Quoted lines shorter than this say too little to find a message by.
LEAST_LINE = 20


def _lines(text: Column) -> Column:
    """Lines as structs: quote ``level``, ``plain`` text and its ``norm``, lower-cased with single blanks."""
    def parse(line: Column) -> Column:
        plain = F.regexp_replace(line, MARKS, "")
        marks = F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", "")
        return F.struct(F.length(marks).alias("level"), plain.alias("plain"),
                        F.trim(F.regexp_replace(F.lower(plain), r"\s+", " ")).alias("norm"))

    return F.transform(F.split(F.regexp_replace(text, ANNOUNCES, ""), "\n"), parse)


def _passage(level: int) -> Column:
    """All that a message says at one quote level, normalised."""
    at = F.filter("lines", lambda x: (x["level"] == level) & (x["norm"] != ""))
    return F.array_join(F.transform(at, lambda x: x["norm"]), " ")


def _keys(level: int) -> Column:
    """What a message is found by (level 0), or looks for (level 1): structs of ``rank``, ``size`` and ``hash``."""
    passage, below = _passage(level), _passage(level + 1)
    lines = F.filter("lines", lambda x: (x["level"] == level) & (F.length(x["norm"]) >= LEAST_LINE))

    def key(rank: int, size: Column, *parts: Column) -> Column:
        return F.struct(F.lit(rank).alias("rank"), size.alias("size"), F.sha2(F.concat_ws("\n", F.lit(str(rank)), *parts), 256).alias("hash"))

    whole = F.array(key(3, F.length(passage), passage, below), key(2, F.length(passage), passage))
    return F.when(passage != "", F.concat(whole, F.array_distinct(F.transform(lines, lambda x: key(1, F.length(x["norm"]), x["norm"])))))


def _latest_originals(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with ``parent_id``, the latest earlier message in ``own`` with the same ``hash``; others are left out.

    Rows are dealt by ranges of hash and message, so a passage that many messages share is spread
    over many tasks. What a range needs from those before it is one row for each hash it starts with.
    """
    rows = own.select("hash", "message_id", F.lit(1).alias("said"), F.lit(0).alias("rank"), F.lit(0).alias("size")).unionByName(
        quoted.select("hash", "message_id", F.lit(0).alias("said"), "rank", "size"))
    rows = rows.repartitionByRange("hash", "message_id", "said").withColumn("part", F.spark_partition_id()).checkpoint()
    original = F.when(F.col("said") == 1, F.col("message_id"))
    firsts = rows.groupBy("part").agg(F.min("hash").alias("hash")).select("hash").distinct()
    before = Window.partitionBy("hash").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.join(F.broadcast(firsts), "hash", "left_semi").groupBy("hash", "part").agg(F.max(original).alias("latest"))
               .select("hash", "part", F.max("latest").over(before).alias("carried")).where("carried is not null"))
    so_far = Window.partitionBy("part", "hash").orderBy("message_id", "said").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("latest", F.max(original).over(so_far)).where("said = 0")
            .join(F.broadcast(carried), ["hash", "part"], "left")
            .select("message_id", "rank", "size", F.coalesce("latest", "carried").alias("parent_id")).where("parent_id is not null"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages in reply order: ``conversation_id``, ``message_id``, ``parent_id`` and ``text`` without quotations.

    ``messages`` has ``message_id``, ascending in time, and ``text``. A message answers the earlier one
    it quotes; ``conversation_id`` is the smallest id among all messages linked by answers. Rows are
    sorted by conversation and id, so an answer follows what it answers. A message that quotes
    nothing known, or has a null or empty text, starts a conversation and keeps its own text. A
    repeated ``message_id`` is one message, the one with the least text; an empty table gives an
    empty one, and other columns are ignored.
    """
    checkpoint_dir(messages.sparkSession)
    parsed = (messages.groupBy("message_id").agg(F.min("text").alias("text"))
              .select("message_id", "text", _lines(F.col("text")).alias("lines"))
              .select("message_id", "text", "lines", _keys(0).alias("own"), _keys(1).alias("quoted")))
    own = parsed.select("message_id", F.explode("own").alias("key")).select("message_id", "key.hash")
    answers = (_latest_originals(own, parsed.select("message_id", F.inline("quoted")))
               .groupBy("message_id").agg(F.max(F.struct("rank", "size", "parent_id")).alias("best"))
               .select("message_id", F.col("best.parent_id").alias("parent_id")).checkpoint())
    groups = connected_components(answers, "message_id", "parent_id").withColumnRenamed("node", "message_id")
    said = F.trim(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["plain"]), "\n"))
    return (parsed.select("message_id", F.regexp_replace(said, r"^\s+|\s+$", "").alias("text"))
            .join(answers, "message_id", "left").join(groups, "message_id", "left")
            .select(F.coalesce("component", "message_id").alias("conversation_id"), "message_id", "parent_id", "text")
            .orderBy("conversation_id", "message_id"))
