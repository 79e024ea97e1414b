"""Expressions over the JSON list columns: lenient parsing, overflow trimming and entry texts.

Lists stay native ``array<map<string,string>>`` values inside their row, so every list rule is
a projection: no explode, no shuffle and no row key is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curul.functions.text import WS, strip
from curul.schema import KEY_FROM_YEAR, KEY_TEXT, RESEARCH_SENTINEL, SECTION_SENTINELS

LIST_TYPE = "array<map<string,string>>"


def _empty() -> Column:
    return F.array().cast(LIST_TYPE)


def json_list(c) -> Column:
    """Strict JSON parse of a list cell: null unless the whole cell is one JSON array.

    The JSON reader stops after the first complete value, so the cell is parsed as the value of
    an object, ``{"v": <cell>}``: any text after the array then breaks the object and the parse
    fails. Single quotes are rejected.
    """
    c = F.col(c) if isinstance(c, str) else c
    body = strip(c)
    wrapped = F.concat(F.lit('{"v":'), body, F.lit("}"))
    parsed = F.from_json(wrapped, f"map<string, {LIST_TYPE}>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"})
    # More keys than one mean that the cell closed the object and opened others.
    return F.when(body.endswith("]") & (F.size(parsed) == 1), parsed["v"])


def usable_records(parsed: Column) -> Column:
    """Records of a parsed cell, or [] when it is null or holds anything but objects.

    A null value inside a record becomes ''; other scalars keep their JSON text.
    """
    usable = parsed.isNotNull() & ~F.exists(parsed, lambda e: e.isNull())
    cleaned = F.transform(parsed, lambda e: F.transform_values(e, lambda k, v: F.coalesce(v, F.lit(""))))
    return F.when(usable, cleaned).otherwise(_empty())


def parse_list(c) -> Column:
    """Parse a JSON list cell into records; anything unusable gives an empty list.

    Null, blank, malformed or non-strict JSON, a value that is not an array, or an array holding
    anything but objects all give ``[]``. When several outputs need the same list, compute
    :func:`json_list` in one projection and :func:`usable_records` in the next, so the JSON is
    parsed once.
    """
    return usable_records(json_list(c))


def is_list_cell_usable(c) -> Column:
    """True when a non-blank cell parses as a JSON array of objects."""
    parsed = json_list(c)
    return parsed.isNotNull() & ~F.exists(parsed, lambda e: e.isNull())


def entry(e: Column, key: str) -> Column:
    """Value of a record key, '' when the key is missing."""
    return F.coalesce(e[key], F.lit(""))


def _is_sentinel(e: Column) -> Column:
    return strip(entry(e, KEY_FROM_YEAR)).isin(SECTION_SENTINELS)


def trim_overflow(a: Column) -> Column:
    """Keep the entries before the first section-header entry; the whole list if there is none."""
    p = F.array_position(F.transform(a, _is_sentinel), True)
    return F.when(p == 0, a).otherwise(F.slice(a, F.lit(1), (p - 1).cast("int")))


def research_block(a: Column) -> Column:
    """Entries whose latest preceding section header is the research-and-teaching header.

    Must read the untrimmed other-items list, since trimming removes the headers. Several
    research blocks are concatenated in order; the headers themselves are not kept.
    """
    init = F.struct(F.lit(None).cast("string").alias("cur"), _empty().alias("kept"))

    def step(acc, e):
        head = strip(entry(e, KEY_FROM_YEAR))
        return (
            F.when(_is_sentinel(e), F.struct(head.alias("cur"), acc["kept"].alias("kept")))
            .when(acc["cur"] == RESEARCH_SENTINEL,
                  F.struct(acc["cur"].alias("cur"), F.array_append(acc["kept"], e).alias("kept")))
            .otherwise(acc)
        )

    return F.aggregate(a, init, step, lambda acc: acc["kept"])


# Entries whose from-year cell looks like a section header, in any case.
HEADER_LIKE = r"(?iU)TRAYECTORIA|ESCOLARIDAD|INVESTIGACIÓN|OTROS RUBROS"


def valid_texts(a: Column) -> Column:
    """Stripped entry texts that are non-blank and whose from-year is not header-like."""
    kept = F.filter(
        a,
        lambda e: ~entry(e, KEY_FROM_YEAR).rlike(HEADER_LIKE) & (strip(entry(e, KEY_TEXT)) != ""),
    )
    return F.transform(kept, lambda e: strip(entry(e, KEY_TEXT)))


def nonblank_texts(a: Column) -> Column:
    """Stripped entry texts that are non-blank, with no header guard."""
    return F.filter(F.transform(a, lambda e: strip(entry(e, KEY_TEXT))), lambda t: t != "")


__all__ = [
    "LIST_TYPE", "WS", "json_list", "usable_records", "parse_list", "is_list_cell_usable", "entry", "trim_overflow",
    "research_block", "valid_texts", "nonblank_texts",
]
