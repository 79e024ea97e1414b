"""Text clean-up expressions that behave like Python's ``str`` methods, evaluated on the JVM.

Spark's ``trim`` only removes ASCII spaces and its regex classes are ASCII unless told otherwise,
so these helpers spell out the Unicode behaviour the profile data needs (tabs, no-break spaces,
accented capitals).
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from curul.schema import NULL_TOKENS

# Characters that Python's str.isspace() accepts: Unicode White_Space plus the four
# ASCII information separators.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters as a literal set: every code point for which str.isspace() holds.
WHITESPACE = "".join(chr(cp) for cp in range(0x3000 + 1) if chr(cp).isspace())


def strip(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip()``).

    ``btrim`` with the explicit character set is exact and much cheaper than a regex.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def squash(c) -> Column:
    """Collapse inner whitespace runs to one space and strip the ends."""
    return strip(F.regexp_replace(_col(c), rf"{WS}+", " "))


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python string, integer, boolean or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values, element_type: str = "string") -> Column:
    """A literal array column built from one SQL expression (one call to the JVM)."""
    body = ", ".join(sql_literal(v) for v in values)
    return F.expr(f"CAST(array({body}) AS array<{element_type}>)")


def null_tokens(c) -> Column:
    """Null a whole cell equal to one of the missing-value tokens of the CSV reader."""
    c = _col(c)
    return F.when(F.array_contains(literal_array(NULL_TOKENS), c), F.lit(None).cast("string")).otherwise(c)


def is_blank(c) -> Column:
    """True when the value is null or only whitespace."""
    return F.coalesce(strip(_col(c)) == "", F.lit(True))


def word_count(c) -> Column:
    """Number of maximal runs of non-whitespace characters; null counts 0."""
    c = _col(c)
    return F.coalesce(F.regexp_count(c, F.lit(r"[^\p{IsWhite_Space}\x1c-\x1f]+")), F.lit(0)).cast("int")


def flag(predicate: Column) -> Column:
    """0/1 integer from a predicate, null counting as false."""
    return F.coalesce(predicate, F.lit(False)).cast("int")


@functools.lru_cache(maxsize=None)
def _fold_table() -> tuple[str, str]:
    """Translate table reproducing NFD, mark removal and lower-casing for non-ASCII characters.

    Each BMP character whose decomposition, without combining marks and lower-cased, keeps
    ASCII letters or digits is mapped to that single character. The table is derived from the
    Unicode database at import time rather than written out.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) in ("Cs", "Co", "Cn"):
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x) != "Mn").lower()
        kept = "".join(x for x in base if ("a" <= x <= "z") or ("0" <= x <= "9") or x == " ")
        if kept and kept != ch:
            if len(kept) != 1:
                raise ValueError(f"unexpected multi-character fold for U+{cp:04X}")
            src.append(ch)
            dst.append(kept)
    return "".join(src), "".join(dst)


def fold_for_id(c) -> Column:
    """Fold a name for identity hashing.

    Decompose accents, drop combining marks, lower-case, delete everything but ``a-z``, ``0-9``
    and the plain space, collapse spaces and strip. A hyphen, tab or no-break space is deleted,
    so it fuses the words around it.
    """
    src, dst = _fold_table()
    folded = F.lower(F.translate(_col(c), src, dst))
    folded = F.regexp_replace(folded, "[^a-z0-9 ]", "")
    folded = F.regexp_replace(folded, " +", " ")
    return F.regexp_replace(folded, "^ | $", "")


def slug(name: str) -> str:
    """Column-name slug of a vocabulary entry: ASCII lower case, other runs as one '_'."""
    import re

    ascii_text = unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^a-z0-9]+", "_", ascii_text.lower()).strip("_")
