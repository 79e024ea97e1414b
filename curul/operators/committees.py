"""Committee memberships: canonical names, bodies, types, and per-deputy committee features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curul.functions.lists import entry
from curul.functions.rules import COMPATIBLE, RuleSet
from curul.functions.text import flag, squash, strip
from curul.functions.vocab import Vocabularies, literal_map
from curul.schema import KEY_COMMITTEE, KEY_POST, KEY_STATUS

PERMANENT = "Com. Perm."
# Body markers in the committee text, first found wins, with the reported body name.
BODIES = [
    ("Com. Perm.", "Com. Perm."),
    ("C. Diputados", "C. Diputados"),
    ("H. Congreso", "H. Congreso de la Unión"),
    ("C. Senadores", "C. Senadores"),
]
UNKNOWN_BODY = "desconocido"
# Name prefixes that give the committee type; any other name is 'regular'.
TYPES = ["Especial", "Comité", "Bicamaral"]
# A legislative body in brackets at the end of a committee's text, which is not part of its name.
FINAL_BODY = r"\s*\((?:C\. ?(?:Diputados|Senadores)|H\. ?Congreso[^)]*)\)$"


def canonical_list(parsed: Column, vocab: Vocabularies) -> Column:
    """Structs of canonical name, body, type, post and status of membership records.

    Text, name and fields are worked out one after another, so that none is computed twice.
    """
    def text(e: Column) -> Column:
        return F.struct(strip(F.regexp_replace(squash(entry(e, KEY_COMMITTEE)), r"\.+$", "")).alias("text"),
                        entry(e, KEY_POST).alias("puesto"), strip(entry(e, KEY_STATUS)).alias("estatus"))

    def name(e: Column) -> Column:
        return F.struct(strip(F.regexp_replace(e["text"], FINAL_BODY, "")).alias("name"), e["text"].alias("text"),
                        e["puesto"].alias("puesto"), e["estatus"].alias("estatus"))

    def fields(e: Column) -> Column:
        body, kind = F.lit(UNKNOWN_BODY), F.lit("regular")
        for marker, reported in reversed(BODIES):
            body = F.when(e["text"].contains(marker), F.lit(reported)).otherwise(body)
        for prefix in reversed(TYPES):
            kind = F.when(e["name"].startswith(prefix), F.lit(prefix)).otherwise(kind)
        return F.struct(F.coalesce(vocab.committee_canonical[e["name"]], e["name"]).alias("canonical"), body.alias("body"),
                        kind.alias("type"), e["puesto"].alias("puesto"), e["estatus"].alias("estatus"))

    return F.transform(F.transform(F.transform(parsed, text), name), fields)


def major_set(entries: Column) -> Column:
    """Distinct canonical names, leaving out special and Permanent Commission memberships."""
    kept = F.filter(entries, lambda x: (x["body"] != PERMANENT) & (x["type"] != "Especial"))
    return F.array_distinct(F.transform(kept, lambda x: x["canonical"]))


def committee_features(entries: Column, vocab: Vocabularies, rules: RuleSet = COMPATIBLE) -> dict[str, Column]:
    """Counts, leadership and tier features from canonical membership structs."""
    regular = F.filter(entries, lambda x: x["body"] != PERMANENT)
    n_com = F.size(regular)
    n_esp = F.size(F.filter(regular, lambda x: x["type"] == "Especial"))
    n_pres = F.size(F.filter(entries, lambda x: strip(x["puesto"]).isin(*rules.president_posts)))
    n_sec = F.size(F.filter(entries, lambda x: strip(x["puesto"]).isin(*rules.secretary_posts)))
    names = major_set(entries)

    def tier_count(tier: str) -> Column:
        return F.size(F.filter(names, lambda n: vocab.committee_tiers[n] == tier)).cast("int")

    return {
        "n_comisiones": n_com.cast("int"),
        "n_comisiones_especiales": n_esp.cast("int"),
        "n_presidencias": n_pres.cast("int"),
        "n_secretarias": n_sec.cast("int"),
        "presidente_comision": flag(n_pres > 0),
        "lider_comision": flag((n_pres + n_sec) > 0),
        "n_comisiones_nodales": tier_count("nodal"),
        "n_comisiones_tematicas": tier_count("tematica"),
        "n_comisiones_lastre": tier_count("lastre"),
    }


def committee_flag_columns(names: Column, vocab: Vocabularies) -> dict[str, Column]:
    """One 0/1 column ``comision_<slug>`` per current committee, in vocabulary order."""
    return {f"comision_{s}": flag(F.array_contains(names, n)) for n, s in vocab.committee_slugs}


def committee_slug_list(names: Column, vocab: Vocabularies) -> Column:
    """Sorted slugs of the current committees in the set (the multi-hot columns as a list)."""
    slugs = literal_map(vocab.committee_slugs)
    return F.array_sort(F.array_distinct(F.filter(F.transform(names, lambda n: slugs[n]),
                                                  lambda s: s.isNotNull())))
