"""Academic career features: degrees, university sectors and frequent universities."""

from __future__ import annotations

from pyspark.sql import Column

from curul.functions.rules import RuleSet, any_entry


def academic_flags(entries: str, rules: RuleSet) -> dict[str, Column]:
    """All flags over an array column in the form of :func:`curul.functions.rules.entry_words`."""
    found = {name: any_entry(entries, words, rules)
             for group in (rules.degrees, rules.sectors, rules.universities) for name, words in group.items()}
    return found | {"estudios_en_extranjero": found["univ_extranjera"]}
