"""Administrative and political career features: role, institution, seniority and youth flags.

Columns of entries are given by name and hold the form of :func:`curul.functions.rules.entry_words`.
Rules are tested on one entry at a time, never on entries joined into one string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curul.functions.rules import RuleSet, any_entry, level_sql, test_sql
from curul.functions.text import flag


def role_flags(entries: str, rules: RuleSet) -> dict[str, Column]:
    return {name: any_entry(entries, words, rules) for name, words in rules.roles.items()}


def institution_flags(entries: str, rules: RuleSet) -> dict[str, Column]:
    return {name: any_entry(entries, words, rules) for name, words in rules.institutions.items()}


def seniority(entries: str, rules: RuleSet) -> Column:
    """The highest level among the entries, 0 without entries."""
    return F.expr(f"int(coalesce(array_max(transform({entries}, w -> {level_sql('w', rules)})), 0))")


def youth_tests(admin: str, political: str, rules: RuleSet) -> Column:
    """For each entry that names a youth organisation, its youth tests as a struct."""
    tests = ", ".join(f"'{name}', {test_sql(words, 'w', rules)}" for name, words in rules.youth.items() if name != "gate")
    return F.expr(f"transform(filter(concat({admin}, {political}), w -> {test_sql(rules.youth['gate'], 'w', rules)}), w -> named_struct({tests}))")


def youth_features(tests: Column) -> dict[str, Column]:
    """Youth flags and level from the per-entry tests of :func:`youth_tests`."""
    level = F.transform(tests, lambda x: F.when(x["leader"], 3).when(x["post"], 2).otherwise(1))
    return {
        "tiene_exp_juvenil": flag(F.size(tests) > 0),
        "lider_juvenil_partido": flag(F.exists(tests, lambda x: (x["leader"] | x["post"]) & x["party"])),
        "lider_juvenil_gobierno": flag(F.exists(tests, lambda x: x["leader"] & x["gov"])),
        "miembro_org_juvenil": flag(F.exists(tests, lambda x: ~x["leader"] & ~x["post"])),
        "nivel_liderazgo_juvenil": F.coalesce(F.array_max(level), F.lit(0)).cast("int"),
    }
