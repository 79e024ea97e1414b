"""Vocabulary lookups.

Vocabularies (terms, states, degree levels, fields of study, committee names) are small,
code lists kept by hand. Each one is read on the driver for every job and inlined as a literal
map, so lookups are plain projections, also inside higher-order functions over list entries, and
the per-row plan holds no join. A longer list makes lookups slower, never incomplete.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.text import literal_array, slug


#: The vocabulary tables and their columns.
VOCABULARY_TABLES = {
    "legislatures": {"term_name": "string", "term_num": "bigint", "start_year": "bigint"},
    "states": {"state_name": "string", "state_code": "string"},
    "degree_levels": {"label": "string", "ordinal": "bigint"},
    "study_fields": {"label": "string", "area": "string"},
    "committee_names": {"name": "string", "canonical_name": "string", "tier": "string", "is_current": "boolean"},
}


def vocabulary_rows(tables: dict[str, DataFrame]) -> dict[str, list[tuple]]:
    """The rows of all vocabulary tables in table order, read in one Spark job."""
    parts = [tables[t].select(F.lit(t).alias("table"), F.monotonically_increasing_id().alias("nth"),
                              F.struct(*[F.col(c).cast(kind).alias(c) for c, kind in columns.items()]).alias(t))
             for t, columns in VOCABULARY_TABLES.items()]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).collect()
    return {t: [tuple(r[t]) for r in sorted((r for r in found if r["table"] == t), key=lambda r: r["nth"])] for t in tables}


def literal_map(pairs, key_type: str = "string", value_type: str = "string") -> Column:
    """A literal map column from (key, value) pairs; later repeats of a key are dropped."""
    seen = {}
    for k, v in pairs:
        if k is not None and k not in seen:
            seen[k] = v
    if not seen:
        return F.create_map().cast(f"map<{key_type},{value_type}>")
    return F.map_from_arrays(literal_array(list(seen), key_type), literal_array(list(seen.values()), value_type))


@dataclass
class Vocabularies:
    """Lookup maps built from the vocabulary tables."""

    start_year_by_term: Column
    start_year_by_num: Column
    term_name_by_num: Column
    term_num_by_name: Column
    term_names: list[str]
    state_codes: Column
    state_names: list[str]
    degree_ordinals: Column
    study_areas: Column
    study_labels: list[str]
    committee_canonical: Column
    committee_tiers: Column
    current_committees: list[str]
    rows: str  # a digest of all vocabulary rows

    @property
    def committee_slugs(self) -> list[tuple[str, str]]:
        """(canonical name, slug) of each current committee, in table order."""
        return [(name, slug(name)) for name in self.current_committees]


def load_vocabularies(tables) -> Vocabularies:
    """Build lookups from a mapping of table name to DataFrame (see ``sources.tables``)."""
    rows = vocabulary_rows(tables)
    leg, states, degrees, fields, committees = (rows[t] for t in VOCABULARY_TABLES)
    current = [c[0] for c in committees if c[3]]
    return Vocabularies(
        start_year_by_term=literal_map([(t, y) for t, _, y in leg], "string", "int"),
        start_year_by_num=literal_map([(n, y) for _, n, y in leg], "int", "int"),
        term_name_by_num=literal_map([(n, t) for t, n, _ in leg], "int", "string"),
        term_num_by_name=literal_map([(t, n) for t, n, _ in leg], "string", "int"),
        term_names=[t for t, _, _ in leg],
        state_codes=literal_map(states),
        state_names=[s for s, _ in states],
        degree_ordinals=literal_map(degrees, "string", "int"),
        study_areas=literal_map(fields),
        study_labels=[f for f, _ in fields],
        committee_canonical=literal_map([(c[0], c[1]) for c in committees]),
        committee_tiers=literal_map([(c[0], c[2]) for c in committees if c[3] and c[2] is not None]),
        current_committees=current,
        rows=hashlib.sha256(repr((leg, states, degrees, fields, committees)).encode()).hexdigest(),
    )


def vocabularies_from_dir(spark: SparkSession, data_dir: str) -> Vocabularies:
    from curul.sources.tables import table_path

    return load_vocabularies({
        t: spark.read.schema(", ".join(f"{c} {kind}" for c, kind in columns.items())).parquet(table_path(data_dir, t))
        for t, columns in VOCABULARY_TABLES.items()})
