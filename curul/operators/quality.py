"""Data-quality reports over raw profiles and feature tables, grouped by snapshot and term.

Each report is one grouped aggregation (partial aggregation before the shuffle), and any
ranking is done on the small aggregated result, never on profile rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from curul.functions.lists import is_list_cell_usable, parse_list
from curul.functions.text import is_blank, literal_array, null_tokens, strip
from curul.functions.vocab import Vocabularies
from curul.operators.encoding import region_state_text
from curul.schema import FAILED_FETCH, LIST_COLUMNS, RAW_COLUMNS
from curul.sources.tables import empty_table


def _unpivot(df: DataFrame, ids: list[str], pairs: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """Turn one set of columns per label into rows (label, values...)."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias(names[0]), *[v.alias(n) for v, n in zip(values, names[1:])])
        for label, values in pairs.items()
    ])).alias("_u")
    return df.select(*ids, rows).select(*ids, "_u.*")


def null_profile(raw: DataFrame, top: int = 5) -> DataFrame:
    """Rows, null cells, and the columns with the most nulls per snapshot and term."""
    counts = raw.groupBy("run_ts", "term").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(null_tokens(F.col(c)).isNull()).alias(c) for c in RAW_COLUMNS],
    )
    counts = counts.withColumn("total_nulls", sum((F.col(c) for c in RAW_COLUMNS), F.lit(0)).cast("bigint"))
    long = _unpivot(counts, ["run_ts", "term", "n_rows", "total_nulls"],
                    {c: [F.col(c)] for c in RAW_COLUMNS}, ["column_name", "column_nulls"])
    w = Window.partitionBy("run_ts", "term").orderBy(F.col("column_nulls").desc(), F.col("column_name"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("run_ts", "term", F.col("rank").cast("int"), "n_rows", "total_nulls",
                    "column_name", F.col("column_nulls").cast("bigint")))


def section_coverage(frame: DataFrame) -> DataFrame:
    """Profiles with a non-empty list and total entries, per snapshot, term and section."""
    agg = frame.groupBy("run_ts", "term").agg(*[
        e for c in LIST_COLUMNS for e in (
            F.count_if(F.size(f"parsed_{c}") > 0).alias(f"ne_{c}"),
            F.coalesce(F.sum(F.size(f"parsed_{c}")), F.lit(0)).cast("bigint").alias(f"en_{c}"),
        )
    ])
    return _unpivot(agg, ["run_ts", "term"],
                    {c: [F.col(f"ne_{c}"), F.col(f"en_{c}")] for c in LIST_COLUMNS},
                    ["section", "n_profiles_nonempty", "n_entries"])


def age_summary(frame: DataFrame) -> DataFrame:
    age_raw = F.col("start_year") - F.col("y_nacimiento")
    return frame.groupBy("run_ts", "term").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("y_nacimiento").isNull()).alias("n_birth_unparsed"),
        F.count_if(age_raw.isNotNull() & ~age_raw.between(18, 90)).alias("n_age_out_of_range"),
        F.min("edad_al_tomar_cargo").cast("int").alias("min_age"),
        F.max("edad_al_tomar_cargo").cast("int").alias("max_age"),
        F.avg("edad_al_tomar_cargo").alias("mean_age"),
    )


CATEGORY_DIMENSIONS = ["mayoria_relativa", "area_formacion", "partido", "grado_estudios_ord"]


def category_distribution(frame: DataFrame) -> DataFrame:
    """Row counts per snapshot, term and category value of four encoded dimensions."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(src).cast("string").alias("value"))
        for d, src in [("mayoria_relativa", "mayoria_relativa"), ("area_formacion", "area_formacion"),
                       ("partido", "partido_norm"), ("grado_estudios_ord", "grado_estudios_ord")]
    ])).alias("_p")
    return (frame.select("run_ts", "term", pairs).select("run_ts", "term", "_p.*")
            .groupBy("run_ts", "term", "dimension", "value").agg(F.count(F.lit(1)).alias("n")))


def unmapped_values(raw: DataFrame, vocab: Vocabularies) -> DataFrame:
    """Distinct fields of study and region states that no vocabulary covers, with row counts."""
    study = strip(null_tokens(F.col("preparacion_academica")))
    state = region_state_text(F.col("region_de_eleccion")) if "region_de_eleccion" in raw.columns \
        else F.lit(None).cast("string")
    labels = literal_array(vocab.study_labels)
    names = literal_array(vocab.state_names)
    items = F.array(
        F.when((study != "") & ~F.array_contains(labels, study),
               F.struct(F.lit("study_field").alias("kind"), study.alias("value"))),
        F.when(state.isNotNull() & (state != "N/A") & ~F.array_contains(names, state),
               F.struct(F.lit("state").alias("kind"), state.alias("value"))),
    )
    return (raw.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("_i"))
            .select("_i.*").groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n_rows")))


# Feature columns summed by the totals report, from the prior-office flags to the list counts,
# leaving out ordinal level columns.
def totals_columns(feature_columns: list[str], level_columns: set[str]) -> list[str]:
    start = feature_columns.index("fue_diputado_local")
    return [c for c in feature_columns[start:] if c not in level_columns]


def feature_totals(features: DataFrame, feature_columns: list[str], level_columns: set[str]) -> DataFrame:
    cols = totals_columns(feature_columns, level_columns)
    return features.groupBy("legislatura_num").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"sum_{c}") for c in cols],
        F.count_if(F.col("n_cargos_legislativos_prev") == 0).alias("n_sin_cargo_previo"),
        F.count_if(F.col("nivel_cargo_max") >= 3).alias("n_nivel_3_mas"),
        F.coalesce(F.sum("tiene_suplente"), F.lit(0)).cast("bigint").alias("n_con_suplente"),
    )


COUNTS_SCHEMA = "run_ts string, term string, n_clean bigint, n_quarantined bigint"


# Row checks and the name each failure is reported under.
def validation_checks(raw: DataFrame, vocab: Vocabularies) -> Column:
    """Array of failed check names for each raw row."""
    ref = strip(F.col("referencia"))
    leg = strip(F.col("legislatura_num"))
    leg_num = F.when(leg.rlike(r"^[+-]?[0-9]{1,9}$"), leg.cast("int"))
    term_nums = F.map_values(vocab.term_num_by_name)
    term_ok = leg_num.isNotNull() & F.array_contains(term_nums, leg_num) \
        & (vocab.term_num_by_name[F.col("term")] == leg_num)
    birth = strip(F.col("nacimiento"))

    def filled(c: str) -> Column:
        return ~is_blank(null_tokens(c))

    birth_ok = birth.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & F.try_to_date(birth, "d/M/yyyy").isNotNull()
    checks = [
        (F.coalesce(F.col("error") == FAILED_FETCH, F.lit(False)), "fetch_failed"),
        (~F.coalesce(ref.rlike(r"^[0-9]+$"), F.lit(False)), "bad_referencia"),
        (~F.coalesce(term_ok, F.lit(False)), "bad_term"),
        *[(filled(c) & ~F.coalesce(is_list_cell_usable(F.col(c)), F.lit(False)), f"bad_list:{c}")
          for c in LIST_COLUMNS],
        (filled("nacimiento") & ~F.coalesce(birth_ok, F.lit(False)), "bad_birth"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())


def validate_raw_profiles(raw: DataFrame, vocab: Vocabularies) -> DataFrame:
    """Raw rows with the list of their failed checks (empty when the row is clean)."""
    return raw.withColumn("failed_checks", validation_checks(raw, vocab))


def failed_checks_long(validated: DataFrame) -> DataFrame:
    return validated.select("run_ts", "term", "referencia", "legislatura_num",
                            F.explode("failed_checks").alias("check"))


def write_validated(validated: DataFrame, path: str) -> None:
    """Write rows with their checks in one pass, clean and failing ones to folders of their own."""
    validated.withColumn("clean", F.size("failed_checks") == 0).write.mode("errorifexists").partitionBy("clean").parquet(path)


def write_counted(validated: DataFrame, path: str) -> DataFrame:
    """Write rows as :func:`write_validated` does; returns ``run_ts``, ``term``, ``n_clean``, ``n_quarantined``.

    The counts are observed during the write, so its output isn't read again. Snapshots and terms, a few for
    each crawl, are listed first from their two columns.
    """
    groups = sorted(tuple(r) for r in validated.select("run_ts", "term").distinct().collect())
    if not groups:
        write_validated(validated, path)
        return empty_table(validated.sparkSession, COUNTS_SCHEMA)
    clean = F.size("failed_checks") == 0
    inside = [F.col("run_ts").eqNullSafe(F.lit(run)) & F.col("term").eqNullSafe(F.lit(term)) for run, term in groups]
    seen = Observation("written")
    write_validated(validated.observe(seen, *[F.count_if(g & c).alias(f"{name}_{i}") for i, g in enumerate(inside)
                                              for name, c in (("clean", clean), ("failing", ~clean))]), path)
    counts = seen.get
    rows = [(*g, counts[f"clean_{i}"], counts[f"failing_{i}"]) for i, g in enumerate(groups)]
    return validated.sparkSession.createDataFrame(rows, COUNTS_SCHEMA)


def stream_row_counts(raw: DataFrame) -> dict[str, Column]:
    """Per-row quality indicators shared by the batch and streaming counts."""
    bad_lists = sum((F.when(~is_blank(F.col(c)) & (strip(F.col(c)) != "[]")
                            & (F.size(parse_list(F.col(c))) == 0), 1).otherwise(0)
                     for c in LIST_COLUMNS), F.lit(0))
    return {
        "failed": F.when(F.col("error") == FAILED_FETCH, 1).otherwise(0),
        "bad_lists": bad_lists,
        "blank_id": F.when(is_blank(F.col("diputado_id")), 1).otherwise(0),
    }
