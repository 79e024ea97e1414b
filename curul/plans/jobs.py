"""Named jobs over a data folder.

Each job takes a Spark session and the folder holding the stored tables
(``raw_profiles``, ``profile_pages`` and the vocabularies) and returns a DataFrame. Per-row jobs
read every raw row of every snapshot; report jobs say which snapshot they use. All of them
select from the one staged plan of :mod:`curul.plans.features`, so a job computes only what its
columns need.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curul.functions.lists import entry, trim_overflow
from curul.functions.rules import COMPATIBLE, CORRECTED, RULE_SETS, RuleSet, any_entry, entry_words
from curul.functions.text import null_tokens, strip
from curul.functions.vocab import Vocabularies, vocabularies_from_dir
from curul.operators import careers, encoding, identity, quality
from curul.plans.features import build_features, profile_frame, select_features
from curul.schema import (CAREER_COLUMNS, FEATURE_COLUMNS, KEY_FROM_YEAR, KEY_TEXT, KEY_TO_YEAR,
                          LEVEL_FEATURES, LIST_COLUMNS, RAW_COLUMNS, REGION_COLUMN)
from curul.sources.tables import latest_run_ts, raw_profiles, read_stored, snapshot, spread

LOG = logging.getLogger("curul.jobs")

# Columns shown by the feature-table jobs: identity columns and one column of each operator.
FEATURE_SUMMARY_COLUMNS = [
    "diputado_id", "referencia", "legislatura_num", "nombre", "partido", "suplente_referencia",
    "y_nacimiento", "edad_al_tomar_cargo", "grado_estudios_ord", "mayoria_relativa",
    "tiene_suplente", "area_formacion", "n_cargos_legislativos_prev", "n_comisiones",
    "lider_comision", "n_comisiones_nodales", "n_trayectoria_admin", "fue_director",
    "admin_en_partido", "nivel_cargo_max", "tiene_exp_juvenil", "tiene_posgrado", "acad_unam",
    "n_trayectoria_politica",
]


def _vocab(spark, data_dir) -> Vocabularies:
    return vocabularies_from_dir(spark, data_dir)


def frame(spark: SparkSession, data_dir: str, rules: RuleSet = COMPATIBLE, latest: bool = False,
          run_ts: str | None = None, vocab: Vocabularies | None = None) -> DataFrame:
    """The staged profile plan over all raw rows, or over one snapshot (the latest with ``latest``).

    A job that needs the vocabularies itself loads them once and passes them as ``vocab``.
    """
    raw = raw_profiles(spark, data_dir)
    if latest or run_ts is not None:
        raw = snapshot(raw, run_ts, require_rows=run_ts is not None)
    return profile_frame(spread(raw), vocab or _vocab(spark, data_dir), rules)


def _latest_run(spark, data_dir) -> str | None:
    return latest_run_ts(raw_profiles(spark, data_dir))


def _per_row(spark, data_dir, *columns) -> DataFrame:
    f = frame(spark, data_dir)
    return f.select("run_ts", "term", F.col("referencia_text").alias("referencia"), *columns)


# ---- scalar encodings -------------------------------------------------------------------------

def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without redundant and contact columns, person id first."""
    return encoding.prune_columns(raw_profiles(spark, data_dir))


def coerce_ids(spark, data_dir):
    return _per_row(spark, data_dir, F.col("legislatura_num").alias("legislatura_num_int"),
                    F.col("referencia").alias("referencia_int"))


def birth_year(spark, data_dir):
    return _per_row(spark, data_dir, "y_nacimiento")


def age_at_term_start(spark, data_dir):
    return _per_row(spark, data_dir, "edad_al_tomar_cargo")


def encode_education(spark, data_dir):
    return _per_row(spark, data_dir, "grado_estudios_ord")


def encode_election_principle(spark, data_dir):
    return _per_row(spark, data_dir, "mayoria_relativa")


def normalize_party(spark, data_dir):
    return _per_row(spark, data_dir, "partido_norm")


def encode_substitute(spark, data_dir):
    return _per_row(spark, data_dir, F.col("suplente_referencia").alias("suplente_referencia_int"), "tiene_suplente")


def map_study_area(spark, data_dir):
    return _per_row(spark, data_dir, "area_formacion")


def prior_office_flags(spark, data_dir):
    return _per_row(spark, data_dir, "fue_diputado_local", "fue_diputado_federal", "fue_senador",
                    "n_cargos_legislativos_prev")


def parse_region(spark, data_dir):
    return _per_row(spark, data_dir, "entidad_codigo", "distrito_circ")


def presence_flags(spark, data_dir):
    return _per_row(spark, data_dir, *[f"tiene_{c}" for c in encoding.CONTACT_COLUMNS])


def word_counts(spark, data_dir):
    return _per_row(spark, data_dir, *[f"n_palabras_{c}" for c in encoding.FREE_TEXT_COLUMNS])


def assign_person_id(spark, data_dir):
    return _per_row(spark, data_dir, "person_id")


# ---- lists ------------------------------------------------------------------------------------

def parse_sections(spark, data_dir):
    return _per_row(spark, data_dir, *[F.col(f"parsed_{c}").alias(c) for c in LIST_COLUMNS])


def trim_section_overflow(spark, data_dir):
    return _per_row(spark, data_dir, *[F.col(f"trimmed_{c}").alias(c) for c in CAREER_COLUMNS])


def extract_subsection(spark, data_dir):
    return _per_row(spark, data_dir, "investigacion_docencia")


def filter_valid_entries(spark, data_dir):
    return _per_row(spark, data_dir, "admin_texts", "politica_texts", "n_trayectoria_admin")


def section_counts(spark, data_dir):
    return _per_row(spark, data_dir, "n_trayectoria_legislativa", "n_trayectoria_politica",
                    "n_trayectoria_empresarial", "n_investigacion_docencia", "n_organos_gobierno")


# ---- committees -------------------------------------------------------------------------------

def canonicalize_committees(spark, data_dir):
    f = frame(spark, data_dir)
    return (f.select("run_ts", "term", F.col("referencia_text").alias("referencia"),
                     F.posexplode("committee_entries").alias("position", "c"))
            .select("run_ts", "term", "referencia", F.col("position").cast("int"),
                    "c.canonical", "c.body", "c.type", "c.puesto"))


def committee_counts(spark, data_dir):
    return _per_row(spark, data_dir, "n_comisiones", "n_comisiones_especiales")


def committee_leadership(spark, data_dir):
    return _per_row(spark, data_dir, "n_presidencias", "n_secretarias", "presidente_comision", "lider_comision")


def committee_tier_counts(spark, data_dir):
    return _per_row(spark, data_dir, "n_comisiones_nodales", "n_comisiones_tematicas", "n_comisiones_lastre")


def committee_multi_hot(spark, data_dir):
    return _per_row(spark, data_dir, "committee_slugs")


def committee_membership_table(spark, data_dir):
    """Every committee membership of the latest snapshot, one row per list entry."""
    vocab = _vocab(spark, data_dir)
    f = frame(spark, data_dir, latest=True, vocab=vocab)
    return (f.select(F.col("referencia_text").alias("referencia"), "legislatura_num", "partido_norm",
                     F.posexplode("committee_entries").alias("position", "c"))
            .select("referencia", "legislatura_num", F.col("position").cast("int"), "partido_norm",
                    "c.canonical", "c.body", "c.type", "c.puesto", "c.estatus",
                    vocab.committee_tiers[F.col("c.canonical")].alias("tier")))


# Posts counted as committee leadership in the per-term ranking (exact, stripped).
LEADER_POSTS = ["Presidente", "Presidenta", "Secretario", "Secretaria"]


def top_committees_by_term(spark, data_dir, top: int = 10):
    """The committees with most distinct members per term in the latest snapshot."""
    from pyspark.sql import Window

    m = committee_membership_table(spark, data_dir).where(F.col("body") != "Com. Perm.")
    leader = F.when(strip(F.col("puesto")).isin(LEADER_POSTS), F.col("referencia"))
    agg = m.groupBy("legislatura_num", "canonical").agg(
        F.countDistinct("referencia").alias("n_members"), F.countDistinct(leader).alias("n_leaders"))
    w = Window.partitionBy("legislatura_num").orderBy(F.col("n_members").desc(), F.col("canonical"))
    return (agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("legislatura_num", F.col("rank").cast("int"), "canonical", "n_members", "n_leaders"))


# ---- careers ----------------------------------------------------------------------------------

def career_role_flags(spark, data_dir):
    return _per_row(spark, data_dir, *COMPATIBLE.roles)


def career_institution_flags(spark, data_dir):
    return _per_row(spark, data_dir, *COMPATIBLE.institutions)


def career_seniority(spark, data_dir):
    return _per_row(spark, data_dir, "nivel_cargo_max")


def youth_leadership(spark, data_dir):
    return _per_row(spark, data_dir, "tiene_exp_juvenil", "lider_juvenil_partido",
                    "lider_juvenil_gobierno", "miembro_org_juvenil", "nivel_liderazgo_juvenil")


def academic_degree_flags(spark, data_dir):
    return _per_row(spark, data_dir, "tiene_posgrado", "tiene_doctorado")


def academic_sector_flags(spark, data_dir):
    return _per_row(spark, data_dir, "estudios_en_extranjero", "univ_publica", "univ_privada", "univ_extranjera")


def academic_institution_flags(spark, data_dir):
    return _per_row(spark, data_dir, *COMPATIBLE.universities)


def career_entries(spark, data_dir, rules: RuleSet = COMPATIBLE) -> DataFrame:
    """Valid administrative entries of the latest snapshot, one row each, with their ``words`` to test rules on."""
    from curul.functions.lists import HEADER_LIKE

    f = frame(spark, data_dir, latest=True)
    valid = F.filter(trim_overflow(F.col("parsed_trayectoria_administrativa")),
                     lambda e: ~entry(e, KEY_FROM_YEAR).rlike(HEADER_LIKE) & (strip(entry(e, KEY_TEXT)) != ""))
    return (f.select(F.col("referencia_text").alias("referencia"),
                     F.col("legislatura_num_text").alias("legislatura_num"),
                     F.posexplode(valid).alias("position", "e"))
            .select("referencia", "legislatura_num", F.col("position").cast("int"),
                    strip(entry(F.col("e"), KEY_TEXT)).alias("texto"),
                    strip(entry(F.col("e"), KEY_FROM_YEAR)).alias("del_anio"),
                    strip(entry(F.col("e"), KEY_TO_YEAR)).alias("al_anio"))
            .withColumn("words", entry_words(F.array("texto"), rules)))


def career_entries_long(spark, data_dir, rules: RuleSet = COMPATIBLE):
    """Valid administrative entries of the latest snapshot, one row per entry, with level and kind."""
    return (career_entries(spark, data_dir, rules)
            .withColumns({"nivel": careers.seniority("words", rules),
                          "en_partido": any_entry("words", rules.institutions["admin_en_partido"], rules),
                          "en_gobierno_mun": any_entry("words", rules.institutions["admin_en_gobierno_mun"], rules)})
            .drop("words"))


# ---- feature tables ---------------------------------------------------------------------------

def build_features_all(spark, data_dir, rules: RuleSet = COMPATIBLE) -> DataFrame:
    """All 70 features for every raw row of every snapshot, with run_ts and term first."""
    vocab = _vocab(spark, data_dir)
    return select_features(frame(spark, data_dir, rules, vocab=vocab), vocab)


def build_features_job(spark, data_dir):
    return build_features_all(spark, data_dir).select("run_ts", "term", *FEATURE_SUMMARY_COLUMNS)


def feature_table(spark, data_dir, run_ts: str | None = None, rules: RuleSet = COMPATIBLE,
                  committee_flags: bool = False) -> DataFrame:
    """Feature rows of one snapshot (the latest by default), term kept for partitioning."""
    vocab = _vocab(spark, data_dir)
    f = frame(spark, data_dir, rules, latest=run_ts is None, run_ts=run_ts, vocab=vocab)
    return select_features(f, vocab, committee_flags=committee_flags)


def build_feature_table(spark, data_dir, output_dir: str | None = None, run_name: str | None = None):
    """Feature table of the latest snapshot, written as a new run partitioned by term.

    The run goes under ``output_dir`` (default: a new folder under the shared checkpoint
    folder); earlier runs there are kept. Returns the written rows read back.
    """
    from curul.session import work_dir
    from curul.sources.snapshots import read_feature_run, write_feature_run

    base = output_dir or work_dir(spark, "features")
    name = run_name or new_run_name()
    write_feature_run(feature_table(spark, data_dir).select("term", *FEATURE_COLUMNS), base, name)
    return read_feature_run(spark, base, name).select(*FEATURE_SUMMARY_COLUMNS)


def new_run_name() -> str:
    """The name of a run that starts now."""
    import datetime

    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")


def resolve_terms(vocab: Vocabularies, terms) -> list[str]:
    """Canonical term names for 'all' or a list (case and surrounding space ignored)."""
    known = vocab.term_names
    if isinstance(terms, str):
        if terms.strip().lower() == "all":
            return list(known)
        terms = [terms]
    by_upper = {t.upper(): t for t in known}
    out = []
    for t in terms:
        key = t.strip().upper()
        if key not in by_upper:
            raise ValueError(f"unknown term {t!r}; known terms: {known}")
        if by_upper[key] not in out:
            out.append(by_upper[key])
    return out


def features_for_terms(spark, data_dir, terms="all", output_dir: str | None = None):
    """Feature rows of the latest snapshot for chosen terms, and the chosen terms with no rows.

    Terms are filtered at the scan, so other terms' files or partitions are never read.
    """
    vocab = _vocab(spark, data_dir)
    chosen = resolve_terms(vocab, terms)
    raw = snapshot(raw_profiles(spark, data_dir)).where(F.col("term").isin(chosen))
    present = {r["term"] for r in raw.select("term").distinct().collect()}
    missing = [t for t in chosen if t not in present]
    table = build_features(spread(raw), vocab)
    if output_dir is not None:
        from curul.sources.snapshots import write_feature_run

        write_feature_run(table.select("term", *FEATURE_COLUMNS), output_dir, new_run_name())
    return table, missing


def features_selected_terms(spark, data_dir, terms="all", output_dir: str | None = None):
    """Features of chosen terms of the latest snapshot, written as a run with one folder per term.

    Chosen terms without rows are logged as missing. Returns the written rows read back.
    """
    from curul.session import work_dir
    from curul.sources.snapshots import read_feature_run, write_feature_run

    table, missing = features_for_terms(spark, data_dir, terms)
    if missing:
        LOG.warning("terms with no rows in the latest snapshot: %s", ", ".join(missing))
    base = output_dir or work_dir(spark, "features-by-term")
    name = new_run_name()
    write_feature_run(table.select("term", *FEATURE_COLUMNS), base, name)
    return read_feature_run(spark, base, name).select(*FEATURE_SUMMARY_COLUMNS)


def features_with_committee_flags(spark, data_dir):
    table = feature_table(spark, data_dir, committee_flags=True)
    flags = [c for c in table.columns if c.startswith("comision_")]
    total = sum((F.col(c) for c in flags), F.lit(0)).cast("int")
    return table.select(*FEATURE_SUMMARY_COLUMNS, total.alias("n_flags"))


def features_with_region(spark, data_dir):
    """Features with the parsed election region, of all snapshots that have the region column."""
    raw = raw_profiles(spark, data_dir)
    # The few names of snapshots go to the rows; a shuffle would bring all rows of a snapshot to one task.
    runs = F.broadcast(raw.where(F.col(REGION_COLUMN).isNotNull()).select("run_ts").distinct())
    vocab = _vocab(spark, data_dir)
    table = build_features(spread(raw.join(runs, "run_ts", "left_semi")), vocab, region=True)
    columns = list(FEATURE_SUMMARY_COLUMNS)
    at = columns.index("n_cargos_legislativos_prev") + 1
    columns[at:at] = ["entidad_codigo", "distrito_circ"]
    return table.select("run_ts", "term", *columns)


def features_corrected_rules(spark, data_dir):
    """The full feature table of the latest snapshot under the corrected (bias-free) rules."""
    return feature_table(spark, data_dir, rules=CORRECTED).drop("run_ts")


def write_features(spark, data_dir, output_dir: str | None = None, run_name: str | None = None):
    """Write the latest feature table under a new run and read it back."""
    from curul.session import work_dir
    from curul.sources.snapshots import read_feature_run, write_feature_run

    base = output_dir or work_dir(spark, "features")
    name = run_name or new_run_name()
    write_feature_run(feature_table(spark, data_dir).select("term", *FEATURE_COLUMNS), base, name)
    back = read_feature_run(spark, base, name)
    return back.select("term", *FEATURE_COLUMNS, "processed_ts")


def write_features_job(spark, data_dir):
    return write_features(spark, data_dir).select("term", "diputado_id", "referencia", "legislatura_num", "processed_ts")


# ---- reports ----------------------------------------------------------------------------------

def null_profile(spark, data_dir):
    return quality.null_profile(raw_profiles(spark, data_dir))


def section_coverage(spark, data_dir):
    return quality.section_coverage(frame(spark, data_dir))


def age_summary(spark, data_dir):
    return quality.age_summary(frame(spark, data_dir))


def category_distribution(spark, data_dir):
    return quality.category_distribution(frame(spark, data_dir))


def unmapped_values(spark, data_dir):
    return quality.unmapped_values(raw_profiles(spark, data_dir), _vocab(spark, data_dir))


def feature_totals_all(spark, data_dir):
    """Per-term sums of every flag and count of the latest feature table."""
    return quality.feature_totals(feature_table(spark, data_dir), FEATURE_COLUMNS, LEVEL_FEATURES)


def feature_totals(spark, data_dir):
    return feature_totals_all(spark, data_dir).select(
        "legislatura_num", "n_rows", "sum_n_comisiones", "sum_lider_comision", "sum_tiene_posgrado",
        "sum_tiene_exp_juvenil", "n_sin_cargo_previo", "n_nivel_3_mas", "n_con_suplente")


def term_party_summary(spark, data_dir):
    """Per term and party of the latest snapshot: deputies, mean age on taking office, leaders."""
    t = feature_table(spark, data_dir).select("legislatura_num", "partido", "edad_al_tomar_cargo",
                                              "lider_comision", "presidente_comision")
    return t.groupBy("legislatura_num", "partido").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.count("edad_al_tomar_cargo").alias("n_with_age"),
        F.avg("edad_al_tomar_cargo").alias("mean_age"),
        F.count_if(F.col("lider_comision") == 1).alias("n_leaders"),
        F.count_if(F.col("presidente_comision") == 1).alias("n_presidents"))


def party_profile_breakdown(spark, data_dir):
    """Per term and party of the latest snapshot: education, main study area and career level."""
    keys = ["legislatura_num", "partido"]
    means = {"mean_grado": F.col("grado_estudios_ord"), "share_posgrado": F.col("tiene_posgrado"),
             "share_prior_office": (F.col("n_cargos_legislativos_prev") > 0).cast("int"),
             "mean_nivel_cargo": F.col("nivel_cargo_max"), "share_youth": F.col("tiene_exp_juvenil")}
    # Sums by area first, so that one pass gives the means and the area with the most deputies.
    by_area = feature_table(spark, data_dir).groupBy(*keys, "area_formacion").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in means.items()])
    return by_area.groupBy(*keys).agg(
        F.sum("n").alias("n_profiles"), *[(F.sum(name) / F.sum("n")).alias(name) for name in means],
        F.min_by("area_formacion", F.struct(-F.col("n"), F.col("area_formacion"))).alias("top_area"),
    ).select(*keys, "n_profiles", "mean_grado", "share_posgrado", "share_prior_office", "mean_nivel_cargo", "top_area", "share_youth")


def validate_raw(spark, data_dir):
    return quality.validate_raw_profiles(raw_profiles(spark, data_dir), _vocab(spark, data_dir))


def validate_raw_profiles(spark, data_dir, output_dir: str | None = None):
    """Split raw rows into a clean table and a quarantine table with their failed checks.

    The tables are the folders ``clean=true`` and ``clean=false`` under ``output_dir`` (default: a new
    folder under the shared checkpoint folder); returns one row per quarantined row and failed check, read back.
    """
    from curul.session import work_dir

    base = output_dir or work_dir(spark, "validated")
    checked = validate_raw(spark, data_dir)
    quality.write_validated(checked, base)
    return quality.failed_checks_long(read_stored(spark, base, checked.schema).where(F.size("failed_checks") > 0))


def quarantine_split(spark, data_dir, output_dir: str | None = None):
    """Rows written to the clean and to the quarantine table, by snapshot and term.

    The tables are those of :func:`validate_raw_profiles`: one pass writes every row to one of them, and the
    rows are counted as they are written.
    """
    from curul.session import work_dir

    base = output_dir or work_dir(spark, "validated")
    return quality.write_counted(validate_raw(spark, data_dir), base)


# ---- snapshots and identity -------------------------------------------------------------------

def scan_latest_run(spark, data_dir, run_ts: str | None = None):
    return snapshot(raw_profiles(spark, data_dir), run_ts, require_rows=run_ts is not None)


def scan_terms_with_missing(spark, data_dir, terms="all"):
    chosen = resolve_terms(_vocab(spark, data_dir), terms)
    raw = snapshot(raw_profiles(spark, data_dir))
    out = raw.where(F.upper(strip(F.col("term"))).isin([t.upper() for t in chosen]))
    names = F.create_map(*[x for t in chosen for x in (F.lit(t.upper()), F.lit(t))])
    cols = set(out.columns)
    out = out.select(
        *[(null_tokens(F.col(c)) if c in cols else F.lit(None).cast("string")).alias(c)
          for c in RAW_COLUMNS + [REGION_COLUMN]],
        "run_ts", names[F.upper(strip(F.col("term")))].alias("term"))
    present = {r["term"] for r in out.select("term").distinct().collect()}
    return out, [t for t in chosen if t not in present]


def scan_terms(spark, data_dir, terms="all"):
    rows, missing = scan_terms_with_missing(spark, data_dir, terms)
    if missing:
        LOG.warning("terms with no rows in the latest snapshot: %s", ", ".join(missing))
    return rows


def snapshot_diff(spark, data_dir, old: str | None = None, new: str | None = None):
    from curul.sources.tables import greatest_two_runs

    raw = raw_profiles(spark, data_dir)
    if old is None or new is None:
        runs = greatest_two_runs(raw) or [""]
        new = new or runs[0]
        old = old or runs[-1]
    return identity.snapshot_diff(raw.where(F.col("run_ts") == old), raw.where(F.col("run_ts") == new))


def upsert_current_profiles(spark, data_dir, table_dir: str | None = None):
    """Merge all raw snapshots into a stored current-profile table and return its current version.

    Later snapshots replace earlier ones, but a failed fetch never replaces a fetched profile. The table
    lies under ``table_dir`` (default: a new folder under the shared checkpoint folder); merging a
    snapshot again changes nothing.
    """
    from curul.session import work_dir

    return identity.merge_into_table(spark, table_dir or work_dir(spark, "current-profiles"), raw_profiles(spark, data_dir))


def _latest_rows(spark, data_dir):
    f = frame(spark, data_dir, latest=True)
    return f.select(F.col("legislatura_num_text").alias("legislatura_num"),
                    F.col("referencia_text").alias("referencia"), F.col("v_diputado_id").alias("diputado_id"),
                    F.col("v_error").alias("error"), F.col("nombre_text").alias("nombre"),
                    F.col("legislatura_num").alias("legislatura_num_int"),
                    F.col("referencia").alias("referencia_int"),
                    F.col("suplente_referencia").alias("suplente_referencia_int"),
                    "partido_norm", "n_comisiones", "y_nacimiento", "edad_al_tomar_cargo")


def reelected_persons(spark, data_dir):
    return identity.reelected_persons(_latest_rows(spark, data_dir))


def substitute_served(spark, data_dir):
    rows = identity.not_failed(_latest_rows(spark, data_dir)).dropDuplicates(["legislatura_num", "referencia"])
    return identity.substitute_served(rows)


def approx_distinct_persons(spark, data_dir):
    f = frame(spark, data_dir)
    rows = f.select(F.col("legislatura_num_text").alias("legislatura_num"), F.col("v_error").alias("error"),
                    F.col("v_diputado_id").alias("diputado_id"), "partido_norm")
    return identity.approx_distinct_persons(identity.not_failed(rows))


def approx_age_quantiles(spark, data_dir):
    rows = _latest_rows(spark, data_dir)
    return identity.approx_age_quantiles(rows)


def person_linkage(spark, data_dir):
    rows = identity.not_failed(_latest_rows(spark, data_dir))
    return identity.person_linkage(rows.withColumn("nombre", null_tokens("nombre")))


def rules_by_name(name: str) -> RuleSet:
    return RULE_SETS[name]


# ---- stored pages -----------------------------------------------------------------------------

def _digests(spark, data_dir, kinds=None):
    from curul.operators.pages import page_digests
    from curul.sources.tables import profile_pages

    return page_digests(profile_pages(spark, data_dir), kinds)


def extract_party_links(spark, data_dir):
    from curul.operators import pages

    return pages.extract_party_links(_digests(spark, data_dir, ["index"]))


def extract_member_refs(spark, data_dir):
    from curul.operators import pages

    return pages.extract_member_refs(_digests(spark, data_dir, ["members"]))


def _profile_digests(spark, data_dir):
    return _digests(spark, data_dir, ["profile"]).where(F.col("digest").isNotNull())


def extract_profile_fields(spark, data_dir):
    from curul.operators import pages

    d = _profile_digests(spark, data_dir)
    return (d.select("page_id", "referencia", F.explode(pages.profile_fields(F.col("digest"))).alias("key", "value")))


def extract_profile_names(spark, data_dir):
    from curul.operators import pages

    return _profile_digests(spark, data_dir).select("page_id", "referencia",
                                                    pages.profile_name(F.col("digest")).alias("nombre"))


def extract_section_rows(spark, data_dir):
    from curul.operators import pages

    d = _profile_digests(spark, data_dir)
    return (d.select("page_id", F.explode(pages.data_tables(F.col("digest"))).alias("t"))
            .select("page_id", F.col("t.table_index").cast("int").alias("table_index"),
                    F.posexplode("t.records").alias("entry_index", "record"))
            .select("page_id", "table_index", F.col("entry_index").cast("int"), "record"))


def label_sections(spark, data_dir):
    from curul.operators import pages

    d = _profile_digests(spark, data_dir)
    return (d.select("page_id", F.explode(pages.data_tables(F.col("digest"))).alias("t"))
            .select("page_id", F.col("t.table_index").cast("int").alias("table_index"), F.col("t.label").alias("label")))


def route_sections(spark, data_dir):
    """Per page: the last table of each routed section, and every unrouted table."""
    from curul.operators import pages

    d = _profile_digests(spark, data_dir)
    routed = F.col("digest")

    def keep(t, all_t):
        # Null-safe: an unrouted table's null section must not turn the test itself null.
        later_same = F.exists(all_t, lambda o: o["section"].eqNullSafe(t["section"]) & (o["table_index"] > t["table_index"]))
        return t["section"].isNull() | ~later_same

    tables = pages.routed_tables(routed)
    return (d.select("page_id", tables.alias("ts"))
            .select("page_id", F.explode(F.filter("ts", lambda t: keep(t, F.col("ts")))).alias("t"))
            .select("page_id", F.col("t.section").alias("section"),
                    F.col("t.table_index").cast("int").alias("table_index"), F.col("t.label").alias("label")))


def assembled_profiles(spark, data_dir) -> DataFrame:
    """Raw profile records of every fetch of every profile page."""
    from curul.operators import pages

    return pages.assemble_profiles(_digests(spark, data_dir, ["profile"]))


def assemble_profiles(spark, data_dir):
    return assembled_profiles(spark, data_dir).select(
        "page_id", "referencia", "legislatura_num", "diputado_id", "nombre", "nacimiento", "partido",
        "suplente_referencia", "comisiones", "trayectoria_administrativa", "error")


def profiles_from_pages(spark, data_dir) -> DataFrame:
    """Raw profile rows from the latest fetch of each profile, with internal columns."""
    from curul.operators import pages
    from curul.sources.tables import profile_pages

    return pages.latest_profiles(pages.assemble_profiles(pages.page_digests(pages.latest_fetches(profile_pages(spark, data_dir)))))


def store_profiles(spark, data_dir, profiles: DataFrame, output_dir: str | None = None, run_ts: str | None = None) -> DataFrame:
    """Store profiles read from pages as a raw snapshot and return the stored rows.

    The snapshot goes to CSV folders by term under ``output_dir`` (default: a new folder under the
    shared checkpoint folder). Section tables that no rule routes are logged for each term.
    """
    from curul.session import checkpoint_dir, work_dir
    from curul.sources.snapshots import read_raw_csv
    from curul.sources.snapshots import write_raw_profiles as write_csv

    checkpoint_dir(spark)
    base, run = output_dir or work_dir(spark, "raw-snapshot"), run_ts or new_run_name()
    term = _vocab(spark, data_dir).term_name_by_num[F.col("legislatura_num").cast("int")]
    rows = profiles.withColumns({"run_ts": F.lit(run), "term": term}).checkpoint()
    write_csv(rows, base, "append")
    for r in rows.groupBy("term").agg(F.sum("n_unrouted").alias("n")).where("n > 0").orderBy("term").collect():
        LOG.warning("term %s: %d section tables that no rule routes", r["term"], r["n"])
    if rows.limit(1).count() == 0:
        return rows.select(*RAW_COLUMNS, "run_ts", "term")
    return read_raw_csv(spark, base, run, null_values=False, own_files=True)


def extract_profiles_from_pages(spark, data_dir):
    """Raw profile rows of the latest fetch of every profile, stored as a snapshot."""
    return store_profiles(spark, data_dir, profiles_from_pages(spark, data_dir)).select(*RAW_COLUMNS)


def features_from_pages(spark, data_dir, output_dir: str | None = None, run_name: str | None = None):
    """Features of the profiles on stored pages, in one run from pages to features.

    The raw profiles are kept as a snapshot under ``output_dir/raw`` and the features as a run of the
    same name under ``output_dir/features``, both by term; the default is a new folder under the
    shared checkpoint folder. Returns the written features read back.
    """
    from curul.session import work_dir
    from curul.sources.snapshots import read_feature_run, write_feature_run

    base, name = output_dir or work_dir(spark, "pages"), run_name or new_run_name()
    raw = store_profiles(spark, data_dir, profiles_from_pages(spark, data_dir), f"{base}/raw", name)
    features = build_features(spread(raw), _vocab(spark, data_dir))
    write_feature_run(features.select("term", *FEATURE_COLUMNS), f"{base}/features", name)
    return read_feature_run(spark, f"{base}/features", name).select(*FEATURE_SUMMARY_COLUMNS)


def dedupe_refs(spark, data_dir):
    from curul.operators import pages

    return pages.dedupe_refs(_digests(spark, data_dir, ["index", "members"]))


def _held(spark, data_dir, run_ts=None):
    from curul.operators import pages

    return pages.held_refs(snapshot(raw_profiles(spark, data_dir), run_ts))


def pending_refs(spark, data_dir, run_ts: str | None = None):
    from curul.operators import pages

    listed = dedupe_refs(spark, data_dir).select("legislatura_num", "referencia")
    return pages.pending_refs(listed, _held(spark, data_dir, run_ts))


def resume_profile_crawl(spark, data_dir, run_ts: str | None = None, snapshot_dir: str | None = None):
    """Append to a raw snapshot the listed profiles that it does not hold, and return the appended rows.

    What the snapshot holds are its rows in the raw table and those under ``snapshot_dir`` (default: a
    new folder under the shared checkpoint folder), where the new ones are appended as CSV. So a run
    that stopped can be started again, and one after a full run appends nothing. Only pages of
    pending profiles are read; a listed profile without a page becomes a failed one. Listed, skipped and new
    ids are logged for each party group, as :func:`crawl_group_report` counts them.
    """
    from pyspark.errors import AnalysisException

    from curul.operators import pages
    from curul.session import checkpoint_dir, work_dir
    from curul.sources.snapshots import read_raw_csv
    from curul.sources.snapshots import write_raw_profiles as write_csv
    from curul.sources.tables import profile_pages

    checkpoint_dir(spark)
    target = run_ts or latest_run_ts(raw_profiles(spark, data_dir)) or new_run_name()
    base = snapshot_dir or work_dir(spark, "raw-snapshot")
    held = _held(spark, data_dir, target)
    try:
        held = held.unionByName(pages.held_refs(read_raw_csv(spark, base, target, null_values=False)))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    held = held.checkpoint()
    lists = _digests(spark, data_dir, ["index", "members"]).checkpoint()
    for g in _group_counts(lists, held).orderBy("legislatura_num", "party", "en_licencia").collect():
        LOG.info("term %s, %s%s: %d listed, %d skipped, %d new", g["legislatura_num"], g["party"], " (on leave)" if g["en_licencia"] else "",
                 g["n_listed"], g["n_skipped"], g["n_new"])
    listed = pages.extract_member_refs(lists).select("legislatura_num", "referencia").distinct()
    pending = pages.pending_refs(listed, held).checkpoint()
    wanted = profile_pages(spark, data_dir).join(pending, ["legislatura_num", "referencia"], "left_semi")
    found = pages.latest_profiles(pages.assemble_profiles(pages.page_digests(pages.latest_fetches(wanted)))).select(
        *RAW_COLUMNS, F.col("legislatura_num").cast("int").alias("_leg"), F.col("referencia").alias("_ref"))
    joined = pending.join(found, (pending.legislatura_num == found._leg) & (pending.referencia == found._ref), "left")
    missing = F.col("_ref").isNull()
    fail = dict(zip(RAW_COLUMNS, pages.failed_profile(pending.legislatura_num, pending.referencia)))
    new = joined.select(
        *[F.when(missing, fail[c]).otherwise(found[c]).alias(c) for c in RAW_COLUMNS], F.lit(target).alias("run_ts"),
        _vocab(spark, data_dir).term_name_by_num[pending.legislatura_num].alias("term")).checkpoint()
    write_csv(new, base, "append")
    return new


def _group_counts(lists: DataFrame, held: DataFrame) -> DataFrame:
    """Listed, skipped and new ids of each party group, from stored digests of the list pages."""
    from curul.operators import pages

    links = pages.extract_party_links(lists).select("legislatura_num", "url", "party", "en_licencia")
    members = pages.extract_member_refs(lists).select("legislatura_num", "url", "referencia").distinct()
    fresh = (pages.pending_refs(pages.dedupe_refs(lists), held)
             .select("legislatura_num", "url", "referencia", F.lit(True).alias("fresh")))
    new = F.count_if(F.col("fresh").isNotNull())
    return (links.join(members, ["legislatura_num", "url"]).join(fresh, ["legislatura_num", "url", "referencia"], "left")
            .groupBy("legislatura_num", "party", "url", "en_licencia")
            .agg(F.count(F.lit(1)).alias("n_listed"), (F.count(F.lit(1)) - new).alias("n_skipped"), new.alias("n_new")))


def crawl_group_report(spark, data_dir, run_ts: str | None = None):
    """Per party group: ids on its member list, those to fetch, and those skipped as held or listed by an earlier group."""
    from curul.session import checkpoint_dir

    checkpoint_dir(spark)
    return _group_counts(_digests(spark, data_dir, ["index", "members"]).checkpoint(), _held(spark, data_dir, run_ts))


def extraction_summary(spark, data_dir):
    """Per term with an index page: groups, listed/skipped/new ids, profiles, failures, unrouted tables."""
    from curul.operators import pages
    from curul.session import checkpoint_dir
    from curul.sources.tables import profile_pages

    checkpoint_dir(spark)
    terms = profile_pages(spark, data_dir).where(F.col("kind") == "index").select("legislatura_num").distinct()
    # Several branches read the list pages, which are parsed once; one reads the profile pages.
    lists = _digests(spark, data_dir, ["index", "members"]).checkpoint()
    links = pages.extract_party_links(lists).groupBy("legislatura_num").agg(
        F.count_if(~F.col("en_licencia")).alias("n_groups_active"),
        F.count_if(F.col("en_licencia")).alias("n_groups_leave"))
    held = _held(spark, data_dir).withColumn("held", F.lit(True))
    listed = (pages.dedupe_refs(lists).join(held, ["legislatura_num", "referencia"], "left")
              .groupBy("legislatura_num").agg(F.count(F.lit(1)).alias("n_listed"),
                                              F.count_if(F.col("held").isNotNull()).alias("n_skipped")))
    latest = pages.latest_profiles(pages.assemble_profiles(_digests(spark, data_dir, ["profile"])),
                                   ["error", "n_unrouted"]).groupBy(
        F.col("legislatura_num").cast("int").alias("legislatura_num")).agg(
        F.countDistinct("referencia").alias("n_profiles"),
        F.count_if(F.col("error") == "fetch_failed").alias("n_failed"),
        F.coalesce(F.sum("n_unrouted"), F.lit(0)).cast("bigint").alias("n_unrouted"))
    out = terms.join(links, "legislatura_num", "left").join(listed, "legislatura_num", "left").join(
        latest, "legislatura_num", "left")
    z = F.lit(0).cast("bigint")
    return out.select(
        "legislatura_num",
        F.coalesce("n_groups_active", z).alias("n_groups_active"),
        F.coalesce("n_groups_leave", z).alias("n_groups_leave"),
        F.coalesce("n_listed", z).alias("n_listed"),
        F.coalesce("n_skipped", z).alias("n_skipped"),
        (F.coalesce("n_listed", z) - F.coalesce("n_skipped", z)).alias("n_new"),
        F.coalesce("n_profiles", z).alias("n_profiles"),
        F.coalesce("n_failed", z).alias("n_failed"),
        F.coalesce("n_unrouted", z).alias("n_unrouted"))


# ---- similarity, models and exchange files ----------------------------------------------------

def near_duplicate_careers(spark, data_dir, threshold: float = 0.8, min_entries: int = 3):
    """Pairs of latest-snapshot profiles whose administrative careers are nearly identical."""
    from curul.functions.text import squash
    from curul.operators.similarity import similar_sets

    f = frame(spark, data_dir, latest=True)
    node = F.struct(F.col("legislatura_num_text").alias("l"), F.col("referencia_text").alias("r"))
    tokens = F.array_distinct(F.transform("admin_texts", lambda t: F.lower(squash(t))))
    nodes = (f.select(node.alias("node"), tokens.alias("tokens"), F.size("admin_texts").alias("k"))
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("tokens"),
                                  F.max("k").alias("k"))
             .where(F.col("k") >= min_entries).select("node", "tokens"))
    pairs = similar_sets(nodes, threshold)
    return pairs.select(F.col("a.l").alias("legislatura_num_a"), F.col("a.r").alias("referencia_a"),
                        F.col("b.l").alias("legislatura_num_b"), F.col("b.r").alias("referencia_b"),
                        F.col("jaccard").cast("double"))


def leadership_classifier(spark, data_dir):
    from curul.operators.models import leadership_scores

    return leadership_scores(feature_table(spark, data_dir))


def study_area_suggester(spark, data_dir):
    from curul.operators.models import suggest_study_areas
    from curul.sources.tables import read_table

    unmapped = quality.unmapped_values(raw_profiles(spark, data_dir), _vocab(spark, data_dir)).where(
        F.col("kind") == "study_field")
    return suggest_study_areas(read_table(spark, data_dir, "study_fields"), unmapped)


def write_raw_profiles(spark, data_dir, output_dir: str | None = None):
    """Write every raw row as fully quoted CSV folders per snapshot and term, and read them back."""
    from curul.session import work_dir
    from curul.sources.snapshots import read_raw_csv
    from curul.sources.snapshots import write_raw_profiles as write_csv

    base = output_dir or work_dir(spark, "raw-csv")
    write_csv(raw_profiles(spark, data_dir), base, "append")
    return read_raw_csv(spark, base, null_values=False, own_files=True).select(*RAW_COLUMNS, "run_ts", "term")
