"""The profile feature pipeline.

``profile_frame`` turns raw profile rows into every derived column in four projections:

1. null tokens removed and each JSON list parsed once, then checked;
2. lists trimmed, committee records canonicalised, entry texts filtered, scalars encoded;
3. per-entry youth tests and the distinct major-committee set;
4. the flags and counts.

Each stage is its own ``select``, so an expensive expression used by several outputs (a parsed
list, the entry texts) is computed once instead of being inlined into every output. The plan is
a pure projection: one output row per input row, no join, no shuffle, no row key. Jobs select
the columns they need and the optimizer drops the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.functions.lists import json_list, nonblank_texts, research_block, trim_overflow, usable_records, valid_texts
from curul.functions.rules import COMPATIBLE, RuleSet, entry_words
from curul.functions.text import fold_for_id, null_tokens, strip
from curul.functions.vocab import Vocabularies
from curul.operators import academic, careers, committees, encoding
from curul.schema import CAREER_COLUMNS, FEATURE_COLUMNS, LIST_COLUMNS, REGION_COLUMN

SCALAR_INPUTS = [
    "diputado_id", "referencia", "legislatura_num", "nombre", "partido", "nacimiento",
    "principio_de_eleccion", "suplente_referencia", "ultimo_grado_de_estudios",
    "preparacion_academica", "experiencia_legislativa", "correo_electronico", "telefono",
    "redes_sociales", "ubicacion", "entidad", "error", REGION_COLUMN,
]


def person_id(nombre, nacimiento):
    """First 12 hex digits of SHA-256 over folded name, '|', stripped birth text; null if either is empty."""
    name = fold_for_id(nombre)
    birth = strip(nacimiento)
    digest = F.substring(F.sha2(F.concat_ws("|", name, birth), 256), 1, 12)
    return F.when((F.coalesce(name, F.lit("")) != "") & (F.coalesce(birth, F.lit("")) != ""), digest)


# The expressions of the stages, by application, input columns, vocabulary rows and rules. They hold
# no data: building them takes a second of driver time, so jobs of one application share them.
_STAGES: dict = {}


def profile_frame(raw: DataFrame, vocab: Vocabularies, rules: RuleSet = COMPATIBLE) -> DataFrame:
    """All derived columns of raw profile rows; one output row per input row."""
    key = (raw.sparkSession.sparkContext.applicationId, frozenset(raw.columns), vocab.rows, repr(rules))
    if key not in _STAGES:
        _STAGES[key] = _stages(frozenset(raw.columns), vocab, rules)
    for columns in _STAGES[key]:
        raw = raw.select(*columns)
    return raw


def _stages(cols: frozenset[str], vocab: Vocabularies, rules: RuleSet) -> list[list]:
    """The select lists that turn raw rows into derived columns, one after another."""
    def src(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    keep = [src(c).alias(c) for c in ("run_ts", "term")]
    head = [
        *keep,
        src("referencia").alias("referencia_text"),
        src("legislatura_num").alias("legislatura_num_text"),
        src("nombre").alias("nombre_text"),
        src("nacimiento").alias("nacimiento_text"),
        *[null_tokens(src(c)).alias(f"v_{c}") for c in SCALAR_INPUTS],
    ]
    names = ["run_ts", "term", "referencia_text", "legislatura_num_text", "nombre_text", "nacimiento_text",
             *[f"v_{c}" for c in SCALAR_INPUTS]]
    stage1 = [
        [*head, *[json_list(src(c)).alias(f"json_{c}") for c in LIST_COLUMNS]],
        [*names, *[usable_records(F.col(f"json_{c}")).alias(f"parsed_{c}") for c in LIST_COLUMNS]],
    ]

    def v(c):
        return F.col(f"v_{c}")

    year = encoding.birth_year(v("nacimiento"))
    stage2 = [
        "*",
        *[trim_overflow(F.col(f"parsed_{c}")).alias(f"trimmed_{c}") for c in CAREER_COLUMNS],
        research_block(F.col("parsed_otros_rubros")).alias("investigacion_docencia"),
        committees.canonical_list(F.col("parsed_comisiones"), vocab).alias("committee_entries"),
        valid_texts(trim_overflow(F.col("parsed_trayectoria_administrativa"))).alias("admin_texts"),
        valid_texts(trim_overflow(F.col("parsed_trayectoria_politica"))).alias("politica_texts"),
        nonblank_texts(trim_overflow(F.col("parsed_trayectoria_academica"))).alias("academic_texts"),
        F.when(strip(v("diputado_id")) != "", v("diputado_id")).alias("diputado_id"),
        encoding.whole_number(v("referencia"), "bigint").alias("referencia"),
        encoding.whole_number(v("legislatura_num"), "int").alias("legislatura_num"),
        v("nombre").alias("nombre"),
        encoding.party(v("partido")).alias("partido"),
        encoding.substitute_id(v("suplente_referencia")).alias("suplente_referencia"),
        year.alias("y_nacimiento"),
        encoding.term_start_year(F.col("term"), v("legislatura_num"), vocab).alias("start_year"),
        encoding.education_ordinal(v("ultimo_grado_de_estudios"), vocab, rules.fold_accents).alias("grado_estudios_ord"),
        encoding.election_principle(v("principio_de_eleccion")).alias("mayoria_relativa"),
        encoding.study_area(v("preparacion_academica"), vocab).alias("area_formacion"),
        *[e.alias(n) for n, e in encoding.prior_office(v("experiencia_legislativa")).items()],
        *[e.alias(n) for n, e in encoding.region(v(REGION_COLUMN), vocab).items()],
        *[encoding.presence(v(c)).alias(f"tiene_{c}") for c in encoding.CONTACT_COLUMNS],
        *[encoding.words(v(c)).alias(f"n_palabras_{c}") for c in encoding.FREE_TEXT_COLUMNS],
        person_id(F.col("nombre_text"), F.col("nacimiento_text")).alias("person_id"),
    ]
    words = ["*", *[entry_words(F.col(f"{c}_texts"), rules).alias(f"{c}_words") for c in ("admin", "politica", "academic")]]
    stage3 = [
        "*",
        careers.youth_tests("admin_words", "politica_words", rules).alias("youth_tests"),
        committees.major_set(F.col("committee_entries")).alias("committee_set"),
        encoding.age_at_start(F.col("start_year"), F.col("y_nacimiento")).alias("edad_al_tomar_cargo"),
        (F.col("suplente_referencia") > 0).cast("int").alias("tiene_suplente"),
    ]
    derived = {
        **committees.committee_features(F.col("committee_entries"), vocab, rules),
        "n_trayectoria_admin": F.size("admin_texts").cast("int"),
        **careers.role_flags("admin_words", rules),
        **careers.institution_flags("admin_words", rules),
        "nivel_cargo_max": careers.seniority("admin_words", rules),
        **careers.youth_features(F.col("youth_tests")),
        **academic.academic_flags("academic_words", rules),
        "n_trayectoria_legislativa": F.size("trimmed_trayectoria_legislativa").cast("int"),
        "n_trayectoria_politica": F.size("trimmed_trayectoria_politica").cast("int"),
        "n_trayectoria_empresarial": F.size("trimmed_trayectoria_empresarial").cast("int"),
        "n_investigacion_docencia": F.size("investigacion_docencia").cast("int"),
        "n_organos_gobierno": F.size("parsed_organos_de_gobierno").cast("int"),
        "committee_slugs": committees.committee_slug_list(F.col("committee_set"), vocab),
        "partido_norm": F.col("partido"),
    }
    return [*stage1, stage2, words, stage3, ["*", *[e.alias(n) for n, e in derived.items()]]]


def build_features(raw: DataFrame, vocab: Vocabularies, rules: RuleSet = COMPATIBLE,
                   keep_snapshot: bool = True, committee_flags: bool = False,
                   region: bool = False) -> DataFrame:
    """The feature table: one row per raw row, the 70 feature columns in order.

    ``keep_snapshot`` puts ``run_ts`` and ``term`` first; ``committee_flags`` appends one 0/1
    column per current committee; ``region`` adds the parsed election region after the
    prior-office columns.
    """
    return select_features(profile_frame(raw, vocab, rules), vocab, keep_snapshot, committee_flags, region)


def select_features(frame: DataFrame, vocab: Vocabularies, keep_snapshot: bool = True,
                    committee_flags: bool = False, region: bool = False) -> DataFrame:
    """The feature columns of an already built :func:`profile_frame`, in output order."""
    columns = list(FEATURE_COLUMNS)
    if region:
        at = columns.index("n_cargos_legislativos_prev") + 1
        columns[at:at] = ["entidad_codigo", "distrito_circ"]
    out = [F.col(c) for c in columns]
    if committee_flags:
        out += [e.alias(n) for n, e in
                committees.committee_flag_columns(F.col("committee_set"), vocab).items()]
    head = [F.col("run_ts"), F.col("term")] if keep_snapshot else []
    return frame.select(*head, *out)
