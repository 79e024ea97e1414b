"""Column layouts shared by every job: the raw snapshot, its list columns and the feature table."""

# The 32 columns of a raw profile snapshot, in file order.
RAW_COLUMNS = [
    "diputado_id", "referencia", "legislatura_num", "profile_url", "nombre",
    "numero_de_la_legislatura", "periodo_de_la_legislatura", "partido", "nacimiento",
    "entidad", "ciudad", "principio_de_eleccion", "ubicacion", "correo_electronico",
    "telefono", "suplente", "suplente_referencia", "ultimo_grado_de_estudios",
    "preparacion_academica", "experiencia_legislativa", "redes_sociales", "comisiones",
    "licencias_reincorporaciones", "trayectoria_administrativa", "trayectoria_legislativa",
    "trayectoria_politica", "trayectoria_academica", "trayectoria_empresarial",
    "otros_rubros", "organos_de_gobierno", "observaciones", "error",
]

# Optional column of some layouts, and the two snapshot columns added by the storage layout.
REGION_COLUMN = "region_de_eleccion"
SNAPSHOT_COLUMNS = ["run_ts", "term"]

# The ten columns holding JSON lists of records.
LIST_COLUMNS = [
    "comisiones", "licencias_reincorporaciones", "trayectoria_administrativa",
    "trayectoria_legislativa", "trayectoria_politica", "trayectoria_academica",
    "trayectoria_empresarial", "otros_rubros", "organos_de_gobierno", "observaciones",
]

# Career lists that can overflow into the following sections and are trimmed.
CAREER_COLUMNS = [
    "trayectoria_administrativa", "trayectoria_legislativa", "trayectoria_politica",
    "trayectoria_academica", "trayectoria_empresarial", "otros_rubros",
]

# Whole-cell values that the CSV reader of the original tooling (pandas defaults) loads as missing.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Section-header texts that mark where an overflowing career list runs into the next section.
SECTION_SENTINELS = [
    "TRAYECTORIA LEGISLATIVA",
    "TRAYECTORIA POLÍTICA",
    "TRAYECTORIA ACADÉMICA",
    "ESCOLARIDAD Y PREPARACIÓN ACADÉMICA",
    "TRAYECTORIA EMPRESARIAL/INICIATIVA PRIVADA",
    "OTROS RUBROS",
    "INVESTIGACIÓN Y DOCENCIA",
]
RESEARCH_SENTINEL = "INVESTIGACIÓN Y DOCENCIA"

# Record keys inside the lists.
KEY_FROM_YEAR = "Del año"
KEY_TO_YEAR = "Al año"
KEY_TEXT = "Experiencia"
KEY_COMMITTEE = "Comisión"
KEY_POST = "Puesto"
KEY_STATUS = "Estatus"

FAILED_FETCH = "fetch_failed"

# The 70 feature columns, in output order (the person id first).
IDENTITY_FEATURES = [
    "diputado_id", "referencia", "legislatura_num", "nombre", "partido", "suplente_referencia",
]
SCALAR_FEATURES = [
    "y_nacimiento", "edad_al_tomar_cargo", "grado_estudios_ord", "mayoria_relativa",
    "tiene_suplente", "area_formacion",
    "fue_diputado_local", "fue_diputado_federal", "fue_senador", "n_cargos_legislativos_prev",
]
COMMITTEE_FEATURES = [
    "n_comisiones", "n_comisiones_especiales", "n_presidencias", "n_secretarias",
    "presidente_comision", "lider_comision",
    "n_comisiones_nodales", "n_comisiones_tematicas", "n_comisiones_lastre",
]
ROLE_FEATURES = [
    "fue_presidente_mun", "fue_presidente_org", "fue_director_general", "fue_secretario_cargo",
    "fue_subsecretario", "fue_director", "fue_coordinador", "fue_delegado", "fue_asesor",
    "fue_regidor", "fue_sindico",
]
INSTITUTION_FEATURES = [
    "admin_en_partido", "admin_en_sindicato", "admin_en_universidad",
    "admin_en_gobierno_fed", "admin_en_gobierno_est", "admin_en_gobierno_mun",
]
YOUTH_FEATURES = [
    "tiene_exp_juvenil", "lider_juvenil_partido", "lider_juvenil_gobierno",
    "miembro_org_juvenil", "nivel_liderazgo_juvenil",
]
ACADEMIC_DEGREE_FEATURES = ["tiene_posgrado", "tiene_doctorado"]
ACADEMIC_SECTOR_FEATURES = [
    "estudios_en_extranjero", "univ_publica", "univ_privada", "univ_extranjera",
]
ACADEMIC_INSTITUTION_FEATURES = [
    "acad_unam", "acad_itesm", "acad_itam", "acad_ibero", "acad_udg", "acad_ipn",
    "acad_uam", "acad_anahuac", "acad_uanl", "acad_uv",
]
SECTION_COUNT_FEATURES = [
    "n_trayectoria_legislativa", "n_trayectoria_politica", "n_trayectoria_empresarial",
    "n_investigacion_docencia", "n_organos_gobierno",
]
FEATURE_COLUMNS = (
    IDENTITY_FEATURES + SCALAR_FEATURES + COMMITTEE_FEATURES + ["n_trayectoria_admin"]
    + ROLE_FEATURES + INSTITUTION_FEATURES + ["nivel_cargo_max"] + YOUTH_FEATURES
    + ACADEMIC_DEGREE_FEATURES + ACADEMIC_SECTOR_FEATURES + ACADEMIC_INSTITUTION_FEATURES
    + SECTION_COUNT_FEATURES
)
STRING_FEATURES = {"diputado_id", "nombre", "partido", "area_formacion"}
LONG_FEATURES = {"referencia", "suplente_referencia"}
# Level columns that are ordinals, not counts; totals leave them out.
LEVEL_FEATURES = {"grado_estudios_ord", "mayoria_relativa", "nivel_cargo_max", "nivel_liderazgo_juvenil",
                  "y_nacimiento", "edad_al_tomar_cargo"}

assert len(RAW_COLUMNS) == 32
assert len(FEATURE_COLUMNS) == 70
