"""Scalar clean-up and encoding of raw profile columns.

Every function returns column expressions, so a whole row is encoded in one projection;
vocabulary lookups are literal maps (see ``functions.vocab``), so nothing here joins or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.functions.lists import parse_list, research_block
from curul.functions.rules import fold_accents
from curul.functions.text import flag, is_blank, null_tokens, squash, strip, word_count
from curul.functions.vocab import Vocabularies, literal_map
from curul.schema import RAW_COLUMNS, REGION_COLUMN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column_or_null(df: DataFrame, name: str) -> Column:
    """The column if the layout has it, else a typed null."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def nullify_raw(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn whole-cell missing-value tokens into nulls in the raw columns, as the CSV reader does."""
    targets = set(columns or RAW_COLUMNS + [REGION_COLUMN])
    return df.select(*[null_tokens(c).alias(c) if c in targets else F.col(c) for c in df.columns])


# Columns kept by the pruning step, in output order, before the research list, snapshot and term.
KEPT_COLUMNS = [
    "diputado_id", "referencia", "legislatura_num", "nombre", "partido", "nacimiento",
    "principio_de_eleccion", "suplente_referencia", "ultimo_grado_de_estudios",
    "preparacion_academica", "experiencia_legislativa", "comisiones",
    "trayectoria_administrativa", "trayectoria_legislativa", "trayectoria_politica",
    "trayectoria_academica", "trayectoria_empresarial", "organos_de_gobierno",
]


def prune_columns(df: DataFrame) -> DataFrame:
    """Drop redundant and contact columns and put the person id first.

    Of the other items only the research and teaching entries stay, as a list; all other values are unchanged.
    """
    extra = [c for c in ("run_ts", "term") if c in df.columns]
    research = research_block(parse_list(column_or_null(df, "otros_rubros")))
    return df.select(*[column_or_null(df, c).alias(c) for c in KEPT_COLUMNS], research.alias("investigacion_docencia"), *extra)


def whole_number(c, to: str = "bigint") -> Column:
    """Stripped text read as a decimal; a whole number in range gives an integer, else null."""
    d = strip(null_tokens(_col(c))).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast(to))


def day_month_year(c) -> Column:
    """Day/month/four-digit-year text as a date; impossible dates and other layouts give null."""
    s = strip(null_tokens(_col(c)))
    return F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "d/M/yyyy"))


def birth_year(c) -> Column:
    """Year of a date that ``day_month_year`` can read."""
    return F.year(day_month_year(c)).cast("int")


def term_start_year(term: Column, legislatura_num: Column, vocab: Vocabularies) -> Column:
    """Start year of the row's term name, else of its term number."""
    return F.coalesce(vocab.start_year_by_term[term],
                      vocab.start_year_by_num[whole_number(legislatura_num, "int")])


AGE_MIN, AGE_MAX = 18, 90


def age_at_start(start_year: Column, year: Column) -> Column:
    """Age on taking office; null outside the plausible range 18 to 90."""
    age = (start_year - year).cast("int")
    return F.when(age.between(AGE_MIN, AGE_MAX), age)


def education_ordinal(c, vocab: Vocabularies, any_accents: bool = False) -> Column:
    """Ordinal of the highest degree by exact label, with ``any_accents`` also if accented; default 0."""
    key = squash(F.lower(null_tokens(_col(c))))
    key = fold_accents(key) if any_accents else key
    return F.coalesce(vocab.degree_ordinals[key], F.lit(0)).cast("int")


# Election principle labels: relative majority 1, proportional representation 0.
PRINCIPLE_CODES = {
    "mayoría relativa": 1,
    "mayoria relativa": 1,
    "representación proporcional": 0,
    "representacion proporcional": 0,
}


def election_principle(c) -> Column:
    key = strip(F.lower(null_tokens(_col(c))))
    codes = literal_map(PRINCIPLE_CODES.items(), "string", "int")
    return F.coalesce(codes[key], F.lit(-1)).cast("int")


# Party spellings renamed after upper-casing; others pass through.
PARTY_ALIASES = {"IND.": "INDEPENDIENTE"}
UNKNOWN_PARTY = "DESCONOCIDO"


def party(c) -> Column:
    cleaned = F.upper(strip(null_tokens(_col(c))))
    aliases = literal_map(PARTY_ALIASES.items())
    return F.coalesce(aliases[cleaned], F.nullif(cleaned, F.lit("")), F.lit(UNKNOWN_PARTY))


def substitute_id(c) -> Column:
    return F.coalesce(whole_number(c, "bigint"), F.lit(0).cast("bigint"))


UNKNOWN_AREA = "Otra"


def study_area(c, vocab: Vocabularies) -> Column:
    """Area of the stripped field of study by exact, case-sensitive label; default 'Otra'."""
    key = strip(null_tokens(_col(c)))
    return F.coalesce(vocab.study_areas[key], F.lit(UNKNOWN_AREA))


def prior_office(c) -> dict[str, Column]:
    """Case-sensitive flags of earlier legislative offices and their count."""
    s = F.coalesce(null_tokens(_col(c)), F.lit(""))
    local = flag(s.contains("Diputado Local") | s.contains("Diputada Local"))
    federal = flag(s.contains("Diputado Federal") | s.contains("Diputada Federal"))
    senator = flag(s.contains("Senador"))
    return {
        "fue_diputado_local": local,
        "fue_diputado_federal": federal,
        "fue_senador": senator,
        "n_cargos_legislativos_prev": (local + federal + senator).cast("int"),
    }


UNKNOWN_STATE = "DESCONOCIDO"
STATE_LABEL = "entidad:"
DISTRICT_LABELS = "(?iu)(?:distrito|circunscripción|circunscripcion):"


def _region_parts(c) -> Column:
    """What follows the state label, cut at the first district label; null without either."""
    text = null_tokens(_col(c))
    at = F.instr(F.lower(text), STATE_LABEL)
    parts = F.split(F.substring(text, at + len(STATE_LABEL), F.length(text)), DISTRICT_LABELS, 2)
    return F.when((at > 0) & (F.size(parts) == 2), parts)


def region_state_text(c) -> Column:
    """State text of an election-region value; null when the value does not parse."""
    return strip(_region_parts(c)[0])


def region(c, vocab: Vocabularies) -> dict[str, Column]:
    """State code and district or circumscription of an election-region value."""
    return {
        "entidad_codigo": F.coalesce(vocab.state_codes[region_state_text(c)], F.lit(UNKNOWN_STATE)),
        "distrito_circ": F.nullif(strip(_region_parts(c)[1]), F.lit("")),
    }


CONTACT_COLUMNS = ["correo_electronico", "telefono", "redes_sociales", "ubicacion"]
FREE_TEXT_COLUMNS = ["experiencia_legislativa", "ubicacion", "preparacion_academica"]


def presence(c) -> Column:
    """1 when a field is filled (not null, not a missing token, not blank)."""
    return flag(~is_blank(null_tokens(_col(c))))


def words(c) -> Column:
    return word_count(null_tokens(_col(c)))
