"""Word rules for career and academic entries, as data.

An entry is tested as its words in lower case, one space apart, punctuation marks being words of
their own. A rule lists phrases that the entry starts with or has anywhere. In a phrase, ``o/a``
stands for both genders (``director/a``, ``secretario/a``), a final ``*`` for any ending of the last
word, ``_`` for any one word, ``~3`` for one to three more letters and ``..30..`` for up to 30 characters
between two words.

``COMPATIBLE`` reproduces the historic feature values, with their gaps: "president" and "presidenta"
count as presidents, "presidente" doesn't, and accents must be written as listed. ``CORRECTED``
treats genders and accents alike and narrows the broadest rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from curul.functions.text import sql_literal

ACCENTED, PLAIN = "áéíóúüàèìòùâêîôûñ", "aeiouuaeiouaeioun"


@dataclass(frozen=True)
class Words:
    """Phrases an entry ``starts`` with or ``has``, and those that it must not start with."""

    starts: tuple[str, ...] = ()
    has: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()


@dataclass(frozen=True)
class RuleSet:
    """The rules of all career and academic features; ``seniority`` maps levels to rules, highest first."""

    name: str
    roles: dict[str, Words]
    institutions: dict[str, Words]
    seniority: dict[int, Words]
    youth: dict[str, Words]
    degrees: dict[str, Words]
    sectors: dict[str, Words]
    universities: dict[str, Words] = field(default_factory=dict)
    president_posts: tuple[str, ...] = ("Presidente", "Vicepresidente", "Copresidente")
    secretary_posts: tuple[str, ...] = ("Secretario",)
    fold_accents: bool = False


def fold_accents(text: Column) -> Column:
    """Lower-case text without the accents of Spanish."""
    return F.translate(text, ACCENTED, PLAIN)


def entry_words(texts: Column, rules: RuleSet) -> Column:
    """Entries in the form that rules are tested on, a space at either end."""
    def words(t: Column) -> Column:
        t = F.regexp_replace(F.lower(t), r"[^\p{L}\p{M}\p{N}_]", " $0 ")
        t = F.concat(F.lit(" "), F.trim(F.regexp_replace(t, r"(?U)\s+", " ")), F.lit(" "))
        return fold_accents(t) if rules.fold_accents else t

    return F.transform(texts, words)


def _spellings(phrase: str, rules: RuleSet) -> list[str]:
    """A phrase in each gender."""
    forms = [[]]
    for word in phrase.split(" "):
        stem = word.removesuffix("/a")
        both = [word] if stem == word else [stem, (stem[:-1] if stem[-1] in "oe" else stem) + "a"]
        forms = [f + [w] for f in forms for w in both]
    found = [" ".join(f) for f in forms]
    return [f.translate(str.maketrans(ACCENTED, PLAIN)) for f in found] if rules.fold_accents else found


def test_sql(words: Words, entry: str, rules: RuleSet) -> str:
    """SQL that is true if ``entry``, prepared by ``entry_words``, meets the rule."""
    def any_of(phrases: tuple[str, ...], function: str) -> list[str]:
        tests = []
        for p in (s for phrase in phrases for s in _spellings(phrase, rules)):
            if re.search(r"_|~|\.\.", p):
                pattern = re.sub(r"~(\d)", r"[a-z]{1,\1}", re.sub(r" \.\.(\d+)\.\. ", lambda m: f" (?:.{{0,{int(m[1]) - 2}}} )?", p)).replace("_", "[^ ]+")
                tests.append(f"{entry} rlike {sql_literal(f' {pattern} ')}")
            else:
                tests.append(f"{function}({entry}, {sql_literal(f' {p[:-1]}' if p.endswith('*') else f' {p} ')})")
        return tests

    found = " or ".join(any_of(words.starts, "startswith") + any_of(words.has, "contains"))
    return f"(({found}) and not ({' or '.join(any_of(words.unless, 'startswith'))}))" if words.unless else f"({found})"


def level_sql(entry: str, rules: RuleSet) -> str:
    """SQL for the first level whose rule a prepared entry meets, else 0."""
    cases = " ".join(f"when {test_sql(w, entry, rules)} then {level}" for level, w in rules.seniority.items())
    return f"case {cases} else 0 end"


def any_entry(column: str, words: Words, rules: RuleSet) -> Column:
    """1 if some prepared entry of an array column meets the rule."""
    return F.expr(f"int(coalesce(exists({column}, w -> {test_sql(words, 'w', rules)}), false))")


# Names that the features are defined by: parties, unions, public bodies, schools and countries.
PARTIES = ("pri", "pan", "prd", "morena", "pvem", "pt", "pst", "mc", "panal", "pes")
UNIONS = ("ctm", "crom", "cnte", "snte", "fstse")
FEDERAL_BODIES = ("imss", "issste", "pemex", "cfe", "sagarpa", "sectur", "pgr", "sre", "sct", "stps", "sedesol", "ssa", "semar",
                  "sedena", "shcp", "banxico", "nafinsa", "infonavit", "fovissste")
YOUTH_PARTIES = ("pri", "pan", "prd", "morena", "pvem", "pst", "cnop", "convergencia")
STATE_UNIVERSITIES = ("veracruzana", "michoacana", "de guadalajara", "de colima", "de guanajuato", "de sonora", "de sinaloa",
                      "de yucatán", "de occidente", "de nayarit", "de quintana roo")
PRIVATE_SCHOOLS = ("itesm", "tecnológico de monterrey", "tecnologico de monterrey", "itam", "iberoamericana", "anáhuac", "anahuac",
                   "escuela libre de derecho", "panamericana", "la salle", "del valle de méxico", "del valle de mexico",
                   "cristóbal colón", "cristobal colon", "claustro", "universidad del norte", "universidad regiomontana",
                   "universidad aérea", "universidad aerea")
FOREIGN_SCHOOLS = ("london", "harvard", "oxford", "yale", "sorbonne", "cambridge", "columbia", "stanford", "princeton",
                   "georgetown", "sciences po", "politechnic", "polytechnic")
COUNTRIES = ("alemania", "españa", "francia", "estados unidos", "eeuu", "eua", "reino unido", "inglaterra", "holanda", "italia", "canadá")
FOREIGN_PLACES = ("london", "england", "paris", "berlin", "madrid", "rome")

COMPATIBLE = RuleSet(
    name="compatible",
    roles={
        "fue_presidente_mun": Words(starts=("president municipal", "presidenta municipal")),
        "fue_presidente_org": Words(starts=("president", "presidenta"), unless=("president municipal*", "presidenta municipal*")),
        "fue_director_general": Words(has=("director/a general",)),
        "fue_secretario_cargo": Words(starts=("secretario/a",)),
        "fue_subsecretario": Words(starts=("subsecretario/a",)),
        "fue_director": Words(starts=("director/a",)),
        "fue_coordinador": Words(starts=("coordinador/a",)),
        "fue_delegado": Words(starts=("delegado/a",)),
        "fue_asesor": Words(starts=("asesor/a",)),
        "fue_regidor": Words(starts=("regidor/a",)),
        "fue_sindico": Words(starts=("síndico", "sindico")),
    },
    institutions={
        "admin_en_partido": Words(has=("partido", *PARTIES)),
        "admin_en_sindicato": Words(has=("sindicato", *UNIONS, "unión de trabajadores", "union de trabajadores", "congreso del trabajo")),
        "admin_en_universidad": Words(has=("universidad", "unam", "ipn", "itesm", "tecnológico de monterrey", "tecnologico de monterrey")),
        "admin_en_gobierno_fed": Words(has=("gobierno federal", *FEDERAL_BODIES)),
        "admin_en_gobierno_est": Words(has=("gobierno de estado", "gobierno del estado", "gobierno estatal", "gobernador/a", "en el gobierno de")),
        "admin_en_gobierno_mun": Words(has=("president municipal", "presidente municipal", "ayuntamiento", "presidencia municipal",
                                            "gobierno municipal")),
    },
    seniority={
        5: Words(starts=("president", "presidenta", "vicepresidente/a", "síndico", "sindico"), has=("gobernador/a",)),
        4: Words(starts=("secretario/a", "subsecretario/a"), has=("director/a general",)),
        3: Words(starts=("director/a", "jefe/a", "gerente", "subdirector/a", "titular")),
        2: Words(starts=("coordinador/a", "delegado/a", "representante", "regidor/a", "fundador/a", "dirigente")),
        1: Words(starts=("miembro", "integrante", "asesor/a", "vocal", "consejero/a")),
    },
    youth={
        "gate": Words(has=("juven*", "jov*")),
        "leader": Words(starts=("president", "presidenta", "director/a", "secretario general", "coordinador/a general",
                                "coordinador/a nacional", "dirigente", "fundador/a", "subsecretario/a")),
        "post": Words(starts=("secretario/a", "coordinador/a", "delegado/a", "representante")),
        "party": Words(has=(*YOUTH_PARTIES, "frente juvenil", "acción juvenil", "accion juvenil", "vanguardia juvenil",
                            "juventudes pri*", "juventudes pan*", "juventudes revolucionarias", "juventudes revolucionarios",
                            "juventudes populares", "juventud revolucionaria", "juventud popular",
                            "juventud democrática", "juventud democratica", "movimiento ..40.. juvenil")),
        "gov": Words(has=("instituto mexicano", "instituto nacional", "instituto estatal", "instituto potosino", "instituto poblano",
                          "instituto mexiquense", "instituto de la juventud", "instituto _ de la juventud", "causa joven", "crea",
                          "imjuve", "programa ..30.. juventud", "consejo ..30.. juventud")),
    },
    degrees={
        "tiene_posgrado": Words(has=("maestría", "maestria", "master", "mba", "doctorado", "phd", "doctor en", "especialidad", "especialización")),
        "tiene_doctorado": Words(has=("doctorado", "phd", "doctor en")),
    },
    sectors={
        "univ_publica": Words(has=("unam", "ipn", "universidad autónoma", *(f"universidad {u}" for u in STATE_UNIVERSITIES),
                                   "ua~3")),
        "univ_privada": Words(has=(*PRIVATE_SCHOOLS, "monterrey")),
        "univ_extranjera": Words(has=(*FOREIGN_SCHOOLS, *COUNTRIES, *(f"{w} {p}" for w in ("in", "of") for p in FOREIGN_PLACES))),
    },
    universities={
        "acad_unam": Words(has=("unam",)),
        "acad_itesm": Words(has=("itesm", "tecnológico de monterrey", "tecnologico de monterrey")),
        "acad_itam": Words(has=("itam",)),
        "acad_ibero": Words(has=("iberoamericana",)),
        "acad_udg": Words(has=("universidad de guadalajara",)),
        "acad_ipn": Words(has=("ipn", "politécnico nacional")),
        "acad_uam": Words(has=("uam", "universidad autónoma metropolitana", "universidad autonoma metropolitana")),
        "acad_anahuac": Words(has=("anáhuac", "anahuac")),
        "acad_uanl": Words(has=("uanl", "universidad autónoma de nuevo león", "universidad autonoma de nuevo leon")),
        "acad_uv": Words(has=("universidad veracruzana",)),
    },
)

_PRESIDENT = ("president", "presidente/a")
CORRECTED = replace(
    COMPATIBLE,
    name="corrected",
    fold_accents=True,
    president_posts=("Presidente", "Presidenta", "Vicepresidente", "Vicepresidenta", "Copresidente", "Copresidenta"),
    secretary_posts=("Secretario", "Secretaria"),
    roles=COMPATIBLE.roles | {
        "fue_presidente_mun": Words(starts=tuple(f"{p} municipal" for p in _PRESIDENT)),
        "fue_presidente_org": Words(starts=_PRESIDENT, unless=tuple(f"{p} municipal*" for p in _PRESIDENT)),
        "fue_sindico": Words(starts=("síndico/a",)),
    },
    institutions=COMPATIBLE.institutions | {
        "admin_en_gobierno_mun": Words(has=(*(f"{p} municipal" for p in _PRESIDENT), "ayuntamiento", "presidencia municipal", "gobierno municipal")),
    },
    seniority=COMPATIBLE.seniority | {5: Words(starts=(*_PRESIDENT, "vicepresidente/a", "síndico/a", "gobernador/a"))},
    youth=COMPATIBLE.youth | {
        "leader": Words(starts=(*_PRESIDENT, "director/a", "secretario/a general", "coordinador/a general", "coordinador/a nacional",
                                "dirigente", "fundador/a", "subsecretario/a")),
        "party": replace(COMPATIBLE.youth["party"], has=(*COMPATIBLE.youth["party"].has, "juventud pri*", "juventud pan*")),
    },
    degrees={
        "tiene_posgrado": Words(has=("maestría", "maestro/a en", "master", "mba", "doctorado", "phd", "doctor/a en", "especialidad", "especialización")),
        "tiene_doctorado": Words(has=("doctorado", "phd", "doctor/a en")),
    },
    sectors=COMPATIBLE.sectors | {
        "univ_publica": Words(has=("unam", "ipn", "universidad autónoma de", "universidad autónoma del", "universidad autónoma metropolitana",
                                   "universidad autónoma benemérita", *(f"universidad {u}" for u in STATE_UNIVERSITIES), "ua~3")),
        "univ_privada": Words(has=(*PRIVATE_SCHOOLS, "universidad de monterrey")),
    },
)

RULE_SETS = {"compatible": COMPATIBLE, "corrected": CORRECTED}
