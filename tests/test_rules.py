"""Career, academic and committee rules on single entries, for both rule sets."""

import json

import pytest
from pyspark.sql import functions as F

from curul.functions.rules import COMPATIBLE, CORRECTED, any_entry, entry_words
from curul.functions.vocab import vocabularies_from_dir
from curul.plans.features import profile_frame


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return vocabularies_from_dir(spark, sf001)


def frame_for(spark, vocab, rules=COMPATIBLE, admin=(), political=(), academic=(), committees=()):
    def career(texts):
        return json.dumps([{"Del año": "2000", "Al año": "2001", "Experiencia": t} for t in texts], ensure_ascii=False)

    coms = json.dumps([{"Comisión": c, "Puesto": p, "Fecha Inicial": "", "Fecha Final": "", "Estatus": "Activo"}
                       for c, p in committees], ensure_ascii=False)
    row = {"run_ts": "20260101_000000", "term": "LXVI", "referencia": "1", "legislatura_num": "66",
           "trayectoria_administrativa": career(admin), "trayectoria_politica": career(political),
           "trayectoria_academica": career(academic), "comisiones": coms}
    df = spark.createDataFrame([row])
    return profile_frame(df, vocab, rules).first()


def test_municipal_president_gap(spark, vocab):
    f = frame_for(spark, vocab, admin=["Presidenta municipal de Tala"])
    assert (f.fue_presidente_mun, f.nivel_cargo_max, f.admin_en_gobierno_mun) == (1, 5, 0)
    f = frame_for(spark, vocab, admin=["Presidente municipal de Tala"])
    assert (f.fue_presidente_mun, f.fue_presidente_org, f.nivel_cargo_max, f.admin_en_gobierno_mun) == (0, 0, 0, 1)
    f = frame_for(spark, vocab, CORRECTED, admin=["Presidente municipal de Tala"])
    assert (f.fue_presidente_mun, f.nivel_cargo_max, f.admin_en_gobierno_mun) == (1, 5, 1)


def test_director_general_and_governor(spark, vocab):
    f = frame_for(spark, vocab, admin=["Directora general en el IMSS"])
    assert (f.fue_director_general, f.fue_director, f.admin_en_gobierno_fed, f.nivel_cargo_max) == (1, 1, 1, 4)
    f = frame_for(spark, vocab, admin=["Asesor del gobernador"])
    assert (f.fue_asesor, f.admin_en_gobierno_est, f.nivel_cargo_max) == (1, 1, 5)
    f = frame_for(spark, vocab, CORRECTED, admin=["Asesor del gobernador"])
    assert f.nivel_cargo_max == 1


def test_rules_apply_per_entry(spark, vocab):
    # "Presidenta" alone in one entry and "municipal" in the next must not combine.
    f = frame_for(spark, vocab, admin=["Presidenta", "municipal de Tala"])
    assert (f.fue_presidente_org, f.fue_presidente_mun) == (1, 0)


def test_youth(spark, vocab):
    f = frame_for(spark, vocab, political=["Delegada del Frente Juvenil"])
    assert (f.tiene_exp_juvenil, f.lider_juvenil_partido, f.nivel_liderazgo_juvenil) == (1, 1, 2)
    f = frame_for(spark, vocab, political=["Director del Instituto Estatal de la Juventud"])
    assert (f.lider_juvenil_gobierno, f.nivel_liderazgo_juvenil) == (1, 3)
    f = frame_for(spark, vocab, political=["Miembro de un club juvenil"])
    assert (f.miembro_org_juvenil, f.nivel_liderazgo_juvenil) == (1, 1)
    f = frame_for(spark, vocab, political=["Miembro de Jóvenes Unidos"])
    assert (f.tiene_exp_juvenil, f.nivel_liderazgo_juvenil) == (0, 0)
    f = frame_for(spark, vocab, CORRECTED, political=["Miembro de Jóvenes Unidos"])
    assert f.tiene_exp_juvenil == 1


def test_academic(spark, vocab):
    f = frame_for(spark, vocab, academic=["Doctorado en Harvard"])
    assert (f.tiene_posgrado, f.tiene_doctorado, f.estudios_en_extranjero, f.univ_extranjera) == (1, 1, 1, 1)
    f = frame_for(spark, vocab, academic=["Licenciatura, UANL, Monterrey"])
    assert (f.univ_publica, f.univ_privada, f.acad_uanl) == (1, 1, 1)
    f = frame_for(spark, vocab, academic=["Instituto Politécnico Nacional"])
    assert (f.acad_ipn, f.univ_publica) == (1, 0)
    f = frame_for(spark, vocab, academic=["Maestría en Derecho"])
    assert f.tiene_posgrado == 1 and f.tiene_doctorado == 0
    f = frame_for(spark, vocab, CORRECTED, academic=["Licenciatura, UANL, Monterrey"])
    assert (f.univ_publica, f.univ_privada) == (1, 0)


def test_committees(spark, vocab):
    f = frame_for(spark, vocab, committees=[("Gobernación (C. Diputados)", "Integrante"),
                                            ("Gobernación y Población", "Integrante")])
    assert (f.n_comisiones, f.n_comisiones_nodales) == (2, 1)
    f = frame_for(spark, vocab, committees=[("Primera (Com. Perm.)", "Presidente")])
    assert (f.n_comisiones, f.n_presidencias, f.presidente_comision, f.lider_comision) == (0, 1, 1, 1)
    f = frame_for(spark, vocab, committees=[("Especial de Puertos", "Secretaria")])
    assert (f.n_comisiones, f.n_comisiones_especiales, f.n_secretarias, f.lider_comision) == (1, 1, 0, 0)


def test_committee_names(spark, vocab):
    f = frame_for(spark, vocab, committees=[("  Salud   (C. Diputados).", "Presidente"),
                                            ("Comité de Administración (H. Congreso de la Unión)", "Integrante"),
                                            ("Cuarta (Com. Perm.)", "Integrante"), ("Sin cuerpo", " Secretario ")])
    got = [(e.canonical, e.body, e.type) for e in f.committee_entries]
    assert got == [("Salud", "C. Diputados", "regular"),
                   ("Comité de Administración", "H. Congreso de la Unión", "Comité"),
                   ("Cuarta (Com. Perm.)", "Com. Perm.", "regular"),
                   ("Sin cuerpo", "desconocido", "regular")]
    assert f.n_secretarias == 1
    assert "salud" in f.committee_slugs


# For each flag an entry that sets it and a similar one that doesn't.
ADMIN = {
    "fue_presidente_mun": ("Presidenta municipal de Tala", "Presidente municipal de Tala"),
    "fue_presidente_org": ("Presidenta del consejo", "Presidente del consejo"),
    "fue_director_general": ("Antes directora general de obras", "Director de la secretaría general"),
    "fue_secretario_cargo": ("Secretaria de obras", "Ante la secretaria de obras"),
    "fue_subsecretario": ("Subsecretario de obras", "Secretario de obras"),
    "fue_director": ("Directora de obras", "Subdirectora de obras"),
    "fue_coordinador": ("Coordinador de zona", "Coordinadores de zona"),
    "fue_delegado": ("Delegada en Colima", "La delegada en Colima"),
    "fue_asesor": ("Asesora externa", "Asesoría externa"),
    "fue_regidor": ("Regidor de hacienda", "Corregidor de hacienda"),
    "fue_sindico": ("Sindico de Tala", "Síndica de Tala"),
    "admin_en_partido": ("Enlace del PRI-Jalisco", "Enlace en Priego"),
    "admin_en_sindicato": ("Unión de trabajadores de Tala", "Unión de ganaderos"),
    "admin_en_universidad": ("Enlace del Tecnologico de Monterrey", "Enlace de Monterrey"),
    "admin_en_gobierno_fed": ("Médico del IMSS", "Maestro de la SEP"),
    "admin_en_gobierno_est": ("Enlace en el gobierno de Colima", "Enlace del gobierno"),
    "admin_en_gobierno_mun": ("Presidente municipal de Tala", "Presidenta municipal de Tala"),
}
ACADEMIC = {
    "tiene_posgrado": ("Maestria en Derecho", "Maestro rural"),
    "tiene_doctorado": ("Doctor en Derecho", "Doctora en Derecho"),
    "univ_publica": ("Licenciatura, UAEM", "Instituto Politécnico Nacional"),
    "univ_privada": ("Bachillerato en Monterrey", "Bachillerato en Montemorelos"),
    "univ_extranjera": ("Diploma of Paris", "Diploma de París"),
    "acad_unam": ("Derecho, UNAM", "Universidad Nacional Autónoma de México"),
    "acad_itesm": ("Tecnológico de Monterrey", "Tecnológico de Tijuana"),
    "acad_itam": ("Economía (ITAM)", "Instituto Tecnológico Autónomo de México"),
    "acad_ibero": ("Universidad Iberoamericana", "La Ibero"),
    "acad_udg": ("Universidad de Guadalajara", "UdeG"),
    "acad_ipn": ("Instituto Politécnico Nacional", "Politécnico de Tijuana"),
    "acad_uam": ("Universidad Autónoma Metropolitana", "Universidad Metropolitana"),
    "acad_anahuac": ("Universidad Anahuac", "Anahuaca"),
    "acad_uanl": ("Universidad Autónoma de Nuevo León", "Universidad de Nuevo León"),
    "acad_uv": ("Universidad Veracruzana", "UV"),
}
LEVELS = {"Asesor del gobernador": 5, "Vicepresidenta del consejo": 5, "Subsecretaria de obras": 4, "Jefa de oficina": 3,
          "Dirigente vecinal": 2, "Consejera": 1, "Presidente del consejo": 0}


def test_every_flag_has_an_entry_for_and_against_it(spark, vocab):
    def row(name, admin, academic):
        career = lambda t: json.dumps([{"Experiencia": t}] if t else [])
        return {"run_ts": "r", "term": "LXVI", "nombre": name, "trayectoria_administrativa": career(admin), "trayectoria_academica": career(academic)}

    rows = [row(f"{flag}={1 - i}", t, None) for flag, texts in ADMIN.items() for i, t in enumerate(texts)]
    rows += [row(f"{flag}={1 - i}", None, t) for flag, texts in ACADEMIC.items() for i, t in enumerate(texts)]
    rows += [row(f"nivel_cargo_max={level}", t, None) for t, level in LEVELS.items()]
    for r in profile_frame(spark.createDataFrame(rows), vocab).collect():
        flag, value = r.nombre_text.split("=")
        assert r[flag] == int(value), r.nombre_text


def test_corrected_rules_treat_genders_and_accents_alike(spark, vocab):
    pairs = [("Presidente municipal de Tala", "Presidenta municipal de Tala"), ("Síndico", "Sindica"), ("Secretario general juvenil", "Secretaria general juvenil"),
             ("Presidente de jóvenes", "Presidenta de jovenes")]
    rows = []
    for texts in pairs:
        for i, t in enumerate(texts):
            rows.append({"run_ts": "r", "term": "LXVI", "ultimo_grado_de_estudios": ("Maestría", "Maestria")[i],
                         "trayectoria_administrativa": json.dumps([{"Experiencia": t}]),
                         "trayectoria_academica": json.dumps([{"Experiencia": ("Doctor en Física", "Doctora en Fisica")[i]}]),
                         "comisiones": json.dumps([{"Comisión": "Salud", "Puesto": ("Presidente", "Presidenta")[i]},
                                                   {"Comisión": "Salud", "Puesto": ("Secretario", "Secretaria")[i]}])})
    from curul.plans.features import select_features

    found = select_features(profile_frame(spark.createDataFrame(rows), vocab, CORRECTED), vocab).collect()
    assert all(found[i] == found[i + 1] for i in range(0, len(found), 2))
    assert all(r.n_presidencias == 1 and r.n_secretarias == 1 and r.grado_estudios_ord == 8 and r.tiene_doctorado == 1 for r in found)


def test_committee_brackets(spark, vocab):
    f = frame_for(spark, vocab, committees=[("Salud (C. Diputados) .", "x"), ("Especial (Seguimiento)", "x"), ("Salud (H. Congreso de la Unión)", "x")])
    assert [e.canonical for e in f.committee_entries] == ["Salud", "Especial (Seguimiento)", "Salud"]


def test_party_youth_needs_the_plural_in_the_historic_rules(spark):
    def party(text, rules):
        words = entry_words(F.array(F.lit(text)), rules)
        return spark.range(1).select(words.alias("w")).select(any_entry("w", rules.youth["party"], rules)).first()[0]

    for text, historic in (("Dirigente de las juventudes panistas", 1), ("Dirigente de la juventud panista", 0), ("Líder de la juventud revolucionaria", 1)):
        assert party(text, COMPATIBLE) == historic and party(text, CORRECTED) == 1
