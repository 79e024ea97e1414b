"""Scalar encoders on the edge cases of each rule, with the vocabularies of the data folder."""

import pytest
from pyspark.sql import functions as F

from curul.functions.vocab import vocabularies_from_dir
from curul.operators import encoding


@pytest.fixture(scope="module")
def vocab(spark, sf001):
    return vocabularies_from_dir(spark, sf001)


def values(spark, expr, inputs):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], "i int, v string")
    return [r["o"] for r in rows.select("i", expr(F.col("v")).alias("o")).orderBy("i").collect()]


def test_birth_year(spark):
    assert values(spark, encoding.birth_year,
                  ["05/03/1970", "5/3/1970", "31/02/1970", "1970-03-05", " 05/03/1970 ", "", "N/A", None,
                   "05/03/70"]) == [1970, 1970, None, None, 1970, None, None, None, None]


def test_age_range(spark, vocab):
    df = spark.createDataFrame([("LXVI", "66", y) for y in (2006, 2007, 1934, 1933)] + [(None, "66", 1970), ("XX", "x", 1970)],
                               "term string, leg string, y int")
    got = [r["a"] for r in df.select(encoding.age_at_start(
        encoding.term_start_year(F.col("term"), F.col("leg"), vocab), F.col("y")).alias("a")).collect()]
    assert got == [18, None, 90, None, 54, None]


def test_whole_numbers(spark):
    got = values(spark, lambda c: encoding.whole_number(c, "bigint"),
                 ["12", "12.0", " 7 ", "12.5", "x", "", "99999999999999999999", "-3"])
    assert got == [12, 12, 7, None, None, None, None, -3]


def test_education(spark, vocab):
    got = values(spark, lambda c: encoding.education_ordinal(c, vocab),
                 ["DOCTORADO", "Maestria", "Maestría", None, "  Profesor   Normalista "])
    assert got == [9, 8, 0, 0, 4]


def test_election_principle(spark):
    got = values(spark, encoding.election_principle,
                 ["Mayoría Relativa", "representacion proporcional", "MR", None, " MAYORIA RELATIVA "])
    assert got == [1, 0, -1, -1, 1]


def test_party(spark):
    assert values(spark, encoding.party, ["ind.", "Nuevo", "", None, " morena ", "N/A"]) == \
        ["INDEPENDIENTE", "NUEVO", "DESCONOCIDO", "DESCONOCIDO", "MORENA", "DESCONOCIDO"]


def test_substitute(spark):
    assert values(spark, encoding.substitute_id, ["77", "x", None, "123.0", "0"]) == [77, 0, 0, 123, 0]


def test_study_area(spark, vocab):
    labels = vocab.study_labels
    assert labels, "the vocabulary must not be empty"
    got = values(spark, lambda c: encoding.study_area(c, vocab), [labels[0], labels[0].lower() + "x", None, ""])
    assert got[1:] == ["Otra", "Otra", "Otra"]
    assert got[0] != "Otra" or labels[0] == "Otra"


def test_prior_office(spark):
    rows = spark.createDataFrame([("Diputada Local Senadora",), ("diputado local",), (None,)], "v string")
    flags = encoding.prior_office(F.col("v"))
    got = [tuple(r) for r in rows.select(*[flags[k] for k in ("fue_diputado_local", "fue_diputado_federal",
                                                               "fue_senador", "n_cargos_legislativos_prev")]).collect()]
    assert got == [(1, 0, 1, 2), (0, 0, 0, 0), (0, 0, 0, 0)]


def test_region(spark, vocab):
    rows = spark.createDataFrame([("Entidad: Jalisco Distrito: 7 (Tonalá)",), ("x",), (None,),
                                  ("entidad: Ciudad de México circunscripción: Cuarta",),
                                  ("Entidad: Jalisco Distrito:",)], "v string")
    r = encoding.region(F.col("v"), vocab)
    got = [tuple(x) for x in rows.select(r["entidad_codigo"], r["distrito_circ"]).collect()]
    assert got == [("JAL", "7 (Tonalá)"), ("DESCONOCIDO", None), ("DESCONOCIDO", None), ("CDMX", "Cuarta"), ("JAL", None)]


def test_presence(spark):
    assert values(spark, encoding.presence, ["a@example.org", "  ", None, "N/A"]) == [1, 0, 0, 0]
