"""Page reading and the crawl on small pages made up for the tests, with results written by hand."""

import datetime
import json
import os
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from curul.functions.html_digest import DIGEST
from curul.operators import pages
from curul.plans import jobs
from curul.schema import RAW_COLUMNS

SITE = "https://site.example.org/"
PROFILE = """<html><script>var x = "<td>";</script><![foo[ x ]]><table><tr class="tituloN"><td>Dip. x</td></tr></table>
<table class="TFtable"><tr><td>Partido:</td><td><b>PRI</b></td></tr><tr><td>Fecha de nacimiento:</td><td>3/4/1970</td></tr>
<tr><td>one cell</td></tr><tr><td>Partido:</td><td>PAN</td></tr></table>
<table class="TFtable2"><tr><th>Comisión</th><th>Puesto</th></tr><tr><td>Salud</td><td>Integrante</td></tr><tr><td>Agua</td></tr><tr><td> </td><td></td></tr></table>
<table class="datosL2"><tr><td>Trayectoria <br>administrativa</td></tr></table>
<table class="TFtable2"><tr><th>Experiencia</th></tr><tr><td><a href="http://[bad">Directora</a></td></tr></table>
<table class="datosL2"><tr><td>Investigación y docencia</td></tr></table>
<table class="TFtable2"><tr><td>a</td><td>b</td></tr></table></html>"""


def stored(rows):
    """Page rows from (kind, referencia, url, html), fetched an hour apart."""
    start = datetime.datetime(2026, 1, 1)
    return [(i, kind, 66, ref, SITE + url, start + datetime.timedelta(hours=i), html) for i, (kind, ref, url, html) in enumerate(rows)]


SCHEMA = "page_id long, kind string, legislatura_num int, referencia string, url string, fetched_at timestamp_ntz, html string"


def test_a_page_with_odd_markup(spark):
    d = pages.page_digests(spark.createDataFrame(stored([("profile", "7", "p", PROFILE), ("profile", "8", "p", None)]), SCHEMA)).where("page_id = 0")
    r = d.select(pages.data_tables(F.col("digest")).alias("tables"), pages.routed_tables(F.col("digest")).alias("routed"),
                 pages.profile_name(F.col("digest")).alias("name")).first()
    assert r.name == "Dip. x"
    assert [(t.label, t.records) for t in r.tables] == [
        ("", [{"Comisión": "Salud", "Puesto": "Integrante"}, {"Comisión": "Agua", "Puesto": ""}]),
        ("TRAYECTORIAADMINISTRATIVA", [{"Experiencia": "Directora"}]), ("INVESTIGACIÓN Y DOCENCIA", [{"col_0": "a", "col_1": "b"}])]
    assert [t.section for t in r.routed] == ["comisiones", "trayectoria_administrativa", None]
    profile = pages.assemble_profiles(d).first()
    assert (profile.partido, profile.referencia, profile.error) == ("PAN", "7", "")
    assert json.loads(profile.trayectoria_administrativa) == [{"Experiencia": "Directora"}] and profile.trayectoria_politica == "[]"


@pytest.fixture
def crawl(spark, sf001, tmp_path):
    """A folder with two party groups that share member 2, and a raw snapshot that holds member 1."""
    link = lambda party, kind: f'<a href="resultadosNumeraliaLegisladores.php?Partido={party}&{kind}">3</a>'
    index = f"<table><tr><td>PRI</td><td>{link(1, 'Estatus=A')}</td></tr><tr><td>PAN</td><td>{link(2, 'Estatus=A')}</td></tr></table>"
    members = lambda *ids: "".join(f'<p onclick="open(\'Referencia={i}\')">x</p>' for i in ids)
    url = "resultadosNumeraliaLegisladores.php?Partido={}&Estatus=A"
    rows = [("index", None, "i", index), ("members", None, url.format(1), members(1, 2)), ("members", None, url.format(2), members(2, 3, 4)),
            ("members", None, "unlinked", members(5)), ("profile", "2", "p", None), ("profile", "2", "p", PROFILE), ("profile", "3", "p", PROFILE)]
    folder = str(tmp_path / "data")
    spark.createDataFrame(stored(rows), SCHEMA).write.parquet(f"{folder}/profile_pages.parquet")
    raw = {c: "" for c in RAW_COLUMNS} | {"referencia": "1", "legislatura_num": "66", "run_ts": "20260101_000000", "term": "LXVI"}
    spark.createDataFrame([raw]).withColumn("region_de_eleccion", F.lit(None).cast("string")).write.parquet(f"{folder}/raw_profiles.parquet")
    for name in ("legislatures", "states", "degree_levels", "study_fields", "committee_names"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    return folder


def test_a_resumed_crawl_appends_each_profile_once(spark, crawl, tmp_path, caplog):
    # By hand: PRI lists 1 and 2, PAN lists 2, 3 and 4; page 5 is linked by no group. One profile has an unrouted table.
    summary = jobs.extraction_summary(spark, crawl).first()
    assert tuple(summary) == (66, 2, 0, 4, 1, 3, 2, 0, 2)
    caplog.set_level("INFO", "curul.jobs")
    first = jobs.resume_profile_crawl(spark, crawl, snapshot_dir=str(tmp_path / "snapshot")).collect()
    assert {r.referencia: (r.partido, r.error) for r in first} == {
        "2": ("PAN", ""), "3": ("PAN", ""), "4": ("", "fetch_failed"), "5": ("", "fetch_failed")}
    assert jobs.resume_profile_crawl(spark, crawl, snapshot_dir=str(tmp_path / "snapshot")).count() == 0
    groups = {r.party: (r.n_listed, r.n_skipped, r.n_new) for r in jobs.crawl_group_report(spark, crawl).collect()}
    assert groups == {"PRI": (2, 1, 1), "PAN": (3, 1, 2)}
    assert "term 66, PAN: 3 listed, 1 skipped, 2 new" in caplog.messages


def test_an_appended_snapshot_and_a_changed_vocabulary_show_at_once(spark, crawl):
    assert jobs.feature_table(spark, crawl).count() == 1
    raw = spark.read.parquet(f"{crawl}/raw_profiles.parquet")
    raw.withColumns({"run_ts": F.lit("20260202_000000"), "preparacion_academica": F.lit("Astrología")}).write.mode("append").parquet(f"{crawl}/raw_profiles.parquet")
    assert [(r.run_ts, r.area_formacion) for r in jobs.feature_table(spark, crawl).collect()] == [("20260202_000000", "Otra")]
    labels = spark.range(60_000).selectExpr("concat('x', id) as label", "'Otra' as area").union(spark.sql("select 'Astrología', 'Ciencias'"))
    os.remove(f"{crawl}/study_fields.parquet")
    labels.coalesce(1).write.parquet(f"{crawl}/study_fields.parquet")
    assert jobs.feature_table(spark, crawl).first().area_formacion == "Ciencias"



def test_texts_of_a_table_row_are_joined_once(spark):
    assert str(pages.data_tables(F.col("digest"))).count("array_join") == 3  # its header, its values and the table's label
    assert str(pages.profile_fields(F.col("digest"))).count("regexp_replace") == 2


def test_records_take_the_latest_header_and_are_not_copied_row_by_row(spark):
    html = ('<table class="TFtable2"><tr><td>a</td></tr><tr><th>x</th><th>y</th><th>x</th></tr><tr><td>1</td><td>2</td><td>3</td></tr>'
            "<tr><td>4</td></tr><tr><th>z</th></tr><tr><td>5</td><td>6</td></tr></table>")
    tables = pages.data_tables(F.col("digest"))
    found = pages.page_digests(spark.createDataFrame(stored([("profile", "7", "p", html)]), SCHEMA)).select(tables.alias("t")).first().t
    assert found[0].records == [{"col_0": "a"}, {"y": "2", "x": "3"}, {"z": "5"}]
    assert "aggregate(" not in str(tables)


def test_python_gets_a_few_megabytes_of_pages_at_once(spark, monkeypatch):
    def sizes(batches, keep, html_column):
        for batch in batches:
            size = pa.array([batch.nbytes], pa.int64())
            yield pa.RecordBatch.from_arrays([size, pa.nulls(1, to_arrow_type(DIGEST))], names=["page_id", "digest"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    monkeypatch.setattr(pages, "digest_batches", sizes)
    stored_pages = spark.range(0, 640, 1, 8).select(F.col("id").alias("page_id"), F.repeat(F.lit("x"), 1 << 17).alias("html"))
    try:
        spark.conf.unset(setting)
        found = [r.page_id for r in pages.page_digests(stored_pages).select("page_id").collect()]
        assert sum(found) > 640 << 17 and max(found) < 5 << 20
        spark.conf.set(setting, "1m")
        pages.page_digests(stored_pages)
        assert spark.conf.get(setting) == "1m"  # a session's own choice stays
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
