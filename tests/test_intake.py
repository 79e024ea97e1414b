"""Snapshots taken in end to end, profile versions, pruned rows and missing-value tokens."""

from collections import defaultdict

from pyspark.sql import functions as F

from curul.functions.lists import parse_list, research_block
from curul.operators.encoding import whole_number
from curul.plans import intake, jobs
from curul.schema import RAW_COLUMNS
from curul.sources.tables import raw_profiles, read_table

VOCABULARIES = ("legislatures", "states", "degree_levels", "study_fields", "committee_names")


def test_history_equals_a_walk_through_the_snapshots(spark, data_dir):
    states = defaultdict(dict)
    for r in raw_profiles(spark, data_dir).collect():
        if r["error"] != "fetch_failed":
            by_run = states[r["legislatura_num"], r["referencia"]]
            by_run[r["run_ts"]] = max(by_run.get(r["run_ts"], ()), tuple(r[c] or "" for c in RAW_COLUMNS))
    want = set()
    for by_run in states.values():
        versions = []
        for run in sorted(by_run):
            if not versions or versions[-1][1] != by_run[run]:
                versions.append((run, by_run[run]))
        for i, (run, state) in enumerate(versions):
            changed = sorted(c for c, a, b in zip(RAW_COLUMNS, state, versions[i - 1][1]) if a != b) if i else []
            want.add((*state, i + 1, run, versions[i + 1][0] if i + 1 < len(versions) else None, tuple(changed)))
    got = [(*tuple(r)[:-1], tuple(r["changed_columns"])) for r in intake.profile_history(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want and any(r[32] > 1 for r in got)


def test_refresh_keeps_the_last_clean_row_of_each_profile(spark, data_dir, tmp_path):
    checked = jobs.validate_raw(spark, data_dir).withColumns(
        {"t": whole_number("legislatura_num", "int"), "p": whole_number("referencia")}).collect()
    want = {}
    for r in checked:
        if not r["failed_checks"]:
            rank = (r["run_ts"], tuple(r[c] or "" for c in RAW_COLUMNS))
            want[r["t"], r["p"]] = max(want.get((r["t"], r["p"]), ("",)), rank)
    once = intake.refresh_current_features(spark, data_dir, str(tmp_path))
    rows = {(r["legislatura_num"], r["referencia"]): r for r in once.collect()}
    assert {k: r["run_ts"] for k, r in rows.items()} == {k: v[0] for k, v in want.items()}
    features = {(r["run_ts"], r["legislatura_num"], r["referencia"], r["nombre"], r["n_comisiones"]) for r in jobs.build_features_job(spark, data_dir).collect()}
    assert all((r["run_ts"], *k, r["nombre"], r["n_comisiones"]) in features for k, r in rows.items())
    again = intake.refresh_current_features(spark, data_dir, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.values()))


def test_pruned_rows_keep_their_values_and_the_research_list(spark, data_dir):
    found = jobs.prune_columns(spark, data_dir)
    assert found.columns == [
        "diputado_id", "referencia", "legislatura_num", "nombre", "partido", "nacimiento", "principio_de_eleccion", "suplente_referencia",
        "ultimo_grado_de_estudios", "preparacion_academica", "experiencia_legislativa", "comisiones", "trayectoria_administrativa",
        "trayectoria_legislativa", "trayectoria_politica", "trayectoria_academica", "trayectoria_empresarial", "organos_de_gobierno",
        "investigacion_docencia", "run_ts", "term"]
    raw = raw_profiles(spark, data_dir).withColumn("investigacion_docencia", research_block(parse_list("otros_rubros"))).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, raw.collect()))
    assert found.where(F.size("investigacion_docencia") > 0).count() > 0


def raw_table(spark, folder, data_root, rows):
    """A data folder with the usual vocabularies and made-up raw rows."""
    columns = [*RAW_COLUMNS, "region_de_eleccion", "run_ts", "term"]
    table = [tuple({"region_de_eleccion": None, "run_ts": "1", "term": "LXVI", "legislatura_num": "66", **r}.get(c, "") for c in columns) for r in rows]
    spark.createDataFrame(table, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{folder}/raw_profiles.parquet")
    for name in VOCABULARIES:
        read_table(spark, f"{data_root}/odd", name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_missing_value_tokens_are_blank_and_link_nobody(spark, data_root, tmp_path):
    folder = raw_table(spark, tmp_path, data_root, [
        {"referencia": "1", "nombre": "N/A", "nacimiento": "N/A", "comisiones": "nan"}, {"referencia": "2", "nombre": "N/A", "nacimiento": "01/02/1970"},
        {"referencia": "3", "nombre": "N/A", "nacimiento": "01/02/1970"}, {"referencia": "4", "nombre": "Ana", "nacimiento": "31/02/1970"}])
    assert [tuple(r)[2:] for r in jobs.validate_raw_profiles(spark, folder).collect()] == [("4", "66", "bad_birth")]
    assert [tuple(r) for r in jobs.quarantine_split(spark, folder).collect()] == [("1", "LXVI", 3, 1)]
    assert {r["component_size"] for r in jobs.person_linkage(spark, folder).collect()} == {1}
    assert jobs.features_selected_terms(spark, folder, [" lxv "]).count() == 0
