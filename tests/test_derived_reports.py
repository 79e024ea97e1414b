"""Reports built on the feature table and on career entries, checked against brute-force versions."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from curul.plans import jobs


def approx(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_feature_totals_sum_the_feature_table(spark, data_dir):
    rows = jobs.feature_table(spark, data_dir).collect()
    want = defaultdict(lambda: Counter())
    for r in rows:
        t = want[r["legislatura_num"]]
        t["n_rows"] += 1
        for c in ("n_comisiones", "lider_comision", "tiene_posgrado", "tiene_exp_juvenil"):
            t[f"sum_{c}"] += r[c]
        t["n_sin_cargo_previo"] += r["n_cargos_legislativos_prev"] == 0
        t["n_nivel_3_mas"] += r["nivel_cargo_max"] >= 3
        t["n_con_suplente"] += r["tiene_suplente"]
    got = {r["legislatura_num"]: r.asDict() for r in jobs.feature_totals(spark, data_dir).collect()}
    assert set(got) == set(want)
    for k, t in want.items():
        assert all(got[k][c] == v for c, v in t.items()), (k, got[k], dict(t))


def test_party_breakdown_matches_a_grouping_by_hand(spark, data_dir):
    groups = defaultdict(list)
    for r in jobs.feature_table(spark, data_dir).collect():
        groups[(r["legislatura_num"], r["partido"])].append(r)
    got = {(r["legislatura_num"], r["partido"]): r for r in jobs.party_profile_breakdown(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        n = len(rs)
        areas = Counter(r["area_formacion"] for r in rs)
        top = min(areas, key=lambda a: (-areas[a], a))
        g = got[k]
        assert g["n_profiles"] == n and g["top_area"] == top
        assert approx(g["mean_grado"], sum(r["grado_estudios_ord"] for r in rs) / n)
        assert approx(g["share_posgrado"], sum(r["tiene_posgrado"] for r in rs) / n)
        assert approx(g["share_prior_office"], sum(r["n_cargos_legislativos_prev"] > 0 for r in rs) / n)
        assert approx(g["mean_nivel_cargo"], sum(r["nivel_cargo_max"] for r in rs) / n)
        assert approx(g["share_youth"], sum(r["tiene_exp_juvenil"] for r in rs) / n)


def test_near_duplicate_careers_against_all_pairs(spark, data_dir):
    latest = jobs._latest_run(spark, data_dir)
    entries = jobs.filter_valid_entries(spark, data_dir).where(F.col("run_ts") == latest)
    keys = jobs.frame(spark, data_dir).where(F.col("run_ts") == latest).select(
        "legislatura_num_text", "referencia_text", "admin_texts").collect()
    assert entries.count() == len(keys)
    sets, sizes = defaultdict(set), defaultdict(int)
    for r in keys:
        node = (r["legislatura_num_text"], r["referencia_text"])
        sets[node] |= {re.sub(r"\s+", " ", t).strip().lower() for t in r["admin_texts"]}
        sizes[node] = max(sizes[node], len(r["admin_texts"]))
    nodes = sorted(n for n in sets if sizes[n] >= 3)
    want = {}
    for a, b in combinations(nodes, 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    got = {((r[0], r[1]), (r[2], r[3])): r[4] for r in jobs.near_duplicate_careers(spark, data_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_approximate_persons_and_quantiles_within_bounds(spark, data_dir):
    raw = jobs.frame(spark, data_dir).select(
        F.col("legislatura_num_text").alias("l"), "partido_norm", F.col("v_error").alias("error"),
        F.col("v_diputado_id").alias("id"), "run_ts", "edad_al_tomar_cargo").collect()
    persons, counts = defaultdict(set), Counter()
    for r in raw:
        if r["error"] != "fetch_failed":
            counts[(r["l"], r["partido_norm"])] += 1
            if r["id"] is not None and r["id"].strip():
                persons[(r["l"], r["partido_norm"])].add(r["id"])
    for r in jobs.approx_distinct_persons(spark, data_dir).collect():
        k = (r["legislatura_num"], r["partido_norm"])
        exact = len(persons[k])
        assert r["n_rows"] == counts[k]
        assert abs(r["n_persons_approx"] - exact) <= (0.05 * exact if exact > 1000 else 2)
    latest = max(r["run_ts"] for r in raw)
    ages = defaultdict(list)
    for r in raw:
        if r["run_ts"] == latest and r["edad_al_tomar_cargo"] is not None:
            ages[(r["l"], r["partido_norm"])].append(r["edad_al_tomar_cargo"])
    got = {(r["legislatura_num"], r["partido_norm"]): r for r in jobs.approx_age_quantiles(spark, data_dir).collect()}
    assert set(got) == set(ages)
    for k, xs in ages.items():
        xs.sort()
        n = len(xs)
        assert got[k]["n"] == n
        for q, col in ((0.5, "q50"), (0.9, "q90")):
            ranks = [i + 1 for i, x in enumerate(xs) if x == got[k][col]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1, (k, col, got[k][col], xs)


def test_career_entries_add_up_to_the_career_features(spark, sf01):
    keys = ["referencia", "legislatura_num"]
    entries = jobs.career_entries_long(spark, sf01).dropDuplicates([*keys, "position"]).groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("nivel").alias("level"), F.max("en_partido").alias("party"), F.max("en_gobierno_mun").alias("town"))
    profiles = jobs.frame(spark, sf01, latest=True).where("n_trayectoria_admin > 0").select(
        "referencia_text", "legislatura_num_text", "n_trayectoria_admin", "nivel_cargo_max", "admin_en_partido", "admin_en_gobierno_mun")
    assert set(map(tuple, entries.collect())) == set(map(tuple, profiles.collect()))


def test_committee_flag_columns_agree_with_the_slug_lists(spark, data_dir):
    latest = jobs._latest_run(spark, data_dir)
    slugs = Counter(len(r["committee_slugs"]) for r in
                    jobs.committee_multi_hot(spark, data_dir).where(F.col("run_ts") == latest).collect())
    flags = Counter(r["n_flags"] for r in jobs.features_with_committee_flags(spark, data_dir).collect())
    assert flags == slugs
    wide = jobs.feature_table(spark, data_dir, committee_flags=True)
    current = [r["name"] for r in spark.read.parquet(f"{data_dir}/committee_names.parquet").collect() if r["is_current"]]
    assert len([c for c in wide.columns if c.startswith("comision_")]) == len(current)
