"""Analyses of committees, careers, spellings and shifts against brute-force versions."""

import itertools
import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from curul.operators.patterns import frequent_paths
from curul.operators.spelling import within_edits
from curul.plans import jobs
from curul.sources.tables import read_table


def held(spark, data_dir):
    """Committees and tiers of each profile, from the membership table."""
    found = defaultdict(dict)
    for r in jobs.committee_membership_table(spark, data_dir).collect():
        if r["body"] != "Com. Perm." and r["type"] != "Especial" and r["canonical"] and r["legislatura_num"] is not None:
            found[r["legislatura_num"], r["referencia"]][r["canonical"]] = r["tier"]
    return found


def dense_pagerank(names, weight):
    """The fixed point as the solution of a system of linear equations."""
    n = len(names)
    w = np.array([[weight.get((a, b), 0) for b in names] for a in names], dtype=float)
    total = w.sum(axis=1)
    flow = np.where(total[:, None] > 0, w / np.where(total > 0, total, 1)[:, None], 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow.T, np.full(n, 0.15 / n))))


def follows(years, path):
    """Whether roles by year, oldest first, hold a path in strictly increasing years."""
    at = 0
    for roles in years:
        if at < len(path) and path[at] in roles:
            at += 1
    return at == len(path)


def test_paths_longer_than_ten_steps_are_found(spark):
    rows = [(p, f"{1950 + y}", "r") for p in range(6) for y in range(14)]
    found = frequent_paths(spark.createDataFrame(rows, "profile int, year string, role string")).collect()
    assert sorted(r["n_steps"] for r in found) == list(range(2, 15))
    assert frequent_paths(spark.createDataFrame(rows[:3], "profile int, year string, role string")).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_texts_within_two_edits_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = {"", "a", "ab", "ñandú", "a b", "😀x"} | {"".join(rng.choices("abc ", k=rng.randrange(9))) for _ in range(150)}
    rows = [(rng.randrange(2), t) for t in sorted(texts)] + [(0, None)]
    table = spark.createDataFrame(rows, "g int, t string")
    got = {(r.left.t, r.right.t): r.distance for r in within_edits(table, table, "g", "t").collect()}
    want = {(a, b): edits(a, b) for (g, a), (h, b) in itertools.product(rows[:-1], repeat=2) if g == h}
    assert got == {k: d for k, d in want.items() if d <= 2}


def fold(text):
    import unicodedata

    return " ".join("".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c)).lower().split())


@pytest.fixture(scope="module")
def equal_snapshots(spark, data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("equal")
    for name in ("legislatures", "states", "degree_levels", "study_fields", "committee_names"):
        read_table(spark, f"{data_root}/odd", name).write.parquet(str(folder / f"{name}.parquet"))
    raw = jobs.scan_latest_run(spark, f"{data_root}/odd")
    raw.unionByName(raw.withColumn("run_ts", F.lit("29990101_000000"))).write.parquet(str(folder / "raw_profiles.parquet"))
    return str(folder)


def test_only_near_spellings_are_shuffled(spark, capsys):
    table = spark.createDataFrame([("a", "maria perez"), ("a", "mario peres"), ("a", "maria lopez")], "g string, t string")
    found = within_edits(table, table, "g", "t")
    found.explain()
    assert "levenshtein" not in capsys.readouterr().out.split("Exchange")[0]
    assert sorted((r.left.t, r.right.t, r.distance) for r in found.where("left.t < right.t").collect()) == [("maria perez", "mario peres", 2)]
