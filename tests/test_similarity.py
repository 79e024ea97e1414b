"""Large groups of equal or overlapping sets give all their pairs, dealt out over blocks."""

from itertools import combinations

from pyspark.sql import functions as F

from curul.operators import similarity


def test_groups_larger_than_a_block_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 8)
    sets = {i: frozenset("abcde") if i < 50 else frozenset("abcd") if i < 70 else frozenset(f"abcde{i}") for i in range(90)}
    nodes = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "node int, tokens array<string>")
    got = [tuple(r) for r in similarity.similar_sets(nodes, 0.8).collect()]
    want = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(sets, 2)}
    assert len(got) == len({r[:2] for r in got})
    assert {(a, b): round(j, 9) for a, b, j in got} == {k: round(j, 9) for k, j in want.items() if j >= 0.8}


def test_a_career_copied_thousands_of_times_is_spread_over_blocks(spark):
    copies = spark.range(5000).select(F.lit("x").alias("set_id"), F.col("id").alias("node"), F.lit(5).cast("bigint").alias("blocks"),
                                      F.pmod(F.xxhash64("id"), F.lit(5).cast("bigint")).alias("block"))
    pairs = similarity._pairs_within(copies, "set_id").where("x.node < y.node")
    sizes = [r["count"] for r in pairs.groupBy("x.block", "y.block").count().collect()]
    assert sum(sizes) == 5000 * 4999 // 2 and len(sizes) == 25 and max(sizes) < 700_000


def test_sets_are_compared_where_they_share_a_token(spark, capsys):
    nodes = spark.createDataFrame([(i, ["rare", *[f"t{i}{j}" for j in range(4)]]) for i in range(4)], "node int, tokens array<string>")
    found = similarity.similar_sets(nodes, 0.8)
    found.explain()
    assert "array_intersect(hashes" in capsys.readouterr().out
    assert found.count() == 0
