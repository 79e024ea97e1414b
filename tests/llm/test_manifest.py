"""Merkle manifests against trees built level by level in plain Python."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from curul.llm.jobs import document_manifest
from curul.llm.manifest import fold, merkle_manifest, proof_text, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fanout):
    """The root, and the siblings of each leaf from its level upwards."""
    level, siblings = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(level) > 1:
        above = []
        for begin in range(0, len(level), fanout):
            run = level[begin:begin + fanout]
            for at, (_, members) in enumerate(run):
                for m in members:
                    siblings[m] += [other for i, (other, _) in enumerate(run) if i != at]
            above.append((digest(*(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], siblings


def expected(rows, fanout=2):
    """Rows (group, id, leaf) with their subroot, root and joined siblings."""
    groups = {}
    for group, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((i, leaf))
    trees = {g: tree([leaf for _, leaf in members], fanout) for g, members in groups.items()}
    root, above = tree([subroot for subroot, _ in trees.values()], fanout)
    return sorted(((i, leaf, trees[g][0], root, "".join(own + top)) for (g, members), top in zip(groups.items(), above)
                   for (i, leaf), own in zip(members, trees[g][1])), key=str)


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_proofs_equal_those_of_plain_trees(spark, fanout):
    rng = random.Random(fanout)
    rows = [(rng.choice([None, "", "a", "b", "b", "b", "é"]), rng.choice([None, *range(200)]), digest(str(rng.randrange(99)))) for _ in range(300)]
    rows.append(("alone", 1, digest("x")))
    leaves = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, doc_id long, leaf string, root string")
    found = merkle_manifest(leaves, "lang", ["doc_id"], fanout)
    assert found.where(fold(F.col("leaf"), F.col("siblings")) != F.col("root")).count() == 0
    got = found.select("doc_id", "leaf", "subroot", "root", proof_text(F.col("siblings"))).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, fanout)


def test_an_empty_table_and_a_single_row(spark):
    leaves = spark.createDataFrame([("a", 1, digest("x"))], "lang string, doc_id long, leaf string")
    assert merkle_manifest(leaves.limit(0), "lang", ["doc_id"]).count() == 0
    row = merkle_manifest(leaves, "lang", ["doc_id"]).first()
    assert row.root == row.subroot == row.leaf and row.siblings == []


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é"), (None, None)]
    found = [r[0] for r in spark.createDataFrame(rows, "x string, y string").select(row_digest(["x", "y"])).collect()]
    assert found == [digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in r)) for r in rows]


def test_altered_documents_fail_the_audit(spark, tmp_path):
    # Documents made up for this test.
    rows = [(i, None if i % 9 == 0 else f"text {i}", ["en", "de", None][i % 3], "web", None if i == 8 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    found = document_manifest(spark, str(tmp_path)).collect()
    altered = {i for i, *_, n in rows if zlib.crc32(str(i).encode()) % 7 == 0 and n is not None}
    assert altered and {r.doc_id for r in found if not r.verified} == altered and len(found) == 60
