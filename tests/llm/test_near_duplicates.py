"""SimHash groups, vector groups and components against brute-force versions."""

import itertools
import random

import numpy as np
import xxhash

from curul.llm.grid_join import near_blocks, similar_vectors
from curul.llm.simhash import drop_near_duplicates, near_fingerprints, simhash_components


def groups(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(g, seed=42).intdigest() for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_fingerprints_up_to_two_bits_apart_are_connected(spark):
    rng = random.Random(2)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for b in list(bits)[:12]:  # two and three changes, in one half and across both
        for changed in ((0, 5), (3, 40), (1, 2, 33), (62, 63)):
            bits.add(b ^ sum(1 << i for i in changed))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(sorted(bits))]
    near = near_fingerprints(spark.createDataFrame(rows, "node long, bits long")).collect()
    value = dict(enumerate(sorted(bits)))
    want = groups(value, [(a, b) for a, b in itertools.combinations(value, 2) if (value[a] ^ value[b]).bit_count() <= 2])
    assert groups(value, [(r.a, r.b) for r in near]) == want


def test_simhash_groups_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [None, "", " \n", "One two", "one TWO", "É one two three four", "é one two three four", long, long + " more", long.upper(), "x"]
    docs = spark.createDataFrame([(i, t, i, "a") for i, t in enumerate(texts)] + [(3, "One two", 3, "a")],
                                 "doc_id long, text string, component_id int, fingerprint string")
    rows = simhash_components(docs).collect()
    value = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    want = groups(value, [(a, b) for a, b in itertools.combinations(value, 2) if (value[a] ^ value[b]).bit_count() <= 2])
    assert sorted(r.doc_id for r in rows) == sorted([*range(len(texts)), 3])
    assert all(r.fingerprint == f"{value[r.doc_id]:016x}" and r.component_id == want[r.doc_id] for r in rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash_components(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_keep_their_texts(spark):
    rows = [(None, "a text without an id"), (None, "another one, quite different"), (None, "a text without an id"),
            (1, "the first text of this id"), (1, "its second text is about rivers"), (1, "the first text of this id"), (2, "a text without an id")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[1], rows[3], rows[4], rows[6]]))


def test_vector_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 12))
    x[100:180] = x[0] + 0.15 * rng.normal(size=(80, 12))  # a group of near copies
    x[180:200] = x[1] * np.arange(1, 21)[:, None]  # equal up to length
    x[200:230, 4:] = 0.01 * x[200:230, 4:]
    rows = [(int(i) * 3, v.tolist(), "a") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [float("inf")] + [1.0] * 11]
    rows += [(1000 + i, v, "b") for i, v in enumerate(odd)] + [rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component_id string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    want = groups([*range(0, 900, 3), *range(1000, 1006)], [(int(a) * 3, int(b) * 3) for a, b in np.argwhere(links)])
    for block_rows in (16, 2048):
        found = {r.vec_id: r for r in similar_vectors(table, block_rows=block_rows).collect()}
        assert {i: r.component_id for i, r in found.items()} == want
        assert all(found[i * 3].n_links == links[i].sum() for i in range(300))
        assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert similar_vectors(table.limit(0)).count() == 0


def test_pairs_of_vector_blocks_are_never_shuffled(spark, capsys):
    boxes = [(0, 0.0, 1.0), (1, 1.1, 2.0), (2, 5.0, 6.0)]
    blocks = spark.createDataFrame(boxes, "block long, low_0 double, high_0 double").checkpoint()
    pairs = near_blocks(blocks, 0.5)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted((r.a_block, r.b_block) for r in pairs.collect()) == [(0, 0), (0, 1), (1, 1), (2, 2)]
