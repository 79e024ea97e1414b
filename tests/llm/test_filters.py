"""Quality rules, boilerplate lines and source mixtures on small tables made for the test."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from curul.llm.language_model import count_grams, grams, kneser_ney
from curul.llm.lines import drop_boilerplate
from curul.llm.mixing import mix_sources
from curul.llm.quality import drop_low_quality, quality_rules, text_counts

WORDS = "the of and water river stone house garden winter summer morning evening letter paper table window door street".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def slow_repeated(words):
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)})


def test_counts_equal_their_definition():
    rng = random.Random(6)
    for n in (0, 3, 8, 9, 40, 400):
        words = [rng.choice("abc") for _ in range(n)]
        assert text_counts(" ".join(words))[4] == slow_repeated(words)
    assert text_counts("a# b\u00a0c\n\n d\n d\na# b\u00a0c\n|<>")[:4] == (7, 15, 5, 2)


def slow_model(texts):
    """Probability of each 4-gram, by the definition of the model, for texts of one language."""
    counts = Counter(("\0\0\0" + t)[i:i + 4] for t in texts for i in range(len(t)))
    orders = [counts]
    while len(orders) < 4:
        orders.append(Counter(g[1:] for g in orders[-1]))
    p = {"": 1 / (len(orders[-1]) + 1)}
    for c in reversed(orders):
        n = [max(1, sum(v == i for v in c.values())) for i in range(5)]
        y = n[1] / (n[1] + 2 * n[2])
        discount = {1: 1, 2: min(2, max(0.1, 2 - 3 * y * n[3] / n[2]))}
        more = min(3, max(0.1, 3 - 4 * y * n[4] / n[3]))
        total, free = Counter(), Counter()
        for g, v in c.items():
            total[g[:-1]] += v
            free[g[:-1]] += discount.get(v, more)
        p = {g: (v - discount.get(v, more) + free[g[:-1]] * p[g[1:]]) / total[g[:-1]] for g, v in c.items()}
    return p


def test_model_equals_its_definition_in_every_script(spark):
    rng = random.Random(8)
    texts = {"en": [prose(rng, 40) for _ in range(30)] + ["", "a"], "ru": ["".join(rng.choices("абвгд \n", k=200)) for _ in range(5)]}
    rows = [(k, t) for k, ts in texts.items() for t in ts] + [("en", None)]
    counts = count_grams(spark.createDataFrame(rows, "lang string, text string").repartition(3)).checkpoint()
    model = {r.hash: r.log_p for r in kneser_ney(counts).collect()}
    found = {(r.lang, r.gram): model[r.hash] for r in counts.collect()}
    number = lambda g: int.from_bytes(b"".join(c.encode("utf-16-be") for c in g), "big", signed=True)
    want = {(k, number(g)): np.log(p) for k, ts in texts.items() for g, p in slow_model(ts).items()}
    assert set(found) == set(want) and all(abs(found[g] - want[g]) < 1e-5 for g in want)


def test_grams_of_characters_beyond_the_first_plane():
    found, begin, end = grams(["a😀", "", "b"])
    assert (end - begin).tolist() == [3, 0, 1] and [hex(found[i]) for i in (0, 2, end[2] - 1)] == ["0x61", "0x61d83dde00", "0x62"]


def test_shuffled_letters_fall_outside_the_band_of_any_language(spark):
    rng = random.Random(10)
    cyrillic = "река камень дом сад зима лето утро вечер письмо бумага стол окно дверь улица слово время город".split()
    text = lambda words: " ".join(rng.choice(words) for _ in range(120))
    shuffled = lambda t: "".join(rng.sample(t, len(t)))
    rows = [(i, text(cyrillic), "ru") for i in range(60)] + [(100 + i, text(WORDS), f"l{i % 40}") for i in range(400)]
    rows += [(900, shuffled(text(cyrillic)), "ru"), (901, text(cyrillic), "l3"), (902, "река | " * 20 + "дом ### " * 30, "ru")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert not found[900].kept and sum(r.kept for r in found.values()) >= 0.98 * 460
    split = {r.doc_id: r for r in quality_rules(docs, range_entries=700).collect()}
    assert all(split[i].kept == r.kept and abs(split[i].log_perplexity - r.log_perplexity) < 1e-6 and split[i].sure_share == r.sure_share
               for i, r in found.items())


def test_rules_keep_prose_and_drop_junk(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 60 + i % 50), "en" if i % 9 else None) for i in range(300)]
    junk = ["".join(rng.choice("qxzjkvw#$%&") for _ in range(4)) for _ in range(80)]
    rows += [(900, " ".join(junk), "en"), (901, "stone " * 80, "en"), (902, None, "en"), (903, "", None), (904, "too short", "xx"), rows[3]]
    docs = spark.createDataFrame([(*r, "s", True) for r in rows], "doc_id long, text string, lang string, source string, kept boolean")
    found = quality_rules(docs).collect()
    verdict = {r.doc_id: r.kept for r in found}
    assert len(found) == len(rows) and not any(verdict[i] for i in range(900, 905))
    assert sum(verdict[i] for i in range(300)) >= 297
    left = drop_low_quality(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, k in verdict.items() if k}
    assert quality_rules(docs.limit(0)).count() == 0
    # Rows without an id, or with a shared one, are judged by their own texts.
    unnamed = docs.where("doc_id in (1, 901)").withColumn("doc_id", F.lit(None).cast("long")).unionByName(docs.withColumn("doc_id", F.lit(5).cast("long")))
    kept = drop_low_quality(unnamed)
    assert kept.where("doc_id is null").count() == 1 and abs(kept.count() - left.count() - 1) <= 3


def test_lines_on_many_pages_of_a_site_go(spark):
    rows = [(i, f"Menu | Home\nown line {i}\n \nshared by two {i // 2}", "a") for i in range(40)]
    rows += [(100 + i, "A whole page that was copied\nwith its second line", "a") for i in range(60)]  # one page, many copies
    rows += [(200 + i, f"Menu | Home\nother site {i}", None if i % 2 else "b") for i in range(6)]
    rows += [(300, None, "a"), (301, "", "a"), (302, " Menu | Home\t", "a")]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id long, text string, source string, n_dropped_lines int, site string")
    found = {r.doc_id: r for r in drop_boilerplate(docs).collect()}
    assert found[7].text == "own line 7\n \nshared by two 3" and found[7].n_dropped_lines == 1
    assert found[302].text == "" and found[300].text is None and found[301].text == ""
    same = [r for r in rows if r[0] >= 100 and r[0] != 302]
    assert len(found) == len(rows) and all(found[i].text == t and found[i].n_dropped_lines == 0 for i, t, _ in same)
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_repeated_lines_go_but_prose_of_near_copies_stays(spark):
    rng = random.Random(9)
    page = [prose(rng, 400) for _ in range(3)]
    rows = [(i, f"{prose(rng, 30)}\n{'Subscribe to our letter' if i < 12 else prose(rng, 5)}", "a") for i in range(300)]
    rows += [(1000 + i, "\n".join([*page, f"copy {i}"]), "a") for i in range(30)]  # near copies of one page
    rows += [(2000 + i, f"Menu | Home\n{prose(rng, 30)}", "small") for i in range(6)]
    found = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {i for i, r in found.items() if r.n_dropped_lines} == {*range(12), *range(2000, 2006)}
    assert not any("Subscribe" in r.text or "Menu" in r.text for r in found.values())


def test_small_sources_are_read_more_often(spark):
    rows = [(i, "word " * 10, "big") for i in range(4000)] + [(5000 + i, "word " * 10, "small") for i in range(1000)]
    rows += [(9000 + i, "word " * 10, None) for i in range(2000)] + [(9999, None, "big")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, position string")
    mixed = mix_sources(docs, max_epochs=2.0).collect()
    reads = Counter(r.source for r in mixed)
    assert reads["big"] == 4001 and abs(reads["small"] - 2000) <= 20 and abs(reads[None] - 2000 * 2 ** 0.5) <= 20
    assert {r.doc_id for r in mixed} == {r[0] for r in rows} and all(0 <= r.position <= 1 for r in mixed)
    early = Counter(r.source for r in mixed if r.position < 0.25)
    assert all(abs(early[s] / reads[s] - 0.25) < 0.03 for s in reads)
    even = Counter(r.source for r in mix_sources(docs.where("source is not null"), max_epochs=None, entropy=0.6931).collect())
    assert abs(even["small"] - 4000) <= 80
    assert mix_sources(docs.limit(0)).count() == 0
