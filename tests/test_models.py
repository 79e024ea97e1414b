"""Learned jobs: the study-area suggester and the leadership classifier."""

from pyspark.sql import functions as F

from curul.functions.text import fold_for_id
from curul.operators.models import fit_area_model, held_out_auc, leadership_scores, predict_areas
from curul.plans import jobs
from curul.session import checkpoint_dir
from curul.sources.tables import read_table


def test_folded_variants_of_covered_labels_take_their_area(spark, data_dir):
    vocab = {r["label"]: r["area"] for r in read_table(spark, data_dir, "study_fields").collect()}
    fold = {r["label"]: r["k"] for r in read_table(spark, data_dir, "study_fields")
            .select("label", fold_for_id(F.col("label")).alias("k")).collect()}
    by_key = {}
    for label, k in fold.items():
        by_key.setdefault(k, set()).add(vocab[label])
    out = jobs.study_area_suggester(spark, data_dir).collect()
    assert out
    matched = 0
    for r in out:
        k = spark.range(1).select(fold_for_id(F.lit(r["value"])).alias("k")).first()["k"]
        if k in by_key and len(by_key[k]) == 1:
            matched += 1
            assert r["method"] == "folded_match" and r["suggested_area"] == next(iter(by_key[k]))
        elif k not in by_key:
            assert r["method"] == "word_model"
    assert matched > 0


def test_word_model_beats_the_majority_area_on_held_out_labels(spark, data_dir):
    vocab = read_table(spark, data_dir, "study_fields")
    held = F.abs(F.xxhash64("label")) % 4 == 0
    model = fit_area_model(vocab.where(~held))
    test = vocab.where(held).select(F.col("label").alias("value"), "area")
    scored = predict_areas(model, test).collect()
    accuracy = sum(r["suggested_area"] == r["area"] for r in scored) / len(scored)
    counts = vocab.where(~held).groupBy("area").count().collect()
    majority = max(counts, key=lambda r: r["count"])["area"]
    baseline = sum(r["area"] == majority for r in scored) / len(scored)
    assert accuracy > baseline


def test_leadership_scores_cover_every_profile(spark, data_dir):
    scores = jobs.leadership_classifier(spark, data_dir)
    n = jobs.feature_table(spark, data_dir).count()
    assert scores.count() == n
    assert scores.where((F.col("p_leader") < 0) | (F.col("p_leader") > 1)).count() == 0
    assert 0 < scores.where("is_held_out").count() < n


def test_leadership_scores_learn_a_planted_signal(spark, sf01):
    checkpoint_dir(spark)
    signal = F.col("n_trayectoria_admin") + 2 * F.col("fue_director") + F.pmod(F.xxhash64("referencia"), F.lit(3)) > 5
    features = jobs.feature_table(spark, sf01).checkpoint().withColumn("lider_comision", signal.cast("int"))
    assert held_out_auc(leadership_scores(features)) > 0.85
