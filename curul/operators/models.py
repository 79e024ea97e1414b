"""Models trained on the feature table with Spark ML.

* ``leadership_scores`` learns committee leadership from a deputy's background (education,
  career, prior office, age, youth and academic flags; never the committee columns
  themselves) with a logistic regression, and scores every profile.
* ``suggest_study_areas`` learns study areas from the words of the labels the vocabulary
  covers (naive Bayes over word counts) and suggests one for each unmapped field of study.

Rows are split into training and held-out parts by a hash of their key, so the split is the
same on every run and on every cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curul.functions.text import fold_for_id
from curul.session import checkpoint_dir

BACKGROUND_FEATURES = [
    "grado_estudios_ord", "mayoria_relativa", "tiene_suplente", "fue_diputado_local",
    "fue_diputado_federal", "fue_senador", "n_cargos_legislativos_prev", "n_trayectoria_admin",
    "fue_presidente_mun", "fue_presidente_org", "fue_director_general", "fue_secretario_cargo",
    "fue_subsecretario", "fue_director", "fue_coordinador", "fue_delegado", "fue_asesor",
    "fue_regidor", "fue_sindico", "admin_en_partido", "admin_en_sindicato", "admin_en_universidad",
    "admin_en_gobierno_fed", "admin_en_gobierno_est", "admin_en_gobierno_mun", "nivel_cargo_max",
    "tiene_exp_juvenil", "nivel_liderazgo_juvenil", "tiene_posgrado", "tiene_doctorado",
    "univ_publica", "univ_privada", "univ_extranjera", "n_trayectoria_legislativa",
    "n_trayectoria_politica", "n_trayectoria_empresarial", "n_investigacion_docencia",
    "n_organos_gobierno",
]


def _held_out(key, share: float) -> F.Column:
    return (F.abs(F.xxhash64(key)) % 1000) < int(share * 1000)


def leadership_scores(features: DataFrame, label: str = "lider_comision", held_out: float = 0.2,
                      max_iter: int = 50, reg: float = 0.01) -> DataFrame:
    """Train on the non-held-out rows and score every row with P(leader).

    Training reads the rows many times, so their features are worked out once and kept. Without rows to
    train on there are no predictions.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    checkpoint_dir(features.sparkSession)
    age = F.coalesce(F.col("edad_al_tomar_cargo"), F.lit(0)).cast("double")
    data = features.select(
        "legislatura_num", "referencia", "partido", "area_formacion",
        *[F.col(c).cast("double").alias(c) for c in BACKGROUND_FEATURES],
        age.alias("edad"), F.col("edad_al_tomar_cargo").isNull().cast("double").alias("edad_missing"),
        F.col(label).cast("double").alias("label"),
        _held_out(F.struct("legislatura_num", "referencia", "nombre"), held_out).alias("is_held_out")).checkpoint()
    if data.where(~F.col("is_held_out")).limit(1).count() == 0:  # nothing to learn from
        return data.select("legislatura_num", "referencia", F.col("label").cast("int").alias(label), F.lit(None).cast("double").alias("p_leader"),
                           F.lit(None).cast("int").alias("predicted"), "is_held_out")
    stages = [
        StringIndexer(inputCols=["partido", "area_formacion"], outputCols=["partido_ix", "area_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["partido_ix", "area_ix"], outputCols=["partido_oh", "area_oh"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=BACKGROUND_FEATURES + ["edad", "edad_missing", "partido_oh", "area_oh"],
                        outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg, probabilityCol="probability"),
    ]
    model = Pipeline(stages=stages).fit(data.where(~F.col("is_held_out")))
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return scored.select("legislatura_num", "referencia", F.col("label").cast("int").alias(label),
                         vector_to_array("probability")[1].alias("p_leader"),
                         F.col("prediction").cast("int").alias("predicted"), "is_held_out")


def held_out_auc(scores: DataFrame, label: str = "lider_comision") -> float:
    """Area under the ROC curve on the held-out rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    test = scores.where("is_held_out").select(F.col(label).cast("double").alias("label"),
                                              F.col("p_leader").alias("rawPrediction"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)


def _words(c):
    return F.filter(F.split(fold_for_id(c), " "), lambda w: F.length(w) > 2)


def fit_area_model(vocabulary: DataFrame, smoothing: float = 1.0):
    """Naive Bayes over the accent-folded words of vocabulary labels, predicting their area."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer

    train = vocabulary.select(_words(F.col("label")).alias("words"), F.col("area"))
    indexer = StringIndexer(inputCol="area", outputCol="label").fit(train)
    return Pipeline(stages=[
        indexer,
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="suggested_area", labels=indexer.labels),
    ]).fit(train)


def predict_areas(model, values: DataFrame, column: str = "value") -> DataFrame:
    """``values`` with ``suggested_area`` and the model's ``confidence`` added."""
    from pyspark.ml.functions import vector_to_array

    scored = values.withColumn("words", _words(F.col(column)))
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    return scored.select(*values.columns, "suggested_area",
                         F.array_max(vector_to_array("probability")).alias("confidence"),
                         (F.size("words") > 0).alias("has_words"))


def suggest_study_areas(vocabulary: DataFrame, unmapped: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Suggested area for each unmapped field of study, with how it was found and a confidence.

    ``vocabulary`` has ``label`` and ``area``; ``unmapped`` has ``value`` and ``n_rows``.
    A value equal to a covered label once case and accents are folded ('odontología' for
    'Odontología') takes that label's area (the most common one when folded labels disagree),
    with confidence 1. Other values get the area a naive Bayes model over the labels' words
    predicts. The vocabulary is joined, not broadcast, so its size is not bounded here.
    """
    from pyspark.sql import Window

    folded = vocabulary.select(fold_for_id(F.col("label")).alias("key"), "area").where(F.col("key") != "")
    by_key = (folded.groupBy("key", "area").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("r", F.row_number().over(Window.partitionBy("key").orderBy(F.col("n").desc(), "area")))
              .where(F.col("r") == 1).select("key", F.col("area").alias("matched_area")))
    keyed = unmapped.select("value", "n_rows", fold_for_id(F.col("value")).alias("key"))
    matched = keyed.join(by_key, "key", "left")
    predicted = predict_areas(fit_area_model(vocabulary, smoothing), matched.select("value", "n_rows", "matched_area"))
    exact = F.col("matched_area").isNotNull()
    return predicted.select(
        "value", "n_rows",
        F.coalesce("matched_area", "suggested_area").alias("suggested_area"),
        F.when(exact, F.lit("folded_match")).otherwise(F.lit("word_model")).alias("method"),
        F.when(exact, F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        "has_words")
