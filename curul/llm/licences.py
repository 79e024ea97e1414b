"""Licence notices in documents: a trained paragraph classifier, confirmed by notice templates.

A multinomial logistic regression over hashed words and word pairs assigns a paragraph to a family
of licences, to unknown licences or to none. It learns from the templates below, whole and in part, alone
and inside prose of the corpus, against paragraphs of the corpus without a notice. Its probabilities are
calibrated on examples that it didn't learn from. A paragraph counts as a notice of a family if that is
likelier than not and a template confirms it, and as one of an unknown licence if it is almost surely a
notice but no template fits.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curul.session import checkpoint_dir

#: Licence families, their licences, and the words by which published notices name them.
NOTICES = {
    "apache": {
        "Apache-2.0": ["licensed under the apache license version 2.0",
                       "you may not use this file except in compliance with the license you may obtain a copy of the license at",
                       "distributed on an as is basis without warranties or conditions of any kind either express or implied"],
    },
    "gpl": {
        "GPL-3.0": ["licensed under the gnu general public license version 3",
                    "gnu general public license as published by the free software foundation either version 3 of the license"],
        "GPL-2.0": ["licensed under the gnu general public license version 2",
                    "gnu general public license as published by the free software foundation either version 2 of the license"],
        "GPL": ["under the terms of the gnu general public license", "licensed under the gnu general public license"],
        "LGPL": ["under the terms of the gnu lesser general public license"],
        "AGPL-3.0": ["under the terms of the gnu affero general public license"],
    },
    "creative commons": {
        "CC-BY-NC-4.0": ["licensed under cc by nc 4.0", "creative commons attribution noncommercial 4.0 international license"],
        "CC-BY-SA-4.0": ["licensed under cc by sa 4.0", "creative commons attribution sharealike 4.0 international license"],
        "CC-BY-4.0": ["licensed under cc by 4.0", "creative commons attribution 4.0 international license"],
        "CC0-1.0": ["released under cc0 1.0 universal public domain dedication"],
    },
    "permissive": {
        "MIT": ["licensed under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software"],
        "BSD-3-Clause": ["licensed under the bsd license",
                         "redistribution and use in source and binary forms with or without modification are permitted provided that"],
    },
    "mozilla": {"MPL-2.0": ["subject to the terms of the mozilla public license v. 2.0", "licensed under the mozilla public license version 2.0"]},
    "reserved rights": {"All rights reserved": ["all rights reserved", "may not be reproduced or distributed without prior written permission"]},
}
#: Words without which a notice isn't that of a licence, where those of related licences are much alike.
TELLING = {"GPL-3.0": "3", "GPL-2.0": "2", "LGPL": "lesser", "AGPL-3.0": "affero"}
#: Notices of further licences, from which the class of unknown ones is learnt.
OTHER_NOTICES = [
    "this program and the accompanying materials are made available under the terms of the eclipse public license",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "this is free and unencumbered software released into the public domain",
    "licensed under the european union public licence", "distributed under the boost software license",
    "this software is provided under the terms of the license agreement", "use of this source code is governed by a license",
    "licensed under the terms of the artistic license", "subject to the terms and conditions of the license",
]
OTHER = "unknown"
FAMILIES = [None, *NOTICES, OTHER]

#: Words of a paragraph scored together; longer ones are scored in stretches that overlap.
STRETCH = 100
OVERLAP = 30
#: Documents that paragraphs without a notice are taken from, to train on.
TRAINING_DOCS = 400
FEATURES = 1 << 15
#: A wrapped line: of ordinary width, ending inside a sentence, and followed by one that isn't blank.
WRAPPED = r"(?m)^([^\n]{0,119}[^.!?:;\s])[ \t\r]*\n(?![ \t\r#*/;-]*(?:\n|\z))"


def _words(text: Column) -> Column:
    """Lower-case words; a full stop stays inside one, as in version numbers."""
    return F.array_remove(F.split(F.lower(text), r"(?:[^\p{L}\p{N}.]|\.(?![\p{L}\p{N}]))+"), "")


def _grams(words: Column, n: int) -> Column:
    return F.when(F.size(words) >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1))), lambda i: F.array_join(F.slice(words, i, n), " "))).otherwise(F.array().cast("array<string>"))


def stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 0), ``first_word`` and ``words`` of all paragraphs.

    Wrapped lines are joined, so a notice is read as a whole.
    """
    whole = F.regexp_replace("text", WRAPPED, "$1 ")
    lines = docs.select("doc_id", F.posexplode(F.split(whole, "\n")).alias("paragraph", "line"))
    words = lines.select("doc_id", "paragraph", _words(F.col("line")).alias("all"))
    step = STRETCH - OVERLAP
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - OVERLAP - 1, F.lit(0)), F.lit(step))
    return (words.select("doc_id", "paragraph", "all", F.explode(starts).alias("first_word"))
            .select("doc_id", "paragraph", "first_word", F.slice("all", F.col("first_word") + 1, STRETCH).alias("words")))


def _features(df: DataFrame) -> DataFrame:
    """``df`` with ``terms``: words and pairs of neighbours."""
    pairs = F.zip_with("words", F.slice("words", 2, STRETCH), lambda a, b: F.concat(a, F.lit(" "), b))  # the last is null
    return df.withColumn("terms", F.concat("words", F.slice(pairs, 1, F.greatest(F.size("words") - 1, F.lit(0)))))


def training_examples(docs: DataFrame) -> DataFrame:
    """``words`` and ``label``, the place in ``FAMILIES``: parts of notices, bare and in prose, and prose alone."""
    spark = docs.sparkSession
    every = [(FAMILIES.index(f), n) for f, kinds in NOTICES.items() for texts in kinds.values() for n in texts]
    every += [(FAMILIES.index(OTHER), n) for n in OTHER_NOTICES]
    notices = spark.createDataFrame(every, "label int, notice string").select("label", F.split("notice", " ").alias("notice"))
    size = F.size("notice")
    whole = notices.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(3)))).select("label", F.slice(
        "notice", F.when(F.col("part") == 1, 1 + size / 4).otherwise(1).cast("int"),
        F.when(F.col("part") == 0, size).otherwise(F.greatest(size * 3 / 4, F.lit(5))).cast("int")).alias("notice"))
    # The bound on documents is that of a training sample; every document is scored.
    some = docs.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    known = F.array(*map(F.lit, sorted({t for _, n in every for t in _triples(n)})))
    prose = (stretches(some).where(~F.arrays_overlap(_grams(F.col("words"), 3), known))
             .select("words", F.pmod(F.xxhash64("words"), F.lit(40)).alias("deal")).checkpoint())
    inside = (whole.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(3))))
              .join(F.broadcast(prose.where("deal < 4").withColumn("nth", F.expr("pmod(xxhash64(words, 1), 50)")).where("nth < 8")), "deal")
              .select(F.concat(F.slice("words", 1, 30), "notice", F.slice("words", 31, 30)).alias("words"), "label"))
    return (whole.select(F.col("notice").alias("words"), "label").unionByName(inside)
            .unionByName(prose.select("words", F.lit(0).alias("label"))))


def fit_classifier(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the temperature that calibrates its probabilities on held-out examples."""
    hashed = HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True)
    examples = _features(training_examples(docs)).withColumn("fold", F.pmod(F.xxhash64("words", "label"), F.lit(5))).checkpoint()
    model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60).fit(hashed.transform(examples.where("fold > 0")))
    held = (model.transform(hashed.transform(examples.where("fold = 0")))
            .select("label", vector_to_array("rawPrediction").alias("raw")).where("label < size(raw)"))
    grid = [0.25 * 1.3 ** i for i in range(16)]
    loss = held.agg(*(F.avg(-F.log(F.greatest(_probability(F.col("raw"), t, F.col("label")), F.lit(1e-12)))) for t in grid)).first()
    return PipelineModel([hashed, model]), min(zip(loss, grid), key=lambda x: (x[0] is None, x[0]))[1]


def _probability(raw: Column, temperature: float, label: Column) -> Column:
    """Softmax of raw scores over a temperature, for one label."""
    top = F.array_max(raw)
    return (F.exp((F.get(raw, label) - top) / temperature)
            / F.aggregate(raw, F.lit(0.0), lambda s, x: s + F.exp((x - top) / temperature)))


def licence_notices(docs: DataFrame, least_probability: float = 0.5, least_match: float = 0.6, least_unknown: float = 0.9) -> DataFrame:
    """One row per notice found: ``doc_id``, ``paragraph``, ``family``, ``licence``, ``probability``, ``match``.

    ``paragraph`` counts the text's lines from 0, wrapped ones being one. ``probability`` is that of any
    notice, and ``match`` the share of the template's word triples found in the paragraph. Where a family is
    likely but no template reaches ``least_match``, or the licence is none of the known ones, the ``family``
    is "unknown", without a licence, if the probability is ``least_unknown`` or more.

    Null and empty texts hold no notice; a repeated row counts once; an empty table gives an empty one; other
    columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    if docs.where("text is not null").limit(1).count() == 0:
        return docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, paragraph int, "
                                                     "family string, licence string, probability double, match double")
    model, temperature = fit_classifier(docs)
    scored = model.transform(_features(stretches(docs))).select(
        "doc_id", "paragraph", "words", F.col("prediction").cast("int").alias("label"), vector_to_array("rawPrediction").alias("raw"))
    # Stored, so that what follows doesn't score each paragraph again for every use of its scores.
    likely = (scored.where("label > 0").checkpoint().withColumn("probability", 1 - _probability(F.col("raw"), temperature, F.lit(0)))
              .where(F.col("probability") >= least_probability).withColumn("seen", _grams(F.col("words"), 3)))
    templates = F.array(*(F.struct(F.lit(f).alias("family"), F.lit(licence).alias("licence"), F.lit(TELLING.get(licence)).alias("telling"),
                                   F.array(*map(F.lit, _triples(notice))).alias("triples"))
                          for f, kinds in NOTICES.items() for licence, texts in kinds.items() for notice in texts))
    fitting = F.filter(templates, lambda t: t["telling"].isNull() | F.array_contains("words", t["telling"]))
    best = F.array_max(F.transform(fitting, lambda t: F.struct(
        (F.size(F.array_intersect(t["triples"], F.col("seen"))) / F.size(t["triples"])).alias("match"),
        F.size(t["triples"]).alias("length"), t["family"].alias("family"), t["licence"].alias("licence"))))
    confirmed = F.col("best.match") >= least_match
    found = (likely.withColumn("best", best).where(confirmed | (F.col("probability") >= least_unknown))
             .select("doc_id", "paragraph", "probability", F.when(confirmed, F.col("best")).alias("best")))
    # A notice where two stretches overlap is found twice, and a part of it may not be confirmed.
    family = F.coalesce("best.family", F.lit(OTHER))
    top = (found.groupBy("doc_id", "paragraph", family.alias("family")).agg(F.max(F.struct("best", "probability")).alias("top"))
           .groupBy("doc_id", "paragraph").agg(F.collect_list(F.struct("family", "top")).alias("all")))  # a row per family at most
    known = F.filter("all", lambda x: x["family"] != OTHER)
    return (top.select("doc_id", "paragraph", F.explode(F.when(F.size(known) > 0, known).otherwise(F.col("all"))).alias("x"))
            .select("doc_id", "paragraph", "x.family", F.col("x.top.best.licence").alias("licence"), "x.top.probability", F.col("x.top.best.match").alias("match")))


def _triples(notice: str) -> list[str]:
    words = notice.split(" ")
    return [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
