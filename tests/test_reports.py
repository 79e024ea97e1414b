"""Reports over time and spellings, checked against plain Python over the parsed tables."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from curul.plans import jobs


def day(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", (text or "").strip())
    try:
        return date(int(m[3]), int(m[2]), int(m[1])) if m else None
    except ValueError:
        return None


def test_every_raw_row_is_either_clean_or_quarantined(spark, data_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.quarantine_split(spark, data_dir).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in jobs.validate_raw(spark, data_dir).select("run_ts", "term", "failed_checks").collect():
        want[r[0], r[1]][bool(r[2])] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_features_from_pages_equal_those_of_the_extracted_profiles(spark, data_dir):
    from curul.functions.vocab import vocabularies_from_dir
    from curul.plans.features import build_features

    vocab = vocabularies_from_dir(spark, data_dir)
    profiles = jobs.profiles_from_pages(spark, data_dir)
    raw = profiles.withColumn("term", vocab.term_name_by_num[F.col("legislatura_num").cast("int")])
    want = build_features(raw, vocab).select(*jobs.FEATURE_SUMMARY_COLUMNS)
    assert Counter(map(tuple, jobs.features_from_pages(spark, data_dir).collect())) == Counter(map(tuple, want.collect()))
