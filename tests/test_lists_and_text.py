"""Edge cases of text clean-up, lenient list parsing, overflow trimming and person ids."""

import json

import pytest
from pyspark.sql import functions as F

from curul.functions.lists import is_list_cell_usable, parse_list, research_block, trim_overflow, valid_texts
from curul.functions.text import fold_for_id, null_tokens, squash, strip, word_count
from curul.plans.features import person_id


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_strip_removes_unicode_whitespace(spark):
    assert one(spark, strip(F.col("v")), "\t  Ana  \n") == "Ana"
    assert one(spark, squash(F.col("v")), " a \t  b  ") == "a b"


def test_null_tokens_are_whole_cell(spark):
    assert one(spark, null_tokens(F.col("v")), "N/A") is None
    assert one(spark, null_tokens(F.col("v")), "") is None
    assert one(spark, null_tokens(F.col("v")), " N/A") == " N/A"


@pytest.mark.parametrize("cell", [None, "", "   ", "[{", '{"a": "1"}', "null", "[{'a': '1'}]",
                                  '[{"a": "1"}] trailing', '[1, {"a": "b"}]', "[null]", '["x"]'])
def test_unusable_cells_give_empty_list(spark, cell):
    assert one(spark, parse_list(F.col("v")), cell) == []


def test_values_in_records(spark):
    got = one(spark, parse_list(F.col("v")), '[{"a": "x", "b": null, "c": 5}]')
    assert got == [{"a": "x", "b": "", "c": "5"}]


def _career(*entries):
    return json.dumps([{"Del año": d, "Al año": "", "Experiencia": e} for d, e in entries], ensure_ascii=False)


def test_trim_keeps_entries_before_first_sentinel(spark):
    a = _career(("2010", "a"), ("TRAYECTORIA POLÍTICA", ""), ("2011", "b"))
    got = one(spark, F.transform(trim_overflow(parse_list(F.col("v"))), lambda e: e["Experiencia"]), a)
    assert got == ["a"]
    b = _career(("  TRAYECTORIA POLÍTICA ", ""), ("2011", "b"))
    assert one(spark, F.size(trim_overflow(parse_list(F.col("v")))), b) == 0
    c = _career(("2010", "a"), ("2011", "b"))
    assert one(spark, F.size(trim_overflow(parse_list(F.col("v")))), c) == 2
    # A title-case header is not a sentinel (case matters), so nothing is trimmed.
    d = _career(("2010", "a"), ("Trayectoria Política", ""), ("2011", "b"))
    assert one(spark, F.size(trim_overflow(parse_list(F.col("v")))), d) == 3


def test_trim_is_idempotent(spark):
    a = _career(("2010", "a"), ("OTROS RUBROS", ""), ("2011", "b"), ("TRAYECTORIA LEGISLATIVA", ""))
    once = trim_overflow(parse_list(F.col("v")))
    # Maps are not comparable in Spark, so compare the JSON text of both lists.
    assert one(spark, F.to_json(trim_overflow(once)) == F.to_json(once), a) is True


def test_research_blocks_are_concatenated(spark):
    a = _career(("1", "a"), ("INVESTIGACIÓN Y DOCENCIA", ""), ("2", "b"), ("OTROS RUBROS", ""),
                ("3", "c"), ("INVESTIGACIÓN Y DOCENCIA", ""), ("4", "d"))
    got = one(spark, F.transform(research_block(parse_list(F.col("v"))), lambda e: e["Experiencia"]), a)
    assert got == ["b", "d"]


def test_valid_texts_drop_header_like_entries(spark):
    a = _career(("Trayectoria política", ""), ("2011", "  b "), ("2012", "   "))
    assert one(spark, valid_texts(trim_overflow(parse_list(F.col("v")))), a) == ["b"]


def test_missing_keys_count_as_blank(spark):
    a = json.dumps([{"Experiencia": "x"}, {"Del año": "OTROS RUBROS"}, {"Del año": "2"}])
    assert one(spark, valid_texts(trim_overflow(parse_list(F.col("v")))), a) == ["x"]


@pytest.mark.parametrize("name,birth,expected", [
    ("Ana María Núñez", "05/03/1970", "93e9f442b918"),
    ("ANA MARIA NUNEZ", "05/03/1970", "93e9f442b918"),
    ("Ana María Núñez", "5/3/1970", "58f3db6e546f"),
    ("Ana-María Núñez", "05/03/1970", "a0500ae7c6ac"),
    ("Ana María Núñez", "", None),
    ("", "05/03/1970", None),
])
def test_person_id(spark, name, birth, expected):
    got = spark.createDataFrame([(name, birth)], "n string, b string").select(
        person_id(F.col("n"), F.col("b")).alias("o")).first()["o"]
    assert got == expected


def test_fold_matches_unicode_decomposition(spark):
    import re
    import unicodedata

    # Made-up names mixing accents, other scripts, tabs and no-break spaces.
    names = ["Ñandú  Öztürk", "José\tÁlvarez", "Łukasz Żółć", "Ærø Þór", "Zoë O'Neil", "İlker Ǆ"]

    def py(s):
        s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn")
        return re.sub(r"\s+", " ", re.sub(r"[^a-z0-9 ]", "", s.lower())).strip()

    got = [r["o"] for r in spark.createDataFrame([(n,) for n in names], "v string")
           .select(fold_for_id(F.col("v")).alias("o")).collect()]
    assert got == [py(n) for n in names]


def test_word_count(spark):
    assert one(spark, word_count(F.col("v")), " uno\tdos tres ") == 3
    assert one(spark, word_count(F.col("v")), None) == 0


@pytest.mark.parametrize("cell", ["[]]", '[{"a": "1"}]]', '[{"a": "1"}] x]', "[{'a': '1'}]", "[1]", '[{"a": "1"}, null]'])
def test_cells_that_are_not_one_array_of_objects_are_unusable(spark, cell):
    assert one(spark, parse_list(F.col("v")), cell) == []
    assert one(spark, is_list_cell_usable(F.col("v")), cell) is False


def test_trailing_whitespace_after_the_array_is_allowed(spark):
    assert one(spark, F.size(parse_list(F.col("v"))), '[{"a": "1"}]  \n') == 1


@pytest.mark.parametrize("cell", ['[{"a": NaN}]', '[{"a":"b"}], "w": [1]', '[{"a":"b"}], "w": [{"a":"b"}]'])
def test_cells_that_only_a_lenient_reader_accepts_are_unusable(spark, cell):
    assert one(spark, parse_list("v"), cell) == []
