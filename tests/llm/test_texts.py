"""Pseudonyms, licence notices and quotations; all names, numbers and messages are made up."""

import random
import re

from curul.llm.licences import licence_notices
from curul.llm.pseudonyms import pseudonymise
from curul.llm.threads import link_quotations


def luhn(digits):
    double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in double) % 10 == 0


def test_personal_values_keep_their_form_and_links(spark):
    texts = ["Call +1 (867) 555-2364, (212) 555-0101 or card 4734634037854495.", "card 4734 6340 3785 4495; not 4734634037854496",
             "from 27.64.135.48, v1.2.3.4.5, 300.1.1.1", "born 03.04.1985 = 1985-04-03, never 31/02/2001", "number 123-45-6789 000-12-3456",
             "Ana.B-4@mail7.example.com and ana.b-4@mail7.example.com!", None, "", "plain words, 2004"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_replaced string")
    found = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    assert [found[i].n_replaced for i in range(9)] == [3, 1, 1, 2, 1, 2, 0, 0, 0]
    for i, text in enumerate(texts):
        assert re.sub("[a-z0-9]", "x", found[i].text.lower()) == re.sub("[a-z0-9]", "x", text.lower()) if i not in (2, 6) else True
    card = re.search(r"\d{16}", found[0].text)[0]
    assert card != "4734634037854495" and luhn(card) and re.sub(" ", "", found[1].text).startswith("card" + card)
    assert "4734634037854496" in found[1].text and "v1.2.3.4.5, 300.1.1.1" in found[2].text and "27.64.135.48" not in found[2].text
    day, month, year, again = re.match(r"born (\d\d)\.(\d\d)\.(\d{4}) = ([\d-]+), never 31/02/2001", found[3].text).groups()
    assert again == f"{year}-{month}-{day}" != "1985-04-03"
    first, second = re.findall(r"\S+@mail7\.example\.com", found[5].text)
    assert first == second != "ana.b-4@mail7.example.com"
    assert found[6].text is None and found[8].text == texts[8]
    assert pseudonymise(docs, "other").where("doc_id = 0").first().text != found[0].text


def test_accounts_and_phone_numbers_of_any_grouping(spark):
    # Made-up numbers and the registry's sample accounts.
    values = ["+33 1 23 45 67 89", "+34 612 34 56 78", "06 12 34 56 78", "030/1234567", "+4915123456789", "+44 (0)20 7946 0958",
              "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NL91 ABNA 0417 1643 00"]
    kept = ["DE88 3704 0044 0532 0130 00", "0.12345678", "0123", "000-12-3456"]
    rows = [(i, f"see {v} OK 2024") for i, v in enumerate(values + kept)] + [(99, "DE89370400440532013000")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert [found[i].n_replaced for i in range(len(rows) - 1)] == [1] * len(values) + [0] * len(kept)
    for i, value in enumerate(values):
        assert value not in found[i].text and re.sub(r"\d", "0", found[i].text) == re.sub(r"\d", "0", rows[i][1])
        assert found[i].text.endswith(" OK 2024")
    for i in (6, 7, 8):
        account = found[i].text[4:-8].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert found[99].text == found[6].text[4:-8].replace(" ", "")


def test_no_two_values_share_a_pseudonym(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "concat('10.0.', id div 256, '.', id % 256, ' ', date_add(date'1990-01-01', cast(id as int))) as text")
    found = [r.text.split(" ") for r in pseudonymise(rows, "key").collect()]
    assert len({a for a, _ in found}) == len({d for _, d in found}) == 3000


def test_notices_are_found_among_prose(spark):
    rng = random.Random(8)
    words = "water river stone house garden winter summer morning evening letter general public table window version work under".split()
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    notices = {3: ("Licensed under the Apache License, Version 2.0.", "apache", "Apache-2.0"),
               50: ("This work is licensed under the GNU General Public License, version 3.", "gpl", "GPL-3.0"),
               77: ("Licensed under CC BY-NC 4.0.", "creative commons", "CC-BY-NC-4.0")}
    rows = [(i, prose(150) + "\n" + (notices[i][0] if i in notices else prose(12)), "x") for i in range(120)]
    rows += [(200, prose(3000) + " licensed under the mit license " + prose(500), "x"), (201, None, "x"), (202, "", "x"), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    found = {r.doc_id: (r.paragraph, r.family, r.licence) for r in licence_notices(docs).collect()}
    assert found == {i: (1, f, n) for i, (_, f, n) in notices.items()} | {200: (0, "permissive", "MIT")}
    assert licence_notices(docs.limit(0)).count() == 0


def test_wrapped_related_and_unknown_licences(spark):
    rng = random.Random(12)
    prose = lambda n: " ".join(rng.choice("river stone house garden winter letter paper table window door".split()) for _ in range(n)) + "."
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n\nNext.")
    notices = [(header, "gpl", "GPL-3.0"), ("You may use it under the terms of the GNU Lesser General Public License.", "gpl", "LGPL"),
               ("All rights reserved.", "reserved rights", "All rights reserved"), ("Released under the MIT License.", "permissive", "MIT"),
               ("This program and the accompanying materials are made available under the terms of the Eclipse Public License.", "unknown", None)]
    rows = [(i, prose(60) + "\n" + prose(12)) for i in range(150)] + [(1000 + i, t) for i, (t, _, _) in enumerate(notices)]
    found = {r.doc_id: (r.paragraph, r.family, r.licence) for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1000 + i: (0, family, licence) for i, (_, family, licence) in enumerate(notices)}


def test_quotations_rebuild_conversations(spark):
    rows = [(1, "Shall we meet at the river on Friday?\nBring the letters."), (2, "Hello"), (3, "Hello"),
            (4, "Yes, at noon.\nOn Friday, Ana wrote:\n> Shall we meet at the river  on Friday?\n> Bring the letters."),
            (5, "> > Shall we meet at the river on Friday?\n> > Bring the letters.\n>Yes, at noon.\n\nGood."),
            (6, "Only the second line\n> Bring the letters.\n> Shall we meet at the river on Friday?"),
            (7, "> Nobody said this before, as far as we know\nno?"), (8, None), (9, ""), (10, "> Hello\nhi"), (10, "> Hello\nhi")]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: None, 3: None, 4: 1, 5: 4, 6: 1, 7: None, 8: None, 9: None, 10: 3}
    assert {i for i, r in found.items() if r.conversation_id == 1} == {1, 4, 5, 6}
    assert found[4].text == "Yes, at noon." and found[5].text == "Good." and found[8].text is None and found[7].text == "no?"
    assert link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_answers_to_equal_messages_stay_in_their_conversations(spark):
    # Made-up mail: every conversation starts with the same greeting.
    rows = [(i, "Good morning, how are you?" if i % 2 == 0 else f"> Good morning, how are you?\nFine, number {i}") for i in range(400)]
    found = link_quotations(spark.createDataFrame(rows, "message_id long, text string").repartition(5)).collect()
    assert {r.message_id: r.parent_id for r in found} == {i: i - 1 if i % 2 else None for i in range(400)}
    assert all(r.conversation_id == r.message_id // 2 * 2 for r in found)


def test_ranges_hand_on_the_latest_original(spark):
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Made-up mail: one greeting, answered by all others.
        rows = [(i, "Good morning, how are you?" if i in (0, 7) else f"> Good morning, how are you?\nFine, number {i}") for i in range(300)]
        found = link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)
    assert {r.message_id: r.parent_id for r in found} == {i: None if i in (0, 7) else 0 if i < 7 else 7 for i in range(300)}


def test_only_lines_before_a_quotation_announce_it(spark):
    # Made-up mail.
    rows = [(1, "El plan es:\nsalir temprano"), (2, "Yes.\nOn Monday, Ana wrote:\n\n> El plan es:\n> salir temprano"),
            (3, "Good.\n> Yes.\n> On Monday, Ana wrote:\n>> El plan es:\n>> salir temprano\nOn the agenda today:\nrest")]
    found = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert [found[i].text for i in (1, 2, 3)] == ["El plan es:\nsalir temprano", "Yes.", "Good.\nOn the agenda today:\nrest"]
    assert [found[i].parent_id for i in (1, 2, 3)] == [None, 1, 2]
