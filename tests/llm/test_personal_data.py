"""Personal data against the plain patterns and planted disguises; all identifiers are made up."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from opsight.llm.personal_data import (
    KINDS,
    document_personal_data,
    find_personal_data,
    mask_personal_data,
    scan_personal_data,
)

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def by_patterns(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in PATTERNS.items()
            for m in re.finditer(pattern, text) if valid(m[0])]


def in_the_open(text):
    return [(KINDS[s.kind], s.start, s.end) for s in find_personal_data(text) if not s.disguised]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+", "1", "25", "256", "007", "(", ")", "é", "\n", "٣", "４",
                                 "4845168114407329", "1.2.3.4", "x@y.z", "one two six", " dot ", " [at] "]), max_size=25))
def test_open_identifiers_are_those_of_the_patterns(parts):
    text = "".join(parts)
    assert in_the_open(text) == by_patterns(text)


@pytest.mark.parametrize(("text", "kind", "value"), [
    ("write to jane.roe [at] example [dot] com now", "email", "jane.roe [at] example [dot] com"),
    ("write to jane at example dot com now", "email", "jane at example dot com"),
    ("jаne@example.com", "email", "jаne@example.com"),  # the second letter is Cyrillic
    ("ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ!", "email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("call plus four four five five five oh one two three, please", "phone",
     "plus four four five five five oh one two three"),
    ("é +1 555–010–٩٩٩٩ é", "phone", "+1 555–010–٩٩٩٩"),
    ("host 10 dot zero dot 0 dot 17 is up", "ip", "10 dot zero dot 0 dot 17"),
    ("card 4845​1681​1440​7329.", "card", "4845​1681​1440​7329"),
])
def test_disguised_identifiers_are_found_where_they_stand(text, kind, value):
    assert (kind, value) in [(KINDS[s.kind], text[s.start:s.end]) for s in find_personal_data(text) if s.disguised]


@pytest.mark.parametrize("text", [
    "Look at the dot com boom.", "We met at noon (at last) and one two three four left.", "A polka dot dress at home",
    "one 4845168114407329", "un deux trois", "Version 1.2.3 at 10:30, pages 1990–2000"])
def test_plain_prose_holds_no_disguised_data(text):
    assert not any(s.disguised for s in find_personal_data(text))


def test_rows_without_text_repeated_rows_and_very_long_texts(spark):
    texts = [None, "", "a@b.example", "a@b.example", "x" * 300_000, "9" * 300_000, " " * 300_000, "1." * 150_000,
             "@" * 300_000, "+1 " * 100_000, "one " * 50_000 + "a@b.example"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, personal_data string")
    found = {r["doc_id"]: [(s["kind"], s["value"]) for s in r["personal_data"]] for r in scan_personal_data(docs).collect()}
    assert len(found) == len(texts) and found[2] == found[3] == [("email", "a@b.example")] == found[10]
    assert not any(found[i] for i in (0, 1, 4, 5, 6, 8))
    assert scan_personal_data(docs.limit(0)).count() == 0
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs.where("doc_id < 4")).collect()}
    assert masked == {0: None, 1: "", 2: "[PERSONAL]", 3: "[PERSONAL]"}


def test_document_report_counts_what_stands_open(spark, tmp_path):
    spark.createDataFrame([(7, "a@b.example 1.2.3.4 x [at] y.example"), (8, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in document_personal_data(spark, str(tmp_path)).collect()}
    assert rows[7]["spans"] == "email:0:11,email:20:36,ip:12:19" and rows[7]["n_email"] == 1 == rows[7]["n_ip"]
    assert rows[7]["n_disguised"] == 1 and rows[8]["spans"] == ""
    assert rows[8]["base_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
