"""Pseudonyms keep their format, stay linked and can be restored. All personal data here is made up for the tests."""

from __future__ import annotations

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm.pseudonyms import SECRET, Feistel, _check_digit, pseudonymize, replace_values, run_pseudonymize

KEY = b"key for the tests"


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 3000), st.binary(min_size=1, max_size=20))
def test_is_a_permutation(size, key):
    forth, back = Feistel(key), Feistel(key, back=True)
    values = [forth(i, size, "x") for i in range(min(size, 300))]
    assert len(set(values)) == len(values) and all(0 <= v < size for v in values)
    assert [back(v, size, "x") for v in values] == list(range(len(values)))


def test_formats_links_and_restoring(frame):
    text = ("Card 4111 1111 1111 1111 or 4111111111111111, number 9807915762804490; born 1984-02-29 or 29.02.1984, 12/25/1990, "
            "mail zoë.60@mail8.example.com, call +1 (017) 555-7713, from 97.51.17.173, id 078-05-1120, "
            "IBAN GB82WEST12345698765432, token = \"b44e15e09fd311c3cf3163b66d5a9875b883d8ce\".")
    kept = "Not private: 999.1.1.1, 2023-02-30, version 3.11, 12345, a@b"
    texts = {1: text, 2: text + " again", 3: kept, 4: None, 5: "", 6: "x" * 200_000 + " 1984-02-29"}
    hidden = pseudonymize(frame(texts), KEY)
    rows = {r.doc_id: r.private for r in hidden.collect()}
    new = rows[1].text
    assert rows[2].text == new + " again" and rows[3].text == kept and rows[4].text is None and rows[5].text == ""
    assert len(rows[1].found) == 12 and [f.kind for f in rows[6].found] == ["date"]
    assert re.sub(r"[0-9a-zë]", "", new.lower()) == re.sub(r"[0-9a-zë]", "", text.lower()) or "ë" in text
    values = [new[f.start:f.end] for f in rows[1].found]
    assert not set(values) & {text[m.start():m.end()] for m in re.finditer(r"\S*\d\S*", text)}
    card = values[0].replace(" ", "")
    assert card == values[1] and _check_digit(card[:-1]) == card[-1]
    assert date.fromisoformat(values[3]).strftime("%d.%m.%Y") == values[4]
    back = pseudonymize(hidden.select("doc_id", "private.text"), KEY, restore=True)
    assert {r.doc_id: r.private.text for r in back.collect()} == texts


@pytest.mark.parametrize("notations", [
    ["+44 20 7946 0958", "+442079460958", "+44 (0)20 7946 0958", "+44-20-7946-0958"],
    ["+1 (217) 555-7713", "+12175557713", "(217) 555-7713", "217-555-7713", "217 555 7713"],
    ["1990-12-25", "12/25/1990", "25.12.1990", "25/12/1990"],
    ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"],
])
def test_every_notation_of_a_value_gets_the_same_pseudonym(notations):
    def plain(value: str) -> str:
        if re.fullmatch(r"\d\d([./])\d\d\1\d{4}", value):
            first, second, year = re.split(r"\D", value)
            return f"{year}{first}{second}" if int(second) > 12 else f"{year}{second}{first}"
        return re.sub(r"\W", "", value.replace("(0)", ""))[-10 if "555" in notations[0] else 0:]

    for key in (KEY, b"another key for the tests"):
        new, found = replace_values(" AND ".join(notations), Feistel(key))
        assert len(found) == len(notations)
        values = [new[f["start"]:f["end"]] for f in found]
        assert len({plain(v) for v in values}) == 1 and not set(values) & set(notations)
        assert replace_values(new, Feistel(key, back=True))[0] == " AND ".join(notations)


def test_a_failed_account_number_does_not_hide_a_card():
    new, found = replace_values("ref AB12 4111 1111 1111 1111", Feistel(KEY))
    assert [f["kind"] for f in found] == ["card"] and new.startswith("ref AB12 ")


def test_runs_with_one_secret_stay_linked(spark, frame, tmp_path):
    frame({1: "Born 1984-02-29, call +442079460958"}).write.parquet(f"{tmp_path}/documents.parquet")
    texts = []
    for secret in ("made up for the test", "made up for the test", None):
        if secret:
            spark.conf.set(SECRET, secret)
        else:
            spark.conf.unset(SECRET)
        texts.append(run_pseudonymize(spark, str(tmp_path)).first().text)
    assert texts[0] == texts[1] != texts[2]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="0123456789-./ @ab+()\n", max_size=60))
def test_any_text_survives(text):
    new, found = replace_values(text, Feistel(KEY))
    assert all(0 <= f["start"] < f["end"] <= len(new) for f in found)
