"""Credential spans against Python's regular expressions. All credentials here are made up."""

from __future__ import annotations

import hashlib
import re

from tillroll.llm.credentials import credential_report, without_credentials

ASSIGN = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
KEY40 = "wJalrXUtnFEMI0K7MDENG0bPxRfiCYEXAMPLEKEY"
ACCESS = "AKIA" + "ABCDEFGH12345678"
TEXTS = [
    None, "", "nothing here, a passwordless token", "token:secret:longvalue123 Token = 'abcdefgh'",
    f"é😀 {ACCESS} then\n\"api_key\" : \"{'ab01' * 10}\" AKIA123 AKIAAKIA0123456789",
    f"{'0123abcd' * 4}{'g'}{'f' * 31} {'e' * 32}", "password=short password==1234567 PASSWD='12345678' apikey:x",
    f"{ACCESS} with {KEY40} at https://store.example/bucket?a=1", f"{KEY40} and https://store.example/ alone",
    f"{ACCESS} {'far ' * 200}{KEY40}", "secret=" + "a" * 50 + " token=" * 40 + "zzzzzzzzz", "password=12345678",
]


def expected_spans(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def table(spark, texts=TEXTS):
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, n_chars int")


def test_base_spans_equal_plain_matches(spark):
    found = {r.doc_id: r for r in credential_report(table(spark)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = expected_spans(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert [found[i][f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[2] == k for s in spans) for k in ("assign", "access", "hex")]
        assert set(filter(None, listed.split(","))) <= set(found[i].spans.split(","))


def test_weak_parts_count_only_together(spark):
    found = {r.doc_id: r.spans for r in credential_report(table(spark)).collect()}
    at = TEXTS[7].index(KEY40)
    assert found[7] == f"access:0:20,secret:{at}:{at + 40},endpoint:{at + 44}:{len(TEXTS[7])}"
    assert found[8] == "" and found[9] == "access:0:20"


def test_cleaned_texts_hold_no_credentials(spark):
    df = table(spark)
    cleaned = without_credentials(df)
    assert cleaned.columns == df.columns and cleaned.dtypes == df.dtypes
    found = {r.doc_id: r for r in cleaned.collect()}
    for i, text in enumerate(TEXTS):
        spans = expected_spans(text or "")
        assert not expected_spans(found[i].text or "")
        assert (found[i].text, found[i].n_chars) == (text, 7) if not spans else found[i].n_chars == len(found[i].text)
    assert found[7].text == "[REDACTED] with [REDACTED] at [REDACTED]"


def test_secret_right_after_an_equals_sign(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY40}\n"  # made up for this test
    df, start = table(spark, [text, f"AWS_SECRET_ACCESS_KEY={KEY40}"]), text.index(KEY40)
    spans = {r.doc_id: r.spans for r in credential_report(df).collect()}
    assert spans == {0: f"access:18:38,secret:{start}:{start + 40}", 1: ""}
    cleaned = {r.doc_id: r.text for r in without_credentials(df).collect()}
    assert cleaned[0] == "AWS_ACCESS_KEY_ID=[REDACTED]\nAWS_SECRET_ACCESS_KEY=[REDACTED]\n"


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "password=12345678"), (1, "password=12345678"), (None, "password=12345678"), (1, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_assign for r in credential_report(df).collect()) == [0, 1, 1, 1]
    assert sorted(r.text for r in without_credentials(df).collect()) == ["[REDACTED]"] * 3 + ["other"]
    assert credential_report(df.limit(0)).count() == without_credentials(df.limit(0)).count() == 0
