"""Certain spans against the plain patterns, and texts that are hard to search. All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from wagerlens.llm import personal_data as P


def plain_spans(text: str) -> list:
    """Leftmost matches of the patterns as written, without those that fail their check."""
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and P.passes_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), m.end(), kind) for kind, (pattern, good) in enumerate(checks) for m in re.finditer(pattern, text) if good(m)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_certain_spans_are_those_of_the_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "..", "-", " ", "+", "+1", "1", "25", "255", "256", "007", "(", ")", "é", "4111111111111111", "a@b.c", "1.2.3.4", "555 010"]
    for _ in range(30_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        assert P.certain_spans(text) == plain_spans(text), text


def test_rows_of_numbers_are_those_of_the_plain_pattern():
    rng = random.Random(5)
    for _ in range(30_000):
        text = "".join(rng.choice(["+", "+", "(", "(", ")", "1", "23", " ", ".", "-", "a", "\u0663"]) for _ in range(rng.randrange(16)))
        plain = [m.span() for m in re.finditer(r"\+?\(?[0-9](?:[ ().-]{0,3}[0-9])+", text)]
        assert [m.span() for m in P.NUMBERS.finditer(text)] == plain, text


def test_spelled_addresses_are_candidates_in_any_case():
    for text in ("a.b (at) mail (dot) example", "a.b[AT]mail.example", "a.b@mail.example"):
        assert [span for span, _ in P.candidates(text)] == [(0, len(text), 0)]


@pytest.fixture(scope="module")
def finder(spark):
    rows = [(i, f"write to a.b{i}@mail.example.com or call +1 (555) 010-{1000 + i} by 2024-01-15") for i in range(200)]
    return P.learn_finder(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("text, certain", [
    ("9" * 5000 + ".1.1.1", 0), ("0" * 5000 + "1.1.1.1", 1), ("A" * 1_000_000 + " a@b.example", 1), ("A" * 1_000_000 + "@b.example", 1),
    ("9" * 1_000_000 + " a@b.example", 1), ("2024-01-15 " * 10_000 + "a@b.example", 1), ("@ " * 300_000, 0), ("a@" * 300_000, 0),
    ("a(at)" * 100_000, 0), ("+1 " * 200_000, 0), ("1." * 60_000, 15_000), (" " * 1_000_000, 0),
], ids=range(12))
def test_hard_texts_take_seconds(finder, text, certain):
    start = time.monotonic()
    assert len(finder.spans(text)[0]) == certain
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("texts", [[], [None, ""], ["no data at all"] * 5])
def test_tables_without_anything_to_learn_from(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, personal_data string")
    got = P.with_personal_data(docs, P.learn_finder(docs)).collect()
    assert [r.personal_data for r in got] == [[]] * len(texts)


def test_every_document_is_learnt_from(spark):
    """Texts without any number or address teach nothing, so their count must not matter."""
    rows = [(f"write to a.b{i}@mail.example.com or call +1 (555) 010-{1000 + i}, not {i}.{i}.{i}.999",) for i in range(40)]
    docs = spark.createDataFrame(rows, "text string")
    alone, among_others = P.learn_finder(docs), P.learn_finder(docs.union(spark.range(50_000).selectExpr("'nothing here'")))
    assert alone.trees.trees and among_others.trees.trees == alone.trees.trees
    assert list(among_others.thresholds) == list(alone.thresholds)
