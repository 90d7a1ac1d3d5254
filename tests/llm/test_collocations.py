"""Collocations against a plain count of all phrases. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from wagerlens.llm import collocations as C

SCHEMA = "text string, lang string, phrase string, n long"


def expected(rows, longest, least, percent, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p in f if len(p) > 1 and f[p] >= least]
        rated = []
        for p in found:
            score, k = min((10 ** 6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and 100 * f[q] >= percent * f[p] and
                       any(q[i:i + len(p)] == p for i in range(len(q))) for q in found):
                rated.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rated)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = "The sea of red stone É é z \U0001f600 a".split()
    made = [(None, "en"), ("", None), (" \n\t", "en"), ("...", "de"), ("one", "fr"), ("a b", None)]
    for lang, size in (("en", 60), ("de", 30), (None, 8)):
        for _ in range(size):
            text = "".join(rng.choice(words) + rng.choice([" "] * 8 + ["\t ", ", ", ".", "\n", "\r\n", " "]) for _ in range(rng.randrange(40)))
            made += [(text, lang)] * rng.choice([1, 1, 3])
    return [*made, (" ".join(rng.choice(words) for _ in range(50_000)), "en")]


@pytest.mark.parametrize("longest, least, top", [(3, 10, 2000), (4, 2, 25), (2, 3, 2000)])
def test_same_as_a_plain_count(spark, rows, longest, least, top):
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], SCHEMA).repartition(5)
    got = C.collocations(docs, longest, least, 50, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, longest, least, 50, top)


def test_a_small_bit_field_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(C, "MOST_BITS", 8)
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], SCHEMA)
    assert sorted(map(tuple, C.collocations(docs, 3, 5).collect())) == expected(rows, 3, 5, 50, 2000)


def test_many_small_parts_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(C, "PART_WORDS", 256)
    monkeypatch.setattr(C, "ROWS_AT_ONCE", 7)
    docs = spark.createDataFrame([(t, lang, "clash", 1) for t, lang in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, C.collocations(docs, 3, 5).collect())) == expected(rows, 3, 5, 50, 2000)


def test_phrases_travel_as_one_row_for_each_part():
    # Made-up keys of 5,000 words in one language, nearly all pairs different.
    keys = np.random.default_rng(2).integers(1, 1 << 62, (40, C.ROW_WORDS + 2))
    batch = pa.RecordBatch.from_pydict({"keys": [row.tobytes() for row in keys]})
    every = Mock(value=b"\xff" * 8)
    found, = C._LongerPhrases([every], 3)(iter([batch]))
    assert found.num_rows == 8
    counted = [C._frequent_in(2, 1)(pa.Table.from_batches([found.slice(i, 1)] * 2)) for i in range(8)]
    pairs = {(w0, w1): n for part in counted for w0, w1, n in zip(*part.to_pydict().values(), strict=True)}
    assert pairs == {(int(row[i]), int(row[i + 1])): 2 for row in keys for i in range(C.ROW_WORDS)}


def test_no_rows(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_products_beyond_64_bits(spark):
    big = 3 * 10 ** 13
    counts = spark.createDataFrame([("en", "a", big + 7, 1), ("en", "b", big + 9, 1), ("en", "a b", big - 1, 2)],
                                   "lang string, phrase string, times long, words int")
    assert C._scored(counts).first().score == 10 ** 6 * (big - 1) ** 2 // ((big + 7) * (big + 9))
