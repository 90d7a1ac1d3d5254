"""Tokenization, prefix counts and packing against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wagerlens.llm.packing import best_fit, packed_sequences
from wagerlens.llm.token_counts import PrefixCounter, longest_prefix, prefix_token_counts, token_count
from wagerlens.llm.tokens import Vocabulary, ship_vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n\n", "word", "they're we've I'll x'r it's", "a  b   c\n\n\nd \n e\t\tf ", "日本語 ß É 👩‍👩‍👧 é",
         "a<|endoftext|>b <|endoftext|><|endoftext|> c", "x" * 300, "12345 6,789.00 ²½", "word", "the of and " * 900]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_every_prefix_is_counted_as_the_library_counts_it(library):
    rng = random.Random(4)
    bits = ["'r", "re", "'", "  ", " ", "\n", "a", " the", "é", "9", "!", "<|endoftext|>", "ll", "'ve", ".", "\t", "日", " "]
    texts = [t for t in TEXTS if t and len(t) < 400] + ["".join(rng.choices(bits, k=rng.randrange(1, 9))) for _ in range(400)]
    counter = PrefixCounter(Vocabulary(PATH))
    for text in texts:
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert list(counter.text(text)) == expected, text


def test_counts_and_budgets_of_a_table(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens string").withColumnRenamed("doc_id", "id")
    got = prefix_token_counts(docs, ship_vocabulary(spark, PATH)).select(
        "id", token_count("prefix_tokens").alias("n"), longest_prefix("prefix_tokens", 3).alias("fits")).collect()
    assert len(got) == len(rows)
    for row in got:
        text = next(t for i, t, _ in rows if i == row.id) or ""
        assert row.n == len(library.encode(text, add_special_tokens=False).ids)
        lengths = [i for i in range(min(len(text), 60) + 1) if len(library.encode(text[:i], add_special_tokens=False).ids) <= 3]
        assert row.fits == lengths[-1] or len(text) > 60


def test_best_fit_decreasing():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 101) for _ in range(300)]
    packed = best_fit(sizes, 100)
    assert sorted(i for row in packed for i in row) == list(range(300))
    # The plain rule: each piece, from long to short, goes where it leaves least room.
    room: list[int] = []
    for size in sorted(sizes, reverse=True):
        fitting = [r for r in room if r >= size]
        if fitting:
            room[room.index(min(fitting))] -= size
        else:
            room.append(100 - size)
    assert sorted(100 - sum(sizes[i] for i in row) for row in packed) == sorted(room)


@pytest.mark.parametrize("block", [500, 1_000_000])
def test_packing_loses_no_token(spark, library, block):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = packed_sequences(docs, ship_vocabulary(spark, PATH), length=64, block=block).collect()
    parts = defaultdict(dict)
    for row in rows:
        ids, places = (np.frombuffer(x, "<u2") for x in (row.input_ids, row.position_ids))
        assert len(ids) == len(places) == 64 and row.cumulative_lengths[-1] == row.n_tokens
        for doc, part, a, b in zip(row.doc_ids, row.parts, row.cumulative_lengths, row.cumulative_lengths[1:], strict=False):
            parts[doc][part] = ids[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    joined = {doc: [t for part in sorted(p) for t in p[part]] for doc, p in parts.items()}
    assert joined == {i: library.encode(t, add_special_tokens=False).ids for i, t in enumerate(TEXTS) if t}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vocab = ship_vocabulary(spark, PATH)
    assert packed_sequences(docs, vocab).count() == prefix_token_counts(docs, vocab).count() == 0
