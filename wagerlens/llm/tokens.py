"""Byte-level BPE over Arrow text columns, one distinct word at a time.

Texts are cut before white space, where no token can cross, so each distinct
word of a batch is encoded once and the results are put together in numpy.
Vocabularies are read from a ``.json`` file of the ``tokenizers`` library (the
kind with byte-level pieces and merges in order of token id).
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from wagerlens.llm.words import _is_space, text_bytes

#: How byte-level BPE cuts a text into pieces that are encoded alone.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Entries that a worker remembers in one table.
REMEMBERED = 300_000


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; its name there is returned for :func:`vocabulary`."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Vocabulary:
    """Ranks of byte strings, special strings, and an encoder without them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = _shown_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
        self.ranks = {bytes(shown[c] for c in word): i for word, i in spec["model"]["vocab"].items()
                      if word not in self.special}
        self.encoder = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.size = len(spec["model"]["vocab"])
        self.seen: dict[str, list[int]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids, special strings as their own tokens. Frequent words are remembered."""
        found = self.seen.get(text)
        if found is None:
            special = any(s in text for s in self.special)
            found = self.encoder.encode(text, allowed_special="all") if special else self.encoder.encode_ordinary(text)
            if len(text) <= 32:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                self.seen[text] = found
        return found


def _shown_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@cache
def vocabulary(name: str) -> Vocabulary:
    """The vocabulary shipped under ``name``, read once in each worker."""
    return Vocabulary(SparkFiles.get(name))


def distinct_words(texts: pa.Array, special: tuple[str, ...]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Texts as numbers into a list of distinct words, and where each text's numbers begin.

    A word holds the white space before it. Texts with a special string, which
    may contain or touch white space, are one word each.
    """
    data, begin = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), [], np.zeros(len(begin), np.int64)
    space = _is_space[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    for i in _holding(texts, special):
        cut[begin[i]:begin[i + 1]] = False
    cut[begin] = True
    starts = np.flatnonzero(cut)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    words = words.dictionary_encode()
    return words.indices.to_numpy(), words.dictionary.to_pylist(), np.searchsorted(starts, begin)


def _holding(texts: pa.Array, special: tuple[str, ...]) -> list[int]:
    texts = texts.fill_null("")
    return sorted({i for s in special for i in pc.indices_nonzero(pc.match_substring(texts, s)).to_pylist()})


def joined(parts: list, index: np.ndarray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """``parts[i]`` for each ``i`` of ``index`` end to end, and where each begins."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    flat = np.fromiter((x for part in parts for x in part), dtype, int(sizes.sum()))
    own = np.cumsum(sizes) - sizes
    begin = np.concatenate(([0], np.cumsum(sizes[index])))
    at = np.arange(begin[-1]) + np.repeat(own[index] - begin[:-1], sizes[index])
    return flat[at], begin


def encoded(texts: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and where each text's begin."""
    index, words, begin = distinct_words(texts, tuple(vocab.special))
    ids, at = joined([vocab.encode(w) for w in words], index, np.int32)
    return ids, at[begin]
