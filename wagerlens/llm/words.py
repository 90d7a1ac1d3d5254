"""Words and word n-grams of Arrow text columns as 64-bit numbers.

A word is a run of bytes other than ``\\x20`` and ``\\x09-\\x0D``, with A-Z
lower-cased. Hashes depend on the words alone, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
WORDS_AT_ONCE = 100_000

_byte_values = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_byte_values[ord("A"):ord("Z") + 1] = _byte_values[ord("a"):ord("z") + 1]
_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
#: The same for texts in lower case whose ASCII punctuation separates words too.
_is_break = _is_space.copy()
_is_break[[b for b in range(128) if not chr(b).isalnum()]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, or of one longer text."""
    for batch in batches:
        for start, length in cuts(batch.column(text), most_bytes):
            yield batch.slice(start, length)


def cuts(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Start and length of pieces of ``texts`` with about ``most_bytes``, or with one longer text.

    After the last piece Arrow returns the memory it no longer uses: Spark keeps Python processes for
    later tasks, and what they hold is missing elsewhere.
    """
    begin = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(begin, begin[start] + most_bytes, "right")) - 1)
        yield start, stop - start
        start = stop
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins; a NULL is empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the number of words before each text.

    Without ``punctuation`` its ASCII characters separate words like white space.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = (_is_space if punctuation else _is_break)[data]
    after = np.ones(len(data) + 1, bool)  # a word may begin here: after a space or at the start of a text
    after[1:] = space
    after[offsets] = True
    starts = np.flatnonzero(after[:-1] & ~space)
    after[:-1] = space
    after[offsets] = True  # a word may end before here
    after[-1] = True
    ends = np.flatnonzero(after[1:] & ~space) + 1
    found = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), WORDS_AT_ONCE):
        first, last = starts[i:i + WORDS_AT_ONCE], ends[i:i + WORDS_AT_ONCE]
        part = data[first[0]:last[-1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values[part] * _powers(_STEP, len(part)), out=sums[1:])
        a, b = first - first[0], last - first[0]
        found[i:i + WORDS_AT_ONCE] = (sums[b] - sums[a]) * _powers(_BACK, len(part))[a]
    return mixed(found), np.searchsorted(starts, offsets)


_power_tables: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i below ``count``."""
    table = _power_tables.get(base)
    if table is None or len(table) < count:
        table = np.full(max(count, 1 << 20), base, np.uint64)
        table[0] = 1
        _power_tables[base] = table = np.multiply.accumulate(table)
    return table[:count]


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; those that cross from one text to the next are included."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:len(words) - size + 1 + i]
    return mixed(total)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words in ascending order of their hashes.

    A text with fewer words has its whole sequence as its only one; a text
    without words has none.
    """
    words, begin = word_hashes(texts)
    grams = ngram_hashes(words, size)
    sets = []
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
        if b - a >= size:
            ordered = np.sort(grams[a:b - size + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
        else:
            sets.append(ngram_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets
