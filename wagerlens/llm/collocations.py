"""Word collocations by set-oriented mining over relations of occurrences.

The relation of length k says which phrase of k words begins at which position,
in the order of the text. Each length comes from the one before:

1. *Count.* Group the relation by phrase; those that occur often enough are
   frequent.
2. *Semi-join.* Drop occurrences of phrases that are not frequent, as no longer
   phrase that holds one can be.
3. *Merge-join.* Two occurrences at adjacent positions of a piece of text make
   one of the next length, in the same order.

Only the relation of single words is written, with a 64-bit key for each word of
each language. The others are larger, and as a row holds neighbouring words in
order, a task can join its own part again. Keys become words once more when the
frequent phrases are known.

The semi-join looks phrases up in a bit field of bounded size. What slips
through it costs time only, for every count is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wagerlens.llm.bits import bit_field
from wagerlens.llm.words import mixed, slices, text_bytes, word_hashes
from wagerlens.sources.tables import materialize, table_path

#: Stands for a NULL language.
UNKNOWN = "und"
#: Size of the bit field that marks frequent phrases, at most.
MOST_BITS = 1 << 27
#: Positions in a row of the relation.
ROW_WORDS = 126
#: Rows of the relation that a task writes at once.
ROWS_AT_ONCE = 10_000
#: Positions of the relation for each part in which phrases are counted, at least half of it. A task holds one part.
PART_WORDS = 1 << 20
#: Parts in which the candidates of a language are ranked before the best of each meet.
RANK_PARTS = 64

_STEP = np.uint64(0x9E3779B97F4A7C15)
_is_break = np.zeros(256, bool)
_is_break[list(b".,;:!?\n\v\f\r")] = True
_is_gap = _is_break.copy()
_is_gap[list(b" \t")] = True
#: Bytes with a space for all that separates words.
_spaced = np.where(_is_gap, ord(" "), np.arange(256)).astype(np.uint8)


class _Words:
    """The words of a batch of texts in order, each with the key of its language and letters."""

    def __init__(self, batch: pa.RecordBatch):
        data, begin = text_bytes(batch.column("text"))
        offsets = pa.py_buffer(begin.astype(np.int32))
        spaced = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, offsets, pa.py_buffer(_spaced[data])])
        hashes, own = word_hashes(spaced)
        self.lang = batch.column("lang").dictionary_encode()
        seeds = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.lang.dictionary.to_pylist()], np.uint64)
        self.langs = np.repeat(self.lang.indices.to_numpy(), np.diff(own))
        self.keys = mixed(hashes ^ seeds[self.langs]).view(np.int64)
        self.data, self.begin, self.own = data, begin, own

    def _bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each word begins and ends. A text's last word ends there, even if the next text begins with one."""
        gap = np.ones(len(self.data) + 2, bool)
        gap[1:-1] = _is_gap[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.begin] = True
        return (np.flatnonzero(~gap[1:-1] & (gap[:-2] | first[:-1])),
                np.flatnonzero(~gap[1:-1] & (gap[2:] | first[1:])) + 1)

    def stream(self) -> np.ndarray:
        """All keys in order, with a 0 wherever a piece of text ends."""
        starts, _ = self._bounds()
        piece = np.cumsum(_is_break[self.data])[starts]
        ends = np.zeros(len(starts), bool)
        ends[1:] = piece[1:] != piece[:-1]
        inner = self.own[(self.own > 0) & (self.own < len(starts))]
        ends[inner] = True
        return np.insert(self.keys, np.flatnonzero(ends), 0)

    def vocabulary(self) -> pa.RecordBatch:
        """``key, lang, phrase, times`` of each different word."""
        starts, ends = self._bounds()
        keys, first, times = np.unique(self.keys, return_index=True, return_counts=True)
        lengths = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        letters = pa.py_buffer(self.data[~_is_gap[self.data]])
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(lengths), letters])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), self.lang.dictionary.take(pa.array(self.langs[first])),
             pc.ascii_lower(words.take(pa.array(first))), pa.array(times, pa.int64())], ["key", "lang", "phrase", "times"])


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield _Words(batch).vocabulary()


class _Occurrences:
    """The relation of single words.

    A row holds the keys at ``ROW_WORDS`` positions in order and those that the longest phrases
    beginning there reach, so that rows can end anywhere and are all equally long.
    """

    def __init__(self, longest: int):
        self.longest = longest

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            stream = _Words(batch).stream()
            rows = -(-len(stream) // ROW_WORDS)
            width = ROW_WORDS + self.longest - 1
            padded = np.zeros(rows * ROW_WORDS + self.longest - 1, np.int64)
            padded[:len(stream)] = stream
            keys = np.lib.stride_tricks.sliding_window_view(padded, width)[::ROW_WORDS] if rows else padded[:0]
            for i in range(0, rows, ROWS_AT_ONCE):
                part = keys[i:i + ROWS_AT_ONCE]
                offsets = np.arange(len(part) + 1, dtype=np.int32) * np.int32(8 * width)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(part.tobytes())]
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(part), buffers)], ["keys"])


def _summed(keys: list[np.ndarray], times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different phrases, given by a key for each word, in order of their hashes.

    Returns the hashes, and a row for each word's keys with the sums of ``times`` in a last one.
    """
    hashes = mixed(reduce(lambda h, k: h * _STEP + k, (k.view(np.uint64) for k in keys)))
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), hashes[1:] != hashes[:-1])))
    sums = np.add.reduceat(times[order], first) if len(first) else times
    return hashes[first], np.stack([*(k[order[first]] for k in keys), sums])


class _LongerPhrases:
    """Phrases one word longer than those marked, dealt into ``2 ** bits`` parts by hash: ``part, phrases``.

    A row has what a batch of the relation holds for a part, as :func:`_summed` gives it. The relation of
    each shorter length is made anew from that of single words, without what the bit field of its length
    does not mark.
    """

    def __init__(self, marked: list[Broadcast], bits: int):
        self.marked, self.bits = marked, bits

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [np.frombuffer(m.value, np.uint8) for m in self.marked]
        words = len(fields) + 1
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("keys").to_pylist()), np.int64)
            width = len(keys) // max(1, batch.num_rows)
            begins = keys != 0
            for size, field in enumerate(fields, 1):
                # Semi-join with the frequent phrases.
                at = np.flatnonzero(begins)
                place = reduce(np.bitwise_xor, (keys[at + i] << i for i in range(size))) % (8 * len(field))
                begins[at] = field[place // 8] >> (place % 8).astype(np.uint8) & 1 == 1
                # Merge-join with itself at the next position.
                begins[:-1] &= begins[1:]
                begins[width - size::width] = False
            at = np.flatnonzero(begins)
            at = at[at % width < ROW_WORDS]
            hashes, phrases = _summed([keys[at + i] for i in range(words)], np.ones(len(at), np.int64))
            part = (hashes >> np.uint64(64 - self.bits)).astype(np.int32)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            ends = [*cuts[1:].tolist(), len(part)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts]), pa.array([phrases[:, a:b].tobytes() for a, b in zip(cuts.tolist(), ends, strict=True)], pa.binary())],
                ["part", "phrases"])


def _frequent_in(words: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """A function that gives the phrases ``w0, w1, ..., times`` of a part that occur ``least`` times in all its rows."""

    def frequent(part: pa.Table) -> pa.Table:
        found = [np.frombuffer(x.as_buffer(), np.int64).reshape(words + 1, -1) for x in part.column("phrases")]
        *keys, times = np.concatenate(found, axis=1)
        _, phrases = _summed(keys, times)
        return pa.table(list(phrases[:, phrases[-1] >= least]), [*(f"w{i}" for i in range(words)), "times"])

    return frequent


def _marked(frequent: DataFrame, words: int) -> Broadcast:
    """The bit field of frequent phrases, given by the keys of their words."""
    size = 8 * -(-min(MOST_BITS, 64 * frequent.count() + 64) // 8)
    mix: Column = reduce(Column.bitwiseXOR, (F.shiftleft(f"w{i}", i) for i in range(words)))
    places = frequent.select(F.pmod(mix, F.lit(size)).alias("bit"))
    return frequent.sparkSession.sparkContext.broadcast(bytes(bit_field(places, size)[:size // 8]))


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases ``lang, phrase, times, words`` of up to ``longest`` words, and all words ``lang, n`` per language."""
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text IS NOT NULL")
    vocabulary = texts.mapInArrow(_vocabulary, "key long, lang string, phrase string, times long")
    vocabulary = materialize(vocabulary.groupBy("key", "lang", "phrase").agg(F.sum("times").alias("times")), "vocabulary")
    sizes = vocabulary.groupBy("lang").agg(F.sum("times").alias("n"))
    relation = materialize(texts.mapInArrow(_Occurrences(longest), "keys binary"), "occurrences")
    bits = max(1, (relation.count() * ROW_WORDS // PART_WORDS).bit_length())
    frequent = vocabulary.where(F.col("times") >= least)
    counts = frequent.select("lang", "phrase", "times", F.lit(1).alias("words"))
    marked = [_marked(frequent.select(F.col("key").alias("w0")), 1)]
    for words in range(2, longest + 1):
        keys = [f"w{i}" for i in range(words)]
        found = relation.mapInArrow(_LongerPhrases(marked, bits), "part int, phrases binary").groupBy("part").applyInArrow(
            _frequent_in(words, least), ", ".join(f"{k} long" for k in [*keys, "times"]))
        found = materialize(found, "frequent-phrases")
        # All words of a phrase are of one language.
        named = found.join(frequent.select(F.col("key").alias("w0"), "lang", "phrase"), "w0")
        for k in keys[1:]:
            word = frequent.select(F.col("key").alias(k), F.col("phrase").alias("word"))
            named = named.join(word, k).withColumn("phrase", F.concat_ws(" ", "phrase", "word")).drop("word")
        counts = counts.unionByName(named.select("lang", "phrase", "times", F.lit(words).alias("words")))
        if words < longest:
            marked.append(_marked(found, words))
    return materialize(counts, "phrase-counts"), sizes


def _scored(counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of two words or more, by their weakest cut."""
    cuts = counts.where("words > 1").selectExpr("lang", "phrase", "times AS a", "words", "explode(sequence(1, words - 1)) AS k")
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', k) AS first", "substring_index(phrase, ' ', k - words) AS rest")
    for side, name in (("first", "l"), ("rest", "r")):
        part = counts.select("lang", F.col("phrase").alias(side), F.col("times").cast("decimal(16,0)").alias(name))
        cuts = cuts.join(part, ["lang", side])
    # Products may pass 64 bits; decimals hold them exactly.
    cuts = cuts.withColumn("_a", F.col("a").cast("decimal(16,0)")).withColumn("score", F.expr("_a * _a * 1000000 div (l * r)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.selectExpr("lang", "phrase", "a", "cast(cut.l AS long) AS l", "cast(cut.r AS long) AS r", "cut.score")


def _covered(counts: DataFrame, percent: int) -> DataFrame:
    """``lang, phrase`` of those that a longer phrase holds in ``percent`` of their occurrences."""
    inner = counts.where("words > 2").select("lang", "times", "words", F.split("phrase", " ").alias("w")).selectExpr(
        "lang", "times", "w", "words", "explode(sequence(2, words - 1)) AS size").selectExpr(
        "lang", "times", "explode(transform(sequence(1, words - size + 1), i -> array_join(slice(w, i, size), ' '))) AS phrase")
    most = inner.groupBy("lang", "phrase").agg(F.max("times").alias("most"))
    return counts.join(most, ["lang", "phrase"]).where(F.col("most") * 100 >= F.col("times") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``text``, ``lang``): ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased in A-Z. A phrase is a run of two to ``longest`` words
    without punctuation or a line end between them; it must occur ``least``
    times. Cut in two, its parts occur ``l`` and ``r`` times and the whole ``a``
    times; ``score`` is a million times ``a * a / (l * r)``, rounded down, at
    the cut where that is lowest. A phrase goes if one longer phrase holds it in
    ``percent`` of its occurrences or more. ``n`` counts all words of the
    language. Repeated rows count each; NULL or empty texts hold no phrases, and
    a NULL language counts as ``und``. Ties go to the more frequent phrase, then
    the first by UTF-8 bytes.
    """
    counts, sizes = phrase_counts(docs, longest, least)
    kept = _scored(counts).join(_covered(counts, percent), ["lang", "phrase"], "left_anti")
    order = F.desc("score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for group in (("lang", part), ("lang",)):
        kept = kept.withColumn("rank", F.row_number().over(W.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    return kept.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(base_dir, "documents")))
