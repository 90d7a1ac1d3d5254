"""Language identification by rank-order profiles of letter n-grams.

A profile lists a language's most frequent runs of one to three letters in
order of frequency. A text gets the language whose profile its own list is
nearest to: the places by which each n-gram is out of order are added up, and
one that the profile lacks counts as far out as possible.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from wagerlens.llm.words import cuts, slices, text_bytes
from wagerlens.sources.tables import table_path

#: Length of a profile, and the result for texts without letters.
PROFILE, UNKNOWN = 400, "und"
#: Languages counted at once in a task.
LANGUAGES_AT_ONCE = 50
#: Bytes of text at once in a task; their n-grams take many times as much memory.
BYTES_AT_ONCE = 1 << 19

# A letter is a number from 1 to 58: a-z in either case, then the last five bits of other characters'
# bytes, which fold upper and lower case of accented Latin letters. 0 ends a word; 255 is skipped.
_letters = np.zeros(256, np.uint8)
_letters[ord("a"):ord("z") + 1] = _letters[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_letters[0x80:0xC0] = 27 + np.arange(64) % 32
_letters[0xC0:] = 255
GRAMS = 64 + 64 ** 2 + 64 ** 3


def letter_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all runs of one to three letters, a word's ends included, and where each text's begin.

    Places without a run hold ``GRAMS``.
    """
    data, begin = text_bytes(texts)
    letters = _letters[data]
    kept = letters != 255
    begin = np.concatenate(([0], np.cumsum(kept)))[begin]
    x = np.concatenate((letters[kept], [0, 0])).astype(np.int32)
    a, b, c = x[:-2], x[1:-1], x[2:]
    grams = np.stack((a, 64 + a * 64 + b, 64 + 64 ** 2 + (a * 64 + b) * 64 + c), axis=1)
    ends = begin[1:]
    grams[a == 0, 0] = GRAMS
    grams[(a == 0) & (b == 0), 1] = GRAMS
    grams[b == 0, 2] = GRAMS
    grams[ends[ends > 0] - 1, 1:] = GRAMS
    grams[ends[ends > 1] - 2, 2] = GRAMS
    return grams.ravel(), begin * 3


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, times`` over a partition."""
    counts: dict[str, np.ndarray] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for lang, times in counts.items():
            found = np.flatnonzero(times[:GRAMS])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()),
                                              pa.array(times[found], pa.int64())], ["lang", "gram", "times"])
        counts.clear()

    for batch in slices(batches, "text", BYTES_AT_ONCE):
        grams, begin = letter_grams(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            own = np.concatenate([grams[begin[i]:begin[i + 1]] for i, x in enumerate(langs) if x == lang])
            counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=GRAMS + 1)
        if len(counts) > LANGUAGES_AT_ONCE:
            yield from told()
    yield from told()


def learn_profiles(labelled: DataFrame, length: int = PROFILE) -> dict[str, list[int]]:
    """Each language's ``length`` most frequent n-grams from all rows of ``text, lang``; a NULL in either is skipped.

    The result has ``length`` numbers for each language, whatever the size of the table.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = rows.mapInArrow(_count_grams, "lang string, gram int, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.col("times").desc(), "gram"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def language_guess(profiles: dict[str, list[int]], length: int = PROFILE):
    """A function for text columns that gives ``struct<lang, score>``.

    ``score`` is 1 for a text in exactly the profile's order and 0 for one that
    shares nothing with it. Without profiles or letters ``lang`` is ``und`` and
    ``score`` 0.
    """
    langs = sorted(profiles)
    # N-grams are numbered by their best place in any profile, which also orders those equally frequent in a text.
    best: dict[int, int] = {}
    for grams in profiles.values():
        for place, gram in enumerate(grams):
            best[gram] = min(place, best.get(gram, length))
    known = sorted(best, key=lambda g: (best[g], g))
    number = np.arange(len(known), len(known) + GRAMS + 1, dtype=np.int32)
    number[known] = np.arange(len(known))
    none = int(number[GRAMS])
    places = np.full((len(langs), len(known) + 1), -1, np.int32)
    for i, lang in enumerate(langs):
        places[i, number[profiles[lang]]] = np.arange(len(profiles[lang]))

    def guess_one(grams: np.ndarray) -> tuple[str, float]:
        grams = np.sort(grams)
        grams = grams[:np.searchsorted(grams, none)]
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        times = np.diff(first, append=len(grams))
        top = grams[first[np.argsort(-times, kind="stable")[:length]]]
        theirs = places[:, np.minimum(top, len(known))]
        out = np.where(theirs < 0, length, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
        i = int(out.argmin())
        return langs[i], 1 - float(out[i]) / (length * len(top))

    @F.arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        found = []
        for start, count in cuts(texts, BYTES_AT_ONCE):
            grams, begin = letter_grams(texts.slice(start, count))
            grams = number[grams]
            found += [guess_one(grams[a:b]) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([x for _, x in found], pa.float64())], ["lang", "score"])

    return guess


def with_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from ``text`` alone; columns of these names are replaced.

    A NULL text, or one without a letter of any script, is ``und`` with score 0.
    """
    guess = language_guess(profiles)(F.coalesce("text", F.lit("")))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.drop("score").withColumn("lang_pred", guess)
    return found.withColumn("score", F.when(letters, F.col("lang_pred.score")).otherwise(0.0)).withColumn(
        "lang_pred", F.when(letters, F.col("lang_pred.lang")).otherwise(UNKNOWN))


def least_score(labelled: DataFrame, profiles: dict[str, list[int]]) -> float:
    """A score below which a text is in none of the languages: half the median of all rows of ``text, lang`` with a label.

    Short texts in a known language score less than long ones, but stay well above it.
    """
    return (median_score(labelled, profiles).first()[0] or 0.0) / 2


def median_score(labelled: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """One row with the median score of the labelled texts that have a language, NULL if there is none."""
    scored = with_language(labelled.where("lang IS NOT NULL").select("text"), profiles)
    # A filter on the language would have Spark guess it twice, in two Python processes per task.
    return scored.agg(F.percentile_approx(F.when(F.col("lang_pred") != UNKNOWN, F.col("score")), 0.5))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    profiles = learn_profiles(docs.where(~held_out()))
    found = with_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
