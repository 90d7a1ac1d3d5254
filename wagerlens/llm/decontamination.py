"""Find passages of benchmark items in training documents, edited copies included.

Every run of ``SEED`` words of every item is looked up in every document. Where
a document has one, Smith-Waterman alignment compares the item with the words
around it, so changed, missing and added words only lower the score, and runs
that meet by chance lead to nothing. Words are compared without case and ASCII
punctuation.

The seeds of a block of items go to all tasks, so documents are neither shuffled
nor grouped; a benchmark larger than a block takes one pass for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.words import ngram_hashes, slices, word_hashes
from wagerlens.sources.tables import table_path

#: Words in a seed: a passage has at least so many of the item's in a row.
SEED = 4
#: Least score of a passage: matching words less others, as a share of the item's words.
SCORE = 0.4
#: A score in words that is enough however long the item is; texts that share set phrases alone stay well below it.
LONG_PASSAGE = 20
#: Of a shorter item all words must match, and of any other so many at least: set phrases are no passages.
SHORT_ITEM = 8
#: Bytes of text that a task takes at once; its arrays need many times as much memory.
PIECE = 1 << 20
#: Characters of items that are looked up in one pass; a task needs about six bytes of memory for each.
BLOCK = 10_000_000

_COMMON = 1 << 20


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(pc.utf8_lower(texts.cast(pa.string()).fill_null("")), punctuation=False)


class Items:
    """A block of benchmark items with the seeds that lead to them."""

    def __init__(self, items: pa.Table):
        texts = items.column("text").combine_chunks()
        self.ids = items.column("item_id").combine_chunks()
        words, begin = _words(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
        self.items = [words[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)]
        self.lengths = np.diff(begin)
        self.seeds = ngram_hashes(words, SEED)
        at = np.arange(len(self.seeds))
        self.owners = np.searchsorted(begin, at, "right") - 1
        self.places = at - begin[self.owners]
        inside = at + SEED <= begin[self.owners + 1]
        self.seeds, self.owners, self.places = self.seeds[inside], self.owners[inside], self.places[inside]
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.owners, self.places = self.seeds[order], self.owners[order], self.places[order]
        self.common = np.zeros(_COMMON, bool)  # most words of the corpus end at this small table
        self.common[(self.seeds % np.uint64(_COMMON)).astype(np.int64)] = True

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, score, first word and end of the best passage for each text and item that match."""
        words, begin = _words(texts)
        grams = ngram_hashes(words, SEED)
        at = np.flatnonzero(self.common[(grams % np.uint64(_COMMON)).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, grams[at], side) for side in ("left", "right"))
        times = high - low
        at, seed = np.repeat(at, times), np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        row = np.searchsorted(begin, at, "right") - 1
        inside = at + SEED <= begin[row + 1]
        at, row, item, place = at[inside], row[inside], self.owners[seed[inside]], self.places[seed[inside]]
        order = np.lexsort((at, item, row))
        at, row, item, place = at[order], row[order], item[order], place[order]
        length = self.lengths[item]
        apart = np.ones(len(at) + 1, bool)
        apart[1:-1] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (np.diff(at) > length[1:])
        cuts = np.flatnonzero(apart)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            r, i, n = int(row[a]), int(item[a]), int(length[a])
            least = min(max(SCORE * n, min(n, SHORT_ITEM)), LONG_PASSAGE)
            start = max(int(begin[r]), int((at[a:b] - place[a:b]).min()) - n // 2)
            end = min(int(begin[r + 1]), int((at[a:b] - place[a:b]).max()) + n + n // 2)
            if np.isin(self.items[i], words[start:end]).sum() < least:
                continue  # no alignment has more matching words
            points, last = align(self.items[i], words[start:end])
            if points >= least and points / n > best.get((r, i), (0,))[0]:
                _, back = align(self.items[i][::-1], words[start:start + last][::-1])
                best[r, i] = points / n, start + last - back - int(begin[r]), start + last - int(begin[r])
        for (r, i), found in best.items():
            yield r, i, *found


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences, and where in ``b`` the best alignment ends.

    A matching word is worth 1; a changed, missing or added one costs 1.
    """
    steps = np.arange(len(b) + 1)
    row = np.zeros(len(b) + 1, np.int64)
    best, end = 0, 0
    for word in a:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words of b that a lacks
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK
    for i in range(blocks):
        yield Items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, score, first_word, end_word`` of each document and item that match, best passage only.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; rows with a NULL or
    empty text match nothing, and neither do items of fewer than ``SEED`` words.
    Repeated rows of either table are each reported. ``first_word`` counts from 0.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, end_word long"

    def finder(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", PIECE):
                found = list(items.matches(batch.column("text")))
                if found:
                    rows, own, *rest = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), items.ids.take(pa.array(own)),
                         *map(pa.array, rest)], ["doc_id", "item_id", "score", "first_word", "end_word"])
        return find

    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(finder(items), schema))
    return found


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which :func:`benchmark_passages` finds nothing, with all their columns."""

    def keeper(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", PIECE):
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, *_ in items.matches(batch.column("text"))]] = False
                yield batch.filter(pa.array(clean))
        return keep

    kept = docs
    for items in _blocks(benchmark):
        kept = kept.mapInArrow(keeper(items), docs.schema)
    return kept


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and the passage."""
    docs, benchmark = (spark.read.parquet(table_path(base_dir, t)) for t in ("documents", "benchmark"))
    return benchmark_passages(docs, benchmark)
