"""Pack tokenized documents into training sequences of fixed length.

Best-fit decreasing: pieces go from long to short, each into the sequence that
it leaves least room in; a segment tree over the free room finds it. Documents
longer than a sequence are cut into pieces, so no token is lost. Each task
packs blocks of bounded size as it reads, without a shuffle.

A packed row holds its part of the token matrix and what attention needs to
keep documents apart. ``input_ids`` and ``position_ids`` are little-endian
unsigned 16-bit (32-bit for larger vocabularies) numbers; the rows of a file
are the rows of its matrix: ``np.frombuffer(row, "<u2")``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wagerlens.llm.tokens import encoded, ship_vocabulary, vocabulary
from wagerlens.llm.words import slices
from wagerlens.sources.tables import table_path

#: Tokens in a sequence, and tokens packed together.
LENGTH, BLOCK = 2048, 4_000_000

SCHEMA = """input_ids binary, position_ids binary, cumulative_lengths array<int>, n_tokens int,
            doc_ids array<long>, parts array<int>"""


class FreeRoom:
    """Sequences by the room they have left: a segment tree over the sizes from 0 to ``length``."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The room and number of a sequence with the least room that is at least ``size``, removed from the tree."""
        at = size + self.leaves
        while not self.filled[at]:
            while at & 1:  # a right child: what follows lies beyond its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.filled[2 * at])
        room = at - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.filled[at] += change
            at >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Piece numbers in each sequence, from long pieces to short; every size is from 1 to ``length``."""
    room, packed = FreeRoom(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        left, row = room.take(sizes[piece]) or (length, len(packed))
        if row == len(packed):
            packed.append([])
        packed[row].append(piece)
        room.put(left - sizes[piece], row)
    return packed


def packed_sequences(docs: DataFrame, vocab: str, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """Packed rows (``SCHEMA``) of the texts of ``docs`` (``doc_id, text``).

    ``cumulative_lengths`` starts with 0 and ends each segment; ``position_ids``
    start from 0 in each. ``doc_ids`` and ``parts`` name the document of each
    segment, NULL included, and its part of the document from 0. The room left at
    the end holds token 0 and is not counted. Texts without a token (empty or NULL)
    are in no row.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_ = vocabulary(vocab)
        kind = np.dtype("<u2" if max(vocabulary_.size, length) <= 1 << 16 else "<u4")
        waiting: list[tuple[int | None, int, np.ndarray]] = []
        tokens = 0
        for batch in slices(batches, "text", 8 << 20):
            ids, begin = encoded(batch.column("text"), vocabulary_)
            ids = ids.astype(kind)
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                waiting += [(doc, i, ids[at:min(at + length, b)]) for i, at in enumerate(range(a, b, length))]
            tokens += len(ids)
            if tokens >= block:
                yield from rows(waiting, kind)
                waiting, tokens = [], 0
        yield from rows(waiting, kind)

    def rows(pieces: list[tuple[int | None, int, np.ndarray]], kind: np.dtype) -> Iterator[pa.RecordBatch]:
        packed = best_fit([len(ids) for _, _, ids in pieces], length)
        steps = np.arange(length, dtype=kind)
        for start in range(0, len(packed), 500):
            part = packed[start:start + 500]
            matrix, places = np.zeros((2, len(part), length), kind)
            ends = []
            for row, places_, chosen in zip(matrix, places, part, strict=True):
                at = [0]
                for i in chosen:
                    ids = pieces[i][2]
                    row[at[-1]:at[-1] + len(ids)] = ids
                    places_[at[-1]:at[-1] + len(ids)] = steps[:len(ids)]
                    at.append(at[-1] + len(ids))
                ends.append(at)
            yield pa.RecordBatch.from_arrays([
                pa.array([row.tobytes() for row in matrix], pa.binary()), pa.array([row.tobytes() for row in places], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())), pa.array([at[-1] for at in ends], pa.int32()),
                pa.array([[pieces[i][0] for i in chosen] for chosen in part], pa.list_(pa.int64())),
                pa.array([[pieces[i][1] for i in chosen] for chosen in part], pa.list_(pa.int32()))],
                ["input_ids", "position_ids", "cumulative_lengths", "n_tokens", "doc_ids", "parts"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """All documents as packed sequences of ``LENGTH`` tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names, unless a path is given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_sequences(spark.read.parquet(table_path(base_dir, "documents")), ship_vocabulary(spark, path))
