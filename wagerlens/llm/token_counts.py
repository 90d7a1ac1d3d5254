"""Exact token counts of every prefix of a text, by dynamic programming.

The last token of a prefix is the one that leaves a shorter prefix whose own
last token it does not merge with. So each prefix's count is that of a shorter
one plus 1, and one pass over a text answers how many tokens its first n
characters have and how many characters fit a budget, without encoding again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from wagerlens.llm.tokens import PIECES, REMEMBERED, Vocabulary, distinct_words, joined, ship_vocabulary, vocabulary
from wagerlens.llm.words import slices
from wagerlens.sources.tables import table_path

#: Tokens that a model reads at once.
BUDGET = 512


class PrefixCounter:
    """Token counts of all prefixes of short texts, remembering what recurs."""

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.ranks = vocab, vocab.ranks
        self.pieces = regex.compile(PIECES)
        self.whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=vocab.ranks, special_tokens={})
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.latest: tuple[bytes, list[int], list[bytes]] = (b"", [0], [b""])

    def apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens side by side stay two tokens."""
        found = self.pairs.get((a, b))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            try:
                tokens = self.whole.encode_ordinary((a + b).decode())
            except UnicodeDecodeError:
                tokens = [self.ranks[t] for t in self._merged(a + b)]
            found = self.pairs[a, b] = tokens == [self.ranks[a], self.ranks[b]]
        return found

    def _merged(self, text: bytes) -> list[bytes]:
        """BPE by its definition: join the neighbours of the lowest rank until none can be joined."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def piece(self, text: bytes) -> list[int]:
        """Counts of the first 1, 2, ... bytes of a piece that is encoded alone.

        Starts from what the piece has in common with the one before, which is
        most of it when words come in alphabetical order.
        """
        before, counts, last = self.latest
        same, most = 0, min(len(before), len(text))
        while same < most and before[same] == text[same]:
            same += 1
        counts, last = counts[:same + 1], last[:same + 1]
        ranks, pairs, start = self.ranks, self.pairs, same - len(last[same])
        for end in range(same + 1, len(text) + 1):
            # Exactly one token fits. Most often the last one has grown; else shorter ones are tried first.
            token = text[start:end]
            if token not in ranks or start and not (
                    pairs[last[start], token] if (last[start], token) in pairs else self.apart(last[start], token)):
                for start in range(end - 1, -1, -1):
                    token = text[start:end]
                    if token in ranks and (not start or self.apart(last[start], token)):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        if len(text) > 3:
            self.latest = text, counts, last
        return counts[1:]

    def _characters(self, text: str) -> list[int]:
        """Counts of the first 1, 2, ... characters of a piece."""
        raw = text.encode()
        counts = self.piece(raw)
        if len(raw) == len(text):
            return counts
        return [n for i, n in enumerate(counts, 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]

    def word(self, text: str) -> tuple[int, ...]:
        """Counts of the first 1, 2, ... characters of a text without special strings."""
        found = self.words.get(text)
        if found is None:
            found = self._plain(text) or self._pieces(text)
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            if len(text) <= 32:
                self.words[text] = found
        return found

    def _plain(self, text: str) -> tuple[int, ...] | None:
        """The same for most words: a space, ASCII letters and perhaps a last character that is a piece of its own."""
        if text[:1] == " " and text[1:-1].isalpha() and text.isascii():
            if text[-1].isalpha():
                return tuple(self.piece(text.encode()))
            if text[-1] in ".,;:!?":
                found = self.piece(text[:-1].encode())
                return (*found, found[-1] + 1)
        return None

    def _pieces(self, text: str) -> tuple[int, ...]:
        found, total, before = [], 0, 0
        pieces = self.pieces.findall(text)
        for i, piece in enumerate(pieces):
            counts = self._characters(piece)
            if piece in ("'re", "'ve", "'ll"):
                counts[1] = 2  # cut short, the apostrophe and the letter are pieces of their own
            found += [total + n for n in counts]
            if i and piece[0].isspace() and pieces[i - 1].isspace():
                # Cut after its last space, a run of white space is one piece.
                found[-len(piece)] = total - before + self._characters(pieces[i - 1] + piece[0])[-1]
            before = counts[-1]
            total += before
        return tuple(found)

    def text(self, text: str) -> tuple[int, ...]:
        """Counts of the first 1, 2, ... characters of any text; a special string counts as 1 when it is complete."""
        if not any(s in text for s in self.vocab.special):
            return self.word(text)
        special = regex.compile("|".join(map(regex.escape, self.vocab.special)))
        counts, total, at = [], 0, 0
        for found in [*special.finditer(text), None]:
            plain = text[at:found.start() if found else len(text)]
            # What stands before a special string is encoded alone, and so is a part of the string.
            cut = self.word(plain + (found[0][:-1] if found else ""))
            counts += [total + n for n in cut]
            total += self.word(plain)[-1] if plain else 0
            if found:
                total, at = total + 1, found.end()
                counts.append(total)
        return tuple(counts)


def prefix_token_counts(docs: DataFrame, vocab: str) -> DataFrame:
    """``docs`` with ``prefix_tokens`` in the place of ``text``; a column of that name is replaced.

    ``prefix_tokens[i]`` is the number of tokens of the first ``i + 1`` characters
    (code points), encoded on their own. It is empty for an empty or NULL text.
    ``vocab`` is a name from :func:`wagerlens.llm.tokens.ship_vocabulary`.
    """
    docs = docs.drop("prefix_tokens")
    kept = [c for c in docs.columns if c != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(vocabulary(vocab))
        for batch in slices(batches, "text", 8 << 20):
            index, words, begin = distinct_words(batch.column("text"), tuple(counter.vocab.special))
            known = {w: counter.text(w) for w in sorted(words)}
            counts = [known[w] for w in words]
            within, at = joined(counts, index, np.int32)
            sums = np.concatenate(([0], np.cumsum(np.fromiter((c[-1] for c in counts), np.int64, len(counts))[index])))
            before = sums[:-1] - np.repeat(sums[begin[:-1]], np.diff(begin))
            within += np.repeat(before, np.diff(at)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.ListArray.from_arrays(pa.array(at[begin], pa.int32()), pa.array(within))],
                [*kept, "prefix_tokens"])

    return docs.select(*kept, "text").mapInArrow(count, docs.select(*kept).schema.add("prefix_tokens", ArrayType(IntegerType())))


def token_count(prefix_tokens: str) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def longest_prefix(prefix_tokens: str, budget: int) -> Column:
    """The most characters from the start of a text that have at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a budget of ``BUDGET``.

    The vocabulary is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names, unless a path is given.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    sized = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text")
    counts = prefix_token_counts(sized, ship_vocabulary(spark, path)).withColumn("n_tokens", token_count("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > BUDGET).alias("over_limit"))
