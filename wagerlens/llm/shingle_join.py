"""Groups of documents whose sets of word shingles are alike: an exact Jaccard join.

Two documents are linked when ``100 * common >= percent * union`` holds for
their distinct ``words``-word shingles; a group is whatever links connect.
Candidates come from prefixes of token combinations (a token is a shingle):

1. *Screen.* A set can miss few of its partner's tokens, so enough of its
   lowest-hashed tokens must occur in some other set. Only these tokens are
   shuffled, packed into binary rows; most documents end here.
2. *Prefixes.* The rest order their tokens from rare to frequent. Two similar
   sets share two tokens of their extended prefixes. Rare tokens are indexed
   singly. Frequent ones are indexed as pairs in small sets, where common lines
   would match too much, and singly in large ones; sizes between do both.
3. *Verify.* What the index connects is a family. Its members are compared in
   blocks of bounded size by exact intersection counts, and a block reports
   links that connect its groups, not all pairs.

Equal sets are one candidate however many documents have them. Sets are known
by 64-bit keys of their contents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm import words as W
from wagerlens.llm.bits import bit_field
from wagerlens.operators.components import connected_components
from wagerlens.sources.tables import materialize, table_path

#: Tokens in this many candidate sets or fewer are rare.
RARE = 16
#: Sets of up to this many tokens index pairs of frequent tokens.
SMALL_SET = 64
#: Sets compared at once, and tokens of one group of the screen.
BLOCK_SETS, BLOCK_TOKENS = 1024, 250_000
#: Bytes of text whose shingles a task holds at once.
PIECE = 1 << 20
#: Size of the bit field that marks candidates, at most.
MOST_BITS = 1 << 28


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group, the document's own
    if it is alone. A text with fewer than ``words`` words has one shingle, all
    of it; a NULL text or one without words has none and is linked to nothing.
    Repeated rows are each reported. A row without a ``doc_id`` is reported with
    the group of a document with the same set, or NULL if there is none.
    """
    return _grouped_sets(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def _grouped_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicate_groups` with the keys of each row's set and of its group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(docs.mapInArrow(_Sets(words), "doc_id long, n_shingles long, set_key long"), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    keys = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                         F.first("n_shingles").alias("n"))
    ranked = _ranked_tokens(_candidates(docs, sets, keys, words, percent), percent)
    groups = connected_components(_verified_links(ranked, _families(ranked, percent), percent))
    groups = groups.select(F.col("node").alias("set_key"), F.col("component").alias("group_key"))
    named = keys.join(groups, "set_key", "left").select(
        "set_key", "first_id", F.coalesce("group_key", "set_key").alias("group_key"))
    names = named.groupBy("group_key").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "group_key").select("set_key", "group_key", "component_id")
    return filled.join(named, "set_key", "left").unionByName(sets.where("n_shingles = 0").select(
        "*", F.col("set_key").alias("group_key"), F.col("doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest ``doc_id`` stays.

    Rows without a ``doc_id`` stay. Where several texts have the same ``doc_id``, each is judged by
    its own group, and of those in one group one stays.
    """
    groups = materialize(_grouped_sets(docs, words, percent), "near-duplicate-groups")
    others = materialize(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                           "repeated-ids")
    if repeated.isEmpty():
        return kept
    own = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi").select(
        "doc_id", "set_key", "group_key", "n_shingles").distinct()
    repeats = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"))
    repeats = repeats.select("row", F.col("row.doc_id").alias("doc_id"), _text_key(words)("row.text").alias("set_key"))
    single = repeats.join(own, ["doc_id", "set_key"]).groupBy(
        "doc_id", "group_key", F.when(F.col("n_shingles") == 0, F.col("row.text")).alias("wordless")).agg(
        F.min_by("row", F.struct("set_key", "row.text")).alias("row"))
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(single.select("row.*"))


def _text_key(words: int):
    """A function for text columns that gives the key of a text's shingle set."""

    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        return pa.array([_set_key(s) for start, count in W.cuts(texts, PIECE)
                         for s in W.shingle_sets(texts.slice(start, count), words)], pa.int64())

    return key


def shingle_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")))


def _needed(n, percent: int):
    """Tokens that a set of ``n`` shares with any partner, at least."""
    return -(-n * percent // 100)


def _set_key(tokens: np.ndarray) -> int:
    with np.errstate(over="ignore"):
        return int(W.mixed(W.mixed(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


class _Sets:
    """Size and key of each text's shingle set."""

    def __init__(self, words: int):
        self.words = words

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text", PIECE):
            sets = W.shingle_sets(batch.column("text"), self.words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "set_key"])


class _ScreenedTokens:
    """Each set's lowest-hashed tokens, dealt out to ``blocks`` with the keys of their sets.

    A token that two sets of one batch hold is known to be shared: its holders
    are counted at once and only one entry, with the key 0, tells the block.
    """

    def __init__(self, words: int, percent: int, blocks: int):
        self.words, self.percent, self.blocks = words, percent, blocks

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text", PIECE):
            sets = [s for s in W.shingle_sets(batch.column("text"), self.words) if len(s)]
            if not sets:
                continue
            sizes = [len(s) - _needed(len(s), self.percent) + -(-len(s) // 10) for s in sets]
            tokens = np.concatenate([s[:k] for s, k in zip(sets, sizes, strict=True)])
            keys = np.repeat(np.array([_set_key(s) for s in sets], np.int64), [min(len(s), k) for s, k in
                                                                              zip(sets, sizes, strict=True)])
            order = np.argsort(tokens)
            tokens, keys = tokens[order], keys[order]
            shared, first = _held_by_several(tokens, keys)
            owners, counts = np.unique(keys[shared], return_counts=True)
            keys = np.where(shared, 0, keys)
            sent = ~shared | first
            tokens, keys = tokens[sent], keys[sent]
            block = (W.mixed(tokens) % np.uint64(self.blocks)).astype(np.int32)
            order = np.argsort(block, kind="stable")
            tokens, keys, block = tokens[order], keys[order], block[order]
            at = np.flatnonzero(np.diff(block, prepend=-1))
            ends = [*at[1:].tolist(), len(block)]
            rows = list(zip(at.tolist(), ends, strict=True))
            empty = [b""] * (len(rows) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block[at]), pa.array([tokens[a:b].tobytes() for a, b in rows], pa.binary()),
                 pa.array([keys[a:b].tobytes() for a, b in rows], pa.binary()),
                 pa.array([owners.tobytes(), *empty], pa.binary()),
                 pa.array([counts.astype(np.int64).tobytes(), *empty], pa.binary())],
                ["block", "tokens", "keys", "owners", "counts"])


def _held_by_several(tokens: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of entries sorted by token: whether two different keys hold its token, and whether it is its token's first."""
    first = np.ones(len(tokens), bool)
    first[1:] = tokens[1:] != tokens[:-1]
    run = np.cumsum(first) - 1
    begin = np.flatnonzero(first)
    several = np.minimum.reduceat(keys, begin) != np.maximum.reduceat(keys, begin) if len(begin) else first
    return several[run], first


def _count_shared(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many tokens each set has in this block that another set has too."""
    got = {name: [] for name in ("tokens", "keys", "owners", "counts")}
    for batch in group:
        for name, parts in got.items():
            parts.extend(np.frombuffer(x, np.uint64 if name == "tokens" else np.int64)
                         for x in batch.column(name).to_pylist())
    tokens, keys, owners, counts = (np.concatenate(parts) for parts in got.values())
    order = np.argsort(tokens)
    tokens, keys = tokens[order], keys[order]
    run_known = np.zeros(0, bool)
    if len(tokens):
        begin = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        known = np.logical_or.reduceat(keys == 0, begin)
        run_known = known[np.cumsum(np.concatenate(([True], tokens[1:] != tokens[:-1]))) - 1]
    shared, _ = _held_by_several(tokens, keys)
    found, times = np.unique(keys[(shared | run_known) & (keys != 0)], return_counts=True)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([found, owners])), pa.array(np.concatenate([times.astype(np.int64), counts]))],
        ["set_key", "shared"])


def _candidates(docs: DataFrame, sets: DataFrame, keys: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_key, n, tokens`` of the sets that pass the screen, each once."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = 1 + int(total) // (3 * BLOCK_TOKENS)
    dealt = docs.select("text").mapInArrow(
        _ScreenedTokens(words, percent, blocks), "block int, tokens binary, keys binary, owners binary, counts binary")
    shared = dealt.groupBy("block").applyInArrow(_count_shared, "set_key long, shared long")
    shared = shared.groupBy("set_key").agg(F.sum("shared").alias("shared"))
    # Partners may be a fifth smaller, and so have listed fewer tokens.
    passed = shared.join(keys, "set_key").where(
        F.col("shared") >= F.col("copies") * F.greatest(F.lit(1), F.floor(F.col("n") * percent / 1000)))
    passed = materialize(passed.select("first_id"), "screened-sets")
    bits = min(MOST_BITS, 64 * passed.count()) + 1
    marked = docs.sparkSession.sparkContext.broadcast(
        bytes(bit_field(passed.select(F.pmod(F.coalesce("first_id", F.lit(-1)), F.lit(bits)).alias("bit")), bits)))
    tokens = docs.mapInArrow(_TokenLists(words, bits, marked), "set_key long, n int, tokens array<long>")
    return materialize(tokens.dropDuplicates(["set_key"]), "candidate-sets")


class _TokenLists:
    """The tokens of the texts whose ids are marked in a bit field, and of a few others that share a bit.

    The field has a fixed size at most and spares a shuffle of the texts; candidates too many are no harm.
    """

    def __init__(self, words: int, bits: int, marked: Broadcast):
        self.words, self.bits, self.marked = words, bits, marked

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = np.frombuffer(self.marked.value, np.uint8)
        for batch in batches:
            place = batch.column("doc_id").fill_null(-1).to_numpy() % self.bits
            batch = batch.filter(pa.array(field[place // 8] >> (place % 8).astype(np.uint8) & 1 == 1))
            for part in W.slices(iter([batch]), "text", PIECE):
                sets = [s for s in W.shingle_sets(part.column("text"), self.words) if len(s)]
                ends = np.cumsum([0] + [len(s) for s in sets])
                flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array(np.diff(ends), pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["set_key", "n", "tokens"])


def _ranked_tokens(candidates: DataFrame, percent: int) -> DataFrame:
    """``set_key, n, ranked``: the tokens that other candidates have too, from rare to frequent.

    Tokens of one candidate alone come before all others in its order; they
    match nothing, so only their number matters, which is ``n - size(ranked)``.
    """
    tokens = candidates.select("set_key", "n", F.explode("tokens").alias("token"))
    often = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = tokens.join(often, "token").groupBy("set_key", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("ranked"))
    return materialize(ranked.where(F.size("ranked") * 100 >= F.col("n") * percent), "ranked-sets")


def _families(ranked: DataFrame, percent: int) -> DataFrame:
    """``set_key, family``: the sets that a chain of common prefix tokens or token pairs connects."""
    n = F.col("n")
    slots = F.size("ranked") - F.ceil(n * percent / 100).cast("int") + 2
    prefix = ranked.select("set_key", "n", F.slice("ranked", 1, F.greatest(slots, F.lit(0))).alias("prefix"))
    signatures = prefix.select("set_key", F.explode(F.expr(f"""
        concat(
            transform(filter(prefix, x -> x.sets <= {RARE} or n * 100 >= {SMALL_SET * percent}), x -> x.token),
            if(n > {SMALL_SET}, array(), flatten(transform(
                filter(prefix, x -> x.sets > {RARE}),
                (x, i) -> transform(slice(filter(prefix, y -> y.sets > {RARE}), i + 2, {SMALL_SET}),
                                    y -> xxhash64(x.token, y.token))))))""")).alias("signature"))
    first = signatures.groupBy("signature").agg(F.min("set_key").alias("first"), F.max("set_key").alias("last"))
    links = signatures.join(first.where("first < last"), "signature").where("set_key > first")
    return connected_components(links.select("set_key", "first")).select(
        F.col("node").alias("set_key"), F.col("component").alias("family"))


def _verified_links(ranked: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``(set_key, other)`` that connect the sets of each group. Large families are compared block by block."""
    blocks = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    members = families.join(blocks, "family").join(ranked, "set_key").select(
        "family", "blocks", "set_key", "n", F.transform("ranked", lambda x: x["token"]).alias("tokens"),
        F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("own"))
    met = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).where("blocks = 1 or own != other")
    met = met.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    return met.select("family", "low", "high", "set_key", "n", "tokens").groupBy("family", "low", "high").applyInArrow(
        _verifier(percent), "set_key long, other long")


def _verifier(percent: int):
    """A function that compares all sets of one block and links those alike."""
    def verify(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        sizes = table.column("n").to_numpy().astype(np.int64)
        tokens = table.column("tokens").combine_chunks()
        rows = np.repeat(np.arange(len(keys)), tokens.value_lengths().to_numpy())
        _, columns = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        common = np.zeros((len(keys), len(keys)), np.float32)
        width = max(256, min(4096, (8 << 20) // (4 * len(keys))))
        for start in range(0, int(columns[-1]) + 1, width):
            a, b = np.searchsorted(columns, (start, start + width))
            held = np.zeros((len(keys), width), np.float32)
            held[rows[a:b], columns[a:b] - start] = 1
            common += held @ held.T
        linked = np.empty(common.shape, bool)
        for i, shared in enumerate(common):  # a row at a time: the union of all pairs would take four times the memory of ``common``
            linked[i] = 100 * shared.astype(np.int64) >= percent * (sizes[i] + sizes - shared.astype(np.int64))
        np.fill_diagonal(linked, True)
        return pa.table({"set_key": keys, "other": keys[_lowest_reachable(linked)]})

    return verify


def _lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            reached = frontier = linked[i]
            while frontier.any():
                frontier = linked[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            label[reached] = i
    return label
