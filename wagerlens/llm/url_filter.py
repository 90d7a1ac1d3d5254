"""Exact allow and block decisions for URLs from a cascade of Bloom filters.

The first filter holds the listed keys. Of all keys that occur in the corpus,
those it takes for listed by mistake go into a second filter, the listed keys
that the second mistakes into a third, and so on until no mistake is left. For
every key of the corpus the first filter that lacks it settles the question,
so nothing is joined with the list itself.

A hash deals the keys into parts of bounded size, each with a cascade of its own,
and the number of parts grows with the keys. The bits are a table with a row for
each part, a few bits for each key. Spark hands it to every task while it
is small and joins it by part beyond that, so a list may have any length.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.bits import PART
from wagerlens.sources.tables import materialize, table_path

#: Bits for each key and hashes of the first filter and of the others.
FIRST, LATER = (8, 5), (2, 1)
#: Listed keys in a part, about. The first filter mistakes one other key in 46, so a part may have 32 times as many keys in all.
PART_KEYS, OTHERS = 2048, 32
#: Verdict, host and start of the path. A rule holds for the host and its subdomains; the longest decides.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: A page is thin with fewer characters of text than this, and a host is if so large a share of its pages are.
THIN_PAGE, THIN_SHARE = 1000, 0.25


def host(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _held(bits: Column, key: str, level: int, size: int) -> Column:
    """True for every key of a part's filter, and for some others; false where the part has none."""
    held = F.lit(True)
    for bit in _places(key, level, size):
        byte = F.conv(F.hex(F.substring(bits, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        held = held & (F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1)
    return F.coalesce(held, F.lit(False))


def _places(key: str, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range((LATER if level else FIRST)[1])]


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


@dataclass(frozen=True)
class Cascade:
    """Filters that tell listed keys from all others of a universe."""

    #: ``part`` and the bits of its filters, ``level0`` and on; NULL where a filter has no keys.
    bits: DataFrame
    #: Number of parts, and bits in a part's filter of each level.
    parts: int
    sizes: tuple[int, ...]

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """``rows`` with a column ``name``: whether ``key``, from the universe, is listed. A NULL is not."""
        if not self.sizes:
            return rows.withColumn(name, F.lit(False))
        dealt = rows.select(F.struct("*").alias("row"), F.col(key).alias("key"), _part(key, self.parts).alias("part"))
        found = F.lit(len(self.sizes) % 2 == 1)
        for level, size in reversed(list(enumerate(self.sizes))):
            found = F.when(~_held(F.col(f"level{level}"), "key", level, size), level % 2 == 1).otherwise(found)
        return dealt.join(self.bits, "part", "left").select("row.*", (F.col("key").isNotNull() & found).alias(name))


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Filters that tell the keys of ``listed`` from all others of ``universe``.

    Both have one column of keys; repeats and NULLs are ignored, and listed keys
    that the universe lacks are left out.
    """
    listed, universe = (t.toDF("key").where("key IS NOT NULL").distinct() for t in (listed, universe))
    keys = materialize(universe.join(listed.withColumn("listed", F.lit(True)), "key", "left").select(
        "key", F.coalesce("listed", F.lit(False)).alias("listed")), "filter-keys")
    total, count = keys.agg(F.count(F.lit(1)), F.count_if("listed")).first()
    parts = max(1, -(-max(count, total // OTHERS) // PART_KEYS))
    dealt = keys.withColumn("part", _part("key", parts))
    inside, outside = dealt.where("listed").select("key", "part"), dealt.where("NOT listed").select("key", "part")
    sizes, levels = [], []
    while count:
        level = len(sizes)
        size = min(PART, max(64, (LATER if level else FIRST)[0] * -(-count // parts)))
        places = inside.select("part", F.explode(F.array(*_places("key", level, size))).alias("bit"))
        bits = places.groupBy("part").agg(F.substring(
            F.expr("bitmap_construct_agg(bitmap_bit_position(bit + 1))"), 1, -(-size // 8)).alias("bits"))
        bits = materialize(bits, "filter-bits")
        sizes.append(size)
        levels.append(bits.withColumn("level", F.lit(level)))
        mistaken = materialize(outside.join(bits, "part").where(_held(F.col("bits"), "key", level, size)).select("key", "part"),
                               "filter-mistakes")
        inside, outside, count = mistaken, inside, mistaken.count()
    if not sizes:
        return Cascade(keys.limit(0), parts, ())
    table = levels[0]
    for more in levels[1:]:
        table = table.unionByName(more)
    table = table.groupBy("part").agg(*(
        F.first(F.when(F.col("level") == i, F.col("bits")), ignorenulls=True).alias(f"level{i}") for i in range(len(sizes))))
    return Cascade(materialize(table, "filter-cascade"), parts, tuple(sizes))


def judge_urls(pages: DataFrame, blocked_hosts: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` for their ``url``; columns of these names are replaced.

    The longest rule that fits decides. Other URLs are blocked if their host is
    in ``blocked_hosts``. A NULL or one without ``://`` has an empty host and path,
    so that no rule fits, and is allowed unless the empty host is blocked.
    """
    parts = pages.drop("host", "path", "rule", "verdict").withColumn("host", host("url")).withColumn("path", path("url"))
    parts = build_cascade(blocked_hosts, parts.select("host")).mark(parts, "host", "verdict")
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("verdict"), "block").otherwise("allow")
    for decision, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return parts.withColumn("rule", rule).withColumn("verdict", verdict)


def text_length(html: str) -> Column:
    """Characters of text in a page, about: those outside tags, links, scripts and styles; 0 for a NULL."""
    pieces = F.filter(F.split(F.coalesce(html, F.lit("")), "<"), lambda p: ~p.rlike("^(?i)(a|script|style)\\b"))
    return F.aggregate(pieces, F.lit(0), lambda n, p: n + F.length(F.trim(F.substring_index(p, ">", -1))))


def thin_hosts(pages: DataFrame, characters: int = THIN_PAGE, share: float = THIN_SHARE) -> DataFrame:
    """Hosts of ``pages`` (``url, html``) with little to read: so large a ``share`` of their pages has fewer ``characters`` of text.

    URLs without a host are left out.
    """
    measured = pages.select(host("url").alias("host"), (text_length("html") < characters).cast("int").alias("thin"))
    return measured.where("host != ''").groupBy("host").agg(F.avg("thin").alias("thin")).where(F.col("thin") >= share).select("host")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's URL: by the rules, else blocked if its host has little to read."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return judge_urls(pages.select("page_id", "url"), thin_hosts(pages)).select("page_id", "host", "path", "rule", "verdict")
