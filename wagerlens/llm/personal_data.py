"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (:func:`certain_spans`) find the plain cases. Wide
generators then propose overlapping spans, such as each run of groups in a row
of numbers; boosted trees judge them by their format and surroundings, and
those above a calibrated threshold are added where nothing certain is. So a
card beside another card, or a phone number followed by an address, is found
although the strict pattern takes both for one number.

The trees learn from all documents. Right cases are what the
strict patterns accept, and the same spans in forms that those patterns do not
know: phone numbers without country code and spelled-out addresses. Wrong cases
fail a check of their format; what is neither is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.boosting import BoostedTrees
from wagerlens.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
#: Share of accepted spans above a threshold that must be right.
PRECISION = 0.95

#: An address is found from its middle, so that long runs of letters are read once.
NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT = re.compile("@")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Patterns of numbers begin with one set of characters, as ``re`` skips to those several times faster than to anything optional or repeated.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: E-mail addresses that are spelled out, and rows of numbers.
SPELLED_AT = re.compile(r" ?[\[(]at[\])] ?", re.I)
BRACKETED_AT = re.compile(r"[\[(]at[\])]", re.I)
SPELLED_HOST = re.compile(r"[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)+", re.I)
NUMBERS = re.compile(r"[+(0-9](?:(?<=[0-9])|(?<=\+)\(?[0-9]|(?<=\()[0-9])(?:[ ().-]{0,3}[0-9])+")
GROUP = re.compile(r"[0-9]+")
#: Dates, spans of years and amounts like 12 345 678, which are no phone numbers; a country code and what follows it.
OTHER_NUMBERS = re.compile(r"""(?<![0-9])(?:(?:19|20)[0-9]{2}[ .-][01]?[0-9][ .-][0-3]?[0-9]|[0-3]?[0-9][ .-][0-3]?[0-9][ .-](?:19|20)[0-9]{2}
    |(?:19|20)[0-9]{2}[ -]{1,3}(?:19|20)[0-9]{2}|[1-9][0-9]?(?:[ .][0-9]{3})+(?![ .-]?[0-9]))(?![0-9])""", re.X)
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]+")
HINTS = re.compile(r"mail|tel|phone|call|fax|mobil|card|carte|karte|tarjeta|visa|server|host|\bip\b", re.I)

#: Numbers that describe a candidate.
FEATURES = 11

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def addresses(text: str, at: re.Pattern = AT, host: re.Pattern = HOST) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address, from left to right."""
    low = 0
    for m in at.finditer(text):
        start = low + len(text[low:m.start()].rstrip(NAME))
        found = host.match(text, m.end()) if start < m.start() else None
        low = m.end()
        if found:
            low = found.end()
            yield start, low


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) < 256


def certain_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of each pattern's leftmost matches that pass its check, as numbers of ``KINDS``.

    A match that fails is dropped whole: nothing inside it is tried again.
    """
    found = [(start, end, 0) for start, end in addresses(text)]
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    found += [(m.start(), m.end(), 2) for m in CARD.finditer(text)
              if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15] if "+" in text else []
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def candidates(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Possible spans with their features: whole numbers from 0 to 20."""
    spelled = addresses(text, SPELLED_AT, SPELLED_HOST) if BRACKETED_AT.search(text) else ()
    for start, end in (*addresses(text), *spelled):
        plain = SPELLED_AT.sub("@", re.sub(r" ?[\[(]dot[\])] ?", ".", text[start:end], flags=re.I))
        yield (start, end, 0), [0, min(20, plain.partition("@")[2].count(".")), [*addresses(plain)] == [(0, len(plain))], *[0] * 8]
    for m in NUMBERS.finditer(text):
        if m.end() - m.start() < 7:
            continue
        groups = [(g.start(), g.end()) for g in GROUP.finditer(text, m.start(), m.end())]
        hint = bool(HINTS.search(text, max(0, m.start() - 25), m.start()))
        others = [o.span() for o in OTHER_NUMBERS.finditer(text, m.start(), m.end())]
        other_ends = [b for _, b in others]
        code = COUNTRY_CODE.match(text, m.start())
        for i, (start, _) in enumerate(groups):
            digits = ""
            if start > m.start() and text[start - 1] == "(":
                start -= 1
            if start and text[start - 1] == "+":
                start -= 1
            for j in range(i, len(groups)):
                digits += text[groups[j][0]:groups[j][1]]
                if len(digits) > 19:
                    break
                end = groups[j][1]
                if len(digits) >= 4 and end - start >= 7:
                    other = bisect_right(other_ends, start)  # the first one that ends after the start
                    phone = text[start] == "+" or not (
                        code and start == code.end() or other < len(others) and others[other][0] < end)
                    yield from _number(text, start, end, digits, groups[i:j + 1], hint, phone)


def _number(text: str, start: int, end: int, digits: str, groups: list[tuple[int, int]], hint: bool,
            phone: bool) -> Iterator[tuple[Span, list[int]]]:
    span = text[start:end]
    sizes = [b - a for a, b in groups]
    loose = (start == 0 or not (text[start - 1].isalnum() or text[start - 1] in ".-+_(")) + 2 * (
        end == len(text) or not (text[end].isalnum() or text[end:end + 1] in "-_" or text[end] == "." and text[end + 1:end + 2].isdigit()))
    features = [len(digits), len(groups), span[0] == "+", span.count("."), "(" in span, max(sizes), loose, hint]
    if len(groups) == 4 and span.count(".") == 3 and len(span) == len(digits) + 3:
        yield (start, end, 1), [1, *features, max(int(text[a:b]) for a, b in groups) < 256, 0]
    if len(digits) >= 13 and span[0] not in "+(" and "." not in span:
        yield (start, end, 2), [2, *features, passes_luhn(digits), len(set(sizes))]
    if phone and 8 <= len(digits) <= 15:
        yield (start, end, 3), [3, *features, 10 <= len(digits) <= 15, 0]


def fails_check(features: list[int]) -> bool:
    """Whether a candidate of :func:`candidates` cannot be what it is proposed as."""
    if features[0] == 0:
        return not features[2]
    kind, digits, groups, plus, _, _, _, loose, _, valid, _ = features
    if loose != 3:  # a part of a longer word or number
        return True
    if kind == 3:  # without a country code, only its groups tell a phone number from any other
        return not valid if plus else groups == 1
    return not valid or kind == 2 and 4 * groups > digits + 3


def other_form(text: str, span: Span) -> str | None:
    """A certain span as people also write it: an address spelled out, a phone number without its country code."""
    found = text[span[0]:span[1]]
    if span[2] == 0:
        name, _, host = found.partition("@")
        return f"{name} (at) {host.replace('.', ' (dot) ')}"
    code = COUNTRY_CODE.match(found) if span[2] == 3 else None
    return found[code.end():] if code else None


def training_cases(text: str) -> Iterator[tuple[bool, list[int]]]:
    """Features of candidates that are known to be right or wrong."""
    certain = certain_spans(text)
    known = set(certain)
    for span, features in candidates(text):
        if span in known or fails_check(features):
            yield span in known, features
    for span in certain:
        form = other_form(text, span)
        if form:
            before = text[max(0, span[0] - 25):span[0]]
            place = (len(before), len(before) + len(form), span[2])
            yield from ((True, x) for s, x in candidates(before + form + text[span[1]:span[1] + 2]) if s == place)


class Finder:
    """Certain spans of a text, and others that the trees accept."""

    def __init__(self, trees: BoostedTrees, thresholds: list[float]):
        self.trees, self.thresholds = trees, np.array(thresholds)

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Certain spans and added ones; an added span overlaps no other."""
        certain = certain_spans(text)
        free = [(s, x) for s, x in candidates(text) if all(s[1] <= a or b <= s[0] for a, b, _ in certain)] \
            if len(certain) < 100 else self._apart(text, certain)
        if not free:
            return certain, []
        chance = self.trees.chance(np.array([x for _, x in free], np.int64))
        added: list[Span] = []
        taken = bytearray(len(text))
        for i in np.lexsort(([a - b for (a, b, _), _ in free], -chance)):  # of equal ones the longest
            (start, end, kind), _ = free[i]
            if chance[i] >= self.thresholds[kind] and not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                added.append((start, end, kind))
        return certain, added

    @staticmethod
    def _apart(text: str, certain: list[Span]) -> list[tuple[Span, list[int]]]:
        taken = bytearray(len(text))
        for start, end, _ in certain:
            taken[start:end] = b"\1" * (end - start)
        return [(s, x) for s, x in candidates(text) if not any(taken[s[0]:s[1]])]


def learn_finder(docs: DataFrame) -> Finder:
    """Train on every text of ``docs``.

    Half of the texts, by a hash, grow the trees; the others set each kind's
    threshold: the least chance above which at least ``PRECISION`` of the
    known cases are right. A kind without such a threshold gets no additions.
    Cases are counted by their features, small whole numbers, so what reaches the
    driver depends on the forms that occur and not on the number of documents.
    """

    def cases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for half, text in zip(batch.column("half"), batch.column("text"), strict=True):
                found.update((half.as_py(), right, *map(int, x)) for right, x in training_cases(text.as_py()))
            if found:
                half, right, *x = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(half, pa.int32()), pa.array(right), pa.array(list(zip(*x, strict=True)), pa.list_(pa.int32())),
                     pa.array(found.values(), pa.int64())], ["half", "is_right", "features", "times"])

    key = F.xxhash64("text")
    texts = docs.where("text IS NOT NULL").select(F.pmod(F.shiftright(key, 32), F.lit(2)).cast("int").alias("half"), "text")
    counted = texts.mapInArrow(cases, "half int, is_right boolean, features array<int>, times long").groupBy("half", "features").agg(
        *(F.sum(F.when(F.col("is_right") == right, F.col("times")).otherwise(0)).alias(name)
          for name, right in (("positive", True), ("negative", False))))
    rows = counted.orderBy("half", "features").collect()
    halves = []
    for half in (0, 1):
        own = [r for r in rows if r["half"] == half]
        halves.append((np.array([r["features"] for r in own], np.int64).reshape(-1, FEATURES),
                       np.array([r["positive"] for r in own], float), np.array([r["negative"] for r in own], float)))
    trees = BoostedTrees(*halves[0])
    x, positive, negative = halves[1]
    chance = trees.chance(x) if len(x) else positive
    thresholds = []
    for kind in range(len(KINDS)):
        own = np.flatnonzero(x[:, 0] == kind) if len(x) else np.zeros(0, int)
        own = own[np.argsort(-chance[own], kind="stable")]
        right, wrong = np.cumsum(positive[own]), np.cumsum(negative[own])
        good = np.flatnonzero((right >= PRECISION * (right + wrong)) & (right > 0))
        thresholds.append(max(0.5, float(chance[own[good[-1]]])) if len(good) else np.inf)
    return Finder(trees, thresholds)


def span_finder(finder: Finder) -> Callable:
    """A function for text columns: ``array<struct<kind, start, end, certain>>`` in code points, ordered by start and kind."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, certain: boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            certain, added = finder.spans(text.as_py() or "")
            spans = sorted([(*s, True) for s in certain] + [(*s, False) for s in added], key=lambda s: (s[0], s[2], s[1]))
            found.append([{"kind": KINDS[k], "start": a, "end": b, "certain": sure} for a, b, k, sure in spans])
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                   ("certain", pa.bool_())])))

    return find


def with_personal_data(docs: DataFrame, finder: Finder) -> DataFrame:
    """``docs`` with ``personal_data``, the spans of ``text``; a column of that name is replaced. A NULL text has none."""
    return docs.withColumn("personal_data", span_finder(finder)("text"))


def redacted(text: str = "text", spans: str = "personal_data"):
    """The text with each span replaced by its kind, like ``[email]``; of overlapping spans the first counts."""
    return F.expr(f"""aggregate({spans}, struct('' AS done, 0 AS upto), (a, s) -> if(s.start < a.upto, a, struct(
        concat(a.done, substring({text}, a.upto + 1, s.start - a.upto), '[', s.kind, ']') AS done, s.end AS upto)),
        a -> concat(a.done, substring({text}, a.upto + 1)))""")


def listed(spans: str) -> str:
    """SQL for spans as text: ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: certain finds by kind and as a checksum, and all spans."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    found = with_personal_data(docs, learn_finder(docs))
    certain = "filter(personal_data, s -> s.certain)"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(personal_data, s -> s.certain AND s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed(certain)), 256).alias("base_sha256"), F.expr(listed("personal_data")).alias("spans"))
