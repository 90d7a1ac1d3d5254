"""Operators on documents against brute force over small built tables."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest

import corpus_pipeline
from wagerlens.llm import decontamination, language, mixing, personal_data, sharding, shingle_join, spotsigs, url_filter, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and to in stone river cloud paper green seven under night horse glass winter train music bread light".split()


def prose(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(["", "s", "ly", "er"]) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up prose with exact copies, chains of edited copies, shared passages, and odd rows."""
    rng = random.Random(3)
    made: list[str | None] = [None, "", " \n\t", "One.", "one.", "two words", "Two\nwords"]
    passage = prose(rng, 60)
    for _ in range(12):
        made.append(" ".join(prose(rng, 40) + passage + prose(rng, 40)))
    for size in (8, 60, 200):
        words = prose(rng, size)
        for _ in range(12):
            made += [" ".join(words)] * rng.choice([1, 1, 3])
            words = words[:]
            words[rng.randrange(size)] = rng.choice(WORDS) + "ing"
    made += [" ".join(prose(rng, 5000))] * 2
    return dict(enumerate(made))


def groups(keys, alike) -> dict[int, int]:
    label = {k: k for k in keys}
    for a, b in itertools.combinations(sorted(keys), 2):
        if alike(a, b) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a and b else 0.0


@pytest.mark.parametrize("block", [1024, 4])
def test_shingle_groups(spark, texts, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    sets = {k: shingles(t) for k, t in texts.items()}
    expected = groups(texts, lambda a, b: jaccard(sets[a], sets[b]) >= 0.8)
    got = shingle_join.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected


def test_spot_groups(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", spotsigs.signatures("text").alias("s")).collect()}
    expected = groups(texts, lambda a, b: jaccard(sets[a], sets[b]) >= 0.8)
    assert {r.doc_id: r.component_id for r in spotsigs.similar_documents(docs).collect()} == expected
    assert sets[3] and sets[3] == sets[4] and not sets[0]


def test_shards_are_even_and_repeatable(spark):
    rows = [(i, None if i % 9 == 0 else f"t{i}", "x") for i in range(1003)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    first = sharding.shuffled_shards(docs, 7).collect()
    again = sharding.shuffled_shards(docs.repartition(5), 7).collect()
    assert len(first) == len(rows) and Counter(first) == Counter(again)
    slots = {s: sorted(r.slot for r in first if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled_shards(docs.limit(0), 7).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 7, 257, 5000])
def test_permutation(spark, count):
    places = [r[0] for r in spark.range(count).select(sharding.permuted("id", count, seed=9)).collect()]
    assert sorted(places) == list(range(count))


def test_mix_follows_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 4000, "b": 300, "c": 900, None: 50}
    rows = [(i, "w " * rng.randrange(0, 9), s) for i, s in enumerate(itertools.chain(*([k] * n for k, n in sizes.items())))]
    rows.append((None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", mixing.word_count("text"))
    mix = mixing.fair_mix(docs).collect()
    assert len(mix) == len(rows)
    own = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in sizes}
    # Shares by weight 1, 2, 3, 1; sources that would exceed three times their size stop there.
    targets, total = {}, sum(own.values())
    weight = dict(zip(["a", "b", "c", None], [1, 2, 3, 1], strict=True))
    while True:
        rest, left = {s: w for s, w in weight.items() if s not in targets}, total - sum(targets.values())
        full = [s for s, w in rest.items() if left * w / sum(rest.values()) > 3 * own[s]]
        if not full:
            targets |= {s: left * w / sum(rest.values()) for s, w in rest.items()}
            break
        targets |= {s: 3 * own[s] for s in full}
    for source, target in targets.items():
        mine = [r for r in mix if r.row.source == source]
        assert all(abs(r.target - target) < 1e-6 for r in mine)
        assert abs(sum(r.size * len(r.finished) for r in mine) - target) <= 9
    assert mixing.fair_mix(docs.limit(0)).count() == 0


def test_url_rules_and_cascade(spark):
    urls = ["https://Sub.Example.ORG/es/1?x", "http://example.org/en/17", "http://example.org/en/2", "http://a.com/fr/#x",
            "http://a.com/de/", "http://notexample.org", "no url", None, "ftp://spam.net?x=://b/", "http://good.net/p"]
    # Columns named like the filter's own stay as they are.
    rows = [(i, u, "k", i, "r") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, key string, part long, row string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame([("spam.net",), ("spam.net",), ("unseen.net",), (None,)], "h string"))
    assert all((r.key, r.part, r.row) == ("k", r.page_id, "r") for r in judged.collect())
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()}
    assert got == {
        0: ("sub.example.org", "/es/1", "example.org/es/", "block"), 1: ("example.org", "/en/17", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"), 3: ("a.com", "/fr/", "com/fr/", "allow"), 4: ("a.com", "/de/", "com/de/", "block"),
        5: ("notexample.org", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("spam.net", "", None, "block"), 9: ("good.net", "/p", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), pages.select("url")).count() == 0


@pytest.mark.parametrize("one_in, part_keys", [(7, 2048), (7, 50), (5000, 50), (1, 2048)])
def test_cascade_is_exact_over_its_universe(spark, monkeypatch, one_in, part_keys):
    monkeypatch.setattr(url_filter, "PART_KEYS", part_keys)
    keys = spark.range(20_000).selectExpr("concat('host', id) AS key", f"id % {one_in} = 0 AS listed")
    cascade = url_filter.build_cascade(keys.where("listed").select("key"), keys.select("key"))
    marked = cascade.mark(keys.unionByName(keys.limit(5)), "key", "found")
    assert marked.count() == 20_005 and marked.where("found != listed OR found IS NULL").count() == 0
    assert part_keys > 50 or cascade.parts > 10


def test_nothing_is_listed_by_an_empty_list(spark):
    keys = spark.createDataFrame([("a",), (None,)], "key string")
    assert [r.found for r in url_filter.build_cascade(keys.limit(0), keys).mark(keys, "key", "found").collect()] == [False, False]


def test_thin_hosts(spark):
    # Pages made up for this test: links, scripts and styles are no text to read.
    full = "<html><p>" + "word " * 300 + "</p>"
    thin = "<script>" + "x" * 2000 + "</script><A href='x'>" + "link " * 400 + "</a><article>short</article>"
    rows = [("http://full.net/1", full), ("http://Thin.net/1", thin), ("http://thin.net/2", None), ("http://thin.net/3", full),
            *[("http://mixed.net/", full)] * 4, ("http://mixed.net/", ""), ("no url", ""), (None, "<" * 100_000)]
    assert [r.host for r in url_filter.thin_hosts(spark.createDataFrame(rows, "url string, html string")).collect()] == ["thin.net"]


def test_languages_of_documents_kept_from_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    right = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert right.where("lang = lang_pred").count() >= 0.97 * right.count()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, None, "en"), (3, "", None), (4, "12 !", "fr"), (5, "le chat et le chien", "fr")],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.with_language(docs, language.learn_profiles(docs)).collect()}
    assert got == {1: "en", 2: "und", 3: "und", 4: "und", 5: "fr"}
    assert {r.lang_pred for r in language.with_language(docs, {}).collect()} == {"und"}


def test_texts_in_no_known_language_go(spark, sf001):
    # Random letters and sentences made up for this test.
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = ["sdkfjh sdkfjhsd fkjsdhf kjsdhfkjsd hfksdjhf", "Жили были дед и баба", "To jest tekst w jezyku polskim ktorego nikt tutaj nie rozumie"]
    short = ["the cat", "Yes.", "Good morning"]
    more = spark.createDataFrame([(-1 - i, t, None, None, 1) for i, t in enumerate(odd + short)], SCHEMA).select(*docs.columns)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(more), sf001)
    assert {r.text for r in kept.where("doc_id < 0").collect()} == set(short)
    assert kept.where("doc_id >= 0").count() == docs.where(r"text RLIKE '\\p{L}'").count()


def test_languages_are_guessed_once_for_the_median_score(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("12 !", "en"), ("le chat et le chien", "fr")], "text string, lang string")
    median = language.median_score(docs, language.learn_profiles(docs))
    assert median._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert 0 < median.first()[0] <= 1


def test_certain_and_added_personal_data(spark):
    # All addresses and numbers are made up for this test.
    plain = ["write to a.b@mail.example.com now", "host 10.20.30.40 is down", "card 4111111111111111 expired", "call +1 (555) 010-9999 today",
             "number 4111111111111112 is no card", "300.1.2.3 and 12 and 5555", "", None, "paid with 5555555555554444 twice"]
    assert [[personal_data.KINDS[k] for _, _, k in personal_data.certain_spans(t or "")] for t in plain] == [
        ["email"], ["ip"], ["card"], ["phone"], [], [], [], [], ["card"]]
    many = [(i, f"{t} {i}x" if t else t) for i, t in enumerate(plain * 60)]
    docs = spark.createDataFrame(many, "doc_id long, text string")
    finder = personal_data.learn_finder(docs)
    odd = spark.createDataFrame([(1, "ré two: 4111111111111111 4111111111111111 end"), (2, None)], "doc_id long, text string")
    got = personal_data.with_personal_data(odd, finder).withColumn("clean", personal_data.redacted()).orderBy("doc_id").collect()
    assert [(s.start, s.end, s.certain) for s in got[0].personal_data] == [(8, 24, False), (25, 41, False)]
    assert got[0].clean == "ré two: [card] [card] end" and got[1].clean is None


def test_frequent_other_forms_of_personal_data_are_found(spark):
    # All addresses and numbers are made up for this test.
    plain = ["write to a.b{0}@mail.example.com now", "call +1 (555) 010-{0} today", "or +1 555-010-{0} at night", "card 4111111111111111 expired", "host 10.20.30.40 is down"]
    other = ["write to a.b{0} (at) mail (dot) example (dot) com now", "call (555) 010-{0} today", "or 555-010-{0} at night"]
    wrong = ["on 2024-01-15 12 of them", "from 1990-1995 on", "paid 12 345 678 in all", "order 10203{0}77 left", "token a5550109{0}b"]
    rows = [(i, t.format(1000 + i)) for i, t in enumerate((plain + other * 2 + wrong) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = personal_data.with_personal_data(docs, personal_data.learn_finder(docs)).withColumn("clean", personal_data.redacted())
    assert {r.clean for r in got.where("size(personal_data) > 0").collect()} == {
        "write to [email] now", "call [phone] today", "or [phone] at night", "card [card] expired", "host [ip] is down"}
    assert got.where("size(personal_data) > 0").count() == 40 * (len(plain) + 2 * len(other))


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(11)
    item = [f"{w}{i % 7}" for i, w in enumerate(prose(rng, 30))]
    edited = item[:]
    edited[4], edited[17] = "changed", "words"
    del edited[10]
    around = lambda words: " ".join(prose(rng, 80) + words + prose(rng, 80))
    rows = [(1, around(item)), (2, around(edited).upper() + "!"), (3, around(item[:5])), (4, around([])), (5, None), (6, ""), (None, around(item))]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "of the"), (9, None)], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (2, 7), (None, 7)}
    assert next((r.first_word, r.end_word, r.score) for r in got if r.doc_id == 1) == (80, 110, 1.0)
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {3, 4, 5, 6}


def test_edited_copies_of_a_frequent_passage_are_found(spark):
    """Made-up texts: a third of them hold the item, and one copy for each of its words has that word changed."""
    item = [f"word{i}" for i in range(12)]
    rng = random.Random(12)
    rows = [(i, " ".join(item if i % 3 == 0 else prose(rng, 12))) for i in range(6000)]
    rows += [(10_000 + i, " ".join([*item[:i], "changed", *item[i + 1:]])) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert got == {*range(0, 6000, 3), *range(10_000, 10_012)}


def test_long_parts_of_long_items_are_found(spark):
    items = {59: [f"a{i}" for i in range(59)], 500: [f"b{i}" for i in range(500)]}
    rng = random.Random(13)
    parts = [items[59][30:53], items[500][200:390], items[59][:12], items[500][:12]]
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 80) + part + prose(rng, 80))) for i, part in enumerate(parts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items.items()], "item_id long, text string")
    got = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.end_word) for r in got} == {(0, 59, 80, 103), (1, 500, 80, 270)}


def test_alignment_score():
    from numpy import array

    assert decontamination.align(array([1, 2, 3, 4]), array([9, 1, 2, 4, 9])) == (2, 3)
    assert decontamination.align(array([1, 2, 3, 4, 5, 6]), array([1, 2, 3, 5, 6])) == (4, 5)


def test_pipeline_keeps_columns_and_one_of_each_group(spark, texts, tmp_path):
    rows = [(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in texts.items()] + [(5, "two words", "en", "s2", 9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.limit(0).select("doc_id", "text").withColumnRenamed("doc_id", "item_id").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    known = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    single = corpus_pipeline.near_duplicates(spark, known, str(tmp_path))
    assert known.columns == single.columns == docs.columns
    sets = {k: shingles(t) for k, t in texts.items() if t and t.strip()}
    expected = groups(sets, lambda a, b: jaccard(sets[a], sets[b]) >= 0.8)
    assert sorted(r.doc_id for r in single.collect()) == sorted(set(expected.values()))
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == [*docs.columns, "shard", "slot"] and final.count() > 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path)).select(*docs.columns)
        assert empty.count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    """Made-up texts; 5 and 6 are each used for two: a near copy of 1 and another text, and two near copies."""
    rng = random.Random(14)
    first, other, third = (prose(rng, 100) for _ in range(3))
    near = lambda words: [*words[:-1], "changed"]
    rows = [(1, first), (5, near(first)), (5, other), (6, third), (6, near(third)), (7, near(other))]
    docs = spark.createDataFrame([(i, " ".join(words), "en", "s", 1) for i, words in rows], SCHEMA)
    got = [(r.doc_id, r.text.split()[:99]) for r in shingle_join.one_of_each_group(docs).collect()]
    assert sorted(got) == [(1, first[:99]), (5, other[:99]), (6, third[:99])]


def test_near_duplicates_without_ids(spark):
    """Candidates are found by id; made-up rows without one take part all the same."""
    words = [f"word{i}" for i in range(100)]
    edited = words[:50] + ["other"] + words[51:]
    rows = [(None, " ".join(words), None, None, None), (None, " ".join(edited), None, None, None)]
    alone = shingle_join.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r) for r in alone.collect()] == [(None, 96, None)] * 2
    named = [*rows, (5, " ".join(words[:99]), None, None, None)]
    found = shingle_join.near_duplicate_groups(spark.createDataFrame(named, SCHEMA))
    assert {r.component_id for r in found.collect()} == {5}


def test_set_phrases_are_no_passages_of_short_items(spark):
    rows = [(1, "Nobody knows what is the capital gain on such a sale"), (2, "So: what is the capital of the smallest island state? Tell me."),
            (3, "what is the capital of the largest island state")]
    benchmark = spark.createDataFrame([(1, "What is the capital of the smallest island state?"), (2, "Tell me what is new")], "item_id long, text string")
    got = decontamination.benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(2, 1)]


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    names = ["score", "lang_pred", "_guess", "_words", "size", "row", "piece", "set_key", "component_id"]
    rng = random.Random(6)
    rows = [(i, " ".join(prose(rng, 60)), "en", "web", *(f"{n} {i}" for n in names)) for i in range(60)]
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(got) == 60 and all(r[n] == f"{n} {r.doc_id}" for r in got for n in names)


def test_shingles_of_a_large_batch_are_made_in_pieces_and_its_memory_goes_back(spark, monkeypatch):
    pieces, pool = [], Mock()
    made = words.shingle_sets
    monkeypatch.setattr(words, "shingle_sets", lambda texts, size: pieces.append(texts.nbytes) or made(texts, size))
    monkeypatch.setattr(words.pa, "default_memory_pool", lambda: pool)
    texts = pa.array([f"{i} made up words " * 5_000 for i in range(40)])
    assert len(set(shingle_join._text_key(5).func(texts).to_pylist())) == 40
    assert len(pieces) > 1 and max(pieces) < 1.1 * shingle_join.PIECE
    pool.release_unused.assert_called_once_with()
