"""The main text of built web pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from wagerlens.llm.main_text import main_text, page_texts, with_main_text

LONG = "The river runs past the mill and on to the sea, and the people of the town have always lived by it. " * 2
MORE = "In the spring the water is high, so the old bridge has to be closed for a week or two, and this year for three."
A, B = " ".join(LONG.split()), MORE


@pytest.mark.parametrize("page, expected", [
    (None, []), ("", []), ("  \n ", []), ("<html><body></body></html>", []),
    # An article keeps its short blocks, whatever surrounds it.
    (f"<nav><a href='/'>Home</a></nav><article><h1>Mill</h1><p>{A}</p><p>So.</p></article><footer>All of it is ours.</footer>",
     ["Mill", A, "So."]),
    ("<article><p>Brief.</p></article><div>Other</div>", ["Brief."]),
    # Without one, short blocks follow the nearest decided block and headings the next.
    (f"<div><a href='/a'>News</a></div><div>Menu</div><div><a href='/b'>Sport</a></div><h2>Mill</h2><div>{A}</div><div>So.</div><div>{B}</div>"
     "<h3>Links</h3><ul><li><a href='/c'>One more story of the day</a></li></ul>", ["Mill", A, "So.", B]),
    # Parts that say what they are.
    (f"<body class='has-sidebar'><header class=top><h1>Site</h1></header><div class='cookie-notice'>{B}</div><p>{A}</p>"
     f"<div id=comments><article><p>{B}</p></article></div><aside>{B}</aside><div style='display: none'>{B}</div>"
     f"<div class='adBox'>{B}</div><div role=navigation>{B}</div>", [A]),
    (f"<article><header><h1>Mill</h1></header><p>{A}</p><div class=share>Tell a friend</div><footer>{B}</footer></article>", ["Mill", A]),
    # A form to fill in goes; one around the whole page does not.
    (f"<p>{A}</p><p>{A}</p><form><p>{B}</p><input name=q></form>", [A, A]),
    (f"<form action='/'><p>{A}</p></form>", [A]),
    # White space, character references and markup inside a block.
    ("<main><p>a&amp;b &lt;i&gt;\n\t &eacute;&#233;&nbsp;<b>x</b>y<br>z</p><p>one<br><br>two</p></main>", ["a&b <i> éé xy z", "one", "two"]),
    # Scripts hold anything, and what is never closed does no harm.
    (f"<script>var a = '<p>no</p>';</script><style>p > a {{}}</style><!-- <p>no</p> --><nav><ul><li>Home<article><p>{A}<p><b>{B}</article>",
     [A, B]),
    (f"<p class=ad>{B}<p>{A}", [A]), (f'<p title="a > b">{A}</p>', [A]), (f"<main>1 < 2 and 3 <4<p>{A}", ["1 < 2 and 3 <4", A]),
    (f"<main>{A}<!-- open <p>{B}", [A]), (f"<main>{A}<script> open <p>{B}", [A]),
])
def test_pages(page, expected):
    assert main_text(page) == "\n\n".join(expected)


@pytest.mark.parametrize("part", ["<", "<a", "<div>", "<!--", "</p", '<p class="', "<b>x", "&amp", "<br>", " ", "<p>So.", "<p hidden=", "<script>"])
def test_time_grows_with_length(part):
    start = time.monotonic()
    main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 10


def test_table_with_odd_rows(spark):
    rows = [(1, f"<p>{A}</p>", "old", "x"), (1, f"<p>{A}</p>", "old", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, label string")
    got = with_main_text(pages)
    assert got.columns == ["page_id", "label", "text"]
    assert sorted((r.text, r.label) for r in got.collect() if r.label) == [(A, "x")] * 2
    assert with_main_text(pages.limit(0)).count() == 0


def test_every_page_is_reported(spark, odd):
    got = page_texts(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/pages.parquet").count()
    assert got.where("n_chars != length(text) OR text IS NULL").count() == 0
