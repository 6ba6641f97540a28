"""Main text of pages made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.llm.html_text import main_text, main_text_of

PROSE = "The cat is on the mat and it is warm in the sun for all of us that have come to see it today."
RUSSIAN = "Кошка сидела возле окна и смотрела, как медленно падает снег на крыши старого города."
CHINESE = "那只猫坐在窗边，看着雪慢慢落在老城的屋顶上，直到天黑才离开。"
POLISH = "Kot siedział przy oknie, patrząc, jak śnieg powoli pokrywa dachy starego miasta, aż zapadł zmrok."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain text", "plain text"),
        ("<p>a &lt b &amp;amp; &eacute;<script>var t='</p>'</script>\n c", "a < b &amp; é c"),
        (f"<nav><a href=/>Home</a></nav><header>Site</header><article><header><h1>Title</h1></header><p>{PROSE}<p>Short.</article><footer>f</footer>", f"Title\n\n{PROSE}\n\nShort."),
        (f"<article><p>{PROSE}</p><div class='comments'><article>{PROSE} Nice!</article></div><form>{PROSE}</form><p>End</p></article>", f"{PROSE}\n\nEnd"),
        (f"<div>Menu</div><div><a href=a>{PROSE}</a></div><div>{PROSE}</div><div>By me</div>", f"{PROSE}\n\nBy me"),
        (f"<body class=no-sidebar><div class=sidebar>{PROSE}</div><div id=cookie-notice>{PROSE}</div><p>{PROSE}<br>x", f"{PROSE} x"),
        ("<main><ul><li>one<li>two</ul></main></div></p>", "one\n\ntwo"),
        ("<p>cut off <b", "cut off"),
        (f"<html><head><title>Site</title><meta charset=utf-8><body><p>{PROSE}</p>", PROSE),
        (f"<head><title>Site</title><script>x</script><div><p>{PROSE}</p></div>", PROSE),
        (f"<head><title>Site</title>{PROSE}", PROSE),
        (f"<div class='page has-sidebar'><div class=sidebar>{PROSE}</div><p>{PROSE} End</p></div><footer>f</footer>", f"{PROSE} End"),
        (f"<div class='layout sidebar'><nav>Menu</nav><article><h1>Title</h1><p>{PROSE}</p></article><div class=comments><article>{PROSE}</article></div></div>", f"Title\n\n{PROSE}"),
        (f"<form id=aspnetForm><div id=menu>Menu</div><div>{PROSE}</div><div class=newsletter>{PROSE}</div></form><footer>f</footer>", PROSE),
        (f"<div class=related><article>{PROSE}</article></div><form><div class=widget><main><p>{PROSE} End</p></main></div></form>", f"{PROSE} End"),
        (f"<p>{PROSE}</p><form>{PROSE} Send</form><div class=share>{PROSE}</div>", PROSE),
    ],
)
def test_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("prose", [RUSSIAN, CHINESE, POLISH, "短い文。"])
def test_languages_without_stop_words(prose):
    page = f"<nav>Menu</nav><div><p>{prose}</p><p>{prose}</p><p>{prose}</p></div><div class=cookies>{PROSE * 9}</div><footer>f</footer>"
    assert main_text(page) == "\n\n".join([prose] * 3)


def test_linked_text_of_the_article_stays():
    sources = "".join(f"<li><a href=/{k}>{k}</a>" for k in ("Atlas", "Almanac", "Gazette"))
    article = f"<h1><a href=/1>Title</a></h1><ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><p>{PROSE}</p><p><a href=/2>{PROSE}</a> See it.</p><p><a>More</a></p>"
    page = f"<article>{article}<h2>Sources</h2><ul>{sources}</ul></article>"
    assert main_text(page).split("\n\n") == ["Title", PROSE, f"{PROSE} See it.", "More", "Sources", "Atlas", "Almanac", "Gazette"]


@pytest.mark.parametrize("name", ["social", "related", "share", "notice", "comments", "social-history", "share-prices", "related_work", "notice-period"])
def test_names_made_from_titles_remove_nothing(name):
    parts = [f"<section id={name}><h2 id={name} class={name}>Title</h2><p id={name} class={name}>{PROSE}</p></section>", f"<div id={name}>{PROSE} More.</div>"]
    expected = f"Start\n\nTitle\n\n{PROSE}\n\n{PROSE} More."
    assert main_text(f"<nav>Menu</nav><article><h1>Start</h1>{''.join(parts)}<div class='share-buttons'>{PROSE}</div></article>") == expected
    assert main_text(f"<nav>Menu</nav><main><h1>Start</h1>{''.join(parts)}<ul class='ad ad-300x250'>{PROSE}</ul></main>") == expected
    assert main_text(f"<div><h1>Start</h1>{parts[0]}</div><footer>f</footer>") == f"Start\n\nTitle\n\n{PROSE}"


def test_word_lists_beside_running_text_are_dropped():
    words = "Lamps Chairs Tables Shelves Carpets Curtains Mirrors Cushions Blankets Candles"
    assert main_text(f"<p>{PROSE} {PROSE}</p><p>By me</p><div>{words}</div><footer>f</footer>") == f"{PROSE} {PROSE}\n\nBy me"


def test_long_unclosed_page():
    assert len(main_text("<article>" + "<p><b>word" * 50_000).split()) == 50_000


def test_table(spark):
    df = spark.createDataFrame([(1, None), (1, "<p>x"), (None, "<p>x")], "page_id long, html string").withColumn("text", F.lit("clash"))
    assert [r.t for r in df.select(main_text_of(F.col("html")).alias("t")).collect()] == ["", "x", "x"]
    assert df.limit(0).select(main_text_of(F.col("html"))).count() == 0
