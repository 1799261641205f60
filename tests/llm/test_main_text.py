"""Main text of pages; the markup, some of it deliberately broken, is made up for the test."""

from __future__ import annotations

import time

import pytest

from flowtally.llm.main_text import blocks, main_blocks, page_texts

STORY = [f"Sentence {i}, with a clause; it goes on for a while. And another one, just as long, follows it." for i in range(6)]
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul>"


def text(html: str) -> str:
    return "\n".join(b.text for b in main_blocks(list(blocks(html))))


@pytest.mark.parametrize("page", [
    "<nav>{menu}</nav><article><h1>Title</h1>{story}</article><footer>&copy; us. All rights, reserved.</footer>",
    "<div id=top>{menu}</div><div class='col'><h2>Title</h2>{story}</div><div class='col side'><p>Buy now</p><p>Short</p></div>",
    "<header><h1>The site</h1></header><main><header><h1>Title</h1></header>{story}<section class='reader-comments comments'><p>First, of all. I, agree.</p></section></main>",
    "<table><tr><td>{menu}<td><h1>Title</h1>{story}<td class=ad>Cheap, cheap, cheap. Really, cheap.</table>",
    "<div class=cookie-notice><p>We use cookies, as all do. Agree?</p></div><div><div><h1>Title</h1>{story}</div></div><form><p>Mail, please.<input></form>",
])
def test_article_without_the_rest(page):
    story = "".join(f"<p>{s}" for s in STORY)
    assert text("<!DOCTYPE html><title>T</title><body>" + page.format(menu=MENU, story=story)) == "\n".join(["Title", *STORY])


def test_lists_and_headings_inside_stay():
    inner = "<h1>T</h1><p>{}</p><ul><li>one<li>two</ul><h2>Next</h2><p>{}</p><pre>a\n  b</pre>".format(*STORY)
    assert text(f"<div class=x>{inner}</div>") == "\n".join(["T", STORY[0], "one", "two", "Next", STORY[1], "a b"])


def test_markup_as_it_comes():
    assert text("<p><b>bold.<br><p>a&nbsp;&amp;\n b <i>c</i>d 1 < 2 <3</p>") == "bold.\na & b cd 1 < 2 <3"
    assert text("<script>var t='</p>';if(a<b){}</SCRIPT ><p>x<!-- <p>no --><style>p{}</style>y") == "xy"
    assert text("<p title='a>b'>one</p><p class=\"open>two</p><p>three") == "one\ntwo\nthree"
    assert text("cut off <b") == "cut off" and text("cut off <!-- x") == "cut off" and text("<script>x") == "" and text("&#65;&#xD800;&bogus;") == "A�&bogus;"


@pytest.mark.parametrize("part", ["<div>", "<div>x", "<p><table><td><div>", "<p a='", "<!--", "<", "</p", "<a>x", "<li>y.", "&amp", "<script>"])
def test_time_grows_with_length(part):
    begun = time.monotonic()
    text(part * 20_000)
    assert time.monotonic() - begun < 10


def test_every_page_has_a_row(spark, scratch):
    rows = [(1, "http://a/", "<article>one word</article>", "clash"), (2, None, None, None), (3, "u", "", ""), (3, "u", "", ""), (4, "u", "<nav>menu</nav>", "t"),
            (5, "u", "<p>" + "long text, " * 300_000, "t")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").write.parquet(f"{scratch}/pages.parquet")
    found = sorted((r.page_id, r.url, r.text[:8], r.n_chars) for r in page_texts(spark, scratch).collect())
    assert found == [(1, "http://a/", "one word", 8), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0), (4, "u", "", 0), (5, "u", "long tex", 11 * 300_000 - 1)]
