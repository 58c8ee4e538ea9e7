"""WARC archives and the text of pages, on small invented pages."""

import base64
import hashlib
import time

import pytest

from shelfcast.llm import html_text, warc

PAGE = """<html><head><title>T</title><script>x = "<p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice">We use cookies, all of them.</div>
<article><h1>Short</h1><p><b>One &amp; two,<br>three.<p>A longer   paragraph, with commas, and
a line break.</p><form>Name</form><section><p>Last one.</p></section></article>
<div id="comments"><p>First, a comment, as long as any paragraph of the article itself.</p></div>
<footer>&copy; nobody</footer></body></html>"""


def test_article_text():
    assert html_text.main_text(PAGE) == (
        "Short\nOne & two, three.\nA longer paragraph, with commas, and a line break.\nLast one.")


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;text&gt;", "plain <text>"), ("<p>one<p>two", "one\ntwo"),
    ("<nav>menu</nav>", ""), ("<div><p>unclosed <b>bold", "unclosed bold"), ("<p>" * 2000 + "deep", "deep")])
def test_odd_pages(html, text):
    assert html_text.main_text(html) == text


# The pages below are made up for the tests.
STORY = ("<h1>Harbour reopens</h1><p>The harbour opened again on Monday, after two years of work, and the first "
         "ferry left at noon.</p><ul><li>Piers: two</li><li>Ferries: six</li></ul><p>Fares stay the same, the "
         "operator said, until the end of the year.</p>")
LINES = ("Harbour reopens\nThe harbour opened again on Monday, after two years of work, and the first ferry left at "
         "noon.\nPiers: two\nFerries: six\nFares stay the same, the operator said, until the end of the year.")
MASTHEAD = '<div class="masthead">The Daily Example</div>'
TOPICS = '<div class="topics"><ul><li><a href="/a">Local news</a></li><li><a href="/b">Weather</a></li></ul></div>'
REPLIES = '<div class="replies"><div class="reply">Great news!</div><div class="reply">At last</div></div>'


@pytest.mark.parametrize("page", [
    f"{MASTHEAD}{TOPICS}<article>{STORY}</article>{REPLIES}",
    f"{MASTHEAD}{TOPICS}<div class='story'>{STORY}</div>{REPLIES}",
    f"<article>{TOPICS}{STORY}{REPLIES}</article>",
    f"<article>{STORY}</article><div class='replies'><p>I took the first ferry, and it was full, but on time.</p></div>"])
def test_blocks_beside_the_article_need_no_known_name(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == LINES


@pytest.mark.parametrize("page", [
    f"<form action='/'><nav>Menu</nav>{STORY}</form>",
    f"<form action='/'>{MASTHEAD}<article>{STORY}</article></form>",
    f"<div class='has-sidebar'><main><article>{STORY}</article></main><div class='sidebar'>Read this, too.</div></div>",
    "<article><div class='post-header'>" + STORY.replace("</h1>", "</h1></div>") + "</article>",
    f"<article>{STORY}</article><div id='comments'><article class='comment'>{STORY * 9}</article></div>"])
def test_marked_elements_around_the_article_stay(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>") == LINES


@pytest.mark.parametrize("start, insert, end, lines", [
    ("<div class='lead'>Open again.</div>", "", "", "Open again."),
    ("", "<div class='pull'>It is done.</div>", "", "It is done."),
    ("", "<div><table><tr><th>Pier</th><td>2</td></tr></table></div>", "", "Pier\n2"),
    ("", "", "<div><pre>pier = 2</pre></div>", "pier = 2"),
    ("", "<ul><li><a href='/p'>Plans</a></li><li><a href='/f'>Fares</a></li></ul>", "", "Plans\nFares"),
    ("", "", "<h2>To be continued</h2>", "To be continued"),
    ("", "<p class='notice'>Mind the gap.</p>", "", "Mind the gap."),
    ("", "<p id='market-share'>Half of all trips.</p>", "", "Half of all trips.")])
@pytest.mark.parametrize("around", ["article", "main"])
def test_no_part_of_an_article_is_lost(around, start, insert, end, lines):
    head, last = STORY.partition("</h1>")[0] + "</h1>", STORY.rindex("<p>")
    story = head + start + STORY[len(head): last] + insert + STORY[last:] + end
    text = html_text.main_text(f"<html><body>{MASTHEAD}{TOPICS}<{around}>{story}</{around}>{REPLIES}</body></html>")
    at = 1 if start else 4 if insert else 5
    want = LINES.split("\n")
    assert text.split("\n") == want[:at] + lines.split("\n") + want[at:]


def test_short_second_section_stays():
    page = f"<main><section class='news'>{STORY}</section><section class='more'><h2>Parking</h2><p>Free.</p></section></main>"
    assert html_text.main_text(f"<body>{MASTHEAD}{page}</body>") == LINES + "\nParking\nFree."


def test_heading_of_comments_goes_with_them():
    page = f"<article>{STORY}<h2>Comments</h2><div id='comments'><p>Good, good.</p></div></article>"
    assert html_text.main_text(page) == LINES


def test_no_pages(spark):
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_deep_page_takes_linear_time():
    started = time.process_time()
    assert html_text.main_text("<div>text, " * 50_000).count("\n") == 49_999
    assert time.process_time() - started < 30


def test_extract_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (1, "u", None, "x"), (None, "u", "<p>é</p>", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(r.n_chars for r in html_text.extract(pages).collect()) == [
        0, 1, len(html_text.main_text(PAGE))]


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_archives_read_back(spark, tmp_path, split_bytes):
    html = {1: "a", 2: None, 3: "", 4: "é" * 4000, 5: "a", 6: "a", 7: "\r\n\r\nWARC/1.1\r\n"}
    pages = spark.createDataFrame([(i, f"http://h/{i} ü\n", h) for i, h in html.items()],
                                  "page_id long, url string, html string").repartition(2)
    warc.write_warc(pages, str(tmp_path / "out"))
    got = {r.page_id: r for r in warc.read_warc(spark, str(tmp_path / "out"), split_bytes).collect()}
    assert got.keys() == html.keys()
    first = {"a": 1, "": 2}
    for i, h in html.items():
        payload = (h or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        of = first.get(h or "", i)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if of == i else ("revisit", of))
        assert got[i].payload == (payload if of == i else None)


def test_archive_of_no_pages(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"))
    (tmp_path / "out").mkdir(exist_ok=True)
    assert warc.read_warc(spark, str(tmp_path / "out")).count() == 0


def test_digest_and_size_are_those_of_the_payload_read():
    # Made up for the test: a record without optional headers, whose digest is wrong.
    body = b"HTTP/1.1 200 OK\r\n\r\npage"
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:AAAA\r\ncontent-length:{len(body)}"
    got = warc._parsed(head.encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    assert (got["payload"], got["payload_bytes"], got["url"]) == (b"page", 4, None)
    assert got["payload_digest"] == base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    assert warc._parsed(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n")["payload_bytes"] is None
