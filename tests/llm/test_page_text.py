"""Page extraction against a plain reader of the same page, and on deeply nested or broken pages."""

import random
import time
from html.parser import HTMLParser

import pytest

from cohortspark.llm import html_text

BLOCKS = "article h1 h2 p div section ul li blockquote".split()
WORDS = "river stone light cloud house green paper music &amp; caf&eacute; a&lt;b &#8364;5".split()


class ArticleText(HTMLParser):
    """Text within the page's article element, for well-formed pages."""

    def __init__(self, page):
        super().__init__()
        self.depth, self.parts = 0, []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        self.parts += [" "] if self.depth and tag in BLOCKS else []

    def handle_endtag(self, tag):
        self.parts += [" "] if self.depth and tag in BLOCKS else []
        self.depth -= tag == "article"

    def handle_data(self, data):
        self.parts += [data] if self.depth else []

    def text(self):
        return " ".join("".join(self.parts).split())


def made_up_page(rng):
    def prose(n):
        return " ".join(f"<b>{w}</b>s" if rng.random() < 0.1 else w for w in rng.choices(WORDS, k=n))

    def block(depth):
        tag = rng.choice(["p", "h2", "blockquote"] if depth > 3 else ["p", "p", "div", "section", "ul"])
        if tag == "ul":
            return "<ul>" + "".join(f"<li>{prose(4)}</li>" for _ in range(3)) + "</ul>"
        inner = "".join(block(depth + 1) for _ in range(rng.randint(1, 3))) if tag in ("div", "section") else prose(rng.randint(1, 40))
        return f'<{tag} class="c{rng.randint(0, 9)}">{inner}</{tag}>'

    return (f"<html><head><title>{prose(3)}</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>{prose(9)}</div>"
            f"<article><h1>{prose(4)}</h1>{''.join(block(0) for _ in range(6))}</article><footer>{prose(6)}</footer></body></html>")


def test_pages_give_what_a_plain_reader_finds_in_the_article():
    rng = random.Random(5)
    for _ in range(200):
        page = made_up_page(rng)
        assert html_text.main_text(page, None) == ArticleText(page).text()


@pytest.mark.parametrize("page, text", [
    ("<div>" * 100_000 + "deep", "deep"),
    ("<b>" * 100_000 + "bold</i>", "bold"),
    ('<div class="a-widget">x' * 30_000, " ".join("x" * 30_000)),
    ("<article>y" * 30_000, " ".join("y" * 30_000)),
    ("<p>z</div>" * 30_000, " ".join("z" * 30_000)),
    ("start " + "<a" * 200_000, "start " + "<a" * 200_000)])
def test_time_grows_with_length_alone(page, text):
    start = time.monotonic()
    assert html_text.main_text(page, None) == text
    assert time.monotonic() - start < 20


def test_sections_of_an_article_may_be_about_page_parts():
    links = "".join(f'<a href="/{i}">Another page {i}</a> ' for i in range(5))
    page = f"""<body><article><p>The article begins here, and it has some length.</p><div class="related-work">Others wrote about it.</div>
        <div class="related-posts">Read {links}</div><div class="newsletter-box">Get our letter.</div><p>End.</p></article></body>"""
    assert html_text.main_text(page, None) == "The article begins here, and it has some length. Others wrote about it. End."


def test_repeated_rows_and_clashing_columns(spark):
    rows = [(1, "http://a.org/x", "<p>One page.", "p", 3)] * 2 + [(None, None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string, n int")
    got = html_text.extract_text(pages).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, "One page."), (1, "One page.")]
