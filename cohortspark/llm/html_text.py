"""Main text of web pages, by the container that the pages of a host agree on.

Every page scores its containers by the prose they hold. Each container is named by its path of tags and
classes, numbers left out, so that pages made from one template name it alike. Each page votes for its
best container, and the path with most votes on a host is the one whose text is taken from each of the host's pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows
from cohortspark.session import checkpoint

_markup = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"""
                     r"""|<(/?)([a-zA-Z][\w:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?][^>]*+>"""
                     r"""|(<(?:/?[a-z]|[!?])[^>]*+\Z)""", re.S | re.I)  # the last: a tag that never ends, so that what follows is text
_name = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CONTAINERS = set("html body main article section div td center".split())
# An element of the first kind ends where one of the second begins.
ENDS = {"p": set("p div ul ol dl table h1 h2 h3 h4 h5 h6 blockquote pre form section article aside header footer nav main hr li".split()),
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
ENDS["head"] = ENDS["p"] | {"body", "main"}
# Page parts that are not the article: by tag, and by the words of a class, id or role.
ASIDE_TAGS = set("head nav footer aside form button select dialog menu".split())
ASIDE_WORDS = set("ad ads adv advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
                  "footer menu modal nav navbar navigation newsletter notice notices popup promo related replies reply respond share "
                  "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADER = {"header", "masthead"}  # part of the article if it stands inside one
SAYS_WHETHER = set("has have no not with without".split())  # "has-sidebar" is no sidebar
# Inside an article, a section may be about these ("related-work"); it is left out if it holds mostly links.
TOPICS = set("menu modal navigation related share sharing social toolbar widget".split())
DISCUSSION = set("comment comments disqus reply replies respond".split())
# An element so marked is the article's wrapper if it holds so many times the prose outside of such elements: by
# tag, by a whole name, by part of a name ("elementor-widget"), and for discussions, which outgrow their article.
WRAPS = {"tag": float("inf"), "name": 3.0, "part": 1.0, "topic": 1.0, "discussion": 20.0}


@dataclass
class Page:
    """A page's text in order, without the parts that are not the article: (container around it, text, whether it is
    a link). Containers are numbered from the outside in and have a name of tag and classes; 0 is the whole page.
    Those with equal names all the way up are one."""
    texts: list[tuple[int, str, bool]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def enter(self, parent: int, name: str) -> int:
        """Number of the container ``name`` within ``parent``."""
        number = self.numbers.setdefault((parent, name), len(self.names))
        if number == len(self.names):
            self.parents.append(parent)
            self.names.append(name)
        return number

    def way(self, container: int) -> list[int]:
        """The container and those around it, from the outermost on."""
        out = []
        while container:
            out.append(container)
            container = self.parents[container]
        return out[::-1]

    def path(self, container: int) -> str:
        return "".join("/" + self.names[c] for c in self.way(container))

    def find(self, path: str | None) -> int | None:
        """The container of that path, if the page has one."""
        at = None if path is None else 0
        for name in (path or "").split("/")[1:]:
            at = self.numbers.get((at, name))
        return at

    def tag(self, container: int) -> str:
        return self.names[container].partition(".")[0]


@dataclass
class Mark:
    """An element that may be no part of the article, by its numbered place within other such elements."""
    parent: int
    why: frozenset[tuple[str, str]]
    prose: int = 0
    links: int = 0


@dataclass
class Article:
    tag: str
    parent: int
    mark: int
    prose: int = 0


class Element(NamedTuple):
    """An open element: its container, innermost mark and article, and the nearest element around it that is a block."""
    tag: str
    container: int
    mark: int
    article: int
    link: bool
    within: bool
    block: int


def read(page: str | None) -> Page:
    """Text and containers of a page, in time that grows with its length however deeply it is nested. Block
    boundaries and line breaks give a space."""
    page, out = page or "", Page()
    marks, articles = [Mark(0, frozenset())], [Article("", 0, 0)]
    stack, opened = [Element("", 0, 0, 0, False, False, 0)], Counter()
    found: list[tuple[int, str, bool, int]] = []
    at = 0

    def add(text: str) -> None:
        if text:
            top, length = stack[-1], len(text.strip())
            found.append((top.container, text, top.link, top.mark))
            if top.link:
                marks[top.mark].links += length
            else:
                marks[top.mark].prose += length
                articles[top.article].prose += length

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    for m in _markup.finditer(page):
        if m[5]:
            break
        add(html.unescape(page[at:m.start()]))
        at, tag = m.end(), (m[3] or "").lower()
        if tag and tag not in INLINE:
            add(" ")
        if tag and m[2]:
            if opened[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
        elif tag and tag not in EMPTY:
            if tag in ENDS.get(stack[stack[-1].block].tag, ()):
                close(stack[-1].block)
            _, container, mark, article, link, within, block = stack[-1]
            classes, why = _opened(tag, m[4], within)
            if tag in CONTAINERS:
                container = out.enter(container, tag + classes)
            if tag in ("article", "main"):
                within = True
                if not any(how == "discussion" for _, how in why):
                    articles.append(Article(tag, article, mark))
                    article = len(articles) - 1
            elif why and tag not in ("html", "body"):
                marks.append(Mark(mark, frozenset(why)))
                mark = len(marks) - 1
            stack.append(Element(tag, container, mark, article, link or tag == "a", within, block if tag in INLINE else len(stack)))
            opened[tag] += 1
    add(html.unescape(page[at:]))
    aside = _asides(marks, articles)
    out.texts = [(container, text, link) for container, text, link, mark in found if not aside[mark]]
    return out


def _opened(tag: str, attributes: str, within: bool) -> tuple[str, set[tuple[str, str]]]:
    """The element's classes, numbers left out, and what marks it as no part of the article; ``within`` says
    whether it stands inside one."""
    names = {k.lower(): (a or b or c).lower() for k, a, b, c in _name.findall(attributes)} if "=" in attributes else {}
    marked = {(tag, "part" if tag == "form" else "tag")} if tag in ASIDE_TAGS or (tag == "header" and not within) else set()
    for name in " ".join(names.values()).split():
        before = ""
        for word in re.finditer("[a-z]+", name):
            if (word[0] in ASIDE_WORDS or (word[0] in HEADER and not within)) and before not in SAYS_WHETHER:
                how = "discussion" if word[0] in DISCUSSION else "name" if word[0] == name else \
                    "topic" if within and word[0] in TOPICS else "part"
                marked.add((re.sub(r"\d+", "0", name[:word.end()]), how))
                break
            before = word[0]
    return "".join("." + re.sub(r"\d+", "0", c).replace("/", "") for c in names.get("class", "").split()), marked


def _asides(marks: list[Mark], articles: list[Article]) -> list[bool]:
    """For each mark, whether what it holds is indeed no part of the article. Marked elements around the page's main
    element or longest article are wrappers, and so are those that hold most of the prose."""
    out = [i > 0 for i in range(len(marks))]
    held_links, held_prose = [m.links for m in marks], [m.prose for m in marks]
    for i in range(len(marks) - 1, 0, -1):
        held_links[marks[i].parent] += held_links[i]
        held_prose[marks[i].parent] += held_prose[i]
        if all(how == "topic" for _, how in marks[i].why):
            out[i] = held_links[i] > held_prose[i]
    for a in articles[:0:-1]:
        articles[a.parent].prose += a.prose
    for kind in ("main", "article"):
        longest = max((a for a in articles if a.tag == kind), key=lambda a: a.prose, default=articles[0])
        if longest.tag and longest.prose and (kind == "main" or 2 * longest.prose >= marks[0].prose):
            around = longest.mark
            while around:
                out[around], around = False, marks[around].parent
    wrappers: set[tuple[str, str]] = set()
    while True:
        outside, held, first = 0, Counter(), [0] * len(marks)  # by the outermost element that is left out
        for i, m in enumerate(marks):
            first[i] = first[m.parent] or (i if out[i] else 0)
            if first[i]:
                held[marks[first[i]].why] += m.prose
            else:
                outside += m.prose
        more = [why for why, length in held.items() if length > outside * max(WRAPS[how] for _, how in why)]
        if not more:
            return [f > 0 for f in first]
        wrappers |= max(more, key=lambda why: (held[why], sorted(why)))
        out = [o and not m.why <= wrappers for o, m in zip(out, marks)]


def scores(page: Page) -> list[float]:
    """Prose by container, links not counted. A container also has most of what its inner ones hold, so it wins
    where several of them share the article."""
    total = [0.0] * len(page.names)
    for container, text, link in page.texts:
        total[container] += 0 if link else len(text.strip())
    for c in range(len(total) - 1, 0, -1):
        total[page.parents[c]] += 0.7 * total[c]
    return [v * (2 if page.tag(c) in ("article", "main") else 1) for c, v in enumerate(total)]


def best_container(total: list[float]) -> int | None:
    """The container of the highest score, the first of several; None for a page without prose."""
    best = max(range(len(total)), key=total.__getitem__)
    return best if total[best] else None


def best_path(html_page: str | None) -> str | None:
    page = read(html_page)
    best = best_container(scores(page))
    return None if best is None else page.path(best)


def whole_article(page: Page, container: int) -> int:
    """The outermost container around ``container`` that adds only text of the article: all of an article element,
    else what has no more links than prose. The body adds at most text directly in it, and none to an article element."""
    article = next((c for c in page.way(container) if page.tag(c) == "article"), None)
    own, links = [0] * len(page.names), [0] * len(page.names)
    for c, text, link in page.texts:
        own[c] += len(text.strip())
        links[c] += len(text.strip()) if link else 0
    size = own.copy()
    for c in range(len(size) - 1, 0, -1):
        size[page.parents[c]] += size[c]
        links[page.parents[c]] += links[c]
    core = container = article or container
    while up := page.parents[container]:
        added = size[up] - size[core]
        outermost = page.tag(up) in ("html", "body")
        if 2 * (links[up] - links[core]) > added or (outermost and (article or added > own[up])):
            break
        container = up
    return container


def main_text(html_page: str | None, host_path: str | None) -> str:
    """Text of the article around the host's path; around the page's own best container if the page has no such
    path, or under a quarter of its best container's score there."""
    page = read(html_page)
    total = scores(page)
    best = best_container(total)
    if best is None:
        return ""
    there = page.find(host_path)
    if there is not None and total[there] >= total[best] / 4:
        best = there
    top = whole_article(page, best)
    inside = [False] * len(page.names)
    for c, parent in enumerate(page.parents):
        inside[c] = c == top or inside[parent]
    return " ".join("".join(text for c, text, _ in page.texts if inside[c]).split())


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(page_id, url, text) for every row of ``pages``. A null or empty page, or one without an article, has an
    empty text. A page whose url names no host is read by its own best container. Other columns are not read."""
    kind = pages.schema[page_id].dataType.simpleString()
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))
    votes = map_rows(rows.filter("host <> ''").select("host", "html"),
                     lambda hosts, pages: {"host": hosts, "path": [*map(best_path, pages)]},
                     "host string, path string")
    counted = votes.filter("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = checkpoint(counted.groupBy("host").agg(F.max(F.struct("n", "path")).alias("most")).select("host", "most.path"))
    return map_rows(rows.join(winners, "host", "left").select("page_id", "url", "html", "path"),
                    lambda ids, urls, pages, paths: {"page_id": ids, "url": urls, "text": [*map(main_text, pages, paths)]},
                    f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
