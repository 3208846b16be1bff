"""Main text of web pages, by the container that the pages of a host agree on.

Each page picks the container that holds its article and votes for the path of
tags and classes that leads there.  Numbers in classes don't count, so that
pages of one template vote alike.  The votes are summed for every host, and the
text is taken from the winning path.  Titles and leads that stand beside it are taken too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.common import small_if_counted
from reelrank.llm.url_rules import host_of
from reelrank.sources.sinks import materialize
from reelrank.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div center td".split())
BLOCKS = CONTAINERS - {"td"} | frozenset(
    "address blockquote dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li menu nav ol "
    "p pre summary table tbody tfoot thead tr ul aside".split()
)
#: A start tag of the first kind ends an open element of the second, up to the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements that hold no article text.
NOT_TEXT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas menu dialog title".split()
)
#: Words in a class, id or role that mark what stands around an article.
AROUND = frozenset(
    "ad ads advert advertisement advertisements adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion recommended related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing about the content when they stand beside one of ``AROUND``, as in ``related-posts``.
FILLERS = frozenset(
    "area articles bar block body bottom box button buttons container content form icons inner items left links list media outer "
    "panel posts right section slot stories this thread top unit widgets wrap wrapper".split()
)
#: Words of ``AROUND`` that an article may write about.  Ids are often made from headings, so there they mark nothing.
SUBJECTS = frozenset(
    "advertising banner consent cookie cookies login menu navigation notice notices promotion search share sharing social sponsor".split()
)
NO_MARK = frozenset("has with no without".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: A tag that the page's end cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
#: Share of a page's text that an ``article`` or ``main`` element holds at least if it is the page's article.
MOST = 0.9


def _names(attributes: dict[str, str | None], *kinds: str) -> list[list[str]]:
    """The words of each name that these attributes give."""
    names = " ".join(attributes.get(k) or "" for k in kinds).lower().split()
    return [[w for w in re.split(r"[-_\d]+", n) if w] for n in names]


def _is_named(names: list[list[str]], words: frozenset[str]) -> bool:
    """Whether a whole name consists of these words and fillers."""
    return any(not words.isdisjoint(n) and all(w in words or w in FILLERS for w in n) for n in names)


def is_around(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    """Whether an element's names say that it doesn't belong to the article.

    Headings always belong to it.  Inside an article, and for paragraphs, a whole name must say so; elsewhere one word does.
    """
    if tag in ("html", "body", "main", *HEADINGS):
        return False
    names = _names(attributes, "class", "id", "role")
    if tag == "article":
        return any("comment" in n for n in names)
    if in_article or tag == "p":
        return _is_named(_names(attributes, "class", "role"), AROUND) or _is_named(_names(attributes, "id"), AROUND - SUBJECTS)
    words = {w for n in names if n and n[0] not in NO_MARK for w in n}
    return tag == "header" or not words.isdisjoint(AROUND | {"header", "masthead"})


class PageReader(HTMLParser):
    """Collects a page's text blocks, each with its container, and the tree of containers.

    Containers with the same path of tags and classes are one.  Number 0 is the whole page, and each one's
    parent has a smaller number.  The time grows with the page's length, however deep its tags are nested.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Each open element's tag, the container around it, and whether its text is left out.
        self.open: list[tuple[str, int, bool]] = []
        self.depths: dict[str, list[int]] = {}
        self.labels, self.parents = [""], [0]
        self.numbers: dict[tuple[int, str], int] = {}
        self.container = 0
        #: Container, level of the heading (0 if none) and text.
        self.blocks: list[tuple[int, int, str]] = []
        self.words: list[str] = []
        self.dropped = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words.clear()
        if text:
            level = next((k for k, tag in enumerate(HEADINGS, 1) if self.depths.get(tag)), 0)
            self.blocks.append((self.container, level, text))

    def deepest(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of these tags, or -1."""
        found = -1
        for tag in tags:
            depths = self.depths.get(tag)
            if depths and depths[-1] > found:
                found = depths[-1]
        return found

    def leave(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, self.container, dropped = self.open.pop()
            self.depths[tag].pop()
            self.dropped -= dropped

    def end_open(self, tags: set[str], limit: set[str]) -> None:
        depth = self.deepest(tags)
        if depth >= 0 and depth > self.deepest(limit):
            self.leave(depth)

    def enter(self, label: str) -> None:
        place = (self.container, label)
        if place not in self.numbers:
            self.numbers[place] = len(self.labels)
            self.labels.append(label)
            self.parents.append(self.container)
        self.container = self.numbers[place]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.end_open({"p"}, {"td", "th", "button", "object", "table", "caption"})
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        if tag == "body":
            self.end_open({"head"}, set())
        if tag in VOID:
            return
        attributes = dict(attrs)
        drop = tag in NOT_TEXT or "hidden" in attributes
        if not drop and (attributes or tag == "header"):
            drop = is_around(tag, attributes, self.deepest(("article", "main")) >= 0)
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, self.container, drop))
        self.dropped += drop
        if tag in CONTAINERS:
            classes = sorted({re.sub(r"\d+", "0", c).replace(">", "") for c in (attributes.get("class") or "").split()})
            self.enter(".".join([tag, *classes]))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        depth = self.deepest((tag,))
        if depth >= 0 and (tag in BLOCKS or depth >= self.deepest(CONTAINERS)):
            self.leave(depth)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.words.append(data)

    def kind(self, container: int) -> int:
        return {"article": 2, "main": 1}.get(self.labels[container].partition(".")[0], 0)

    def way_to(self, container: int) -> list[int]:
        """The containers from the outermost one to this one, without the whole page."""
        way = []
        while container:
            way.append(container)
            container = self.parents[container]
        return way[::-1]

    def find(self, path: str) -> int | None:
        """The container at a path, if the page has it."""
        container: int | None = 0
        for label in path.split(">") if path else ():
            container = self.numbers.get((container, label))
            if container is None:
                return None
        return container

    def inside(self, container: int) -> list[bool]:
        """For each container, whether it is this one or lies in it."""
        held = [c == container for c in range(len(self.labels))]
        for c in range(container + 1, len(held)):
            held[c] = held[self.parents[c]]
        return held


def read_page(html: str | None) -> PageReader:
    """The blocks of article-like text, in page order, and their containers."""
    page = PageReader()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.end_block()
    return page


def _text_of(page: PageReader, container: int | None) -> list[str]:
    """Texts of the article in a container, or none if the page lacks it.

    Before an ``article`` or ``main`` element, its title and what follows that belong to it, if they stand in a ``main`` element
    around it; without a title there, also if they stand in any container around it.  Around
    other containers, text that shares another one with it inside the body, or stands in the body itself, belongs to it.
    """
    if container is None:
        return []
    held = page.inside(container)
    places = [i for i, (c, *_) in enumerate(page.blocks) if held[c]]
    if not places:
        return []
    way = page.way_to(container)
    if not page.kind(container):
        outermost = next((c for c in way if page.labels[c].partition(".")[0] not in ("html", "body")), container)
        held, around = page.inside(outermost), {0, *way}
        return [t for c, _, t in page.blocks if held[c] or c in around]
    near = page.inside(next(c for c in way if page.kind(c)))
    before = page.blocks[: places[0]]
    lead = [b for b in before if near[b[0]]]
    if all(level != 1 for _, level, _ in [*lead, *(page.blocks[i] for i in places)]):
        around = {0, *way}
        lead = [b for b in before if near[b[0]] or b[0] in around]
    title = next((i for i, (_, level, _) in enumerate(lead) if level), len(lead))
    return [t for *_, t in lead[title:]] + [page.blocks[i][2] for i in places]


def article_container(page: PageReader) -> tuple[int, int]:
    """The container that holds the article, and the characters in it.

    An ``article`` with most of the page's text goes before such a ``main``, and that before any
    other container, which must hold all of the text; then the innermost wins.  Number 0
    is the whole page.
    """
    sizes = [0] * len(page.labels)
    for container, _, text in page.blocks:
        sizes[container] += len(text)
    for container in range(len(sizes) - 1, 0, -1):
        sizes[page.parents[container]] += sizes[container]
    total = sizes[0]
    if not total:
        return 0, 0
    held = [c for c, size in enumerate(sizes) if size >= (MOST * total if page.kind(c) else total)]
    # Those that hold most of the text lie in one another, so the greatest number is the innermost.
    best = max(held, key=lambda c: (page.kind(c), c))
    return best, sizes[best]


def article_path(page: PageReader) -> tuple[str, int]:
    """Path of the container that holds the article, and the characters in it; the empty path is the whole page."""
    container, size = article_container(page)
    return ">".join(page.labels[c] for c in page.way_to(container)), size


def _votes(html: Column) -> Column:
    @F.pandas_udf("path string, chars long")
    def of_pages(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([article_path(read_page(h)) for h in pages], columns=["path", "chars"])

    return of_pages(html)


def _text_at(html: Column, path: Column) -> Column:
    @F.pandas_udf("string")
    def of_pages(pages: pd.Series, paths: pd.Series) -> pd.Series:
        texts = []
        for html, winner in zip(pages, paths):
            page = read_page(html)
            chosen = _text_of(page, page.find(winner)) if winner else []
            texts.append("\n\n".join(chosen or _text_of(page, article_container(page)[0])))
        return pd.Series(texts, dtype=object)

    return of_pages(html, path)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the ``path`` that most text of its pages votes for; pages without a host have no say."""
    voted = pages.select(host_of(F.col("url")).alias("host"), _votes(F.col("html")).alias("vote"))
    # Filtering on the votes themselves would have Spark read every page twice.
    sums = voted.where("host <> ''").groupBy("host", "vote.path").agg(F.sum("vote.chars").alias("chars")).where("chars > 0")
    best = Window.partitionBy("host").orderBy(F.desc("chars"), "path")
    return sums.withColumn("place", F.row_number().over(best)).where("place = 1").select("host", "path")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, main ``text`` and ``n_chars``.

    A page that lacks its host's winning path, or has no host, is read at the path that
    it would vote for.  Blocks are joined by an empty line.  Null and empty
    pages have an empty text.
    """
    paths = small_if_counted(materialize(host_paths(pages)))
    placed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(paths, "host", "left")
    return placed.select("page_id", "url", _text_at(F.col("html"), F.col("path")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
