"""The main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score by the element they stand
in and tags cost by their name, with weights learned from pages that mark their
own article.  One linear scan finds the contiguous region of the highest total
score, and its text outside menus, forms and the like is the page's main text.
Those count for nothing in the scan, so an article goes on after an advert or a
list of contents within it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlens.llm.labelled import drawn_by

# About this many pages are used to learn the weights.
TRAINING_PAGES = 2000

# Elements whose text is never shown, or is no part of an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "textarea", "select"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
# Words in an element's class, id or role that name the same things, until pages
# show otherwise.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies respond responses search share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo".split()
)
# What such names are often joined with.
PLACES = set("area articles bar block bottom box buttons container inner left links list posts right section slot stories top wrapper".split())
# Names that sum up to less than this mark an element that is no part of an article.
LEFT_OUT = -0.5
# A start tag other than these ends a page's head.
HEAD_TAGS = {"base", "head", "html", "link", "meta", "noscript", "script", "style", "template", "title"}
# These end a menu or notice that is never closed.
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "article", "main", "body"}
ARTICLE = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose text runs on in the surrounding line.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup td th time tt u var wbr".split()
)
IN_FURNITURE = " in furniture"
WORD_IN_FURNITURE = "words" + IN_FURNITURE
NAME = "name "
END_TAG = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)")


def element_names(attrs: list[tuple[str, str | None]]) -> list[str]:
    """The names in an element's class, id and role."""
    return [name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()]


@lru_cache(maxsize=10_000)
def assumed_weight(name: str) -> float:
    """What a name says before any page is seen: -2 if all its words name furniture."""
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    return -2.0 if parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | PLACES else 0.0


class PageReader(HTMLParser):
    """Turns a page into runs of text and tags.

    ``items`` holds ``(kind, text, in_article)``: for a tag its name in angle
    brackets and None, for text the kind of its words and the text itself.
    Kinds in menus, forms and the like are told apart from the same elsewhere.
    Missing and stray end tags are tolerated.
    """

    def __init__(self, html: str, weights: dict[str, float], keep_forms: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.weights, self.keep_forms = weights, keep_forms
        self.items: list[tuple[str, str | None, bool]] = []
        self.open: list[tuple[str, bool]] = []  # tag, and whether its text is furniture or hidden
        self.articles = 0
        # Names of each element, and where it lies: in an article, outside or around one.
        self.elements: list[tuple[list[str], list[str]]] = []
        self.places: list[list[str]] = []
        self.ends = Counter(tag.lower() for tag in END_TAG.findall(html))
        self.form_words = self.words = self.form_blocks = 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def _left_out(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def _add_tag(self, tag: str, out: bool) -> None:
        self.items.append((f"<{tag}>{IN_FURNITURE if out else ''}", None, self._inside(ARTICLE) and not out))

    def _inside(self, names: set[str]) -> bool:
        return any(tag in names for tag, _ in self.open)

    def _close_from(self, place: int) -> None:
        del self.open[place:], self.places[place:]

    def _end_what_is_never_closed(self) -> None:
        """End open furniture that has no end tag."""
        for k, (tag, out) in enumerate(self.open):
            if out and self.ends[tag] < sum(other == tag for other, _ in self.open[: k + 1]):
                self._close_from(k)
                return

    def _is_furniture(self, tag: str, names: list[str]) -> bool:
        if tag in FURNITURE:
            return not (tag == "form" and self.keep_forms) and not (tag == "header" and self._inside(ARTICLE))
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        return sum(assumed_weight(name) + self.weights.get(NAME + name, 0.0) for name in names) < LEFT_OUT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS and self._inside({"head"}):
            self._close_from([name for name, _ in self.open].index("head"))
        if tag in TEXT_BLOCKS and self._left_out():
            self._end_what_is_never_closed()
        names = element_names(attrs)
        out = self._left_out() or tag in HIDDEN or self._is_furniture(tag, names)
        if tag in ARTICLE and not out and not self._inside(ARTICLE):
            self.articles += 1
            for place in self.places:
                place[0] = "around"
        self.form_blocks += tag in TEXT_BLOCKS and self._inside({"form"})
        place = ["inside" if self._inside(ARTICLE) else "around" if tag in ARTICLE else "outside"]
        self.elements.append((names, place))
        self._add_tag(tag, out)
        if tag not in VOID:
            self.open.append((tag, out))
            self.places.append(place)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._add_tag(tag, self._left_out())

    def handle_endtag(self, tag: str) -> None:
        out = self._left_out()
        self.ends[tag] -= 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                self._close_from(k)
                break
        self._add_tag(tag, out)

    def handle_data(self, data: str) -> None:
        if not self._inside(HIDDEN):
            many = len(data.split())
            self.words += many
            self.form_words += many * self._inside({"form"})
        if not self._left_out():
            place = next((tag for tag, _ in reversed(self.open) if tag not in INLINE), "body")
            self.items.append((f"words in {place}", data, self._inside(ARTICLE)))
        elif not self._inside(HIDDEN):
            self.items.append((WORD_IN_FURNITURE, data, False))


def read_page(html: str | None, weights: dict[str, float]) -> PageReader:
    reader = PageReader(html or "", weights)
    if reader.form_blocks and 2 * reader.form_words > reader.words:
        # The page as a whole stands in a form.
        reader = PageReader(html or "", weights, keep_forms=True)
    return reader


def weights_of(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Scores by kind from how often it lies inside and outside of articles.

    Words count for the text unless seen mostly outside, and tags always cost.
    Names of elements weigh against them if seen mostly outside; articles hold
    adverts too, so a name seen inside hardly speaks for its element.
    """
    scores = {}
    for kind, (inside, outside) in counts.items():
        if kind.startswith("<"):
            scores[kind] = min(max(log((inside + 1) / (outside + 1)), -4.0), 0.0) - 0.1
        elif kind.startswith(NAME):
            scores[kind] = min(max(log((inside + 3) / (outside + 1)), -4.0), 0.5)
        else:
            scores[kind] = min(max(log((inside + 5) / (outside + 1)), -2.0), 2.0)
    return scores


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and past-last place of the contiguous run with the greatest sum; the first of equals."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for place, score in enumerate(scores):
        total += score
        if total <= 0:
            total, start = 0.0, place + 1
        elif total > best:
            best, region = total, (start, place + 1)
    return region


def _score(kind: str, text: str | None, weights: dict[str, float]) -> float:
    if kind.endswith(IN_FURNITURE):
        return 0.0
    return weights.get(kind, -0.1) if text is None else len(text.split()) * weights.get(kind, 1.0)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page, one line per block; empty if it has none."""
    items = read_page(html, weights).items
    start, end = best_region([_score(kind, text, weights) for kind, text, _ in items])
    blocks, line = [], []
    for kind, text, _ in items[start:end]:
        if text is None:
            name = kind[1 : kind.index(">")]
            if name == "br" or name in ("td", "th"):
                line.append(" ")
            elif name not in INLINE:
                blocks.append("".join(line))
                line = []
        elif kind != WORD_IN_FURNITURE:
            line.append(text)
    blocks.append("".join(line))
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for html in batch["html"].to_pylist():
            page = read_page(html, {})
            if page.articles == 1:
                for kind, text, inside in page.items:
                    if not kind.endswith(IN_FURNITURE):
                        counts[kind, inside] += 1 if text is None else len(text.split())
                for names, (place,) in page.elements:
                    if place != "around":
                        counts.update((NAME + name, place == "inside") for name in names)
        rows = list(counts.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for (k, _), _ in rows], pa.string()), pa.array([i for (_, i), _ in rows], pa.bool_()), pa.array([n for _, n in rows], pa.int64())],
            ["kind", "inside", "times"],
        )


def learn_weights(pages: DataFrame, rows: int = TRAINING_PAGES) -> dict[str, float]:
    """Scores of words, tags and elements' names from about ``rows`` pages, of which those
    count that mark one article element; what lies inside it is labelled as content."""
    drawn = pages.where(drawn_by("page_id", rows / max(pages.count(), 1))).select("html")
    counts = drawn.mapInArrow(_count_kinds, "kind string, inside boolean, times long").groupBy("kind")
    of = lambda side: F.sum(F.when(F.col("inside") == side, F.col("times")).otherwise(0))
    # The sample has a fixed size, and so have its words and tags.
    return weights_of({row.kind: (row.yes, row.no) for row in counts.agg(of(True).alias("yes"), of(False).alias("no")).collect()})


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages(page_id, url, html)``.

    White space within a block becomes one space, and blocks are joined by a
    line feed.  A page without html or without content has an empty text.
    Repeated rows and rows without ``page_id`` are kept; other columns are not
    read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
