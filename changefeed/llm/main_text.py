"""Main text of HTML pages by line-block distribution.

Markup is stripped so that each block of text becomes a line. Text lengths are summed over a sliding window of
lines; the text surges where a run of non-zero sums begins and dives where it ends. The runs between surge and dive
that hold the body of the page are kept whole, short lines included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed.session import ship_package
from changefeed.sources.tables import read_table

WINDOW_LINES = 3
MIN_SURGE = 86

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody tfoot thead title tr ul".split())
SPACED = frozenset("br td th img".split())
BODIES = frozenset("article main".split())
CLOSED_BY_BLOCK = frozenset("p".split())
# Elements that never hold article text.
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog embed fieldset footer form frame frameset head header iframe "
    "input label map menu nav noframes noscript object option script search select style svg template textarea title "
    "video".split())
# Words of a class, id or role that mark menus, notices, adverts, side matter, forms and reader comments.
MARKERS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs byline captcha "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer discussion "
    "disqus feedback footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice "
    "notification outbrain overlay pager pagination paywall popup privacy promo promoted promotion recommended related "
    "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription taboola "
    "toolbar topbar widget widgets".split())
# Elements of an article whose id or class often repeats their heading.
HEADED = frozenset("section h1 h2 h3 h4 h5 h6".split())
LAYOUT_WORDS = frozenset("has with without no main content".split())


@dataclass
class Line:
    """A block of text; outside the page's body element, text inside links has no weight."""

    text: str
    weight: int
    in_body: bool


def is_side_matter(tag: str, attrs: list[tuple[str, str | None]], labels: tuple[str, ...] = ("class", "id", "role")) -> bool:
    """Whether an element is dropped with all it holds, judged by its name, its visibility and the given ``labels``."""
    if tag in DROPPED:
        return True
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value or "", re.IGNORECASE):
            return True
        if name in labels and tag not in ("html", "body", "main"):
            for label in (value or "").split():
                words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", label)}
                if words & MARKERS and not words & LAYOUT_WORDS:
                    return True
    return False


def is_section(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    return tag == "section" or tag == "div" and "section" in (dict(attrs).get("class") or "").lower().split()


class LineReader(HTMLParser):
    """Turns a page into lines, one per block of text; None marks where the page's body element begins or ends."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line | None] = []
        self.open: list[tuple[str, bool]] = []
        self.n_open: Counter[str] = Counter()
        # Per open section that only its id or class marks: its depth, first line, and the counts where it began.
        self.doubtful: list[tuple[int, int, int, int, int]] = []
        self.chars = self.linked = self.forms = 0
        self.dropped = self.bodies = self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = len(text) if self.bodies else max(0, len(text) - self.link_chars)
            self.lines.append(Line(text, own, self.bodies > 0))
        self.parts, self.link_chars = [], 0

    def close_to(self, tag: str) -> None:
        """Close the innermost open ``tag`` and all that is open inside it."""
        while True:
            if self.doubtful and self.doubtful[-1][0] == len(self.open):
                self.judge_section()
            name, dropped = self.open.pop()
            self.n_open[name] -= 1
            self.dropped -= dropped
            self.links -= name == "a"
            if name in BODIES and not dropped:
                self.bodies -= 1
                self.lines.append(None)
            if name == tag:
                return

    def judge_section(self) -> None:
        """Drop the section after all if it holds a form or if half of its text is links."""
        _, first, chars, linked, forms = self.doubtful.pop()
        if self.forms > forms or 2 * (self.linked - linked) > self.chars - chars:
            self.end_line()
            self.lines[first:] = [None for line in self.lines[first:] if line is None]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open and self.open[-1][0] in CLOSED_BY_BLOCK | ({"li"} if tag == "li" else set()):
                self.close_to(self.open[-1][0])
        elif tag in SPACED:
            self.parts.append(" ")
        if tag in VOID:
            return
        self.forms += tag == "form"
        dropped = is_side_matter(tag, attrs)
        headed = tag in HEADED or is_section(tag, attrs)
        labels = ("role",) if tag in HEADED else ("role", "class")
        doubtful = dropped and self.bodies and not self.dropped and headed and not is_side_matter(tag, attrs, labels)
        dropped = dropped and not doubtful
        self.open.append((tag, dropped))
        self.n_open[tag] += 1
        if doubtful and is_section(tag, attrs):
            self.doubtful.append((len(self.open), len(self.lines), self.chars, self.linked, self.forms))
        self.dropped += dropped
        self.links += tag == "a"
        if tag in BODIES and not dropped:
            self.bodies += 1
            self.lines.append(None)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in SPACED:
            self.parts.append(" ")
        if self.n_open[tag]:
            self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)
            self.link_chars += len(data) if self.links else 0
            self.chars += len(data.strip())
            self.linked += len(data.strip()) if self.links else 0


def read_lines(html: str) -> list[Line | None]:
    reader = LineReader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    return reader.lines


def surges(lines: list[Line | None], window: int = WINDOW_LINES) -> list[tuple[list[Line], int]]:
    """Runs of lines between a surge and the next dive, each with the highest sum of text lengths in a window.

    The edge of a body element counts as ``window`` empty lines, so that it always ends a run. Lines without text of
    their own, such as menus of links, are left off a run's ends.
    """
    runs, run, recent, peak = [], [], [0] * window, 0
    for line in [x for line in [*lines, None] for x in ([line] if line else [None] * window)]:
        recent = [*recent[1:], line.weight if line else 0]
        if any(recent):
            run += [line] if line else []
            peak = max(peak, sum(recent))
        elif run:
            while run and not run[-1].weight:
                run.pop()
            runs.append((run, peak))
            run, peak = [], 0
    return runs


def main_text(html: str | None) -> str:
    """The page's article, a blank line between blocks; empty for null, empty or text-free pages.

    Runs that surge to ``MIN_SURGE`` characters are kept, or the largest if none does, and with them the shorter runs
    beside them that are no lists of links. Where ``article`` or ``main`` elements hold text, their runs stay and others
    go, unless theirs do not surge and text outside surges at least twice as high: a teaser does not displace a story.
    """
    runs = surges(read_lines(html)) if html else []
    highest = {inside: max((peak for run, peak in runs if run[0].in_body == inside), default=0) for inside in (True, False)}
    if highest[True] and (highest[True] >= MIN_SURGE or highest[False] < 2 * MIN_SURGE):
        kept = [run for run, _ in runs if run[0].in_body]
    else:
        least = min(MIN_SURGE, max((peak for _, peak in runs), default=0))
        surging = [peak >= least for _, peak in runs]
        plain = [all(line.weight == len(line.text) for line in run) and not run[0].in_body for run, _ in runs]
        kept = [run for i, (run, _) in enumerate(runs)
                if surging[i] or plain[i] and (surging[i - 1:i] + surging[i + 1:i + 2]).count(True)]
    return "\n\n".join(line.text for run in kept for line in run)


def extracted_text(html: Column, spark: SparkSession) -> Column:
    """``main_text`` of a column of pages."""
    ship_package(spark)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(html)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page of ``pages``: the main text of its whole HTML and that text's length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    found = pages.select("page_id", "url", extracted_text(F.col("html"), spark).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
