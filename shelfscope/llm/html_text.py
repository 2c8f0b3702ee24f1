"""Main text of web pages by smoothed text-to-tag ratios.

A streaming HTML parser turns a page into lines, one for each block of text, and
counts characters and tags in each.  Article text has many characters per tag,
menus and lists of links have few.  The ratios are smoothed over neighbouring
lines with a Gaussian, so that a short paragraph between long ones stays high,
and split into two clusters at the threshold between their means.  The high
lines tell where the article is: all lines of the innermost container that holds
every high line are the main text.

Parts that their class, id or role names as something else (menus, footers, adverts,
comments) don't count, and neither do forms.  The text can overrule such a name: a part
that holds the page's title and most of its text is the page, and a "search" or
"header" full of long paragraphs belongs to the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that start and end a line of their own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table
tbody td tfoot th thead title tr ul""".split())
# Elements whose content isn't article text.
SKIPPED = frozenset("""aside audio button canvas dialog footer head header iframe menu nav noscript object script
select style svg template textarea title video""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article main section div td body".split())
# Words in class, id or role that name other parts of a page.
OTHER = re.compile(r"(?i)(?:^|[_-])(ads?|advert\w*|banner|breadcrumbs?|complementary|contentinfo|cookies?|footer|menu|nav|navbar|"
                   r"navigation|newsletter|notice|pagination|popup|promo|related|sidebar|sponsor\w*|subscribe)(?=$|[_-])")
COMMENTS = re.compile(r"(?i)(?:^|[_-])(comments?|disqus|replies)(?=$|[_-])")
# Names of parts that have little text if they are what the name says.
SPARSE = re.compile(r"(?i)(?:^|[_-])(header|masthead|search|share|sharing|social|toolbar|widget)(?=$|[_-])")
# Names such as no-sidebar or header-fixed tell how a part looks, not what it is.
LOOK = re.compile(r"(?i)^(no|not|has|with|without|is|show|hide)[_-]|[_-](fixed|sticky|visible|hidden|enabled|disabled)$")
SIGMA = 1.5  # lines
SPARSE_SHARE = 0.3  # of the border's ratio, from which a part is too dense to be a search box or a site's header


class Lines(HTMLParser):
    """Collects (text, tags, part) for each line outside skipped elements.

    Containers and named elements are numbered parts, from 1 on; ``parts`` holds for each
    the part around it, whether it is a container, and its kind: "", or "other", "comments" or "sparse".
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it skips its content, part
        self.count: Counter[str] = Counter()  # open elements of each tag
        self.parts: list[tuple[int, bool, str]] = [(0, True, "")]
        self.titles: list[int] = []  # parts in which a title or the main element starts
        self.skipping = self.tags = 0
        self.pieces: list[str] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.pieces, self.tags = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY:
            return
        if tag in ("p", "li", "td", "tr", "dd", "dt") and self.open and self.open[-1][0] == tag:
            self.leave(len(self.open) - 1)  # these end where the next one starts
        named = dict(attrs)
        hidden = ("hidden" in named or named.get("aria-hidden") == "true"
                  or "display:none" in (named.get("style") or "").replace(" ", "").lower())
        skips = tag in SKIPPED or hidden
        if tag == "header" and (self.count["article"] or self.count["main"]) and not hidden:
            skips = False  # the header of the article itself holds its title
        kind = "other" if tag == "form" else ""
        if tag not in ("html", "body", "article", "main"):
            words = [w for k in ("class", "id", "role") for w in (named.get(k) or "").split() if not LOOK.search(w)]
            for name, pattern in (("sparse", SPARSE), ("other", OTHER), ("comments", COMMENTS)):
                kind = name if any(map(pattern.search, words)) else kind
        part = self.open[-1][2] if self.open else 0
        if kind or tag in CONTAINERS:
            self.parts.append((part, tag in CONTAINERS, kind))
            part = len(self.parts) - 1
        if tag in ("h1", "main"):
            self.titles.append(part)
        self.open.append((tag, skips, part))
        self.count[tag] += 1
        self.skipping += skips

    def finish(self) -> None:
        self.close()
        self.end_line()

    def leave(self, at: int) -> None:
        for tag, skips, _ in self.open[at:]:
            self.skipping -= skips
            self.count[tag] -= 1
        del self.open[at:]

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.leave(at)
                break
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                break  # a stray end tag of an inline element doesn't close blocks

    def handle_data(self, data):
        if not self.skipping:
            self.pieces.append(data)


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    around = np.convolve(values, kernel)[reach:len(values) + reach]
    return around / np.convolve(np.ones(len(values)), kernel)[reach:len(values) + reach]


def threshold(values: np.ndarray) -> float:
    """The border between two clusters: midway between their means, from the overall mean on."""
    border = values.mean()
    for _ in range(50):
        high = values >= border
        if high.all():
            break
        moved = (values[high].mean() + values[~high].mean()) / 2
        if moved == border:
            break
        border = moved
    return border


def _within(parts: list[tuple[int, bool, str]], numbers: list[int], values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each part, those inside it included.  Parts have larger numbers than what is around them."""
    sums = np.zeros(len(parts))
    np.add.at(sums, numbers, values)
    for i in range(len(parts) - 1, 0, -1):
        sums[parts[i][0]] += sums[i]
    return sums


def _ratios(lines: list[tuple[str, int, int]]) -> np.ndarray:
    return smoothed(np.array([len(text) / max(tags, 1) for text, tags, _ in lines]))


def _own_lines(parser: Lines) -> list[tuple[str, int, int]]:
    """The lines outside parts that are what their names say."""
    parts, lines = parser.parts, parser.lines
    numbers, sizes = [part for *_, part in lines], np.array([len(text) for text, *_ in lines], float)
    held = _within(parts, numbers, sizes)
    titled = _within(parts, parser.titles, np.ones(len(parser.titles))) > 0

    def without(kinds: tuple[str, ...], dense: np.ndarray) -> list[bool]:
        gone = [False]
        for i, (around, _, kind) in enumerate(parts[1:], 1):
            page = 2 * held[i] > held[0] and (titled[i] or kind != "comments" and held[i] > 0.9 * held[0])
            gone.append(gone[around] or kind in kinds and not page and not dense[i])
        return gone

    nothing = np.zeros(len(parts), bool)
    named = without(("other", "comments"), nothing)
    rest = [line for line in lines if not named[line[2]]]
    if not rest or not any(kind == "sparse" for *_, kind in parts):
        return rest
    # Real search boxes and the like have a few characters per tag, far from the border between the clusters.
    tags = _within(parts, numbers, np.array([tags for _, tags, _ in lines], float))
    dense = held >= SPARSE_SHARE * threshold(_ratios(rest)) * np.maximum(tags, 1)
    gone = without(("other", "comments", "sparse"), np.array([d and kind == "sparse" for d, (*_, kind) in zip(dense, parts)]))
    return [line for line in rest if not gone[line[2]]]


def main_text(html: str | None) -> str:
    """The article's lines in page order, joined by line feeds; empty for null, an empty page or one without text."""
    parser = Lines()
    parser.feed(html or "")
    parser.finish()
    lines = _own_lines(parser) if parser.lines else []
    if not lines:
        return ""
    ratios, parts = _ratios(lines), parser.parts
    high = ratios >= threshold(ratios)
    held = _within(parts, [part for *_, part in lines], high.astype(float))
    # The innermost container of all high lines is the one opened last; without any, the page itself holds the article.
    article = max(i for i, (_, container, _) in enumerate(parts) if container and held[i] == held[0])
    inside = [article == 0]
    for i, (around, *_) in enumerate(parts[1:], 1):
        inside.append(i == article or inside[around])
    return "\n".join(text for text, _, part in lines if inside[part])


def extracted(html: Column | str) -> Column:
    """The main text of whole pages."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, main text and its length for every page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return (pages.select("page_id", "url", extracted("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
