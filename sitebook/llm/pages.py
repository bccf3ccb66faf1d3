"""Main text of web pages: flat text blocks, sorted out by a small decision tree.

A page is cut into blocks at block-level tags.  The tree looks at a block's
words, its share of words in links, the same of the blocks before and after
it, and whether the markup around it names an article or a side element.  It
is trained on LABELLED, a small table of typical blocks.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitebook.sources.tables import read_table

#: Typical blocks: words and share in links of the block, the one before and the one after;
#: inside a side element, inside an article; 1 if the block is main text.
LABELLED = (
    # articles: headlines, long and short paragraphs, a quote with a link
    (8, 0.0, 3, 1.0, 60, 0.0, 0, 1, 1), (60, 0.0, 8, 0.0, 45, 0.0, 0, 1, 1), (3, 0.0, 60, 0.0, 50, 0.1, 0, 1, 1),
    (1, 0.0, 40, 0.0, 1, 0.0, 0, 1, 1), (25, 0.3, 60, 0.0, 30, 0.0, 0, 1, 1), (45, 0.0, 60, 0.0, 6, 0.2, 0, 1, 1),
    (2, 0.0, 9, 0.0, 0, 0.0, 0, 1, 1), (12, 0.4, 30, 0.0, 5, 0.0, 0, 1, 1), (5, 0.0, 2, 0.0, 4, 0.0, 0, 1, 1),
    # lists of links inside an article
    (4, 1.0, 50, 0.0, 5, 1.0, 0, 1, 0), (6, 1.0, 4, 1.0, 3, 1.0, 0, 1, 0), (3, 0.9, 6, 1.0, 8, 0.0, 0, 1, 0),
    # side elements: menus, adverts, notices, forms, comments, footers, with short and long texts
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (6, 0.0, 1, 1.0, 8, 0.0, 1, 0, 0), (35, 0.0, 50, 0.0, 20, 0.0, 1, 1, 0),
    (60, 0.0, 60, 0.0, 40, 0.0, 1, 1, 0), (12, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (40, 0.1, 12, 0.5, 30, 0.0, 1, 0, 0),
    (3, 0.0, 45, 0.0, 2, 0.0, 1, 1, 0), (80, 0.0, 3, 0.0, 60, 0.0, 1, 0, 0), (20, 0.6, 4, 1.0, 9, 0.0, 1, 0, 0),
    # pages that mark no article: paragraphs and the short blocks between them
    (50, 0.0, 8, 0.0, 40, 0.0, 0, 0, 1), (30, 0.1, 50, 0.0, 3, 0.5, 0, 0, 1), (7, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1),
    (5, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (90, 0.0, 3, 1.0, 2, 1.0, 0, 0, 1), (18, 0.0, 30, 0.0, 25, 0.0, 0, 0, 1),
    # the same pages: links, and short blocks among short blocks
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 4, 0.5, 0, 0, 0), (15, 0.9, 40, 0.0, 12, 1.0, 0, 0, 0),
    (4, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0), (6, 0.2, 5, 1.0, 3, 0.0, 0, 0, 0), (5, 1.0, 50, 0.0, 40, 0.0, 0, 0, 0),
)

_RAW = "script|style|title|noscript|template|textarea|iframe"
_BOXES = "svg|math|select|button|object|canvas|audio|video"
_BLOCK = "p|div|h[1-6]|section|article|main|nav|header|footer|aside|form|ul|ol|li|dl|table|tr|td|blockquote|pre|figure|body"
#: Raw text runs to its end tag or the end of the page; a box without an end tag only to the next block.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^<>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>"
    rf"|<(?P<skip>{_RAW})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=skip)\s*>|\Z)"
    rf"|<(?P<box>{_BOXES})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>(?:.*?</(?P=box)\s*>|.*?(?=</?(?:{_BLOCK})\b)|.*)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9-]*)(?P<more>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                    "ruby s samp small span strike strong sub sup time tt u var wbr input".split())
_SECTIONS = frozenset("div section nav header footer aside form article main ul ol dl table td tr figure details "
                      "dialog center".split())
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LINK = re.compile(r"<(/?)a\b", re.I)
#: Before a name: "has-sidebar" and the like tell of a page's layout, not of a side element.
_NAMED = r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?<!\bno[_-])"
#: After a name: its end, or a word for a box.  "share-price" and "social-policy" are subjects of articles.
_BOX_NAME = (r"(?=$|\s|[_-]+(?:\d+|bars?|box|wrap|wrapper|container|section|block|area|list|items?|posts?|articles?|links?|"
             r"stories|form|buttons?|icons?|left|right|top|bottom|inner|outer|widget|slot|unit|panel|text|menu|nav|banner|"
             r"main|primary|secondary|modal|popup|overlay|notice|content|footer|header|thread|toggle)s?(?=$|[\s_-]))")
_SIDE = re.compile(
    _NAMED + r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|gdpr|popup|modal|"
    r"overlay|newsletter|subscribe|signup|login|search|comments?|replies|disqus|sidebar|widget|related|recommended|"
    r"share|sharing|social|menu|nav|navbar|navigation|breadcrumbs?|pagination|footer|copyright|masthead|topbar|"
    r"complementary|contentinfo|dialog|alert)" + _BOX_NAME, re.I)
#: Side elements that hold articles other than the page's own.
_OTHERS = re.compile(
    _NAMED + r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|comments?|replies|disqus|related|recommended)"
    r"(?=$|[\s_-])|(?:^|\s)sidebar(?=$|\s)", re.I)
_HIDDEN = re.compile(r"(?<!:)\shidden(?![\w-])|display:\s*none|(?<!-)visibility:\s*hidden", re.I)
_FORM_END = re.compile(r"</form\b", re.I)
_MAIN = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main)(?=$|[\s_-])", re.I)


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, words in links, in a side element, in an article) of each block with text.

    An article inside a side element is main text again, unless the element
    holds other articles, such as comments.  A <main> is main text there as
    well, but not inside a hidden element.  A form around most of the page is
    no side element.
    """
    found, parts, linked = [], [], []
    open_tags: list[tuple[str, int, bool]] = []
    side = 0  # 1: ends at an article or <main>, 2: only at a <main>, 3: hidden
    article = link = across = False
    form_ends = [m.start() for m in _FORM_END.finditer(page)]

    def end() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, text.count(" ") + 1, len(html.unescape(" ".join(linked)).split()), side > 0, article))
        parts.clear()
        linked.clear()

    def around_most(start: int) -> bool:
        i = bisect_left(form_ends, start)
        return 2 * ((form_ends[i] if i < len(form_ends) else len(page)) - start) > len(page)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if link:
                linked.append(parts[-1])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                link = not token["close"]
                ending = _LINK.search(page, at) if link else None
                across = ending is not None and ending[1] == "/"  # teasers have blocks inside their link
            elif tag == "br":
                parts.append(" ")
            continue
        end()
        link = link and across
        if tag not in _SECTIONS:
            continue
        if token["close"]:
            same = [i for i, t in enumerate(open_tags) if t[0] == tag]
            if same:
                side, article = open_tags[same[-1]][1:]
                del open_tags[same[-1]:]
        else:
            open_tags.append((tag, side, article))
            names = " ".join("".join(n) for n in _NAMES.findall(token["more"]))
            if side < {"article": 2, "main": 3}.get(tag, 0):
                side = 0
            if _HIDDEN.search(token["more"]):
                side = 3
            elif tag in ("nav", "aside", "footer", "dialog") or _OTHERS.search(names):
                side = max(side, 2)
            elif tag == "header" and not article or _SIDE.search(names) or tag == "form" and not around_most(at):
                side = max(side, 1)
            article = article or tag in ("article", "main") or bool(_MAIN.search(names))
    parts.append(page[at:])
    end()
    return found


def features(found: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """A row for each block, as in LABELLED."""
    own = np.array([(words, min(1.0, links / words)) for _, words, links, _, _ in found])
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    return np.column_stack([own, around[:-2], around[2:], [f[3:] for f in found]])


def grow_tree(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree (column, limit, at most, above), split by Gini impurity until blocks are sorted."""
    if labels.min() == labels.max():
        return bool(labels[0])
    best = (np.inf, 0, 0.0)
    for column in reversed(range(rows.shape[1])):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            if impurity < best[0] - 1e-12:
                best = (impurity, column, limit)
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[low], labels[low]), grow_tree(rows[~low], labels[~low])


def decide(tree: tuple | bool, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """Blocks of main text in page order with an empty line between; white space is single spaces."""
    found = blocks(page) if page else []
    return "\n\n".join(b[0] for b, row in zip(found, features(found)) if decide(tree, row)) if found else ""


def with_main_text(pages: DataFrame, page: str = "html", name: str = "text",
                   labelled: tuple[tuple, ...] = LABELLED) -> DataFrame:
    """``pages`` with the main text in column ``name`` (replaced if there is one); empty if there is none."""
    table = np.array(labelled, float)
    tree = grow_tree(table[:, :-1], table[:, -1])

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(value.as_py(), tree) for value in batch], pa.string())

    return pages.withColumn(name, extract(F.col(page)))


def page_text_job(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(read_table(spark, source, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
