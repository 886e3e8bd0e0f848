"""The main text of web pages: flat text blocks, classified by a decision tree.

A page is cut into blocks at tags that start or end a block of text. Each block is described by
its own and its neighbours' number of words and link density, and by the kind of element that
it stands in. A decision tree, fitted to the labelled table below, says which blocks belong to
the article. Kept blocks are joined in page order by a line feed, each with its white space
turned into single spaces.

Comments, scripts, styles and other elements without text of their own are skipped, also when
they are not closed. Null or empty html, and pages without an article, give an empty text.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlake.llm.columns import keep_batches_small
from creatorlake.sources.tables import table_path

INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("script style noscript template svg math head title textarea select option button iframe object canvas audio video".split())
ARTICLE = {"article", "main"}
APART = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
TITLES = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in an element's class, id or role that mark what stands beside an article; "no-sidebar" and
# the like tell of the page's layout.
APART_NAMES = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(?<!with-)(?<!without-)(ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|nav\w*|menu|breadcrumbs?|header|masthead|footer"
    r"|comments?|disqus|repl(?:y|ies)|respond|cookies?|consent|notices?|alert|popup|modal|subscribe|newsletter|share"
    r"|sharing|social|related|recommend\w*|widget|login|signup|search|pagination|pager|complementary|contentinfo)(?![a-z])",
    re.IGNORECASE,
)
# Elements that hold articles of their own: readers' comments and teasers of other pages.
OTHER_ARTICLES = re.compile(r"(?<![a-z])(comments?|disqus|repl(?:y|ies)|respond|related|recommend\w*)(?![a-z])", re.IGNORECASE)
COMMENTS_ID = re.compile(r"comments?|respond|disqus_thread", re.IGNORECASE)
ARTICLE_NAMES = re.compile(r"(?<![a-z])(article|main|content|post|entry|story)(?:-?(?:body|text|content))?(?![a-z])", re.IGNORECASE)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# What stands in a tag: a quoted value may hold anything; a quote that is never closed is a character
# like others.
WITHIN = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
TOKEN = re.compile(rf"""<!--|<(/?)([a-zA-Z][^\s/<>]*)({WITHIN})>|<[!?][^<>]*>""")
# A comment or tag that the page ends in.
UNFINISHED = re.compile(r"<!--|</?[a-zA-Z]")
CLOSINGS = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in SKIPPED}

# NAMED is beside the article by an element's names only, which an article within it overrules.
OUTSIDE, INSIDE, BESIDE, NAMED = 0, 1, 2, 3
FEATURES = "place words links words_before links_before words_after links_after".split()
# Labelled blocks. place: 0 neither in an article nor in an element that stands beside one,
# 1 in an article, 2 beside. words and links (share of the words in links) are the block's own
# and those of its neighbours. The last column is 1 if the block belongs to the article.
LABELLED = """
1 7 0 12 0 60 0 1
1 60 0 7 0 45 0 1
1 1 0 60 0 80 0 1
1 1 0 0 0 0 0 1
1 2 0 1 0 9 0 1
1 300 0.02 2 0 150 0 1
1 24 0.1 90 0 12 0 1
1 45 0 60 0 8 0 1
1 9 0 1 1 55 0 1
1 12 0.4 70 0 80 0 1
1 3 0 80 0 8 0 1
1 6 1 50 0 4 1 1
1 4 1 6 1 5 1 1
1 9 0.9 40 0 7 1 1
1 3 1 90 0 100 0 1
1 5 0 1 1 2 0 1
1 8 0 1 1 0 0 1
1 1 0 3 1 1 0 1
1 2 0 4 1 5 1 1
1 40 0 6 1 3 1 1
1 14 1 60 0 75 0 1
1 6 0.5 20 0 25 0 1
1 5 1 0 0 40 0 1
2 1 1 0 0 1 1 0
2 1 1 1 1 1 1 0
2 1 1 1 1 12 0 0
2 12 0 1 1 7 0 0
2 60 0 1 1 9 0 0
2 150 0 3 0 90 0 0
2 8 0 60 0 0 0 0
2 25 0 300 0 0 0 0
2 90 0 40 0 70 0 0
2 5 0 90 0 100 0 0
2 40 0 2 0 30 0 0
2 4 0.5 40 0 30 0 0
2 2 0 1 0 2 0 0
0 80 0 9 0 70 0 1
0 45 0.05 80 0 30 0 1
0 150 0 20 0 20 0 1
0 8 0 3 1 90 0 1
0 12 0 60 0 80 0 1
0 25 0 70 0 3 1 1
0 5 0 1 1 3 1 0
0 3 1 2 1 80 0 0
0 2 0 3 1 4 1 0
0 6 0.8 30 0 4 0.5 0
0 7 0 4 0 0 0 0
0 30 0.7 5 1 6 1 0
"""


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6):
    """A decision tree as nested ``(feature, threshold, below, above)``, split by Gini impurity."""
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] < threshold
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(threshold), below
    if best is None:
        return int(labels.mean() >= 0.5)
    _, feature, threshold, below = best
    return feature, threshold, fit_tree(rows[below], labels[below], depth - 1), fit_tree(rows[~below], labels[~below], depth - 1)


def default_tree():
    """The tree for the labelled table."""
    table = np.array([line.split() for line in LABELLED.split("\n") if line], float)
    return fit_tree(table[:, :-1], table[:, -1])


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """``(text, place, words, linked words)`` of each block with text, in page order."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked = 0
    link = article_seen = False
    open_elements: list[tuple[str, int]] = []
    still_open: Counter[str] = Counter()
    never_closed: set[str] = set()
    at, end = 0, len(page)
    # No tag ends after the last of these.
    last_tag = page.rfind(">") + 1

    def place() -> int:
        return open_elements[-1][1] if open_elements else OUTSIDE

    def finish() -> None:
        nonlocal linked
        if parts:
            words = references.unescape("".join(parts)).split()
            if words:
                blocks.append((" ".join(words), min(place(), BESIDE), len(words), min(linked, len(words))))
            parts.clear()
        linked = 0

    while at < end:
        token = TOKEN.search(page, at, max(at, last_tag))
        text = page[at : token.start()] if token else UNFINISHED.split(page[at:end], maxsplit=1)[0]
        if text:
            parts.append(text)
            if link:
                linked += len(text.split())
        if not token:
            break
        at = token.end()
        if token[0] == "<!--":
            close = page.find("-->", at)
            at = close + 3 if close >= 0 else end
            continue
        if not token[2]:
            continue
        name = token[2].lower()
        if name in INLINE:
            if name == "a":
                link = not token[1]
            elif name == "br":
                parts.append(" ")
            if name in EMPTY or not (token[1] or NAMING.search(token[3])):
                continue
        else:
            finish()
        if token[1]:
            if still_open[name]:
                k = next(k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] == name)
                if name in INLINE and open_elements[k][1] != (open_elements[k - 1][1] if k else OUTSIDE):
                    finish()
                still_open.subtract(x for x, _ in open_elements[k:])
                del open_elements[k:]
            continue
        if name in SKIPPED:
            close = None if name in never_closed else CLOSINGS[name].search(page, at)
            if close:
                at = close.end()
            elif name in ("script", "style", "textarea", "title"):
                at = end
            never_closed |= set() if close else {name}
            continue
        if name in EMPTY or token[3].endswith("/") or name == "p":
            continue
        inside = place()
        named = [(found[0][:2].lower() == "id", found[1] or found[2] or found[3] or "") for found in NAMING.finditer(token[3])]
        if inside == INSIDE and name in TITLES:
            named = []
        elif inside == INSIDE and name == "section":
            # Its id comes from its title, unless it is the usual one of the readers' comments.
            named = [(is_id, x) for is_id, x in named if not is_id or COMMENTS_ID.fullmatch(x)]
        names = " ".join(x for _, x in named)
        if inside != BESIDE and name not in ("html", "body"):
            if name in ARTICLE or inside == OUTSIDE and ARTICLE_NAMES.search(names) and not APART_NAMES.search(names):
                inside = INSIDE
            elif name in APART:
                inside = BESIDE
            elif names and APART_NAMES.search(names):
                inside = BESIDE if article_seen and OTHER_ARTICLES.search(names) else NAMED
        article_seen |= name == "article"
        if name in INLINE and inside != place():
            finish()
        open_elements.append((name, inside))
        still_open[name] += 1
    finish()
    return blocks


def article_text(page: str | None, tree) -> str:
    """The blocks that the tree takes for the article's."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((words, linked / words) for _, _, words, linked in blocks), (0, 0.0)]
    kept = []
    for k, (text, place, _, _) in enumerate(blocks):
        node = tree
        values = (place, *sizes[k + 1], *sizes[k], *sizes[k + 2])
        while isinstance(node, tuple):
            feature, threshold, below, above = node
            node = below if values[feature] < threshold else above
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (page_id, url, html)."""
    keep_batches_small(pages.sparkSession)
    tree = default_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [article_text(page.as_py(), tree) for page in part.column(2)]
                yield pa.record_batch({
                    "page_id": part.column(0), "url": part.column(1), "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array([len(x) for x in texts], pa.int64()),
                })

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
