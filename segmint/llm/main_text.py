"""Main text of web pages, from a flat list of text blocks.

A page is cut into blocks at block-level tags. Each block has a word count, a link
density, those of its neighbours, and whether its place or markup names it as
article or as boilerplate. A decision tree trained on the small labelled pages below
tells which blocks are main text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmint.llm.common import table
from segmint.llm.trees import apply_tree, fit_tree

#: Elements within a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: Elements whose contents are no text of the page.
HIDDEN = set("script style template noscript svg math iframe object canvas audio video select option textarea button head title".split())
#: Elements that can stand in a head; its end tag may be left out before any other, and before text.
HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE = set("nav footer aside form menu dialog".split())
#: Elements around whole pages and articles; class names on them describe the layout, not their contents.
WHOLE = {"html", "body", "article", "main"}
#: Words of class, id and role attributes that name boilerplate.
HINTS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
                   r"footer|legal|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|search|share|"
                   r"sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)(?:$|[\s_-])", re.I)


class _Blocks(HTMLParser):
    """Collects [text pieces, words, words in links, in an article, in boilerplate, label] for each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.open: list[tuple[str, bool, bool, bool, str | None]] = []  # tag, hidden, in an article, in boilerplate, label
        self.links = 0
        self.fresh = True

    def _around(self):
        return self.open[-1] if self.open else ("", False, False, False, None)

    def _close(self, tag):
        """End the innermost element of this name with all that is open in it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_starttag(self, tag, attrs):
        around = self._around()[0]
        if tag == "body":
            self._close("head")
        elif around == "head" and tag not in HEAD or around == "option" and tag in ("option", "optgroup"):
            self.open.pop()
        if tag not in INLINE:
            self.fresh = True
        if tag == "br" and not self.fresh:
            self.blocks[-1][0].append("\n")
        if tag in VOID:
            return
        if tag == "a":
            self.links = 1
        elif tag not in INLINE and tag not in ("p", "li"):
            _, hidden, article, boilerplate, label = self._around()
            named = dict(attrs)
            words = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role"))))
            self.open.append((tag, hidden or tag in HIDDEN, article or tag in ("article", "main") or "main" in words.split(),
                              boilerplate or tag in BOILERPLATE or tag == "header" and not article or tag not in WHOLE and bool(HINTS.search(words)),
                              named.get("data-main", label)))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.fresh = True
        if tag == "a":
            self.links = 0
        else:
            self._close(tag)

    def handle_data(self, data):
        if self._around()[0] == "head" and data.strip():
            self.open.pop()
        _, hidden, article, boilerplate, label = self._around()
        if hidden or self.fresh and not data.strip():
            return
        if self.fresh:
            self.blocks.append([[], 0, 0, article, boilerplate, label])
            self.fresh = False
        block, n = self.blocks[-1], len(data.split())
        block[0].append(data)
        block[1] += n
        block[2] += n * self.links


def page_blocks(html: str) -> tuple[list[str], np.ndarray, list[str | None]]:
    """Texts of a page's blocks, their features and, on labelled pages, labels."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    own = np.array([[b[1], min(1.0, b[2] / max(1, b[1]))] for b in blocks], float).reshape(-1, 2)
    beside = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    marks = np.array([[b[3], b[4]] for b in blocks], float).reshape(-1, 2)
    return [" ".join("".join(b[0]).split()) for b in blocks], np.hstack([marks, own, beside[:-2], beside[2:]]), [b[5] for b in blocks]


_LONG = "This sentence of the story goes on for a while and tells the reader what came of it, with all that was said. " * 2
#: Made-up pages for training; data-main says whether the blocks within are main text.
LABELLED_PAGES = (
    f"""<body><nav data-main=0><ul><li><a>Home</a><li><a>World news</a><li><a>About us</a></ul></nav><article data-main=1><h1>Rain</h1>
    <p>{_LONG}<p>Short.<p>{_LONG}<p><a>A linked line</a><h2>More</h2><p>It rained.</article><footer data-main=0><p>All rights reserved by us.
    <p>{_LONG}</footer></body>""",
    f"""<body><div class=ad data-main=0>Buy two lamps and pay for one of them today only.</div><article data-main=1><h1>A day at sea</h1><p>Wind.
    <p>{_LONG}<section class=comments data-main=0><p>Nice text, thank you!<p>{_LONG}<p>No.</section></article>
    <aside data-main=0><p>Read this too<p>{_LONG}</aside></body>""",
    f"""<body><div class=menu data-main=0><a>Start</a> <a>Shop</a> <a>Help</a></div><div data-main=1><p>{_LONG}<p>{_LONG}<p>{_LONG}</div>
    <div data-main=0><a>Next page</a><p><a>Back to the first page</a><p>Share</div><div data-main=0>Copyright</div></body>""",
    f"""<body><div data-main=0><p><a>News</a><p><a>Sport and weather</a></div><div data-main=1><p>{_LONG}<p>{_LONG} <a>with a link</a>
    <p>{_LONG}</div><div class=cookie-notice data-main=0><p>{_LONG}</div><form data-main=0>Your name <p>Write to us and we will answer soon.</form></body>""",
    f"""<body><header data-main=0><p>The Daily Page<p>Reports from all over the country since long ago</header><main data-main=1><p>One.<p>{_LONG}
    <p>Two words<p>The end came soon after that.</main><div class=sidebar data-main=0><p>Most read<p>{_LONG}</div></body>""",
    # Articles of paragraphs of all lengths, plain and linked, alone on their page.
    *("<article data-main=1>" + "".join(f"<p>{'word ' * ((k * step) % 23 + 1)}<p><a>{'link ' * (k % 5 + 1)}</a>" for k in range(8))
      + "</article>" for step in (3, 5, 7)),
)


@lru_cache(maxsize=1)
def block_classifier():
    """A decision tree fitted on the labelled pages."""
    parts = [page_blocks(html) for html in LABELLED_PAGES]
    return fit_tree(np.vstack([x for _, x, _ in parts]), np.array([float(y == "1") for _, _, labels in parts for y in labels]), depth=5, least=1)


def main_text(html: str | None, tree) -> str:
    texts, x, _ = page_blocks(html or "")
    keep = apply_tree(tree, x) > 0.5 if texts else ()
    return "\n".join(text for text, main in zip(texts, keep) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page: its main blocks, one on a line.

    Character references are decoded and white space within a block is one space.
    A null or empty page, and one without main text, has the empty text.
    """
    tree = block_classifier()

    def run(batches):
        for batch in batches:
            texts = [main_text(html, tree) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))
