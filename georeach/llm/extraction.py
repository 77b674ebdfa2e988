"""Main text of web pages from flat text blocks.

A page is cut into its text blocks in reading order. Each is described by its
number of words and its link density, by those of the blocks before and after
it (Kohlschuetter et al., "Boilerplate Detection using Shallow Text Features",
WSDM 2010), and by what the elements around it are called. A decision tree
fitted on a small labelled table of blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from .labelled_pages import PAGES
from .words import table

# Elements that part blocks; all others run on within one.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose content is no text of the page.
HIDDEN_TAGS = frozenset("iframe math noscript object script style svg template textarea title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A paragraph or list item ends where one of its kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
SIDE_TAGS = frozenset("footer aside".split())
# These are side elements as well, but no article stands in one: if one begins there, an end tag is missing or the form wraps the page.
LOOSE_SIDE_TAGS = frozenset("nav form button select dialog menu".split())
# Class names, ids and roles of side elements. The whole name must be made of such words and of
# words for a place or a box: "site-footer" is a footer, but "no-sidebar" tells of a page's layout.
_SIDE = (
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|modal|nav[a-z]*|newsletter"
    r"|notice|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget"
)
_PLACE = r"area|bar|block|bottom|box|container|global|inner|links?|list|main|page|primary|secondary|section|site|top|wrap|wrapper"


def _whole_names(side: str) -> re.Pattern:
    return re.compile(rf"(?:^|\s)(?:(?:{_PLACE})[_-]+)*(?:{side})(?:[_-]+(?:{side}|{_PLACE}))*(?=\s|$)", re.I)


SIDE_NAMES = _whole_names(rf"{_SIDE}|header|masthead")
SIDE_NAMES_IN_ARTICLE = _whole_names(_SIDE)  # the header of an article holds its title
# Elements that hold the main text whatever they are called.
MAIN_TAGS = frozenset("html body main article".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)", re.S)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^"'>])*+)>""")
# For the rest of a page in which a tag has no end: quotes no longer count.
BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/<>]*+)([^<>]*+)>")
TAG_START = re.compile("</?[a-zA-Z]")
END_OF_HIDDEN = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN_TAGS}

FEATURES = 8


class Surroundings(NamedTuple):
    """What the open elements around a place tell about it."""

    tag: str = ""
    side: bool = False  # in a side element
    loose: bool = False  # in one that an article ends
    article: bool = False
    form: int = 0  # number of the outermost form


def tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text, slash, tag, attributes) of each piece of text and each tag, in time proportional to the page."""
    at, pattern = 0, TAG
    while at < len(page):
        if page[at] != "<":
            end = page.find("<", at)
            end = len(page) if end < 0 else end
            yield page[at:end], "", "", ""
            at = end
        elif page.startswith(("<!", "<?"), at):
            at = COMMENT.match(page, at).end()
        elif page[at + 1 : at + 2].isalpha() or page[at + 1 : at + 2] == "/":
            tag = pattern.match(page, at)
            if not tag and pattern is TAG:
                # Only a tag that runs to the end of the page is worth no second look.
                pattern = BROKEN_TAG if TAG_START.match(page, at) else TAG
                tag = pattern.match(page, at)
            if not tag:
                yield "<", "", "", ""
                at += 1
                continue
            at = tag.end()
            name = tag[2].lower()
            yield "", tag[1], name, tag[3]
            if name in HIDDEN_TAGS and not tag[1]:
                end = END_OF_HIDDEN[name].search(page, at)
                at = end.end() if end else len(page)
        else:
            yield "<", "", "", ""
            at += 1


def inside(around: Surroundings, tag: str, attributes: str, forms: int) -> Surroundings:
    """The surroundings within a new element."""
    names = " ".join(n.strip("\"'") for n in NAMED.findall(attributes)) if "=" in attributes else ""
    main = tag in ("article", "main")
    article = around.article or main
    # The header of an article holds its title; that of a page does not.
    side_names = SIDE_NAMES_IN_ARTICLE if around.article else SIDE_NAMES
    side = around.side or tag in SIDE_TAGS or (tag == "header" and not around.article) or (tag not in MAIN_TAGS and bool(side_names.search(names)))
    loose = not main and (around.loose or (tag in LOOSE_SIDE_TAGS and tag != "form"))
    form = 0 if main else around.form or (forms if tag == "form" else 0)
    return Surroundings(tag, side and tag != "main", loose, article, form)


def blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """(text, words, linked words, in a side element, in an article) of every block that has text.

    A form is a side element unless it holds most of the page's text.
    """
    out: list[tuple[str, int, int, Surroundings]] = []
    text: list[str] = []
    linked: list[str] = []
    stack = [Surroundings()]
    still_open: Counter[str] = Counter()
    in_link, forms = False, 0

    def flush() -> None:
        words = " ".join("".join(text).split())
        if words:
            out.append((words, words.count(" ") + 1, len("".join(linked).split()), stack[-1]))
        text.clear()
        linked.clear()

    for data, closing, tag, attributes in tokens(page):
        if data:
            data = html.unescape(data)
            text.append(data)
            if in_link:
                linked.append(data)
        elif tag == "a":
            in_link = not closing
            linked.append(" ")
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            if closing:
                while still_open[tag]:
                    gone = stack.pop().tag
                    still_open[gone] -= 1
                    if gone == tag:
                        break
            elif tag not in VOID_TAGS:
                if tag in SELF_CLOSING and stack[-1].tag == tag:
                    still_open[stack.pop().tag] -= 1
                forms += tag == "form"
                stack.append(inside(stack[-1], tag, attributes, forms))
                still_open[tag] += 1
    flush()

    in_form: Counter[int] = Counter()
    for _, words, _, around in out:
        in_form[around.form] += 0 if around.side or around.loose else words
    most = in_form.total() / 2
    return [(words, n, links, a.side or a.loose or (a.form > 0 and in_form[a.form] <= most), a.article) for words, n, links, a in out]


def features(found: list[tuple[str, int, int, bool, bool]]) -> list[list[float]]:
    """Words and link density of each block and its neighbours, then its surroundings."""
    shape = [(0.0, 0.0), *((float(n), min(1.0, links / n)) for _, n, links, _, _ in found), (0.0, 0.0)]
    return [[*shape[i + 1], *shape[i], *shape[i + 2], float(b[3]), float(b[4])] for i, b in enumerate(found)]


def fitted_tree(spark: SparkSession, pages: list[list[tuple[str, int]]] = PAGES) -> tuple:
    """A decision tree fitted on labelled pages, as nested (feature, threshold, left, right) with 1.0 for main text.

    Each page is a list of (markup, label) parts; every block that begins in a part has its label.
    """
    rows = []
    for parts in pages:
        shapes = features(blocks("".join(markup for markup, _ in parts)))
        # Counting the blocks of the page up to each part's end tells which blocks are its own.
        ends = [len(blocks("".join(markup for markup, _ in parts[: i + 1]))) for i in range(len(parts))]
        for i, row in enumerate(shapes):
            rows.append((row, float(next(label for end, (_, label) in zip(ends, parts, strict=True) if i < end))))
    data = spark.createDataFrame(rows, "x array<double>, label double")
    tree = DecisionTreeClassifier(featuresCol="x", maxDepth=5, seed=1).fit(data.withColumn("x", array_to_vector("x")))

    def nested(node):
        if node.numDescendants() == 0:
            return node.prediction()
        split = node.split()
        return (split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild()))

    return nested(tree._java_obj.rootNode())


def is_main(tree: tuple | float, x: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if x[feature] <= threshold else right
    return tree == 1.0


def main_text(page: str | None, tree: tuple) -> str:
    """The main blocks of a whole page in order, one to a line; empty if there are none."""
    found = blocks(page or "")
    return "\n".join(b[0] for b, x in zip(found, features(found), strict=True) if is_main(tree, x))


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row; a null or empty page has an empty text."""
    tree = fitted_tree(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(page.as_py(), tree) for page in b.column("html")]
            columns = [b.column("page_id"), b.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extracted(table(spark, root, "pages"))
