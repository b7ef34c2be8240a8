"""The main text of web pages, by rules for blocks in two passes.

A page is cut into blocks: paragraphs, headings, list items and the like.
The first pass decides the clear cases.  Blocks with many stop words that are
long enough are text; blocks made of links are not.  In the second pass the
undecided ones, mostly short, take the label of the nearest decided block, so a
headline follows its paragraph and a stray line its menu.

Markup that names its purpose (navigation, forms, adverts, reader comments and
so on) is left out beforehand.  Where a page marks its article, only blocks
inside count, and the article's bounds vote for text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import read_table
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Share of stop words from which a block of this many characters is text, and share of linked characters from which none is.
STOP_SHARE = 0.2
LONG_BLOCK = 70
LINK_SHARE = 0.5

# The most frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    """
    the of and to in is that it for was on are as with his they at be this from
    der die und das ist nicht ein eine zu den von mit sich des auf für dem im auch es
    le la les de des et un une est que qui dans pour pas sur au avec ce il par
    el los las y en por con para una del se no su al lo como más o pero sus
    il di che è per non sono della con si da come gli nel alla
    os do da em um uma não na dos mais ao das pelo
    het een van niet dat op te zijn voor met aan er door
    """.split()
)

# Elements whose content is not text of the page.
RAW = "script|style|title|textarea|noscript|template|iframe|svg|select|button|object|video|audio|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*+)((?:[^<>"']|"[^"]*+"|'[^']*+')*+)>|<[a-z!?/][^<>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

CONTAINERS = frozenset("body article main section div nav header footer aside form menu dialog fieldset ul ol dl table figure blockquote details address".split())
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre hr summary legend head html".split())
LANDMARKS = frozenset(["article", "main"])
# Elements, roles and names of classes or ids that set a part of the page apart from its text.
ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
ASIDE_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice popup modal overlay newsletter subscribe
    subscription signup login search share sharing social related recommended comment comments disqus respond replies
    widget pagination pager copyright masthead topbar
    """.split()
)
# Page headers hold the site's name; an article's own header holds its headline.
HEADERS = frozenset(["header"])
# Class names with one of these parts describe the page around a thing, not the thing.
DESCRIBING = frozenset("has with no without is js".split())


@dataclass
class Block:
    """parent: number of its element; landmark: number of the article around it, or 0; linked: characters inside links."""

    text: str
    parent: int
    landmark: int
    linked: int


def _set_apart(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it isn't part of the text."""
    if name in ASIDE or (name in HEADERS and not in_article):
        return True
    if not attributes.strip() or name == "body":
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "role" and value in ASIDE_ROLES and not (in_article and value == "banner")):
            return True
        if key in ("class", "id"):
            for label in value.split():
                parts = re.split(r"[-_]+", label)
                if not DESCRIBING.intersection(parts) and (ASIDE_NAMES.intersection((parts[0], parts[-1])) or (not in_article and HEADERS.intersection((parts[0], parts[-1])))):
                    return True
    return False


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, without those that are set apart by markup."""
    found: list[Block] = []
    # Open elements: name, number, whether set apart, number of the article around.
    open_elements = [("", 0, False, 0)]
    pieces: list[str] = []
    linked = count = end = 0
    in_link = skipped_line = after_break = False

    def finish() -> None:
        nonlocal linked, after_break
        text = " ".join("".join(pieces).split())
        _, parent, apart, landmark = open_elements[-1]
        if text and not apart and not skipped_line:
            found.append(Block(text, parent, landmark, linked))
        pieces.clear()
        linked, after_break = 0, False

    for token in TOKEN.finditer(page):
        if token.start() > end:
            text = html.unescape(page[end : token.start()])
            pieces.append(text)
            linked += in_link * len("".join(text.split()))
            after_break = after_break and not text.strip()
        end = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            if after_break:
                finish()
            pieces.append(" ")
            after_break = True
        elif name in CONTAINERS or name in LINES:
            finish()
            skipped_line = False
            if name in LINES or name in LANDMARKS:
                in_link = in_link and name in ("li", "td")
            if token[2]:
                at = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
                if at:
                    del open_elements[at:]
                continue
            _, _, apart, landmark = open_elements[-1]
            own = _set_apart(name, token[4], landmark > 0)
            if name in LINES:
                skipped_line = own
            else:
                count += 1
                open_elements.append((name, count, apart or own, landmark or count * (name in LANDMARKS)))
    pieces.append(html.unescape(page[end:]))
    finish()
    return found


def _first_pass(block: Block, stop_words: frozenset[str]) -> bool | None:
    """Whether a block is text, or None where it isn't clear."""
    if block.linked > LINK_SHARE * len(block.text.replace(" ", "")):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = [word.strip(".,;:!?\"'()") for word in block.text.lower().split()]
    return True if sum(word in stop_words for word in words) >= STOP_SHARE * len(words) else None


def _nearest(listed: list[Block], labels: list[bool | None]) -> list[bool]:
    """The labels, with each undecided one taken from the nearest decided block.

    A block of another element is one step further away.  The bounds of an
    article count as text, those of a page without one as not; when both sides
    are equally near, the block is text only if both are.
    """
    count = len(listed)
    sides = []
    for order in (range(count), range(count - 1, -1, -1)):
        seen: tuple[int, int, int, bool] | None = None
        side = [(0, False)] * count
        for step, at in enumerate(order):
            block = listed[at]
            if seen is None or seen[1] != block.landmark:
                seen = (step - 1, block.landmark, -1, block.landmark > 0)
            side[at] = (step - seen[0] + (seen[2] != block.parent), seen[3])
            if labels[at] is not None:
                seen = (step, block.landmark, block.parent, bool(labels[at]))
        sides.append(side)
    out = []
    for label, (left, left_label), (right, right_label) in zip(labels, *sides, strict=True):
        if label is None:
            label = left_label if left < right else right_label if right < left else left_label and right_label
        out.append(label)
    return out


def main_text(page: str | None, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The page's main text, one line per block; empty without any."""
    listed = blocks(page or "")
    labels = [_first_pass(block, stop_words) for block in listed]
    if any(block.landmark and label is not False for block, label in zip(listed, labels, strict=True)):
        inside = [block.landmark > 0 for block in listed]
        listed, labels = ([x for x, own in zip(column, inside, strict=True) if own] for column in (listed, labels))
    elif True not in labels:
        # Texts in a language without stop words here, or very short ones: length alone decides.
        least = min(LONG_BLOCK, max((len(block.text) for block, label in zip(listed, labels, strict=True) if label is None), default=0))
        labels = [True if label is None and len(block.text) >= least else label for block, label in zip(listed, labels, strict=True)]
    return "\n".join(block.text for block, label in zip(listed, _nearest(listed, labels), strict=True) if label)


def _extract(stop_words: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "html"):
            texts = [main_text(page, stop_words) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    return run


def extract_main_text(pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS) -> DataFrame:
    """page_id, url and text of every row of a table with page_id, url and html.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order.  A page without
    main text, or a null one, has an empty text.  Rows are independent: repeated
    ones give repeated results.  Other columns are ignored.
    """
    rows = pages.select(F.struct(pages["page_id"], pages["url"]).alias("row"), "html")
    found = rows.mapInArrow(_extract(stop_words), f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return found.select("row.page_id", "row.url", "text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, with its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
