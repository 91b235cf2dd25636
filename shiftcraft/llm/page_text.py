"""Main text of web pages by tag-path ratios.

Every piece of text hangs at the end of a path of tags. Paths that lead to an article carry
long text with much punctuation in each piece; paths of menus, lists and notices carry short
labels. Per page, text length and punctuation are added up by path, smoothed along the page,
multiplied, and held against a threshold (after Wu et al., 2013). The text of all paths that
pass is the article, with the headings and short blocks beside it. Where the page marks its
article with an element, all text in that element is the article.
"""

from __future__ import annotations

import html
import re
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is raw text and never shown as prose.
RAW = frozenset("script style template noscript iframe textarea title xmp".split())
# Elements that never hold the article.
ASIDE = frozenset("nav footer aside menu dialog button select svg canvas object head video audio map datalist".split())
# Elements that shape words inside a block; they are no step of a path and do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp
small span strike strong sub sup time tt u var wbr""".split())
# A start tag of the first kind ends an open element of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
SCOPES = frozenset("ul ol dl table".split())
ARTICLE = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that group items or rows of one text.
GROUPS = frozenset("p li ul ol dl dt dd table thead tbody tfoot tr td th blockquote pre figure figcaption".split()) | HEADINGS
# Words in class, id or role names of parts that are not the article.
NOTICE = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?|disqus|
    footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|pager|popup|promo|promotion|recommended|
    related|replies|respond|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?|subscribe|subscription|tags|toolbar|widget
    )(?:$|[\s_-])""", re.I | re.X)
TOKEN = re.compile(r"""<!--.*?(?:-->|$) | <[!?][^>]*(?:>|$) | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|$)""", re.S | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"""[.,;:!?…。，；：！？]""")
# Names of parts that hold much prose and articles of their own, by others or about other things.
# Heading over what readers wrote, in the languages of the collections.
COMMENTS = re.compile(r"""\W*(?:\d+\s+)?(?:leave\s+a\s+|reader\s+|user\s+)?(?:comments?|repl(?:y|ies)|responses|discussion|kommentare?|commentaires?|comentarios?)
    (?:\s*\(?\d+\)?)?\W*""", re.I | re.X)
VALUE = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""")
OTHERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|recommended|related|replies|respond)(?:$|[\s_-])", re.I)
WRAPPED = 9   # times the prose outside it that an element named like a notice holds if it wraps the page
SMOOTHING = np.array([0.25, 0.5, 0.25])


class Piece:
    """Text of one block: its path, the elements it hangs in, those of them named like a notice, and its words."""

    def __init__(self, path: str, holders: tuple[int, ...], named: tuple[int, ...], text: str):
        self.path, self.holders, self.named, self.text = path, holders, named, text
        self.tags = path.split("/")
        self.marked = not ARTICLE.isdisjoint(self.tags)
        self.prose = len(text) if self.tags[-1] not in HEADINGS and PUNCTUATION.search(text) else 0


def pieces(page: str) -> list[Piece]:
    """Blocks of text in page order, without those in elements that never hold the article.

    A form may be a search box or wrap the whole page, so it is judged like an element named as a notice.
    """
    found, buffer, others = [], [], set()
    stack: list[tuple[str, int, bool]] = []  # tag, number of the element, whether it is skipped
    named: set[int] = set()
    at = serial = 0

    def close_block() -> None:
        text = " ".join("".join(buffer).split())
        buffer.clear()
        if text and not (stack and stack[-1][2]):
            holders = tuple(n for _, n, _ in stack)
            found.append(Piece("/".join(t for t, _, _ in stack), holders, tuple(n for n in holders if n in named), text))

    while True:
        token = TOKEN.search(page, at)
        buffer.append(html.unescape(page[at:token.start() if token else len(page)]))
        if not token:
            close_block()
            return without_comments(without_notices(found, others))
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag or tag in INLINE and not NOTICE.search(_names(attributes)):
            continue
        if closing and tag in INLINE and not any(t == tag for t, _, _ in stack):
            continue
        close_block()
        if closing:
            if any(t == tag for t, _, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or attributes.endswith("/") and tag not in ("p", "div"):
            continue
        if tag not in INLINE and stack and stack[-1][0] == "p":
            stack.pop()
        if tag in ENDS:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in SCOPES:
                    break
                if stack[k][0] in ENDS[tag]:
                    del stack[k:]
                    break
        inside = any(t in ARTICLE for t, _, _ in stack)
        skipped = bool(stack and stack[-1][2]) or tag in ASIDE or tag == "header" and not inside \
            or "hidden" in attributes.lower() and "hidden" in VALUE.sub(" ", attributes).lower().split()
        serial += 1
        names = _names(attributes)
        if tag == "form" or tag not in ("html", "body", *ARTICLE) and NOTICE.search(names):
            named.add(serial)
            if OTHERS.search(names):
                others.add(serial)
        stack.append((tag, serial, skipped))


def without_notices(blocks: list[Piece], others: set[int]) -> list[Piece]:
    """The blocks outside elements named like a notice, unless such an element wraps the article.

    Layout wrappers carry names such as "has-sidebar". An element is one if it holds the page's
    <main>, its only <article>, or nearly all prose. ``others`` are elements with comments and
    the like; they count as wrappers only if they hold <main> or there is no prose elsewhere.
    """
    wrappers: set[int] = set()
    while True:
        clear, inside = [], {}
        for b in blocks:
            outermost = next((n for n in b.named if n not in wrappers), None)
            (clear if outermost is None else inside.setdefault(outermost, [])).append(b)
        prose, marked = sum(b.prose for b in clear), any(b.marked for b in clear)

        def wraps(element: int, held: list[Piece]) -> bool:
            starts = [b.tags[b.holders.index(element) + 1:] for b in held]
            if any("main" in tags for tags in starts):
                return True
            if element in others:
                return not prose and not marked and any(b.prose for b in held) and len(inside) == 1
            return not marked and any("article" in tags for tags in starts) or sum(b.prose for b in held) > WRAPPED * prose

        found = {element for element, held in inside.items() if wraps(element, held)}
        if not found:
            return clear
        if not any(b.marked for n in found for b in inside[n]):  # of several, the one with the most prose
            found = {max(found, key=lambda n: sum(b.prose for b in inside[n]))}
        wrappers |= found


def without_comments(blocks: list[Piece]) -> list[Piece]:
    """The blocks without what follows a heading such as "3 comments" in the element that holds the heading."""
    kept, closed = [], set()
    for b in blocks:
        if b.tags[-1] in HEADINGS and len(b.holders) > 1 and COMMENTS.fullmatch(b.text):
            closed.add(b.holders[-2])
        if closed.isdisjoint(b.holders):
            kept.append(b)
    return kept


def _names(attributes: str) -> str:
    return " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if "=" in attributes else ""


def main_text(page: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    blocks = pieces(page) if page else []
    if not blocks:
        return ""
    index = {path: k for k, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    of = np.array([index[b.path] for b in blocks])
    number = np.bincount(of)
    length = np.bincount(of, [len(b.text) for b in blocks]) / number
    points = np.bincount(of, [len(PUNCTUATION.findall(b.text)) for b in blocks]) / number
    smooth = lambda ratio: np.convolve(np.pad(ratio[of], 1, mode="edge"), SMOOTHING, mode="valid")
    fused = smooth(length) * (1 + smooth(points))
    by_path = np.bincount(of, fused) / number
    passes = by_path >= min(by_path.max(), by_path.std())
    chosen = passes[of]
    strongest = int(np.argmax(np.where(passes, np.bincount(of, [len(b.text) for b in blocks]), -1)))
    if blocks[int(np.argmax(of == strongest))].marked:
        articles = {_article(b) for b, taken in zip(blocks, chosen) if taken and b.marked}
        return " ".join(b.text for b in blocks if b.marked and _article(b) in articles)
    # All that passes, what stands beside it in the same section, and paragraphs like those found there.
    for _ in range(2):
        sections = {_section(b) for b, taken in zip(blocks, chosen) if taken} - {None}
        chosen = chosen | np.array([not sections.isdisjoint(b.holders) for b in blocks])
        paragraphs = {b.path for b, taken in zip(blocks, chosen) if taken and b.prose and b.tags[-1] == "p"}
        chosen = chosen | np.array([b.path in paragraphs for b in blocks])
    # Short blocks between two parts of one element, and headings before a part.
    at = np.flatnonzero(chosen)
    for before, after in zip(at, at[1:]):
        shared = [tag for tag, m, n in zip(blocks[before].tags, blocks[before].holders, blocks[after].holders) if m == n]
        if not {*shared} <= {"html", "body"}:
            chosen[before:after] = True
    for k in range(len(blocks) - 2, -1, -1):
        chosen[k] |= blocks[k].tags[-1] == "h1" or blocks[k].tags[-1] in HEADINGS and chosen[k + 1]
    return " ".join(b.text for b, taken in zip(blocks, chosen) if taken)


def _article(block: Piece) -> int:
    """The outermost article element around a block."""
    return next(n for tag, n in zip(block.tags, block.holders) if tag in ARTICLE)


def _section(block: Piece) -> int | None:
    """The element around a block that is more than a paragraph, list or table, if it is less than the page."""
    return next((n for tag, n in zip(block.tags[::-1], block.holders[::-1]) if tag not in GROUPS and tag not in ("html", "body")), None)


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def with_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page; a null or empty page has an empty text. A column of that name is replaced."""
    return pages.withColumn(text, F.arrow_udf(_main_texts, "string")(F.col(html).cast("string")))
