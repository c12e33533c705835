"""Main text of web pages by two-pass block rules.

The first pass splits a page into blocks and decides the clear ones: page furniture
by its markup or by many links, running text by its length and share of stop words.
The second pass gives each undecided block the label of the nearest decided one of
the same part of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shorter blocks are undecided: they hold too few words for a share of stop words.
SHORT_BLOCK = 70
#: Share of stop words from which a block counts as running text.
TEXT_STOP_WORDS = 0.2
#: A page with a smaller share of stop words in its long blocks is in another language; there, length and links decide.
KNOWN_LANGUAGE = 0.1
#: Share of a block's characters inside links from which it counts as furniture.
MOST_LINKED = 0.5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """
    a an and are as at be by for from has have he in is it its not of on or she that the they this to was were which will with you
    au aux avec ce dans de des du elle en est et il la le les mais ne par pas pour que qui se sur un une vous
    als auf aus bei das dem den der die ein eine für im ist mit nicht sich sie sind und von war wie zu zum
    al como con del el ella es este esta la las lo los más no o para pero por que se sin su un una y
    """.split()
)

#: Elements whose content is never part of an article.
_FURNITURE = frozenset("nav footer aside form menu dialog button select fieldset".split())
#: Elements whose content is no page text at all; it ends at their own end tag.
_RAW = frozenset("script style noscript template textarea iframe svg title object canvas".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var td th img input".split()
    + "math mi mn mo mtext mrow msub msup msubsup mfrac msqrt mroot mover munder semantics".split()
)
#: Words in class, id and role attributes that mark page furniture.
_MARKS = frozenset(
    """
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    disqus footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices notification
    pagination pager popup promo promoted promotion recommended related search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription teaser toolbar widget
    """.split()
)
#: Parts of class names that say an element stands beside page furniture or has none.
_BESIDE = frozenset("has no with without".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z](?:[^>]*+>|[^<>]*+\Z)""", re.S
)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HREF = re.compile(r"(?:^|\s)href\s*=", re.I)
_WORD = re.compile(r"\w+")


@dataclass
class Block:
    """One block of a page: its text runs, the characters inside links, and the part of the page it is in."""

    part: int
    article: bool
    furniture: bool
    runs: list[str] = field(default_factory=list)
    linked: int = 0


def main_text(html: str | None) -> str:
    """The article's blocks, one per line; empty for a null, empty or text-free page."""
    blocks = [(b, " ".join("".join(b.runs).split())) for b in page_blocks(html or "")]
    blocks = [(b, t) for b, t in blocks if t]
    shares = [stop_words(t) for b, t in blocks if not b.furniture and len(t) >= SHORT_BLOCK and b.linked <= MOST_LINKED * len(t)]
    known = sum(n for n, _ in shares) >= KNOWN_LANGUAGE * sum(n for _, n in shares)
    labels = [classify(b, t, known) for b, t in blocks]
    for i, (b, t) in enumerate(blocks):
        # A single linked paragraph of an article may be text; several in a row are a list of links.
        beside = [c for c, _ in (*blocks[max(i - 1, 0) : i], *blocks[i + 1 : i + 2]) if c.part == b.part]
        if b.article and not b.furniture and labels[i] is False and not any(c.linked for c in beside):
            labels[i] = None
    kept = resolve([(b.part, label) for (b, _), label in zip(blocks, labels)])
    return "\n".join(t for (_, t), keep in zip(blocks, kept) if keep)


def stop_words(text: str) -> tuple[int, int]:
    """How many of a text's words are stop words, and how many words it has."""
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def classify(block: Block, text: str, known: bool = True) -> bool | None:
    """True for article text, False for furniture, None where the block alone doesn't tell.

    ``known`` says whether the page is in a language whose stop words are listed.
    """
    if block.furniture or block.linked > MOST_LINKED * len(text):
        return False
    if len(text) < SHORT_BLOCK:
        return None
    found, words = stop_words(text)
    if not known or found >= TEXT_STOP_WORDS * words:
        return True
    return None if block.article else False  # an article may hold tables and lists


def resolve(labels: list[tuple[int, bool | None]]) -> list[bool]:
    """Gives undecided blocks the label of the nearest decided one in their part.

    Of two equally near neighbours, article text wins; a part without decided
    blocks is kept.
    """
    near: list[tuple[float, bool] | None] = [None] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            part, label = labels[i]
            if label is not None:
                last[part] = (i, label)
            elif part in last:
                found = (abs(i - last[part][0]) - 0.5 * last[part][1], last[part][1])
                near[i] = min(near[i] or found, found)
    return [label if label is not None else near[i][1] if near[i] else True for i, (_, label) in enumerate(labels)]


def page_blocks(html: str) -> Iterator[Block]:
    """Splits a page at its block elements."""
    stack: list[tuple[str, int, bool, str]] = []  # open elements: name, part, in an article, kind of furniture
    opened: Counter[str] = Counter()  # how many of each name are in the stack
    part, article, furniture, parts, links, at = 0, False, "", 0, 0, 0
    block = Block(0, False, False)
    while at <= len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            block.runs.append(text)
            block.linked += len(text) if links else 0
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW and not tag[1]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if tag[1] or not _HREF.search(tag[3]) else len(stack) + 1
        if name == "br":
            block.runs.append(" ")
        elif name in ("td", "th"):
            block.runs.append(" ")
        marked = not tag[1] and name not in ("html", "body", *_HEADINGS) and _marked(tag[3], article)
        if name in _VOID or (name in _INLINE and not marked and not (tag[1] and opened[name])):
            continue
        yield block
        if tag[1]:
            if opened[name]:
                closed = ""
                while closed != name:
                    closed, part, article, furniture = stack.pop()
                    opened[closed] -= 1
                links = links if links <= len(stack) + 1 else 0  # a link ends with the element it is in
        else:
            while stack and stack[-1][0] in ("p", "li", "dt", "dd") and (name == stack[-1][0] or stack[-1][0] == "p"):
                closed, part, article, furniture = stack.pop()
                opened[closed] -= 1
                links = links if links <= len(stack) + 1 else 0
            stack.append((name, part, article, furniture))
            opened[name] += 1
            if name in ("article", "main") and furniture != "element":
                parts, article, furniture = parts + 1, True, ""
                part = parts
            elif name in _FURNITURE or name == "head" or (name == "header" and not article) or (marked and not furniture):
                furniture = "mark" if marked and name not in _FURNITURE else "element"
                parts += 1
                part = parts
            elif name == "body":
                part, furniture = 0, ""
        block = Block(part, article, bool(furniture))
    yield block


def _marked(attributes: str, article: bool) -> bool:
    """Whether a class, id or role names page furniture; inside an article only a whole name other than header does."""
    if "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower().split()
    if article:
        return any(n in _MARKS and n != "header" for n in names)
    parts = [re.split(r"[^a-z]+", n) for n in names]
    return any(not _MARKS.isdisjoint(p) and _BESIDE.isdisjoint(p) for p in parts)


def extract_main_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Each page's ``keep`` columns, its main text, and n_chars, the text's code points.

    A null or empty page has an empty text; repeated rows give repeated results.
    """
    kept = [pages.schema[c] for c in keep]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(len(keep))]
            columns = [*batch.columns[: len(keep)], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["text string", "n_chars long"])
    return pages.select(*keep, F.col(html).cast("string").alias("_html")).mapInArrow(extract, schema)
