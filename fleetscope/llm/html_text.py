"""The main text of web pages, by tag-path ratios.

Every block of text hangs on a path of tags from the page's root. Prose gathers on few
paths that hold much text and punctuation in each block; menus, teasers and notes are
spread over paths with little of either. Text and punctuation are summed for each path,
smoothed over paths that stand next to each other and fused into one score, which is
higher inside <article> and <main>. Paths that reach a share of the best score are
content, with the headings, lists and tables of the same container.

Elements whose role is known from their tag, class or id (menus, footers, adverts,
comments and the like) are left out before anything is counted. A class, id or <form>
around an article or most of the page's text says nothing about that text, though.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Share of the best path's score from which on a path is content.
LEAST_SCORE = 0.3
#: How many times higher a path scores inside <article> or <main>.
CONTENT_BONUS = 6

#: A tag with its quoted attributes, and one whose quotes don't match up.
_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.I)
_LOOSE_TAG = re.compile(r"<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>[^>]*+)>", re.I)
_TAG_START = re.compile(r"</?[a-z]", re.I)
#: Elements that hold no markup up to their end tag, and aren't read.
_RAW = frozenset("script style textarea title noscript iframe xmp".split())
#: Elements inside each other that are told apart; deeper ones count as part of the last, as in browsers.
DEEPEST = 512
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟،]")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_LEFT_OUT = frozenset("nav footer aside head button select option svg template object audio video canvas map dialog menu".split())
_CONTENT = frozenset(("article", "main"))
#: What belongs to the prose beside it, unlike a division of its own.
_PARTS = frozenset("blockquote dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr legend li ol p pre summary table tbody td tfoot th thead tr ul".split())
#: A tag that opens ends the open ones named here, unless one of the containers lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Words in a class, id or role that name something other than the page's own text.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay pager "
    "pagination popup promo promoted promotion reactions recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription tags teaser toolbar tracking widget widgets".split()
)


@dataclass
class Block:
    path: str
    container: str
    text: str
    linked: int
    in_content: bool


@dataclass
class Named:
    """An element that its name or being a form would leave out, and what it holds."""

    chars: int = 0
    content: bool = False


def _left_out(tag: str, attributes: str, in_content: bool) -> bool:
    if tag in _LEFT_OUT or (tag == "header" and not in_content):
        return True
    if tag in ("html", "body") or tag in _CONTENT or not attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            return True
    return False


def _named(attributes: str, in_content: bool) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = "".join(values)
        if name.lower() in ("class", "id", "role"):
            if not BOILERPLATE_NAMES.isdisjoint(part.lower() for part in _NAME_PART.findall(value)):
                return True
            if not in_content and re.search(r"(?i)\bheader\b", value):
                return True
    return False


def _markup(html: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """(start, end, tag) of each piece of markup, in order; the tag is None for what is only skipped.

    The page is read forward once: a tag, comment or raw element that never ends takes the
    rest of the page with it.
    """
    at, tag_of = 0, _TAG
    while (start := html.find("<", at)) >= 0:
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, None
        elif html.startswith(("<!", "<?"), start):
            at = html.find(">", start) + 1 or len(html)
            yield start, at, None
        elif not _TAG_START.match(html, start):
            at = start + 1
        else:
            if not (m := tag_of.match(html, start)):
                tag_of = _LOOSE_TAG
                m = tag_of.match(html, start)
            at = m.end() if m else len(html)
            if m and not m["end"] and m["tag"].lower() in _RAW:
                end = re.compile(rf"</{m['tag']}\s*>", re.I).search(html, at)
                at, m = end.end() if end else len(html), None
            yield start, at, m


@dataclass(slots=True)
class _Open:
    """An open element."""

    tag: str = ""
    out: bool = False
    in_content: bool = False
    in_link: bool = False
    named: tuple[int, ...] = ()  # the named elements around its text
    path: str = ""
    container: str = ""


def blocks(html: str, named: list[Named], kept: frozenset[int] = frozenset()) -> Iterator[Block]:
    """The page's stretches of text between block-level tags, with their paths, in page order.

    `named` gets the page itself and then every element that is left out for its name or
    as a form, unless its position there is in `kept`.
    """
    stack = [_Open()]
    open_, deeper = Counter(), Counter()  # elements by tag: those on the stack, and those too deep for it
    named.append(Named())
    parts: list[str] = []
    linked, at = 0, 0

    def flush() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield Block(stack[-1].path, stack[-1].container, text, linked, stack[-1].in_content)
        parts.clear()
        linked = 0

    def read(text: str) -> None:
        nonlocal linked
        if not text or stack[-1].out:
            return
        size = len(text.strip())
        for k in (0, *stack[-1].named):
            named[k].chars += size
        if kept.issuperset(stack[-1].named):
            parts.append(text)
            linked += size if stack[-1].in_link else 0

    def close(depth: int) -> None:
        for element in stack[depth:]:
            open_[element.tag] -= 1
        del stack[depth:]

    def open_element(tag: str, attributes: str) -> None:
        ends, within = _ENDS.get(tag, ({"p"}, _BLOCK - {"p"}) if tag in _BLOCK else (set(), set()))
        if any(open_[t] for t in ends):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in within:
                    break
                if stack[k].tag in ends:
                    close(k)
                    if tag != "tr":
                        break
        if attributes.endswith("/") and tag not in _BLOCK:
            return
        if len(stack) > DEEPEST:
            deeper[tag] += 1
            return
        around = stack[-1]
        new = _Open(tag, around.out or _left_out(tag, attributes, around.in_content), around.in_content or tag in _CONTENT, around.in_link or tag == "a", around.named, around.path, around.container)
        if tag in _BLOCK:
            new.path = f"{around.path}>{tag}" if around.path else tag
            new.container = new.path if tag in _CONTENT else around.path or new.path
        if not new.out and tag not in ("html", "body"):
            says = tag == "form" or _named(attributes, around.in_content)
            if tag in _CONTENT:
                for k in around.named if not says else ():
                    named[k].content = True
            elif says:
                new.named = (*around.named, len(named))
                named.append(Named())
        stack.append(new)
        open_[tag] += 1

    for start, end, m in _markup(html):
        read(html[at:start])
        at = end
        if not m:
            continue
        tag = m["tag"].lower()
        if tag in _BLOCK:
            yield from flush()
        if m["end"]:
            if deeper[tag]:
                deeper[tag] -= 1
            elif open_[tag]:
                close(max(k for k, element in enumerate(stack) if element.tag == tag))
        elif tag in _VOID:
            if tag == "br":
                read(" ")
        else:
            open_element(tag, m["attributes"])
    read(html[at:])
    yield from flush()


def main_text(html: str | None) -> str:
    """The page's own text: a line for each block, white space in a block as single spaces."""
    named: list[Named] = []
    found = list(blocks(html or "", named))
    kept = frozenset(k for k, element in enumerate(named) if k and (element.content or 2 * element.chars > named[0].chars))
    if kept:
        found = list(blocks(html or "", [], kept))
    if not found:
        return ""
    number = {path: k for k, path in enumerate(dict.fromkeys(b.path for b in found))}
    sums = np.zeros((len(number), 3))
    for b in found:
        sums[number[b.path]] += (max(0, len(b.text) - b.linked), len(_PUNCTUATION.findall(b.text)), 1)
    ratios = sums[:, :2] / sums[:, 2:]
    ratios[:, 1] += 1
    beside = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (beside[:-2] + 2 * ratios + beside[2:]) / 4
    score = np.sqrt(smooth.prod(axis=1)) * (sums[:, 0] > 0)
    score[[number[path] for path in {b.path for b in found if b.in_content}]] *= CONTENT_BONUS
    high = {path for path, k in number.items() if score[k] >= LEAST_SCORE * score.max() and score.max() > 0}
    containers = {b.container for b in found if b.path in high}

    def beside_prose(path: str) -> bool:
        tags = path.split(">")
        while ">".join(tags) not in containers:
            if not tags or tags.pop() not in _PARTS:
                return False
        return True

    content = {path for path in number if path in high or beside_prose(path)}
    return "\n".join(b.text for b in found if b.path in content)


def extract_main_text(pages: DataFrame, *, html: str = "html") -> DataFrame:
    """`pages` without `html` and with `text`, which replaces a column of that name.

    Whole pages are read, in time that grows with their length. Character references are
    decoded; null and empty pages, and pages without text of their own, give an empty
    text. Elements still open at the end of broken markup end there; a tag without an end
    is dropped with what follows. Repeated rows stay.
    """
    others = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    fields = [f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others]
    return pages.select(*others, html).mapInArrow(extract, ", ".join([*fields, "text string"]))
