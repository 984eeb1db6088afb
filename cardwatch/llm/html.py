"""Tag trees of raw web pages: their text blocks, each with its place in the tree."""

from __future__ import annotations

import html
import re
from collections import Counter

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)

#: Elements whose content is never text of the page; the second group holds raw text. A head
#: isn't among them: it holds nothing but such elements, and ends where anything else begins.
HIDDEN = frozenset("noscript template svg button select iframe object".split())
RAW = frozenset("script style textarea title xmp".split())

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements around an article, and words in a class, id or role that say the same.
FRAME_TAGS = frozenset("nav header footer aside form menu dialog".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "discussion disqus footer form header masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)

#: What an open element is closed by: a new one of the same group.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\s>\"'=]++|\s++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|[\"'=])*+)(>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_HEAD_END = re.compile(r"</head\s*>", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_UNSAID = re.compile(r"\b(?:has|with|no)-\w+")


def _label(tag: str, attributes: str) -> str:
    """The tag, with a mark if the element belongs to the frame around an article."""
    if tag in FRAME_TAGS:
        return f"{tag}!"
    if attributes and tag not in ("html", "head", "body", "main"):
        for groups in _NAMES.findall(attributes):
            words = re.findall("[a-z]+", _UNSAID.sub("", "".join(groups).lower()))
            if not FRAME_WORDS.isdisjoint(words):
                return f"{tag}!"
    return tag


def read_page(page: str | None) -> tuple[str, list[tuple[int, str]]]:
    """The shape of a page and its text blocks, each with the number of its slot.

    Equal siblings share a slot, so a shape tells which elements a page has, not how many.
    It lists the slots as ``parent:label``, parents first. Character references are
    decoded, white space within a block becomes one space, and empty blocks are left out.
    Unclosed elements and pages that end too early are read as browsers read them. The work
    grows with the length of a page, however deep its elements lie in each other.
    """
    slots: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int]] = []
    is_open: Counter[str] = Counter()
    blocks: list[tuple[int, str]] = []
    pieces: list[str] = []
    hidden = ""
    at, page = 0, page or ""

    def close() -> None:
        if pieces:
            text = "".join(pieces)
            pieces.clear()
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                blocks.append((stack[-1][1] if stack else -1, text))

    def pop() -> str:
        tag, _ = stack.pop()
        is_open[tag] -= 1
        return tag

    while at < len(page):
        found = _TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if not hidden:
            pieces.append(page[at:end])
        if not found:
            break
        at = found.end()
        closing, tag, attributes, finish = found.groups()
        if not tag or not finish:
            continue
        tag = tag.lower()
        if hidden:
            ends = (hidden, "head") if hidden in ("noscript", "template") else (hidden,)
            hidden = "" if closing and tag in ends else hidden
            continue
        if closing:
            if is_open[tag]:
                close()
                while pop() != tag:
                    pass
            elif tag in BLOCKS:
                close()
            continue
        if tag in RAW:
            ends = "title|head" if tag == "title" else tag
            ended = re.compile(rf"</(?:{ends})\s*>", re.I).search(page, at) or _HEAD_END.search(page, at)
            at = ended.end() if ended else len(page)
        elif tag in HIDDEN:
            hidden = "" if tag == "svg" and attributes.endswith("/") else tag
        elif tag == "br":
            pieces.append(" ")
        elif tag not in VOID or tag == "hr":
            label = _label(tag, attributes)
            if tag not in BLOCKS and not label.endswith("!"):
                continue
            close()
            last = stack[-1][0] if stack else ""
            if tag in BLOCKS and last == "p" or last in _CLOSED_BY.get(tag, ()):
                pop()
            if tag == "hr":
                continue
            parent = stack[-1][1] if stack else -1
            is_open[tag] += 1
            stack.append((tag, slots.setdefault((parent, label), len(slots))))
    close()
    return " ".join(f"{parent}:{label}" for parent, label in slots), blocks
