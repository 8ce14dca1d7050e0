"""A page's elements as a tree, and its text by block."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

_OTHER = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>"
#: A tag, whose quoted values may hold ">", or markup without text. Quotes count only behind "=".
_TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|" + _OTHER, re.DOTALL)
#: The same where quotes no longer pair up: the next ">" ends a tag.
_BARE_TOKEN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|" + _OTHER, re.DOTALL)
_TAG_START = re.compile("</?[a-zA-Z]")
#: Elements nested deeper count as part of the one at this depth.
MOST_DEPTH = 250
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_BLANK = re.compile(r"\s+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr "
                   # formulas
                   "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo "
                   "mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable "
                   "mtd mtext mtr mlabeledtr munder munderover none semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template textarea title iframe object svg canvas "
                   "audio video".split())
#: A start tag of the second kind ends an open element of the first within its container.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 "
                   "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"]), "head": frozenset(["body"]),
}
_CONTAINERS = frozenset("ul ol dl table select div section article".split())


@dataclass
class Element:
    parent: int
    tag: str
    names: list[str]
    chars: int = 0
    link_chars: int = 0


@dataclass
class Page:
    """Elements in page order, so parents come first, and blocks of (element, text) parts.
    Plain inline elements count as part of the element they stand in."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "page", [])])
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


def read_page(html: str) -> Page:
    page = Page()
    elements, blocks = page.elements, page.blocks
    open_: list[tuple[str, int]] = [("page", 0)]  # tag and element of what is open
    links = [False]  # whether each of them stands in a link
    at = 0

    def text(piece: str) -> None:
        if piece:
            owner = open_[-1][1]
            blocks[-1].append((owner, unescape(piece)))
            size = len(piece) - piece.count(" ")
            elements[owner].chars += size
            elements[owner].link_chars += size if links[-1] else 0

    def end_block() -> None:
        if blocks[-1]:
            blocks.append([])

    def close(first: int) -> None:
        del open_[first:], links[first:]

    # Nothing is looked for behind the last place where it could end, so each part is read once.
    last, last_data, token, start = html.rfind(">"), html.rfind("]]>"), _TOKEN, -1
    while (start := html.find("<", max(at, start + 1))) >= 0:
        if start > last and not html.startswith("<!--", start):
            continue
        if html.startswith("<![CDATA[", start) and start < last_data:
            end = html.index("]]>", start)
            text(html[at:start])
            text(html[start + 9:end])
            at = end + 3
            continue
        found = token.match(html, start)
        if not found and token is _TOKEN and _TAG_START.match(html, start):
            token = _BARE_TOKEN
            found = token.match(html, start)
        if not found:
            continue  # a "<" in the text
        text(html[at:start])
        at = found.end()
        closing, tag, rest = found.group(1), (found.group(2) or "").lower(), found.group(3) or ""
        if not tag:
            continue
        inline = tag in INLINE
        if not inline and tag != "br":
            end_block()
        if tag == "br":
            text(" ")
        elif closing:
            for k in range(len(open_) - 1, 0, -1):
                if open_[k][0] == tag:
                    close(k)
                    break
                if inline and open_[k][0] not in INLINE:
                    break
        elif tag in UNSEEN:
            if not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at, last + 1)
                at = end.end() if end else len(html)
        else:
            if not inline:
                for k in range(len(open_) - 1, 0, -1):
                    if tag in _ENDED_BY.get(open_[k][0], ()):
                        close(k)
                        break
                    if open_[k][0] in _CONTAINERS:
                        break
            if tag not in EMPTY and len(open_) < MOST_DEPTH:
                names = [w.lower() for v in _NAMES.findall(rest) for w in _WORD.findall(v)]
                owner = open_[-1][1]
                if names or not inline:
                    elements.append(Element(owner, tag, names))
                    owner = len(elements) - 1
                open_.append((tag, owner))
                links.append(links[-1] or tag == "a")
    rest = html[at:]
    text(rest if not re.match(r"</?[a-zA-Z!]", rest[rest.rfind("<"):]) or "<" not in rest
         else rest[:rest.rfind("<")])  # a tag that the end of the page cuts off is no text
    return page


def join_blocks(page: Page, kept: list[bool]) -> str:
    """The text of the kept elements: one line per block, white space inside it as one space."""
    lines = (_BLANK.sub(" ", "".join(t for owner, t in block if kept[owner])).strip()
             for block in page.blocks)
    return "\n".join(line for line in lines if line)
