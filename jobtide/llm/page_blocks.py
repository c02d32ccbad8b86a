"""Parse a web page into text blocks, each associated with its containing element."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset("""
    address article aside blockquote body center details dialog div dl fieldset figure footer form
    header hgroup hr html legend main menu nav ol section table tbody tfoot thead tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())
# Maps a start tag to the unclosed sibling tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references far longer than any code point needs can exceed Python's int digit limit.
_OVERLONG_REFERENCE = re.compile(r"&#(\d{64,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its class, id, role and itemprop values (`names`) and nearest `block`."""

    tag: str
    names: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    depth: int = 0
    unread: bool = False
    linked: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `link_share` is the fraction of it inside links."""

    text: str
    link_share: float
    element: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and all of its elements, both in document order.

    Malformed HTML is handled as in a browser: unclosed elements are closed with their parents, and
    unmatched end tags other than `</p>` are ignored.
    """
    parser = _BlockParser()
    html = _OVERLONG_REFERENCE.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", html
    )
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self):
        super().__init__()
        self._current = Element("")
        self._current.block = self._current
        self.blocks, self.elements = [], [self._current]
        self._open = defaultdict(list)
        self._parts = []
        self._link_chars = 0
        self._holder = None
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            while self._current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.unread and not self._current.block.unread:
                    break
                self.handle_endtag(self._current.block.tag)
            self._end_block()
        elif tag == "br":
            # Treat a single <br> as whitespace and two consecutive ones as a paragraph break.
            if self._after_break:
                self._end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag):
        if tag in HEADING_TAGS and self._current.block.tag in HEADING_TAGS:
            tag = self._current.block.tag
        if not self._open[tag]:
            if tag == "p":
                self._end_block()
            return
        # An inline element's end tag must not close a block that is still open inside it.
        is_inline = tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS
        if is_inline and self._open[tag][-1].block is not self._current.block:
            return
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag].pop()
            if closed.tag == tag:
                break
        if tag in BLOCK_TAGS:
            self._end_block()

    def handle_data(self, data):
        current = self._current
        if current.unread:
            return
        self._parts.append(data)
        if stripped := data.strip():
            self._link_chars += len(stripped) * current.linked
            self._holder = current if self._holder in (None, current) else current.block
            self._after_break = False

    def parse_marked_section(self, i, report=1):
        # Browsers parse "<![...]>" as a comment. The base class fails on most such sections.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a truncated tag or comment at the end of the input so it is not emitted as text.
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._current = self.elements[0]
        self._end_block()

    def _push(self, tag: str, attrs: dict) -> None:
        parent = self._current
        names = " ".join(
            filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
        )
        is_hidden = (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _INVISIBLE_STYLE.search(attrs.get("style") or "") is not None
        )
        is_skipped = (
            parent.unread
            or tag in SKIPPED_TAGS
            or (is_hidden and tag not in ("html", "body"))
        )
        in_link = parent.linked or (tag == "a" and "href" in attrs)
        self._current = Element(
            tag, names, parent, parent.block, parent.depth + 1, is_skipped, in_link
        )
        if tag in BLOCK_TAGS:
            self._current.block = self._current
        self._open[tag].append(self._current)
        self.elements.append(self._current)

    def _end_block(self) -> None:
        if self._current.unread:
            return
        if self._holder:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(
                Block(text, min(self._link_chars / len(text), 1), self._holder)
            )
        self._parts, self._link_chars, self._holder = [], 0, None
