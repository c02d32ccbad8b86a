"""HTML parsing to find job cards in a result page, the only per-row work that runs in Python.

This module uses only the standard library so that it can be shipped to executors with the task.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from html.entities import html5

# The HTML elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_REFERENCE = re.compile(r"&(#?[a-zA-Z0-9]++[;=]?)")
_IN_TAG = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""
_SCRIPT_OR_STYLE = "|".join(
    rf"{name}(?=[\s/>]){_IN_TAG}(?<!/)>(?:[^<]++|<(?!/{name}\s*>))*+(?:<[^>]*+>)?"
    for name in ("script", "style")
)
# Only start and end tags are captured. Other matches split text nodes but are otherwise ignored.
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?=[sS])(?i:{_SCRIPT_OR_STYLE})
      | (/?[a-zA-Z]{_IN_TAG})>
      | /?[a-zA-Z].*+    # a tag that the end of the page cuts off
      | [/!?][^>]*+>?    # a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/\Z)"""
)
_OPENS, _CLOSES, _EMPTY = range(3)


@dataclass(frozen=True, eq=False)
class Selector:
    """Matches elements by `tag` and, optionally, any `class_parts` substring and an `attribute`."""

    tag: str
    class_parts: tuple[str, ...] = ()
    attribute: str | None = None

    def accepts(self, attributes: dict[str, str]) -> bool:
        """Return whether the attributes match this selector. The tag name is not checked."""
        if self.attribute and self.attribute not in attributes:
            return False
        classes = attributes.get("class", "")
        return not self.class_parts or any(part in classes for part in self.class_parts)


def make_tag_parser(selectors: Collection[Selector]) -> Callable[[str | None], tuple]:
    """Build a function that parses a tag into its kind, name, attributes and matching selectors.

    Results are cached because pages from the same site repeat a small set of tags.
    """
    selectors_by_tag = defaultdict(set)
    for selector in selectors:
        selectors_by_tag[selector.tag].add(selector)

    @lru_cache(maxsize=4096)
    def parse_tag(text: str | None) -> tuple:
        if text is None:
            return _EMPTY, "", {}, ()
        name_match = _TAG_NAME.match(text)
        name = name_match[1].lower()
        if text[0] == "/":
            return _CLOSES, name, {}, ()
        kind = _EMPTY if name in VOID_ELEMENTS else _OPENS
        attributes = {}
        for (
            key,
            double_quoted,
            single_quoted,
            unquoted,
            self_closing,
        ) in _ATTRIBUTE.findall(text, name_match.end()):
            if self_closing:
                kind = _EMPTY
            else:
                attributes[key.lower()] = _REFERENCE.sub(
                    _unescape_attribute_entity,
                    double_quoted or single_quoted or unquoted,
                )
        matched_selectors = [
            selector
            for selector in selectors_by_tag.get(name, ())
            if selector.accepts(attributes)
        ]
        return kind, name, attributes, matched_selectors

    return parse_tag


class Page:
    """A parsed page whose matched elements are identified by the position of their start tag.

    An end tag closes the nearest open element with the same name and all its descendants, and is
    ignored if there is none. Unclosed elements extend to the end of the page.
    """

    def __init__(self, html: str, parse_tag: Callable[[str | None], tuple]):
        tokens = _MARKUP.split(html)
        self._tags = list(map(parse_tag, tokens[1::2]))
        self._text_after = tokens[2::2]
        self._ends = end_positions = [len(self._tags)] * len(self._tags)
        self._found = positions_by_selector = defaultdict(list)
        open_elements, open_count = [], defaultdict(int)
        for position, (kind, name, _, matched_selectors) in enumerate(self._tags):
            if kind == _OPENS:
                open_elements.append((position, name))
                open_count[name] += 1
            elif kind == _EMPTY:
                end_positions[position] = position
            elif open_count[name]:
                closed_name = None
                while closed_name != name:
                    element, closed_name = open_elements.pop()
                    open_count[closed_name] -= 1
                    end_positions[element] = position
            for selector in matched_selectors:
                positions_by_selector[selector].append(position)

    def select(self, selectors: Sequence[Selector]) -> list[int]:
        """Return all elements for the first selector that has matches, in document order."""
        return next(
            (self._found[selector] for selector in selectors if self._found[selector]),
            [],
        )

    def first_inside(self, element: int, selectors: Sequence[Selector]) -> int | None:
        """Try the selectors in order and return the first matching descendant, or None."""
        for selector in selectors:
            candidates = self._found[selector]
            index = bisect_right(candidates, element)
            if index < len(candidates) and candidates[index] < self._ends[element]:
                return candidates[index]
        return None

    def name(self, element: int) -> str:
        """Return the lowercase tag name."""
        return self._tags[element][1]

    def attribute(self, element: int, key: str | None) -> str | None:
        """Return the unescaped attribute value, or None if the attribute is missing."""
        return self._tags[element][2].get(key)

    def text(self, element: int) -> str:
        """Unescape and strip each of the element's text nodes, then concatenate them."""
        nodes = self._text_after[element : self._ends[element]]
        return "".join([unescape(node).strip() for node in nodes])


def _unescape_attribute_entity(reference: re.Match) -> str:
    """Decode an entity. Names must match in full, so "?a=1&region=IE&copy=2" is unchanged."""
    text, name = reference.group(0, 1)
    return unescape(text) if name.startswith("#") else html5.get(name, text)
