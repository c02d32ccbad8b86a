"""Identify article content and boilerplate from a page's DOM tree."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import takewhile
from math import log

from jobtide.llm.page_blocks import HEADING_TAGS, Block, Element

# Tags and class, id or role keywords that commonly indicate article content or boilerplate.
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_NAMES = frozenset("article content entry post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_NAMES = frozenset("""
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr legal
    login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe tags toolbar topbar trending widget
    """.split())
# Headings that start a comments section.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |reader )?(comments?|responses|replies)( \(\d+\))?|leave a (comment|reply)",
    re.IGNORECASE,
)

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe state or metadata, not an element's role.
_STATE_CLASS = re.compile(r"(?<!\S)(has|with|no|is|tag|category)[-_]\S*")
_ROOT_TAGS = ("", "html", "body")
_PART_TAGS = (
    "blockquote",
    "dl",
    "li",
    "ol",
    "p",
    "section",
    "table",
    "tbody",
    "tr",
    "ul",
)
# Maximum number of blocks by which a title may precede its article.
_MAX_TITLE_DISTANCE = 2
# Each container shared with a title multiplies a candidate's effective text length by eight.
_PROXIMITY_BONUS = log(8)


class Layout:
    """A page's boilerplate elements (`furniture`) and main content elements (`article`)."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._elements, self._root = elements, elements[0]
        self.furniture = self._inside(
            {*self._marked_furniture(blocks), *self._replies(blocks)}
        )
        content_blocks = [
            block for block in blocks if block.element not in self.furniture
        ]
        self.article = self._inside(self._article_parts(content_blocks))

    def _marked_furniture(self, blocks: list[Block]) -> Iterator[Element]:
        """Yield elements whose tag or attributes mark them as boilerplate."""
        text_lengths = self._totals(blocks, _non_link_text_length)
        landmarks = self._around({e for e in self._elements if e.tag in ("main", "h1")})
        article_elements = {
            e.parent for e in self._elements if e.tag == "p" and e.parent.tag == "div"
        }
        for element in self._elements:
            names = _name_words(element) if element.names else set()
            in_article = element.parent in article_elements or not names.isdisjoint(
                ARTICLE_NAMES
            )
            if element.tag not in _ROOT_TAGS and (
                in_article or element.tag in ARTICLE_TAGS
            ):
                article_elements.add(element)
            is_page_header = "header" in (element.tag, *names) and not in_article
            if element.tag in BOILERPLATE_TAGS:
                yield element
            elif element.tag == "form" or is_page_header or names & BOILERPLATE_NAMES:
                # Some pages wrap everything in a form, or in a class such as "sidebar-layout".
                is_large = (
                    element.tag == "article"
                    or 2 * text_lengths[element] > text_lengths[self._root]
                )
                is_wrapper = element.tag in (*_ROOT_TAGS, "main") or (
                    is_large and element in landmarks
                )
                if element.tag == "header" or not is_wrapper:
                    yield element

    def _replies(self, blocks: list[Block]) -> Iterator[Element]:
        """Yield each comments section heading and its following siblings."""
        headings = {
            block.element.block
            for block in blocks
            if block.element.block.tag in HEADING_TAGS - {"h1"}
            and COMMENTS_HEADING_PATTERN.fullmatch(block.text)
        }
        parents = set()
        for element in self._elements if headings else ():
            if element in headings or element.parent in parents:
                parents.add(element.parent)
                yield element

    def _article_parts(self, blocks: list[Block]) -> set[Element]:
        """Return the main content container and any title that closely precedes it.

        Elements with an article tag are selected in full if they contain the title or over 10% of
        the non-link text. Otherwise, the selection expands to cover its title and similar sections.
        """
        tagged = self._inside({e for e in self._elements if e.tag in ARTICLE_TAGS})
        candidates = [block for block in blocks if block.element in tagged]
        if not _find_titles(candidates) and 10 * sum(
            map(_non_link_text_length, candidates)
        ) <= sum(map(_non_link_text_length, blocks)):
            candidates, tagged = blocks, set()
        title_containers = self._around(_find_titles(candidates))
        top_element = self._main_run(candidates, title_containers)

        sibling_counts = Counter(
            (e.parent, e.tag, e.names) for e in self._elements if e.names
        )
        common_ancestors = (
            e
            for e in _iter_self_and_ancestors(top_element)
            if e in title_containers and e.tag not in _ROOT_TAGS
        )
        for root in _iter_self_and_ancestors(next(common_ancestors, top_element)):
            is_part = (
                root.tag in _PART_TAGS
                or sibling_counts[root.parent, root.tag, root.names] > 1
            )
            if root.tag in ARTICLE_TAGS or not (
                root in tagged or (is_part and root not in title_containers)
            ):
                break

        subtree = self._inside({root})
        preceding_blocks = list(
            takewhile(lambda block: block.element not in subtree, blocks)
        )
        return (
            {root}
            if root in title_containers
            else {root, *_find_titles(preceding_blocks[-_MAX_TITLE_DISTANCE:])}
        )

    def _main_run(self, blocks: list[Block], title_containers: set[Element]) -> Element:
        """Return the top element, scored by its own blocks' non-link text and title proximity."""
        block_counts = self._totals(blocks, lambda block: 1)
        containers = {self._root: self._root}
        proximity = {self._root: 0}
        for element in self._elements[1:]:
            is_container = block_counts[element] > 1 or element.tag in ARTICLE_TAGS
            containers[element] = (
                element if is_container else containers[element.parent]
            )
            is_closer_to_title = (
                element in title_containers
                and 1 < block_counts[element] < block_counts[element.parent]
            )
            proximity[element] = proximity[element.parent] + is_closer_to_title
        text_lengths = Counter()
        for block in blocks:
            if block.element.block.tag != "h1":
                text_lengths[containers[block.element]] += _non_link_text_length(block)
        scores = {
            e: log(length) + _PROXIMITY_BONUS * proximity[e]
            for e, length in text_lengths.items()
            if length
        }
        return max(scores, key=scores.get, default=self._root)

    def _inside(self, selected: set[Element]) -> set[Element]:
        """Extend `selected` in place with all of its descendants and return it."""
        for element in self._elements:
            if element.parent in selected:
                selected.add(element)
        return selected

    def _around(self, selected: set[Element]) -> set[Element]:
        """Extend `selected` in place with all of its ancestors and return it."""
        for element in list(selected):
            selected.update(
                takewhile(
                    lambda ancestor: ancestor not in selected,
                    _iter_self_and_ancestors(element.parent),
                )
            )
        return selected

    def _totals(
        self, blocks: list[Block], value_fn: Callable[[Block], float]
    ) -> dict[Element, float]:
        """Sum `value_fn` over the given blocks within each element's subtree."""
        totals = dict.fromkeys(self._elements, 0.0)
        for block in blocks:
            totals[block.element] += value_fn(block)
        for element in self._elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals


def _iter_self_and_ancestors(element: Element) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _name_words(element: Element) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORDS.findall(_STATE_CLASS.sub("", element.names))
    }


def _find_titles(blocks: list[Block]) -> set[Element]:
    """Return the `h1` elements, excluding link-only ones, which are usually the site name."""
    return {
        b.element.block
        for b in blocks
        if b.element.block.tag == "h1" and b.link_share < 1
    }


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)
