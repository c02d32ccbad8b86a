"""Naive reference implementation of extraction over a full element tree, for operator tests."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby, takewhile
from operator import itemgetter

PAGE_KEY = itemgetter("run_id", "term_idx", "source", "page_no")
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Selectors for each source and field, in priority order, formatted as tag~class|class.
FIELDS = {
    "Network": {
        "title": "h3~base-search-card__title h3 span~title",
        "company": "h4~base-search-card__subtitle h4 a~hidden-nested-link",
        "location": "span~location",
        "posted": "time span~listed-time|date",
    },
    "Board": {
        "title": "h2 h3 a~title",
        "company": "span~company|employer p~company",
        "location": "span~location|city",
        "salary": "span~salary",
        "posted": "span~date|posted|time",
    },
}


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        return "".join(
            c.strip() if isinstance(c, str) else c.text() for c in self.children
        )

    def select(self, selectors):
        for selector in selectors.split():
            tag, _, class_patterns = selector.partition("~")
            candidates = (
                element for element in self.descendants() if element.tag == tag
            )
            matches = [
                element
                for element in candidates
                if any(
                    pattern in element.attributes.get("class", "")
                    for pattern in class_patterns.split("|")
                )
            ]
            if matches:
                return matches
        return []


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("", {})]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(
            Element(tag, {key: value or "" for key, value in attrs})
        )

    def handle_endtag(self, tag):
        self.end_text_node()
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.tag in ("script", "style"):
            return
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)

    def end_text_node(self, *_):
        self.handle_startendtag("", [])

    handle_comment = handle_decl = end_text_node


def is_failed_fetch(page):
    return page["status"] is None or 400 <= page["status"] <= 599


def cards(page):
    if is_failed_fetch(page):
        return []
    root = TreeBuilder(page["html"] or "").path[0]
    if page["source"] == "Network":
        return root.select("div~base-card li~result-card|jobs-search")
    if page["source"] == "Board":
        candidates = root.select("div~job|vacancy|listing")[:50]
        return [card for card in candidates if card.select("h2 h3 a~title|job")]
    return []


def listings(page):
    is_board = page["source"] == "Board"
    for card_pos, card in enumerate(cards(page), 1):
        row = page | {
            "card_pos": card_pos,
            "scraped_at": page["fetched_at"],
            "summary": "",
        }
        row |= {
            "title": None,
            "company": "Not specified" if is_board else None,
            "posted": None,
        }
        row |= {"location": "Ireland", "salary": "Not specified"}
        for name, selectors in FIELDS[page["source"]].items():
            for element in card.select(selectors)[:1]:
                row[name] = element.text()
                if name == "posted" and not is_board:
                    row[name] = element.attributes.get("datetime", row[name])
        links = (
            a.attributes["href"] for a in card.select("a") if "href" in a.attributes
        )
        row["url"] = next(links, None)
        if is_board and (row["url"] or "").startswith("/"):
            row["url"] = f"https://board.example{row['url']}"
        if row["title"] and (is_board or row["company"]):
            yield row


def distinct(pages):
    return sorted({PAGE_KEY(page): page for page in pages}.values(), key=PAGE_KEY)


def iter_usable_pages(pages):
    for _, search_pages in groupby(
        distinct(pages), key=lambda page: PAGE_KEY(page)[:3]
    ):
        yield from takewhile(
            cards, (page for page in search_pages if not is_failed_fetch(page))
        )


def feed(pages):
    """Return the listings from usable pages, sorted by run and then by collection order."""

    def sort_key(page):
        return (
            page["run_id"],
            page["term_idx"],
            page["source"] == "Board",
            page["page_no"],
        )

    return [
        row
        for page in sorted(iter_usable_pages(pages), key=sort_key)
        for row in listings(page)
    ]
