"""Configuration for each job site: its search URL and result page selectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from jobtide.functions.pay import NOT_SPECIFIED
from jobtide.sources.markup import Page, Selector

DEFAULT_LOCATION = "Ireland"

# Search terms for a standard run, in execution order.
DEFAULT_TERMS = (
    "data analyst",
    "data scientist",
    "data engineer",
    "business intelligence analyst",
    "data analyst internship",
    "data science internship",
)


@dataclass(frozen=True)
class Field:
    """Extraction rule for a card field: the matched element's `attribute`, or else its text.

    `default` is used when no selector matches. A card whose `required` field is missing or
    empty yields no listing.
    """

    selectors: tuple[Selector, ...] = ()
    attribute: str | None = None
    default: str | None = None
    required: bool = False

    def read(self, page: Page, card: int) -> str | None:
        """Extract the value from a card, or return None if no element matches."""
        element = page.first_inside(card, self.selectors)
        if element is None:
            return None
        value = page.attribute(element, self.attribute)
        return page.text(element) if value is None else value


@dataclass(frozen=True)
class Site:
    """Scraping configuration for a job site.

    `search_url` is a template that may contain {term}, {location}, {page_no} and {offset}, the
    pagination offset at `page_size` results per page. Cards are found with the first matching
    selector in `card_layouts`, truncated to `card_limit`, then filtered to those with a descendant
    matching one of `card_signs`. `link_base` is the base URL for links that start with a slash.
    """

    name: str
    search_url: str
    card_layouts: tuple[Selector, ...]
    fields: Mapping[str, Field]
    page_size: int = 25
    card_limit: int | None = None
    card_signs: tuple[Selector, ...] = ()
    link_base: str = ""

    def selectors(self) -> set[Selector]:
        """Return all selectors used by the site."""
        field_selectors = (
            selector for field in self.fields.values() for selector in field.selectors
        )
        return {*self.card_layouts, *self.card_signs, *field_selectors}

    def cards(self, page: Page) -> list[int]:
        """Return the page's job cards in document order."""
        cards = page.select(self.card_layouts)[: self.card_limit]
        if not self.card_signs:
            return cards
        return [
            card
            for card in cards
            if page.first_inside(card, self.card_signs) is not None
        ]

    def field(self, name: str) -> Field:
        """Return the named field, or one that never matches if the site does not define it."""
        return self.fields.get(name) or Field()

    def read_cards(self, page: Page, field_names: Sequence[str]) -> list[tuple]:
        """Return (tag, class, error, *field values) for each card. Errors are isolated per card."""
        fields = [self.field(name) for name in field_names]
        records = []
        for card in self.cards(page):
            try:
                error, values = None, [field.read(page, card) for field in fields]
            except ValueError as exc:
                error, values = str(exc), [None] * len(fields)
            records.append(
                (page.name(card), page.attribute(card, "class"), error, *values)
            )
        return records


def element(tag: str, *class_parts: str) -> Selector:
    """Build a selector for `tag`, optionally requiring one of `class_parts` in its class."""
    return Selector(tag, class_parts)


FIRST_LINK = Field((Selector("a", attribute="href"),), attribute="href")

# URLs and CSS class names for the two built-in sites.
NETWORK = Site(
    name="Network",
    search_url=(
        "https://network.example/jobs/search/?keywords={term}&location={location}&start={offset}"
    ),
    card_layouts=(
        element("div", "base-card"),
        element("li", "result-card", "jobs-search"),
    ),
    fields={
        "title": Field(
            (
                element("h3", "base-search-card__title"),
                element("h3"),
                element("span", "title"),
            ),
            required=True,
        ),
        "company": Field(
            (
                element("h4", "base-search-card__subtitle"),
                element("h4"),
                element("a", "hidden-nested-link"),
            ),
            required=True,
        ),
        "location": Field((element("span", "location"),), default=DEFAULT_LOCATION),
        "salary": Field(default=NOT_SPECIFIED),
        "summary": Field(default=""),
        "posted": Field(
            (element("time"), element("span", "listed-time", "date")),
            attribute="datetime",
        ),
        "url": FIRST_LINK,
    },
)
BOARD = Site(
    name="Board",
    search_url=(
        "https://board.example/ShowResults.aspx"
        "?Keywords={term}&Location=101&Page={page_no}&SortType=date"
    ),
    card_layouts=(element("div", "job", "vacancy", "listing"),),
    card_limit=50,
    card_signs=(element("h2"), element("h3"), element("a", "title", "job")),
    link_base="https://board.example",
    fields={
        "title": Field(
            (element("h2"), element("h3"), element("a", "title")), required=True
        ),
        "company": Field(
            (element("span", "company", "employer"), element("p", "company")),
            default=NOT_SPECIFIED,
        ),
        "location": Field(
            (element("span", "location", "city"),), default=DEFAULT_LOCATION
        ),
        "salary": Field((element("span", "salary"),), default=NOT_SPECIFIED),
        "summary": Field(default=""),
        "posted": Field((element("span", "date", "posted", "time"),)),
        "url": FIRST_LINK,
    },
)

# Each search queries the sites in this order.
SITES = (NETWORK, BOARD)
