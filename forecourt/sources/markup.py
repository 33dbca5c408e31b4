"""HTML parsers for individual stored web pages. ``forecourt.sources.pages`` runs them inside Spark tasks."""

import re
from collections.abc import Iterator
from contextlib import suppress
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

# HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Optional end tags: each start tag implicitly closes the listed elements if they are open in the same table.
CLOSED_BY = {"tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

CAR_CODE_LINK = re.compile(r"/new_cars/newcars_overview\.php\?CarCode=([0-9]+)")
ID_NUMBER_PATTERN = re.compile(r"[^_]*_([0-9]{1,9})")


class _ElementBuilder(HTMLParser):
    """Builds an element tree from ``HTMLParser`` events, repairing unbalanced tags."""

    def __init__(self) -> None:
        super().__init__()
        self.tree = TreeBuilder()
        self.root = self.tree.start("document", {})
        self.open_tags: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSED_BY:
            for depth in reversed(range(len(self.open_tags))):
                if self.open_tags[depth] == "table":
                    break
                if self.open_tags[depth] in CLOSED_BY[tag]:
                    self.close_to(depth)
                    break
        self.tree.start(tag, {name: value or "" for name, value in attrs})
        if tag in VOID_TAGS:
            self.tree.end(tag)
        else:
            self.open_tags.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.open_tags:
            self.close_to(len(self.open_tags) - 1 - self.open_tags[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        self.tree.data(data)

    def close_to(self, depth: int) -> None:
        while len(self.open_tags) > depth:
            self.tree.end(self.open_tags.pop())


def parse_html(html: str) -> Element:
    builder = _ElementBuilder()
    # HTMLParser raises AssertionError on some malformed declarations; keep what was parsed up to that point.
    with suppress(AssertionError):
        builder.feed(html)
        builder.close()
    builder.close_to(0)
    return builder.root


def _find_by_class(parent: Element, tag: str, class_name: str) -> Iterator[Element]:
    return (
        child
        for child in parent.iter(tag)
        if child is not parent and class_name in child.get("class", "").split()
    )


def _first(parent: Element, tag: str, attribute: str, value: str) -> Element | None:
    return next(
        (child for child in parent.iter(tag) if child.get(attribute) == value), None
    )


def car_code(html: str) -> str | None:
    """Extract the catalogue code that an advert page links to. Stop at the first highlighted row without a link."""
    for row in _find_by_class(parse_html(html), "tr", "row_bg1"):
        link = next(row.iter("a"), None)
        if link is None or link.get("href") is None:
            return None
        if match := CAR_CODE_LINK.search(link.get("href")):
            return match[1]
    return None


def variant_links(html: str) -> dict[str, str]:
    """Map variant names to spec-sheet links from a model overview page. Duplicate names keep the last link."""
    links = {}
    for row in parse_html(html).iter("tr"):
        anchor = _first(row, "a", "itemprop", "additionalType")
        name_span = (
            None
            if anchor is None
            else _first(anchor, "span", "itemprop", "alternateName")
        )
        cells = list(row.iter("td"))
        if name_span is None or not cells:
            continue
        hrefs = (
            link.get("href")
            for link in cells[-1].iter("a")
            if "".join(link.itertext()) == "Specs"
        )
        if href := next(hrefs, None):
            links["".join(name_span.itertext()).strip()] = href
    return links


def spec_entries(html: str) -> dict[str, str]:
    """Map names to values from the two-cell rows of a spec sheet. Duplicate names keep the last value."""
    table = _first(parse_html(html), "table", "id", "submodel_spec")
    if table is None:
        return {}
    rows = (
        ["".join(text.strip() for text in cell.itertext()) for cell in row.iter("td")]
        for row in table.iter("tr")
    )
    return dict(cells for cells in rows if len(cells) == 2)


def price_entries(html: str) -> list[tuple]:
    """Return (year, month, make, model, value) for each entry of a price-list page, in document order."""
    return [
        (_parse_id_number(year_div), _parse_id_number(month_div), *entry)
        for year_div in _find_by_class(parse_html(html), "div", "yearList")
        for month_div in _find_by_class(year_div, "div", "monthList")
        for brand_div in _find_by_class(month_div, "div", "brandList")
        for entry in _parse_brand_entries(list(brand_div.iter("input")))
    ]


def _parse_id_number(element: Element) -> int | None:
    match = ID_NUMBER_PATTERN.fullmatch(element.get("id", ""))
    return int(match[1]) if match else None


def _parse_brand_entries(inputs: list[Element]) -> list[tuple]:
    """Return (make, model, value) tuples, pairing models and values by position. The first input holds the make."""
    models, values = (
        [
            field.get("value")
            for field in inputs
            if field.get("id", "").startswith(prefix)
        ]
        for prefix in ("modelValue", "averageOmv")
    )
    return [
        (inputs[0].get("value"), model, value) for model, value in zip(models, values)
    ]
