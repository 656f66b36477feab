"""Row-by-row Python reference implementations of the page and file jobs, sharing no code with the library."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache, cached_property
from html.parser import HTMLParser
from itertools import takewhile
from urllib.parse import urljoin

from tests.helpers import load

AD_FIELDS = [
    "titre_annonce",
    "region",
    "prix",
    "kilometrage",
    "boite_vitesses",
    "carburant",
    "date_publication",
]
EMPTY_DETAILS = {"nb_reviews": "", "tax": "", "type_produit": "", "description": ""}


class Node:
    def __init__(self, name, attributes, parent):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def find_all(self, name, *classes):
        matches = []
        for child in self.elements():
            if name in ("*", child.name) and set(classes) <= set(
                child.attribute("class").split()
            ):
                matches.append(child)
            matches += child.find_all(name, *classes)
        return matches

    def later_siblings(self):
        siblings = self.parent.elements()
        return siblings[siblings.index(self) + 1 :]

    def attribute(self, name):
        return (self.attributes.get(name) or "").strip()

    def is_hidden(self):
        hidden_by_attribute = (
            "hidden" in self.attributes
            or "display:none" in self.attribute("style").replace(" ", "")
        )
        return (
            hidden_by_attribute
            or self.name in ("script", "style")
            or bool(self.parent and self.parent.is_hidden())
        )

    def content(self, visible):
        if visible and self.is_hidden():
            return ""
        if visible and self.name == "br":
            return " "
        return "".join(
            child if isinstance(child, str) else child.content(visible)
            for child in self.children
        )


class Document(HTMLParser):
    """Minimal DOM parser that handles only the unclosed tags used in the sample pages."""

    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, name, attributes):
        if name in ("p", "div", "table", "footer", "ul", "ol", "article"):
            self.handle_endtag("p")
        for implied_end_tag in {
            "li": ["li"],
            "tr": ["tr"],
            "td": ["td", "th"],
            "th": ["td", "th"],
        }.get(name, []):
            self.handle_endtag(implied_end_tag)
        node = Node(name, dict(reversed(attributes)), self.current)
        self.current.children.append(node)
        if name not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, name):
        node = self.current
        while node and node.name != name:
            node = node.parent
        if node:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def find_descendants(nodes, name, *classes):
    return [
        descendant for node in nodes for descendant in node.find_all(name, *classes)
    ]


def text(nodes, default=""):
    return " ".join(nodes[0].content(visible=True).split()) if nodes else default


def attribute(nodes, name, default=""):
    return nodes[0].attribute(name) if nodes else default


def link(nodes, base_url, default=""):
    href = attribute(nodes, "href", default)
    if not href or not re.match(r"\w+://", base_url or ""):
        return href
    resolved = urljoin(base_url, href)
    return (
        resolved
        if "://" in href
        else base_url.split(":")[0] + resolved[resolved.index(":") :]
    )


def book_cards(url, page):
    cards = page.find_all("article", "product_pod")
    for position, card in enumerate(cards, 1):
        anchors = find_descendants(card.find_all("h3"), "a")
        classes = attribute(card.find_all("p", "star-rating"), "class").split()
        yield {
            "pos": position,
            "titre": attribute(anchors, "title"),
            "prix": text(card.find_all("p", "price_color")),
            "disponibilite": text(card.find_all("p", "instock", "availability")),
            "nb_produits_page": len(cards),
            "note": next(
                (
                    css_class
                    for css_class in classes
                    if css_class in ("One", "Two", "Three", "Four", "Five")
                ),
                "",
            ),
            "url": link(anchors, url),
        }


def find_ad_elements(card):
    return {
        "titre_annonce": card.find_all("h4"),
        "region": card.find_all("div", "location"),
        "prix": find_descendants(card.find_all("*", "ad-vehicle-price"), "*", "price"),
        "kilometrage": find_descendants(
            card.find_all("*", "ad-vehicle-mileage"), "*", "value"
        ),
        "boite_vitesses": find_descendants(card.find_all("*", "transmission"), "span"),
        "carburant": card.find_all("*", "engine-capacity"),
        "date_publication": find_descendants(
            card.find_all("*", "ad-post-date"), "span"
        ),
    }


def vehicle_cards(_url, page):
    for position, card in enumerate(page.find_all("div", "ad-specification"), 1):
        nodes_by_field = find_ad_elements(card)
        ad = {"pos": position} | {
            name: text(nodes) for name, nodes in nodes_by_field.items()
        }
        ad["titre_annonce"] = (
            attribute(nodes_by_field["titre_annonce"], "title") or ad["titre_annonce"]
        )
        ad["carburant"] = "".join(
            node.content(visible=False).strip()
            for node in nodes_by_field["carburant"][:1]
        )
        yield ad


def facts(page):
    rows = find_descendants(page.find_all("table", "table-striped"), "tr")
    return {
        name: text(row.find_all("td"))
        for row in rows
        if (name := text(row.find_all("th")))
    }


def find_description_siblings(page):
    headings = [
        node
        for node in page.find_all("div")
        if node.attribute("id") == "product_description"
    ]
    return headings[0].later_siblings() if headings else []


def details(page):
    category_breadcrumbs = [
        item
        for item in find_descendants(page.find_all("ul", "breadcrumb"), "li")
        if item.parent.elements()[2:3] == [item]
    ]
    return {
        "nb_reviews": facts(page).get("Number of reviews", ""),
        "tax": facts(page).get("Tax", ""),
        "type_produit": text(find_descendants(category_breadcrumbs, "a")),
        "description": text(
            [node for node in find_description_siblings(page) if node.name == "p"]
        ),
    }


def build_frontier(target):
    template = target["url_template"]
    page_count = 2 if target["nb_pages"] is None else target["nb_pages"]
    if "{}" in template:
        return [
            (page, template.replace("{}", str(page)))
            for page in range(1, page_count + 1)
            if page_count <= 100
        ]
    match = re.search(r"\[([0-9]{1,6})-([0-9]{1,6})\]", template)
    pages = range(int(match[1]), int(match[2]) + 1) if match else []
    return [(page, template.replace(match[0], str(page), 1)) for page in pages]


def current(fetches):
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    latest_html = {
        fetch["url"]: fetch["html"]
        for fetch in sorted_fetches
        if fetch["html"] is not None
    }
    return {url: Document(html).root for url, html in latest_html.items()}


@cache
class Crawl:
    """Crawl targets and fetched pages loaded from a data directory."""

    def __init__(self, data_dir):
        self.targets = sorted(
            load(data_dir, "crawl_targets"), key=lambda target: target["target_id"]
        )
        self.listing_fetches = load(data_dir, "listing_pages")
        self.detail_fetches = load(data_dir, "detail_pages")
        self.listings, self.detail_pages = current(self.listing_fetches), current(
            self.detail_fetches
        )

    @cached_property
    def details(self):
        return {
            url: details(page)
            for url, page in self.detail_pages.items()
            if page.find_all("table", "table-striped")
        }

    def details_of(self, card):
        """Return a card's details. A card without a link gets empty details, even if a page has an empty URL."""
        return (
            self.details.get(card["url"], EMPTY_DETAILS)
            if card["url"]
            else EMPTY_DETAILS
        )

    def cards(self, source, url):
        parse_cards = {"livres": book_cards, "vehicules": vehicle_cards}[source]
        return (
            list(parse_cards(url, self.listings[url])) if url in self.listings else []
        )

    def all_cards(self, source):
        return [
            {"page_url": url} | card
            for url in self.listings
            for card in self.cards(source, url)
        ]

    def of(self, *sources):
        return [target for target in self.targets if target["source"] in sources]

    def visits(self, target):
        return [
            (page, url, self.cards(target["source"], url))
            for page, url in build_frontier(target)
        ]

    def walk(self, target):
        return list(takewhile(lambda visit: visit[2], self.visits(target)))

    def scrape(self, source, **overrides):
        rows = []
        for target in (target | overrides for target in self.of(source)):
            for page, _, cards in self.walk(target):
                for card in cards:
                    if source == "livres":
                        card |= (
                            EMPTY_DETAILS
                            if target["avec_fiches"] is False
                            else self.details_of(card)
                        )
                    rows.append({"target_id": target["target_id"], "page": page} | card)
        return rows


def group_by_url(fetches):
    grouped = defaultdict(list)
    for fetch in fetches:
        grouped[fetch["url"]].append(fetch)
    return grouped


def count_listed_urls(crawl):
    return Counter(card["url"] for card in crawl.all_cards("livres") if card["url"])


def parse_file(file_format, content):
    """Return the header and records of a CSV or JSON file, or None if it cannot be parsed."""
    try:
        decoded = content.decode("utf-8-sig")
        return (
            (_parse_csv if file_format == "csv" else _parse_json)(decoded)
            if decoded.strip()
            else None
        )
    except ValueError:
        return None


def _parse_csv(decoded):
    # Append a sentinel row to detect an unclosed quote, which would make it part of the quoted field.
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(decoded + "\nend", newline=""))
    )
    if last_row != ["end"] or max(map(len, rows)) > len(rows[0]):
        return None
    return rows[0], [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]


def _parse_json(decoded):
    records = json.loads(decoded, parse_constant=int)
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    header = sorted({key for record in records for key in record})

    def format_cell(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    return header, [
        [format_cell(record.get(key)) for key in header] for record in records
    ]


def parse_long(field):
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", field
    ):
        return None
    value = Decimal(field)
    return int(value) if -(2**63) <= value < 2**63 and value == int(value) else None
