"""Brute-force, pure Python reference implementations of the page and CSV processing rules.

They use the standard library's parsers and share no code with the library under test.
"""

import csv
import io
import math
import re
from datetime import datetime
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate
from statistics import fmean

CROPS = {"corn", "wheat", "soybeans", "sugar", "coffee", "cocoa", "rice"}
PLAIN_HEADERS = ("day", "weekly", "monthly", "ytd", "yoy", "date")


class Element:
    def __init__(self, tag, start):
        self.tag = tag
        self.start = start
        self.end = None
        self.children = []

    def find(self, *tags):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (child.tag in tags) + child.find(*tags)
        return matches

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(c if isinstance(c, str) else c.raw_text() for c in self.children)

    @property
    def text(self):
        return self.raw_text().strip()


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html, self.root = html, Element("page", 0)
        self.path = [self.root]
        self.line_starts = [0, *accumulate(len(line) + 1 for line in html.split("\n"))]
        self.feed(html)
        self.close()
        self.tables = [Table(self, element) for element in self.root.find("table")]

    @classmethod
    def of(cls, row):
        return cls(row["html"] if fetch_succeeded(row) else "")

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        element = Element(tag, self.here())
        self.path[-1].children.append(element)
        self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        while depths and len(self.path) > depths[-1]:
            self.path.pop().end = self.here()

    def handle_data(self, data):
        self.path[-1].children.append(data)

    def first_choice(self):
        rules = {
            "term": lambda t: any(
                c in td.text.lower() for td in t.data_cells for c in CROPS
            ),
            "price_header": lambda t: "price" in map(str.lower, t.headers),
        }
        matches = (
            (i, rule)
            for rule in rules
            for i, t in enumerate(self.tables)
            if rules[rule](t)
        )
        return next(matches, (None, None))

    def best_choice(self):
        candidates = [(None, 0)]
        for index, table in enumerate(self.tables):
            if table.matches > (0 if table.agricultural else candidates[-1][1]):
                candidates.append((index, table.matches))
        return candidates[-1][0] if candidates[-1][1] >= 2 else None


class Table:
    def __init__(self, page, element):
        self.rows = element.find("tr")
        self.data_cells = [td for row in self.rows for td in row.find("td")]
        self.headers = [th.text for th in element.find("th")]
        self.body = list(
            filter(None, ([td.text for td in r.find("td")] for r in self.rows[1:]))
        )
        prior_headings = [
            h.text for h in page.root.find("h2", "h3") if h.start < element.start
        ]
        self.heading = prior_headings[-1].lower() if prior_headings else ""
        self.agricultural = bool(re.search("agricult|soft", self.heading))
        markups = [
            unescape(page.html[row.start : row.end]).lower() for row in self.rows
        ]
        self.matches = sum(crop in markup for markup in markups for crop in CROPS)


def fetch_succeeded(row):
    return row["html"] is not None and (row["http_status"] or 400) < 400


def parse_number(text):
    text = text.strip()
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    return (
        float(text) + 0.0
        if re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE)
        else None
    )


def clipped(change):
    return sorted([-1.0, change or 0.0, 1.0])[1]


def roles(headers, strict):
    patterns = {
        "commodity": (
            "commodity|name|item"
            if strict
            else "commodity|name|energy|^item$|^product$"
        ),
        "price": "price",
        "change": "change|chg|percent|%" if strict else "change|chg|^%$",
    }
    header_roles = [
        next((k for k in patterns if re.search(patterns[k], h.lower())), "")
        for h in headers
    ]
    if "commodity" not in header_roles:
        header_roles[0] = "commodity"
    tie_breaker = min if strict else max
    return {
        k: tie_breaker(i for i, role in enumerate(header_roles) if role == k)
        for k in patterns
        if k in header_roles
    }


def deduplicate_rows(rows, index_column):
    return [
        {**row, index_column: i}
        for i, row in enumerate(rows)
        if row and rows.index(row) == i
    ]


def extract_table_quotes(table, strict):
    """Extract the quotes from a table with a non-empty body, keeping duplicates."""
    width = max(map(len, table.body))
    columns = roles((table.headers + [""] * width)[:width], strict)
    quotes = []
    for row in table.body:
        cells = dict(enumerate(row + [None if strict else "0"] * (width - len(row))))
        fields = {role: cells.pop(col) for role, col in columns.items()}
        if strict:
            price = (
                max(
                    parse_number(re.sub("[^0-9.-]", "", fields.get("price") or ""))
                    or 0,
                    0,
                )
                or None
            )
            change = clipped(
                (parse_number(re.sub("[%,]", "", fields.get("change") or "")) or 0)
                / 100
            )
        else:
            price = parse_number(fields.get("price", "0").replace(",", ""))
            percent = parse_number(fields.get("change", "0").replace("%", ""))
            change = percent and percent / 100
        values = {
            "commodity": fields["commodity"],
            "price": price,
            "change_frac": change,
        }
        has_commodity = fields["commodity"] is not None
        quotes.append(
            {**values, "other_cells": list(cells.values())} if has_commodity else None
        )
    return quotes


def scrape_page_strict(row):
    """Return a page's outcome, crop row count and quotes (None unless the page is accepted)."""
    page = Page.of(row)
    index = page.best_choice()
    if index is None:
        outcome = "few_matches" if page.tables else "no_table"
        return outcome if fetch_succeeded(row) else "fetch_failed", None, None
    if not page.tables[index].body:
        return "empty_table", 0, None
    quotes = extract_table_quotes(page.tables[index], strict=True)
    n_crop_rows = sum(quote["commodity"].lower() in CROPS for quote in quotes if quote)
    if n_crop_rows < 2:
        return "few_agricultural", n_crop_rows, None
    return "accepted", n_crop_rows, deduplicate_rows(quotes, "row_idx")


def extract_page_quotes(row, strict):
    """Return a page's cleaned quotes, or None if the page is rejected."""
    if strict:
        return scrape_page_strict(row)[2]
    page = Page.of(row)
    index, _ = page.first_choice()
    if index is None:
        return None
    table = page.tables[index]
    if not table.body:
        return []
    widths_match = max(map(len, table.body)) == len(table.headers)
    return (
        deduplicate_rows(extract_table_quotes(table, strict=False), "row_idx")
        if widths_match
        else None
    )


def get_accepted_pages(pages, strict):
    runs = [{**page, "quotes": extract_page_quotes(page, strict)} for page in pages]
    return [run for run in runs if run["quotes"] is not None]


def get_latest_per_source(rows, *order_by):
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in order_by])
    return list({row["source_id"]: row for row in sorted_rows}.values())


def compute_summary_statistics(quotes):
    prices = [quote["price"] for quote in quotes if quote["price"] is not None]
    changes = [quote["change_frac"] or 0 for quote in quotes]
    return {
        "total_commodities": len(quotes),
        "average_price": fmean(prices) if prices else None,
        "max_price": max(prices, default=None),
        "min_price": min(prices, default=None),
        "positive_changes": sum(change > 0 for change in changes),
        "negative_changes": sum(change < 0 for change in changes),
    }


def filter_crops(quotes):
    return [quote for quote in quotes if quote["commodity"].lower() in CROPS]


def split_csv(text):
    """Parse CSV text into its status, header and records."""
    if text is None:
        return "missing", None, []
    text = text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\nend of file"
    *lines, sentinel = filter(None, csv.reader(io.StringIO(text, newline="")))
    if sentinel != ["end of file"] or any(len(line) > len(lines[0]) for line in lines):
        return "malformed", None, []
    if not lines:
        return "empty", None, []
    return (
        "ok" if lines[1:] else "header_only",
        [h.strip().lower() for h in lines[0]],
        lines[1:],
    )


def stamp(text):
    try:
        timestamp = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return timestamp if text == f"{timestamp:%Y-%m-%d %H:%M:%S}" else None


def parse_finite_number(text):
    value = parse_number(text or "")
    return value if value is not None and math.isfinite(value) else None


def parse_csv_records(text, fill_value=None):
    _, header, lines = split_csv(text)
    records = []
    for line in lines:
        cells = [cell or fill_value for cell in line + [""] * len(header)]
        fields = dict(reversed(list(zip(header, cells))))
        records.append(
            {
                "commodity": fields.get("commodity", cells[0]),
                "price": parse_finite_number(fields.get("price", fill_value)),
                "change_frac": parse_finite_number(fields.get("change", fill_value)),
                "quoted_at": stamp(fields.get("timestamp")),
                **{
                    f"{name}_text": fields.get(name, fill_value)
                    for name in PLAIN_HEADERS
                },
            }
        )
    return records


def build_file_dashboard(file, strict):
    """Return a file's displayed records, whether they are crops, and the last-updated label."""
    records = parse_csv_records(file["csv_text"], None if strict else "0")
    for record in records if strict else []:
        record["price"] = max(record["price"] or 0, 0) or None
        record["change_frac"] = clipped(record["change_frac"])
        record["quoted_at"] = record["quoted_at"] or file["written_at"]
    deduplicated = deduplicate_rows(
        [record["commodity"] and record for record in records], "record_idx"
    )
    displayed = filter_crops(deduplicated) or deduplicated
    if not displayed:
        return [], False, "No data"
    timestamps = [record["quoted_at"] for record in displayed if record["quoted_at"]]
    has_timestamps = timestamps and "timestamp" in split_csv(file["csv_text"])[1]
    label = f"{max(timestamps):%Y-%m-%d %H:%M:%S}" if has_timestamps else "Unknown"
    return displayed, bool(filter_crops(deduplicated)), f"Last Updated: {label}"
