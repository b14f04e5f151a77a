"""Generate small, random input tables with a high proportion of edge cases.

All data is synthetic, and the malformed HTML and CSV content is intentional.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from html import escape

NBSP = "\N{NO-BREAK SPACE}"
THIN = "\N{THIN SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LONG_NAME = "very long name " * 10

CROP_CELLS = ["Corn", "WHEAT", "rice", "Sugar", "Coffee", "Cocoa", "Soybeans"]
EDGE_CASE_CELLS = [
    *(
        "",
        " ",
        NBSP,
        " Corn",
        "Corn\n\nKRN/bale",
        "Rice \r\n spot\n\tTAL/sack",
        "\nWheat\n",
    ),
    *(
        "Cern",
        "Cerns",
        "Terns",
        "Tin",
        "Tim",
        "Café",
        "Cafe",
        "ЛЁН",
        "青銅",
        "Popcorn",
        "r_ce",
        "0",
    ),
    *(
        'Rebar 1/2", "cut"',
        "back\\slash\\",
        "#1",
        "\N{SEEDLING}orn",
        LONG_NAME,
        LONG_NAME + "s",
    ),
]
PRICES = [
    *(
        "12.5",
        "12.50",
        "12.5",
        "13",
        "12.75",
        "1,204.50",
        "$1,204.50",
        "KRN 7",
        "1.204,50",
    ),
    *(
        None,
        "",
        "n/a",
        "0",
        "-0",
        "-7.25",
        "2e4",
        "3.0d",
        "NaN",
        "9.",
        ".75",
        "--8",
        "1.2.3",
    ),
    *(f"{NBSP}12{THIN}", "12\n", "１２", "0x2A", "+6", "."),
]
CHANGES = [
    *(
        "0.42%",
        "+0.42%",
        "-1.5",
        "-0.25 %",
        "3%",
        "0,42%",
        "(0.42%)",
        "\N{MINUS SIGN}0.4%",
    ),
    *(
        None,
        "",
        "unch",
        "340%",
        "-100%",
        "100%",
        "inf%",
        "-Infinity",
        "nan%",
        "-0.00%",
        "2.0d",
    ),
    *("2e1%", "1,250.00%", f"{NBSP}-1.84%\t"),
]
TIMESTAMPS = [
    *(
        "2026-03-29 02:30:00",
        "2026-01-05 15:08:21",
        None,
        "",
        "2026-02-30 10:00:00",
        "2026-01-05",
    ),
    *(
        "2026-01-05 24:00:00",
        "2026-01-05T15:08:21",
        "2026-01-05 15:08:21\n",
        "2026-1-5 1:2:3",
    ),
]
DATES = [
    "Dec/31",
    "mar/29",
    " MAR/30 ",
    "Mar/31",
    "Apr/1",
    "Feb/29",
    "Feb/30",
    "Mai/04",
    "",
    None,
]
HEADERS = [
    *(
        "Commodity",
        "Name",
        "Unit name",
        "Item",
        "Product",
        "Energy",
        "Price",
        " Last Price ",
    ),
    *(
        "Commodity Price",
        "%",
        "Chg %",
        "Exchange lot",
        "Weekly",
        "Weekly",
        "",
        f"Day{NBSP}",
    ),
    "Ware",
]
PERIODS = ["weekly", "monthly", "ytd", "yoy"]
STORED_PRICES = [12.5, 0.0, -7.25, 4e-05, 3.2e21]
URL = "https://board.test/"
SOURCE_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 2**40]

# Run timestamps span a daylight saving time transition and fall on and around minute boundaries.
_START_TIME = datetime(2026, 3, 28, 23, 30)
_TIME_OFFSETS = [
    timedelta(days=day, minutes=minute, microseconds=micro)
    for day in (0, 1, 2, 5)
    for minute in (0, 1, 30, 45, 90, 180)
    for micro in (0, 1, 20_000_000, 30_500_000, 40_000_000, 59_999_999)
]


class Inventor(random.Random):
    def time(self):
        return _START_TIME + self.choice(_TIME_OFFSETS)

    def commodity(self, crop_rate=0.5):
        return self.choice(CROP_CELLS if self.random() < crop_rate else EDGE_CASE_CELLS)

    def or_none(self, value, null_rate=0.1):
        return None if self.random() < null_rate else value

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 3)

    def raw_quotes(self):
        rows = []
        runs = {(self.choice(SOURCE_IDS), self.time()) for _ in range(300)}
        for source_id, run_at in sorted(runs):
            run_key = {"source_id": source_id, "run_at": run_at}
            crop_rate, null_rate = self.choice([0, 0.8, 0.8]), self.choice(
                [0.1] * 9 + [1]
            )
            n_rows = self.choice([1, 4, 15])
            run_rows = [self._raw_cells(crop_rate, null_rate) for _ in range(n_rows)]
            rows += [
                {**run_key, **cells, "row_idx": i * 150, "landed_at": self.time()}
                for i, cells in enumerate(self.with_repeats(run_rows))
            ]
        rows = self.with_repeats(rows)
        self.shuffle(rows)
        return rows

    def _raw_cells(self, crop_rate, null_rate):
        return {
            "commodity": self.or_none(self.commodity(crop_rate), null_rate),
            "price_text": self.choice(self.choice([PRICES[:5], PRICES])),
            "change_text": self.choice(self.choice([CHANGES[:5], CHANGES])),
            "stamp_text": self.choice(TIMESTAMPS),
            **self._plain_texts(),
        }

    def _plain_texts(self):
        periods = {f"{name}_text": self.choice(CHANGES) for name in PERIODS}
        return {
            **periods,
            "day_text": self.choice(["0", None]),
            "date_text": self.choice(DATES),
        }

    def stored_quotes(self):
        rows = []
        for source_id in [1, 2, 3, 7, 8, 9, 10, 2**40]:
            run_key = {
                "source_id": source_id,
                "run_at": _START_TIME + _TIME_OFFSETS[-1 if source_id == 2 else 0],
            }
            crop_rate, null_rate = 0.6 * (source_id % 2), (
                1 if source_id in (8, 9) else 0.2
            )
            rows += [
                {
                    **run_key,
                    "row_idx": i * 110 - 300,
                    "commodity": self.commodity(crop_rate),
                    "price": self.or_none(self.choice(STORED_PRICES), null_rate),
                    "change_frac": self.choice(
                        [None, 0.0, 0.00125, -0.01005, -4e-05, 3.4, 1e9]
                    ),
                    "quoted_at": self.or_none(self.time(), null_rate),
                    **self._plain_texts(),
                }
                for i in range(self.choice([3, 25, 40]))
            ]
        return rows

    def refresh_requests(self):
        requests = [
            {
                "request_id": request_id,
                "source_id": self.choice([*SOURCE_IDS, None, 99]),
                "requested_at": self.time(),
                "page_no": self.choice([None, 0, 0, 1, 2, -1, 2**31 - 1]),
            }
            for request_id in range(200)
        ]
        return self.with_repeats(requests)

    def grid(self):
        width = self.randint(1, 5)
        crop_rate = self.choice([0, 0.8, 0.8])
        headers = self.choice(
            [["Name", "Price", "%", "Day", "Day"], self.choices(HEADERS, k=6)]
        )
        rows = [
            [
                self.commodity(crop_rate),
                self.choice(PRICES),
                *self.choices(CHANGES, k=3),
            ][: self.choice([width, width, width, self.randint(0, width)])]
            for _ in range(self.choice([0, 2, 6, 6]))
        ]
        return headers[
            : self.choice([width, width, width, 0, 2, 6])
        ], self.with_repeats(rows)

    def raw_grids(self):
        grids = []
        for grid_id in self.sample(range(10_000), 200):
            headers, rows = self.grid()
            grids.append(
                {
                    "grid_id": grid_id,
                    "source_id": self.choice(SOURCE_IDS),
                    "fetched_at": self.time(),
                    "headers": self.or_none(
                        [self.or_none(header) for header in headers]
                    ),
                    "body_rows": self.or_none([self.or_none(row) for row in rows]),
                }
            )
        return grids

    def _cell_html(self, tag, text):
        text = escape(text or "").replace("o", self.choice(["o", "o", "&#111;"]))
        edge_cases = [
            f"<{tag.upper()} title='bid > ask'><b>{text}</i></{tag.upper()} >",
            f"<{tag}>&nbsp;{text}<br><!-- was cocoa --><script>tip('<td>')</script></{tag}>",
            f"<{tag}>{text}<table><tr><td>lot</td></tr></table></{tag}>",
            f"<{tag}>{text}",
            f"<{tag}/>",
            f"<th>{text}</th>",
            f"<{tag}><a href=/q/rice>1 < 2</a></{tag}>",
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.06
            else f"<{tag}>{text}</{tag}>"
        )

    def _table_html(self):
        headers, rows = self.grid()
        lines = ["".join(self._cell_html("th", header) for header in headers)]
        lines += ["".join(self._cell_html("td", cell) for cell in row) for row in rows]
        prefixes = [
            *("", "", "<h2> Agricultural&nbsp;</h2>", "<h3><i>Soft</i>ware</h3>"),
            *("<H2>Energy</H2>", "<h4>Softs</h4>", "<!-- <table> -->"),
            *("<style>a{content:'<table>'}</style>", "</table>"),
            *(
                '<p title="<table>">',
                "<tablet>",
                "<table><tr><th>Corn price</th></tr></table>",
            ),
        ]
        body = "".join(
            f"<tr>{line}" + self.choice(["</tr>\n"] * 30 + [""]) for line in lines
        )
        orphan_header = self.choice([""] * 30 + ["<th>Note</th>"])
        return f"{self.choice(prefixes)}<table>{orphan_header}{body}</table>"

    def raw_pages(self):
        pages = []
        for page_id in self.sample(range(10_000), 250):
            n_tables = self.randint(0, 4)
            html = "<!DOCTYPE html>" + "".join(
                self._table_html() for _ in range(n_tables)
            )
            if self.random() < 0.1:
                truncate_at = html.rfind("</t", 0, self.randint(0, len(html)))
                html = html[: max(truncate_at, 0)]
            pages.append(
                {
                    "page_id": page_id,
                    "source_id": self.choice([*SOURCE_IDS, self.randint(20, 50)]),
                    "url": URL,
                    "fetched_at": self.time(),
                    "http_status": self.choice([200] * 12 + [399, 400, None]),
                    "html": self.or_none(html, 0.05),
                }
            )
        return pages

    def _csv_text(self):
        crop_rate = self.choice([0, 0.6])
        generators = {
            "commodity": lambda: self.commodity(crop_rate),
            "price": lambda: self.choice([*PRICES, "1e999"]),
            "change": lambda: self.choice(
                ["0.0042", "-1e-05", "2.5", "3", "", "0", "inf", "x"]
            ),
            "timestamp": lambda: self.choice(TIMESTAMPS),
            "day": lambda: self.choice(["", "0"]),
            "date": lambda: self.choice(DATES),
        }
        columns = self.choice(
            [list(generators), self.choices(list(generators), k=self.randint(1, 6))]
        )
        field_counts = [len(columns)] * 25 + [1, 2, len(columns) + 1]
        records = [
            [*(generators[name]() for name in columns), "surplus"][
                : self.choice(field_counts)
            ]
            for _ in range(self.choice([0, 1, 6, 6]))
        ]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = self.choice(["\n", "\r\n"])
        header = [
            self.choice([name, name, f" {name.title()}{NBSP}"]) for name in columns
        ]
        writer = csv.writer(buffer, quoting=quoting, lineterminator=line_end)
        writer.writerows([header, *self.with_repeats(records)])
        last_line = self.choice(
            ["", "", "", "\r\n\n", '5" pipe\n', '"Tin"foil "x"', '""\n']
        )
        text = (
            self.choice(["", "", BOM, "\n", f"{BOM}\r\n"])
            + buffer.getvalue()
            + last_line
        )
        truncated = text[: self.randint(0, len(text))].removesuffix("\r")
        invalid_texts = [None, "", BOM, "\n\r\n", "commodity,price\n,1"]
        return self.choice([text] * 12 + [truncated] * 3 + invalid_texts)

    def csv_files(self):
        return [
            {
                "file_id": file_id,
                "source_id": self.choice([1, self.randint(2, 60), self.randint(2, 60)]),
                "written_at": self.time(),
                "csv_text": self._csv_text(),
            }
            for file_id in self.sample(range(10_000), 250)
        ]


def tables(seed):
    """Generate rows for every input table, keyed by table name."""
    generator = Inventor(seed)
    source_configs = [
        (1, "null_keep", 1),
        (2, "zero_fill", None),
        (3, None, 2),
        (4, "ZERO_FILL", 1),
    ]
    source_configs += [
        (7, "zero_fill", 3),
        (8, None, 404),
        (11, None, None),
        (2**40, "zero_fill", 1),
    ]
    terms = {
        1: [
            "Corn",
            " corn",
            f"CERN{NBSP}",
            None,
            "",
            "r_ce",
            "c.rn",
            "n",
            "лён",
            "tin",
            LONG_NAME,
        ],
        2: [None, " "],
        3: ["rice", "corn\n\nkrn", "1/2", "\\", "(", "\N{SEEDLING}o"],
    }
    raw_pages = generator.raw_pages()
    return {
        "quote_sources": [
            {
                "source_id": source_id,
                "url": URL,
                "rule_profile": profile,
                "list_id": list_id,
            }
            for source_id, profile, list_id in source_configs
        ],
        "watch_terms": [
            {"list_id": list_id, "term": term}
            for list_id in terms
            for term in terms[list_id]
        ],
        "raw_pages": raw_pages,
        "pages": raw_pages[:20],
        "raw_grids": generator.raw_grids(),
        "raw_quotes": generator.raw_quotes(),
        "csv_files": generator.csv_files(),
        "stored_quotes": generator.stored_quotes(),
        "refresh_requests": generator.refresh_requests(),
    }
