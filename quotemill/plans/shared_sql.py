"""DuckDB SQL expressions and subqueries shared by the reference queries."""

CROPS = "['corn', 'wheat', 'soybeans', 'sugar', 'coffee', 'cocoa', 'rice']"
TEXT_COLUMNS = "day_text, weekly_text, monthly_text, ytd_text, yoy_text, date_text"
VALUE_COLUMNS = f"commodity, price, change_frac, quoted_at, {TEXT_COLUMNS}"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"
_NUMBER_PATTERN = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def name(cell: str) -> str:
    return "lower(" + trim(f"split_part({trim(cell)}, chr(10), 1)") + ")"


def is_crop(text: str) -> str:
    return f"coalesce(list_contains({CROPS}, lower({text})), false)"


def parse_number(text: str) -> str:
    text = trim(text)
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER_PATTERN}') THEN CAST({text} AS DOUBLE) END"


def extract_number(text: str) -> str:
    return parse_number(f"regexp_replace({text}, '[^0-9.-]', '', 'g')")


def parse_strict_percent(text: str) -> str:
    return parse_number(f"translate({text}, '%,', '')")


def parse_strict_price(text: str) -> str:
    return f"nullif(greatest({extract_number(text)}, 0), 0)"


def parse_strict_change(text: str) -> str:
    return (
        f"greatest(-1, least(1, coalesce({parse_strict_percent(text)}, 0) / 100)) + 0"
    )


def parse_lenient_price(text: str) -> str:
    return parse_number(f"replace(coalesce({text}, '0'), ',', '')") + " + 0"


def parse_lenient_change(text: str) -> str:
    return parse_number(f"replace(coalesce({text}, '0'), '%', '')") + " / 100 + 0"


def stamp(text: str) -> str:
    is_timestamp = (
        f"regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_timestamp} THEN TRY_CAST({text} AS TIMESTAMP) END"


def stamp_text(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def lower_median(value: str) -> str:
    return f"list_sort(list({value}))[(count(*) + 1) // 2]"


def filter_with_fallback(relation: str, partition_by: str, predicate: str) -> str:
    return f"""(
    SELECT *, NOT bool_or({predicate}) OVER (PARTITION BY {partition_by}) AS is_fallback
    FROM {relation} QUALIFY is_fallback OR {predicate})"""


STRICT_ROWS = f"""(
    SELECT *, {parse_strict_price("price_text")} AS price, {parse_strict_change("change_text")} AS change_frac,
        coalesce({stamp("stamp_text")}, run_at) AS quoted_at
    FROM raw_quotes)"""

STRICT_QUOTES = f"""(
    SELECT source_id, run_at, min(row_idx) AS row_idx, {VALUE_COLUMNS}
    FROM {STRICT_ROWS} WHERE commodity IS NOT NULL GROUP BY ALL)"""

LENIENT_QUOTES = f"""(
    SELECT source_id, run_at, min(row_idx) AS row_idx, coalesce(commodity, '0') AS commodity,
        {parse_lenient_price("price_text")} AS price, {parse_lenient_change("change_text")} AS change_frac,
        {stamp("stamp_text")} AS quoted_at,
        {", ".join(f"coalesce({column}, '0') AS {column}" for column in TEXT_COLUMNS.split(", "))}
    FROM raw_quotes GROUP BY ALL)"""

PRICED_ROWS = f"""(
    SELECT DISTINCT source_id, run_at, row_idx, commodity, price
    FROM {STRICT_ROWS} WHERE commodity IS NOT NULL AND price IS NOT NULL)"""

TICKS = f"""(
    SELECT source_id, commodity, run_at, arg_min(price, row_idx) AS price
    FROM {PRICED_ROWS} GROUP BY ALL)"""

SUMMARY_STATISTICS = """
    count(*) AS total_commodities, avg(price) AS average_price, max(price) AS max_price,
    min(price) AS min_price, count(*) FILTER (change_frac > 0) AS positive_changes,
    count(*) FILTER (change_frac < 0) AS negative_changes"""
