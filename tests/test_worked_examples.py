"""Tests with small inputs and hand-computed results, covering the boundary values of each rule."""

import math
from datetime import date, datetime, timedelta

import pytest

from quotemill.operators.feeds import price_bars
from quotemill.plans import cleaning, feeds, grids, history, statistics
from tests.support import assert_same_rows, write_tables

NOON = datetime(2026, 1, 2, 12)
MICROSECOND_IN_MINUTES = 1 / 60_000_000


def at(minutes):
    return NOON + timedelta(minutes=minutes)


def run(*rows, source_id=1, minutes=0, **overrides):
    """Build the records for one run from ``commodity|price|change`` strings or column dicts."""
    columns = ("commodity", "price_text", "change_text")
    records = [
        dict(zip(columns, row.split("|"))) if isinstance(row, str) else row
        for row in rows
    ]
    defaults = {
        "source_id": source_id,
        "run_at": at(minutes),
        "landed_at": at(minutes),
        **overrides,
    }
    return [
        {**defaults, "row_idx": row_idx, **row} for row_idx, row in enumerate(records)
    ]


def series(*points):
    return [
        row
        for minutes, price in points
        for row in run(f"Corn|{price}", minutes=minutes)
    ]


def make_stored_run(source_id, *rows):
    columns = ("commodity", "price", "change_frac", "quoted_at")
    return run(*(dict(zip(columns, row)) for row in rows), source_id=source_id)


def tables(*grid_specs):
    return [
        {
            "grid_id": grid_id,
            "source_id": 1,
            "fetched_at": NOON,
            "headers": headers,
            "body_rows": rows,
        }
        for grid_id, (headers, rows) in enumerate(grid_specs)
    ]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, columns, expected, **inputs):
        result_df = query(spark, write_tables(tmp_path, **inputs)).select(
            columns.split()
        )
        assert_same_rows(
            result_df,
            [dict(zip(columns.split(), row, strict=True)) for row in expected],
        )

    return assert_query_result


def test_header_repair(expect):
    raw_grids = tables(
        ([" A\xa0", None], [["1", "2", "3"]]),
        (["A", "B"], [["1"]]),
        (None, [["1"]]),
        (["A"], []),
    )
    expected = [
        (["A", "col_1", "col_2"], "padded"),
        (["A"], "truncated"),
        (["col_0"], "generic"),
        (["A"], "none"),
    ]
    expect(grids.align_headers, "aligned_headers repair", expected, raw_grids=raw_grids)


def test_named_cells_keep_row_numbers_and_pad_short_rows(expect):
    expected = [(1, "A", "x"), (1, "A", "y"), (3, "A", "z"), (3, "A", None)]
    raw_grids = tables((["A", "A"], [[], ["x", "y"], None, ["z"]]))
    expect(
        grids.name_grid_cells,
        "row_idx col_name cell_text",
        expected,
        raw_grids=raw_grids,
    )


def test_commodity_with_unit_suffix_matches_by_name_but_not_exactly(expect):
    raw_grids = tables(
        (["Price", "Name"], [["1", "CORN"], ["1", " Rice\nKRN/t"], ["corn"], []])
    )
    columns = "n_rows exact_rows name_rows accepted accepted_by_name"
    expect(grids.validate_grids, columns, [(3, 1, 2, False, True)], raw_grids=raw_grids)


def test_header_drift(expect):
    header_versions = (
        ["Name", "Price"],
        ["name", "PRICE"],
        ["Name", "Price", "Day"],
        ["Name", "Day", "Price"],
    )
    columns = "grid_id previous_grid_id added_names removed_names roles_changed"
    expected = [(2, 1, ["day"], [], False), (3, 2, [], [], True)]
    expect(
        grids.header_drift,
        columns,
        expected,
        raw_grids=tables(*((headers, []) for headers in header_versions)),
    )


def test_commodity_catalog(expect):
    raw = run(" CORN\nyellow\n KRN/t", "corn\nKRN/t", "Tin", " ") + run(
        "Corn\nKRN/t", minutes=30
    )
    columns = "commodity_name unit n_runs last_seen is_agricultural"
    expected = [("corn", "KRN/t", 2, at(30), True), ("tin", "", 1, NOON, False)]
    expect(cleaning.commodity_catalog, columns, expected, raw_quotes=raw)


def test_duplicate_quotes_run_counters_and_preview(expect):
    raw = run("Corn|1,204.5", "Corn|$1204.50", "Tin|n/a", {"price_text": "1"}, "Rice|2")
    raw += raw[2:3]
    expected_duplicates = [(0, 2, 2), (2, 2, 1)]
    expect(
        cleaning.repeated_quotes,
        "row_idx n_copies n_positions",
        expected_duplicates,
        raw_quotes=raw,
    )
    columns = "rows_in null_commodities invalid_prices repeats_removed rows_out agricultural_rows"
    expect(cleaning.run_counters, columns, [(6, 1, 2, 2, 3, 2)], raw_quotes=raw)
    expect(
        cleaning.preview_runs,
        "sample_no commodity",
        [(1, "Corn"), (2, "Tin")],
        raw_quotes=raw,
    )


def test_exactly_one_hundred_percent_is_not_quarantined(expect):
    raw = run("Corn|0|-100%", "Corn||100.01%", stamp_text="2026-01-02 12:00:00")
    raw += run("Corn|1|0", source_id=2, stamp_text="2026-02-30 12:00:00")
    expected = [
        ("price", "not_positive"),
        ("price", "unreadable"),
        ("change", "clipped"),
        ("timestamp", "unreadable"),
    ]
    expect(cleaning.quarantine_bad_cells, "field_name reason", expected, raw_quotes=raw)


def test_compares_null_keep_and_zero_fill_profiles(expect):
    raw = run("Corn|$2|340%", "Rice|4|1%", {"price_text": "8"})
    columns = "null_keep_rows zero_fill_rows null_keep_average zero_fill_average"
    columns += " price_differs change_differs"
    expect(cleaning.compare_profiles, columns, [(2, 3, 3.0, 6.0, 1, 1)], raw_quotes=raw)


def test_parses_period_changes(expect):
    raw = run(
        "Corn",
        weekly_text=" 1,250% ",
        monthly_text="inf%",
        ytd_text="-0%",
        yoy_text="(1%)",
    )
    expect(
        cleaning.parse_period_changes,
        "period_name change_frac",
        [("weekly", 12.5), ("ytd", 0.0)],
        raw_quotes=raw,
    )


def test_resolves_trade_dates_across_year_boundary(expect):
    raw = run(
        *(
            {"date_text": text}
            for text in ("dec/31", "Jan/2", "Jan/03", "Feb/30", "Feb/29")
        ),
        commodity="Corn",
    )
    expected = [
        (date(2025, 12, 31), 2),
        (date(2026, 1, 2), 0),
        (date(2025, 1, 3), 364),
        *[(None, None)] * 2,
    ]
    expect(
        cleaning.resolve_quote_dates, "trade_date age_days", expected, raw_quotes=raw
    )


def test_45_minute_gap_counts_as_missed_run(expect):
    raw = (
        run("Corn", landed_at=at(46))
        + run("Corn", minutes=45)
        + run("Corn", minutes=90 - MICROSECOND_IN_MINUTES)
    )
    columns = "n_runs missed_runs longest_gap_seconds overtaken_runs"
    expect(cleaning.schedule_audit, columns, [(3, 1, 2700, 1)], raw_quotes=raw)


def test_recleaned_rows_preserve_keys_and_work_with_price_bars(expect):
    def build_price_bars(spark, data_dir):
        return price_bars(cleaning.reclean_stored_quotes(spark, data_dir))

    stored = make_stored_run(
        1,
        ("Rice", 0.0, None),
        ("Corn", 2.0, 3.0),
        ("Rice", -1.0, 0.0),
        ("Corn", 2.0, 1.0),
    )
    expect(
        build_price_bars,
        "row_idx commodity price bar_no",
        [(0, "Rice", None, 0), (1, "Corn", 2.0, 1)],
        stored_quotes=stored,
    )


def test_snapshot_statistics_use_stored_prices_without_cleaning(expect):
    stored = make_stored_run(
        1, ("Corn", -1.0, 0.0), ("Corn", 4.0, -0.1), ("Tin", None, None)
    )
    metric_names = [
        "Total Commodities",
        "Average Price",
        "Max Price",
        "Min Price",
        "Positive Changes",
        "Negative Changes",
    ]
    expected_values = [3.0, 1.5, 4.0, -1.0, 0.0, 1.0]
    expect(
        statistics.snapshot_statistics_long,
        "metric metric_value",
        zip(metric_names, expected_values),
        stored_quotes=stored,
    )


@pytest.mark.parametrize(
    "query", [statistics.run_column_profiles, statistics.overall_column_profile]
)
def test_quartiles_are_interpolated_for_even_count(expect, query):
    expected = [
        ("price", 4, math.sqrt(38 / 3), 1.75, 3.0, 5.25),
        ("change_frac", 5, 0.0, 0.0, 0.0, 0.0),
    ]
    raw = run("a|1", "b|2", "c|4", "d|9", "e|n/a")
    expect(
        query, "column_name n_values std_value p25 p50 p75", expected, raw_quotes=raw
    )


def test_agricultural_filter_falls_back_to_all_rows_when_no_name_matches(expect):
    raw = run("Corn\nKRN/t", "Popcorn") + run("Popcorn", " ", minutes=30)
    expected = [("corn", False), ("popcorn", True), ("", True)]
    expect(
        feeds.filter_agricultural_by_name,
        "commodity_name is_fallback",
        expected,
        raw_quotes=raw,
    )


def test_watchlist_filter_and_term_hits(expect):
    inputs = {
        "quote_sources": [
            {"source_id": 1, "list_id": 7},
            {"source_id": 2, "list_id": 8},
        ],
        "watch_terms": [
            {"list_id": 7, "term": term} for term in (" TIN", "tin", "", "t.n")
        ],
        "stored_quotes": [
            row
            for source_id in (1, 2, 3)
            for row in make_stored_run(source_id, ("Corn",), ("Tin\nt",))
        ],
        "raw_quotes": 2 * run("Tin", "Tin tin") + run("Platinum", source_id=2),
    }
    expected_rows = [(1, 1, False), (2, 0, True), (2, 1, True), (3, 0, False)]
    expect(
        feeds.filter_by_watchlist,
        "source_id row_idx is_fallback",
        expected_rows,
        **inputs,
    )
    expected_hits = [("tin", 3, 1, 2), ("t.n", 0, 0, 0)]
    expect(
        feeds.watchlist_term_hits,
        "term substring_rows exact_rows n_sources",
        expected_hits,
        **inputs,
    )


def test_price_feed_and_feed_status(expect):
    stored = make_stored_run(
        1, ("Tin", 9.0, 0.0, at(60)), ("Rice", 1.0, 0.0, NOON), ("Corn",), ("Rice", 2.0)
    )
    inputs = {
        "stored_quotes": stored + make_stored_run(2, ("Corn ", 5.0)),
        "quote_sources": [{"source_id": 3}],
    }
    expected_bars = [
        ("Rice", 0, 3.0),
        ("Corn", 1, None),
        ("Rice", 0, 3.0),
        ("Corn ", 0, 5.0),
    ]
    expect(feeds.price_feed, "commodity bar_no bar_total", expected_bars, **inputs)
    expected_statuses = [
        ("agricultural", 3, "Last Updated: 2026-01-02 12:00:00"),
        ("all", 1, "Last Updated: Unknown"),
        ("no_data", 0, "No data"),
    ]
    expect(
        feeds.feed_status, "status shown_rows last_update", expected_statuses, **inputs
    )


def test_refresh_requests(expect):
    request_params = [
        (1, 0, None),
        (1, -MICROSECOND_IN_MINUTES, 0),
        (1, 1 - MICROSECOND_IN_MINUTES, 1),
        (1, 1, -1),
        (1, 1, 2),
        (None, 1, 0),
    ]
    requests = [
        {
            "request_id": request_id,
            "source_id": source_id,
            "requested_at": at(minutes),
            "page_no": page_no,
        }
        for request_id, (source_id, minutes, page_no) in enumerate(request_params)
    ]
    expected = [
        (0, 0, 10, "c0"),
        (1, None, 0, None),
        (2, 59, 1, "c10"),
        (3, 60, 0, None),
        (4, 60, 0, None),
    ]
    inputs = {
        "refresh_requests": 2 * requests,
        "raw_quotes": run(*(f"c{i}" for i in range(11))),
    }
    columns = "request_id age_seconds page_rows first_commodity"
    expect(
        feeds.answer_refresh_requests,
        columns,
        [*expected, (5, None, 0, None)],
        **inputs,
    )


def test_run_to_run_changes_skip_runs_without_valid_prices(expect):
    raw = (
        run("a|1", "b|2", "c|3")
        + run("a|n/a", minutes=30)
        + run("a|1.0", "b|0", "b|5", "d|4", minutes=60)
    )
    expected = [
        ("b", "repriced", 2.0, 5.0),
        ("c", "removed", 3.0, None),
        ("d", "added", None, 4.0),
    ]
    expect(
        history.run_to_run_changes,
        "commodity change_kind old_price new_price",
        expected,
        raw_quotes=raw,
    )


def test_reverting_to_earlier_price_starts_new_validity_period(expect):
    raw = series((0, 1), (30, "n/a"), (60, 1), (90, 2), (120, 1))
    expected = [
        (NOON, at(90), at(60), 2),
        (at(90), at(120), at(90), 1),
        (at(120), None, at(120), 1),
    ]
    expect(
        history.price_validity_periods,
        "valid_from valid_to last_seen_at n_ticks",
        expected,
        raw_quotes=raw,
    )


def test_daily_price_bars_split_at_midnight(expect):
    raw = series((720, 7), (720 - MICROSECOND_IN_MINUTES, 3), (0, 2), (30, 5), (60, 1))
    columns = "open_price high_price low_price close_price previous_close"
    expect(
        history.daily_price_bars,
        columns,
        [(2.0, 5.0, 1.0, 3.0, None), (7.0, 7.0, 7.0, 7.0, 3.0)],
        raw_quotes=raw,
    )


def test_rolling_window_excludes_tick_exactly_24_hours_old(expect):
    raw = series((0, 1), (1440 - MICROSECOND_IN_MINUTES, 3), (1440, 5))
    expected = [(1.0, 1, 1.0), (3.0, 2, 2.0), (5.0, 2, 4.0)]
    expect(
        history.rolling_price_statistics,
        "price n_ticks average_price",
        expected,
        raw_quotes=raw,
    )


def test_price_trend_slope_and_forecast(expect):
    raw = series((660, 1), (720, 2), (780, 6))
    expect(
        history.fit_price_trends,
        "slope_per_hour forecast_at forecast_price",
        [(2.5, at(810), 6.75)],
        raw_quotes=raw,
    )


def test_median_uses_lower_middle_value_for_even_count(expect):
    source_quotes = ["Corn|1.9|-4%", "Corn|4|-2%", "Corn|8|1%", "Corn|8.1|3%"]
    raw = [
        row
        for source_id, quote in enumerate(source_quotes)
        for row in run(quote, source_id=source_id)
    ]
    expect(
        history.daily_top_movers,
        "side change_frac n_sources",
        [("loser", -0.02, 4)],
        raw_quotes=raw,
    )
    expect(
        history.cross_source_outliers,
        "price consensus_price",
        [(1.9, 4.0), (8.1, 4.0)],
        raw_quotes=raw,
    )


def test_correlations_exclude_clipped_changes(expect):
    def get_observed_correlations(spark, data_dir):
        return history.agricultural_correlations(spark, data_dir).filter("n_runs > 0")

    change_pairs = [(1, 1), (2, 3), (3, 2), (100, 9)]
    raw = [
        row
        for minutes, (corn_pct, rice_pct) in enumerate(change_pairs)
        for row in run(f"Corn|1|{corn_pct}%", f"Rice|1|{rice_pct}%", minutes=minutes)
    ]
    expect(
        get_observed_correlations,
        "term_a term_b n_runs correlation",
        [("corn", "rice", 3, 0.5)],
        raw_quotes=raw,
    )
