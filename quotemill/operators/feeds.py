"""Build the data feeds for each source's dashboard from the stored snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    floor,
    from_json,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from quotemill.functions import labels
from quotemill.functions.commodities import is_crop
from quotemill.functions.numbers import format_percent
from quotemill.functions.times import SECOND, count_whole_units
from quotemill.operators.cleaning import TEXT_COLUMNS, RUN_KEY, has_commodity
from quotemill.operators.filters import (
    filter_crops_by_cell,
    filter_with_fallback,
    filter_runs_with_fallback,
)
from quotemill.operators.joins import skew_join
from quotemill.operators.timelines import Timeline, running_max
from quotemill.profiles import NULL_KEEP, Profile
from quotemill.workspace import materialize

PAGE_SIZE = 10

_DISPLAY_COLUMNS = {
    "commodity": "commodity",
    "price": "price_shown",
    "change_frac": "change_shown",
    "quoted_at": "time_shown",
    **{name: name for name in TEXT_COLUMNS},
}


def _page_number() -> Column:
    return floor(col("position") / PAGE_SIZE).cast("int").alias("page_no")


def price_bars(stored: DataFrame) -> DataFrame:
    """Build the price chart rows. Rows for the same commodity are stacked in one numbered bar."""
    bar_key = ["source_id", "commodity"]
    bars = stored.groupBy(*bar_key).agg(
        F.min("row_idx").alias("row_idx"), F.sum("price").alias("bar_total")
    )
    shown_bars = filter_crops_by_cell(materialize(bars, "price-bars")).drop("row_idx")
    return skew_join(stored, shown_bars, bar_key).select(
        "source_id",
        "row_idx",
        "commodity",
        "price",
        col("position").cast("int").alias("bar_no"),
        "bar_total",
        labels.price_title(col("is_fallback")).alias("chart_title"),
    )


def build_change_bars(stored: DataFrame, profile: Profile = NULL_KEEP) -> DataFrame:
    """Build the change chart rows, coloured by direction and labelled as percentages."""
    change = col("change_frac")
    return filter_with_fallback(stored, ["source_id"], is_crop("commodity")).select(
        "source_id",
        "row_idx",
        "commodity",
        change,
        labels.bar_colour(change, profile).alias("colour"),
        format_percent(change).alias("change_label"),
    )


def build_dashboard_status(stored: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's dashboard status, row counts and last update, even if it has no data."""
    is_crop_row = is_crop("commodity")
    quoted_at = col("quoted_at")

    def agg_with_fallback(crop_agg: Column, fallback_agg: Column) -> Column:
        return when(bool_or(is_crop_row), crop_agg).otherwise(fallback_agg)

    snapshots = stored.groupBy("source_id").agg(
        agg_with_fallback(lit("agricultural"), lit("all")).alias("status"),
        count("*").alias("stored_rows"),
        agg_with_fallback(count_if(is_crop_row), count("*")).alias("shown_rows"),
        agg_with_fallback(F.max(when(is_crop_row, quoted_at)), F.max(quoted_at)).alias(
            "last_quoted_at"
        ),
    )
    labelled = snapshots.withColumn(
        "last_update", labels.last_update(col("last_quoted_at"))
    )
    defaults = {"status": "no_data", "last_update": labels.NO_DATA}
    return (
        sources.select("source_id")
        .join(labelled, "source_id", "full")
        .fillna(defaults)
        .fillna(0)
    )


def build_display_pages(stored: DataFrame) -> DataFrame:
    """Return one row per display table page, with its column ``labels`` and JSON ``records``."""
    record = labels.format_display_record(struct(*labels.DISPLAY_LABELS))
    line = struct("position", record.alias("line"))
    pages = filter_crops_by_cell(stored).groupBy("source_id", _page_number())
    return pages.agg(
        lit(list(labels.DISPLAY_LABELS.values())).alias("labels"),
        to_json(sort_array(collect_list(line))["line"]).alias("records"),
    )


def explode_display_pages(pages: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_display_pages` to one row per line."""
    records = from_json("records", "array<map<string, string>>")
    lines = pages.select(
        "source_id", "page_no", posexplode(records).alias("line_no", "line")
    )
    display_columns = [
        col("line")[labels.DISPLAY_LABELS[field]].alias(name)
        for field, name in _DISPLAY_COLUMNS.items()
    ]
    return lines.select("source_id", "page_no", "line_no", *display_columns)


def replay_refresh_requests(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the run served for each logged refresh request, its age, and a page summary."""
    requests = requests.select(
        "request_id",
        "source_id",
        "requested_at",
        zeroifnull("page_no").alias("page_no"),
    ).distinct()
    runs = raw.filter(has_commodity()).select(*RUN_KEY).distinct()

    # As-of join: union runs and requests into one timeline. Runs have a null request_id, so they
    # sort before requests with the same timestamp. Requests without a source bypass the join.
    has_source = col("source_id").isNotNull()
    events = requests.filter(has_source).unionByName(
        runs.withColumn("requested_at", col("run_at")), allowMissingColumns=True
    )
    served = (
        Timeline(["source_id"], "requested_at", ["request_id"])
        .with_running(events, served_run_at=running_max(col("run_at")))
        .dropna(subset="request_id")
    )
    pages = filter_runs_with_fallback(raw, is_crop("commodity"), _summarize_pages)
    joined = skew_join(served, pages, ["source_id", "served_run_at", "page_no"], "left")
    return joined.unionByName(
        requests.filter(~has_source), allowMissingColumns=True
    ).select(
        "request_id",
        "served_run_at",
        count_whole_units(col("requested_at") - col("served_run_at"), SECOND).alias(
            "age_seconds"
        ),
        zeroifnull("page_rows").alias("page_rows"),
        "first_commodity",
    )


def _summarize_pages(shown: DataFrame) -> DataFrame:
    return shown.groupBy(
        "source_id", col("run_at").alias("served_run_at"), _page_number()
    ).agg(
        count("*").alias("page_rows"),
        min_by("commodity", "position").alias("first_commodity"),
    )
