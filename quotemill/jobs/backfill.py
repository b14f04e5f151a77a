"""Backfill job: clean all historical runs into a ``history`` table partitioned by day.

Each partition is stored with a digest of its input rows and cleaning rules. It is skipped only if
that digest is unchanged, so late-arriving rows, corrected values or rule changes trigger a reload.
"""

import logging
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    xxhash64,
)

from quotemill.operators.cleaning import (
    RUN_KEY,
    clean_quotes,
    apply_per_run,
    run_date,
    with_rule_profile,
)
from quotemill.outputs import Outputs
from quotemill.profiles import BY_SETTINGS
from quotemill.sources.tables import SCHEMAS

_HISTORY_SCHEMA = f"rule_profile string, {SCHEMAS['stored_quotes']}"

_log = logging.getLogger(__name__)


def backfill(
    raw_df: DataFrame,
    sources_df: DataFrame,
    outputs: Outputs,
    reload: Iterable[date] = (),
) -> DataFrame:
    """Load days whose rows or rules changed, plus those in ``reload``, and return the history.

    Pending days are cleaned together with a single shuffle and staged in one write, partitioned by
    day. Each partition is then committed separately, so an interrupted job keeps its committed
    days and the next call reprocesses the rest. Days no longer in ``raw_df`` are also retained.
    """
    history = outputs.daily_table("history")
    forced_days = set(reload)
    with_rules_df = with_rule_profile(raw_df.drop("landed_at"), sources_df)
    digests = _compute_daily_digests(with_rules_df)
    stored_digests = history.day_labels()
    pending_days = sorted(
        day
        for day in digests
        if day in forced_days or digests[day] != stored_digests.get(day)
    )
    if pending_days:
        clean_fn = partial(clean_quotes, rules=BY_SETTINGS, with_profile=True)
        cleaned_df = apply_per_run(
            with_rules_df.filter(run_date().isin(pending_days)),
            clean_fn,
            in_time_order=True,
        )
        staged = history.stage(cleaned_df, "run_at")
        for day in pending_days:
            history.replace_days(staged, "run_at", [day], label=digests[day])
            _log.info("loaded %s", day)
    return history.read(_HISTORY_SCHEMA)


def _compute_daily_digests(df: DataFrame) -> dict[date, str]:
    """Compute an order-independent digest per day from the row count and the sum of row hashes."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20)")
    digests_df = df.groupBy(run_date()).agg(concat_ws("/", count("*"), F.sum(row_hash)))
    return {day: digest for day, digest in digests_df.collect()}


def summarise_history(quotes_df: DataFrame) -> DataFrame:
    """Count sources, runs, quotes and priced quotes per day and rule profile."""
    group_cols = ["run_date", "rule_profile"]
    runs_df = quotes_df.groupBy(run_date(), "rule_profile", *RUN_KEY).agg(
        count("*").alias("n_quotes"), count_if(col("price") > 0).alias("n_priced")
    )
    return runs_df.groupBy(*group_cols).agg(
        count_distinct("source_id").alias("n_sources"),
        count("*").alias("n_runs"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("n_priced").alias("n_priced"),
        F.max("run_at").alias("last_run_at"),
    )
