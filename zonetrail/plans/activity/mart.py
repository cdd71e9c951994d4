"""The zone mart: messages, reactions, subscriptions and registrations per zone, week and month.

By default weeks and months are plain numbers, so totals are aggregated across years. ``by_year`` also groups by year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    extract,
    greatest,
    lit,
    month,
    trunc,
    weekofyear,
    year,
)

from zonetrail.functions.times import utc_date
from zonetrail.operators.rows import least_per_group, repeat_rows, union_all
from zonetrail.operators.timeline import Timelines
from zonetrail.plans.zoned import MESSAGE_ORDER
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import (
    MESSAGE,
    TYPE_COUNTS,
    filter_with_actor,
    counts_by_type,
    filter_with_event_time,
    has_type,
    filter_with_position,
)

PERIODS = ("week", "month")

# Maps each measure to its mart column suffix, which follows ``week_`` or ``month_``.
MEASURES = {
    "messages": "message",
    "reactions": "reaction",
    "subscriptions": "subscription",
    "registrations": "user",
}

DAY_KEYS = ["zone_id", "event_date"]


def get_first_messages(messages: DataFrame) -> DataFrame:
    """Return each user's first zoned message, which counts as their registration.

    For incremental updates, union the result with new messages and pass it in again.
    """
    return least_per_group(messages, ["user_id"], MESSAGE_ORDER)


def build_registration_table(registrations: DataFrame) -> DataFrame:
    """Build the registration table from ``get_first_messages`` output, adding the mart's month and week."""
    calendar_cols = _calendar_columns(utc_date("event_time"), by_year=False)
    return registrations.withColumns(calendar_cols).selectExpr(
        "user_id",
        "message_id",
        "event_time AS registered_at",
        "zone_id",
        *calendar_cols,
    )


def with_event_flags(events: DataFrame) -> DataFrame:
    """Add the mart's ``month`` and ``week`` and a 0/1 flag per event type to zoned events."""
    flags = {
        measure: expr(f"int(event_type = '{MEASURES[measure]}')")
        for measure in TYPE_COUNTS
    }
    return events.withColumns(
        {**_calendar_columns(col("event_date"), by_year=False), **flags}
    )


def with_registration_flags(events: DataFrame) -> DataFrame:
    """Add a ``registrations`` flag to zoned events, set to 1 on exactly one row per sender. Requires ``event_key``."""
    event_counts = materialize(events.groupBy(*events.columns).count(), "events")
    join_keys = ["user_id", "event_key"]
    first_messages = least_per_group(
        filter_with_actor(event_counts.filter(has_type([MESSAGE]))),
        ["user_id"],
        [*MESSAGE_ORDER, "event_key"],
    )
    flagged = event_counts.join(
        first_messages.selectExpr(*join_keys, "1L AS first"), join_keys, "left"
    ).fillna({"first": 0})
    stacked = flagged.selectExpr(
        *events.columns,
        "stack(2, 1, first, 0, count - first) AS (registrations, count)",
    )
    return repeat_rows(stacked, "count")


def daily_counts(events: DataFrame) -> DataFrame:
    """Count zoned events by type for each ``zone_id`` and ``event_date``."""
    return events.groupBy(*DAY_KEYS).agg(*counts_by_type())


def daily_registrations(registrations: DataFrame) -> DataFrame:
    """Count the registrations from ``get_first_messages`` for each ``zone_id`` and ``event_date``."""
    dated = registrations.withColumn("event_date", utc_date("event_time"))
    return dated.groupBy(*DAY_KEYS).agg(count("*").alias("registrations"))


def daily_activity(
    events: DataFrame, include_incomplete_messages: bool = False
) -> DataFrame:
    """Combine ``daily_counts`` and ``daily_registrations``.

    Events without a zone or a date are counted under a null key. Such messages count as registrations, also under null,
    only with ``include_incomplete_messages``. Undated messages then sort first, and null senders count as one user.
    """
    messages = events.filter(has_type([MESSAGE]))
    if not include_incomplete_messages:
        messages = filter_with_event_time(
            filter_with_actor(filter_with_position(messages))
        )
    counts = union_all(
        daily_counts(events), daily_registrations(get_first_messages(messages))
    )
    return counts.groupBy(*DAY_KEYS).agg(*_measure_sums())


def build_activity_mart(daily: DataFrame, by_year: bool = False) -> DataFrame:
    """Roll up ``daily_activity`` to one row per month, week and zone, with full-week and full-month totals.

    A week that spans two months has two rows with the same week totals.
    """
    calendar_cols = _calendar_columns(col("event_date"), by_year)
    totals = {
        column: expr(f"sum({measure}) OVER ({_partition_by_clause(period, by_year)})")
        for period, measure, column in _mart_columns()
    }
    # A zone has only one row per day here, so the aggregation and both windows can share one shuffle by zone.
    by_zone = (
        daily.dropna(subset=DAY_KEYS).repartition("zone_id").withColumns(calendar_cols)
    )
    return (
        by_zone.groupBy(*calendar_cols, "zone_id")
        .agg(*_measure_sums())
        .withColumns(totals)
        .drop(*MEASURES)
    )


def period_totals(mart: DataFrame, period: str) -> DataFrame:
    """Return the mart's ``week`` or ``month`` totals, deduplicated per zone and period so they can be summed."""
    totals = (
        col(f"{period}_{suffix}").alias(measure) for measure, suffix in MEASURES.items()
    )
    return mart.select(
        "zone_id", *_period_keys(period, "year" in mart.columns), *totals
    ).distinct()


def build_running_activity_mart(
    events: DataFrame, registrations: DataFrame, by_year: bool = False
) -> DataFrame:
    """Return one row per event with its zone's running week and month totals, up to and including its timestamp.

    A month of a busy zone is too large for one window partition, so running sums are computed within bounded blocks
    and offset by the totals of the preceding blocks.
    """
    calendar_cols = _calendar_columns(utc_date("event_time"), by_year)
    counts = union_all(
        with_event_flags(events).selectExpr("zone_id", "event_time", *TYPE_COUNTS),
        registrations.selectExpr("zone_id", "event_time", "1 AS registrations"),
    )
    # The ``stretch`` column groups the days that share both a week and a month.
    day = utc_date("event_time")
    week_month_start = greatest(trunc(day, "week"), trunc(day, "month"))
    counts_by_time = Timelines(
        counts.groupBy("zone_id", "event_time").agg(*_measure_sums()),
        "zone_id",
        ["event_time"],
    )
    counts_by_time = counts_by_time.rows.withColumns(
        {**calendar_cols, "stretch": week_month_start}
    )
    block_keys = ["zone_id", "stretch", "slice_no"]

    offsets, running_sums = {}, {}
    block_window = f"PARTITION BY {', '.join(block_keys)} ORDER BY event_time ROWS UNBOUNDED PRECEDING"
    preceding_blocks = (
        "ORDER BY stretch, slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    for period, measure, column in _mart_columns():
        offsets[column] = expr(
            f"coalesce(sum({measure}) OVER ({_partition_by_clause(period, by_year)} {preceding_blocks}), 0)"
        )
        running_sums[f"{measure}_so_far"] = expr(
            f"sum({measure}) OVER ({block_window})"
        )

    block_totals = (
        counts_by_time.groupBy(*block_keys, *calendar_cols)
        .agg(*_measure_sums())
        .repartition("zone_id")
    )
    block_offsets = block_totals.withColumns(offsets).drop(*calendar_cols, *MEASURES)
    # The window has already shuffled and sorted the rows by block, so a sort-merge join adds no extra cost.
    joined = counts_by_time.withColumns(running_sums).join(
        block_offsets.hint("merge"), block_keys
    )
    totals = (
        f"{column} + {measure}_so_far AS {column}"
        for _, measure, column in _mart_columns()
    )
    running_totals = joined.selectExpr(
        "event_time",
        *calendar_cols,
        "zone_id",
        *totals,
        f"{' + '.join(TYPE_COUNTS)} AS events",
    )
    return repeat_rows(running_totals, "events")


def _mart_columns() -> list[tuple[str, str, str]]:
    return [
        (period, measure, f"{period}_{suffix}")
        for period in PERIODS
        for measure, suffix in MEASURES.items()
    ]


def _measure_sums() -> list[Column]:
    return [expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in MEASURES]


def _calendar_columns(day: Column, by_year: bool) -> dict[str, Column]:
    year_cols = (
        {"year": year(day), "week_year": extract(lit("YEAROFWEEK"), day)}
        if by_year
        else {}
    )
    return {**year_cols, "month": month(day), "week": weekofyear(day)}


def _period_keys(period: str, by_year: bool) -> list[str]:
    return (
        [{"week": "week_year", "month": "year"}[period], period]
        if by_year
        else [period]
    )


def _partition_by_clause(period: str, by_year: bool) -> str:
    return f"PARTITION BY zone_id, {', '.join(_period_keys(period, by_year))}"
