"""Exact user counts over time: active users, zone population and cohort retention.

Daily series are running sums of deltas: each user contributes +1 on the day they start counting and -1 on the day
they stop. This avoids exploding each user into one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    transform,
    unix_date,
    when,
    year,
)

from zonetrail.functions.times import utc_month_start
from zonetrail.operators.rows import greatest_per_group, sum_columns
from zonetrail.operators.zoning import Zones
from zonetrail.plans.zoned import MESSAGE_ORDER
from zonetrail.sinks.scratch import materialize_with_metrics
from zonetrail.sources.events import (
    filter_with_actor,
    filter_with_event_time,
    parse_events,
)


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users over each trailing window, for every zone with users and every day of the history."""
    day = col("event_date")
    visits = (
        filter_with_actor(events).select("zone_id", "user_id", "event_date").distinct()
    )
    days_to_next = datediff(
        lead(day).over(Window.partitionBy("zone_id", "user_id").orderBy(day)), day
    )
    # A visit counts for the length of the window or until the user's next visit, whichever is shorter.
    visits, date_range = materialize_with_metrics(
        visits.withColumn("lasts", least(days_to_next, lit(max(window_days))))
        .groupBy("zone_id", day, "lasts")
        .count(),
        "visits",
        **_date_bounds(),
    )
    columns = {f"users_{days}d": days for days in window_days}
    deltas = (
        visits.withColumn("span", explode(lit(list(window_days))))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "event_date",
            when(col("sign") > 0, day).otherwise(day + least("lasts", "span")),
        )
        .groupBy("zone_id", "event_date")
        .agg(
            *(
                expr(f"sum(sign * count) FILTER (WHERE span = {days}) AS {name}")
                for name, days in columns.items()
            )
        )
    )
    calendar = (
        visits.select("zone_id")
        .distinct()
        .withColumn("event_date", _explode_dates(date_range))
    )
    return _join_to_calendar(calendar, deltas).withColumns(
        {name: _running_sum(col(name)) for name in columns}
    )


def daily_population(messages: DataFrame, zones: Zones) -> DataFrame:
    """Compute population, arrivals and departures per zone and day, locating users by their latest message to date."""
    last_daily_messages = greatest_per_group(
        messages, ["user_id", "event_date"], MESSAGE_ORDER
    )
    previous_zone = lag("zone_id").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    movements_expr = """inline(array(
        named_struct('zone_id', zone_id, 'arrivals', int(zone_id IS DISTINCT FROM came_from), 'departures', 0),
        named_struct('zone_id', came_from, 'arrivals', 0, 'departures', int(zone_id != came_from))))"""
    deltas, date_range = materialize_with_metrics(
        last_daily_messages.withColumn("came_from", previous_zone)
        .selectExpr("event_date", movements_expr)
        .groupBy("zone_id", "event_date")
        .agg(*sum_columns("arrivals", "departures")),
        "moves",
        **_date_bounds(),
    )
    calendar = zones.for_each(
        messages.sparkSession.range(1).select(
            _explode_dates(date_range).alias("event_date")
        )
    )
    population = _running_sum(col("arrivals") - col("departures")).alias("population")
    return _join_to_calendar(calendar, deltas).select(
        "zone_id", "event_date", population, "arrivals", "departures"
    )


def cohort_retention(raw: DataFrame, registrations: DataFrame) -> DataFrame:
    """Compute monthly retention by registration zone and month. Any event in any zone counts as activity."""
    events = filter_with_event_time(filter_with_actor(parse_events(raw)))
    active_months = events.select(
        "user_id", utc_month_start("event_time").alias("month")
    ).distinct()
    cohorts = registrations.select(
        "user_id", "zone_id", utc_month_start("event_time").alias("cohort_month")
    )
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    # Every user is active in the month of their first message, so the maximum monthly count is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("zone_id", "cohort_month")
    )
    return (
        active_months.join(cohorts, "user_id")
        .filter("month >= cohort_month")
        .groupBy("zone_id", "cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "zone_id",
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def _date_bounds() -> dict[str, Column]:
    return {"start": F.min("event_date"), "end": F.max("event_date")}


def _explode_dates(date_range: dict) -> Column:
    start, end = (
        unix_date(lit(date_range[bound]).cast("date")) for bound in ("start", "end")
    )
    return explode(
        transform(sequence(start, end), lambda day: date_from_unix_date(day))
    )


def _join_to_calendar(calendar: DataFrame, deltas: DataFrame) -> DataFrame:
    return calendar.join(deltas, ["zone_id", "event_date"], "left").fillna(0)


def _running_sum(delta: Column) -> Column:
    return F.sum(delta).over(Window.partitionBy("zone_id").orderBy("event_date"))
