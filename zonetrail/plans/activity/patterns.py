"""Temporal and spatial activity patterns: calendar totals, local hours, spikes, heatmaps, sessions and message flows."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    hour,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from zonetrail.functions.geo import MAX_LON
from zonetrail.functions.times import MINUTE, to_micros, micros_between, period_index
from zonetrail.operators.rows import compute_once, sum_columns
from zonetrail.operators.timeline import Timelines, latest
from zonetrail.operators.zoning import Zones
from zonetrail.plans.zoned import MESSAGE_ORDER
from zonetrail.sinks.scratch import materialize_with_metrics
from zonetrail.sources.events import (
    MESSAGE,
    TYPE_COUNTS,
    filter_with_actor,
    counts_by_type,
    filter_with_event_time,
    filter_with_position,
    parse_events,
)


def calendar_totals(events: DataFrame) -> DataFrame:
    """Count events by type, registrations and distinct users per day, week and month, by zone and overall (null zone).

    Users are counted on their first active day in a period, which makes user counts additive. Only the daily zone
    totals are then exploded to their periods, and no task has to hold a period's distinct users.
    """
    day = col("event_date")
    has_user = isnotnull("user_id")
    user_window = Window.partitionBy("user_id")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    scopes = {"in_zone": col("zone_id"), "anywhere": lit(None)}
    first_seen_counts, periods = [], []
    for (grain, start), (scope, zone) in product(period_starts.items(), scopes.items()):
        users_col = f"{grain}_users_{scope}"
        previous_day = col(f"previous_{scope}")
        first_seen_counts.append(
            count_if(has_user & (previous_day.isNull() | (previous_day < start))).alias(
                users_col
            )
        )
        period = {
            "grain": lit(grain),
            "period_start": start,
            "zone_id": zone,
            "active_users": col(users_col),
        }
        periods.append(struct(*(value.alias(name) for name, value in period.items())))

    first_message = F.min(
        when((col("event_type") == MESSAGE) & has_user, struct(*MESSAGE_ORDER))
    )
    # Pre-aggregate to at most one row per user, zone and day, however active the user is.
    user_days = events.groupBy("user_id", "zone_id", "event_date").agg(
        *counts_by_type(), first_message.alias("first_message")
    )
    return (
        user_days.withColumn(
            "previous_anywhere", lag(day).over(user_window.orderBy(day))
        )
        .withColumn(
            "registers",
            col("first_message") == F.min("first_message").over(user_window),
        )
        .withColumn(
            "previous_in_zone",
            lag(day).over(Window.partitionBy("user_id", "zone_id").orderBy(day)),
        )
        .groupBy("zone_id", "event_date")
        .agg(
            *sum_columns(*TYPE_COUNTS),
            count_if("registers").alias("registrations"),
            *first_seen_counts,
        )
        .select(inline(array(*periods)), *TYPE_COUNTS, "registrations")
        .groupBy("grain", "period_start", "zone_id")
        .agg(*sum_columns(*TYPE_COUNTS, "registrations", "active_users"))
    )


def local_hour_profile(events: DataFrame) -> DataFrame:
    """Count zoned events by weekday (Monday is 1) and hour of ``local_time``, with each group's share of its zone."""
    hourly_counts = (
        compute_once(events, "local_time")
        .filter("local_time IS NOT NULL")
        .withColumns(
            {
                "local_weekday": weekday("local_time") + 1,
                "local_hour": hour("local_time"),
            }
        )
        .groupBy("zone_id", "local_weekday", "local_hour")
        .agg(*counts_by_type())
    )
    event_count = expr(" + ".join(TYPE_COUNTS))
    return hourly_counts.withColumn(
        "share", event_count / F.sum(event_count).over(Window.partitionBy("zone_id"))
    )


def detect_spikes(
    events: DataFrame, baseline_days: int = 28, factor: float = 3, min_events: int = 10
) -> DataFrame:
    """Find days on which a zone's event count exceeds ``factor`` times its mean over the previous ``baseline_days``.

    Days too close to the start of the history to have a full baseline are excluded.
    """
    daily = events.groupBy("zone_id", "event_date").agg(count("*").alias("event_count"))
    daily, metrics = materialize_with_metrics(daily, "daily", start=F.min("event_date"))
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    event_count = col("event_count")
    baseline_total = col("earlier_events")
    return (
        daily.withColumn(
            "earlier_events", zeroifnull(F.sum(event_count).over(baseline_window))
        )
        .filter(datediff("event_date", lit(metrics["start"])) >= baseline_days)
        .filter(
            (event_count >= min_events)
            & (event_count * baseline_days > baseline_total * factor)
        )
        .withColumn("baseline", baseline_total / baseline_days)
        .withColumn("ratio", try_divide(event_count, "baseline"))
        .drop("earlier_events")
    )


def build_heatmap(
    raw: DataFrame, cells_per_degree: Sequence[int] = (1, 16, 128)
) -> DataFrame:
    """Count geolocated events and distinct users per grid cell at each zoom level."""
    zoom = col("cells_per_degree")
    lon = when(col("lon") == MAX_LON, -MAX_LON).otherwise(col("lon"))
    return (
        filter_with_position(parse_events(raw))
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .withColumns(
            {
                "cell_y": floor(col("lat") * zoom).cast("int"),
                "cell_x": floor(lon * zoom).cast("int"),
            }
        )
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("user_count"),
        )
    )


def sessionize(
    raw: DataFrame, zones: Zones, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Group each user's timestamped events into sessions, with counts by type and the first geolocated event's zone.

    Events in the same time bucket of length ``max_gap`` always share a session. Pre-aggregating by bucket bounds the
    number of rows per user by the time range rather than the event count.
    """
    first_located = F.min(when(isnotnull("zone_id"), struct("event_time", "zone_id")))
    time_buckets = (
        zones.assign(filter_with_event_time(filter_with_actor(parse_events(raw))))
        .groupBy("user_id", period_index("event_time", max_gap))
        .agg(
            F.min("event_time").alias("start"),
            F.max("event_time").alias("end"),
            first_located.alias("first_located"),
            *counts_by_type(),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    is_new_session = micros_between("previous_end", "start") > to_micros(max_gap)
    return (
        time_buckets.withColumn("previous_end", lag("end").over(user_window))
        .withColumn("session", count_if(is_new_session).over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start").alias("session_start"),
            F.max("end").alias("session_end"),
            *sum_columns(*TYPE_COUNTS),
            F.min("first_located")["zone_id"].alias("zone_id"),
        )
        .drop("session")
    )


def message_flows(messages: DataFrame) -> DataFrame:
    """Count zoned messages by the sender's zone and the zone of the recipient's latest sent message as of that time.

    ``to_zone_id`` is null for recipients who had not sent a message yet.
    """
    # As-of join: each message emits a location update for its sender and a location lookup for its recipient.
    entries_expr = """inline(array(
        named_struct('whose', user_id, 'sender', bigint(NULL), 'message_id', message_id),
        named_struct('whose', nullif(message_to, user_id), 'sender', user_id, 'message_id', bigint(NULL))))"""
    entry_counts = (
        messages.selectExpr(entries_expr, "event_time", "zone_id")
        .filter("whose IS NOT NULL")
        .groupBy("whose", "sender", *MESSAGE_ORDER)
        .count()
    )
    # Location updates have a null sender, so they sort before lookups with the same timestamp.
    timelines = Timelines(
        entry_counts, "whose", ["event_time", "sender", "message_id", "zone_id"]
    )
    return (
        timelines.look_back(to_zone_id=latest(when(isnull("sender"), col("zone_id"))))
        .filter("sender IS NOT NULL")
        .groupBy(col("zone_id").alias("from_zone_id"), "to_zone_id")
        .agg(
            F.sum("count").alias("messages"),
            count_distinct("sender").alias("senders"),
            count_distinct("whose").alias("recipients"),
        )
    )
