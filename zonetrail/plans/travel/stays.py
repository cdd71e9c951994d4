"""City stay detection and the user mart built from stays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    isnull,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from zonetrail.functions.times import DAY, to_micros, utc_date, to_local_timestamp
from zonetrail.operators.rows import greatest_per_group
from zonetrail.operators.timeline import Timelines
from zonetrail.operators.zoning import Zones
from zonetrail.plans.zoned import MESSAGE_ORDER

# A stay longer than this many days qualifies a city as the user's home.
HOME_THRESHOLD_DAYS = 27


def find_stays(messages: DataFrame, zones: Zones) -> DataFrame:
    """Group each user's zoned messages into stays: maximal runs with the same city name, regardless of time gaps.

    ``first`` and ``last`` are the stay's first and last messages; ``prev_time`` is the time of the preceding message.
    ``diff_in_days`` counts calendar days until the next stay or, for the final stay, until the day after its last
    message. One message is weak evidence of arrival time, so single-message stays count from the preceding message.
    """
    distinct_messages = zones.describe(
        messages.select("user_id", *MESSAGE_ORDER).distinct(), "city"
    )
    runs = Timelines(distinct_messages, "user_id", MESSAGE_ORDER).runs("city")
    start_time_expr = (
        "coalesce(if(size = 1, before.event_time, NULL), first.event_time)"
    )
    end_date = coalesce(
        utc_date("after.event_time"), date_add(utc_date("last.event_time"), 1)
    )
    return runs.withColumn(
        "diff_in_days", datediff(end_date, utc_date(start_time_expr))
    ).selectExpr(
        "user_id",
        "run_no AS stay_no",
        "city",
        "before.city AS prev_city",
        "after.city AS next_city",
        "first.event_time AS first_time",
        "last.event_time AS last_time",
        "size AS message_count",
        "diff_in_days",
        "before.event_time AS prev_time",
        "after.event_time AS next_time",
        "first",
        "last",
        "chunk",
    )


def get_stay_bounds(stays: DataFrame) -> DataFrame:
    """Return the first and last message of each stay.

    ``bound`` is "arrival" or "departure", or "only" for a single-message stay. ``prev_city`` and ``next_city`` come
    from the adjacent messages. ``prev_datetime`` and ``next_datetime`` are the times of the adjacent bounds, defaulting
    to the message's own time at the start of a user's history and to one day later at the end. A stay's duration is
    the interval between these two times on its last bound.
    """

    def build_bound_struct(label: str, is_start: bool, is_end: bool) -> str:
        message_col = "first" if is_start else "last"
        next_day_expr = f"timestamp_micros(unix_micros(last_time) + {to_micros(DAY)})"
        return f"""struct(
            {message_col}.*, '{label}' AS bound,
            {"prev_city" if is_start else "city"} AS prev_city, {"next_city" if is_end else "city"} AS next_city,
            {"coalesce(prev_time, first_time)" if is_start else "first_time"} AS prev_datetime,
            {f"coalesce(next_time, {next_day_expr})" if is_end else "last_time"} AS next_datetime
        )"""

    single_bound = build_bound_struct("only", True, True)
    both_bounds = f"{build_bound_struct('arrival', True, False)}, {build_bound_struct('departure', False, True)}"
    bounds_expr = (
        f"inline(if(message_count = 1, array({single_bound}), array({both_bounds})))"
    )
    return stays.selectExpr("user_id", "stay_no", "city", bounds_expr)


def get_home_cities(
    stays: DataFrame, home_threshold_days: int = HOME_THRESHOLD_DAYS
) -> DataFrame:
    """Return each user's ``home_city``: the city of their only stay or latest long stay, or null if neither exists."""
    return stays.groupBy("user_id").agg(
        F.max(_home_candidate_stay(home_threshold_days))["city"].alias("home_city")
    )


def get_current_cities(messages: DataFrame, zones: Zones) -> DataFrame:
    """Return the city, time zone and local time of each user's latest message. Much cheaper than computing stays."""
    return _with_city_and_local_time(
        greatest_per_group(messages, ["user_id"], MESSAGE_ORDER), zones
    ).select("user_id", "act_city", "timezone", "local_time")


def build_travel_mart(
    stays: DataFrame, zones: Zones, home_threshold_days: int = HOME_THRESHOLD_DAYS
) -> DataFrame:
    """Build one row per user with their current city, home city, visited cities in order and latest local time."""
    per_user = aggregate_city_lists(
        stays,
        ["user_id"],
        latest=col("last"),
        home=_home_candidate_stay(home_threshold_days),
    )
    return _with_city_and_local_time(
        per_user.select("*", "latest.*"), zones
    ).selectExpr(
        "user_id",
        "act_city",
        "home.city AS home_city",
        "timezone",
        "bigint(size(cities)) AS travel_count",
        "cities AS travel_array",
        "local_time",
    )


def build_travel_paths(stays: DataFrame) -> DataFrame:
    """Concatenate each user's cities in order with ``>``. Any ``>`` or backslash in a name is backslash-escaped."""
    escaped_cities = transform(
        "cities", lambda city: regexp_replace(city, r"[>\\]", r"\\$0")
    )
    count = size("cities").cast("bigint")
    path = array_join(escaped_cities, ">")
    return aggregate_city_lists(stays, ["user_id"]).select(
        "user_id", count.alias("travel_count"), path.alias("travel_path")
    )


def aggregate_city_lists(
    stays: DataFrame, keys: Sequence[str], **max_columns: Column
) -> DataFrame:
    """Aggregate each group of one user's stays into an ordered ``cities`` array and the maximum of each named column.

    Stays are sorted within their bounded ``chunk``, so the final task only concatenates pre-sorted arrays of names.
    """
    chunks = stays.groupBy(*keys, "chunk").agg(
        expr("sort_array(collect_list(struct(first, city))).city AS cities"),
        *(F.max(column).alias(name) for name, column in max_columns.items()),
    )
    cities = expr(
        "flatten(sort_array(collect_list(struct(chunk, cities))).cities) AS cities"
    )
    return chunks.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in max_columns), cities
    )


def _home_candidate_stay(home_threshold_days: int) -> Column:
    """Return a (``first``, ``city``) struct if the stay qualifies as a home stay, otherwise null."""
    is_only_stay = isnull("prev_time") & isnull("next_time")
    return when(
        is_only_stay | (col("diff_in_days") > home_threshold_days),
        struct("first", "city"),
    )


def _with_city_and_local_time(latest_messages: DataFrame, zones: Zones) -> DataFrame:
    return zones.describe(
        latest_messages, "city", "timezone", "listed_timezone", prefix="act_"
    ).withColumns(
        {
            "timezone": col("act_listed_timezone"),
            "local_time": to_local_timestamp("event_time", "act_timezone"),
        }
    )
