"""Travel analytics derived from sequences of stays: flows, routes, trips, relocations and visitors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    lag,
    row_number,
)

from zonetrail.functions.times import HOUR, to_micros, micros_between, utc_month_start
from zonetrail.operators.rows import skew_join
from zonetrail.operators.timeline import Timelines, total
from zonetrail.operators.zoning import Zones
from zonetrail.plans.travel.stays import (
    HOME_THRESHOLD_DAYS,
    find_stays,
    get_home_cities,
    aggregate_city_lists,
)
from zonetrail.sinks.scratch import materialize


def monthly_flows(stays: DataFrame) -> DataFrame:
    """Aggregate city-to-city moves by arrival month, with the mean hours between departure and arrival messages."""
    gap_hours = micros_between("prev_time", "first_time") / to_micros(HOUR)
    return (
        stays.filter("prev_time IS NOT NULL")
        .withColumnsRenamed({"prev_city": "from_city", "city": "to_city"})
        .groupBy(
            utc_month_start("first_time").alias("month_start"), "from_city", "to_city"
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("travellers"),
            avg(gap_hours).alias("mean_gap_hours"),
        )
    )


def find_shared_routes(stays: DataFrame, min_travellers: int = 2) -> DataFrame:
    """Return sequences of three consecutive cities visited by at least ``min_travellers`` users."""
    return (
        stays.filter("prev_time IS NOT NULL AND next_time IS NOT NULL")
        .withColumnsRenamed(
            {"prev_city": "city_1", "city": "city_2", "next_city": "city_3"}
        )
        .groupBy("city_1", "city_2", "city_3")
        .agg(
            count("*").alias("passages"), count_distinct("user_id").alias("travellers")
        )
        .filter(col("travellers") >= min_travellers)
        .withColumn("round_trip", col("city_1") == col("city_3"))
    )


def find_trips(
    stays: DataFrame, home_threshold_days: int = HOME_THRESHOLD_DAYS
) -> DataFrame:
    """Group the consecutive non-home stays after each home stay into a trip, with departure and return times."""
    stays = materialize(stays.drop("stay_no", "last"), "stays")
    non_home_stays = (
        skew_join(stays, get_home_cities(stays, home_threshold_days), "user_id")
        .filter("city != home_city")
        .withColumn("left_at", expr("if(prev_city = home_city, prev_time, NULL)"))
        .withColumn("returned_at", expr("if(next_city = home_city, next_time, NULL)"))
        .select(
            "user_id", "chunk", "first", "city", "home_city", "left_at", "returned_at"
        )
    )
    trip_start_flag = isnotnull("left_at").cast("bigint")
    trip_stays = (
        Timelines(non_home_stays, "user_id", ["first"])
        .look_back(earlier_trips=total(trip_start_flag))
        .withColumn("trip_no", col("earlier_trips") + trip_start_flag)
        .filter("trip_no > 0")
    )
    trip_keys = ["user_id", "trip_no", "home_city"]
    return aggregate_city_lists(
        trip_stays, trip_keys, left_at=col("left_at"), returned_at=col("returned_at")
    )


def find_relocations(
    stays: DataFrame, home_threshold_days: int = HOME_THRESHOLD_DAYS
) -> DataFrame:
    """Return long stays whose city differs from that of the user's previous long stay."""
    # Each user can have only a few long stays, so a plain window carries no risk of skew.
    user_window = Window.partitionBy("user_id").orderBy("first")
    return (
        stays.filter(col("diff_in_days") > home_threshold_days)
        .withColumn("from_city", lag("city").over(user_window))
        .filter("from_city != city")
        .withColumn("move_no", row_number().over(user_window).cast("bigint"))
        .selectExpr(
            "user_id",
            "move_no",
            "from_city",
            "city to_city",
            "first_time moved_at",
            "diff_in_days stay_days",
        )
    )


def monthly_visitors(
    messages: DataFrame, zones: Zones, home_threshold_days: int = HOME_THRESHOLD_DAYS
) -> DataFrame:
    """Count distinct senders per city and month, split into residents, visitors and users with no known home city."""
    month = utc_month_start("event_time").alias("month_start")
    senders = zones.describe(messages, "city").select("user_id", "city", month)
    return (
        senders.distinct()
        .join(
            get_home_cities(find_stays(messages, zones), home_threshold_days), "user_id"
        )
        .groupBy("city", "month_start")
        .agg(
            expr("count_if(home_city = city) AS residents"),
            expr("count_if(home_city != city) AS visitors"),
            expr("count_if(home_city IS NULL) AS no_home"),
        )
    )
