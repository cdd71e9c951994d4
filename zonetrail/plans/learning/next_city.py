"""Next-city prediction for each user.

The model combines a user's own travel history with all users' transitions from the same city. Each user's last move
provides the training label, and features use only the stays before that move.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from zonetrail.operators.rows import greatest_per_group, least_per_group, skew_join
from zonetrail.operators.zoning import Zones
from zonetrail.plans.learning.logistic import fit_probability
from zonetrail.plans.zoned import MESSAGE_ORDER
from zonetrail.sinks.scratch import materialize

_FEATURES = {
    "own share of stays": "own_stays / all_own_stays",
    "own days spent there": "ln(1 + own_days)",
    "just came from there": "city <=> came_from",
    "share of moves from the current city": "ln((moves + 1) / (all_moves + 30))",
    "popularity": "ln(1 + arrivals)",
}


def predict_next_city(stays: DataFrame, zones: Zones) -> DataFrame:
    """Return each user's ``current_city``, ``last_time`` seen there, and most likely next city (``predicted_city``)."""
    stays = materialize(stays.drop("stay_no", "last"), "stays")
    labels = stays.filter("next_time IS NULL").selectExpr("user_id", "city AS went_to")
    examples = _build_city_candidates(
        stays.filter("next_time IS NOT NULL"), zones
    ).join(labels, "user_id")
    probability = fit_probability(
        examples.filter("city != current_city"),
        _FEATURES,
        col("city") == col("went_to"),
    )

    is_other_city = col("city") != col("current_city")
    masked_columns = {
        "chance": when(is_other_city, probability),
        "city": when(is_other_city, col("city")),
    }
    scored = _build_city_candidates(stays, zones).withColumns(masked_columns)
    top_candidates = greatest_per_group(
        scored, ["user_id", "current_city", "last_time"], ["chance", "arrivals", "city"]
    )
    return materialize(
        top_candidates.selectExpr(
            "user_id", "current_city", "last_time", "city AS predicted_city"
        ),
        "predictions",
    )


def with_actual_city(predictions: DataFrame, future_messages: DataFrame) -> DataFrame:
    """Add ``actual_city``: the city of the user's first zoned message outside ``current_city`` after ``last_time``."""
    other_city_messages = skew_join(future_messages, predictions, "user_id").filter(
        "event_time > last_time AND city != current_city"
    )
    actuals = least_per_group(
        other_city_messages, ["user_id"], [*MESSAGE_ORDER, "city"]
    ).selectExpr("user_id", "city AS actual_city")
    return predictions.join(actuals, "user_id", "left").drop("last_time")


def _build_city_candidates(stays: DataFrame, zones: Zones) -> DataFrame:
    """Return one row per user and candidate ``city`` in the zone table, with features derived from the stays."""
    users = stays.groupBy("user_id").agg(
        F.max(struct("first", "city", "prev_city", "last_time")).alias("now"),
        count("*").alias("all_own_stays"),
    )
    users = users.selectExpr(
        "* EXCEPT (now)",
        "now.city current_city",
        "now.prev_city came_from",
        "now.last_time",
    )
    user_city_stats = stays.groupBy("user_id", "city").agg(
        count("*").alias("own_stays"), F.sum("diff_in_days").alias("own_days")
    )
    transitions = stays.groupBy(col("prev_city").alias("current_city"), "city").agg(
        count("*").alias("moves")
    )

    cities = zones.table.selectExpr("city AS current_city")
    routes = (
        zones.describe(zones.for_each(cities), "city")
        .select("current_city", "city")
        .distinct()
        .join(transitions, ["current_city", "city"], "left")
        .withColumn(
            "all_moves", F.sum("moves").over(Window.partitionBy("current_city"))
        )
        .withColumn("arrivals", F.sum("moves").over(Window.partitionBy("city")))
    )
    candidates = skew_join(users, materialize(routes, "routes"), "current_city")
    return candidates.join(user_city_stats, ["user_id", "city"], "left").fillna(0)
