"""Daily event forecasts per zone: a per-zone level multiplied by a weekday seasonality shared by all zones.

Both are estimated with medians, so outliers such as a festival or a partially loaded last day do not bias the forecast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, get, lit, median, when

from zonetrail.operators.zoning import Zones
from zonetrail.plans.learning.horizon import HORIZON_DAYS
from zonetrail.sinks.scratch import materialize_with_metrics

LOOKBACK_DAYS = (14, 28, 56, 84)


def forecast_activity(
    events: DataFrame,
    zones: Zones,
    cutoff: date,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the ``forecast`` and a recent-mean ``baseline`` for each zone and day in the horizon after ``cutoff``.

    A zone's level is the mean of its medians over the ``lookback_days`` windows, which gives recent days more weight.
    Older events are unused and are filtered out before zone assignment.
    """
    age = datediff(lit(cutoff), "event_date")
    recent_events = events.filter(age.between(0, max(*lookback_days, HORIZON_DAYS) - 1))
    daily_counts, metrics = materialize_with_metrics(
        _count_daily_events(recent_events, "events"), "daily", oldest=F.max(age)
    )
    history_days = (metrics["oldest"] or 0) + 1

    def build_date_spine(start_offset: int, days: int) -> DataFrame:
        offsets = events.sparkSession.range(
            start_offset, start_offset + days, numPartitions=1
        )
        dates = offsets.select(
            date_add(lit(cutoff), col("id").cast("int")).alias("event_date")
        )
        return zones.for_each(dates.withColumn("weekday", F.weekday("event_date")))

    history = (
        build_date_spine(1 - history_days, history_days)
        .join(daily_counts, ["zone_id", "event_date"], "left")
        .fillna(0)
    )
    seasonality = get(lit(_weekday_seasonality(history)), col("weekday"))
    medians = [
        median(when(age < days, col("events") / seasonality)) for days in lookback_days
    ]
    levels = history.groupBy("zone_id").agg(
        (sum(medians) / len(medians)).alias("level"),
        (F.sum(when(age < HORIZON_DAYS, col("events"))) / HORIZON_DAYS).alias(
            "baseline"
        ),
    )
    future = build_date_spine(1, HORIZON_DAYS).join(levels, "zone_id")
    return future.select(
        "zone_id",
        "event_date",
        (col("level") * seasonality).alias("forecast"),
        "baseline",
    )


def with_actual_activity(forecast: DataFrame, future_events: DataFrame) -> DataFrame:
    """Add the ``actual`` event count per zone and day from the zoned ``future_events``."""
    return forecast.join(
        _count_daily_events(future_events, "actual"), ["zone_id", "event_date"], "left"
    ).fillna({"actual": 0})


def _count_daily_events(events: DataFrame, output_column: str) -> DataFrame:
    return events.groupBy("zone_id", "event_date").agg(count("*").alias(output_column))


def _weekday_seasonality(history: DataFrame) -> list[float]:
    """Return the median daily total across zones for each weekday (Monday first), plus one to keep it positive."""
    daily_totals = history.groupBy("weekday", "event_date").agg(
        F.sum("events").alias("events")
    )
    factors = dict(daily_totals.groupBy("weekday").agg(median("events") + 1).collect())
    return [
        factors.get(weekday, sum(factors.values()) / len(factors))
        for weekday in range(7)
    ]
