"""Queries that train models on a data directory's event history, adding actuals from its new batch where available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from zonetrail.plans.learning import (
    accounts,
    centres,
    channels,
    churn,
    contacts,
    forecast,
    next_city,
    segments,
)
from zonetrail.plans.learning.horizon import last_load_date
from zonetrail.plans.learning.scripts import score_automation
from zonetrail.plans.social.relations import memberships
from zonetrail.plans.travel.stays import find_stays
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages
from zonetrail.sources.reviews import get_latest_verdicts
from zonetrail.sources.tables import SourceTables


def _load_stays(tables: SourceTables) -> DataFrame:
    return find_stays(get_zoned_messages(tables.events, tables.zones), tables.zones)


def zone_centres_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 24 zone centres to the observed event locations."""
    tables = SourceTables(spark, data_dir)
    return centres.fit_centres(tables.events, tables.zones)


def next_city_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted and actual next city."""
    tables = SourceTables(spark, data_dir)
    predictions = next_city.predict_next_city(_load_stays(tables), tables.zones)
    return next_city.with_actual_city(
        predictions, get_zoned_messages(tables.new_events, tables.zones, "city")
    )


def contact_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended pair's probability of a first message, with the actual outcome."""
    tables = SourceTables(spark, data_dir)
    scores = contacts.score_contacts(tables.events, last_load_date(tables.events))
    return contacts.with_contact_outcome(scores, tables.new_events)


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten new channels to each subscriber."""
    return channels.suggest_channels(memberships(SourceTables(spark, data_dir).events))


def zone_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's forecast and actual daily event counts for the next four weeks."""
    tables = SourceTables(spark, data_dir)
    zones = tables.zones
    predictions = forecast.forecast_activity(
        get_zoned_events(tables.events, zones), zones, last_load_date(tables.events)
    )
    return forecast.with_actual_activity(
        predictions, get_zoned_events(tables.new_events, zones)
    )


def user_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active user's probability of churn (four weeks of inactivity), with the actual outcome."""
    tables = SourceTables(spark, data_dir)
    cutoff = last_load_date(tables.events)
    return churn.with_churn_outcome(
        churn.score_churn(tables.events, tables.zones, cutoff),
        tables.new_events,
        cutoff,
    )


def traveller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into stay-at-homes, occasional visitors, regular travellers and nomads."""
    tables = SourceTables(spark, data_dir)
    return segments.segment_travellers(_load_stays(tables), tables.zones)


def automated_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account for automation based on its event volume, timing, recipients and movement."""
    return accounts.score_accounts(SourceTables(spark, data_dir).events)


def scripted_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot probability of each account across both feeds, trained on reviews with a 20% holdout."""
    tables = SourceTables(spark, data_dir)
    is_holdout = xxhash64("user_id") % 5 == 0
    verdicts = get_latest_verdicts(tables.reviews)
    scores = score_automation(
        tables.all_feeds, verdicts.filter(~is_holdout)
    ).withColumn("held_out", is_holdout)
    return scores.join(
        verdicts.withColumnRenamed("automated", "found_automated"), "user_id", "left"
    )
