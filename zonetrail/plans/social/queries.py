"""Social graph and channel queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social import channels, network, recommendations, relations
from zonetrail.plans.social.backtest import backtest
from zonetrail.plans.social.suggestions import get_top_suggestions
from zonetrail.sources.tables import SourceTables


def _extract_relations(raw_events: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        user_positions(raw_events),
        relations.memberships(raw_events),
        relations.contact_pairs(raw_events),
    )


def user_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first subscription time and subscription count for each channel and user."""
    return relations.subscription_history(SourceTables(spark, data_dir).events)


def contacts_symmetric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric contact list with message counts and first and last message times."""
    return relations.contact_list(SourceTables(spark, data_dir).events)


def channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's subscriber pairs last seen within 1 km of each other, including existing contacts."""
    raw_events = SourceTables(spark, data_dir).events
    nearby_pairs = recommendations.find_nearby_members(
        user_positions(raw_events), relations.memberships(raw_events)
    )
    return nearby_pairs.select("channel", *relations.PAIR_KEYS, "distance_km")


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended pair with its distance and the position and time of both users' latest messages."""
    position_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("left", "right")
        for name in ("lat", "lon", "event_time")
    )
    return recommendations.recommended_pairs(
        SourceTables(spark, data_dir).events, *position_exprs, "distance_km"
    )


def ranked_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend suggestions for each user."""
    return get_top_suggestions(
        *_extract_relations(SourceTables(spark, data_dir).events)
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recommended pairs in each zone that became contacts in the next batch of events."""
    tables = SourceTables(spark, data_dir)
    return backtest(
        *_extract_relations(tables.events),
        relations.contact_pairs(tables.new_events),
        tables.zones,
    )


def mutual_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friends of friends who have never messaged each other, with the distance between them."""
    return recommendations.friends_of_friends(SourceTables(spark, data_dir).events)


def channel_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate friend pairs in each channel."""
    return channels.count_channel_pairs(SourceTables(spark, data_dir).events)


def multi_channel_strangers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who share multiple channels but have never messaged each other, regardless of location."""
    return channels.find_non_contacts_sharing_channels(
        SourceTables(spark, data_dir).events
    )


def approx_similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with near-identical channel sets. Candidate filtering produces no false negatives."""
    return channels.similar_subscribers(
        relations.memberships(SourceTables(spark, data_dir).events)
    )


def related_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top five related channels by subscriber overlap."""
    return channels.find_related_channels(
        relations.memberships(SourceTables(spark, data_dir).events)
    )


def top_channels_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by subscriber count in each zone."""
    tables = SourceTables(spark, data_dir)
    return channels.top_channels_per_zone(tables.events, tables.zones)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the message graph, to identify groups isolated from the main network."""
    return network.find_contact_components(SourceTables(spark, data_dir).events)


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's influence score in the message graph, with their zone."""
    tables = SourceTables(spark, data_dir)
    return network.score_influence(tables.events, tables.zones)


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of friends in the message graph."""
    return network.detect_communities(SourceTables(spark, data_dir).events)


def zone_inference_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a zone for users without a position from the zones of their contacts."""
    tables = SourceTables(spark, data_dir)
    return network.infer_zones(tables.events, tables.zones)
