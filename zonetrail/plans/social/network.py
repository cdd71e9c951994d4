"""Message graph analytics: connected components, PageRank, community detection and zone inference."""

from pyspark.sql import DataFrame

from zonetrail.operators.graph import (
    connected_components,
    page_rank,
    propagate_labels,
    spread_labels,
)
from zonetrail.operators.rows import both_ways, with_group_size
from zonetrail.operators.zoning import Zones
from zonetrail.plans.location.positions import user_positions
from zonetrail.plans.social.relations import PAIR_KEYS, contact_pairs, message_links
from zonetrail.sinks.scratch import materialize
from zonetrail.sources.events import MESSAGE, parse_events


def find_contact_components(raw: DataFrame) -> DataFrame:
    """Return the connected component ID and size for every sender and recipient in the message graph."""
    return connected_components(_message_edges(raw)).toDF(
        "user_id", "component_id", "component_size"
    )


def score_influence(raw: DataFrame, zones: Zones) -> DataFrame:
    """Return each user's PageRank ``score`` (mean 1) in the directed message graph and their latest position's zone."""
    scores = page_rank(message_links(raw)).withColumnRenamed("node", "user_id")
    return scores.join(_user_zones(raw, zones), "user_id", "left")


def detect_communities(raw: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by label propagation over pairs of users with messages in both directions."""
    mutual_edges = both_ways(
        contact_pairs(raw).filter("mutual"), *PAIR_KEYS, "source", "target"
    )
    communities = propagate_labels(mutual_edges, iterations).toDF(
        "user_id", "community_id"
    )
    return with_group_size(communities, "community_id", "community_size").select(
        *communities.columns, "community_size"
    )


def infer_zones(raw: DataFrame, zones: Zones) -> DataFrame:
    """Assign every sender and recipient their own zone, or the most common one among their lowest-``hops`` contacts.

    ``hops`` is the graph distance to a user with a known position. ``zone_id`` and ``hops`` are null if no such user
    is reachable.
    """
    edges = materialize(_message_edges(raw).distinct(), "contacts")
    contacts = both_ways(edges, "source", "target", "source", "target")
    inferred_zones = spread_labels(
        contacts.filter("source != target"),
        _user_zones(raw, zones).toDF("node", "label"),
    )
    users = contacts.selectExpr("source AS user_id").distinct()
    return users.join(
        inferred_zones.toDF("user_id", "zone_id", "hops"), "user_id", "left"
    )


def _message_edges(raw: DataFrame) -> DataFrame:
    """Return one edge per message, from the lower to the higher user ID. A single null endpoint yields a self-loop."""
    messages = parse_events(raw, [MESSAGE])
    edges = messages.selectExpr(
        "least(user_id, message_to) AS source",
        "greatest(user_id, message_to) AS target",
    )
    return edges.filter("source IS NOT NULL")


def _user_zones(raw: DataFrame, zones: Zones) -> DataFrame:
    return zones.assign(user_positions(raw)).select("user_id", "zone_id")
