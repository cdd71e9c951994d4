"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.support.builders import make_zones
from tests.support.compare import physical_plan
from zonetrail.operators.zoning import MAX_INLINE_CENTRES
from zonetrail.plans.activity.mart import build_activity_mart, daily_activity
from zonetrail.plans.location.audit import legacy_zone_confusion
from zonetrail.plans.social.recommendations import build_recommendation_mart
from zonetrail.plans.social.relations import contact_pairs
from zonetrail.plans.travel.stays import find_stays, build_travel_mart
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages
from zonetrail.sources.tables import SourceTables


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return SourceTables(session, small_dir)


def test_zone_assignment_has_no_shuffle_or_python_udf(tables):
    plan = physical_plan(
        get_zoned_events(tables.events, tables.zones, "city", "local_time")
    )
    assert not re.search("Exchange|Join|Python", plan)


def test_largest_inlined_zone_list_stays_within_jit_method_size_limit(
    spark, small_dir, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    zones = make_zones(
        session,
        [(n, "Town", f"{n}.5", f"{n}.25", "UTC") for n in range(MAX_INLINE_CENTRES)],
    )
    legacy_zone_confusion(SourceTables(session, small_dir).events, zones).explain(
        "codegen"
    )
    assert (
        5000
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7000
    )


def test_timestamps_are_parsed_once_when_used_in_filter(tables):
    plan = physical_plan(
        get_zoned_messages(tables.events, tables.zones).select("event_time", "zone_id")
    )
    assert len(re.findall(r"message_ts, None\) as timestamp_ntz", plan)) == 1


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(tables):
    plan = physical_plan(contact_pairs(tables.events))
    assert "EqualTo(event_type,message)" in plan
    assert (
        "ReadSchema: struct<event_type:string,event:struct<message_from:bigint,message_to:bigint>>"
        in plan
    )


def test_activity_mart_uses_hash_aggregation_and_sorts_only_messages(tables):
    plan = physical_plan(
        build_activity_mart(
            daily_activity(get_zoned_events(tables.events, tables.zones))
        )
    )
    assert (
        "Expand" not in plan
        and "message:string" not in plan
        and "EqualTo(event_type,message)" in plan
    )
    assert plan.count("FileScan") == 2 and set(
        re.findall(r"SortAggregate\(key=\[(\w+)#", plan)
    ) == {"user_id"}


def test_travel_mart_avoids_joins_and_skewed_window_partitions(spark, large_dir):
    tables = SourceTables(spark, large_dir)
    stays_df = find_stays(get_zoned_messages(tables.events, tables.zones), tables.zones)
    plan = physical_plan(build_travel_mart(stays_df, tables.zones))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    partition_keys = set(re.findall(r"windowspecdefinition\((\w+)#\w+, (\w+)#", plan))
    assert partition_keys == {("user_id", "slice_no"), ("user_id", "_lane")}


def test_recommendations_join_on_channel_and_grid_cell(tables):
    plan = physical_plan(build_recommendation_mart(tables.events, tables.zones))
    assert (
        re.search(r"SortMergeJoin \[channel#\w+, _cell#\w+\]", plan)
        and "Broadcast" not in plan
    )
