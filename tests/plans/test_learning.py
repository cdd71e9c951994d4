"""Evaluate the models against actual outcomes in the next delivery, and check their invariants on edge-case rows."""

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support.builders import (
    ALDER,
    BIRCH,
    ZONE_ROWS,
    day_timestamp,
    make_events_df,
    make_df,
    message,
    make_zones,
)
from tests.support.compare import (
    assert_same_rows,
    haversine_km,
    collect_sorted_rows,
    run_sql,
)
from zonetrail.catalog import QUERIES
from zonetrail.functions.geo import vector_to_lat_lon, lat_lon_to_vector
from zonetrail.plans.learning import queries
from zonetrail.plans.learning.accounts import score_accounts
from zonetrail.plans.learning.centres import fit_centres
from zonetrail.plans.learning.channels import suggest_channels
from zonetrail.plans.learning.forecast import forecast_activity
from zonetrail.plans.learning.logistic import fit_probability
from zonetrail.plans.learning.next_city import predict_next_city
from zonetrail.plans.learning.segments import (
    STAY_AT_HOME,
    TRAVELLING_SEGMENTS,
    segment_travellers,
)
from zonetrail.plans.travel.stays import find_stays
from zonetrail.plans.zoned import get_zoned_events, get_zoned_messages
from zonetrail.sources.tables import SourceTables


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


@pytest.mark.query("user_churn_prediction", "large_dir")
def test_churn_prediction_beats_random_baseline(result, large_dir):
    users = result.to_pandas().set_index("user_id").sort_index()
    events = (
        run_sql(large_dir, "zoned_deliveries")
        .select(["is_new", "user_id", "event_date", "load_date"])
        .to_pandas()
    )
    cutoff_date = events[~events.is_new].load_date.max()
    events = events.dropna().assign(
        offset=lambda df: [(date - cutoff_date).days for date in df.event_date]
    )
    active_days = (
        events[~events.is_new & events.offset.between(-27, 0)]
        .groupby("user_id")
        .offset.nunique()
    )
    assert users.active_days.to_dict() == active_days.to_dict()
    assert (
        users.churned
        != users.index.isin(
            events[events.is_new & events.offset.between(1, 28)].user_id
        )
    ).all()
    assert (
        users.score.between(0, 1).all()
        and area_under_roc(users.score, users.churned) > 0.65
    )


@pytest.mark.query("contact_prediction", "large_dir")
def test_contact_prediction_beats_random_baseline(result, large_dir):
    pairs = result.to_pandas()
    recommended = run_sql(large_dir, "recommended_pairs").select(
        ["user_left", "user_right"]
    )
    assert sorted(zip(pairs.user_left, pairs.user_right)) == collect_sorted_rows(
        recommended
    )
    assert pairs.contacted.sum() == sum(
        run_sql(large_dir, "recommendation_backtest")["contacted"].to_pylist()
    )
    assert (
        pairs.score.between(0, 1).all()
        and area_under_roc(pairs.score, pairs.contacted) > 0.75
    )


@pytest.mark.query("next_city_prediction", "large_dir")
def test_next_city_prediction_beats_most_visited_baseline(result, large_dir):
    assert_same_rows(
        result.drop_columns("predicted_city"), run_sql(large_dir, "next_cities")
    )
    users = result.to_pandas()
    assert (
        users.predicted_city.notna() & (users.predicted_city != users.current_city)
    ).all()

    (top_city, _), (second_city, _) = Counter(
        run_sql(large_dir, "city_stays")["city"].to_pylist()
    ).most_common(2)
    moved = users.dropna(subset="actual_city")
    baseline = np.where(moved.current_city == top_city, second_city, top_city)
    assert (moved.predicted_city == moved.actual_city).sum() > 1.3 * (
        baseline == moved.actual_city
    ).sum()


@pytest.mark.query("channel_recommendations", "large_dir")
def test_channel_suggestions_beat_popularity_baseline(result, large_dir):
    user_channels = defaultdict(set)
    for channel, user, *_ in collect_sorted_rows(run_sql(large_dir, "user_channels")):
        user_channels[user].add(channel)
    events = run_sql(large_dir, "typed_rows").select(
        ["is_new", "event_type", "user_id", "channel"]
    )
    new_subscriptions = {
        (user, channel)
        for is_new, event_type, user, channel in collect_sorted_rows(events)
        if is_new and event_type == "subscription"
    }
    popular = [
        channel
        for channel, _ in Counter(
            c for channels in user_channels.values() for c in channels
        ).most_common(300)
    ]
    baseline = {
        (user, c)
        for user in user_channels
        for c in [channel for channel in popular if channel not in user_channels[user]][
            :10
        ]
    }

    rows = collect_sorted_rows(result)
    suggested = {
        (user, channel)
        for user, _, channel, _ in rows
        if channel not in user_channels[user]
    }
    assert len(suggested) == len(rows) == 10 * len(user_channels)
    assert all(a[3] >= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    assert len(suggested & new_subscriptions) > 2 * len(baseline & new_subscriptions)


def test_suggestion_count_is_limited_by_unsubscribed_channels(spark):
    rows = (
        [(channel, 1) for channel in "abcde"]
        + [(channel, 2) for channel in "abcd"]
        + [("", 3)]
    )
    suggested = suggest_channels(
        make_df(spark, rows, "channel string, user_id bigint"), per_user=3
    )
    assert collect_sorted_rows(suggested.groupBy("user_id").count()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.query("zone_activity_forecast", "large_dir")
def test_forecast_beats_recent_mean_baseline(result, large_dir):
    daily = result.to_pandas()
    events = (
        run_sql(large_dir, "zoned_deliveries")
        .select(["is_new", "zone_id", "event_date"])
        .to_pandas()
        .dropna()
    )
    first_day = daily.event_date.min()
    events["offset"] = [(date - first_day).days for date in events.event_date]
    assert len(daily) == 28 * run_sql(large_dir, "usable_zones").num_rows
    assert daily.baseline.sum() == pytest.approx(
        (~events.is_new & events.offset.between(-28, -1)).sum()
    )
    assert daily.actual.sum() == (events.is_new & events.offset.between(0, 27)).sum()
    assert (daily.forecast >= 0).all()
    assert (daily.forecast - daily.actual).abs().sum() < 0.9 * (
        daily.baseline - daily.actual
    ).abs().sum()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_fitted_centres_match_centroids_and_reduce_squared_distance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    centres = (
        queries.zone_centres_fit(spark, data_dir).toPandas().sort_values("centre_id")
    )
    events = run_sql(data_dir, "nearest_zone").to_pandas()
    positions = list(zip(events.lat, events.lon))
    centre_positions = list(zip(centres.lat, centres.lon))
    km = np.array(
        [
            [haversine_km(position, centre) for centre in centre_positions]
            for position in positions
        ]
    )
    vectors = np.array([lat_lon_to_vector(*position) for position in positions])
    for index, centre in enumerate(centres.itertuples()):
        in_cluster = km.argmin(axis=1) == index
        assert (centre.event_count, centre.mean_km) == (
            in_cluster.sum(),
            pytest.approx(km[in_cluster, index].mean(), abs=1e-6),
        )
        assert (
            haversine_km(
                vector_to_lat_lon(vectors[in_cluster].sum(axis=0)),
                (centre.lat, centre.lon),
            )
            < 1.1
        )
    assert (
        len(centres) <= 24
        and (km.min(axis=1) ** 2).sum() < (events.distance_km**2).sum()
    )


@pytest.mark.query("traveller_segments", "small_dir")
def test_segments_are_ordered_by_mobility(result, small_dir):
    users = result.to_pandas()
    stay_counts = dict(
        collect_sorted_rows(
            run_sql(small_dir, "travel_path").select(["user_id", "travel_count"])
        )
    )
    assert dict(zip(users.user_id, users.stay_count)) == stay_counts
    segment_means = users.groupby("segment")[
        ["stay_count", "city_count", "visit_km"]
    ].mean()
    assert (
        segment_means.loc[[STAY_AT_HOME, *TRAVELLING_SEGMENTS]].diff().dropna() > 0
    ).all(axis=None)


@pytest.mark.query("automated_account_detection", "large_dir")
def test_bulk_sender_is_flagged_as_automated(result):
    accounts = result.to_pandas().sort_values("score")
    top_account = accounts.iloc[-1]
    assert top_account.event_count == accounts.event_count.max()
    assert top_account.automated and {"volume", "recipients"} <= set(
        top_account.reasons
    )
    assert accounts.score.between(0, 1).all() and accounts.automated.mean() < 0.005


def test_detects_synthetic_bots_without_misclassifying_high_volume_user(spark):
    """Synthetic accounts: 60 normal users, a high-volume user, a 24/7 bulk sender and one with impossible travel."""
    rows = [
        message(user, day_timestamp(n * 1.3), to=user ^ 1)
        for user in range(60)
        for n in range(20 + user % 9)
    ]
    rows += [message(100, day_timestamp(n // 5), to=0) for n in range(900)]
    rows += [message(101, day_timestamp(n / 24), to=1000 + n) for n in range(48)]
    rows += [
        message(102, day_timestamp(n / 24), [ALDER, BIRCH][n % 2]) for n in range(48)
    ]
    flagged = score_accounts(make_events_df(spark, rows)).where("size(reasons) > 0")
    assert collect_sorted_rows(flagged.select("user_id", "automated", "reasons")) == [
        (100, False, ["volume"]),
        (101, True, ["rhythm", "recipients"]),
        (102, True, ["rhythm", "movement"]),
    ]


@pytest.mark.parametrize(
    "query", [value for value in vars(queries).values() if value in QUERIES.values()]
)
def test_results_are_deterministic_and_finite_on_edge_case_rows(spark, odd_dir, query):
    with ThreadPoolExecutor() as pool:
        first_run, second_run = pool.map(
            lambda _: collect_sorted_rows(query(spark, odd_dir)), range(2)
        )
    assert_same_rows(first_run, second_run)
    assert first_run and all(
        math.isfinite(value)
        for row in first_run
        for value in row
        if isinstance(value, float)
    )


def test_low_volume_accounts_are_scored(spark):
    """Synthetic accounts: normal users with 1 to 30 events, and two bulk senders with impossible travel."""
    rows = [
        message(user, day_timestamp(n * 1.3), to=user ^ 1)
        for user in range(60)
        for n in range(1 + user // 2)
    ]
    rows += [
        message(-size, day_timestamp(n / 24), [ALDER, BIRCH][n % 2], to=1000 + n)
        for size in (19, 20)
        for n in range(size)
    ]
    flagged = collect_sorted_rows(
        score_accounts(make_events_df(spark, rows))
        .where("automated")
        .select("user_id", "score")
    )
    assert [user for user, _ in flagged] == [-20, -19] and flagged[0][
        1
    ] == pytest.approx(flagged[1][1], abs=0.01)


@pytest.mark.query("scripted_account_scores", "large_dir")
def test_scripted_account_precision_and_recall_on_holdout_set(result):
    accounts = result.to_pandas()
    holdout = accounts[accounts.held_out].dropna().astype({"found_automated": bool})
    assert holdout[holdout.automated].found_automated.mean() > 0.9
    assert holdout[holdout.found_automated].automated.mean() > 0.65
    assert (
        accounts.user_id.is_unique
        and accounts[accounts.event_count < 10].automated.any()
    )


def test_fit_raises_when_not_converged(spark, small_dir):
    tables = SourceTables(spark, small_dir)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_centres(tables.events, tables.zones, max_steps=1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        segment_travellers(
            find_stays(get_zoned_messages(tables.events, tables.zones), tables.zones),
            tables.zones,
            1,
        )


@pytest.mark.parametrize(("memory_days", "level"), [([14], 1), ([140], 5)])
def test_forecast_lookback_is_configurable(spark, zones, memory_days, level):
    raw_df = make_events_df(
        spark,
        [
            message(1, day_timestamp(day))
            for day in range(140)
            for _ in range(5 if day < 84 else 1)
        ],
    )
    forecast = forecast_activity(
        get_zoned_events(raw_df, zones), zones, date(2021, 5, 20), memory_days
    )
    assert [
        row[2] for row in collect_sorted_rows(forecast.where("zone_id = 1"))
    ] == pytest.approx([level] * 28)


def test_single_class_training_data_yields_base_rate(spark):
    probability = fit_probability(spark.range(8), {"number": "id"}, lit(False))
    assert spark.range(1).select(probability).first()[0] == 0.1


def test_next_city_prediction_is_null_with_single_city(spark):
    zones = make_zones(spark, ZONE_ROWS[:1])
    raw_df = make_events_df(
        spark,
        [message(1, day_timestamp(0), ALDER), message(1, day_timestamp(1), BIRCH)],
    )
    predicted = predict_next_city(
        find_stays(get_zoned_messages(raw_df, zones), zones), zones
    )
    assert collect_sorted_rows(predicted.drop("last_time")) == [(1, "Alder", None)]
