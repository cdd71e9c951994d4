"""Compare every query that has a SQL equivalent with its reference statement on the sample and edge-case datasets."""

from itertools import product

import pytest

from tests.support.compare import assert_same_rows, run_sql
from zonetrail.catalog import QUERIES
from zonetrail.sql import get_statement_names

# Queries whose SQL statement has a different name, and columns that cannot be reproduced in SQL.
STATEMENT_OVERRIDES = {
    "approx_similar_subscribers": "similar_subscribers",
    "event_stable_ids": "distinct_events",
    "friend_recommendations_mart": "recommended_pairs",
    "stream_friend_recommendations": "recommended_pairs",
    "stream_user_travel": "user_travel_mart",
    "stream_zone_activity": "zone_activity_mart",
}
IGNORED_COLUMNS = ("event_key", "processed_dttm")

STATEMENTS = {
    name: name for name in QUERIES if name in get_statement_names()
} | STATEMENT_OVERRIDES


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        pytest.param(*case, marks=pytest.mark.query(*case))
        for case in product(STATEMENTS, ["small_dir", "odd_dir"])
    ],
)
def test_query_matches_sql(request, result, name, folder):
    expected = run_sql(request.getfixturevalue(folder), STATEMENTS[name])
    compared_columns = [
        column for column in result.column_names if column not in IGNORED_COLUMNS
    ]
    assert expected.num_rows > 0
    assert compared_columns == expected.column_names
    assert_same_rows(result.select(compared_columns), expected)
