import random
from itertools import combinations

import pytest

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows
from zonetrail.operators.overlap import (
    find_overlapping_pairs,
    find_shared_items,
    find_similar_pairs,
)


@pytest.fixture(scope="module")
def lists():
    """Return skewed item sets by owner: item 0 is in most sets, and owner 7 has every item."""
    rng = random.Random(1)
    items_by_owner = {
        owner: {int(rng.expovariate(0.25)) for _ in range(rng.randrange(1, 14))}
        for owner in range(70)
    }
    return items_by_owner | {7: set(range(45)), 70: items_by_owner[3]}


@pytest.fixture(scope="module")
def holdings(spark, lists):
    return make_df(
        spark,
        [(owner, item) for owner, items in lists.items() for item in items],
        "owner int, item int",
    )


def brute_force_overlaps(lists):
    for a, b in combinations(lists, 2):
        shared_items = lists[a] & lists[b]
        yield a, b, len(shared_items), sorted(shared_items), len(shared_items) / len(
            lists[a] | lists[b]
        )


@pytest.mark.parametrize("short_list", [1, 5, 100])
def test_overlapping_pairs_match_brute_force(holdings, lists, short_list):
    assert_same_rows(
        find_overlapping_pairs(holdings, short_list),
        [pair for pair in brute_force_overlaps(lists) if pair[2] >= 2],
    )


@pytest.mark.parametrize(
    ("min_jaccard", "min_size", "short_list"), [(0.5, 3, 100), (0.5, 3, 5), (0.3, 4, 7)]
)
def test_similar_pairs_match_brute_force(
    holdings, lists, min_jaccard, min_size, short_list
):
    eligible_sets = {
        owner: items for owner, items in lists.items() if len(items) >= min_size
    }
    expected = [
        (a, b, shared_count, jaccard)
        for a, b, shared_count, _, jaccard in brute_force_overlaps(eligible_sets)
        if jaccard >= min_jaccard
    ]
    assert_same_rows(
        find_similar_pairs(holdings, min_jaccard, min_size, short_list).drop("items"),
        expected,
    )


def test_rejects_thresholds_satisfiable_by_one_shared_item(holdings):
    with pytest.raises(ValueError, match="at least two items"):
        find_similar_pairs(holdings, min_jaccard=0.2, min_size=3)


def test_finds_shared_items_for_given_pairs(spark, holdings, lists):
    pairs = [(7, 3), (3, 70), (1, 2), (4, 999)]
    expected = [
        (a, b, item) for a, b in pairs for item in lists[a] & lists.get(b, set())
    ]
    assert_same_rows(
        find_shared_items(make_df(spark, pairs, "a int, b int"), "a", "b", holdings),
        expected,
    )
