import random
import re
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, physical_plan
from zonetrail.operators.timeline import Timelines, first_non_null, latest, total

SLICE_ROWS = [1, 40, 10_000]


@pytest.fixture(scope="module")
def timelines():
    """Return sorted (second, tiebreaker, value) tuples per key, including duplicate timestamps.

    The keys cover frequent value changes, rare changes, a constant value and a single row.
    """
    rng = random.Random(1)
    entries_by_key = {}
    for key, size, change_probability in (
        (1, 300, 0.7),
        (2, 200, 0.08),
        (3, 50, 0),
        (4, 1, 0),
    ):
        value, entries_by_key[key] = 1, []
        for second, tiebreaker in sorted(
            (rng.randrange(-100, 100), tiebreaker) for tiebreaker in range(size)
        ):
            value = (
                rng.choice([1, 2, 3, None])
                if rng.random() < change_probability
                else value
            )
            entries_by_key[key].append((second, tiebreaker, value))
    return entries_by_key


@pytest.fixture(scope="module")
def rows(spark, timelines):
    records = [
        (key, *entry)
        for key, entries in timelines.items()
        for entry in reversed(entries)
    ]
    return make_df(spark, records, "key int, at int, tie int, value int").selectExpr(
        "*", "timestamp_seconds(at) AS t"
    )


@pytest.mark.parametrize("slice_rows", SLICE_ROWS)
def test_look_back_matches_sequential_scan_per_key(rows, timelines, slice_rows):
    expected = []
    for key, entries in timelines.items():
        for index, (_, tiebreaker, _) in enumerate(entries):
            prior_values = [value for *_, value in entries[:index] if value is not None]
            expected.append(
                (
                    key,
                    tiebreaker,
                    sum(prior_values),
                    *(
                        (prior_values[0], prior_values[-1])
                        if prior_values
                        else (None, None)
                    ),
                )
            )
    value = col("value")
    aggregates = {"a": total(value), "b": first_non_null(value), "c": latest(value)}
    actual_df = Timelines(rows, "key", ["t", "tie"], slice_rows).look_back(**aggregates)
    assert_same_rows(actual_df.select("key", "tie", "a", "b", "c"), expected)


@pytest.mark.parametrize("slice_rows", SLICE_ROWS)
def test_runs_match_sequential_scan_per_key(rows, timelines, slice_rows):
    expected = []
    for key, entries in timelines.items():
        sentinel = [(None, None, None)]
        runs = [
            sentinel,
            *(list(run) for _, run in groupby(entries, key=lambda entry: entry[2])),
            sentinel,
        ]
        for run_no, (prev_run, run, next_run) in enumerate(
            zip(runs, runs[1:], runs[2:]), start=1
        ):
            expected.append(
                (
                    key,
                    run_no,
                    run[0][2],
                    len(run),
                    run[0][1],
                    run[-1][1],
                    *prev_run[-1][::2],
                    *next_run[0][::2],
                )
            )
    runs_df = Timelines(rows, "key", ["t", "tie"], slice_rows).runs("value")
    neighbour_exprs = [
        "unix_seconds(before.t)",
        "before.value v0",
        "unix_seconds(after.t)",
        "after.value v1",
    ]
    actual_df = runs_df.selectExpr(
        "key", "run_no", "value", "size", "first.tie a", "last.tie b", *neighbour_exprs
    )
    assert_same_rows(actual_df, expected)


def test_hot_key_with_identical_timestamps_is_split_into_slices(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) key", "timestamp_micros(7) t", "id tie"
    )
    sliced_df = Timelines(df, "key", ["t", "tie"], min_slice_rows=1000).rows
    slice_sizes = sliced_df.groupBy("key", "slice_no").count().collect()
    assert max(size for *_, size in slice_sizes) < 2000
    assert {slice_no for key, slice_no, _ in slice_sizes if key != -1} == {0}


def test_slices_are_computed_once_in_single_codegen_stage(rows):
    """Crossing a codegen stage boundary would copy all slice boundaries into every row."""
    plan = physical_plan(
        Timelines(rows, "key", ["t", "tie"], min_slice_rows=10).rows.filter(
            "slice_no = 1"
        )
    )
    assert set(re.findall(r"(\S+) (?:Project|Generate) ", plan)) == {"*(1)"}
    assert "lambda" not in plan and not re.search("Filter .*_cuts", plan)
