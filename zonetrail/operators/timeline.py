"""Ordered window calculations per key, for timelines that are too large for one task.

A window over ``partitionBy(key)`` sends all rows of a key to one task. This module range-partitions a skewed key into
slices of roughly equal row count, however its rows are distributed over time. Slices are processed independently and
exchange state through one or two rows per slice. A key with few rows has a single slice.

Slice boundaries come from a bounded sample. They only affect partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from zonetrail.operators.rows import compute_once
from zonetrail.session import get_shuffle_partitions
from zonetrail.sinks.scratch import materialize_with_count

MIN_SLICE_ROWS = 10_000

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Aggregator:
    """An aggregation of ``value`` that can be computed per slice and then merged.

    Attributes:
        in_order: Aggregates values that are already sorted.
        in_any_order: Aggregates unsorted values, given each value's sort key.
        combine: Merges the partial results for earlier and later rows. Either can be null.
    """

    value: Column
    in_order: Callable[[Column], Column]
    in_any_order: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Aggregator:
    """Return an aggregator for the sum of the values, or 0 if there are none."""
    return Aggregator(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def latest(value: Column) -> Aggregator:
    """Return an aggregator for the last non-null value."""
    return Aggregator(
        value,
        lambda values: last(values, True),
        max_by,
        lambda earlier, later: coalesce(later, earlier),
    )


def first_non_null(value: Column) -> Aggregator:
    """Return an aggregator for the first non-null value."""
    return Aggregator(value, lambda values: first(values, True), min_by, coalesce)


class Timelines:
    """Rows partitioned by a non-null ``key`` and sorted by the ``order_by`` columns, nulls first.

    The ``order_by`` columns must uniquely identify a row within its key, so aggregate or drop duplicates first. The
    input is materialized on construction. ``rows`` holds it with a ``slice_no`` that is non-decreasing within each key.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        order_by: Sequence[str],
        min_slice_rows: int = MIN_SLICE_ROWS,
    ):
        self._key, self._order = key, list(order_by)
        self._mark = f"struct({', '.join(order_by)})"
        materialized, row_count = materialize_with_count(rows, "timelines")
        slice_rows = max(
            min_slice_rows,
            row_count // (_SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        )
        boundaries = (
            self._sample_cuts(materialized, row_count, slice_rows)
            if row_count > slice_rows
            else []
        )
        self._long_keys = list({skewed_key for skewed_key, _ in boundaries})
        self.rows = self._with_slice_numbers(
            materialized, [boundary for _, boundary in boundaries]
        )

    def look_back(self, **aggregators: Aggregator) -> DataFrame:
        """Add one column per aggregator, computed over all preceding rows of the key, excluding the current row."""
        slice_window = Window.partitionBy(*self._lanes("slice_no")).orderBy(
            *self._order
        )
        preceding_rows = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_aggs = {
            name: agg.in_order(agg.value).over(preceding_rows)
            for name, agg in aggregators.items()
        }
        df = self.rows.withColumns(slice_aggs)
        prefix_aggs = dict.fromkeys(aggregators, lit(None))
        if self._long_keys:
            # Small enough to broadcast: one row per slice of a skewed key, so only a few per task.
            df = df.join(
                broadcast(self._earlier_slices(aggregators)),
                [self._key, "slice_no"],
                "left",
            )
            prefix_aggs = {name: col(f"_{name}") for name in aggregators}
        results = {
            name: agg.combine(prefix_aggs[name], col(name))
            for name, agg in aggregators.items()
        }
        return df.withColumns(results).drop(
            "slice_no", *(f"_{name}" for name in aggregators)
        )

    def runs(self, value_col: str) -> DataFrame:
        """Return one row per maximal run of consecutive rows with the same ``value_col`` (gaps and islands).

        The output has the key, the value, a 1-based ``run_no`` and ``size``. The ``first`` and ``last`` structs hold
        the sort columns of the run's first and last rows. The ``before`` and ``after`` structs hold the value and
        leading sort column of the adjacent rows. ``chunk`` is the slice in which the run starts.
        """
        runs = self._join_pieces(
            self._run_ends(value_col), value_col, "slice_no", self._order
        )
        if self._long_keys:
            runs = self._join_slices(runs, value_col)
        boundary_cols = ("first", "last", "before", "after")
        return runs.selectExpr(
            self._key,
            "run_no",
            value_col,
            "size",
            *boundary_cols,
            "_first_slice AS chunk",
        )

    def _sample_cuts(
        self, df: DataFrame, row_count: int, slice_rows: int
    ) -> list[tuple[object, str]]:
        """Sample a boundary about every ``slice_rows`` rows per key, as (key, JSON of the key and sort columns)."""
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        row_index = (
            row_number().over(Window.partitionBy(self._key).orderBy(*self._order)) - 1
        )
        return (
            df.sample(samples_per_slice / slice_rows, seed=0)
            .withColumn("_earlier", row_index)
            .filter(f"_earlier > 0 AND _earlier % {samples_per_slice} = 0")
            .orderBy(self._key, *self._order)
            .select(
                self._key, to_json(struct(self._key, *self._order), _TIMESTAMP_OPTIONS)
            )
            .take(2 * (row_count // slice_rows + 1))
        )

    def _with_slice_numbers(
        self, df: DataFrame, boundaries: Sequence[str]
    ) -> DataFrame:
        """Add ``slice_no``: for a skewed key, the number of boundaries at or before the row, found by binary search."""
        if not boundaries:
            return df.selectExpr("*", "0 AS slice_no")
        sort_key = when(
            col(self._key).isin(self._long_keys), struct(self._key, *self._order)
        )
        sliced = df.withColumns({"_place": sort_key, "slice_no": lit(0)})
        boundary_array = from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(sliced.schema["_place"].dataType),
            _TIMESTAMP_OPTIONS,
        )
        # One projection per step keeps the search in generated code, where all steps share one evaluation of the array.
        sliced = compute_once(sliced, "_cuts", boundary_array)
        for step in (1 << bit for bit in reversed(range(len(boundaries).bit_length()))):
            increment = f"if(get(_cuts, slice_no + {step - 1}) <= _place, {step}, 0)"
            sliced = sliced.withColumn("slice_no", expr(f"slice_no + {increment}"))
        # Block predicate pushdown: each step references the previous one twice, doubling a pushed-down filter's size.
        return compute_once(sliced.drop("_place", "_cuts"), "slice_no")

    def _lanes(self, column: str) -> list[str]:
        """Return the partition columns. Without skew, use the key alone so later groupings can reuse the shuffle."""
        return [self._key, column] if self._long_keys else [self._key]

    def _earlier_slices(self, aggregators: dict[str, Aggregator]) -> DataFrame:
        """For each slice of a skewed key, compute every aggregator over the preceding slices."""
        slice_aggs = (
            agg.in_any_order(
                agg.value, when(agg.value.isNotNull(), expr(self._mark))
            ).alias(name)
            for name, agg in aggregators.items()
        )
        slices = (
            self.rows.filter(col(self._key).isin(self._long_keys))
            .groupBy(self._key, "slice_no")
            .agg(*slice_aggs)
        )
        preceding_slices = (
            Window.partitionBy(self._key)
            .orderBy("slice_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = {
            f"_{name}": agg.in_order(col(name)).over(preceding_slices)
            for name, agg in aggregators.items()
        }
        return slices.withColumns(prefix_aggs).drop(*aggregators)

    def _run_ends(self, value_col: str) -> DataFrame:
        """Return rows that may start or end a run, as segments whose ``size`` includes the preceding interior rows."""
        over_slice = f"OVER (PARTITION BY {', '.join(self._lanes('slice_no'))} ORDER BY {', '.join(self._order)})"
        is_interior = f"lag({value_col}) {over_slice} = {value_col} AND lead({value_col}) {over_slice} = {value_col}"
        typed_null = f"if(false, struct({value_col}, {self._order[0]}), NULL)"
        return (
            self.rows.selectExpr(
                "*",
                f"row_number() {over_slice} AS _row_no",
                f"{is_interior} AS _is_inner",
            )
            .filter("_is_inner IS NOT TRUE")
            .selectExpr(
                "*",
                f"_row_no - lag(_row_no, 1, 0) {over_slice} AS size",
                "0 AS _skipped",
                "0 AS _piece_no",
            )
            .selectExpr(
                "*",
                f"{self._mark} first",
                f"{self._mark} last",
                f"{typed_null} before",
                f"{typed_null} after",
            )
        )

    def _join_slices(self, segments: DataFrame, value_col: str) -> DataFrame:
        """Merge runs that span slice boundaries and number all runs within each key.

        A segment with a neighbour on both sides is complete and stays in its slice's window partition. The boundary
        segments of all slices share the null ``_lane`` partition, where they are merged and numbered, leaving gaps for
        the ``_skipped`` interior segments. Those are then numbered from the boundary segment starting in the same slice.
        """
        merge_cols = {
            "_lane": expr(
                "if(before IS NOT NULL AND after IS NOT NULL, slice_no, NULL)"
            ),
            "_skipped": expr("if(before IS NOT NULL AND after IS NULL, run_no - 2, 0)"),
            "_piece_no": expr("run_no"),
        }
        runs = self._join_pieces(
            segments.withColumns(merge_cols),
            value_col,
            "_lane",
            ["slice_no", "_piece_no"],
        )
        offset = f"max(if(_lane IS NULL, run_no - _piece_no, NULL)) OVER (PARTITION BY {self._key}, _first_slice)"
        return runs.withColumn("run_no", expr(f"{offset} + _piece_no"))

    def _join_pieces(
        self,
        segments: DataFrame,
        value_col: str,
        partition_col: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Merge consecutive segments with the same value within each window partition of a key."""
        window = f"PARTITION BY {', '.join(self._lanes(partition_col))} ORDER BY {', '.join(order_by)}"
        running_window = f"{window} ROWS UNBOUNDED PRECEDING"
        is_start, is_end = (
            f"({side} IS NULL OR {side}.{value_col} IS DISTINCT FROM {value_col})"
            for side in ("before", "after")
        )
        context_cols = {
            "before": expr(
                f"coalesce(before, lag(struct({value_col}, last.{self._order[0]})) OVER ({window}))"
            ),
            "after": expr(
                f"coalesce(after, lead(struct({value_col}, first.{self._order[0]})) OVER ({window}))"
            ),
            "_seen": expr(f"sum(size) OVER ({running_window})"),
        }
        run_start = "struct(first, before, _piece_no, slice_no AS _first_slice, _seen - size AS _seen_before)"
        run_cols = {
            "_opening": expr(
                f"last(if({is_start}, {run_start}, NULL)) IGNORE NULLS OVER ({running_window})"
            ),
            "run_no": expr(f"sum(int({is_start}) + _skipped) OVER ({running_window})"),
        }
        run_size = "_seen - _opening._seen_before AS size"
        run_ends = (
            segments.withColumns(context_cols).withColumns(run_cols).filter(is_end)
        )
        return run_ends.selectExpr(
            self._key,
            partition_col,
            "run_no",
            value_col,
            run_size,
            "_opening.*",
            "last",
            "after",
        )
