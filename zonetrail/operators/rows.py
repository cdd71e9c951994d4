"""General-purpose DataFrame helpers for joining, grouping and reshaping rows."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, row_number, struct, when

from zonetrail.session import get_shuffle_partitions

MAX_IN_LIST_VALUES = 500


class SemiJoinFilter:
    """Filter other tables by the distinct values of an integer ``column`` in ``rows``.

    Up to ``MAX_IN_LIST_VALUES`` values are pushed down to the file scan as an IN list. Larger sets use a semi-join.
    """

    def __init__(self, rows: DataFrame, column: str):
        self._values = rows.select(column).distinct()

    def pick(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` matches one of the filter's values."""
        if len(self._head) <= MAX_IN_LIST_VALUES:
            return rows.filter(col(column).isin(self._head))
        return skew_join(rows, self._values.toDF(column), column, how="left_semi")

    @cached_property
    def _head(self) -> list[int]:
        return [value for (value,) in self._values.take(MAX_IN_LIST_VALUES + 1)]


def compute_once(rows: DataFrame, name: str, expr: Column | None = None) -> DataFrame:
    """Evaluate an expensive column once, so that downstream filters reuse its value instead of recomputing it.

    The optimizer inlines a column's expression into every filter that it pushes down. A generator blocks that
    pushdown, and exploding a single-element array leaves the rows unchanged.
    """
    return rows.withColumn(name, explode(array(F.expr(name) if expr is None else expr)))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled specifically for this join and
    no later step reuses its partitioning. Grouping by the key just before or after the join prevents the split.
    A redundant join key gives the join a partitioning that no other step shares.
    """
    key_hash = F.hash(*keys)
    joined = rows.withColumn("_spread", key_hash).join(
        lookup.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.drop("_spread")


def with_group_size(rows: DataFrame, key: str, size_col: str) -> DataFrame:
    """Add ``size_col`` with the number of rows that have the same ``key``. Safe for skewed keys."""
    return skew_join(
        rows, rows.groupBy(key).agg(F.expr(f"count(*) AS {size_col}")), key
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {k}")


def least_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's minimum row. Nulls sort lowest."""
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"min(struct({', '.join(order_by)})) AS _row"))
        .selectExpr(*keys, "_row.*")
    )


def greatest_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the keys and ``order_by`` columns of each group's maximum row. Nulls sort lowest."""
    return (
        rows.groupBy(*keys)
        .agg(F.expr(f"max(struct({', '.join(order_by)})) AS _row"))
        .selectExpr(*keys, "_row.*")
    )


def both_ways(
    pairs: DataFrame, left: str, right: str, first: str, second: str
) -> DataFrame:
    """Emit each pair in both directions, (left, right) and (right, left), in columns ``first`` and ``second``."""
    structs = ", ".join(
        f"struct(`{a}` AS {first}, `{b}` AS {second})"
        for a, b in ((left, right), (right, left))
    )
    return pairs.selectExpr(
        f"inline(array({structs}))",
        *(name for name in pairs.columns if name not in (left, right)),
    )


def repeat_rows(rows: DataFrame, count_col: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts above ``chunk`` are split across tasks."""
    chunks = (
        rows.filter(f"{count_col} > {chunk}")
        .selectExpr("*", f"explode(sequence(0, {count_col} - 1, {chunk})) AS _start")
        .withColumn(count_col, F.expr(f"least({count_col} - _start, {chunk})"))
        .repartition(get_shuffle_partitions(rows.sparkSession), *rows.columns, "_start")
        .drop("_start")
    )
    bounded = rows.filter(f"{count_col} <= {chunk}").unionByName(chunks)
    return bounded.selectExpr(
        "*", f"explode(array_repeat(0, int({count_col}))) AS _copy"
    ).drop("_copy", count_col)


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``change_type`` of inserted, updated or unchanged to ``after``, by null-safe comparison with ``before``."""
    values = struct(*(name for name in after.columns if name not in keys))
    old = col("_before")
    change_type = (
        when(old.isNull(), "inserted")
        .when(old.eqNullSafe(values), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select(*keys, values.alias("_before")), list(keys), "left"
    )
    return joined.select(*after.columns, change_type.alias("change_type"))
