"""Distributed suffix array and longest common prefix (LCP) construction for finding repeats across many sequences.

The input has one row per symbol: its global ``position`` (consecutive within a sequence), the ``symbol``, the number of
symbols ``remaining`` from that position, and the ``length`` of its sequence. Suffixes do not cross sequence boundaries.
No task holds more than one sequence or one block of the array at a time.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count_if, expr, lead, least, lit

from zonetrail.llm.corpus import assign_row_numbers, with_increasing_ids
from zonetrail.operators.rows import skew_join, union_all
from zonetrail.sinks.scratch import materialize, materialize_with_metrics

BLOCK_ROWS = 4_096

# Each pass quadruples the sorted prefix length instead of doubling it, which halves the number of shuffles.
_PREFIX_GROWTH_FACTOR = 4
_MERGE_FAN_IN = 256
_INTERVAL_SCHEMA = "rank long, position long, shared long, settled boolean"


def build_suffix_array(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Build the suffix array and return it with its row count.

    Each row has the suffix's ``position``, its zero-based ``rank``, and its LCP length with the previous suffix
    (``shared``). Ties between equal suffixes are broken by position.
    """
    suffixes, num_passes = _build_sort_keys(symbols)
    suffixes, num_suffixes = assign_row_numbers(suffixes, "rank", "key", "position")
    return _compute_lcp(suffixes, num_passes), num_suffixes


def find_longest_previous_matches(
    suffixes: DataFrame, num_suffixes: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each ``position`` that matches an earlier position, with the longest match length (``shared``).

    Suffixes with a common prefix form an LCP interval. Intervals are merged from the longest prefix to the shortest;
    each merge keeps the earliest suffix and finalizes the match length of the other. Each block merges its own
    intervals. Those that touch a block boundary (at most two per length) are carried over to a larger block.
    """
    resolved_dfs, pending = [], suffixes
    while True:
        is_last = block_rows >= num_suffixes
        merge_block = partial(_merge_intervals, is_last)
        blocks = pending.select("rank", "position", "shared").groupBy(
            expr(f"rank DIV {block_rows}")
        )
        merged = materialize(
            blocks.applyInArrow(lambda block: merge_block(block), _INTERVAL_SCHEMA),
            "intervals",
        )
        resolved_dfs.append(merged.filter("settled").select("position", "shared"))
        if is_last:
            return union_all(*resolved_dfs)
        pending = merged.filter("NOT settled")
        block_rows = block_rows * _MERGE_FAN_IN


def _build_sort_keys(symbols: DataFrame) -> tuple[DataFrame, int]:
    """Build a compact sort ``key`` per suffix by prefix doubling. Return the suffixes and the number of passes.

    ``name`` is an order-preserving id for the next ``width`` symbols. The ids of adjacent ``blocks`` are sorted to
    assign an id to the longer prefix. A key lists the ids of the increasingly wide blocks that make up its suffix, so
    a sequence is excluded from later passes once the blocks cover it.
    """
    sequence_window = Window.partitionBy(col("position") + col("remaining")).orderBy(
        "position"
    )
    ranked, width, finished_dfs = (
        symbols.selectExpr("*", "symbol AS name", "array(symbol) AS key"),
        1,
        [],
    )
    while True:
        next_ids = array(
            *(
                lead("name", step * width).over(sequence_window)
                for step in range(1, _PREFIX_GROWTH_FACTOR)
            )
        )
        prefixes = ranked.withColumn("ahead", next_ids).selectExpr(
            "position",
            "remaining",
            "length",
            "array(name) || array_compact(ahead) AS blocks",
            "key || array_compact(ahead) AS key",
        )
        width *= _PREFIX_GROWTH_FACTOR
        is_finished = col("length") <= width
        prefixes, metrics = materialize_with_metrics(
            prefixes, "prefixes", unfinished=count_if(~is_finished)
        )
        finished_dfs.append(
            prefixes.filter(is_finished).select("position", "remaining", "key")
        )
        if not metrics["unfinished"]:
            return union_all(*finished_dfs), len(finished_dfs)
        prefixes = prefixes.filter(~is_finished)
        ranked = skew_join(
            prefixes,
            with_increasing_ids(prefixes.select("blocks").distinct(), "name", "blocks"),
            "blocks",
        )


def _compute_lcp(suffixes: DataFrame, num_passes: int) -> DataFrame:
    """Compute the LCP of adjacent suffixes by skipping equal key blocks and descending into the first mismatch."""
    previous = suffixes.selectExpr(
        "rank + 1 AS rank", "position AS other", "remaining AS room", "key AS other_key"
    )
    pairs = suffixes.join(previous, "rank", "left").withColumns(
        {
            "shared": lit(0).cast("long"),
            "room": expr("least(remaining, coalesce(room, 0))"),
        }
    )
    sort_keys = suffixes.select("position", "key")
    resolved_dfs = []
    while True:
        pairs = pairs.withColumn(
            "equal", _common_prefix_length("key", "other_key")
        ).select(
            "rank",
            "position",
            "other",
            "room",
            least(
                col("shared") + _prefix_symbol_count(col("equal"), num_passes), "room"
            ).alias("shared"),
            expr(
                f"equal >= {_PREFIX_GROWTH_FACTOR} AND equal < least(size(key), size(other_key)) AS is_open"
            ),
        )
        pairs, metrics = materialize_with_metrics(
            pairs, "neighbours", open=count_if("is_open")
        )
        resolved_dfs.append(
            pairs.filter("NOT is_open").select("rank", "position", "shared")
        )
        if not metrics["open"]:
            return union_all(*resolved_dfs)
        pairs = pairs.filter("is_open")
        for start_col, key_col in (("position", "key"), ("other", "other_key")):
            pairs = skew_join(
                pairs.withColumn("at", col(start_col) + col("shared")),
                sort_keys.toDF("at", key_col),
                "at",
            )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    matches_sql = (
        f"zip_with({left_col}, coalesce({right_col}, array()), (a, b) -> a <=> b)"
    )
    return expr(f"int(array_position({matches_sql} || array(false), false)) - 1")


def _prefix_symbol_count(num_entries: Column, num_passes: int) -> Column:
    """Return the number of symbols covered by the first ``num_entries`` entries of a sort key."""
    widths = [
        blocks * _PREFIX_GROWTH_FACTOR**level
        for level in range(num_passes)
        for blocks in range(2, _PREFIX_GROWTH_FACTOR + 1)
    ]
    return lit([0, 1, *widths])[num_entries]


def _merge_intervals(is_last: bool, block: pa.Table) -> pa.Table:
    """Merge a block's LCP intervals in a single pass.

    Each interval is a tuple of (first rank, earliest position, LCP length with the interval to its left).
    """
    rows = list(
        zip(*(column.to_numpy().tolist() for column in block.sort_by("rank").columns))
    )
    if is_last:
        rows.append((0, 0, 0))
    stack, results = [], []
    for row in rows:
        while len(stack) > 1 and stack[-1][2] >= row[2]:
            (rank, position, lcp), (left_rank, left_position, left_lcp) = (
                stack.pop(),
                stack.pop(),
            )
            if left_lcp > lcp:
                # The left interval belongs to a deeper interval that starts before this block.
                results.append((left_rank, left_position, left_lcp, False))
                stack.append((rank, position, lcp))
            else:
                stack.append((left_rank, min(position, left_position), left_lcp))
                if lcp:
                    results.append((rank, max(position, left_position), lcp, True))
        stack.append(row)
    results += [(*interval, False) for interval in stack]
    return pa.table(
        list(map(list, zip(*results))), ["rank", "position", "shared", "settled"]
    )
