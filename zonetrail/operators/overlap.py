"""Finding the owners who share at least two items, without pairing up everyone who has a popular item.

Input is a table of distinct ``owner`` and ``item``. Results have one row per pair, ``left`` < ``right``, with the
number of ``shared`` items, those ``items``, and the ``jaccard`` similarity of the two lists.

* Owners of short lists meet on two of their items at once, so each match is a real result.
* A long list has too many pairs of items. Its owner looks for partners item by item, but skips the most popular
  one: whoever shares two items shares one of the others, and the skipped item is then looked up.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from zonetrail.operators.rows import (
    compute_once,
    greatest_per_group,
    skew_join,
    with_group_size,
)
from zonetrail.operators.tiling import tiled_join
from zonetrail.sinks.scratch import materialize, materialize_with_metrics

MAX_SHORT_LIST = 40

_EPSILON = 1e-9


def find_overlapping_pairs(
    owner_items: DataFrame, max_short_list: int = MAX_SHORT_LIST
) -> DataFrame:
    """All pairs of owners with at least two items in common. ``items`` is in ascending order."""
    return _find_candidate_pairs(
        owner_items.withColumn("_rank", lit(0)), col("size"), lit(True), max_short_list
    )


def find_similar_pairs(
    owner_items: DataFrame,
    min_jaccard: float,
    min_size: int,
    max_short_list: int = MAX_SHORT_LIST,
) -> DataFrame:
    """Return all owner pairs with at least ``min_size`` items each and Jaccard similarity of at least ``min_jaccard``.

    Uses prefix filtering: lists with a large overlap share two of their rarest items, so only those are join keys.
    """
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    if not 0 < min_jaccard <= 1 or overlap_ratio * 2 * min_size <= 1 + _EPSILON:
        raise ValueError(
            "min_jaccard and min_size must be so high that similar lists share at least two items"
        )
    size = col("size")
    min_other_size = greatest(lit(min_size), ceil(size * min_jaccard - _EPSILON))
    min_overlap = ceil((size + min_other_size) * overlap_ratio - _EPSILON)
    smaller = least("left_size", "right_size")
    larger = greatest("left_size", "right_size")
    size_filter = (smaller >= min_size) & (smaller >= larger * min_jaccard - _EPSILON)
    ranked = with_group_size(owner_items, "item", "_rank")
    return _find_candidate_pairs(
        ranked, size - min_overlap + 2, size_filter, max_short_list
    ).filter(col("jaccard") >= min_jaccard)


def find_shared_items(
    pairs: DataFrame, left: str, right: str, owner_items: DataFrame
) -> DataFrame:
    """Return one row for each given pair of owners and each ``item`` that they share.

    Only the shorter list is expanded, so a very long list is not replicated for every pair that its owner is in.
    """
    sizes = owner_items.groupBy("owner").count()
    with_sizes = skew_join(
        skew_join(pairs, sizes.toDF(left, "_left_size"), left),
        sizes.toDF(right, "_right_size"),
        right,
    )
    oriented_pairs = with_sizes.selectExpr(
        "*",
        f"if(_left_size <= _right_size, {left}, {right}) AS _shorter",
        f"if(_left_size <= _right_size, {right}, {left}) AS _longer",
    )
    return (
        skew_join(
            oriented_pairs,
            owner_items.withColumnRenamed("owner", "_shorter"),
            "_shorter",
        )
        .join(
            owner_items.withColumnRenamed("owner", "_longer"),
            ["_longer", "item"],
            "left_semi",
        )
        .select(*pairs.columns, "item")
    )


def _find_candidate_pairs(
    ranked: DataFrame, prefix_length: Column, size_filter: Column, max_short_list: int
) -> DataFrame:
    """Return overlapping pairs that pass ``size_filter``. Short lists join on a prefix ordered by ``_rank``."""
    is_short = col("size") <= max_short_list
    # Collect each short list into one row. Long lists keep one row per item, so that no array exceeds the limit.
    item_lists, metrics = materialize_with_metrics(
        with_group_size(ranked, "owner", "size")
        .groupBy("owner", "size", when(~is_short, col("item")))
        .agg(sort_array(collect_list(struct("_rank", "item")))["item"].alias("items"))
        .select("owner", "size", "items"),
        "lists",
        longest=F.max("size"),
    )
    pairs = _short_list_pairs(item_lists.filter(is_short), prefix_length, size_filter)
    if (metrics["longest"] or 0) > max_short_list:
        owner_items = item_lists.select("owner", "size", explode("items").alias("item"))
        pairs = pairs.unionByName(
            _long_list_pairs(owner_items, max_short_list, size_filter)
        )
    jaccard = col("shared") / (col("left_size") + col("right_size") - col("shared"))
    left = least("left", "right").alias("left")
    right = greatest("left", "right").alias("right")
    return pairs.select(left, right, "shared", "items", jaccard.alias("jaccard"))


def _short_list_pairs(
    item_lists: DataFrame, prefix_length: Column, size_filter: Column
) -> DataFrame:
    """Return overlapping pairs in which both lists are short."""
    item_pairs = (
        item_lists.withColumn(
            "_head", F.slice("items", 1, greatest(prefix_length, lit(0)).cast("int"))
        )
        .select("*", posexplode("_head").alias("_at", "_first"))
        .withColumn(
            "_second", explode(F.slice("_head", col("_at") + 2, F.size("_head")))
        )
    )
    left, right = (
        item_pairs.selectExpr(
            "_first",
            "_second",
            f"owner `{side}`",
            f"size {side}_size",
            f"items {side}_items",
        )
        for side in ("left", "right")
    )
    joined = tiled_join(
        left, right, ["_first", "_second"], (col("left") < col("right")) & size_filter
    )
    # Two owners match once per shared item pair. Deduplicate by keeping the match on their first two shared items.
    return (
        compute_once(joined, "items", array_intersect("left_items", "right_items"))
        .filter("items[0] = _first AND items[1] = _second")
        .select(
            "left",
            "right",
            "left_size",
            "right_size",
            F.size("items").cast("bigint").alias("shared"),
            "items",
        )
    )


def _long_list_pairs(
    owner_items: DataFrame, max_short_list: int, size_filter: Column
) -> DataFrame:
    """Return overlapping pairs with at least one long list, which is placed on the left."""
    long_lists = owner_items.filter(col("size") > max_short_list)
    item_counts = owner_items.groupBy("item").count()
    most_frequent = greatest_per_group(
        skew_join(long_lists, item_counts, "item"), ["owner"], ["count", "item"]
    )
    probe_items = materialize(
        skew_join(
            long_lists, most_frequent.selectExpr("owner", "item _skipped"), "owner"
        )
        .filter("item != _skipped")
        .selectExpr("item", "owner `left`", "size left_size", "_skipped"),
        "long-lists",
    )
    all_items = owner_items.selectExpr("item", "owner `right`", "size right_size")
    dedup_filter = (col("right_size") <= max_short_list) | (col("left") < col("right"))
    candidates = (
        tiled_join(probe_items, all_items, ["item"], dedup_filter & size_filter)
        .groupBy("left", "right", "left_size", "right_size", "_skipped")
        .agg(count("*").alias("shared"), collect_list("item").alias("items"))
        .join(
            owner_items.selectExpr("owner `right`", "item _skipped", "item _also"),
            ["right", "_skipped"],
            "left",
        )
    )
    shared = col("shared") + col("_also").isNotNull().cast("bigint")
    items = sort_array(array_compact(array_append("items", col("_also"))))
    return (
        candidates.withColumns({"shared": shared, "items": items})
        .filter("shared >= 2")
        .drop("_skipped", "_also")
    )
