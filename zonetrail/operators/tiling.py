"""Many-to-many joins that salt skewed keys to spread them across tasks.

Adaptive query execution splits partitions by their size in bytes. The cost of a many-to-many join is the product of
its input sizes, so a key can overload a task long before it reaches the byte threshold.

Skewed keys are detected on a sample. Sampling only affects partitioning, never the join result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from zonetrail.operators.rows import skew_join, union_all
from zonetrail.session import get_shuffle_partitions
from zonetrail.sinks.scratch import materialize_with_count

TILE_ROWS = 2_000

_SAMPLES_PER_TILE = 40


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on ``keys`` and ``condition``. The inputs must share no columns other than the join keys.

    For a skewed key, each side is salted into buckets of about ``tile_rows`` rows. Every combination of a left and a
    right bucket becomes a separate join key, so each pair of rows is still compared exactly once.
    """
    keys = list(keys)
    sampled = union_all(
        _sample_rows(left, tile_rows).select(*keys, lit(1).alias("_left")),
        _sample_rows(right, tile_rows).select(*keys, lit(1).alias("_right")),
    )
    skewed_keys = (
        sampled.groupBy(*keys)
        .agg(
            *(
                _estimate_tile_count(count(side), tile_rows).alias(f"{side}_bands")
                for side in ("_left", "_right")
            )
        )
        .filter("_left_bands > 1 OR _right_bands > 1")
    )
    skewed_keys, skewed_key_count = materialize_with_count(skewed_keys, "crowded-keys")
    if skewed_key_count:
        left = _salt_and_replicate(left, skewed_keys, keys, own="_left", other="_right")
        right = _salt_and_replicate(
            right, skewed_keys, keys, own="_right", other="_left"
        )
        keys += ["_left_band", "_right_band"]

    # Fix the partition count: small inputs can produce a large output and must not be coalesced into a few tasks.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
    return joined.filter(condition).drop("_left_band", "_right_band")


def tiled_join_between_owners(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    owners: tuple[str, str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run ``tiled_join``, keeping only pairs whose ``owners`` columns (left, right) differ.

    When one owner dominates a key, comparing that owner's rows with each other is expensive and yields no matches.
    Their right rows get a separate join key (``_lane``), which only the left rows of other owners are replicated to.
    """
    keys = list(keys)
    left_owner, right_owner = (col(name) for name in owners)
    dominant = (
        _sample_rows(right, tile_rows)
        .groupBy(*keys, right_owner)
        .count()
        .filter(_estimate_tile_count(col("count"), tile_rows) > 1)
        .groupBy(*keys)
        .agg(max_by(right_owner, "count").alias("_dominant"))
    )
    dominant, dominant_count = materialize_with_count(dominant, "dominant-owners")
    if dominant_count:
        left_salts = when(left_owner != col("_dominant"), lit([False, True])).otherwise(
            lit([False])
        )
        left = (
            skew_join(left, dominant, *keys, how="left")
            .withColumn("_lane", explode(left_salts))
            .drop("_dominant")
        )
        right_salt = right_owner.eqNullSafe(col("_dominant"))
        right = (
            skew_join(right, dominant, *keys, how="left")
            .withColumn("_lane", right_salt)
            .drop("_dominant")
        )
        keys.append("_lane")
    return tiled_join(
        left, right, keys, (left_owner != right_owner) & condition, tile_rows
    ).drop("_lane")


def _sample_rows(df: DataFrame, tile_rows: int) -> DataFrame:
    return df.sample(min(1.0, _SAMPLES_PER_TILE / tile_rows), seed=0)


def _estimate_tile_count(sample_count: Column, tile_rows: int) -> Column:
    return ceil(sample_count / min(_SAMPLES_PER_TILE, tile_rows))


def _salt_and_replicate(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row into a salt bucket of its own side and replicate it for every bucket of the other side."""
    own_buckets, other_buckets = (
        greatest(col(f"{side}_bands"), lit(1)) for side in (own, other)
    )
    return skew_join(df, skewed_keys, *keys, how="left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), own_buckets).alias(f"{own}_band"),
        explode(sequence(lit(0), other_buckets - 1)).alias(f"{other}_band"),
    )
