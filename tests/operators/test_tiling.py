from pyspark.sql.functions import expr, lit, spark_partition_id

from tests.support.compare import assert_same_rows
from zonetrail.operators.tiling import tiled_join, tiled_join_between_owners


def skewed_join_inputs(spark):
    """Return left and right DataFrames in which key 0 has two thirds of the rows, mostly from owner 0."""
    df = spark.range(300).selectExpr(
        "if(id < 200, 0, id % 40) key", "id", "if(id < 150, 0, id % 7) owner"
    )
    return df.toDF("key", "left_id", "left_owner"), df.filter("key != 5").toDF(
        "key", "right_id", "right_owner"
    )


def test_tiled_join_splits_hot_key_across_partitions_without_losing_rows(spark):
    left_df, right_df = skewed_join_inputs(spark)
    joined_df = tiled_join(
        left_df, right_df, ["key"], expr("left_id < right_id"), tile_rows=20
    )
    assert_same_rows(
        joined_df, left_df.join(right_df, "key").filter("left_id < right_id")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_isolating_dominant_owner_preserves_all_cross_owner_pairs(spark):
    left_df, right_df = skewed_join_inputs(spark)
    joined_df = tiled_join_between_owners(
        left_df,
        right_df,
        ["key"],
        lit(True),
        ("left_owner", "right_owner"),
        tile_rows=20,
    )
    assert_same_rows(
        joined_df, left_df.join(right_df, "key").filter("left_owner != right_owner")
    )
