from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support.builders import make_df
from tests.support.compare import physical_plan, collect_sorted_rows
from zonetrail.operators.rows import (
    compute_once,
    label_changes,
    repeat_rows,
    top_per_group,
    with_group_size,
)


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(
        spark.range(4), "digest", expr("if(id > 0, md5(string(id)), NULL)")
    )
    assert df.count() == 4
    assert physical_plan(df.filter("digest > 'a'")).count("md5") == 1


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "50k")
    # AQE treats a partition as skewed at five times the median size, so use enough partitions to reach that ratio.
    session.conf.set("spark.sql.shuffle.partitions", 64)
    df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    plain_join_df = df.join(df.groupBy("key").count(), "key")
    for with_count_df, expect_skew_join in (
        (with_group_size(df, "key", "count"), True),
        (plain_join_df, False),
    ):
        max_df = with_count_df.groupBy("key").agg(F.max(col("count") + col("id")))
        assert min(max_df.collect()) == (0, 149_998)
        assert ("SortMergeJoin(skew=true)" in physical_plan(max_df)) == expect_skew_join


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [desc("id")],
        2,
        "rank",
    )
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "Partial" in physical_plan(top_df)


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 10, "over": 11, "huge": 1000}
    repeated_df = repeat_rows(
        make_df(spark, counts.items(), "name string, times bigint"), "times", chunk=10
    )
    rows = repeated_df.select("name", spark_partition_id()).collect()
    assert Counter(name for name, _ in rows) == Counter(counts)
    assert len({partition_id for name, partition_id in rows if name == "huge"}) > 4


def test_label_changes_uses_null_safe_equality(spark):
    before_df = make_df(
        spark, [(1, None), (2, None), (3, "a")], "key int, value string"
    )
    after_df = make_df(
        spark, [(1, None), (2, "a"), (3, None), (4, None)], "key int, value string"
    )
    changes = [
        change
        for *_, change in collect_sorted_rows(
            label_changes(before_df, after_df, ["key"])
        )
    ]
    assert changes == ["unchanged", "updated", "updated", "inserted"]
