"""Tests for the corpus utilities shared by the operators."""

from collections import Counter

from zonetrail.llm import batches
from zonetrail.llm.batches import WordCache
from zonetrail.llm.corpus import stratified_sample, assign_row_numbers


def test_stratified_sample_is_capped_per_class_and_order_independent(spark):
    df = spark.range(5_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'rare' WHEN id > 9 THEN 'common' END AS kind"
    )
    sample_df, class_counts = stratified_sample(df, "kind", 50)
    assert class_counts == {"rare": 3, "common": 4_990}
    assert Counter(row.kind for row in sample_df.collect()) == {"rare": 3, "common": 50}
    assert sorted(
        stratified_sample(df.repartition(3), "kind", 50)[0].collect()
    ) == sorted(sample_df.collect())


def test_stratified_sample_keeps_all_distinct_rows_of_heavily_duplicated_class(spark):
    sample_df, class_counts = stratified_sample(
        spark.range(100_000).selectExpr("id % 3 AS id", "'copied' AS kind"), "kind", 50
    )
    assert class_counts == {"copied": 100_000} and sorted(
        row.id for row in sample_df.collect()
    ) == [0, 1, 2]


def test_row_numbers_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, count = assign_row_numbers(
        session.range(1_000).selectExpr("999 - id AS value"), "number", "value"
    )
    assert count == 1_000 and len(numbered_df.inputFiles()) > 1
    assert all(row.number == row.value for row in numbered_df.collect())


def test_word_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 2)
    calls = []
    cache = WordCache(
        lambda words: calls.append(words) or [word.upper() for word in words]
    )
    assert [cache(list(words)) for words in ("ab", "bc", "ac")] == [
        ["A", "B"],
        ["B", "C"],
        ["A", "C"],
    ]
    assert calls == [["a", "b"], ["c"], ["a", "c"]]
