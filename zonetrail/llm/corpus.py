"""Document keys, annotation joins and other DataFrame helpers shared by the corpus operators."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from zonetrail.sinks.scratch import materialize

DOC_KEY = ["_id", "_text_hash"]
MAX_CLASSES = 500

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# monotonically_increasing_id stores the row index in this many low bits and the partition id in the bits above.
_ROW_BITS = 33


def with_doc_key(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` and add the non-null ``DOC_KEY`` columns that identify and order documents."""
    return docs_df.select(
        col("doc_id").cast("long"), text_column().alias("text")
    ).withColumns(_key(DOC_KEY))


def text_column() -> Column:
    """Cast the ``text`` column to string, since it may be untyped when the input contains no text."""
    return col("text").cast("string")


def join_annotations(docs_df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join ``docs_df`` to ``annotations_df``, which must have at most one row per ``DOC_KEY``."""
    join_keys = _temp_key_names()
    annotation_cols = [name for name in annotations_df.columns if name not in DOC_KEY]
    annotations_df = annotations_df.withColumnsRenamed(dict(zip(DOC_KEY, join_keys)))
    return (
        docs_df.drop(*annotation_cols)
        .withColumns(_key(join_keys))
        .join(annotations_df, join_keys, "left")
        .drop(*join_keys)
    )


def join_annotation_lists(
    docs_df: DataFrame, annotations_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with a sorted array of each document's annotations, empty if it has none."""
    return join_annotations(docs_df, listed(annotations_df, output_col)).withColumn(
        output_col, coalesce(output_col, array())
    )


def listed(annotations_df: DataFrame, output_col: str) -> DataFrame:
    """Collect distinct annotations into a sorted array per ``DOC_KEY``. Its size must be bounded by document length."""
    annotation = struct(
        *(column for column in annotations_df.columns if column not in DOC_KEY)
    )
    return annotations_df.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(annotation)).alias(output_col)
    )


def select_one_per_key(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``DOC_KEY`` is in ``selected_df``, deduplicated by that key."""
    join_keys = _temp_key_names()
    matched_df = docs_df.withColumns(_key(join_keys)).join(
        selected_df.select(*DOC_KEY).toDF(*join_keys), join_keys, "left_semi"
    )
    return matched_df.dropDuplicates(join_keys).drop(*join_keys)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``DOC_KEY`` is not in ``excluded_df``."""
    join_keys = _temp_key_names()
    return (
        docs_df.withColumns(_key(join_keys))
        .join(excluded_df.select(*DOC_KEY).toDF(*join_keys), join_keys, "left_anti")
        .drop(*join_keys)
    )


def merge_overlaps(spans_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each document."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans_df.withColumn("_opens", col("start") > prev_max_end)
        .withColumn("_island", count_if("_opens").over(window))
        .groupBy(*DOC_KEY, "_island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("_island")
    )


def with_increasing_ids(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Sort globally by ``order_by`` and add monotonically increasing ids, with gaps between partitions.

    ``order_by`` must uniquely identify each row so that a retried task assigns the same ids.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def assign_row_numbers(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Number rows from 0 by ``order_by``, which must be unique. Return the materialized DataFrame and row count."""
    sorted_df = materialize(with_increasing_ids(df, output_col, *order_by), "sorted")
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    partition_offset = from_json(lit(json.dumps(offsets)), "array<long>")[partition_id]
    return (
        sorted_df.withColumn(
            output_col, partition_offset + col(output_col) % 2**_ROW_BITS
        ),
        offsets[-1],
    )


def stratified_sample(
    df: DataFrame, class_col: str, limit: int
) -> tuple[DataFrame, dict]:
    """Return up to ``limit`` distinct rows per non-null class in ``class_col``, and each class's total row count.

    Rows with the lowest content hashes are selected, so the sample is independent of input order. Large classes are
    first downsampled to slightly above the limit, and only the remaining rows' hashes are collected to the driver.
    """

    def lookup_by_class(values: dict) -> Column:
        return coalesce(
            *(when(col(class_col) == label, value) for label, value in values.items()),
            lit(None),
        )

    normalized_hash = shiftrightunsigned(xxhash64(*df.columns), 11) / 2**53
    class_stats = (
        df.dropna(subset=class_col)
        .groupBy(class_col)
        .agg(count("*"), approx_count_distinct(normalized_hash))
        .take(MAX_CLASSES + 1)
    )
    if len(class_stats) > MAX_CLASSES:
        raise ValueError(f"Column {class_col} has more than {MAX_CLASSES} classes")
    class_sizes = {label: size for label, size, _ in class_stats}
    fractions = {
        label: (1.25 * limit + 100) / distinct_count
        for label, _, distinct_count in class_stats
    }
    candidates_df = materialize(
        df.where(normalized_hash < lookup_by_class(fractions)).distinct(), "sample"
    )
    hashes_pdf = (
        candidates_df.select(class_col, normalized_hash.alias("draw"))
        .toArrow()
        .to_pandas()
    )
    cutoffs = {
        label: float(hashes.nsmallest(limit).max())
        for label, hashes in hashes_pdf.groupby(class_col)["draw"]
    }
    return candidates_df.where(normalized_hash <= lookup_by_class(cutoffs)), class_sizes


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _key(names: list[str]) -> dict[str, Column]:
    return dict(
        zip(
            names,
            [
                coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
                xxhash64(text_column()),
            ],
        )
    )


def _temp_key_names() -> list[str]:
    return [f"{name}_{uuid.uuid4().hex}" for name in DOC_KEY]
