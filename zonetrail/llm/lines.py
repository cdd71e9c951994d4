"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence.

A repeated run cannot contain a unique line, so the input sequences are the segments between unique lines. Identical
segments, which are very common in duplicate documents and boilerplate, are added to the suffix array only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    dense_rank,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    split,
    struct,
    when,
)

from zonetrail.llm.corpus import (
    DOC_KEY,
    join_annotation_lists,
    with_doc_key,
    text_column,
    with_increasing_ids,
)
from zonetrail.llm.suffix_array import (
    BLOCK_ROWS,
    find_longest_previous_matches,
    build_suffix_array,
)
from zonetrail.operators.rows import compute_once, skew_join, union_all
from zonetrail.sinks.scratch import materialize

MIN_LINES = 1
MIN_CHARACTERS = 1

_RUN_LINES_SQL = "slice(text, run.start + 1, run.end - run.start)"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_characters: int = MIN_CHARACTERS
) -> DataFrame:
    """Remove each run of lines that also starts earlier in ``docs``, ordered by ``doc_id`` and line number.

    Lines are split on line feeds and compared exactly. A run is removed only if it has at least ``min_lines`` lines
    and ``min_characters`` non-whitespace characters. The defaults remove all repeats except blank lines that are not
    part of a longer repeat. Adds ``n_lines`` (the input line count), ``n_removed`` and ``removed_runs`` (maximal,
    possibly overlapping line ranges ``[start, end)``). If all lines are removed, ``text`` becomes empty. Empty text
    counts as one blank line; null text stays null and has no lines. Rows with the same id and text are treated as one
    document, not as duplicates of each other.

    Long texts are not truncated. Null ids sort last, and ties on id are broken by text hash. Existing columns with the
    output names are overwritten, and empty input produces empty output.
    """
    char_count_sql = (
        rf"length(regexp_replace(array_join({_RUN_LINES_SQL}, ''), '\\s', ''))"
    )
    meets_min_size_sql = (
        f"run.end - run.start >= {min_lines} AND {char_count_sql} >= {min_characters}"
    )
    removed_sql = (
        "flatten(transform(removed_runs, run -> sequence(run.start, run.end - 1)))"
    )
    retained_sql = f"transform(array_except(transform(text, (line, number) -> number), {removed_sql}), number -> text[number])"
    annotated = join_annotation_lists(docs, find_repeated_runs(docs), "removed_runs")
    # The text column temporarily holds an array of lines until they are joined back together.
    annotated = compute_once(annotated, "text", split(text_column(), "\n"))
    annotated = compute_once(
        annotated,
        "removed_runs",
        expr(f"filter(removed_runs, run -> {meets_min_size_sql})"),
    )
    line_count = coalesce(array_size("text"), lit(0)).cast("long")
    deduplicated = compute_once(
        annotated.withColumn("n_lines", line_count), "text", expr(retained_sql)
    )
    return deduplicated.withColumns(
        {"n_removed": col("n_lines") - line_count, "text": array_join("text", "\n")}
    )


def find_repeated_runs(docs: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return the maximal line runs ``[start, end)`` per ``DOC_KEY`` that also start earlier in the corpus."""
    segments = materialize(_find_duplicate_segments(docs), "line-stretches")
    location = struct(*DOC_KEY, "start")
    first_occurrences = segments.groupBy("content").agg(
        F.min(location).alias("original")
    )
    segments = skew_join(segments, first_occurrences, "content").select(
        *DOC_KEY,
        "start",
        expr("start + size(ids) AS end"),
        when(location == col("original"), col("ids")).alias("ids"),
    )
    # Sort in corpus order so positions identify the earlier occurrence. A later duplicate of a segment stays one row.
    ordered_rows = materialize(
        segments.repartitionByRange(*DOC_KEY, "start")
        .sortWithinPartitions(*DOC_KEY, "start")
        .select(
            *DOC_KEY, "start", "end", posexplode_outer("ids").alias("offset", "symbol")
        )
        .selectExpr(
            *DOC_KEY,
            "start + coalesce(offset, 0) AS start",
            "end",
            "end - start AS length",
            "symbol",
        )
        .withColumn("position", monotonically_increasing_id()),
        "line-ids",
    )
    symbols = ordered_rows.filter("symbol IS NOT NULL")
    suffixes, suffix_count = build_suffix_array(
        symbols.selectExpr("position", "symbol", "end - start AS remaining", "length")
    )
    matches = symbols.join(
        find_longest_previous_matches(suffixes, suffix_count, block_rows), "position"
    )
    runs = union_all(
        matches.selectExpr(*DOC_KEY, "start", "int(start + shared) AS end"),
        ordered_rows.filter("symbol IS NULL").select(*DOC_KEY, "start", "end"),
    )
    previous_end = lag("end", default=0).over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    return runs.withColumn("reach", previous_end).filter("end > reach").drop("reach")


def _find_duplicate_segments(docs: DataFrame) -> DataFrame:
    """Return the maximal segments of non-unique lines, with their line ``ids`` and a digest of those ids."""
    lines = with_doc_key(docs).select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = materialize(
        lines.selectExpr(*DOC_KEY, "number", f"{_digest_sql('line')} AS digest"),
        "lines",
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter("count > 1").select("digest")
    )
    line_rank = dense_rank().over(Window.partitionBy(*DOC_KEY).orderBy("number"))
    return (
        skew_join(
            lines, with_increasing_ids(duplicate_digests, "id", "digest"), "digest"
        )
        .withColumn("stretch", col("number") - line_rank)
        .groupBy(*DOC_KEY, "stretch")
        .agg(
            F.min("number").alias("start"),
            expr("sort_array(collect_set(struct(number, id))).id AS ids"),
        )
        .selectExpr(
            *DOC_KEY, "start", "ids", f"{_digest_sql('string(ids)')} AS content"
        )
    )


def _digest_sql(text_sql: str) -> str:
    """Return SQL for a 128-bit digest. A 64-bit hash would produce collisions across a trillion lines."""
    return f"unhex(left(sha2({text_sql}, 256), 32))"
