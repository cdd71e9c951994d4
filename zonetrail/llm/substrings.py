"""Remove repeated passages using a compacted de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a walk in a shared
graph and a repeated passage is a path whose edges all occur more than once.

1. Group consecutive edges with the same minimizer (their lowest-hash word n-gram) into a **segment**, or stretch.
   All occurrences of an edge have the same minimizer, so segments with a unique minimizer are filtered out early.
2. A duplicated segment is already a path of repeated edges. Where distinct segments share a minimizer the graph
   branches, so split one occurrence of each into single edges.
3. Join on the nodes to find where one repeated segment is always followed by another. The remaining endpoints
   delimit nonbranching paths, and each occurrence of a path becomes one span of its source document.
4. Re-read and compare the words in those spans. On a hash collision, retry with another seed.

Occurrences are counted by partial aggregation and are only collected into lists per document.
"""

from hashlib import blake2b
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lead,
    lit,
    md5,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from zonetrail.llm.batches import flat_map_texts, sliced_udf, values_of
from zonetrail.llm.corpus import (
    DOC_KEY,
    join_annotation_lists,
    with_doc_key,
    listed,
    merge_overlaps,
    short_lived_shuffles,
    text_column,
)
from zonetrail.operators.rows import skew_join, union_all
from zonetrail.sinks.parquet import overwrite
from zonetrail.sinks.scratch import materialize, new_scratch_path, scratch_scope

WINDOW_WORDS = 35

_HASH_SEEDS = range(3)
_SEGMENT_KEY = ["minimizer", "source", "target", "edges"]
_SEGMENT_SCHEMA = "minimizer long, source long, target long, edges int, start int"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first,
    repeats within a document and those in duplicate rows. Each word is removed with its trailing whitespace; the rest
    of ``text`` is unchanged. Adds ``n_words`` (the input word count), ``n_removed`` and ``removed_spans``, which holds
    word ranges ``[start, end)``. Null text stays null and, like empty text, has zero words.

    Long texts are not truncated, and null ids are treated like any other id. Existing columns with the same names are
    overwritten, and empty input produces empty output.
    """
    annotated_docs = join_annotation_lists(
        docs, find_repeated_spans(docs, window), "removed_spans"
    )
    remove_spans_udf = sliced_udf(_remove_spans, "struct<text: binary, n_words: long>")
    spans = col("removed_spans")
    return annotated_docs.withColumn(
        "text",
        remove_spans_udf(text_column().cast("binary"), spans["start"], spans["end"]),
    ).withColumns(
        {
            "text": col("text")["text"].cast("string"),
            "n_words": col("text")["n_words"],
            "n_removed": expr(
                "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        }
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return verified, disjoint word spans ``[start, end)`` of repeated windows for each ``DOC_KEY``."""
    if window < 2:
        raise ValueError("An edge needs a window of at least two words")
    spark = docs.sparkSession
    texts = with_doc_key(docs)
    for seed in _HASH_SEEDS:
        scratch_path = new_scratch_path(spark, "path-spans")
        with short_lived_shuffles(spark):
            with scratch_scope(spark):
                spans = overwrite(
                    _path_spans(
                        _extract_segments(texts, _SegmentExtractor(window, seed)),
                        window,
                    ),
                    scratch_path,
                )
            if _verify_path_passages(texts, spans):
                return merge_overlaps(spans.drop("path"))
    raise ArithmeticError("The hashes of different passages collided with every seed")


class _SegmentExtractor:
    """Extract the graph segments of a text as column arrays."""

    def __init__(self, window: int, seed: int):
        self._window, self._seed = window, seed
        # A minimizer of at least two words ensures that a segment's source and target nodes cover all its words.
        self._minimizer_words = max(2, window // 3)
        self._weights = np.random.default_rng(seed).integers(2**63, size=window) | 1

    def stretches(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Split the text's edges into segments wherever the minimizer changes."""
        nodes, minimizers, positions = self._walk(text)
        starts = np.flatnonzero(np.diff(positions, prepend=-1))
        edge_counts = np.diff(starts, append=len(positions))
        return (
            minimizers[starts],
            nodes[starts],
            nodes[starts + edge_counts],
            edge_counts,
            starts,
        )

    def single_edges(
        self, text: bytes, segment_starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the individual edges of the segments that start at the given word offsets."""
        nodes, minimizers, positions = self._walk(text)
        starts = np.flatnonzero(
            np.isin(positions, positions[segment_starts], kind="table")
        )
        return (
            minimizers[starts],
            nodes[starts],
            nodes[starts + 1],
            np.ones_like(starts),
            starts,
        )

    def _walk(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node hashes, and the hash and position of each edge's leftmost minimizer."""
        word_hashes = _word_hashes(text, self._seed)
        if len(word_hashes) < self._window:
            return (word_hashes[:0],) * 3
        ngram_hashes = np.correlate(word_hashes, self._weights[: self._minimizer_words])
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes))
        width = 1
        target_width = self._window - self._minimizer_words + 1
        while step := min(width, target_width - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = rolling_min & (2**32 - 1)
        return (
            np.correlate(word_hashes, self._weights[1:]),
            ngram_hashes[positions],
            positions,
        )


def _extract_segments(texts: DataFrame, extractor: _SegmentExtractor) -> DataFrame:
    """Return segment and single-edge occurrences such that every repeated edge is covered by a repeated one."""
    segments = materialize(
        flat_map_texts(texts, DOC_KEY, extractor.stretches, _SEGMENT_SCHEMA),
        "stretches",
    )
    shared_minimizers = (
        segments.groupBy("minimizer").count().filter("count > 1").select("minimizer")
    )
    segments = materialize(
        skew_join(segments, shared_minimizers, "minimizer", how="left_semi"),
        "shared-stretches",
    )

    first_occurrence = F.min(struct(*DOC_KEY, "start")).alias("first")
    variants = materialize(
        segments.groupBy(*_SEGMENT_KEY).agg(
            count("*").alias("count"), first_occurrence
        ),
        "variants",
    )
    branching_minimizers = (
        variants.groupBy("minimizer")
        .agg(expr("count(*) > 1 AND min(count) = 1 AS open"))
        .filter("open")
    )
    representatives = skew_join(
        variants, branching_minimizers, "minimizer", how="left_semi"
    ).select("first.*")
    source_docs = texts.join(
        materialize(listed(representatives, "stretches"), "witnesses"), DOC_KEY
    )
    source_docs = source_docs.withColumn("starts", col("stretches.start"))
    edges = materialize(
        flat_map_texts(
            source_docs, DOC_KEY, extractor.single_edges, _SEGMENT_SCHEMA, "starts"
        ),
        "edges",
    )
    return union_all(
        segments.withColumn("whole", lit(True)), edges.withColumn("whole", lit(False))
    )


def _path_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Return a word span for each occurrence of a maximal nonbranching ``path`` of repeated segments."""
    key_cols = ["whole", *_SEGMENT_KEY]
    # Checksum each segment's entry and exit positions. A node is nonbranching if they match for its adjacent segments.
    entry_checksum, exit_checksum = (
        try_sum(shiftright(xxhash64(*DOC_KEY, expr(offset_expr)), 24))
        for offset_expr in ("start", "start + edges")
    )
    segment_stats = pieces.groupBy(*key_cols).agg(
        count("*").alias("count"),
        entry_checksum.alias("entered"),
        exit_checksum.alias("left"),
    )
    repeated_segments = materialize(
        segment_stats.filter("count > 1"), "repeated-pieces"
    )
    predecessors = repeated_segments.selectExpr(
        "whole", "count", "target AS source", "left AS entered", "true AS continues"
    )
    successors = repeated_segments.selectExpr(
        "whole", "count", "source AS target", "entered AS left", "true AS is_continued"
    )
    endpoints = (
        repeated_segments.join(
            predecessors, ["whole", "count", "source", "entered"], "left"
        )
        .join(successors, ["whole", "count", "target", "left"], "left")
        .selectExpr(
            *key_cols, "continues IS NULL AS opens", "is_continued IS NULL AS closes"
        )
        .filter("opens OR closes")
    )

    # A path is contiguous in each source document, so the next endpoint after its opening segment closes it.
    end = col("start") + col("edges") + (window - 1)
    next_end = lead(end).over(Window.partitionBy(*DOC_KEY, "whole").orderBy("start"))
    return (
        skew_join(pieces, endpoints, *key_cols)
        .select(
            *DOC_KEY,
            "whole",
            "start",
            "edges",
            "opens",
            "closes",
            md5(concat_ws(",", *key_cols)).alias("path"),
        )
        .repartition(*DOC_KEY)
        .distinct()
        .withColumn("end", when(col("closes"), end).otherwise(coalesce(next_end, end)))
        .filter("opens")
        .select(*DOC_KEY, "start", "end", "path")
    )


def _verify_path_passages(texts: DataFrame, spans: DataFrame) -> bool:
    span_cols = {name: col("spans")[name] for name in ("start", "end", "path")}
    source_docs = texts.join(
        materialize(listed(spans, "spans"), "span-lists"), DOC_KEY
    ).withColumns(span_cols)
    passage_digests = flat_map_texts(
        source_docs, [], _hash_passages, "path string, digest binary", *span_cols
    ).distinct()
    return passage_digests.groupBy("path").count().filter("count > 1").count() == 0


def _hash_passages(
    text: bytes, starts: np.ndarray, ends: np.ndarray, paths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words = text.split()
    digests = [
        blake2b(b" ".join(words[start:end]), digest_size=16).digest()
        for start, end in zip(starts, ends)
    ]
    return paths, np.array(digests, object)


def _word_hashes(text: bytes, seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.split(), repeat(seed)), np.uint64
    ).view(np.int64)


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    cleaned_texts, word_counts = [], []
    for text, span_starts, span_ends in zip(*map(values_of, (texts, starts, ends))):
        data = np.frombuffer(b" " + (text or b""), np.uint8)
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        offsets = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(data) - 1
        )
        retained_ranges = zip([0, *offsets[span_ends]], [*offsets[span_starts], None])
        cleaned_texts.append(
            text and b"".join(text[start:stop] for start, stop in retained_ranges)
        )
        word_counts.append(len(offsets) - 1)
    return pa.StructArray.from_arrays(
        [pa.array(cleaned_texts, pa.binary()), pa.array(word_counts, pa.int64())],
        ["text", "n_words"],
    )
