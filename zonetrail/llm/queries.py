"""Queries that run each operator on a full table with production settings and return a compact report.

The data directory contains ``documents``, ``embeddings``, ``benchmark`` and ``labels``, each as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from zonetrail.llm import credentials, personal_data
from zonetrail.llm.decontamination import find_contamination
from zonetrail.llm.inner_products import quantize, top_inner_products
from zonetrail.llm.language import fit_language_model, identify_languages
from zonetrail.llm.lines import remove_repeated_lines
from zonetrail.llm.simhash import near_duplicate_groups
from zonetrail.llm.spans import Rule
from zonetrail.llm.substrings import remove_repeated_passages
from zonetrail.llm.tokenization import encode_and_verify
from zonetrail.llm.toxicity import fit_toxicity, score_toxicity
from zonetrail.llm.vocabulary import read_vocabulary


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "component_size",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), read_vocabulary()
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words removed as repeated passages per document, and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, along with the removed runs."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed", "removed_runs")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = fit_language_model(docs.filter("NOT held_out"), read_vocabulary())
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th id, return the top 10 other embeddings by inner product, quantized in steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 1024)
    )
    return top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all personal data spans per document, with counts and a digest of the rule matches."""
    return _build_span_report(
        personal_data.find_personal_data(read_table(spark, data_dir, "documents")),
        personal_data.RULES,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of the rule matches."""
    return _build_span_report(
        credentials.find_secrets(read_table(spark, data_dir, "documents")),
        credentials.RULES,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words per document that match benchmark items, and a digest of the matched item ids."""
    annotated = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = expr(
        "sort_array(array_distinct(CAST(flatten(leaks.item_ids) AS array<string>)))"
    )
    return annotated.select(
        "doc_id",
        "n_words",
        expr(
            "aggregate(leaks, 0L, (total, leak) -> total + leak.end - leak.start) AS n_hit"
        ),
        size(item_ids).cast("long").alias("n_items"),
        _sha256(array_join(item_ids, ",")).alias("items_sha256"),
        expr("size(leaks) > 0 AS contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are held out from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)


def _build_span_report(annotated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report spans as ``kind:start:end``, sorted by start and rule order. Learned kinds get a ``likely_`` prefix."""
    kinds = [rule.kind for rule in rules]
    rule_spans = F.filter("spans", lambda span: ~span["learned"])

    def format_spans(spans: Column) -> Column:
        def build_sort_entry(span: Column) -> Column:
            kind = concat(when(span["learned"], "likely_").otherwise(""), span["kind"])
            label = concat_ws(":", kind, span["start"], span["end"]).alias("label")
            return struct(
                span["start"], array_position(lit(kinds), span["kind"]), label
            )

        return array_join(sort_array(transform(spans, build_sort_entry))["label"], ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return annotated.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        _sha256(format_spans(rule_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_learned"),
    )
