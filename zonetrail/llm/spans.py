"""Finding and masking spans of text with built-in functions only. Offsets count code points; ends are exclusive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from zonetrail.llm.corpus import (
    DOC_KEY,
    join_annotation_lists,
    with_doc_key,
    text_column,
)
from zonetrail.operators.rows import compute_once, union_all

CANDIDATE = "candidate"
CONTEXT_CHARACTERS = 64


@dataclass(frozen=True)
class Rule:
    """The leftmost, non-overlapping matches of a Java ``pattern`` whose ``value`` meets the SQL condition ``valid``.

    Every match contains ``hint``, so texts without it are not searched.
    """

    kind: str
    pattern: str
    valid: str = "true"
    hint: str = ""


def find_mentions(
    docs: DataFrame, rules: Sequence[Rule], context: int = CONTEXT_CHARACTERS
) -> DataFrame:
    """Each match's ``DOC``, ``kind``, ``start``, ``end`` and ``value``, with some text ``before`` and ``after`` it.

    Rules are applied independently, but matches of kind ``CANDIDATE`` that overlap another match are left out. Each
    row is handled by itself, so nothing is shuffled and a repeated row repeats its matches.
    """
    found = (
        with_doc_key(docs)
        .withColumns({f"_values{at}": _values(rule) for at, rule in enumerate(rules)})
        .withColumns(
            {f"_gaps{at}": _split_on_matches(at, rule) for at, rule in enumerate(rules)}
        )
        .withColumn(
            "m",
            sort_array(
                concat(
                    *(
                        _extract_matches(at, rule, context)
                        for at, rule in enumerate(rules)
                    )
                )
            ),
        )
    )

    def of_certain(field: str) -> Column:
        offsets = transform(
            "m", lambda match: when(match["kind"] != CANDIDATE, match[field])
        )
        return when(
            exists("m", lambda match: match["kind"] != CANDIDATE), offsets
        ).otherwise(array())

    previous_end = _prefix_scan(of_certain("end"), greatest).alias("previous_end")
    next_start = reverse(_prefix_scan(reverse(of_certain("start")), least)).alias(
        "next_start"
    )
    return (
        found.select(*DOC_KEY, inline(arrays_zip("m", previous_end, next_start)))
        .filter(
            (col("m.kind") != CANDIDATE)
            | expr("(previous_end > m.start OR next_start < m.end) IS NOT TRUE")
        )
        .select(
            *DOC_KEY, "m.kind", "m.start", "m.end", "m.value", "m.before", "m.after"
        )
    )


def with_spans(docs: DataFrame, mentions: DataFrame, learned: DataFrame) -> DataFrame:
    """``docs`` with the sorted list ``spans`` of ``start``, ``end``, ``kind``, ``learned`` and ``confidence``.

    It holds the ``mentions`` that are no candidates, with confidence 1, and the ``learned`` ones.
    """
    certain = mentions.filter(col("kind") != CANDIDATE).selectExpr(
        "*", "false AS learned", "1d AS confidence"
    )
    spans = union_all(certain, learned.withColumn("learned", lit(True)))
    return join_annotation_lists(
        docs,
        spans.select(*DOC_KEY, "start", "end", "kind", "learned", "confidence"),
        "spans",
    )


def redact(marked: DataFrame) -> DataFrame:
    """Replace each of a row's sorted ``spans`` in its ``text`` by the kind in brackets. A null text stays null.

    A span that starts inside an earlier one shares its mark.
    """
    # With starts and ends sorted apart, the gaps from each end to the next start are all that no span covers.
    gaps = expr(
        "arrays_zip(array(0) || sort_array(spans.end), spans.start || array(length(text)), spans.kind)"
    )
    gaps = F.filter(
        gaps.cast("array<struct<since int, until int, kind string>>"),
        lambda gap: gap.since <= gap.until,
    )
    layout = struct(
        split("text", "").alias("letters"),
        when(col("text").isNotNull(), gaps).alias("gaps"),
    )

    def kept_and_mark(gap: Column) -> Column:
        kept = F.slice("text.letters", gap.since + 1, gap.until - gap.since)
        return concat_ws("", kept, concat(lit("["), gap.kind, lit("]")))

    laid_out = compute_once(marked, "text", layout)
    return laid_out.withColumn(
        "text", array_join(transform("text.gaps", kept_and_mark), "")
    )


def _values(rule: Rule) -> Column:
    return when(
        text_column().contains(rule.hint),
        regexp_extract_all("text", lit(rule.pattern), 0),
    )


def _split_on_matches(at: int, rule: Rule) -> Column:
    return when(size(f"_values{at}") > 0, split("text", rule.pattern))


def _extract_matches(at: int, rule: Rule, context: int) -> Column:
    """A rule's valid matches. The gaps give their offsets and contexts without searching a long text once for each."""
    values = col(f"_values{at}")
    gaps = col(f"_gaps{at}")
    advances = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
    matches = arrays_zip(
        values.alias("value"),
        expr(f"transform(_values{at}, value -> {rule.valid})").alias("valid"),
        _prefix_scan(advances, add).alias("end"),
        gaps.alias("before"),
        F.slice(gaps, 2, size(values)).alias("after"),
    )

    def mention(match: Column) -> Column:
        return struct(
            (match["end"] - length(match["value"])).alias("start"),
            match["end"].alias("end"),
            lit(rule.kind).alias("kind"),
            match["value"].alias("value"),
            right(match["before"], lit(context)).alias("before"),
            left(match["after"], lit(context)).alias("after"),
        )

    mentions = transform(F.filter(matches, lambda match: match["valid"]), mention)
    return when(size(values) > 0, mentions).otherwise(array())


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Each number of a list combined with all before it. A pass doubles the reach, so n numbers take n log n steps."""

    def extend(totals: Column, reach: Column) -> Column:
        return transform(
            totals,
            lambda own, at: when(at < reach, own).otherwise(
                combine(totals[at - reach], own)
            ),
        )

    passes = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))
    return aggregate(
        transform(passes, lambda number: F.pow(2, number).cast("int")), numbers, extend
    )
