"""Finding personal data by rules, and beyond them by bootstrapping from the words around it. Built-in functions only.

What the rules find are the seeds. The words next to each seed and to each other identifier-like string are patterns,
and patterns and distinct strings form a graph. A pattern is trusted for a kind if most of its strings are of that
kind. The other strings of trusted patterns are discovered as that kind, and vouch for further patterns in turn.

Each pair of pattern and string counts once, so copied documents add no evidence.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
)

from zonetrail.llm.corpus import text_column
from zonetrail.llm.spans import CANDIDATE, Rule, find_mentions, with_spans
from zonetrail.operators.rows import greatest_per_group, skew_join, union_all
from zonetrail.sinks.scratch import materialize, materialize_with_count

MIN_CONFIDENCE = 0.7

_DIGITS = "regexp_replace(value, '[^0-9]', '')"

# The look-behinds and possessive quantifiers change no match. They keep long runs from taking quadratic time or
# overflowing the stack.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), x -> try_cast(x AS int) <= 255)",
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) BETWEEN 12 AND 19 AND luhn_check({_DIGITS})",
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({_DIGITS}) BETWEEN 9 AND 15",
        hint="+",
    ),
)

_SPELLED_AT = r"[\[(]at[\])]"
_SPELLED_ADDRESS = (
    rf"[\w.%+-]{{1,64}}+ ?{_SPELLED_AT} ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
_DIGIT_GROUPS = r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,30}+(?![\w@])"
_CODE_OR_HANDLE = r"(?=[\w.%+:-]{0,64}[0-9@])@?\w++(?:[.%+@:-]{1,2}\w++)*+"
_IDENTIFIER = Rule(
    CANDIDATE,
    rf"(?<![\p{{L}}\w])(?:{_SPELLED_ADDRESS}|{_DIGIT_GROUPS}|{_CODE_OR_HANDLE})",
    "length(value) >= 6",
)
# A string of no known kind speaks less against a pattern than one of another kind: it may be a find.
_UNKNOWN_WEIGHT = 0.25
_PRIOR_DOUBTS = 2
_DECAY = 0.95


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    generations: int | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """``docs`` with the ``spans`` of e-mail and IP addresses, card and phone numbers; ``spans.redact`` masks them.

    Every match of ``RULES`` is a span. Learned spans are all other mentions of seeds and discoveries. ``seeds``
    may list further known identifiers with ``value`` and ``kind``, also of new kinds. The search goes on until no new
    identifier appears, or for as many ``generations`` as the caller names. Confidence decays with each step and a
    pattern needs ``min_confidence``, which keeps the kinds from drifting. If kinds tie, the one that sorts last wins.
    Null and empty texts have no spans.

    Long texts are searched whole. Repeated rows get the same spans, null ids count like any other, a given column
    ``spans`` is replaced, and an empty table stays empty.
    """
    searched = docs.filter(text_column().rlike(f"[0-9@]|{_SPELLED_AT}"))
    mentions = materialize(find_mentions(searched, [*RULES, _IDENTIFIER]), "mentions")
    is_candidate = col("kind") == CANDIDATE
    known = mentions.filter(~is_candidate).select("value", "kind")
    if seeds is not None:
        known = union_all(known, seeds.select("value", "kind").dropna())
    known = known.groupBy("value").agg(
        F.max("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    identifiers = union_all(
        known, _bootstrap(_graph(mentions, known), generations, min_confidence)
    )
    return with_spans(
        docs,
        mentions,
        skew_join(mentions.filter(is_candidate).drop("kind"), identifiers, "value"),
    )


def _graph(mentions: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct pairs of ``pattern`` and ``value``, with the ``seed_kind`` of a value that is a seed."""
    # A context ends at a line break and at another identifier.
    before = regexp_replace("before", r"(?s)^.*(?:\n|[0-9@]\S*)", "")
    after = regexp_replace("after", r"(?s)(?:\n|\S*[0-9@]).*", "")
    left, right = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0) for side in (before, after)
    )
    edges = (
        mentions.select("value", reverse(left).alias("l"), right.alias("r"))
        .selectExpr(
            "value",
            "get(l, 1) AS second_last",
            "get(l, 0) AS last",
            "get(r, 0) AS next",
        )
        .selectExpr(
            "value",
            "explode(array(last || ' _', second_last || ' ' || last || ' _', last || ' _ ' || next))",
        )
        .toDF("value", "pattern")
        .dropna()
        .distinct()
    )
    kinds = known.selectExpr("value", "kind AS seed_kind")
    return materialize(skew_join(edges, kinds, "value", how="left"), "pattern-graph")


def _bootstrap(
    graph: DataFrame, generations: int | None, min_confidence: float
) -> DataFrame:
    """The ``value``, ``kind`` and ``confidence`` of the strings that are no seeds but follow trusted patterns."""
    open_edges = graph.filter("seed_kind IS NULL")
    discovered = graph.selectExpr(
        "value", "seed_kind AS kind", "0d AS confidence"
    ).limit(0)
    count = 0
    seen = discovered.select("value")
    for _ in itertools.islice(itertools.count(), generations):
        beliefs = skew_join(graph, discovered, "value", how="left").selectExpr(
            "pattern",
            "coalesce(seed_kind, kind) AS kind",
            "nvl2(seed_kind, 1d, confidence) AS confidence",
        )
        trusted = _pattern_confidences(beliefs).filter(
            col("confidence") >= min_confidence
        )
        # A string is of a kind unless all its patterns for that kind err.
        confidence = expr(
            f"round({_DECAY}d * (1 - exp(sum(ln(1 - confidence)))), 6) AS confidence"
        )
        votes = (
            skew_join(open_edges, trusted, "pattern")
            .groupBy("value", "kind")
            .agg(confidence)
        )
        discovered = materialize(
            greatest_per_group(votes, ["value"], ["confidence", "kind"]), "finds"
        )
        # A find can be withdrawn and come back. Only those never seen count as new, so the search always ends.
        before = count
        seen, count = materialize_with_count(
            union_all(seen, discovered.select("value")).distinct(), "seen"
        )
        if count == before:
            break
    return discovered


def _pattern_confidences(beliefs: DataFrame) -> DataFrame:
    """Each ``pattern`` with the ``kind`` of most of its strings and the ``confidence`` that the next has it too."""
    weight = expr(f"sum(nvl2(kind, 1d, {_UNKNOWN_WEIGHT}d)) AS weight")
    return (
        beliefs.groupBy("pattern", "kind")
        .agg(expr("round(sum(confidence), 6) AS support"), weight)
        .groupBy("pattern")
        .agg(expr("max(struct(support, kind)) AS best"), expr("sum(weight) AS weight"))
        .selectExpr(
            "pattern",
            "best.kind",
            f"best.support / (weight + {_PRIOR_DOUBTS}) AS confidence",
        )
    )
