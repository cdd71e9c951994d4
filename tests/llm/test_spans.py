"""Test mention offsets, contexts and overlaps against plain regular expressions. All texts are synthetic."""

import random
import re

from tests.llm.support import make_documents_df
from tests.support.compare import physical_plan
from zonetrail.llm.spans import CANDIDATE, Rule, find_mentions

RULES = [
    Rule("number", "[0-9]+", "length(value) >= 3"),
    Rule("quote", "<[^>]*>"),
    Rule(CANDIDATE, "[a-z][a-z0-9]*"),
]


def reference_mentions(text: str) -> list[tuple]:
    matches = [
        (rule.kind, *match.span())
        for rule in RULES
        for match in re.finditer(rule.pattern, text)
    ]
    valid_matches = [
        (kind, start, end)
        for kind, start, end in matches
        if kind != "number" or end - start >= 3
    ]
    covered_offsets = {
        offset
        for kind, start, end in valid_matches
        if kind != CANDIDATE
        for offset in range(start, end)
    }
    return [
        (kind, start, end, text[start:end])
        for kind, start, end in valid_matches
        if kind != CANDIDATE or covered_offsets.isdisjoint(range(start, end))
    ]


def test_finds_offsets_and_drops_overlapping_candidates_without_shuffle(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aab111  😀<>>", k=size)) for size in [*range(200), 50_000]
    ]
    texts += [f"<{'a ' * count}> b" for count in range(35)]
    mentions_df = find_mentions(make_documents_df(spark, texts), RULES).select(
        "_id", "kind", "start", "end", "value"
    )
    expected = [
        (doc_id, *mention)
        for doc_id, text in enumerate(texts)
        for mention in reference_mentions(text)
    ]
    assert sorted(map(tuple, mentions_df.collect())) == sorted(expected)
    assert "Exchange" not in physical_plan(mentions_df)


def test_context_is_truncated_at_adjacent_match(spark):
    mentions_df = find_mentions(
        make_documents_df(spark, ["ONE 123, 456 AND TWO"]), RULES, context=3
    )
    assert [(row.before, row.after) for row in mentions_df.sort("start").collect()] == [
        ("NE ", ", "),
        (", ", " AN"),
    ]
