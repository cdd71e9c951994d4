"""Test PII detection rules against reference regexes, and pattern bootstrapping on synthetic contexts.

All addresses and numbers are made up for these tests.
"""

import random
import re
from hashlib import sha256

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    read_document_texts,
    with_colliding_columns,
)
from zonetrail.llm.personal_data import find_personal_data
from zonetrail.llm.queries import personal_data_spans
from zonetrail.llm.spans import redact


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text) -> list[tuple]:
    rules = REFERENCE_RULES.items() if re.search("[0-9@]", text or "") else []
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def learned_values(rows) -> set[tuple]:
    return {
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.spans
        if span.learned
    }


def test_query_matches_reference_regexes(spark, small_dir):
    texts = dict(read_document_texts(small_dir))
    rows = personal_data_spans(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            sha256(serialized.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_RULES
        )


def test_edge_case_rows_and_fuzzed_identifiers(spark):
    rng = random.Random(0)
    fragments = [
        *"@.- +(😀\n",
        "a@b.c",
        "_d",
        "1.2",
        "256",
        "0000000000007",
        "4111 1111 1111 1111",
    ]
    fuzzed_rows = [(100 + i, "".join(rng.choices(fragments, k=25))) for i in range(600)]
    long_rows = [
        (20, "1 " * 100_000),
        (21, "a@b" + ".c" * 100_000),
        (22, "10.0.0.1, " * 20_000),
    ]
    docs = with_colliding_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *fuzzed_rows, *fuzzed_rows[:50], *long_rows]
        ),
        "spans",
    )
    rows = collect_and_check_columns(find_personal_data(docs))
    assert len(rows) == docs.count()
    for row in rows:
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if not span["learned"]
        ]
        assert sorted(rule_spans) == sorted(reference_spans(row["text"]))


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    docs = make_documents_df(
        spark,
        [
            *(
                f"Please call me at +1 202 555 01{number:02} today."
                for number in range(30)
            ),
            *(f"Just call me at {number} tonight." for number in local_numbers),
            *(
                f"Our hotline: {number}"
                for number in [*local_numbers, "(030) 5550 199"]
            ),
            "The invoice 20240117 is due, and version 3.11.4 is out.",
            *["We met in +1 202 555 0100"] * 50,
            "We met in 1998-2001",
        ],
    )
    first_generation = {("phone", number) for number in local_numbers}
    assert (
        learned_values(find_personal_data(docs, generations=1).collect())
        == first_generation
    )
    assert learned_values(find_personal_data(docs).collect()) == first_generation | {
        ("phone", "(030) 5550 199")
    }


def test_bootstrapping_follows_pattern_chain_to_convergence(spark):
    context_words = ["call", "dial", "ring", "fax", "text"]
    groups = [[f"+1 202 555 01{number:02}" for number in range(60)]]
    groups += [
        [f"555-{step}{number:03}" for number in range(60)]
        for step in range(len(context_words))
    ]
    texts = [
        f"just {word} {number} now"
        for i, word in enumerate(context_words)
        for number in groups[i] + groups[i + 1]
    ]
    detected = learned_values(
        find_personal_data(make_documents_df(spark, texts)).collect()
    )
    assert detected == {("phone", number) for group in groups[1:] for number in group}


def test_detects_obfuscated_emails_from_learned_context(spark):
    obfuscated = ["ann [at] example [dot] org", "bob(at)example.org", "carol@intranet"]
    addresses = [*obfuscated, *(f"user{number}@example.org" for number in range(10))]
    docs = make_documents_df(
        spark,
        [*(f"Write to {address}." for address in addresses), "install package@latest"],
    )
    assert learned_values(find_personal_data(docs).collect()) == {
        ("email", address) for address in obfuscated
    }


def test_learns_new_pii_kind_from_custom_seeds(spark):
    numbers = [f"X{number}TEST" for number in range(100, 110)]
    seeds_df = spark.createDataFrame(
        zip([*numbers[1:], None]), "value string"
    ).selectExpr("*", "'passport' AS kind")
    rows = find_personal_data(
        make_documents_df(spark, [f"passport no. {number}" for number in numbers]),
        seeds_df,
    ).collect()
    assert learned_values(rows) == {("passport", number) for number in numbers}


def test_redaction(spark):
    texts = [
        "😀 ann@example.org, 10.0.0.1",
        "+1 202 555.10.0.0.1@example.org!",
        "nothing",
        "",
        None,
    ]
    rows = (
        redact(find_personal_data(make_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        "😀 [email], [ip]",
        "[phone]!",
        "nothing",
        "",
        None,
    ]


def test_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
