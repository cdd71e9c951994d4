"""Test secret detection rules against reference regexes, and learned formats on held-out credentials.

All credentials are fake, randomly generated for these tests.
"""

import random
import re
import string
from hashlib import sha256
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    read_document_texts,
    with_colliding_columns,
)
from tests.support.compare import get_operator_metrics
from zonetrail.llm.automata import infer_automaton
from zonetrail.llm.credentials import find_secrets
from zonetrail.llm.queries import secret_spans

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def reference_spans(text) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_keys(prefix: str, count: int) -> list[str]:
    rng = random.Random(prefix)
    return [
        prefix + "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(count)
    ]


def test_query_matches_reference_regexes(spark, small_dir):
    texts = dict(read_document_texts(small_dir))
    rows = secret_spans(spark, small_dir).collect()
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


def test_edge_case_rows_and_fuzzed_credentials(spark):
    rng = random.Random(0)
    fragments = [
        *"=: '\"😀",
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "AKIA",
        "TEST1234",
        "0123456789abcdef",
    ]
    fuzzed_rows = [(100 + i, "".join(rng.choices(fragments, k=40))) for i in range(600)]
    long_row = (20, "token=" + "ab" * 100_000)
    docs = with_colliding_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, *fuzzed_rows, *fuzzed_rows[:50], long_row]
        ),
        "spans",
    )
    rows = collect_and_check_columns(find_secrets(docs))
    assert len(rows) == docs.count()
    for row in rows:
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if not span["learned"]
        ]
        assert sorted(rule_spans) == sorted(reference_spans(row["text"]))


def test_state_merging_recovers_generating_automaton():
    rng = random.Random(0)
    automaton = infer_automaton(
        "k" + "ab" * int(rng.expovariate(0.693)) + "z" for _ in range(2_000)
    )
    assert len(automaton.arcs) == 4
    assert automaton.bits("k" + "ab" * 30 + "z") == pytest.approx(31, abs=2)
    assert automaton.bits("kbaz") > 15
    strings = (
        "".join(symbols)
        for size in range(7)
        for symbols in product("kabz", repeat=size)
    )
    assert sum(2 ** -automaton.bits(text) for text in strings) == pytest.approx(
        7 / 8, abs=0.02
    )


def test_learned_formats_detect_unseen_bare_keys_without_false_positives(spark):
    assigned_keys = generate_fake_keys("demo_key_", 120)
    partner_keys = generate_fake_keys("sample-", 120)
    non_secrets = [
        "internationalization",
        "AbstractSingletonFactoryBean",
        "4111111111111111",
        "docs/user-guide/index",
    ]
    bare_tokens = [
        *assigned_keys[100:],
        *partner_keys[100:],
        *non_secrets,
        *generate_fake_keys("", 20),
    ]
    training_keys = assigned_keys[:100] + [
        sha256(bytes(size)).hexdigest() for size in range(400)
    ]
    docs = make_documents_df(
        spark,
        [
            *(f"token = '{key}'" for key in training_keys),
            *(f"see {token} here" for token in bare_tokens),
        ],
    )
    labelled_df = spark.createDataFrame(
        [(key, "partner") for key in [*partner_keys[:100], None]],
        "value string, kind string",
    )
    rows = find_secrets(docs, labelled_df).collect()
    detected = {
        row.text[span.start : span.end]: span.kind
        for row in rows
        for span in row.spans
        if span.learned
    }
    assert detected == dict.fromkeys(assigned_keys[100:], "assign") | dict.fromkeys(
        partner_keys[100:], "partner"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "demo_###",
        "demo_key_#####",
        "demo.v1.######.######",
        "demo=v1=######",
        "demo_long_key_" + "#" * 300,
    ],
    ids=["shortest", "short", "dotted", "with equals signs", "long"],
)
def test_formats_learned_from_assignments_detect_bare_keys(spark, layout):
    rng = random.Random(0)
    random_keys = (
        re.sub("#", lambda _: rng.choice("GHJKLMNPQRSTUVWX"), layout)
        for _ in range(150)
    )
    keys = list(dict.fromkeys(random_keys))
    bare_tokens = [*keys[100:], "ordinary", "www.example.org", "width=1024"]
    texts = [
        *(f"token={key}" for key in keys[:100]),
        *(f"Try {token}." for token in bare_tokens),
    ]
    rows = find_secrets(make_documents_df(spark, texts)).collect()
    detected = [
        row.text[span.start : span.end]
        for row in rows
        for span in row.spans
        if span.learned
    ]
    assert sorted(detected) == sorted(keys[100:])


def test_key_embedded_in_longer_token_yields_one_span(spark):
    *training_keys, key = generate_fake_keys("demo_key_", 101)
    compound_tokens = [
        f"{'some.long.name.' * 9}{key}",
        f"auth={key}",
        f"{'0f' * 16}.{key}",
        f"{key}.json",
        f"{key}==",
    ]
    rows = find_secrets(
        make_documents_df(
            spark,
            [
                *compound_tokens,
                *(f"token={training_key}" for training_key in training_keys),
            ],
        )
    ).collect()
    for row in sorted(rows)[: len(compound_tokens)]:
        (span,) = [span for span in row.spans if span.learned]
        assert key in row.text[span.start : span.end]


def test_non_secret_token_occurrences_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    *training_keys, key = generate_fake_keys("demo_key_", 101)
    result_df = find_secrets(
        make_documents_df(
            session,
            [
                "ordinary " * 5_000 + key,
                *(f"token={training_key}" for training_key in training_keys),
            ],
        )
    )
    learned_spans = [
        (span.start, span.end)
        for row in result_df.collect()
        for span in row.spans
        if span.learned
    ]
    assert learned_spans == [(45_000, 45_000 + len(key))]
    assert max(get_operator_metrics(result_df, "shuffleRecordsWritten")) == 101


@pytest.mark.parametrize("texts", [[], ["no examples, only internationalization"]])
def test_no_training_examples_yields_no_spans(spark, texts):
    assert [
        row.spans for row in find_secrets(make_documents_df(spark, texts)).collect()
    ] == [[] for _ in texts]
