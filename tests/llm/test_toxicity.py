"""Test the toxicity grammar on handwritten clauses and the trained model on held-out labels.

All insults and threats are made up for these tests.
"""

import random
from functools import reduce

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    random_text,
    with_colliding_columns,
)
from zonetrail.llm.hostility import ALPHABET, Grammar, build_transducers
from zonetrail.llm.queries import read_table, toxicity_scores
from zonetrail.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from zonetrail.llm.transducers import Transducer

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will hurt you!",
    "We'll kill them",
    "It is not raining, you idiot",
    "She said hello. What a moron.",
    'He said "hello" like an idiot',
    "You are never not stupid",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren’t stupid",
    "I will never hurt you.",
    "I will kill the process.",
    "The witness said that you are an idiot.",
    'The note read: "Leave. You are a moron."',
    "You will like it. It won't hurt.",
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


def run_transducer(transducer: Transducer, symbols: str) -> list[tuple[str, float]]:
    paths = [("", 0, 1.0)]
    for symbol in symbols:
        paths = [
            (text + output, next_state, weight * arc_weight)
            for text, state, weight in paths
            for output, next_state, arc_weight in transducer.arcs[state][symbol]
        ]
    return [(text, weight * transducer.finals[state]) for text, state, weight in paths]


def test_composed_transducer_matches_sequential_stages():
    rng = random.Random(0)
    stages = build_transducers()
    composed = reduce(Transducer.compose, stages)
    for _ in range(1_000):
        symbols = "".join(rng.choices(ALPHABET[:-2], k=rng.randrange(10)))
        paths = [(symbols, 1.0)]
        for stage in stages:
            paths = [
                (output, path_weight * weight)
                for stage_input, path_weight in paths
                for output, weight in run_transducer(stage, stage_input)
            ]
        assert composed.best_weight(symbols) == pytest.approx(
            max(weight for _, weight in paths)
        )


def test_scores_clauses_rather_than_individual_words(spark):
    rows = score_toxicity(
        make_documents_df(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    ).collect()
    assert {row.text for row in rows if row.score >= 0.5} == set(TOXIC_TEXTS)


def test_target_and_second_insult_increase_weight():
    clauses, _ = Grammar().match("An idiot. Hello. You idiot! You stupid idiot")
    assert clauses == [("an idiot", 1), ("you idiot", 2), ("you stupid idiot", 3)]


@pytest.mark.parametrize(
    ("folder", "least_f1"), [("small_dir", 0.8), ("large_dir", 0.95)]
)
def test_meets_minimum_f1_on_held_out_documents(request, spark, folder, least_f1):
    data_dir = request.getfixturevalue(folder)
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert (
        2 * true_positives / sum(row.predicted + row.toxic for row in rows) >= least_f1
    )


def test_learns_insults_without_overfitting_to_duplicated_text(spark):
    toxic_texts = [
        f"{random_text(i, 9)} zorb{'aeiou'[i % 5]} {random_text(-i - 1, 9)}"
        for i in range(100, 160)
    ]
    toxic_texts += [f"zorba and a walrus {i}" for i in range(60)]
    texts = toxic_texts + [random_text(i, 19) for i in range(200, 500)]
    labels = [(doc_id, int(doc_id < 120)) for doc_id in range(len(texts))]
    edge_case_labels = [
        (None, 1),
        (300, None),
        (301, 7),
        (0, 1),
        (9_999, 1),
        (1_000, 1),
    ]
    docs_df = make_documents_df(spark, [*texts, (1_000, None)])
    model = fit_toxicity(
        docs_df,
        with_colliding_columns(
            make_labels_df(spark, labels + edge_case_labels), "text"
        ),
    )
    rows = (
        score_toxicity(
            make_documents_df(spark, ["such a zorbling", "and a walrus"]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [True, False]


def test_handles_edge_case_rows(spark):
    docs_df = with_colliding_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (20, "you idiot " * 50_000)]),
        "score",
        "clauses",
    )
    rows = collect_and_check_columns(score_toxicity(docs_df))
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 < row["score"] <= 1 for row in rows
    )
    assert [row["doc_id"] for row in rows if row["score"] >= 0.5] == [20]


def test_handles_empty_input_and_single_class_labels(spark):
    assert score_toxicity(make_documents_df(spark, [])).collect() == []
    assert (
        fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
        == ToxicityModel()
    )
    assert (
        fit_toxicity(
            make_documents_df(spark, ["fine"]), make_labels_df(spark, [(0, 0)])
        )
        == ToxicityModel()
    )
