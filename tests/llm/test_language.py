"""Test the lattice against brute-force enumeration of segmentations, and the model against held-out labels."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    with_colliding_columns,
)
from zonetrail.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from zonetrail.llm.queries import language_id, read_table

EXAMPLES = [
    ("the weather is nice and the children are playing with their friends", "en"),
    ("погода хорошая и дети играют со своими друзьями", "ru"),
    ("a text without a label", None),
    (None, "fr"),
    ("12 345", "es"),
]


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    return fit_language_model(
        spark.createDataFrame(EXAMPLES * 2, "text string, lang string").coalesce(1),
        vocabulary,
    )


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    prefix_matches = [
        (piece_id, word[len(piece) :])
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
    ]
    return (
        [
            [piece_id, *tail]
            for piece_id, suffix in prefix_matches
            for tail in segmentations(suffix, pieces)
        ]
        if word
        else [[]]
    )


def test_lattice_sums_over_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b"bb"]
    words = ["a", "ababab", "bbbab"]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T
    model = LanguageModel(["x", "y"], np.zeros(2), pieces, np.log(probs))
    paths = [segmentations(f" {word}".encode(), pieces) for word in words]
    likelihoods = np.array(
        [sum(probs[path].prod(axis=0) for path in word_paths) for word_paths in paths]
    )
    assert model.log_likelihoods(words) == pytest.approx(np.log(likelihoods))

    word_counts = np.array([1, 5, 2])
    expected_counts = np.zeros(len(pieces))
    for word_paths, count, likelihood in zip(paths, word_counts, likelihoods[:, 1]):
        for path in word_paths:
            np.add.at(expected_counts, path, count * probs[path, 1].prod() / likelihood)
    assert model.expected_uses(1, words, word_counts) == pytest.approx(expected_counts)


def test_accuracy_on_held_out_documents(spark, small_dir):
    rows = (
        language_id(spark, small_dir)
        .join(read_table(spark, small_dir, "documents"), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.3 < len(is_correct) / len(rows) < 0.37
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_edge_case_rows(spark, model):
    docs = with_colliding_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (20, "ДЕТИ, друзья!"), (21, "1 + 2 = 3 😀")]
        ),
        "score",
    )
    rows = collect_and_check_columns(identify_languages(docs, model))
    assert model.languages == ["en", "ru"] and len(rows) == len(EDGE_CASE_ROWS) + 2
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert [
        (row["lang_pred"], row["score"] > 0.99) for row in rows if row["doc_id"] == 20
    ] == [("ru", True)]


def test_filter_drops_unseen_languages_and_keeps_known_languages(
    spark, small_dir, vocabulary
):
    docs = read_table(spark, small_dir, "documents")
    trained_model = fit_language_model(docs.filter("doc_id % 2 = 0"), vocabulary)
    unseen_languages_df = make_documents_df(
        spark,
        [
            EXAMPLES[1][0],
            "今天天气很好，孩子们在和朋友玩",
            "Dzieci bawią się z przyjaciółmi",
        ],
    )
    assert filter_by_language_score(unseen_languages_df, trained_model).isEmpty()
    assert filter_by_language_score(docs, trained_model).count() >= 0.995 * docs.count()


def test_short_foreign_quotation_does_not_change_prediction(model):
    [prediction] = model.predict(
        pa.array(["the children are playing: хорошаяпогодаиграютсвоимидрузьями"])
    ).to_pylist()
    assert prediction["lang_pred"] == "en"


def test_tie_resolves_to_first_language_and_respects_min_score(spark):
    tied_model = LanguageModel(
        ["aa", "bb"], np.zeros(2), [b" ", b"x"], np.full((2, 2), math.log(0.5))
    )
    docs = with_colliding_columns(make_documents_df(spark, ["x x"]), "score")
    assert identify_languages(docs, tied_model).select(
        "lang_pred", "score"
    ).collect() == [("aa", 0.5)]
    assert filter_by_language_score(docs, tied_model).collect() == docs.collect()
    assert filter_by_language_score(docs, tied_model, min_score=0.6).collect() == []


def test_empty_inputs(spark, vocabulary, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    empty_model = fit_language_model(
        spark.createDataFrame([], "text string, lang string"), vocabulary
    )
    assert identify_languages(
        make_documents_df(spark, ["words"]), empty_model
    ).collect() == [(0, "words", "und", 0)]
