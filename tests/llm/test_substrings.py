"""Test repeated passage removal against brute-force sliding window counts."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    random_text,
    run_sql,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows
from zonetrail.llm import substrings
from zonetrail.llm.corpus import with_doc_key
from zonetrail.llm.queries import substring_dedup
from zonetrail.llm.substrings import remove_repeated_passages


def split_words(text) -> tuple:
    return tuple((text or "").encode().split())


def assert_equals_brute_force(spark, rows, window):
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    window_counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    expected = Counter()
    for doc_id, words in tokenized_docs:
        removed_indices = {
            i + offset
            for i in range(len(words))
            if window_counts[words[i : i + window]] > 1
            for offset in range(window)
        }
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    docs_df = with_colliding_columns(
        make_documents_df(spark, rows), "n_words", "removed_spans"
    )
    result_rows = collect_and_check_columns(remove_repeated_passages(docs_df, window))
    actual = Counter(
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in result_rows
    )
    assert actual == expected
    return result_rows


def test_query_matches_sql(spark, small_dir):
    assert_same_rows(
        substring_dedup(spark, small_dir),
        run_sql(small_dir, "substring_dedup", "documents"),
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = random_text(20, 35)
    short_passage = random_text(21, 34)
    rows = [
        *EDGE_CASE_ROWS,
        (20, f" Keep\tthis. {passage}\nand  that\n"),
        (21, passage.replace(" ", " \n")),
        (22, f"a {short_passage} b"),
        (23, f"c {short_passage} d"),
        (24, passage.upper()),
        (25, "la " * 5_000),
        (26, "li " * 35),
    ]
    texts = {
        row["doc_id"]: row["text"] for row in assert_equals_brute_force(spark, rows, 35)
    }
    assert (texts[1], texts[2], texts[20], texts[25]) == (
        None,
        "",
        " Keep\tthis. and  that\n",
        "",
    )


@pytest.mark.parametrize(("window", "vocabulary_size"), [(2, 60), (12, 2)])
def test_handles_graph_with_branches_and_cycles(spark, window, vocabulary_size):
    rng = random.Random(window)
    words = list(map(str, range(vocabulary_size)))
    texts = [" ".join(rng.choices(words, k=rng.randrange(90))) for _ in range(40)]
    assert_equals_brute_force(
        spark, list(enumerate([*texts, *(text[20:] for text in texts[:9])])), window
    )


def test_shared_passage_compacts_into_one_path(spark):
    segments_df = substrings._extract_segments(
        with_doc_key(make_documents_df(spark, [random_text(1, 900)] * 3)),
        substrings._SegmentExtractor(35, seed=0),
    )
    spans = substrings._path_spans(segments_df, 35).collect()
    assert [(span.start, span.end, span.path) for span in spans] == [
        (0, 900, spans[0].path)
    ] * 3


def test_verification_detects_hash_collisions(spark, monkeypatch):
    original_word_hashes = substrings._word_hashes
    monkeypatch.setattr(
        substrings,
        "_word_hashes",
        lambda text, seed: original_word_hashes(text, seed) >> (0 if seed else 63),
    )
    assert_equals_brute_force(
        spark,
        [(1, random_text(1, 80)), (2, random_text(2, 80)), (3, random_text(1, 20))],
        4,
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
