"""Test winnowing-based decontamination against a brute-force lookup of every n-gram."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    make_documents_df,
    random_text,
    run_sql,
    with_colliding_columns,
)
from tests.support.compare import assert_same_rows, physical_plan
from zonetrail.llm import decontamination
from zonetrail.llm.decontamination import drop_contaminated, find_contamination, winnow
from zonetrail.llm.queries import benchmark_contamination


def split_words(text) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def assert_equals_brute_force(spark, rows, items, window_size):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for pos in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram[words[pos : pos + window_size]].add(item_id)
    docs = with_colliding_columns(make_documents_df(spark, rows), "leaks", "n_words")
    result_rows = collect_and_check_columns(
        find_contamination(
            docs, with_colliding_columns(make_benchmark_df(spark, items)), window_size
        )
    )
    assert len(result_rows) == len(rows) and any(row["leaks"] for row in result_rows)
    for row in result_rows:
        words = split_words(row["text"])
        spans = [
            (pos, pos + size)
            for size in set(map(len, item_ids_by_ngram))
            for pos in range(len(words) - size + 1)
        ]
        hits = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_ngram
        ]
        leaked_positions = [
            pos for leak in row["leaks"] for pos in range(leak["start"], leak["end"])
        ]
        assert row["n_words"] == len(words)
        assert leaked_positions == sorted({pos for hit in hits for pos in range(*hit)})
        leaked_item_ids = {item for leak in row["leaks"] for item in leak["item_ids"]}
        assert leaked_item_ids == {
            item for start, end in hits for item in item_ids_by_ngram[words[start:end]]
        } - {None}


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "benchmark_contamination", "documents", "benchmark")
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, small_dir), expected)


@pytest.mark.parametrize("crowded_above", [0, decontamination.CROWDED_ABOVE])
def test_edge_case_rows_and_short_benchmark_items(spark, monkeypatch, crowded_above):
    monkeypatch.setattr(decontamination, "CROWDED_ABOVE", crowded_above)
    items = [(size, random_text(100 + size, size)) for size in range(12)]
    rows = [
        (100 + size, f"Before: {text.upper().replace(' ', '_ ')}, after")
        for size, text in items
    ]
    rows += [(200 + size, text.partition(" ")[2]) for size, text in items]
    items += [
        (20, None),
        (None, random_text(5, 30)),
        *[(21, random_text(8, 40))] * 2,
        (22, "ünïcödé İ"),
        (23, "la " * 99),
    ]
    assert_equals_brute_force(
        spark, [*EDGE_CASE_ROWS, *rows, (30, "la " * 20_000)], items, 10
    )


@pytest.mark.parametrize(
    "broadcast_limit", [0, decontamination.MAX_BROADCAST_FINGERPRINTS]
)
def test_texts_with_many_duplicate_hashes(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(0)
    texts = list(
        enumerate(" ".join(rng.choices("ab", k=rng.randint(9, 30))) for _ in range(100))
    )
    assert_equals_brute_force(spark, texts[6:], texts[:6], 9)


def test_templated_benchmark_items(spark):
    short_template = random_text(1, 9)
    long_template = random_text(2, 14)
    texts = [
        f"{random_text(10 + n, n % 7)} {(short_template, long_template)[n % 2]} {random_text(100 + n, n % 5)}"
        for n in range(60)
    ]
    items = [*texts[:40], " ".join(short_template.split()[1:]), random_text(3, 12)]
    assert_equals_brute_force(
        spark,
        list(enumerate([*texts[30:], random_text(3, 30)])),
        list(enumerate(items)),
        10,
    )


@pytest.fixture
def met(monkeypatch):
    """Record the output row count of each join between hits and benchmark items."""
    counts = []
    original_with_items = decontamination._with_items

    def with_items_spy(hits_df, anchors_df):
        pairs_df = original_with_items(hits_df, anchors_df)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(decontamination, "_with_items", with_items_spy)
    return counts


def test_boilerplate_phrase_does_not_cause_join_explosion(spark, met):
    texts = [
        (n, f"a{n} b{n} c{n} {random_text(1, 9)} d{n} e{n} f{n}") for n in range(2_000)
    ]
    contaminated_df = find_contamination(
        make_documents_df(spark, texts[999:]), make_benchmark_df(spark, texts[:1_000])
    ).where("size(leaks) > 0")
    assert contaminated_df.select("doc_id", "leaks").collect() == [
        (999, [(0, 15, [999])])
    ]
    assert met[0] < 100


def test_drop_contaminated_deduplicates_passage_shared_by_all_items(spark, met):
    texts = [(n, f"a{n} b{n} {random_text(1, 12)} c{n} d{n}") for n in range(2_000)]
    clean_df = drop_contaminated(
        make_documents_df(spark, [*texts[1_000:], (0, random_text(1, 9))]),
        make_benchmark_df(spark, texts[:1_000]),
    )
    assert clean_df.collect() == [(0, random_text(1, 9))]
    assert met[0] < 20 * 1_000


def test_winnowing_density_is_about_two_sevenths(spark):
    (row,) = winnow(
        spark.createDataFrame(
            [(random_text(1, 7_000).split(),)], "words array<string>"
        ),
        [10],
    ).collect()
    assert len(row.marks) == pytest.approx(2_000, rel=0.05)


def test_fingerprints_join_small_benchmark_in_single_codegen_stage(
    spark, small_dir, monkeypatch
):
    """Crossing a whole-stage codegen boundary would copy the full word array for every fingerprint."""
    plans = {}
    original_materialize = decontamination.materialize

    def materialize_spy(df, label):
        plans[label] = physical_plan(df)
        return original_materialize(df, label)

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark_contamination(session, small_dir)
    operators = re.findall(r"\*\((\d+)\) (\w+)", plans["hit-contexts"])
    assert {"Project", "BroadcastHashJoin", "Generate"} <= {
        name for stage_id, name in operators if stage_id == operators[0][0]
    }
    assert not re.search("Python|Arrow|Pandas", "".join(plans.values()))


def test_only_contaminated_rows_are_dropped(spark):
    docs = with_colliding_columns(make_documents_df(spark, EDGE_CASE_ROWS), "leaks")
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(1, random_text(6, 10))])
    )
    assert_same_rows(clean_df, docs.where(~docs.text.eqNullSafe(random_text(6, 50))))


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "item")])
        ).collect()
        == []
    )
    assert find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    ).collect() == [(0, "a b", 2, [])]
