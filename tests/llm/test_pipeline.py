"""Test the corpus pipeline on a small corpus that exercises every stage."""

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_and_check_columns,
    random_text,
    with_colliding_columns,
)
from zonetrail.llm.tokenization import decode
from zonetrail.sinks.folders import Folder

FOOTER = "all rights reserved by the authors"
LONG_TEXT = random_text(1, 3_000)
ITEM = random_text(2, 20)
TEXTS = {
    1: f"{random_text(11, 40)}\n{FOOTER}",
    2: f"{random_text(12, 40)}\n{FOOTER}",
    3: f"{random_text(11, 40)}\n{FOOTER}",
    4: LONG_TEXT,
    5: f"{LONG_TEXT} more",
    6: f"{random_text(13, 30)} {ITEM} {random_text(14, 30)}",
    7: "404 !!!",
    8: None,
}
# The ids that each stage drops when run on all of EDGE_CASE_ROWS.
DROPPED = {
    "language_id": [1, 2, 3, 9, None],
    "line_dedup": [None],
    "simhash_near_dedup": [2, 3, 5, None, None],
    "benchmark_decontamination": [],
    "sentencepiece": [],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tokens(spark, data_dir):
    return run(spark, data_dir)


def test_pipeline_applies_all_stages(tokens, vocabulary):
    rows = decode(tokens, vocabulary).collect()
    assert {row.doc_id: row.text for row in rows} == {
        1: TEXTS[1],
        2: random_text(12, 40),
        4: LONG_TEXT,
    }


def test_only_input_and_final_checkpoint_are_retained(spark, data_dir, tokens):
    scratch_dir = Folder(spark, tokens.inputFiles()[0].rsplit("/", 2)[0])
    assert [scratch_dir.count_entries(f"{name}-*") for name, _ in STAGES] == [
        0,
        0,
        0,
        0,
        1,
    ]
    assert spark.read.parquet(f"{data_dir}/documents.parquet").count() == len(TEXTS)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=list(DROPPED))
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    rows = [
        (doc_id, text, "en" if doc_id == 5 else None, None, None)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_colliding_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2),
        "score",
        "n_lines",
        "leaks",
    )
    result_df = stage(spark, docs, data_dir)
    if stage is STAGES[-1][1]:
        result_rows = result_df.collect()
    else:
        assert result_df.dtypes == docs.dtypes
        result_rows = collect_and_check_columns(result_df)
    all_ids = [*(row["doc_id"] for row in result_rows), *DROPPED[name]]
    assert sorted(all_ids, key=str) == sorted(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS), key=str
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []


def test_line_dedup_recomputes_n_chars(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = dict(STAGES)["line_dedup"](spark, docs, data_dir).collect()
    assert (
        all(row.n_chars == len(row.text or "") for row in rows)
        and len(rows) == len(TEXTS) - 1
    )


def test_line_dedup_removes_short_footer(spark, data_dir):
    rows = [(n, f"top {n}\nShare this\nend {n}", "en", "web", 22) for n in range(2)]
    result_rows = dict(STAGES)["line_dedup"](
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), data_dir
    ).collect()
    assert sorted(result_rows) == [rows[0], (1, "top 1\nend 1", "en", "web", 11)]
