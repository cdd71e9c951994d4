"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from zonetrail.sql import build_statement

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "_id",
    "_text_hash",
    "_spread",
    "row",
    "count",
    "start",
    "end",
    "value",
    "words",
    "first",
    "a.b",
]


def random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Ünïcödé İ 😀 words\xa0here\x00too"),
    (5, random_text(5, 60)),
    (5, random_text(5, 60)),
    (6, random_text(6, 50)),
    (6, random_text(7, 50)),
    (None, random_text(6, 50)),
    (None, None),
    (-(2**63), random_text(8, 60_000)),
    (9, "x" * 200_000),
]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from texts with ids assigned sequentially from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string").coalesce(2)


def with_colliding_columns(df, *result_columns: str):
    """Add sentinel columns whose names collide with internal columns and ``result_columns``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMNS, *result_columns])
    )


def collect_and_check_columns(result_df) -> list[dict]:
    """Collect rows, asserting that column names are unique and ``COLLIDING_COLUMNS`` kept their sentinel values."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def read_document_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql(data_dir, query_name: str, *tables: str):
    with duckdb.connect() as conn:
        for table in tables:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(build_statement(query_name)).to_arrow_table()
