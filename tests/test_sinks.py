from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.support.builders import make_df, write_table
from tests.support.compare import collect_sorted_rows
from zonetrail.session import run_concurrently
from zonetrail.sinks.folders import Folder, ManagedFolder
from zonetrail.sinks.merge import insert_missing
from zonetrail.sinks.reports import REPORT_FILE, read_report
from zonetrail.sinks.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_count,
    scratch_scope,
    get_shared_folder,
)
from zonetrail.sinks.versions import DELETED_COLUMN, VersionedTables

KEYS = {"keyed": ["id"], "log": ["id"]}


@pytest.mark.parametrize("size", [0, 5])
def test_materialize_writes_to_checkpoint_directory(spark, size):
    materialized_df, count = materialize_with_count(spark.range(size), "numbers")
    assert count == materialized_df.count() == size
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: materialize(spark.range(1), "inside")
        )
        assert scoped_df.count() == 1
    assert [
        Folder(spark, df.inputFiles()[0]).exists() for df in (outer_df, scoped_df)
    ] == [True, False]


def test_cluster_session_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_truncated_report_is_read_as_empty(spark, tmp_path):
    (tmp_path / REPORT_FILE).write_text('{"run_id": "a')
    assert read_report(spark, str(tmp_path)) == {}


def test_insert_missing_treats_null_keys_as_equal(spark, tmp_path):
    day1, day2 = date(2021, 1, 1), date(2021, 1, 2)
    for rows in (
        [(None, day1), (1, day1)],
        [(3, day2)],
        [],
        [(None, day1), (2, day1), (3, day2)],
    ):
        insert_missing(
            make_df(spark, rows, "key int, day date"), str(tmp_path), ["key"], "day"
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)).select("key")) == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_staged_files_from_interrupted_append_are_not_committed(spark, tmp_path):
    staged_path = (
        tmp_path
        / "_temporary/0/task_202101010000_0001_m_000000/day=2021-01-01/part-0.parquet"
    )
    write_table(pa.table({"key": [1]}), staged_path)
    insert_missing(
        make_df(spark, [(1, date(2021, 1, 1))], "key bigint, day date"),
        str(tmp_path),
        ["key"],
        "day",
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_local_session_without_checkpoint_directory_falls_back_to_local_path():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert get_shared_folder(local_session).startswith("file:")


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path), KEYS)
    for df, delivery_id in ((spark.range(1), "in/2021*"), (spark.range(5, 7), None)):
        tables.upsert("keyed", df)
        tables.append("log", df)
        if delivery_id:
            tables.commit(delivery_id)
    reopened = VersionedTables(spark, str(tmp_path), KEYS)
    assert reopened.has_applied("in/2021*") and not reopened.has_applied("in/2021")
    assert (
        collect_sorted_rows(reopened.read("keyed"))
        == collect_sorted_rows(reopened.log("log"))
        == [(0,)]
    )


def test_compaction_preserves_rows_and_deletes_only_versions_from_current_run(
    spark, tmp_path
):
    for delivery_ids in ([1], range(2, 8)):
        tables = VersionedTables(spark, str(tmp_path), KEYS)
        tables.compact_every = 3
        for delivery_id in delivery_ids:
            changes = [
                (0, delivery_id, False),
                (delivery_id, delivery_id, False),
                (delivery_id - 2 or -1, None, True),
            ]
            tables.upsert(
                "keyed",
                make_df(
                    spark, changes, f"id int, written_by int, {DELETED_COLUMN} boolean"
                ),
            )
            tables.append("log", spark.range(delivery_id, delivery_id + 1))
            tables.commit(str(delivery_id))
            assert collect_sorted_rows(tables.read("keyed")) == [
                (0, delivery_id),
                *((key, key) for key in (delivery_id - 1, delivery_id) if key),
            ]
    assert collect_sorted_rows(tables.read("keyed", 6)) == [(0, 6), (5, 5), (6, 6)]
    assert collect_sorted_rows(tables.log("log")) == [
        (delivery_id,) for delivery_id in range(1, 8)
    ]
    assert {version_dir.name for version_dir in Path(tmp_path, "keyed").iterdir()} == {
        "version=1",
        "version=7",
    }
    remaining_paths = [path for path in tables.superseded() if Path(path).exists()]
    assert remaining_paths == [f"{tmp_path}/{table}/version=1" for table in KEYS]
