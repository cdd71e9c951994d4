import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.support.builders import (
    BIRCH,
    day_timestamp,
    make_event_table,
    message,
    subscription,
    write_table,
)
from tests.support.compare import collect_sorted_rows
from zonetrail.catalog import QUERIES
from zonetrail.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and read an output table. ``@`` expands to a temp directory with events and a zone file."""
    rows = [
        message(1, message_id=1),
        message(2, day_timestamp(3), BIRCH),
        subscription(1, "news"),
        subscription(2, "news"),
    ]
    write_table(make_event_table(rows), tmp_path / "events" / "0.parquet")
    (tmp_path / "zones.csv").write_text(
        "id;city;lat;lng;timezone\n1;Alder;-36,0;174;UTC\n2;Birch;-20;166;Nowhere\n"
    )

    def run_command(command: str, table: str):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return spark.read.parquet(f"{tmp_path}/{table}")

    return run_command


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", text, re.MULTILINE) == list(QUERIES)


def test_publish_forwards_options(run):
    common_args = "--events @events --zones @zones.csv --output @out"
    pairs_df = run(
        f"publish recommendations {common_args} --name far --radius-km 2500 --processed-at 2022-02-02",
        "out/far",
    )
    assert collect_sorted_rows(pairs_df) == [
        (1, 2, datetime(2022, 2, 2), 1, datetime(2021, 1, 1))
    ]
    assert (
        run(f"publish-all {common_args} --legacy --by-year", "out/second_mart")
        .filter("week_subscription > 0")
        .isEmpty()
    )


def test_zones_are_loaded_and_applied_to_stored_events(run):
    assert (
        run(
            "store-events --events @events --zones @zones.csv --store @store", "store"
        ).count()
        == 4
    )
    assert (
        run("load-zones --files @zones.csv --output @loaded", "loaded/zones").count()
        == 1
    )
    reassignments_df = run(
        "revise-zones --zones @loaded/zones --store @store --output @moves", "moves"
    )
    assert collect_sorted_rows(
        reassignments_df.select("old_zone_id", "new_zone_id", "event_count")
    ) == [(1, 1, 3), (2, 1, 1)]


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        (
            "apply positions --events @events --zones @zones.csv --output @out --delivery one",
            "out/mart/version=1",
            2,
        ),
        (
            "stream hourly --inbox @events --zones @zones.csv --output @out --files-per-batch 1",
            "out/too_late",
            4,
        ),
        (
            "stream-tagging --inbox @events --zones @zones.csv --output @out",
            "out/tagged",
            4,
        ),
        ("stream-dedup --inbox @events --output @out", "out/messages", 1),
        ("validate --events @events --output @out", "out/quality", 2),
        ("merge-events --events @events --zones @zones.csv --store @out", "out", 4),
    ],
)
def test_command_writes_output_table(run, line, table, rows):
    assert run(line, table).count() == rows


def test_query_command_requires_new_output_directory(run, odd_dir):
    with pytest.raises(SystemExit, match="exists already"):
        run(f"query zones_normalized --data {odd_dir} --output @events", "events")
    assert (
        "usable"
        in run(f"query zones_normalized --data {odd_dir} --output @out", "out").columns
    )


def test_zone_files_with_same_name_are_distinguished_by_path(run, tmp_path):
    for subdir in ("a", "b"):
        (tmp_path / "handed-in" / subdir).mkdir(parents=True)
        (tmp_path / "handed-in" / subdir / "zones.csv").write_text(
            (tmp_path / "zones.csv").read_text()
        )
    [(file_name, line_no)] = collect_sorted_rows(
        run("load-zones --files @handed-in/* --output @out", "out/zones")[
            "file_name", "line_no"
        ]
    )
    assert file_name.endswith("/a/zones.csv") and line_no == 2


def test_feeds_are_unified_stored_purged_and_exported(run, tmp_path):
    review = {
        "review_id": [1],
        "user_id": [2],
        "reviewed_on": [datetime(2022, 1, 1).date()],
        "verdict": ["automated"],
    }
    write_table(pa.table(review), tmp_path / "reviews.parquet")
    assert (
        run(
            "unify --feed own @events --feed again @events --output @all", "all"
        ).count()
        == 8
    )
    assert (
        run(
            "store-marts --events @all --zones @zones.csv --store @store",
            "store/first_mart",
        ).count()
        == 2
    )
    purge_command = "purge --store @store --reviews @reviews.parquet --zones @zones.csv --output @effect"
    assert run(purge_command, "store/first_mart").count() == 1
    run(
        "apply positions --events @all --zones @zones.csv --output @state --delivery one",
        "state/mart",
    )
    assert (
        run(
            "export positions --store @state --zones @zones.csv --output @current",
            "current",
        ).count()
        == 2
    )
