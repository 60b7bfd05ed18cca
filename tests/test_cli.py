"""Test the CLI end to end, from JSON files to query results. All records are synthetic."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from playmart.cli import main
from playmart.sources.datasets import CATALOG_UPDATES
from playmart.sources.json_files import DEFAULT_JSON_PATHS
from tests.building import make_df, make_log_line, make_log_df, make_song_file

pytestmark = pytest.mark.usefixtures("spark")


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


@pytest.fixture
def run(tmp_path_factory):
    """Provide a helper that runs a CLI command, asserts success and returns the output rows."""

    def run_command(*args):
        output = tmp_path_factory.mktemp("result") / "rows"
        assert main([*map(str, args), "--output", str(output)]) == 0
        return [tuple(row.values()) for row in pq.read_table(output).to_pylist()]

    return run_command


@pytest.fixture
def inputs(tmp_path):
    write(
        tmp_path / "logs/2020/11/a.json",
        b"\n".join([make_log_line(), b"cut {", make_log_line(ts=0)]),
    )
    write(tmp_path / "songs/A/B/1.json", make_song_file())
    return ["--logs", str(tmp_path / "logs"), "--songs", str(tmp_path / "songs")]


def test_refresh_then_query(run, inputs, tmp_path):
    warehouse_dir = tmp_path / "house"
    bracket_paths = [f"$['{path[2:]}']" for path in DEFAULT_JSON_PATHS]
    write(tmp_path / "paths.json", json.dumps({"jsonpaths": bracket_paths}).encode())

    load_report = run("load", warehouse_dir, *inputs)
    assert load_report[:3] == [
        ("staging_events", 1, 2, 1),
        ("staging_songs", 2, 1, 0),
        ("songplays", 3, 2, 0),
    ]
    assert (
        run("refresh", warehouse_dir, *inputs, "--json-paths", tmp_path / "paths.json")
        == load_report
    )

    assert main(["compact", str(warehouse_dir), "songplays"]) == 0
    assert run("report", warehouse_dir, "top-songs") == [("Alpha", "Band A", 2001, 2)]
    years_query = (
        "SELECT year FROM songplays JOIN time USING (start_time) ORDER BY year"
    )
    assert run("sql", warehouse_dir, years_query) == [(1970,), (2020,)]

    assert main(["reset", str(warehouse_dir)]) == 0
    assert run("sql", warehouse_dir, years_query) == []


def test_validation_errors_are_reported_without_traceback(inputs, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "house")
    assert main(["load", warehouse_dir, *inputs, "--strict"]) == 1
    assert "a.json:2" in capsys.readouterr().err

    write(tmp_path / "paths.json", b'["$.artist"]')
    assert (
        main(
            [
                "refresh",
                warehouse_dir,
                *inputs,
                "--json-paths",
                str(tmp_path / "paths.json"),
            ]
        )
        == 1
    )
    assert "one path for each" in capsys.readouterr().err


def test_raw_log_stream_ingests_each_file_exactly_once(run, inputs, tmp_path):
    stream_args = ["stream", str(tmp_path / "house"), "raw-log", str(tmp_path / "logs")]
    assert main(stream_args) == 0
    write(tmp_path / "logs/2020/12/b [copy].json", make_log_line())
    assert main(stream_args) == main(stream_args) == 0
    counts_query = "SELECT count(*), max(event_id), (SELECT count(*) FROM quarantine) FROM staging_events"
    assert run("sql", tmp_path / "house", counts_query) == [(3, 2, 1)]


def test_visits_stream_ingests_parquet_rows(spark, run, tmp_path):
    make_log_df(spark, {}, {"ts": 0}).write.parquet(str(tmp_path / "inbox"))
    assert (
        main(["stream", str(tmp_path / "house"), "visits", str(tmp_path / "inbox")])
        == 0
    )
    assert run("sql", tmp_path / "house", "SELECT count(*) FROM visits") == [(2,)]


def test_add_files_then_retry_quarantine_and_erase_user(
    spark, run, inputs, tmp_path, capsys
):
    warehouse_dir = tmp_path / "house"
    initial_report = run("add", warehouse_dir, *inputs)
    assert run("add", warehouse_dir, *inputs) == initial_report

    renamed_ts_line = make_log_line(userId=2, ts=5000).replace(b'"ts"', b'"at"')
    write(tmp_path / "logs/2020/12/b [new].json", renamed_ts_line)
    write(tmp_path / "songs/A/C/empty.json", b"")
    assert [row[2:] for row in run("add", warehouse_dir, *inputs)[:3]] == [
        (2, 2),
        (1, 1),
        (2, 0),
    ]

    paths = ["$.at" if path == "$.ts" else path for path in DEFAULT_JSON_PATHS]
    write(tmp_path / "paths.json", json.dumps(paths).encode())
    retry_report = run("retry", warehouse_dir, "--json-paths", tmp_path / "paths.json")
    assert [row[2:] for row in retry_report[:3]] == [(3, 1), (1, 1), (3, 0)]

    make_df(spark, "user_id bigint", [(1,)]).write.parquet(str(tmp_path / "users"))
    assert main(["erase", str(warehouse_dir), str(tmp_path / "users")]) == 0
    erase_output = capsys.readouterr().out
    assert run("sql", warehouse_dir, "SELECT songplay_id, user_id FROM songplays") == [
        (2, "2")
    ]
    assert main(["retired", str(warehouse_dir)]) == 0
    assert "songplays/load_seq=" in erase_output == capsys.readouterr().out


def test_jobs_are_listed_and_run_by_name(run, sample_data, capsys):
    assert main(["jobs"]) == 0
    assert "top_users" in capsys.readouterr().out
    assert len(run("run", "top_users", "--data-dir", sample_data / "sf0.001")) == 10
    assert main(["run", "no_such_job", "--data-dir", "."]) == 1
