"""Every job with reference SQL returns the same result as that query in DuckDB."""

import pyarrow.parquet as pq
import pytest

from playmart.jobs import all_jobs
from tests.comparing import INPUT_TABLES, assert_matches_sql

JOBS = all_jobs()


@pytest.fixture(scope="module")
def empty_dir(sample_data, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        schema = pq.read_schema(sample_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if job.sql])
def test_job_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name].run(spark, awkward_dir), JOBS[name].sql, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "frequent_artist_sets",
        "load_log_json",
        "populate_star",
        "star_key_check",
        "star_rule_violations",
        "stream_songplays",
        "upgrade_funnel",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name].run(spark, empty_dir), JOBS[name].sql, empty_dir)


@pytest.mark.parametrize("name", [name for name, job in JOBS.items() if not job.sql])
def test_estimates_and_models_accept_empty_tables(spark, empty_dir, name):
    expected_rows = 168 if name == "forecast_hourly_plays" else 0
    assert len(JOBS[name].run(spark, empty_dir).collect()) == expected_rows
