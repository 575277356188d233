"""CLI tests for jobs that read and write directories. All file contents are synthetic."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from holdfast.cli import JOBS, QUERIES, build_parser, main
from holdfast.sources.stores import StoreError


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command and returns its output table."""

    def run_command(*args: object) -> pd.DataFrame:
        main(["--output", str(tmp_path / "result"), *map(str, args)])
        return pd.read_parquet(tmp_path / "result")

    return run_command


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_all_jobs_and_queries_are_documented():
    assert all(function.__doc__ for function in (JOBS | QUERIES).values())
    assert all(name in build_parser().format_help() for name in JOBS)


def test_ingest_csv_applies_schema_and_rejects_malformed_rows(run, inbox, tmp_path):
    (inbox / "a.csv").write_text("code,amount\n007,1.5\n008\n")
    assert list(run("ingest-csv", inbox, tmp_path, "--schema", "code STRING").code) == [
        "007"
    ]
    assert pd.read_parquet(tmp_path / "rejected").to_numpy().tolist() == [
        ["a.csv", 3, "field_count"]
    ]


def test_read_metrics_parses_reports_and_records_unreadable_files(run, inbox, tmp_path):
    (inbox / "monday.json").write_text(
        json.dumps({"best_model": "m", "metrics": {"m": {"f1": 0.5}}}, indent=2)
    )
    (inbox / "tuesday.json").write_text('{"metrics": {"m"')
    assert run("read-metrics", inbox, tmp_path).iloc[0, :5].tolist() == [
        "monday.json",
        "m",
        "f1",
        0.5,
        True,
    ]
    assert pd.read_parquet(tmp_path / "unreadable_runs").to_numpy().tolist() == [
        ["tuesday.json", "unreadable"]
    ]


def test_prepare_refuses_to_overwrite_input(run, tmp_path):
    (tmp_path / "cleaned").mkdir()
    pd.DataFrame({"x": [1.0], "churn": [0]}).to_parquet(
        tmp_path / "cleaned" / "part.parquet"
    )
    with pytest.raises(ValueError, match="would overwrite it"):
        run("prepare", tmp_path / "cleaned", tmp_path)
    assert len(pd.read_parquet(tmp_path / "cleaned")) == 1


def test_explain_raises_without_saved_model(run, inbox, small_dir, tmp_path):
    with pytest.raises(StoreError, match="holds no model"):
        run("explain", inbox, f"{small_dir}/subscribers.parquet", tmp_path)
