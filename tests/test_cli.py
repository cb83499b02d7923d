"""End-to-end CLI tests, from CSV ingestion to alerts."""

import pytest

from gapwatch.catalogue import discover_queries
from gapwatch.cli import JOBS, main
from gapwatch.plans.summary_sql import VEHICLE_SUMMARY
from gapwatch.settings import BATCH_SIZE
from gapwatch.sources.dataset import load, table_path
from gapwatch.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_same_rows, configured, csv_line


def run(command: str, **options) -> None:
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def recording(tmp_path):
    lines = [
        "frame,id",
        csv_line(id=1, ttc=5.0),
        csv_line(id=2, ttc=12.5),
        csv_line(id=3),
    ]
    (tmp_path / "recording.csv").write_text("\n".join(lines))
    return tmp_path / "recording.csv"


def test_batch_publish_score_alert_pipeline(spark, tmp_path, recording):
    summary_dir, risk_dir, alerts_dir = (
        tmp_path / name for name in ("summaries", "risks", "alerts")
    )
    run("batch", input_path=recording, tracks="cli_tracks", summary="cli_summary")
    run("publish", summary="cli_summary", summary_topic=summary_dir)
    run(
        "score",
        summary_topic=summary_dir,
        risk_topic=risk_dir,
        checkpoint=tmp_path / "scoring",
    )
    run(
        "alert",
        risk_topic=risk_dir,
        alerts=alerts_dir,
        tolerance=2,
        checkpoint=tmp_path / "alerting",
    )
    assert_same_rows(read_table(spark, str(alerts_dir)), [("1", 5.0, 25.0, 5.0)])


def test_run_all_appends_duplicate_alerts_on_rerun(spark, tmp_path, recording):
    path_options = ["tracks", "summary", "summary_topic", "risk_topic", "checkpoint"]
    for _ in range(2):
        paths = {name: tmp_path / name for name in path_options}
        run("run-all", input_path=recording, alerts="cli_alerts", tolerance=1, **paths)
    assert sorted(row.id for row in spark.table("cli_alerts").collect()) == [
        "1",
        "1",
        "2",
        "2",
    ]


def test_stream_processes_backlog_with_configured_batch_size(spark, tmp_path):
    paths = {
        name: tmp_path / name
        for name in ("landing_path", "tracks", "ledger", "checkpoint")
    }
    paths["landing_path"].mkdir()
    for i in range(3):
        (paths["landing_path"] / f"{i}.csv").write_text(csv_line(id=i))
    with configured(spark, {BATCH_SIZE: None}):
        run("watch-files", batch_size=2, **paths)
    assert len(list(paths["checkpoint"].glob("commits/[0-9]*"))) == 2
    assert read_table(spark, str(paths["tracks"])).count() == 3


def test_tolerance_is_required(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("alert", risk_topic=tmp_path, alerts=tmp_path, checkpoint=tmp_path)
    assert "required: --tolerance" in capsys.readouterr().err


def test_invalid_lines_are_quarantined_with_line_numbers(spark, tmp_path, recording):
    run("quarantine", input_path=recording, quarantine=tmp_path / "bad")
    expected = [("recording.csv", 1, "frame,id", "too_few_fields", None)]
    assert_same_rows(read_table(spark, f"{tmp_path}/bad"), expected)


def test_jobs_read_their_input_tables(spark, awkward_dir, tmp_path):
    input_paths = {
        name: table_path(awkward_dir, name) for name in ("tracks", "recordings")
    }
    run("archive", archive=tmp_path, **input_paths)
    assert (
        read_table(spark, str(tmp_path)).count()
        == load(spark, awkward_dir, "tracks").count()
    )


def test_named_query_writes_output(spark, awkward_dir, tmp_path):
    run("query", name="vehicle_summary", data_dir=awkward_dir, output=tmp_path)
    assert_matches_sql(read_table(spark, str(tmp_path)), awkward_dir, VEHICLE_SUMMARY)


def test_all_queries_are_listed_and_all_jobs_have_help(capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job, "--help"])
