"""Run a trajectory or collision-risk job. Each job's options are its function's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gapwatch.catalogue import discover_queries
from gapwatch.plans import estimates, ingest, maintenance, messages, retention, trips
from gapwatch.settings import BATCH_SIZE
from gapwatch.sources.scratch import scratch_scope
from gapwatch.sources.tables import Table, read_table
from gapwatch.sources.text_files import read_numbered_lines
from gapwatch.sources.topics import Topic, open_topic
from gapwatch.streaming import (
    alerting,
    backlog,
    file_ingest,
    message_tables,
    monitoring,
    relay,
    service,
    track_feed,
)


def run_query(spark: SparkSession, name: str, data_dir: str, output_name: str) -> None:
    """Run a named query on a dataset directory and overwrite a table with the result."""
    result = discover_queries()[name](spark, data_dir)
    Table(spark, output_name, result.schema).replace(result)


def run_everything(
    spark: SparkSession,
    input_path: str,
    tracks_name: str,
    summary_name: str,
    summary_topic: Topic,
    risk_topic: Topic,
    alerts_name: str,
    tolerance: float,
    checkpoint: str,
) -> None:
    """Run the full pipeline: ingest CSV files, summarise, publish, score and write alerts."""
    chain = service.AlertChain(
        summary_topic, risk_topic, alerts_name, tolerance, checkpoint
    )
    service.run_service(spark, input_path, tracks_name, summary_name, chain)


def quarantine_files(
    spark: SparkSession, input_path: str, quarantine_name: str
) -> None:
    """Overwrite the quarantine table with the CSV lines that ingestion rejects."""
    ingest.quarantine(read_numbered_lines(spark, input_path), quarantine_name)


JOBS: dict[str, Callable] = {
    "batch": ingest.ingest_and_summarise,
    "publish": messages.publish,
    "score": alerting.start_scoring,
    "alert": alerting.start_alerting,
    "run-all": run_everything,
    "query": run_query,
    "ingest": ingest.ingest,
    "quarantine": quarantine_files,
    "export-json": ingest.export_json,
    "compact": maintenance.compact,
    "store-tracks": maintenance.store_tracks,
    "store-summaries": maintenance.store_summaries,
    "merge-deliveries": maintenance.merge_deliveries,
    "refresh-summaries": maintenance.refresh_summaries,
    "archive": maintenance.archive,
    "trip-ids": trips.store_trips,
    "expire": retention.expire,
    "drain": backlog.drain,
    "daily-sketches": estimates.store_daily_sketches,
    "score-and-alert": alerting.start_direct_alerting,
    "dead-letters": alerting.start_dead_letters,
    "watch-files": file_ingest.start_file_ingest,
    "archive-summaries": message_tables.start_summary_archive,
    "distinct-alerts": message_tables.start_distinct_alerts,
    "current-risk": message_tables.start_current_risk,
    "hourly-risk": monitoring.start_hourly_risk,
    "alert-sessions": monitoring.start_alert_sessions,
    "scoring-lag": monitoring.start_scoring_lag,
    "live-risk": track_feed.start_live_risk,
    "warnings": track_feed.start_warnings,
    "traffic-board": track_feed.start_traffic_board,
    "capture": relay.start_capture,
    "forward": relay.start_forwarding,
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is Topic:
        topic_help = "a folder, or kafka://servers/name?option=value&..."
        return {"metavar": "TOPIC", "type": open_topic, "help": topic_help}
    if parameter.annotation is DataFrame or parameter.name.endswith("_name"):
        return {"metavar": "TABLE", "help": "a path with a slash, or a catalog name"}
    if parameter.name == "name":
        return {
            "metavar": "QUERY",
            "choices": discover_queries(),
            "help": "see the list command",
        }
    return {
        "tolerance": {"type": float, "help": "risks strictly above this are alerts"},
        "cut_off": {
            "type": _parse_timestamp,
            "help": "an ISO date or time; UTC unless it says otherwise",
        },
        "compression": {
            "metavar": "CODEC",
            "help": "such as gzip; default: plain text",
        },
        "checkpoint": {"metavar": "FOLDER", "help": "where the job keeps its progress"},
        "interval": {
            "help": "keep running, such as every '10 seconds'; default: catch up and end"
        },
    }.get(parameter.name, {"metavar": "PATH"})


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``list``."""
    parser = argparse.ArgumentParser(prog="gapwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is SparkSession:
                continue
            flag = "--" + parameter.name.removesuffix("_name").replace("_", "-")
            required = parameter.default is inspect.Parameter.empty
            kwargs = _get_argument_kwargs(parameter)
            subparser.add_argument(
                flag, dest=parameter.name, required=required, **kwargs
            )
            if parameter.name == "checkpoint":
                batch_size_help = "files, or Kafka records, per batch; the whole backlog is still worked off"
                subparser.add_argument("--batch-size", type=int, help=batch_size_help)
    return parser


def _run_job(job: Callable, options: dict, spark: SparkSession) -> None:
    if batch_size := options.pop("batch_size", None):
        spark.conf.set(BATCH_SIZE, batch_size)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is SparkSession:
            options[name] = spark
        elif parameter.annotation is DataFrame:
            options[name] = read_table(spark, options[name])
    with scratch_scope(spark):
        result = job(**options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command in the Spark session configured by ``spark-submit``."""
    options = vars(build_parser().parse_args(arguments))
    command = options.pop("command")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
    else:
        _run_job(JOBS[command], options, SparkSession.builder.getOrCreate())
