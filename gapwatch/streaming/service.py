"""End-to-end collision-risk service: ingest CSV files, publish summaries, score risks, store alerts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gapwatch.functions.risk import DEFAULT_TOLERANCE
from gapwatch.plans.ingest import ingest_and_summarise, restore_csv_files
from gapwatch.plans.messages import publish
from gapwatch.schemas import ALERT_SCHEMA
from gapwatch.sources.dataset import table_path
from gapwatch.sources.scratch import materialise, scratch_path
from gapwatch.sources.tables import read_table
from gapwatch.sources.topics import FolderTopic, Topic
from gapwatch.streaming.alerting import start_alerting, start_scoring


@dataclass(frozen=True)
class AlertChain:
    """The scoring and alerting jobs, connected by the risk topic. Each has its own checkpoint."""

    summary_topic: Topic
    risk_topic: Topic
    alerts_name: str
    tolerance: float
    checkpoint: str

    @classmethod
    def in_folder(cls, base_dir: str, tolerance: float) -> "AlertChain":
        """Create a chain with its topics, alerts table and checkpoints under one directory."""
        topics = FolderTopic(f"{base_dir}/summary_topic"), FolderTopic(
            f"{base_dir}/risk_topic"
        )
        return cls(*topics, f"{base_dir}/alerts", tolerance, f"{base_dir}/progress")

    def drain(self, spark: SparkSession) -> None:
        """Resume each job from its checkpoint and run it until all available data is processed."""
        scoring_checkpoint = f"{self.checkpoint}/scoring"
        alerting_checkpoint = f"{self.checkpoint}/alerting"
        start_scoring(
            spark, self.summary_topic, self.risk_topic, scoring_checkpoint
        ).awaitTermination()
        query = start_alerting(
            spark,
            self.risk_topic,
            self.alerts_name,
            self.tolerance,
            alerting_checkpoint,
        )
        query.awaitTermination()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Return the alerts stored so far."""
        return read_table(spark, self.alerts_name, ALERT_SCHEMA)


def run_service(
    spark: SparkSession,
    input_path: str,
    tracks_name: str,
    summary_name: str,
    chain: AlertChain,
) -> None:
    """Overwrite both tables from CSV files, publish the summaries, and drain the alert chain."""
    ingest_and_summarise(spark, input_path, tracks_name, summary_name)
    publish(spark, summary_name, chain.summary_topic)
    chain.drain(spark)


def csv_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service end to end on the input CSV files and return the alerts table."""
    work_dir = scratch_path(spark)
    chain = AlertChain.in_folder(work_dir, DEFAULT_TOLERANCE)
    run_service(
        spark,
        restore_csv_files(spark, data_dir),
        f"{work_dir}/tracks",
        f"{work_dir}/summaries",
        chain,
    )
    return chain.alerts(spark)


def restart_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart and a republish, counting alerts per id after each step.

    A restart must not add rows, whereas republishing appends every alert again.
    """
    chain = AlertChain.in_folder(scratch_path(spark), DEFAULT_TOLERANCE)
    steps = {"after_first_run": True, "after_restart": False, "after_republish": True}
    snapshots = []
    for step, should_publish in steps.items():
        if should_publish:
            publish(
                spark, table_path(data_dir, "stored_summaries"), chain.summary_topic
            )
        chain.drain(spark)
        counts = materialise(chain.alerts(spark).groupBy("id").count())
        snapshots.append(counts.withColumn("step", lit(step)))
    step_counts = [
        when(col("step") == step, col("count")).otherwise(0) for step in steps
    ]
    return (
        reduce(DataFrame.union, snapshots)
        .groupBy("id")
        .agg(*(F.sum(count).alias(step) for step, count in zip(steps, step_counts)))
    )
