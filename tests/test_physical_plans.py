"""Tests for the physical plan properties that job performance depends on."""

import re
import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from gapwatch.functions.csv_lines import parse_valid_tracks
from gapwatch.models import fits
from gapwatch.operators.joins import split_by_size
from gapwatch.plans import following, manoeuvres, quality, scoring, sites, traffic
from gapwatch.plans.maintenance import merge_deliveries, store_tracks
from gapwatch.plans.messages import decode_valid_risks
from gapwatch.plans.summary import with_quartiles
from gapwatch.sources import scratch
from gapwatch.sources.dataset import load
from tests.helpers import configured


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    settings = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_alerts_read_three_columns_and_shuffle_once(spark, data_dir, plan_of):
    plan = plan_of(scoring.tracks_to_alerts(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<id:bigint,x_velocity:double,ttc:double>" in plan


def test_lines_are_validated_and_parsed_once_without_shuffle(spark, data_dir, plan_of):
    plan = plan_of(parse_valid_tracks(load(spark, data_dir, "track_lines")))
    assert plan.count("RLIKE") == 1
    assert not re.search("Exchange|Python", plan)


def test_payloads_are_parsed_once(spark, data_dir, plan_of):
    alerts_df = scoring.select_alerts(
        decode_valid_risks(load(spark, data_dir, "risk_messages")), 1.0
    )
    assert plan_of(alerts_df).count("from_json") == 1


def test_partial_deduplication_and_column_pruning_precede_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(traffic.vehicle_speed_and_time(spark, data_dir))
    [partial_limit] = re.findall(r"WindowGroupLimit .* Partial", plan)
    assert "x_acceleration" in partial_limit and "y_acceleration" not in partial_limit


def test_top_vehicles_apply_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        sites.top_risk_vehicles_by_site(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        following.car_following_pairs,
        manoeuvres.cut_in_events,
        quality.neighbour_link_audit,
    ],
)
def test_self_joins_scan_and_deduplicate_tracks_once(spark, data_dir, plan_of, query):
    assert plan_of(query(spark, data_dir)).count("FileScan") == 1


@pytest.fixture
def steps_of(spark, data_dir, plan_of):
    """Return a function that profiles a query.

    It returns the plans that scan the tracks table, and the row count of the largest
    materialized result as a fraction of that table.
    """

    def profile_query(query) -> tuple[list[str], float]:
        original_store = scratch._store
        plans = []
        row_counts = [0]

        def store_spy(df, *args):
            plans.append(plan_of(df))
            row_counts.append((materialized_df := original_store(df, *args)).count())
            return materialized_df

        with mock.patch.object(scratch, "_store", store_spy):
            plans.append(plan_of(query(spark, data_dir)))
        tracks_df = load(spark, data_dir, "tracks")
        return [plan for plan in plans if "tracks.parquet" in plan], max(
            row_counts
        ) / tracks_df.count()

    return profile_query


def test_overtakes_deduplicate_tracks_once_and_materialize_only_order_changes(steps_of):
    [count_plan, plan], materialized_fraction = steps_of(manoeuvres.overtakes)
    assert "ReadSchema: struct<recording_id:bigint,frame:bigint>" in count_plan
    assert plan.count("Exchange") == 3 and materialized_fraction < 0.05


def test_overtakes_reuse_deduplicated_tracks_for_oversized_groups(steps_of, limits):
    limits(group_rows=10)
    [_, plan], _ = steps_of(manoeuvres.overtakes)
    assert "Union" in plan and plan.count("tracks.parquet") == 1


def test_platoons_shuffle_once_after_deduplication_without_materializing(steps_of):
    [count_plan, plan], materialized_fraction = steps_of(following.platoon_chains)
    assert "ReadSchema: struct<recording_id:bigint,frame:bigint>" in count_plan
    assert plan.count("Exchange") == 2 and materialized_fraction == 0


def test_car_following_aggregates_before_joining_large_lookup(steps_of, limits):
    limits(broadcast_rows=2)
    [plan], materialized_fraction = steps_of(fits.car_following_fit)
    assert "Join" not in plan and materialized_fraction < 0.01


@pytest.fixture
def jobs_of(spark):
    """Return a function that runs a callable and counts the Spark jobs it triggers."""

    def count_jobs(func, *args) -> int:
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            func(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    return count_jobs


@pytest.mark.parametrize(("broadcast_rows", "broadcasts"), [(None, 2), (0, 0)])
def test_merge_runs_one_job_each_to_parse_resolve_conflicts_and_write(
    spark, data_dir, tmp_path, jobs_of, limits, broadcast_rows, broadcasts
):
    store_tracks(load(spark, data_dir, "tracks"), str(tmp_path))
    limits(broadcast_rows=broadcast_rows)
    lines_df = load(spark, data_dir, "track_lines")
    assert jobs_of(merge_deliveries, lines_df, str(tmp_path)) == 3 + broadcasts


@pytest.mark.parametrize(
    "limit", [None, 10], ids=["no oversized groups", "oversized groups"]
)
def test_oversized_groups_are_found_and_counted_in_one_pass(
    spark, data_dir, jobs_of, limit
):
    assert jobs_of(split_by_size, load(spark, data_dir, "tracks"), ["id"], limit) == 1


def test_quartiles_spread_hot_key_across_partitions(spark):
    vehicle_id = when(col("id") % 2 == 0, 0).otherwise(col("id") % 5000)
    tracks_df = (
        spark.range(400_000, numPartitions=8)
        .select(vehicle_id, rand(1))
        .toDF("id", "ttc")
    )
    partition_counts_df = (
        with_quartiles(tracks_df).groupBy(spark_partition_id()).agg(F.count("q1"))
    )
    assert max(count for _, count in partition_counts_df.collect()) < 40_000
