"""Tests that sketch estimates stay within their error bounds of the exact values."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt

from gapwatch.plans import estimates
from gapwatch.plans.common_sql import ALERT_PREDICATE, VALID_RISKS
from gapwatch.schemas import MESSAGE_SCHEMA
from tests.helpers import timestamp_at, make_dataframe, collect_rows, run_sql


def is_within_rank_error(
    estimate: float, sorted_values, quantile: float, rank_error: float
) -> bool:
    last_index = len(sorted_values) - 1
    low = math.floor((quantile - rank_error) * last_index)
    high = math.ceil((quantile + rank_error) * last_index)
    return sorted_values[low] <= estimate <= sorted_values[high]


def test_estimated_quartiles(spark, any_dir):
    sql = (
        "SELECT id, list(ttc ORDER BY ttc) FROM tracks WHERE isfinite(ttc) GROUP BY id"
    )
    ttcs_by_id = dict(collect_rows(run_sql(any_dir, sql)))
    actual = estimates.approx_ttc_fences(spark, any_dir).collect()
    assert {row.id: row.readings for row in actual} == {
        k: len(v) for k, v in ttcs_by_id.items()
    }
    for row in actual:
        assert is_within_rank_error(row.q1, ttcs_by_id[row.id], 0.25, 0.01)
        assert is_within_rank_error(row.q3, ttcs_by_id[row.id], 0.75, 0.01)
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_estimated_quartiles_across_many_partitions(spark):
    # Vehicle n has 2n + 1 values, from 0 to 2n.
    vehicle_id = floor(sqrt("id"))
    ttc = (col("id") - vehicle_id * vehicle_id).cast("double")
    tracks_df = (
        spark.range(1500**2)
        .repartition(40)
        .select(vehicle_id.alias("id"), ttc.alias("ttc"))
    )
    for row in estimates.estimate_fences(tracks_df).collect():
        assert is_within_rank_error(row.q1, range(row.readings), 0.25, 0.01)
        assert is_within_rank_error(row.q3, range(row.readings), 0.75, 0.01)


def test_distinct_alerted_vehicles(spark, any_dir):
    sql = f"""
        SELECT make_timestamp(epoch_us(arrived_at))::DATE, id FROM {VALID_RISKS} WHERE {ALERT_PREDICATE}"""
    ids_by_day = defaultdict(list)
    for day, vehicle_id in collect_rows(run_sql(any_dir, sql)):
        ids_by_day[day].append(vehicle_id)
    actual = sorted(estimates.approx_alerted_vehicles(spark, any_dir).collect())
    assert [row.arrival_day for row in actual] == sorted(ids_by_day)
    cumulative_ids = set()
    for row in actual:
        daily_ids = ids_by_day[row.arrival_day]
        cumulative_ids.update(daily_ids)
        assert row.deliveries == len(daily_ids)
        assert row.vehicles == pytest.approx(len(set(daily_ids)), rel=0.05, abs=2)
        assert row.vehicles_to_date == pytest.approx(
            len(cumulative_ids), rel=0.05, abs=2
        )


def test_daily_sketches_are_added_incrementally(spark, tmp_path):
    for day, vehicle_ids in enumerate([range(30_000), range(20_000, 50_000)]):
        metrics = {"risk": 2, "average_velocity": 2, "min_ttc": 1}
        rows = [
            (n, None, timestamp_at(day * 86_400), json.dumps({"id": n} | metrics))
            for n in vehicle_ids
        ]
        table = estimates.store_daily_sketches(
            make_dataframe(spark, rows, MESSAGE_SCHEMA), str(tmp_path), 1.0
        )
    counts = sorted(estimates.count_from_sketches(table.read()).collect())
    assert [row.vehicles_to_date for row in counts] == pytest.approx(
        [30_000, 50_000], rel=0.05
    )
    assert all(len(row.vehicle_sketch) < 17_000 for row in table.read().collect())


def test_suggested_tolerances(spark, any_dir):
    sql = f"SELECT risk FROM {VALID_RISKS} WHERE isfinite(risk) ORDER BY risk"
    risks = run_sql(any_dir, sql)["risk"].to_numpy()
    actual = sorted(estimates.calibrate_risk_tolerance(spark, any_dir).collect())
    assert len(actual) == (5 if len(risks) else 0)
    assert all(np.diff([row.risk_tolerance for row in actual]) <= 0)
    for row in actual:
        assert is_within_rank_error(
            row.risk_tolerance, risks, 1 - row.alert_share, 0.0005
        )
        assert (row.messages, row.alerts) == (
            len(risks),
            (risks > row.risk_tolerance).sum(),
        )
