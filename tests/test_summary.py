"""Check summaries and alerts with hand-calculated examples and property-based tests."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gapwatch.plans.scoring import select_alerts, classify_outcomes, score
from gapwatch.plans.summary import compute_quartile_fences, summarise
from gapwatch.schemas import DOUBLE, LONG, SUMMARY_SCHEMA, schema
from tests.helpers import assert_same_rows, make_dataframe, collect_rows

READINGS = schema(id=LONG, x_velocity=DOUBLE, x_acceleration=DOUBLE, ttc=DOUBLE)

# Each case pairs input rows of (velocity, acceleration, ttc) with the expected summary.
CASES = {
    "a high outlier also leaves the means": (
        [(10, 1, 2), (20, 2, 4), (30, 3, 6), (40, 4, 8), (99, 9, 100)],
        (25, 2.5, 2, 8),
    ),
    "all-zero ttc still has means": ([(30, 0.5, 0), (32, 1.5, 0)], (31, 1, 0, 0)),
    "a vehicle without kept rows stays": ([(25, 1, -3), (27, 1, -1)], (0, 0, 0, 0)),
    "zero counts in the means but not the minimum": (
        [(-30, -1, 0), (-20, 0, 10), (-10, -2, 20), (-99, 9, -10)],
        (-20, -1, 10, 20),
    ),
    "a single row": ([(20, 0, 20)], (20, 0, 20, 20)),
    "zeros make the one real reading an outlier": (
        [(30, 0, 0)] * 4 + [(90, 9, 2)],
        (30, 0, 0, 0),
    ),
    "fences are inclusive": (
        [(2, 0, 4), (2, 0, 6), (2, 0, 8), (2, 0, 10), (7, 5, 16)],
        (3, 1, 4, 16),
    ),
    "the closest approach can be discarded": (
        [(99, 9, 1), (30, 1, 20), (30, 1, 21), (30, 1, 22), (30, 1, 23)],
        (30, 1, 20, 23),
    ),
    "the last bit of a fence decides": (
        [(10, 0, 5.4), (20, 0, 5.49), (20, 0, 5.51), (20, 0, 5.52)],
        (20, 0, 5.49, 5.52),
    ),
    "a NaN ttc voids the vehicle": (
        [(30, 1, t) for t in (1, 2, 3, 4, 5, math.nan)],
        (0, 0, 0, 0),
    ),
    "a NaN velocity spreads to its mean": (
        [(math.nan, 1, 2), (30, 1, 2)],
        (math.nan, 1, 2, 2),
    ),
}

parametrize_execution_paths = pytest.mark.parametrize(
    "group_rows", [None, 1], ids=["in one task", "spread out"]
)


@parametrize_execution_paths
def test_summaries_match_expected_values(spark, limits, group_rows):
    limits(group_rows=group_rows)
    cases = list(enumerate(CASES.values()))
    tracks_df = make_dataframe(
        spark, [(n, *row) for n, (rows, _) in cases for row in rows], READINGS
    )
    assert_same_rows(
        summarise(tracks_df), [(n, *map(float, expected)) for n, (_, expected) in cases]
    )


@parametrize_execution_paths
def test_quartiles_match_numpy_exactly(spark, limits, group_rows):
    limits(group_rows=group_rows)
    rng = random.Random(5)
    sizes = [rng.randint(1, 12) for _ in range(5000)] + [20_000]
    groups = [[rng.randint(-50, 900) / 100 for _ in range(size)] for size in sizes]
    rows = [(n, 0.0, 0.0, ttc) for n, values in enumerate(groups) for ttc in values]
    actual_df = compute_quartile_fences(make_dataframe(spark, rows, READINGS)).select(
        "id", "q1", "q3"
    )
    expected = [
        (n, *np.percentile(values, [25, 75])) for n, values in enumerate(groups)
    ]
    assert sorted(collect_rows(actual_df)) == expected


def test_scoring_outcomes(spark):
    cases = [
        ((25.0, 2.0, 8.0), "alert", 12.5),
        ((-20.0, 10.0, 20.0), "alert", 2.0),
        ((30.0, -5.0, 0.0), "alert", 6.0),
        ((20.0, 20.0, 20.0), "scored", 1.0),
        ((math.nan, 2.0, 4.0), "scored", math.nan),
        ((31.0, 0.0, 0.0), "filtered", None),
        ((30.0, 0.0, 5.0), "rejected", None),
        ((30.0, -0.0, None), "rejected", None),
        ((None, 0.0, 0.0), "rejected", None),
    ]
    rows = [
        (n, velocity, None, min_ttc, max_ttc)
        for n, ((velocity, min_ttc, max_ttc), _, _) in enumerate(cases)
    ]
    summaries_df = make_dataframe(spark, rows, SUMMARY_SCHEMA)
    assert_same_rows(
        classify_outcomes(summaries_df, 1.0).select("id", "outcome", "risk"),
        [(n, outcome, risk) for n, (_, outcome, risk) in enumerate(cases)],
    )
    assert_same_rows(
        select_alerts(score(summaries_df), 1.0),
        [("0", 12.5, 25.0, 2.0), ("1", 2.0, 20.0, 10.0), ("2", 6.0, 30.0, -5.0)],
    )


reading_strategy = st.tuples(
    st.integers(1, 6),
    st.integers(-40, 40).map(float),
    st.floats(-5, 5),
    st.integers(-5, 30).map(float) | st.floats(),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(reading_strategy, min_size=20, max_size=60))
def test_summary_and_alert_invariants(spark, rows):
    tracks_df = make_dataframe(spark, rows, READINGS)
    summaries_df = summarise(tracks_df)
    actual = summaries_df.collect()
    assert sorted(row.id for row in actual) == sorted({row[0] for row in rows})
    assert all(
        row.min_ttc == row.max_ttc == 0 or 0 < row.min_ttc <= row.max_ttc
        for row in actual
    )

    alerts = collect_rows(select_alerts(score(summaries_df), 1.0))
    negated_velocity_df = summarise(
        tracks_df.withColumn("x_velocity", -col("x_velocity"))
    )
    assert_same_rows(select_alerts(score(negated_velocity_df), 1.0), alerts)
    assert set(collect_rows(select_alerts(score(summaries_df), 3.0))) <= set(alerts)
