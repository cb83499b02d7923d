"""Tests for closed-form fits against NumPy and on degenerate inputs."""

import random

import numpy as np
import pytest

from gapwatch.models import fits, fits_sql
from gapwatch.schemas import DOUBLE, RECORDING_SCHEMA, STRING, SUMMARY_SCHEMA, schema
from tests.helpers import assert_same_rows, make_dataframe, run_sql, track_row


def test_car_following_matches_numpy_least_squares(spark, any_dir):
    expected = []
    for site_id, site_pdf in (
        run_sql(any_dir, fits_sql.FOLLOWING_SAMPLES).to_pandas().groupby("site_id")
    ):
        design_matrix = np.column_stack(
            [np.ones(len(site_pdf)), site_pdf.dhw, site_pdf.speed, site_pdf.closing]
        )
        coefficients = np.linalg.lstsq(design_matrix, site_pdf.response)[0]
        rmse = np.sqrt(np.mean((site_pdf.response - design_matrix @ coefficients) ** 2))
        expected.append((site_id, len(site_pdf), *coefficients, rmse))
    assert_same_rows(fits.car_following_fit(spark, any_dir), expected)


def test_least_squares_returns_null_for_small_samples_and_constant_or_collinear_regressors(
    spark,
):
    rng = random.Random(2)
    points = [(rng.uniform(5, 90), rng.uniform(10, 40)) for _ in range(200)]
    groups = {
        "exact": points,
        "too few": points[:29],
        "constant": [(a, 33.33) for a, _ in points],
        "dependent": [(a, 0.1 * a - 7.7) for a, _ in points],
    }
    rows = [
        (name, a, b, 1 + 2 * a - 3 * b)
        for name, group in groups.items()
        for a, b in group
    ]
    samples_df = make_dataframe(
        spark, rows, schema(name=STRING, a=DOUBLE, b=DOUBLE, y=DOUBLE)
    )
    moments = fits.compute_moments_by_key(
        samples_df.repartition(7), "name", ["a", "b", "y"]
    )
    assert_same_rows(
        fits.fit_least_squares(moments, "name", ["a", "b"], "y", 30).drop("rmse"),
        [
            ("exact", 200, 1.0, 2.0, -3.0),
            ("too few", 29, None, None, None),
            ("constant", 200, None, None, None),
            ("dependent", 200, None, None, None),
        ],
    )


@pytest.mark.parametrize("any_dir", ["data_dir", "awkward_dir"], indirect=True)
def test_unusual_summaries_match_numpy_mahalanobis(spark, any_dir):
    features_pdf = (
        run_sql(any_dir, fits_sql.SUMMARY_VECTORS).to_pandas().set_index("id")
    )
    centred = (features_pdf - features_pdf.mean()).to_numpy()
    squared_distances = (
        centred @ np.linalg.inv(np.cov(centred.T, bias=True)) * centred
    ).sum(axis=1)
    expected = zip(
        features_pdf.index,
        squared_distances.tolist(),
        (squared_distances > 18.47).tolist(),
    )
    assert_same_rows(fits.unusual_summaries(spark, any_dir), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(n, 20.0 + n * n, n % 3, 1.0 + n, 9.0 - n) for n in range(4)],
        [(n, 20.0 + n * n, 0.1, 1.0 + n, 99.0 - n) for n in range(30)],
        [(n, 20.0 + n * n, n % 3, 1.0 + n, 3.0 + 3 * n) for n in range(30)],
    ],
    ids=["no rows", "too few rows", "a constant figure", "dependent figures"],
)
def test_singular_covariance_returns_null_distances(spark, rows):
    flagged_df = fits.flag_outliers(make_dataframe(spark, rows, SUMMARY_SCHEMA))
    assert_same_rows(flagged_df, [(row[0], None, None) for row in rows])


def test_tail_fit_matches_hand_computed_values(spark):
    min_ttcs_by_site = {
        1: [4.0, 2.0] * 5 + [8.0, 0.0],
        2: [3.3] * 12,
        3: [1.0, 2.0, 3.0] * 3,
    }
    rows = [
        track_row(recording_id=site_id, id=vehicle_id, ttc=ttc)
        for site_id, ttcs in min_ttcs_by_site.items()
        for vehicle_id, ttc in enumerate(ttcs)
    ]
    recordings_df = make_dataframe(
        spark,
        [(site_id, site_id, None, None) for site_id in min_ttcs_by_site],
        RECORDING_SCHEMA,
    )
    # At site 1 the mean excess is 2 and its variance 10/9, so the fitted tail ends below 4.
    assert_same_rows(
        fits.fit_tails(make_dataframe(spark, rows), recordings_df),
        [
            (1, 12, 10, -1.3, 4.6, 0.0),
            (2, 12, 12, None, None, None),
            (3, 9, 9, None, None, None),
        ],
    )
