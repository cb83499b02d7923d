"""Tests for the predictive models: label correctness, held-out accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from gapwatch.models import danger, danger_sql, forecasts, forecasts_sql
from gapwatch.operators.frames import deduplicate_frames
from gapwatch.schemas import VEHICLE_FRAME_KEY, VEHICLE_KEY
from gapwatch.sources.dataset import load
from tests.helpers import assert_matches_sql, make_dataframe, track_row

# Classifier name -> (query, reference SQL for its labels, minimum ROC AUC).
CLASSIFIERS = {
    "danger": (danger.danger_classifier, danger_sql.MAJORITY_VERDICTS, 0.8),
    "early warning": (
        forecasts.ttc_early_warning,
        forecasts_sql.COMING_CRITICAL_SPELLS,
        0.85,
    ),
    "lane change": (
        forecasts.lane_change_prediction,
        forecasts_sql.COMING_LANE_CHANGES,
        0.9,
    ),
}
parametrize_classifiers = pytest.mark.parametrize("name", CLASSIFIERS)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_classifiers
def test_labels_match_reference_sql_and_scores_are_probabilities(spark, any_dir, name):
    query, labels_sql, _ = CLASSIFIERS[name]
    scored_df = query(spark, any_dir).where(col("score").between(0, 1))
    assert_matches_sql(scored_df.drop("score"), any_dir, labels_sql)


@parametrize_classifiers
def test_held_out_accuracy(spark, samples, name):
    query, _, min_auc = CLASSIFIERS[name]
    labelled_pdf = query(spark, str(samples / "sf0.1")).dropna().toArrow().to_pandas()
    labels = labelled_pdf.iloc[:, -2]
    assert area_under_roc(labels, labelled_pdf.score) >= min_auc
    assert labelled_pdf.score.mean() == pytest.approx(labels.mean(), rel=0.2)


def test_forecasts_cover_expected_rows(spark, any_dir):
    finite_df = forecasts.position_forecast(spark, any_dir).where(
        F.abs("predicted_x") < np.inf
    )
    assert_matches_sql(
        finite_df.drop("predicted_x"), any_dir, forecasts_sql.COMING_POSITIONS
    )


def test_forecasts_outperform_constant_speed_baseline(spark, data_dir):
    mae_exprs = (
        avg(F.abs(col(x) - col("actual_x"))) for x in ("predicted_x", "baseline_x")
    )
    model_mae, baseline_mae = (
        forecasts.position_forecast(spark, data_dir).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.7 * baseline_mae


def test_predictions_stay_accurate_for_successive_trips_with_same_id(spark, data_dir):
    trip_number = expr("dense_rank() OVER (PARTITION BY recording_id ORDER BY id)")
    single_id_df = deduplicate_frames(load(spark, data_dir, "tracks")).withColumns(
        {"id": lit(1).cast("long"), "frame": col("frame") + 100_000 * trip_number}
    )
    scored_pdf = forecasts.predict_lane_changes(single_id_df).toArrow().to_pandas()
    assert area_under_roc(scored_pdf.changes_lane, scored_pdf.score) >= 0.9
    mae_exprs = (
        avg(F.abs(col(x) - col("actual_x"))) for x in ("predicted_x", "baseline_x")
    )
    model_mae, baseline_mae = (
        forecasts.forecast_positions(single_id_df).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.7 * baseline_mae


def test_single_fold_falls_back_to_baseline_predictions(spark):
    rows = [
        track_row(frame=n, x=n * n / 9, ttc=35.0 - n, lane_id=n // 25)
        for n in range(40)
    ]
    frames_df = make_dataframe(spark, rows)
    for predict in (forecasts.warn_early, forecasts.predict_lane_changes):
        assert {row.score for row in predict(frames_df).collect()} == {0.5}
    forecast_rows = forecasts.forecast_positions(frames_df).collect()
    assert forecast_rows and all(
        row.predicted_x == row.baseline_x for row in forecast_rows
    )


@pytest.mark.parametrize("length", [11, 12, 30])
def test_forecast_handles_few_identical_training_examples(spark, length):
    rows = [
        track_row(recording_id=r, frame=n, x=5.0 * n)
        for r in (1, 2)
        for n in range(length)
    ]
    forecast_rows = forecasts.forecast_positions(make_dataframe(spark, rows)).collect()
    assert [row.predicted_x for row in forecast_rows] == pytest.approx(
        [r.actual_x for r in forecast_rows]
    )


def assert_same_predictions(before_df, after_df, join_keys):
    prediction_col = before_df.columns[-1]
    joined_df = before_df.join(
        after_df.select(*join_keys, col(prediction_col).alias("again")), join_keys
    )
    row_count, max_diff = joined_df.agg(
        count("*"), F.max(F.abs(joined_df.again - joined_df[prediction_col]))
    ).first()
    assert row_count > 100 and max_diff < 1e-6


def test_held_out_fold_labels_do_not_leak_into_scores(spark, data_dir):
    tracks_df = load(spark, data_dir, "tracks")
    reviews_df = load(spark, data_dir, "vehicle_reviews")
    flipped_df = reviews_df.withColumn(
        "dangerous", expr("dangerous <> (recording_id % 2 = 0)")
    )
    scores = (
        danger.score_danger(tracks_df, df).where("fold = 0")
        for df in (reviews_df, flipped_df)
    )
    assert_same_predictions(*scores, VEHICLE_KEY)


@pytest.mark.parametrize(
    "predict",
    [
        forecasts.warn_early,
        forecasts.predict_lane_changes,
        forecasts.forecast_positions,
    ],
)
def test_future_frames_do_not_leak_into_predictions(spark, data_dir, predict):
    frames_df = deduplicate_frames(load(spark, data_dir, "tracks"))
    is_future = expr("recording_id % 2 = 0 AND frame > 100")
    value_cols = [
        name
        for name in frames_df.columns
        if name not in (*VEHICLE_FRAME_KEY, "loaded_at")
    ]
    perturbed_df = frames_df.withColumns(
        {name: col(name) + is_future.cast("int") for name in value_cols}
    )
    results = (
        predict(df).where("fold = 0 AND frame <= 100")
        for df in (frames_df, perturbed_df)
    )
    assert_same_predictions(*results, VEHICLE_FRAME_KEY)
