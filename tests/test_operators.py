"""Tests for the core operators against brute-force implementations on inputs with skewed keys."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, when
from pyspark.sql.types import ArrayType

from gapwatch.operators.frames import (
    with_track_window_columns,
    aggregate_consecutive_runs,
    deduplicate_frames,
    track_window,
)
from gapwatch.operators.graphs import connected_components, find_roots
from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.operators.nearest import find_nearest_neighbours
from gapwatch.operators.proximity import Axis, find_overlapping_pairs
from gapwatch.operators.running import RunningAggregate, with_running_aggregates
from gapwatch.schemas import DOUBLE, LONG, VEHICLE_KEY, schema
from tests.helpers import assert_same_rows, timestamp_at, make_dataframe, track_row

PAIRS = schema(key=LONG, value=LONG)
FRAMES = schema(recording_id=LONG, id=LONG, frame=LONG)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def skewed(spark, rng):
    keys = [1] * 300 + [rng.randrange(40) for _ in range(300)] + [None] * 3
    return make_dataframe(spark, zip(keys, rng.sample(range(1000), len(keys))), PAIRS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "group_rows", [None, 5], ids=["no hot keys", "too many hot keys"]
)
def test_lookup_too_large_to_broadcast(spark, skewed, limits, how, group_rows):
    limits(group_rows=group_rows, broadcast_rows=3)
    lookup_df = spark.range(1, 60, 2).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_only_oversized_groups_are_split_off(skewed):
    assert split_by_size(skewed, ["key"], limit=1000)[1] is None
    small_df, large_df = split_by_size(skewed, ["key"], limit=100)
    assert {row.key for row in large_df.collect()} == {1}
    assert_same_rows(small_df.union(large_df), skewed)


def test_chunked_running_aggregates_match_window_functions(skewed, limits):
    limits(group_rows=20)
    sparse_col = when(col("value") % 40 < 2, col("value") % 97)
    running_window = Window.partitionBy("key").orderBy(desc("value"))
    agg_functions = {"sum": F.sum, "min": F.min, "max": F.max}
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        *(
            RunningAggregate(name, name, sparse_col, [desc("value")])
            for name in agg_functions
        ),
    )
    expected_df = skewed.withColumns(
        {name: f(sparse_col).over(running_window) for name, f in agg_functions.items()}
    )
    assert_same_rows(actual_df, expected_df)


def test_deduplicate_frames_keeps_latest_finite_row(spark):
    rows = [
        track_row(x=9.0, ttc=1.0, loaded_at=timestamp_at(0)),
        track_row(x=1.0, ttc=5.0, loaded_at=timestamp_at(1)),
        track_row(x=2.0, ttc=3.0, loaded_at=timestamp_at(1)),
        track_row(x=3.0, y=math.inf, loaded_at=timestamp_at(2)),
    ]
    deduplicated_df = deduplicate_frames(make_dataframe(spark, rows * 3))
    assert_same_rows(deduplicated_df, make_dataframe(spark, rows[2:3]))
    assert_same_rows(deduplicate_frames(deduplicated_df), deduplicated_df)


def test_windows_span_block_boundaries(spark, rng):
    rows = [(1, 1, frame) for frame in range(-5000, 9000) if rng.random() < 0.9]
    frames_df = make_dataframe(spark, rows, FRAMES)

    def build_rolling_sum(window):
        return {"total": F.sum("frame").over(window.rangeBetween(-7, 3))}

    expected_df = frames_df.withColumns(
        build_rolling_sum(Window.partitionBy(*VEHICLE_KEY).orderBy("frame"))
    )
    assert_same_rows(
        with_track_window_columns(
            frames_df, build_rolling_sum(track_window()), before=7, after=3
        ),
        expected_df,
    )


def test_consecutive_runs_are_merged_across_multiple_blocks(spark):
    runs = [
        (-3, 2),
        (4, 4),
        (10, 140_000),
        (2**18 - 2, 2**18 - 1),
        (2**32 - 5, 2**32 + 5),
    ]
    rows = [(1, 1, frame) for start, end in runs for frame in range(start, end + 1)]
    assert_same_rows(
        aggregate_consecutive_runs(make_dataframe(spark, rows, FRAMES), {}),
        [(1, 1, start, end, end - start + 1) for start, end in runs],
    )


@pytest.mark.parametrize("limit", [None, 9], ids=["whole cells", "crowded cells"])
def test_overlapping_pairs_with_widely_varying_box_sizes(spark, rng, limits, limit):
    limits(group_rows=limit)

    def generate_interval():
        low = rng.choice([rng.randint(-300, 300)] * 20 + [-1e300, 1e300])
        return float(low), low + rng.choice(
            [0.0, 1.0, 4.0, 4.0, 30.0, 700.0, 1e308, math.inf]
        )

    boxes = [
        (box_id % 2, box_id, *generate_interval(), *generate_interval())
        for box_id in range(300)
    ]
    box_schema = schema(key=LONG, id=LONG, x0=DOUBLE, x1=DOUBLE, y0=DOUBLE, y1=DOUBLE)
    axes = [Axis("x0", "x1", 4.0), Axis("y0", "y1", 8.0)]
    pairs_df = find_overlapping_pairs(
        make_dataframe(spark, boxes, box_schema), ["key"], axes
    )
    expected = [
        (a[1], b[1])
        for a, b in itertools.combinations(boxes, 2)
        if a[0] == b[0]
        and all(a[low] <= b[low + 1] and b[low] <= a[low + 1] for low in (2, 4))
    ]
    assert_same_rows(
        pairs_df.select(least("a.id", "b.id"), greatest("a.id", "b.id")), expected
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(1, node, node - 1) for node in range(1, 301)]
    cycles = [(2, 1, 2), (2, 2, 3), (2, 3, 1), (2, 4, 3), (2, 5, 5)]
    edges_df = make_dataframe(
        spark, chain + cycles, schema(key=LONG, node=LONG, parent=LONG)
    )
    assert_same_rows(
        find_roots(edges_df, ["key"]),
        [(1, node, 0, node) for _, node, _ in chain]
        + [(2, n, None, None) for _, n, _ in cycles],
    )


@pytest.mark.parametrize("limit", [None, 50], ids=["broadcast", "shuffled"])
def test_connected_components_of_path_star_and_single_edge(spark, rng, limits, limit):
    limits(group_rows=limit, broadcast_rows=limit)
    path_nodes = rng.sample(range(200), 200)
    star_edges = [(1, 900, leaf) for leaf in range(500, 600)]
    edges = (
        [(1, a, b) for a, b in itertools.pairwise(path_nodes)]
        + star_edges * 2
        + [(2, 900, 3)]
    )
    assert_same_rows(
        connected_components(
            make_dataframe(spark, edges, schema(key=LONG, a=LONG, b=LONG)), ["key"]
        ),
        [(1, node, 0) for node in path_nodes]
        + [(1, node, 500) for node in [*range(500, 600), 900]]
        + [(2, 3, 3), (2, 900, 3)],
    )


def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(spark, limits):
    limits(group_rows=40)
    np_rng = np.random.default_rng(8)
    points = np_rng.normal(size=(800, 4)) * [10, 3, 1, 0.1]
    duplicates = np.repeat(points[:3], [400, 4, 2], axis=0)
    vectors = np_rng.permutation(np.vstack([points, duplicates, [[1e6, 0, 0, 0]]]))
    vectors_df = make_dataframe(
        spark, enumerate(vectors.tolist()), schema(key=LONG, vector=ArrayType(DOUBLE))
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    expected = [
        (key, neighbour, float(row[neighbour]), rank)
        for key, row in enumerate(distances)
        for rank, neighbour in enumerate(np.argsort(row, kind="stable")[:3].tolist(), 1)
    ]
    assert_same_rows(find_nearest_neighbours(vectors_df, 3, np.eye(4)), expected)
