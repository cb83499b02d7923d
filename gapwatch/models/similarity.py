"""Nearest-neighbour search for vehicles with similar speed profiles."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
)

from gapwatch.functions.motion import speed
from gapwatch.operators.frames import frame_block
from gapwatch.operators.nearest import find_nearest_neighbours
from gapwatch.operators.running import RunningAggregate, with_running_aggregates
from gapwatch.schemas import VEHICLE_KEY
from gapwatch.sources.dataset import load_frames
from gapwatch.sources.scratch import materialise

PROFILE_POINTS = 10


def build_speed_profiles(frames: DataFrame) -> DataFrame:
    """Sample each vehicle's speed at ten evenly spaced rows, skipping vehicles with too few rows.

    Speeds are sorted within each block of frames, then each block emits the samples it contains.
    """
    speeds = sort_array(collect_list(struct("frame", speed().alias("speed"))))["speed"]
    blocks = materialise(
        frames.withColumn("block", frame_block())
        .repartition(*VEHICLE_KEY, "block")
        .groupBy("id", "recording_id", "block")
        .agg(speeds.alias("speeds"))
    )
    block_row_count = size("speeds")
    blocks_with_counts = with_running_aggregates(
        blocks,
        VEHICLE_KEY,
        RunningAggregate("up_to_here", "sum", block_row_count, [asc("block")]),
        RunningAggregate("from_here", "sum", block_row_count, [desc("block")]),
    )
    block_offset = col("up_to_here") - block_row_count
    total_rows = block_offset + col("from_here")
    index_in_block = (
        floor(col("point") * (total_rows - 1) / (PROFILE_POINTS - 1)) - block_offset
    )
    sample = struct("point", col("speeds")[index_in_block.cast("int")].alias("speed"))
    return (
        blocks_with_counts.filter(total_rows >= PROFILE_POINTS)
        .withColumn("point", explode(lit(list(range(PROFILE_POINTS)))))
        .filter(index_in_block.between(0, block_row_count - 1))
        .groupBy(*VEHICLE_KEY)
        .agg(sort_array(collect_list(sample))["speed"].alias("profile"))
    )


def _cosine_basis() -> np.ndarray:
    """Return an orthonormal DCT basis, slightly perturbed to avoid ties between profiles."""
    indices = np.arange(PROFILE_POINTS)
    basis = np.cos(np.pi * np.outer(indices + 0.5, indices) / PROFILE_POINTS)
    jitter = np.random.default_rng(0).normal(scale=0.001, size=basis.shape)
    return np.linalg.qr(basis + jitter)[0].T


def find_nearest_profiles(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each vehicle's exact ``k`` nearest neighbours by Euclidean distance between profiles."""
    vectors = profiles.select(
        struct(*VEHICLE_KEY).alias("key"), col("profile").alias("vector")
    )
    return find_nearest_neighbours(vectors, k, _cosine_basis()).select(
        "key.*",
        col("rank").alias("match_rank"),
        col("match.recording_id").alias("match_recording_id"),
        col("match.id").alias("match_id"),
        "distance",
    )


def similar_speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's five nearest neighbours by speed profile across all recordings."""
    return find_nearest_profiles(
        build_speed_profiles(load_frames(spark, data_dir, "x_velocity"))
    )
