"""Partitioning for multi-step jobs that process each recording independently.

Once the rows are partitioned by recording, windows over tracks and over frames can be chained
without another shuffle. Only recordings too large for one task are shuffled at every step.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.operators.joins import lookup_join
from gapwatch.schemas import SCENE_KEY
from gapwatch.settings import max_group_rows, shuffle_partitions
from gapwatch.sources.scratch import materialise

RECORDING_KEY = ["recording_id"]
# A task can process a recording of up to this many times the maximum size of a sorted group.
_GROUPS_PER_RECORDING = 32
_FEWEST_TASK_ROWS = 20_000
_USUAL_TASK_ROWS = 250_000


@dataclass(frozen=True)
class PartitionStrategy:
    """How rows are partitioned between steps: by recording if each one ``fits`` in a task."""

    fits: bool

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition materialised rows by recording if each one fits in a task.

        The number of partitions grows with the row count to avoid spills.
        """
        if not self.fits:
            return df
        row_count = df.count()
        min_partitions = min(
            shuffle_partitions(df.sparkSession), 1 + row_count // _FEWEST_TASK_ROWS
        )
        return df.repartition(
            max(min_partitions, math.ceil(row_count / _USUAL_TASK_ROWS)), *RECORDING_KEY
        )

    def handed_on(self, df: DataFrame) -> DataFrame:
        """Rows for the next step. They are stored if it has to look for oversized groups first."""
        return df if self.fits else materialise(df)


def run_by_recording(
    df: DataFrame, job: Callable[[DataFrame, PartitionStrategy], DataFrame]
) -> DataFrame:
    """Run a job on the repartitioned recordings that fit in a task, and separately on any others.

    ``df`` is read more than once, so it should be cheap to scan.
    """
    limit = max_group_rows(df.sparkSession)
    is_oversized = (F.max("count") > limit) | (
        F.sum("count") > _GROUPS_PER_RECORDING * limit
    )
    sizes = (
        df.groupBy(*SCENE_KEY)
        .count()
        .groupBy(*RECORDING_KEY)
        .agg(is_oversized.alias("too_large"))
    )
    oversized_keys = materialise(sizes.filter("too_large").select(*RECORDING_KEY))
    oversized_count = oversized_keys.count()
    strategy = PartitionStrategy(fits=True)
    if oversized_count == 0:
        return job(strategy.gathered(df), strategy)
    small_df = lookup_join(
        df, oversized_keys, RECORDING_KEY, "left_anti", oversized_count
    )
    large_df = lookup_join(
        df, oversized_keys, RECORDING_KEY, "left_semi", oversized_count
    )
    return job(strategy.gathered(small_df), strategy).unionByName(
        job(large_df, PartitionStrategy(fits=False))
    )
