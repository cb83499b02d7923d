"""Trajectory operators that avoid shuffling an entire trajectory into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    shiftright,
    try_add,
    when,
)

from gapwatch.functions.motion import has_finite_measurements
from gapwatch.functions.numeric import all_of
from gapwatch.schemas import (
    LOADED_TRACK_SCHEMA,
    VEHICLE_FRAME_KEY,
    TRACK_SCHEMA,
    VEHICLE_KEY,
)

BLOCK_BITS = 12
_BLOCK_COLUMN = "_block"
# Frame offset from the start of its block, so that arithmetic on it cannot overflow.
_TICK_COLUMN = "_tick"
_DEDUP_ORDER_COLUMNS = [
    "loaded_at",
    *(name for name in TRACK_SCHEMA.names if name not in VEHICLE_FRAME_KEY),
]

# Runs are merged within progressively larger blocks of 2**bits frames; the last is unbounded.
_RUN_BLOCK_BITS = (BLOCK_BITS, 26, None)


def deduplicate_frames(tracks: DataFrame, *columns: str) -> DataFrame:
    """Return one valid row per vehicle and frame, with its key and ``columns`` (default: all).

    Rows with a non-finite measurement are dropped first. The most recently loaded row is kept, with
    ties broken by the greatest values in schema order. Tie-breakers after the last selected column
    cannot affect the result, so they are not shuffled. Spark drops lower-ranked duplicates before
    the shuffle, so a heavily duplicated frame does not cause skew.
    """
    output_columns = (
        [*VEHICLE_FRAME_KEY, *columns] if columns else LOADED_TRACK_SCHEMA.names
    )
    last_sort_index = max(
        (i for i, name in enumerate(_DEDUP_ORDER_COLUMNS) if name in output_columns),
        default=0,
    )
    # Put the most selective key first to speed up sort comparisons.
    dedup_window = Window.partitionBy("id", "frame", "recording_id").orderBy(
        *(desc(name) for name in _DEDUP_ORDER_COLUMNS[: last_sort_index + 1])
    )
    # Joins would infer this filter for one side only. Applying it here lets both reuse one shuffle.
    has_key = all_of(col(name).isNotNull() for name in VEHICLE_FRAME_KEY)
    return (
        tracks.filter(has_key & has_finite_measurements())
        .withColumn("_place", row_number().over(dedup_window))
        .filter(col("_place") == 1)
        .select(*output_columns)
    )


def frame_block() -> Column:
    """Return the index of the 4,096-frame block that contains the row."""
    return shiftright("frame", BLOCK_BITS)


def track_window(*extra_keys: str) -> WindowSpec:
    """Return a per-vehicle window in frame order, for use in ``with_track_window_columns`` steps.

    Any ``extra_keys`` are added to the partition columns.
    """
    return Window.partitionBy("id", "recording_id", _BLOCK_COLUMN, *extra_keys).orderBy(
        _TICK_COLUMN
    )


def with_track_window_columns(
    frames: DataFrame, *steps: dict[str, Column], before: int = 0, after: int = 0
) -> DataFrame:
    """Add columns computed over a vehicle's neighbouring frames using ``track_window``.

    Steps are applied in order. Combined, they may look back ``before`` frames and ahead ``after``
    frames. Trajectories are partitioned into blocks, and rows near a boundary are replicated to the
    adjacent block, so the result matches a window over the whole trajectory.
    """
    block_size = 1 << BLOCK_BITS
    if max(before, after) > block_size:
        raise ValueError(f"steps may reach at most {block_size} frames")
    block = frame_block()
    offset = col("frame").bitwiseAND(block_size - 1)
    first_block = block - (offset < after).cast("long")
    last_block = block + (offset >= block_size - before).cast("long")
    rows = frames.withColumn(_BLOCK_COLUMN, explode(sequence(first_block, last_block)))
    rows = rows.withColumn(
        _TICK_COLUMN, offset + (block - col(_BLOCK_COLUMN)) * block_size
    )
    for step in steps:
        rows = rows.withColumns(step)
    return rows.filter(col(_BLOCK_COLUMN) == block).drop(_BLOCK_COLUMN, _TICK_COLUMN)


def lag_within_frames(column: Column | str, within: int = 1) -> Column:
    """Return the vehicle's previous value, or null if it is more than ``within`` frames earlier."""
    is_in_range = lag(_TICK_COLUMN).over(track_window()) >= col(_TICK_COLUMN) - within
    return when(is_in_range, lag(column).over(track_window()))


def lead_frame_gap(offset: int = 1) -> Column:
    """Return the number of frames from this row to the vehicle's row ``offset`` rows ahead."""
    return lead(_TICK_COLUMN, offset).over(track_window()) - col(_TICK_COLUMN)


def explode_frame_range(origin: str, first_offset: int, last_offset: int) -> Column:
    """Explode an inclusive range of frames relative to ``origin``, for use as join keys."""
    return explode(
        array(
            *(
                try_add(origin, lit(offset))
                for offset in range(first_offset, last_offset + 1)
            )
        )
    )


def aggregate_consecutive_runs(
    frames: DataFrame,
    aggregations: dict[str, Callable[[str], Column]],
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of a vehicle's consecutive frames with equal ``labels``.

    Each run has a ``start_frame``, an ``end_frame`` and a ``frames`` count. ``aggregations`` maps
    columns to functions that can re-aggregate their own partial results, such as ``min`` or
    ``sum``. Partial runs are found within small blocks first; only those touching a block boundary
    can be merged in a larger block.
    """
    start = col("start_frame")
    end = col("end_frame")
    aggregations = {
        "start_frame": F.min,
        "end_frame": F.max,
        "frames": F.sum,
        **aggregations,
    }
    runs = frames.withColumns(
        {"start_frame": col("frame"), "end_frame": col("frame"), "frames": lit(1)}
    )
    group_keys = [*VEHICLE_KEY, *labels, "_stretch", "_finished"]
    is_complete = lit(False)
    for bits in _RUN_BLOCK_BITS:
        # Gaps and islands: all parts of a run have the same number of missing frames before them.
        island_id = end - (
            F.sum("frames").over(Window.partitionBy(*group_keys).orderBy(start)) - 1
        )
        block = shiftright(start, bits) if bits else lit(0)
        runs = (
            runs.withColumns({"_stretch": block, "_finished": when(is_complete, start)})
            .withColumn("_skipped", island_id)
            .groupBy(*group_keys, "_skipped")
            .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        )
        if bits:
            mask = (1 << bits) - 1
            is_complete = (start.bitwiseAND(mask) != 0) & (end.bitwiseAND(mask) != mask)
    return runs.select(*VEHICLE_KEY, *labels, *aggregations)
