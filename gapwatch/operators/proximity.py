"""A spatial self-join that compares only boxes sharing a grid cell."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from gapwatch.functions.numeric import all_of
from gapwatch.operators.joins import lookup_join
from gapwatch.settings import max_group_rows
from gapwatch.sources.scratch import materialise

_CELL_GROWTH_FACTOR = 8.0
# From this level on the cell size overflows to infinity, so a single cell holds every box.
_MAX_LEVEL = 400


@dataclass(frozen=True)
class Axis:
    """The columns that bound a box along one axis, and a cell size that most boxes fit in."""

    low: str
    high: str
    cell_size: float

    @property
    def cell_name(self) -> str:
        """The name of the column that holds a row's cell index along this axis."""
        return f"{self.low}_cell"

    def level(self) -> Column:
        """Return the finest grid level whose cells are at least as long as the box."""
        cell_span = greatest(
            (col(self.high) - col(self.low)) / self.cell_size, lit(1.0)
        )
        return ceil(least(log(_CELL_GROWTH_FACTOR, cell_span), lit(_MAX_LEVEL))).cast(
            "int"
        )

    def cell(self, position: Column) -> Column:
        """Return the index of the cell containing ``position`` at the row's grid ``level``."""
        return floor(position / (F.pow(_CELL_GROWTH_FACTOR, "level") * self.cell_size))


def _cell_key(keys: list[str], axes: list[Axis]) -> list[str]:
    return [*keys, "level", *(axis.cell_name for axis in axes)]


def _assign_grid_cells(
    boxes: DataFrame, keys: list[str], axes: list[Axis]
) -> DataFrame:
    """Explode each box into the cells it spans at its ``level``, using a single shuffle.

    ``crowd`` is the number of boxes in the cell. A sweep along every axis sets ``may_touch``
    if the box could intersect another in the cell.
    """
    for axis in axes:
        spanned_cells = sequence(axis.cell(col(axis.low)), axis.cell(col(axis.high)))
        boxes = boxes.withColumn(axis.cell_name, explode(spanned_cells))
    cell_window = Window.partitionBy(*_cell_key(keys, axes))

    def overlaps_on_axis(axis: Axis) -> Column:
        window = cell_window.orderBy(axis.low)
        previous_max = F.max(axis.high).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (previous_max >= col(axis.low)) | (
            lead(axis.low).over(window) <= col(axis.high)
        )

    columns = {
        "crowd": count("*").over(cell_window),
        "may_touch": all_of(map(overlaps_on_axis, axes)),
    }
    return boxes.withColumns(columns)


def _find_candidate_boxes(
    df: DataFrame, keys: list[str], axes: list[Axis]
) -> DataFrame:
    """Materialise the boxes that may touch another. Only groups with a large box are read twice."""
    base_level = col("home")
    boxes = df.withColumn("home", greatest(lit(0), *(axis.level() for axis in axes)))
    with_cells = _assign_grid_cells(boxes.withColumn("level", base_level), keys, axes)
    base_candidates = materialise(
        with_cells.filter(col("may_touch") | (base_level > 0))
    )
    used_levels = collect_set(base_level).alias("grids")
    coarse_grids = materialise(
        base_candidates.filter(base_level > 0).groupBy(*keys).agg(used_levels)
    )
    group_count = coarse_grids.count()
    if group_count == 0:
        return base_candidates
    affected = lookup_join(
        boxes, coarse_grids.select(*keys), keys, "left_semi", group_count, True
    )
    replicated = lookup_join(
        materialise(affected), coarse_grids, keys, size=group_count
    ).select(
        *boxes.columns,
        explode(F.filter("grids", lambda level: level >= base_level)).alias("level"),
    )
    coarse_candidates = materialise(
        _assign_grid_cells(replicated, keys, axes).filter("may_touch")
    )
    return base_candidates.filter(base_level == 0).unionByName(coarse_candidates)


def find_overlapping_pairs(
    df: DataFrame, keys: list[str], axes: list[Axis]
) -> DataFrame:
    """Return each pair of a group's boxes that touch or overlap once, as structs ``a`` and ``b``.

    ``id`` must be unique within a group. Each box is indexed at the finest level of a hierarchical
    grid at which it spans at most two cells per axis, and replicated to the coarser levels its
    group uses. A very large box thus costs no more than a normal one, and is still compared with
    every box it intersects. Isolated boxes are pruned before the join. Dense cells are salted into
    buckets, each of which compares a subset of the cell's boxes with all of them.
    """
    box_struct = struct(*(name for name in df.columns if name not in keys), "home")
    cell_key = _cell_key(keys, axes)
    boxes = _find_candidate_boxes(df, keys, axes)
    num_buckets = ceil(col("crowd") / math.sqrt(max_group_rows(df.sparkSession)))

    def overlap_starts_in_cell(axis: Axis) -> Column:
        start = greatest(f"a.{axis.low}", f"b.{axis.low}")
        end = least(f"a.{axis.high}", f"b.{axis.high}")
        return (start <= end) & (axis.cell(start) == col(axis.cell_name))

    salted = boxes.select(
        *cell_key,
        pmod(xxhash64("id"), num_buckets).alias("lane"),
        box_struct.alias("a"),
    )
    replicated = boxes.filter("level = home").select(
        *cell_key,
        explode(sequence(lit(0), num_buckets - 1)).alias("lane"),
        box_struct.alias("b"),
    )
    return (
        salted.join(replicated, [*cell_key, "lane"])
        .filter((col("a.home") < col("b.home")) | (col("a.id") < col("b.id")))
        .filter(all_of(map(overlap_starts_in_cell, axes)))
        .select(*keys, "a", "b")
    )
