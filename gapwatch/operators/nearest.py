"""Exact k-nearest-neighbour search on low-dimensional vectors, without comparing all pairs.

Space is recursively partitioned at quantiles into cells of a few hundred points. Searching its own
cell gives each point a radius within which its neighbours must lie. The partition tree is then
traversed to search only the other cells whose bounding boxes are within that radius.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zeroifnull,
)

from gapwatch.functions.numeric import sum_of
from gapwatch.operators.joins import salt_join_inputs, lookup_join
from gapwatch.schemas import DOUBLE, schema
from gapwatch.settings import max_group_rows, shuffle_partitions
from gapwatch.sources.scratch import IterationCheckpointer, materialise

MAX_POINTS_PER_CELL = 768
_FAN_OUT = 8
_QUANTILE_STEPS = 32
_QUERY_BATCH_SIZE = 128
# A bounding box takes about as much memory as this many narrow rows.
_BOX_WEIGHT = 8
_ROUNDING_ALLOWANCE = 1e-6


def _rotate_vector(basis: np.ndarray) -> Column:
    """Express the row's ``vector`` in another orthonormal basis, which preserves distances."""
    dot_products = (
        " + ".join(
            f"get(vector, {axis}) * {weight!r}D"
            for axis, weight in enumerate(direction)
        )
        for direction in basis.tolist()
    )
    return expr(f"array({', '.join(dot_products)})")


def _compute_cell_stats(points: DataFrame, dimensions: int) -> DataFrame:
    """Return each cell's number of ``points``, bounding box and highest-variance ``axis``."""

    def aggregate_per_axis(agg_func: Callable[[Column], Column]) -> Column:
        return array(*(agg_func(get("position", axis)) for axis in range(dimensions)))

    return (
        points.groupBy("parent", "cell")
        .agg(
            count("*").alias("points"),
            aggregate_per_axis(F.min).alias("low"),
            aggregate_per_axis(F.max).alias("high"),
            aggregate_per_axis(var_pop).alias("spread"),
        )
        .withColumn(
            "axis", (array_position("spread", array_max("spread")) - 1).cast("int")
        )
        .drop("spread")
    )


def _axis_coordinate(vector_col: str) -> Column:
    return get(vector_col, col("axis"))


def _split_cells(
    points: DataFrame, oversized: DataFrame, cell_count: int, capacity: int
) -> DataFrame:
    """Move all points down one tree level, splitting the ``oversized`` cells roughly evenly."""
    value = _axis_coordinate("position")
    max_value = col("top")
    # Target a size below the capacity so that slightly uneven children are not split again.
    num_children = least(ceil(col("points") / (0.75 * capacity)), lit(_FAN_OUT)).cast(
        "int"
    )
    split_specs = oversized.select(
        "cell",
        "axis",
        _axis_coordinate("high").alias("top"),
        num_children.alias("pieces"),
    )
    probabilities = lit([step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS)])
    boundaries = transform(
        sequence(lit(1), col("pieces") - 1),
        lambda index: col("quantiles")[
            (index * _QUANTILE_STEPS / col("pieces")).cast("int")
        ],
    )
    splits = (
        lookup_join(points, split_specs, ["cell"], size=cell_count)
        .groupBy(*split_specs.columns)
        .agg(percentile_approx(value, probabilities, 200).alias("quantiles"))
        .select("cell", "axis", "top", boundaries.alias("cuts"))
    )
    # The maximum always goes to the last child, so even a cell dominated by ties is split.
    child_index = array_size(
        F.filter("cuts", lambda bound: (bound < value) | (value == max_value))
    )
    cell = col("cell").cast("long")
    return (
        lookup_join(points, splits, ["cell"], "left", cell_count)
        .withColumns(
            {"parent": cell, "cell": cell * _FAN_OUT + zeroifnull(child_index)}
        )
        .select(*points.columns)
    )


def _partition_points(
    points: DataFrame, dimensions: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and the cells of every level below the root."""
    capacity = min(MAX_POINTS_PER_CELL, max_group_rows(points.sparkSession))
    needs_split = (col("points") > capacity) & (
        _axis_coordinate("low") < _axis_coordinate("high")
    )
    checkpointer = IterationCheckpointer()
    points = checkpointer.advance(
        points.withColumns(dict.fromkeys(["parent", "cell"], lit(0)))
    )
    levels = []
    while True:
        levels.append(materialise(_compute_cell_stats(points, dimensions)))
        oversized = levels[-1].filter(needs_split)
        oversized_count = oversized.count()
        if oversized_count == 0:
            return points, levels[1:]
        points = checkpointer.advance(
            _split_cells(points, oversized, oversized_count, capacity)
        )


def _cells_within_radius(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Return one row per query and leaf cell whose box is within the query's ``radius``."""

    def axis_distance(axis: int) -> Column:
        low, position, high = (get(name, axis) for name in ("low", "position", "high"))
        return greatest(low - position, position - high, lit(0.0))

    box_distance = sqrt(sum_of(axis_distance(axis) ** 2 for axis in range(dimensions)))
    queries = queries.withColumn("cell", lit(0))
    for cells in levels:
        boxes = collect_list(struct("cell", "low", "high"))
        children = cells.groupBy("parent").agg(boxes.alias("children"))
        parent_queries = queries.withColumnRenamed("cell", "parent")
        lookup_size = cells.count() * _BOX_WEIGHT
        queries = (
            lookup_join(
                parent_queries, children, ["parent"], size=lookup_size, costly=True
            )
            .select(
                *(name for name in queries.columns if name != "cell"),
                inline("children"),
            )
            .filter(box_distance <= col("radius") + _ROUNDING_ALLOWANCE)
            .drop("low", "high")
        )
    return queries


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest points within its ``cell`` and ``radius``, including ties.

    A cell is searched once for each salt bucket (``lane``) of its queries and points.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
            batch = query_table.slice(start, _QUERY_BATCH_SIZE)
            axes = zip(to_matrix(batch).T, to_matrix(point_table).T)
            distances = np.sqrt(
                sum(np.subtract.outer(query, point) ** 2 for query, point in axes)
            )
            kth = min(k, len(point_table)) - 1
            cutoff = np.minimum(
                np.partition(distances, kth)[:, kth], batch["radius"].to_numpy()
            )
            query_idx, match_idx = np.nonzero(distances <= cutoff[:, None])
            results.append(
                (query_idx + start, match_idx, distances[query_idx, match_idx])
            )
        query_idx, match_idx, distances = map(np.concatenate, zip(*results))
        columns = [
            query_table["key"].take(query_idx),
            point_table["match"].take(match_idx),
            distances,
        ]
        return pa.table(columns, ["key", "match", "distance"])

    def group_by_cell(df: DataFrame) -> GroupedData:
        # The search is CPU-heavy on little data, so AQE must not coalesce its small partitions.
        repartitioned = df.repartition(
            shuffle_partitions(df.sparkSession), "cell", "lane"
        )
        return repartitioned.groupBy("cell", "lane")

    key_type = points.schema["key"].dataType
    grouped_queries = group_by_cell(
        queries.select("cell", "lane", "key", "vector", "radius")
    )
    candidates = points.select("cell", "lane", "key", "vector").toDF(
        "cell", "lane", "match", "vector"
    )
    pair_schema = schema(key=key_type, match=key_type, distance=DOUBLE)
    return grouped_queries.cogroup(group_by_cell(candidates)).applyInArrow(
        search_cell, pair_schema
    )


def _find_candidate_pairs(points: DataFrame, k: int, basis: np.ndarray) -> DataFrame:
    """Return pairs guaranteed to contain each point's ``k`` nearest points, including itself."""
    points, levels = _partition_points(
        points.withColumn("position", _rotate_vector(basis)), len(basis)
    )
    unsalted = points.withColumn("lane", lit(0))
    local_pairs = _search_cells(unsalted.withColumn("radius", lit(np.inf)), unsalted, k)
    if not levels:
        return local_pairs
    local_pairs = materialise(local_pairs)
    radius = when(count("*") >= k, F.max("distance")).otherwise(np.inf)
    queries = points.join(
        local_pairs.groupBy("key").agg(radius.alias("radius")), "key"
    ).select("key", "vector", "position", "radius", col("cell").alias("home"))
    probes = _cells_within_radius(queries, levels, len(basis)).filter("cell != home")
    probes = materialise(probes.drop("position", "home"))
    salted = salt_join_inputs(
        probes, points, ["cell"], "key", max_group_rows(points.sparkSession)
    )
    return local_pairs.unionByName(_search_cells(*salted, k))


def find_nearest_neighbours(df: DataFrame, k: int, basis: np.ndarray) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``vector``, as ``match``, ``distance``, ``rank``.

    Rows are identified by ``key``, and ties go to the smallest. Cells are split along the rows of
    the orthonormal ``basis``, which affects only performance: it should follow the directions of
    highest variance. Only the first ``k + 1`` duplicates of a vector are searched, as they are
    also the nearest neighbours of the remaining duplicates.
    """
    df = materialise(df)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("key"))
    points = materialise(
        df.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
    )
    first_duplicates = materialise(
        points.join(points.filter(col("copy") > k), "vector", "left_semi")
        .groupBy("vector")
        .agg(sort_array(collect_list("key")).alias("first_keys"))
    )
    duplicate_pairs = (
        lookup_join(
            df,
            first_duplicates,
            ["vector"],
            size=first_duplicates.count() * _BOX_WEIGHT,
        )
        .filter(col("key") > col("first_keys")[k])
        .select("key", explode("first_keys").alias("match"), lit(0.0).alias("distance"))
    )
    distance_window = Window.partitionBy("key").orderBy("distance", "match")
    return (
        _find_candidate_pairs(points.drop("copy"), k + 1, basis)
        .unionByName(duplicate_pairs)
        .filter(col("key") != col("match"))
        .withColumn("rank", row_number().over(distance_window))
        .filter(col("rank") <= k)
    )
