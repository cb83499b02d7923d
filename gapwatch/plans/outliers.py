"""Outlier removal analysis: discarded rows, hidden close approaches and parameter sensitivity."""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gapwatch.functions.evaluation import bind_value
from gapwatch.functions.fences import (
    QUARTILES,
    fence_columns,
    compute_iqr_fences,
    outlier_status,
)
from gapwatch.functions.numeric import is_finite, quantile_of_sorted
from gapwatch.functions.risk import is_alert, risk_ratio
from gapwatch.operators.joins import lookup_join, split_by_size
from gapwatch.operators.quantiles import quantiles_from_ranks
from gapwatch.operators.running import rank_distinct_values
from gapwatch.operators.totals import aggregate_to_rows
from gapwatch.plans.summary import (
    is_kept,
    summarise,
    summary_aggregates,
    with_outlier_status,
    with_quartiles,
)
from gapwatch.settings import shuffle_partitions
from gapwatch.sources.dataset import load
from gapwatch.sources.scratch import IterationCheckpointer, materialise

OUTLIER_STATUSES = ("voided", "below_fence", "above_fence", "negative", "kept")


def _is_approach() -> Column:
    return (col("ttc") > 0) & is_finite("ttc")


def count_by_outlier_status(tracks: DataFrame) -> DataFrame:
    """Count each id's rows by outlier status. ``kept_zero`` rows affect means but not min/max."""
    return (
        with_outlier_status(tracks)
        .groupBy("id")
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(col("fate") == status).alias(status)
                for status in OUTLIER_STATUSES
            ),
            count_if(is_kept() & (col("ttc") == 0)).alias("kept_zero"),
        )
    )


def find_discarded_approaches(tracks: DataFrame) -> DataFrame:
    """Find ids whose minimum positive TTC is discarded, with the frame, cause and reported TTC."""
    approach = when(_is_approach(), struct("ttc", "recording_id", "frame", "fate"))
    return (
        summarise(tracks, ["id"], F.min(approach).alias("closest"))
        .filter(col("closest.fate") != "kept")
        .select(
            "id",
            col("closest.ttc").alias("closest_ttc"),
            col("closest.fate").alias("cause"),
            "closest.recording_id",
            "closest.frame",
            col("min_ttc").alias("reported_min_ttc"),
        )
    )


def sweep_settings(
    tracks: DataFrame,
    factors: Sequence[float] = (0.5, 1.5, 3.0),
    tolerances: Sequence[float] = (0.5, 1.0, 2.0, 5.0, 10.0),
) -> DataFrame:
    """Count kept rows, scored ids and alerts per factor and tolerance, computing quartiles once."""

    def build_metrics(factor: float, tolerance: float) -> dict[str, Column]:
        matches_factor = col("factor") == factor
        return {
            "fence_factor": lit(float(factor)),
            "risk_tolerance": lit(float(tolerance)),
            "kept_rows": zeroifnull(F.sum(when(matches_factor, col("kept")))),
            "scored": count_if(matches_factor & (col("min_ttc") != 0)),
            "alerts": count_if(matches_factor & is_alert(tolerance)),
        }

    summaries = (
        with_quartiles(tracks)
        .withColumn("factor", explode(lit(sorted(set(map(float, factors))))))
        .withColumn("fate", outlier_status(col("factor")))
        .groupBy("id", "factor")
        .agg(*summary_aggregates(), count_if(is_kept()).alias("kept"))
        .withColumn("risk", risk_ratio())
    )
    return aggregate_to_rows(
        summaries, starmap(build_metrics, product(factors, tolerances))
    )


def _trim_sorted(state: Column, _: Column) -> Column:
    """Apply one IQR trimming pass to a sorted array, unless the previous pass removed nothing."""
    values = state["values"]
    fences = compute_iqr_fences(
        *(quantile_of_sorted(values, p) for p in QUARTILES.values())
    )
    inliers = bind_value(
        array(*fences),
        lambda bounds: F.filter(values, lambda v: v.between(bounds[0], bounds[1])),
    )
    next_state = _trim_state(inliers, size(values), state["passes"] + 1)
    return when(size(values) == state["size_before"], state).otherwise(next_state)


def _trim_state(values: Column, size_before: Column, passes: Column) -> Column:
    return struct(
        values.alias("values"), size_before.alias("size_before"), passes.alias("passes")
    )


def _trim_with_arrays(readings: DataFrame) -> DataFrame:
    """Trim outliers iteratively in one array per id. The array size bounds the number of passes."""
    initial_state = _trim_state(col("values"), lit(-1), lit(0))
    return (
        readings.repartition(shuffle_partitions(readings.sparkSession), "id")
        .groupBy("id")
        .agg(sort_array(collect_list("ttc")).alias("values"))
        .withColumn("final", aggregate("values", initial_state, _trim_sorted))
        .select(
            "id",
            size("values").cast("long").alias("readings"),
            size("final.values").cast("long").alias("kept"),
            (col("final.passes") - 1).alias("rounds"),
            array_min("final.values").alias("min_ttc"),
            array_max("final.values").alias("max_ttc"),
        )
    )


def _trim_by_rank(readings: DataFrame) -> DataFrame:
    """Trim outliers iteratively using a distributed ranking that is computed once.

    An id's remaining values always form a contiguous rank range, so each pass only scans the
    ranked values to update the bounds of that range.
    """
    ranked = materialise(rank_distinct_values(readings, ["id"], "ttc").drop("size"))
    num_kept = F.max("last_rank") - F.min("first_rank") + 1
    range_aggs = [
        F.min("first_rank").alias("start"),
        num_kept.alias("kept"),
        F.min("ttc").alias("min_ttc"),
        F.max("ttc").alias("max_ttc"),
    ]
    checkpointer = IterationCheckpointer()
    state = checkpointer.advance(
        ranked.groupBy("id").agg(
            *range_aggs, num_kept.alias("readings"), lit(0).alias("rounds")
        )
    )
    num_ids, passes = state.count(), 0
    while not state.filter(col("rounds") == passes).isEmpty():
        remaining = lookup_join(ranked, state, ["id"], size=num_ids).filter(
            col("ttc").between(col("min_ttc"), col("max_ttc"))
        )
        renumbered = remaining.withColumns(
            {"first_rank": col("first_rank") - col("start"), "size": col("kept")}
        )
        quartiles = quantiles_from_ranks(renumbered, ["id"], "ttc", QUARTILES)
        rounds = F.max("rounds") + (num_kept < F.max("kept")).cast("int")
        state = checkpointer.advance(
            lookup_join(remaining, quartiles, ["id"], size=num_ids)
            .filter(col("ttc").between(*fence_columns().values()))
            .groupBy("id", "readings")
            .agg(rounds.alias("rounds"), *range_aggs)
        )
        passes += 1
    return state.drop("start")


def trim_until_converged(tracks: DataFrame) -> DataFrame:
    """Reapply the IQR fences to each id's positive finite TTC values until no outliers remain.

    ``rounds`` counts the passes that removed values; the min and max cover the remaining values.
    """
    small, large = split_by_size(
        tracks.filter(_is_approach()).select("id", "ttc"), ["id"]
    )
    trimmed = _trim_with_arrays(small)
    return trimmed if large is None else trimmed.unionByName(_trim_by_rank(large))


def kept_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows included in each id's summary, and the discarded rows by reason."""
    return count_by_outlier_status(load(spark, data_dir, "tracks"))


def hidden_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose closest approach was discarded as an outlier, understating their risk."""
    return find_discarded_approaches(load(spark, data_dir, "tracks"))


def fence_tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the alert count varies with the fence factor and the risk tolerance."""
    return sweep_settings(load(spark, data_dir, "tracks"))


def iterated_ttc_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat outlier removal until convergence, since a single pass leaves much of the tail."""
    return trim_until_converged(load(spark, data_dir, "tracks"))
