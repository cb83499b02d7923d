"""Reports that compare camera sites by joining tracks to the recordings catalogue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping,
    lit,
    lower,
    nanvl,
    nullif,
    row_number,
    trim,
    when,
    zeroifnull,
)

from gapwatch.functions.clock import utc_hour
from gapwatch.functions.motion import is_critical, speed
from gapwatch.functions.risk import DEFAULT_TOLERANCE, is_alert
from gapwatch.operators.joins import lookup_join
from gapwatch.operators.quantiles import group_quantiles
from gapwatch.plans.scoring import compute_vehicle_risks
from gapwatch.schemas import VEHICLE_KEY
from gapwatch.sources.dataset import load, load_frames
from gapwatch.sources.scratch import materialise

SPEED_QUANTILES = {"median_speed": 0.5, "p85_speed": 0.85}
# A mean speed must exceed the limit by more than the floating-point summation error.
SPEEDING_MARGIN = 1e-9


def with_site_id(df: DataFrame, recordings: DataFrame, how: str = "inner") -> DataFrame:
    """Add the recording's ``site_id``. Rows without one are dropped, unless ``how`` is left."""
    site_lookup = recordings.filter(col("site_id").isNotNull()).select(
        "recording_id", "site_id"
    )
    return lookup_join(df, site_lookup, ["recording_id"], how, costly=True)


def top_risks_per_site(
    risks: DataFrame, recordings: DataFrame, sites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` highest-risk vehicles per site, treating unknown sites as one group.

    Spark applies the per-site limit within each task before the shuffle.
    """
    risk_window = Window.partitionBy("site_id").orderBy(desc("risk"), *VEHICLE_KEY)
    return (
        with_site_id(risks.select(*VEHICLE_KEY, "risk").dropna(), recordings, "left")
        .withColumn("risk_rank", row_number().over(risk_window))
        .filter(col("risk_rank") <= top_n)
        .join(sites, "site_id", "left")
        .select("site_id", "site_name", "risk_rank", *VEHICLE_KEY, "risk")
    )


def compute_alert_rates(
    risks: DataFrame, recordings: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the vehicle alert rate by site, by site and hour, by weather, and overall."""
    recording_dims = recordings.select(
        "recording_id",
        "site_id",
        utc_hour("started_at").alias("start_hour"),
        nullif(lower(trim("weather")), lit("")).alias("weather"),
    )
    dimensions = ["site_id", "start_hour", "weather"]
    count_cols = ["vehicles", "scored", "alerts"]
    grouped_by = (
        when(grouping("start_hour") == 0, "site_hour")
        .when(grouping("site_id") == 0, "site")
        .when(grouping("weather") == 0, "weather")
        .otherwise("total")
    )
    return (
        risks.groupBy("recording_id")
        .agg(
            count("*").alias("vehicles"),
            count("risk").alias("scored"),
            count_if(is_alert(tolerance)).alias("alerts"),
        )
        .join(recording_dims, "recording_id", "left")
        .groupingSets(
            [["site_id"], ["site_id", "start_hour"], ["weather"], []], *dimensions
        )
        .agg(
            grouped_by.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .select("grouped_by", *dimensions, *count_cols)
        .withColumn("alert_rate", col("alerts") / col("vehicles"))
    )


def rank_hotspots(
    frames: DataFrame, recordings: DataFrame, cell_length: float = 20
) -> DataFrame:
    """Count critical readings and vehicles per site, lane and road cell, ranked within the site."""
    per_vehicle = (
        frames.withColumn("cell", floor(col("x") / cell_length))
        .groupBy(*VEHICLE_KEY, "lane_id", "cell")
        .agg(count("*").alias("readings"), count_if(is_critical()).alias("critical"))
    )
    cells = materialise(
        with_site_id(per_vehicle, recordings)
        .groupBy("site_id", "lane_id", "cell")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("critical").alias("critical_readings"),
            count_if(col("critical") > 0).alias("critical_vehicles"),
            (F.sum("critical") / F.sum("readings")).alias("critical_share"),
        )
    )
    # Rank the few distinct counts instead of the cells to keep each site's window partition small.
    rank_keys = ["site_id", "critical_vehicles"]
    rank_window = Window.partitionBy("site_id").orderBy(desc("critical_vehicles"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        cells.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("site_rank"))
    )
    return lookup_join(cells, materialise(ranks), rank_keys).select(
        *cells.columns, "site_rank"
    )


def compute_site_speed_stats(
    frames: DataFrame, recordings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute exact quantiles of mean vehicle speed and count speeding vehicles for each site."""
    limits = sites.select(
        "site_id", nanvl("speed_limit", lit(None)).alias("speed_limit")
    )
    speeds = frames.groupBy(*VEHICLE_KEY).agg(avg(speed()).alias("speed"))
    vehicles = materialise(with_site_id(speeds, recordings).select("site_id", "speed"))
    speeding_counts = (
        lookup_join(vehicles, limits, ["site_id"])
        .filter(col("speed") - col("speed_limit") > SPEEDING_MARGIN)
        .groupBy("site_id")
        .count()
    )
    quantiles = group_quantiles(vehicles, ["site_id"], "speed", SPEED_QUANTILES)
    return (
        limits.join(quantiles, "site_id", "left")
        .join(speeding_counts, "site_id", "left")
        .select(
            "site_id",
            zeroifnull("size").alias("vehicles"),
            *SPEED_QUANTILES,
            when(col("speed_limit").isNotNull(), zeroifnull("count")).alias("speeders"),
        )
    )


def top_risk_vehicles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk vehicles at each camera site."""
    recordings = load(spark, data_dir, "recordings")
    sites = load(spark, data_dir, "sites")
    return top_risks_per_site(
        compute_vehicle_risks(load(spark, data_dir, "tracks")), recordings, sites
    )


def alert_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vehicle alert rate by site, hour of day and weather, with totals."""
    risks = compute_vehicle_risks(load(spark, data_dir, "tracks"))
    return compute_alert_rates(
        risks, load(spark, data_dir, "recordings"), DEFAULT_TOLERANCE
    )


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's 20-metre lane cells by the number of vehicles with a low TTC."""
    frames = load_frames(spark, data_dir, "x", "ttc", "lane_id")
    return rank_hotspots(frames, load(spark, data_dir, "recordings"))


def speeding_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's median and 85th-percentile speed and its number of speeding vehicles."""
    recordings = load(spark, data_dir, "recordings")
    sites = load(spark, data_dir, "sites")
    return compute_site_speed_stats(
        load_frames(spark, data_dir, "x_velocity"), recordings, sites
    )
