"""DuckDB SQL equivalents of the queries in ``sites``."""

from gapwatch.plans.common_sql import (
    CRITICAL_TTC_PREDICATE,
    DEDUPLICATED_FRAMES,
    VEHICLE_RISKS,
)

TOP_RISK_VEHICLES_BY_SITE = f"""
SELECT site_id, site_name,
       row_number() OVER (PARTITION BY site_id ORDER BY risk DESC, recording_id, id)::INT
           AS risk_rank,
       recording_id, id, risk
FROM {VEHICLE_RISKS} LEFT JOIN recordings USING (recording_id) LEFT JOIN sites USING (site_id)
WHERE risk IS NOT NULL QUALIFY risk_rank <= 10
"""

ALERT_RATE_ROLLUP = f"""
SELECT CASE grouping(site_id, start_hour, weather)
           WHEN 3 THEN 'site' WHEN 1 THEN 'site_hour' WHEN 6 THEN 'weather' ELSE 'total'
       END AS grouped_by,
       site_id, start_hour, weather, count(*) AS vehicles, count(risk) AS scored,
       count(*) FILTER (risk > 1) AS alerts, alerts / vehicles AS alert_rate
FROM (SELECT risk, site_id, hour(make_timestamp(epoch_us(started_at)))::INT AS start_hour,
             nullif(lower(trim(weather, ' ')), '') AS weather
      FROM {VEHICLE_RISKS} LEFT JOIN recordings USING (recording_id))
GROUP BY GROUPING SETS ((site_id), (site_id, start_hour), (weather), ()) HAVING count(*) > 0
"""

RISK_HOTSPOTS = f"""
SELECT *, rank() OVER (PARTITION BY site_id ORDER BY critical_vehicles DESC)::INT AS site_rank
FROM (SELECT site_id, lane_id, floor(x / 20)::BIGINT AS cell, count(*) AS readings,
             count(*) FILTER {CRITICAL_TTC_PREDICATE} AS critical_readings,
             count(DISTINCT (recording_id, id)) FILTER {CRITICAL_TTC_PREDICATE} AS critical_vehicles,
             critical_readings / readings AS critical_share
      FROM {DEDUPLICATED_FRAMES} JOIN recordings USING (recording_id)
      WHERE site_id IS NOT NULL GROUP BY site_id, lane_id, cell)
"""

SPEEDING_BY_SITE = f"""
SELECT site_id, count(speed) AS vehicles, quantile_cont(speed, 0.5) AS median_speed,
       quantile_cont(speed, 0.85) AS p85_speed,
       if(NOT isnan(speed_limit), count(*) FILTER (speed - speed_limit > 1e-9), NULL) AS speeders
FROM sites LEFT JOIN (
    SELECT site_id, avg(abs(x_velocity)) AS speed
    FROM {DEDUPLICATED_FRAMES} JOIN recordings USING (recording_id) GROUP BY site_id, recording_id, id
) USING (site_id)
GROUP BY site_id, speed_limit
"""
