"""DuckDB reference query for ``drift``."""

from gapwatch.plans.common_sql import VALID_RISKS

RISK_DRIFT_BY_DAY = f"""
WITH days AS (
    SELECT measure, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day, list(figure) AS seen
    FROM (SELECT arrived_at, unnest(['risk', 'average_velocity', 'min_ttc']) AS measure,
                 unnest([risk, average_velocity, min_ttc]) AS figure
          FROM (SELECT DISTINCT * FROM {VALID_RISKS}))
    WHERE isfinite(figure) GROUP BY ALL
)
SELECT d.measure, d.arrival_day, len(d.seen) AS readings,
       coalesce(len(p.seen), 0) AS previous_readings,
       list_max([abs(len([x FOR x IN d.seen IF x <= v]) / len(d.seen)
                     - len([x FOR x IN p.seen IF x <= v]) / len(p.seen))
                 FOR v IN d.seen || p.seen]) AS distance,
       distance > 1.63 * sqrt(1 / len(d.seen) + 1 / len(p.seen)) AS drifted
FROM days d LEFT JOIN days p ON p.measure = d.measure AND p.arrival_day = d.arrival_day - 1
"""
