"""DuckDB SQL equivalents of ``outliers``."""

from gapwatch.plans.common_sql import fates, quantile, risk_scores, summaries

KEPT_FRAME_COUNTS = f"""
SELECT id, count(*) AS total_rows,
       count(*) FILTER (fate = 'voided') AS voided,
       count(*) FILTER (fate = 'below_fence') AS below_fence,
       count(*) FILTER (fate = 'above_fence') AS above_fence,
       count(*) FILTER (fate = 'negative') AS negative,
       count(*) FILTER (fate = 'kept') AS kept,
       count(*) FILTER (fate = 'kept' AND ttc = 0) AS kept_zero
FROM {fates()} GROUP BY id
"""

HIDDEN_CLOSE_APPROACHES = f"""
SELECT id, ttc AS closest_ttc, fate AS cause, recording_id, frame, min_ttc AS reported_min_ttc
FROM {fates()} JOIN {summaries()} USING (id)
WHERE ttc > 0 AND isfinite(ttc)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ttc, recording_id, frame) = 1
    AND fate <> 'kept'
"""

FENCE_TOLERANCE_SWEEP = " UNION ALL ".join(f"""
    SELECT {factor}::DOUBLE AS fence_factor, tolerance::DOUBLE AS risk_tolerance,
           (SELECT count(*) FROM {fates(factor=factor)} WHERE fate = 'kept') AS kept_rows,
           count(risk) AS scored, count(*) FILTER (risk > tolerance AND NOT isnan(risk)) AS alerts
    FROM (VALUES (0.5), (1), (2), (5), (10)) settings(tolerance)
    LEFT JOIN {risk_scores(summaries(factor=factor))} ON true
    GROUP BY tolerance""" for factor in (0.5, 1.5, 3))

ITERATED_TTC_FENCES = f"""
WITH RECURSIVE passes AS (
    SELECT id, count(*) AS readings, list(ttc ORDER BY ttc) AS ttcs, 0 AS rounds
    FROM tracks WHERE ttc > 0 AND isfinite(ttc) GROUP BY id
    UNION ALL
    SELECT id, readings, inside, rounds + 1
    FROM (SELECT *, [v FOR v IN ttcs IF v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)]
                    AS inside
          FROM (SELECT *, {quantile("ttcs", 0.25)} AS q1, {quantile("ttcs", 0.75)} AS q3
                FROM passes))
    WHERE len(inside) < len(ttcs))
SELECT id, readings, len(ttcs) AS kept, rounds, ttcs[1] AS min_ttc, ttcs[-1] AS max_ttc
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY id)
"""
