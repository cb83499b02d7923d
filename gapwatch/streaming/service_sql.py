"""DuckDB SQL equivalents of the ``service`` queries."""

from gapwatch.plans.common_sql import VALID_LINES, alerts, risk_scores, summaries

CSV_TO_ALERTS = (
    f"WITH loaded AS {VALID_LINES} {alerts(risk_scores(summaries('loaded')))}"
)

RESTART_AND_REPUBLISH = f"""
SELECT id, count(*) AS after_first_run, count(*) AS after_restart, 2 * count(*) AS after_republish
FROM ({alerts(risk_scores("stored_summaries"))}) GROUP BY id
"""
