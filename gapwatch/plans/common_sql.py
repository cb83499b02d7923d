"""Subqueries shared by the DuckDB reference queries.

The queries run over a dataset's tables, registered as views under their own names. They are
written for clarity, with whole-group windows and all-pairs joins, and used to test the Spark jobs.
"""

from gapwatch.schemas import (
    LOADED_TRACK_SCHEMA,
    LONG,
    MEASUREMENT_COLUMNS,
    TRACK_SCHEMA,
)

FINITE_MEASUREMENTS_PREDICATE = " AND ".join(
    f"isfinite({name})" for name in MEASUREMENT_COLUMNS
)
TRACK_COLUMNS = ", ".join(TRACK_SCHEMA.names)
LOADED_TRACK_COLUMNS = ", ".join(LOADED_TRACK_SCHEMA.names)
CRITICAL_TTC_PREDICATE = "(ttc > 0 AND ttc < 3)"

DEDUPLICATED_FRAMES = f"""(
    SELECT * FROM tracks WHERE {FINITE_MEASUREMENTS_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY recording_id, id, frame
        ORDER BY loaded_at DESC, {", ".join(f"{name} DESC" for name in TRACK_SCHEMA.names)}) = 1)"""

_INTEGER_PATTERN = r"[+-]?\d+"
_DOUBLE_PATTERN = r"(?i)([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)"


def _csv_field_sql(place: int) -> str:
    field = TRACK_SCHEMA[place]
    text = f"""trim(regexp_replace(fields[{place + 1}], '^"(.*)"$', '\\1'))"""
    pattern, sql_type = (
        (_INTEGER_PATTERN, "BIGINT")
        if field.dataType == LONG
        else (_DOUBLE_PATTERN, "DOUBLE")
    )
    value = f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"
    return f"{value} AS {field.name}"


PARSED_LINES = f"""(
    SELECT *, list_position([{", ".join(f"{name} IS NULL" for name in TRACK_SCHEMA.names)}], true) - 1
              AS bad_field
    FROM (SELECT * EXCLUDE (fields), {", ".join(map(_csv_field_sql, range(len(TRACK_SCHEMA))))},
                 len(fields) AS field_count
          FROM (SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
                FROM track_lines)))"""
VALID_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE bad_field IS NULL)"


def quantile(values: str, p: float) -> str:
    """Build the SQL expression for the interpolated quantile of a sorted list."""
    position = f"((len({values}) - 1) * {p}::DOUBLE)"
    fraction = f"({position} - floor({position}))"
    low = f"{values}[floor({position})::INT + 1]"
    high = f"coalesce({values}[floor({position})::INT + 2], {low})"
    return f"""(CASE WHEN isnan({values}[-1]) THEN 'NaN'::DOUBLE
                     WHEN {fraction} < 0.5 THEN {low} + ({high} - {low}) * {fraction}
                     ELSE {high} - ({high} - {low}) * (1 - {fraction}) END)"""


def fences(source: str = "tracks", keys: str = "id", factor: float = 1.5) -> str:
    """Build a subquery for each vehicle's TTC quartiles and IQR outlier fences."""
    return f"""(
        SELECT {keys}, len(ttcs) AS readings, {quantile("ttcs", 0.25)} AS q1,
               {quantile("ttcs", 0.75)} AS q3, q3 - q1 AS iqr,
               q1 - {factor}::DOUBLE * iqr AS lower_fence,
               q3 + {factor}::DOUBLE * iqr AS upper_fence
        FROM (SELECT {keys}, list(ttc ORDER BY ttc) AS ttcs FROM {source} GROUP BY ALL))"""


def fates(source: str = "tracks", keys: str = "id", factor: float = 1.5) -> str:
    """Build a subquery that labels every row with its outlier filter status, ``fate``."""
    return f"""(
        SELECT *, CASE WHEN isnan(lower_fence) OR isnan(upper_fence) THEN 'voided'
                       WHEN ttc < lower_fence THEN 'below_fence'
                       WHEN ttc > upper_fence THEN 'above_fence'
                       WHEN ttc < 0 THEN 'negative' ELSE 'kept' END AS fate
        FROM {source} JOIN {fences(source, keys, factor)} USING ({keys}))"""


def summaries(source: str = "tracks", keys: str = "id", factor: float = 1.5) -> str:
    """Build a subquery that summarises each vehicle after outlier removal."""
    return f"""(
        SELECT {keys},
               coalesce(avg(x_velocity) FILTER (fate = 'kept'), 0) AS average_velocity,
               coalesce(avg(x_acceleration) FILTER (fate = 'kept'), 0) AS average_acceleration,
               coalesce(min(ttc) FILTER (fate = 'kept' AND ttc <> 0), 0) AS min_ttc,
               coalesce(max(ttc) FILTER (fate = 'kept' AND ttc <> 0), 0) AS max_ttc
        FROM {fates(source, keys, factor)} GROUP BY ALL)"""


def risk_scores(source: str) -> str:
    """Build a subquery that computes risk scores from vehicle summaries."""
    return f"""(
        SELECT id, abs(s.average_velocity / min_ttc) AS risk,
               abs(s.average_velocity) AS average_velocity, min_ttc
        FROM {source} s WHERE s.average_velocity IS NOT NULL AND min_ttc <> 0)"""


ALERT_PREDICATE = "coalesce(risk > 1 AND NOT isnan(risk), false)"


def alerts(source: str) -> str:
    """Build a query that selects alerts from risk scores."""
    return f"""
        SELECT id::VARCHAR AS id, risk, average_velocity AS avg_vel, min_ttc
        FROM {source} WHERE {ALERT_PREDICATE}"""


VEHICLE_RISKS = f"""(
    SELECT *, nullif(abs(average_velocity / nullif(min_ttc, 0)), 'NaN'::DOUBLE) AS risk
    FROM {summaries(keys="recording_id, id")})"""


def _decode_messages_sql(topic: str, *keys: str) -> str:
    numeric_fields = ", ".join(
        f"""CASE WHEN json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                   OR (body ->> '$.{key}') IN ('NaN', 'Infinity', '-Infinity')
                 THEN try_cast(body ->> '$.{key}' AS DOUBLE) END AS {key}"""
        for key in keys
    )
    return f"""(
        SELECT message_id, sent_at, arrived_at,
               CASE WHEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(body ->> '$.id' AS BIGINT) END AS id,
               {numeric_fields}
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {topic}))"""


SUMMARY_FIELDS = _decode_messages_sql(
    "summary_messages", "average_velocity", "average_acceleration", "min_ttc", "max_ttc"
)
DECODED_SUMMARIES = f"(SELECT * FROM {SUMMARY_FIELDS} WHERE id IS NOT NULL)"
VALID_RISKS = f"""(
    SELECT * FROM {_decode_messages_sql("risk_messages", "risk", "average_velocity", "min_ttc")}
    WHERE id IS NOT NULL AND risk IS NOT NULL AND average_velocity IS NOT NULL
      AND min_ttc IS NOT NULL)"""
