"""Strict parsing of trajectory CSV lines.

A line is valid if its first 25 comma-separated fields can all be cast to their column types. Fields
may be double-quoted, numbers may be padded with whitespace, and extra fields are ignored.
Spark's CSV reader cannot enforce this rule: it accepts empty fields, ``1.5d`` and hexadecimal, and
only validates the columns that a query reads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from gapwatch.functions.evaluation import evaluate_once_per_row
from gapwatch.functions.numeric import all_of
from gapwatch.schemas import DOUBLE, LONG, TRACK_SCHEMA

# Accepted number formats. Quantifiers are possessive, so a malformed line fails in linear time.
_NUMBER_PATTERNS = {
    LONG: r"[+-]?+\d++",
    DOUBLE: r"(?i:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)|nan)",
}
_FIELD_PATTERNS = {
    dtype: rf'(?:\s*+{pattern}|"\s*+{pattern}\s*+")\s*+'
    for dtype, pattern in _NUMBER_PATTERNS.items()
}
_VALID_LINE_PATTERN = (
    "^"
    + ",".join(_FIELD_PATTERNS[field.dataType] for field in TRACK_SCHEMA)
    + r"(?:,|\z)"
)
_DELIMITED_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'
_INTEGER_POSITIONS = [
    index for index, field in enumerate(TRACK_SCHEMA) if field.dataType == LONG
]


def _strip_quotes(text: Column) -> Column:
    return replace(text, lit('"'))


def with_track_fields(lines: DataFrame) -> DataFrame:
    """Add the 25 track columns parsed from ``line`` and a ``valid`` flag for a successful parse."""
    line = col("line")
    # Numbers contain no commas, so a plain split is safe once the format has been validated.
    fields = when(
        line.rlike(_VALID_LINE_PATTERN),
        split(_strip_quotes(line), ",", len(TRACK_SCHEMA) + 1),
    )
    typed_columns = {
        field.name: col("_fields")[index].try_cast(field.dataType.simpleString())
        for index, field in enumerate(TRACK_SCHEMA)
    }
    integers_in_range = all_of(
        col(TRACK_SCHEMA[index].name).isNotNull() for index in _INTEGER_POSITIONS
    )
    return (
        lines.withColumn("_fields", fields)
        .select(*lines.columns, evaluate_once_per_row(**typed_columns))
        .withColumn("valid", integers_in_range)
    )


def parse_valid_tracks(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed track rows, passing through columns other than ``line``."""
    return with_track_fields(lines).filter("valid").drop("line", "valid")


def _is_castable(field: Column, place: Column) -> Column:
    is_integer = (
        field.rlike(rf"^{_FIELD_PATTERNS[LONG]}\z")
        & _strip_quotes(field).try_cast("long").isNotNull()
    )
    is_double = field.rlike(rf"^{_FIELD_PATTERNS[DOUBLE]}\z")
    return when(place.isin(_INTEGER_POSITIONS), is_integer).otherwise(is_double)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_valid_tracks`` drops, with ``reason`` and ``bad_field``.

    The reason is ``blank``, ``too_few_fields`` or ``bad_value``. ``bad_field`` is set only for
    ``bad_value`` and is the zero-based index of the first field that cannot be cast.
    """
    fields = regexp_extract_all(concat(lit(","), "line"), lit(_DELIMITED_FIELD_PATTERN))
    castable_flags = transform(F.slice("_fields", 1, len(TRACK_SCHEMA)), _is_castable)
    reason = (
        when(col("line").rlike(r"^[ \t]*+\z"), "blank")
        .when(size("_fields") < len(TRACK_SCHEMA), "too_few_fields")
        .otherwise("bad_value")
    )
    bad_field = when(reason == "bad_value", array_position(castable_flags, False) - 1)
    return (
        with_track_fields(lines)
        .filter(~col("valid"))
        .withColumn("_fields", fields)
        .select(
            *lines.columns,
            reason.alias("reason"),
            bad_field.cast("int").alias("bad_field"),
        )
    )
