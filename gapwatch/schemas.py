"""Schemas and keys for tables and messages. Units are metres and seconds."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(struct: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by ``schema``."""
    return {field.name: field.dataType for field in struct}


FRAMES_PER_SECOND = 5

# Ids are only unique within a recording. A scene is everything visible in one frame.
VEHICLE_KEY = ["recording_id", "id"]
VEHICLE_FRAME_KEY = ["recording_id", "id", "frame"]
SCENE_KEY = ["recording_id", "frame"]

# Measurement and neighbour columns of a track row, in CSV order.
MEASUREMENT_COLUMNS = [
    "x",
    "y",
    "width",
    "height",
    "x_velocity",
    "y_velocity",
    "x_acceleration",
    "y_acceleration",
    "front_sight_distance",
    "back_sight_distance",
    "dhw",
    "thw",
    "ttc",
    "preceding_x_velocity",
]
NEIGHBOUR_COLUMNS = [
    "preceding_id",
    "following_id",
    "left_preceding_id",
    "left_alongside_id",
    "left_following_id",
    "right_preceding_id",
    "right_alongside_id",
    "right_following_id",
]

TRACK_SCHEMA = schema(
    frame=LONG,
    id=LONG,
    **dict.fromkeys(MEASUREMENT_COLUMNS, DOUBLE),
    **dict.fromkeys(NEIGHBOUR_COLUMNS, LONG),
    lane_id=LONG,
)
LOADED_TRACK_SCHEMA = schema(
    recording_id=LONG, **column_types(TRACK_SCHEMA), loaded_at=TIMESTAMP
)
TRACK_LINE_SCHEMA = schema(
    file_name=STRING,
    line_no=LONG,
    recording_id=LONG,
    delivered_at=TIMESTAMP,
    line=STRING,
)

SUMMARY_SCHEMA = schema(
    id=LONG,
    average_velocity=DOUBLE,
    average_acceleration=DOUBLE,
    min_ttc=DOUBLE,
    max_ttc=DOUBLE,
)
RISK_SCHEMA = schema(id=LONG, risk=DOUBLE, average_velocity=DOUBLE, min_ttc=DOUBLE)
ALERT_SCHEMA = schema(id=STRING, risk=DOUBLE, avg_vel=DOUBLE, min_ttc=DOUBLE)
MESSAGE_SCHEMA = schema(
    message_id=LONG, sent_at=TIMESTAMP, arrived_at=TIMESTAMP, payload=STRING
)

RECORDING_SCHEMA = schema(
    recording_id=LONG, site_id=LONG, started_at=TIMESTAMP, weather=STRING
)
SITE_SCHEMA = schema(site_id=LONG, site_name=STRING, lane_count=INT, speed_limit=DOUBLE)
VERDICT_SCHEMA = schema(
    review_id=LONG, recording_id=LONG, id=LONG, dangerous=BOOLEAN, remark=STRING
)
