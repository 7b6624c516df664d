"""Column names, null tokens and target table schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that count as missing when they are a whole field (pandas' default
# NA tokens); matching is exact: case matters and nothing is trimmed.
NULL_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Header of a delivered CSV feed file, mapped to the raw column names used for
# the typed feed (the nine feed columns, in their usual file order).
HEADER_TO_COLUMN = {
    "Iduser": "iduser",
    "start watching": "start_watching",
    "Device Id": "device_id",
    "Province": "province",
    "City": "city",
    "Content Name": "content_name",
    "Playing Time Millisecond": "playing_time_ms",
    "Content Type": "content_type",
    "Device Type": "device_type",
}

FEED_COLUMNS = list(HEADER_TO_COLUMN.values())

# Raw feed column -> name it is loaded under.
LOADED_NAMES = {
    "iduser": "user_id",
    "start_watching": "start_watching",
    "device_id": "session_id",
    "province": "province",
    "city": "city",
    "content_name": "event_type",
    "playing_time_ms": "play_time_ms",
    "content_type": "content_type",
    "device_type": "device_type",
}

DEDUP_KEY = ["user_id", "session_id", "event_type"]

# Columns of the reporting fact table without its id, in table order.
REPORTING_COLUMNS = [
    "user_id", "session_id", "event_type", "event_time", "content_type",
    "device_type", "province", "city", "location", "play_time_ms",
]
ENRICHED_COLUMNS = [
    "user_id", "session_id", "event_type", "event_time", "content_type",
    "device_type", "location", "play_time_ms",
]
BASIC_COLUMNS = ["user_id", "session_id", "event_type", "event_time"]

TEXT_LIMIT = 255
INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647
USER_ID_MAX = 1_200_000_000

# Missing start times become this instant in the tolerant profile.
EPOCH = "1970-01-01 00:00:00"

FEED_DECIMAL = "decimal(38,9)"


def fact_schema(columns: list[str], id_type: T.DataType = T.IntegerType()) -> T.StructType:
    """Spark schema of a fact table holding ``columns`` after a leading id."""
    types = {
        "user_id": T.IntegerType(),
        "event_time": T.TimestampNTZType(),
        "play_time_ms": T.IntegerType(),
    }
    fields = [T.StructField("id", id_type, False)]
    fields += [T.StructField(c, types.get(c, T.StringType()), True) for c in columns]
    return T.StructType(fields)


REPORTING_SCHEMA = fact_schema(REPORTING_COLUMNS)
ENRICHED_SCHEMA = fact_schema(ENRICHED_COLUMNS)
BASIC_SCHEMA = fact_schema(BASIC_COLUMNS)
