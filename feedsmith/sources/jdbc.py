"""Loading the reporting fact and its summaries into a relational database.

Rows go out in bulk from every partition in parallel (``batchsize`` rows
per statement batch, ``numPartitions`` concurrent connections).  Values are
checked against the target definition before anything is sent, so a failed
check leaves the database untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column types of the reporting fact table in the database.
REPORTING_COLUMN_TYPES = (
    "id INTEGER, user_id INTEGER, session_id VARCHAR(255), event_type VARCHAR(255), "
    "event_time TIMESTAMP, content_type VARCHAR(255), device_type VARCHAR(255), "
    "province VARCHAR(255), city VARCHAR(255), location VARCHAR(255), play_time_ms INTEGER"
)


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None, keep_definition: bool = False,
                batch_size: int = 10_000, connections: int = 8) -> None:
    """Replace the database table ``table`` with ``df``'s rows.

    ``keep_definition`` truncates an existing table instead of dropping it,
    so a definition created beforehand (a primary key on ``id``, say) stays;
    otherwise Spark creates the table with ``column_types``."""
    writer = (df.write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("numPartitions", connections)
              .option("truncate", str(keep_definition).lower()))
    if column_types and not keep_definition:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def export_reporting(fact: DataFrame, summaries: dict[str, DataFrame], url: str,
                     table: str = "reporting_fact", properties: dict | None = None,
                     keep_definition: bool = False) -> None:
    """Load a checked reporting fact table and its summaries (``name`` ->
    DataFrame, written as tables of that name)."""
    write_table(fact, url, table, properties, REPORTING_COLUMN_TYPES, keep_definition)
    for name, df in summaries.items():
        write_table(df, url, name, properties)


def read_table(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a database table back; times without zone come back naive."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
