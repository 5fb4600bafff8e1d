"""Declared schemas of the raw event files and the star schema tables.

Files are always read with these schemas, never with schema inference.
"""

from pyspark.sql import types as T

# Raw events as delivered: text columns hold the file's text unparsed.
EVENT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The columns of a delivered CSV file.
DELIVERED_EVENT = T.StructType(EVENT_LOG.fields[:7])

# Cleaned, typed rows as they land in the keyless staging table.
STAGING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("value", T.DecimalType(10, 2)),
    ]
)

DIM_USER = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

DIM_EVENT_TYPE = T.StructType(
    [
        T.StructField("event_type_id", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
    ]
)

FACT_EVENT = T.StructType(
    [
        T.StructField("event_key", T.LongType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_type_id", T.IntegerType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("value", T.DecimalType(10, 2)),
    ]
)

TABLES = {
    "event_log": EVENT_LOG,
    "staging_events": STAGING_EVENTS,
    "dim_user": DIM_USER,
    "dim_event_type": DIM_EVENT_TYPE,
    "fact_event": FACT_EVENT,
    "web_event": FACT_EVENT,
}

# Column limits of the star tables: longest text and the bound on amounts.
MAX_SESSION_ID_CHARS = 255
MAX_EVENT_TYPE_CHARS = 100
MAX_COUNTRY_CHARS = 100
AMOUNT_LIMIT = 100_000_000  # decimal(10,2) holds amounts strictly below this

STAGING_COLUMNS = [f.name for f in STAGING_EVENTS]
FACT_COLUMNS = [f.name for f in FACT_EVENT]
