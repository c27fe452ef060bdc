"""Declared shapes of the flat user, the topic message and the keyed table."""

from pyspark.sql import types as T

# The 12 text fields of a flat user, in declared order.
FLAT_FIELDS = [
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
]

# The 11 fields that follow the key.
VALUE_FIELDS = FLAT_FIELDS[1:]

# Columns of the keyed user table: the flat user plus the write time.
TABLE_COLUMNS = FLAT_FIELDS + ["ingested_at"]

# Columns a topic message carries (those of Spark's Kafka source).
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

# Position of a message: unique per message, shared by copies landed twice.
POSITION = ["topic", "partition", "offset"]

# Which of two messages is the later one, compared from left to right.
VERSION_ORDER = ["kafka_ts", "partition", "offset"]

DEFAULT_TOPIC = "users_created"

# Most messages one micro-batch may admit.
MAX_MESSAGES_PER_BATCH = 10_000

# How often the consumer starts a micro-batch.
TRIGGER_SECONDS = 10

USER_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in FLAT_FIELDS])

TABLE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in FLAT_FIELDS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# A checked message in the log of the keyed table, with the micro-batch that brought it.
LOG_SCHEMA = T.StructType(
    [
        *TABLE_SCHEMA.fields,
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)
