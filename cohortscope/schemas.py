"""Fixed schemas of the source tables and of the stored log table."""

from __future__ import annotations

from pyspark.sql import types as T

CLASSES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("program_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("aasm_state", T.StringType()),
        T.StructField("started_at", T.DateType()),
        T.StructField("finished_at", T.DateType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("group_class_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("aasm_state", T.StringType()),
    ]
)

LEAVES = T.StructType(
    [
        T.StructField("group_class_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("finish_date", T.DateType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("key", T.StringType()),
        T.StructField("number_value", T.DecimalType(9, 1)),
        T.StructField("string_value", T.StringType()),
        T.StructField("source", T.IntegerType()),
        T.StructField("measurement_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("provider", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

# Source table name -> schema.  The names are those of the stored Parquet
# tables; a JDBC source maps its own table names onto these.
SOURCES = {
    "cohort_classes": CLASSES,
    "class_orders": ORDERS,
    "service_leaves": LEAVES,
    "body_entries": ENTRIES,
    "device_documents": DOCUMENTS,
}

KEY_MAX_LENGTH = 64
VALUE_MAX_LENGTH = 32

# Stored log table: (name, type, max length, description), in table order.
LOG_FIELDS = [
    ("program_id", T.LongType(), None, "Programme the class belongs to (program id)"),
    ("class_id", T.LongType(), None, "Class (cohort) id"),
    ("started_at", T.DateType(), None, "First day of the class"),
    ("finished_at", T.DateType(), None, "End day of the class; this day is excluded"),
    ("key", T.StringType(), KEY_MAX_LENGTH, "Metric name"),
    ("client_id", T.LongType(), None, "Participant of the class"),
    ("week", T.IntegerType(), None, "ISO week number of the reading (no year); baseline rows: ISO week of the start minus 1"),
    ("which_day", T.IntegerType(), None, "Day of the class counted from 1; 0 on baseline rows"),
    ("date", T.DateType(), None, "Day of the reading"),
    ("value", T.StringType(), VALUE_MAX_LENGTH, "Reading as text"),
    (
        "source",
        T.IntegerType(),
        None,
        "Device code: -1 unknown, 0 fora, 1 omron, 2 InBody, 3 FileUpload, 4 AbdominalUltrasound, "
        "5 soft_bio, 6 imedtac, 7 TG3D, 8 app, 9 pro_web, 10 accu, 11 phalanx, 12 tanita, 13 manual",
    ),
    ("by_measurements", T.LongType(), None, "Device document id the row came from; 0 means no document"),
    ("user_id", T.LongType(), None, "Dietitian who leads the class (staff id, not a client)"),
]

LOG_COLUMNS = [name for name, _, _, _ in LOG_FIELDS]

LOG_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            dtype,
            nullable=False,
            metadata={"comment": comment, **({"max_length": length} if length else {})},
        )
        for name, dtype, length, comment in LOG_FIELDS
    ]
)

REJECT_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True, f.metadata) for f in LOG_SCHEMA.fields]
    + [T.StructField("reason", T.StringType())]
)

# Columns that group log rows of one measurement (everything but key, value
# and which_day).
MEASUREMENT_GROUP = [
    "program_id",
    "class_id",
    "started_at",
    "finished_at",
    "client_id",
    "week",
    "date",
    "source",
    "by_measurements",
    "user_id",
]
WITHIN_GROUP = ["key", "which_day", "value"]
