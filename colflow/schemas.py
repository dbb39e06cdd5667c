"""Declared record schemas of the platform's datasets.

The field lists and their order are part of the file formats: readers bind by name, and writers emit
columns in exactly this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event log written by the app SDK: 22 optional strings, then the parameter map (keys required,
# values optional). The order is the on-disk column order.
EVENT_STRING_FIELDS = [
    "os", "phone_udid2", "phone_softversion", "last_cpid", "package_name", "appkey", "sdk_version",
    "cpid", "currentnetworktype", "type", "phone_imei", "phone_apn", "phone_udid", "gatewayip",
    "phone_mac", "phone_imsi", "phone_city", "src_code", "status", "time", "event_id", "server_time",
]
EVENT_MAP_FIELD = "event_paralist"
EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in EVENT_STRING_FIELDS]
    + [T.StructField(EVENT_MAP_FIELD, T.MapType(T.StringType(), T.StringType(), True), True)]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Event schema as stored in day folders: the event fields plus the receipt day.
EVENT_TABLE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("ds", T.StringType(), True)])

# Four-column view of the event log used by readers that request a schema.
EVENT_READ_SCHEMA = T.StructType(
    [
        T.StructField("os", T.StringType(), True),
        T.StructField("event_id", T.StringType(), True),
        T.StructField(EVENT_MAP_FIELD, T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("server_time", T.StringType(), True),
    ]
)

# Payout record carried as a string map; every field is a required string.
PAYOUT_RECORD_FIELDS = ["gid", "agent_id", "agent_name", "product_id", "product_name", "date_type", "value"]
PAYOUT_RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType(), False) for n in PAYOUT_RECORD_FIELDS])

# Reader account with a nested group; every field is required when written.
ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("age", T.IntegerType(), False),
        T.StructField(
            "group1",
            T.StructType(
                [T.StructField("test1", T.StringType(), False), T.StructField("test2", T.StringType(), False)]
            ),
            False,
        ),
    ]
)

# Monthly payout summary per content provider and product.
SUMMARY_FIELDS = ["agent_id", "agent_name", "product_id", "product_name", "value", "type"]
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("agent_id", T.IntegerType(), True),
        T.StructField("agent_name", T.StringType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("product_name", T.StringType(), True),
        T.StructField("value", T.DecimalType(18, 2), True),
        T.StructField("type", T.IntegerType(), True),
        T.StructField("ds", T.StringType(), True),
    ]
)

# Nested summary record: four scalars and a value/type group, all required.
NESTED_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("agent_id", T.IntegerType(), False),
        T.StructField("agent_name", T.StringType(), False),
        T.StructField("product_id", T.IntegerType(), False),
        T.StructField("product_name", T.StringType(), False),
        T.StructField(
            "family",
            T.StructType(
                [T.StructField("value", T.StringType(), False), T.StructField("type", T.IntegerType(), False)]
            ),
            False,
        ),
    ]
)

# Text lines with their location: the file and the byte offset where the line starts.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
