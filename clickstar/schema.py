"""Schemas of the broker records, the decoded event and the star schema."""

from pyspark.sql import types as T

# The 14 fields of a click event message, in the order the shop documents them.
EVENT_FIELDS = (
    "id",
    "api_version",
    "collection",
    "current_url",
    "device_id",
    "email",
    "ip",
    "local_time",
    "option",
    "product_id",
    "referrer_url",
    "store_id",
    "time_stamp",
    "user_agent",
)

# Every field is text except the epoch timestamp.  Nested values such as the
# option list stay as compact JSON text, so no message shape is lost.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "time_stamp" else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)

# Columns of a broker record, as a Kafka source yields them.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
    ]
)

# Agent labels and their surrogate keys.
AGENT_COLUMNS = (
    "browser_family",
    "browser_version",
    "os_family",
    "os_version",
    "browser_key",
    "os_key",
)

# The warehouse fact table, one row per accepted message.
FACT_COLUMNS = (
    "id",
    "time_stamp",
    "ip",
    "device_id",
    "api_version",
    "store_id",
    "local_time",
    "current_url",
    "referrer_url",
    "email",
    "collection",
    "product_id",
    "option",
    "browser_key",
    "os_key",
    "tld",
    "date_key",
)

_FACT_TYPES = {"time_stamp": T.LongType(), "date_key": T.DateType()}
FACT_SCHEMA = T.StructType(
    [T.StructField(c, _FACT_TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS]
)

DIM_BROWSER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("browser_key", "browser_family", "browser_version")]
)
DIM_OS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("os_key", "os_family", "os_version")]
)
DIM_TLD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ("tld", "country_name")]
)

DIM_STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType(), True),
        T.StructField("tld", T.StringType(), True),
        T.StructField("first_day", T.DateType(), True),
    ]
)

# Key (one column or several) and label columns of each insert-only dimension.
DIMENSIONS = {
    "browser": ("browser_key", ("browser_family", "browser_version"), DIM_BROWSER_SCHEMA),
    "os": ("os_key", ("os_family", "os_version"), DIM_OS_SCHEMA),
    "tld": ("tld", ("country_name",), DIM_TLD_SCHEMA),
    "store": (["store_id", "tld"], ("first_day",), DIM_STORE_SCHEMA),
}
