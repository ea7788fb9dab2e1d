"""Declared schemas of the shop's tables.

Batch reads take the Parquet footer's types; streaming reads need a schema up
front, and these are the ones the feeds are declared with.  Money is
``decimal(18,2)``, times are UTC instants.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TRACKING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("revenue", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("metadata", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DOMAIN_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_version", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("aggregate_id", T.StringType()),
        T.StructField("sequence_number", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("traceparent", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

SCHEMAS = {
    "tracking_events": TRACKING_EVENTS,
    "domain_events": DOMAIN_EVENTS,
}
