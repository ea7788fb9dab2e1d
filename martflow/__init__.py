"""martflow: commerce analytics on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``martflow.operators``)
and Structured Streaming jobs (``martflow.streaming``) over the tables of an
online shop: clickstream and service event feeds, orders and lines, payments,
settlements, catalog, prices, stock, reviews and returns.

``martflow.plans`` wires those operators to a folder of Parquet tables: every
job there takes ``(spark, path)`` and returns a lazy DataFrame, so Catalyst sees
the whole plan, from the scans to the last aggregate.
"""

__version__ = "0.1.0"
