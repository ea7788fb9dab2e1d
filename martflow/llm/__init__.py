"""Jobs that turn a text corpus into training data: token counts, quality
rules, near-duplicate removal, secret scans, source mixing, sharding, token
files, packing and chat formatting.

Each module holds the operators over DataFrames and a job
``name(spark, path)`` that applies them to the tables under ``path``.
"""
