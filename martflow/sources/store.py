"""Writers for the stores the jobs keep: snapshots, partitioned tables, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new snapshot at ``path`` and return a reader over it.

    The snapshot is a new folder: a table is never overwritten while it is
    being read, and reading it back cuts the lineage of the job that made it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def export(df: DataFrame, path: str, fmt: str = "csv", columns: list[str] | None = None) -> None:
    """Write a report with fixed columns, in order, as CSV (with header), JSON or Parquet."""
    out = df.select(*(columns or df.columns))
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
