"""Table access: declared schemas and a reader for a folder of Parquet tables."""

from martflow.sources.tables import Tables, scratch_dir

__all__ = ["Tables", "scratch_dir"]
