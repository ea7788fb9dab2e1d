"""Jobs over a folder of the shop's Parquet tables.

Each job takes ``(spark, path)`` plus keyword parameters with sensible
defaults, reads the tables it needs through :class:`martflow.sources.Tables`,
and returns the lazy result of one operator from :mod:`martflow.operators`.
Jobs whose result can be stated in SQL keep that statement beside them as
``<job>.sql``; the test suite asks DuckDB the same question and compares.
"""

from __future__ import annotations

import pathlib

_HERE = pathlib.Path(__file__).resolve().parent


def statement(area: str, job: str) -> str:
    """The SQL statement of a job's result, as kept beside the job."""
    return (_HERE / area / f"{job}.sql").read_text()
