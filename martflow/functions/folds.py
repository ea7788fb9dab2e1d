"""Sequential rules over sorted groups, one pass per partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def fold_groups(
    df: DataFrame, keys: list[str], order: list[str], schema: str, start: Callable[[], object]
) -> DataFrame:
    """Run a stateful rule over the rows of each group in order.

    Rows shuffle once by ``keys`` and arrive sorted, so a task holds the state of
    one group, never its rows.  ``start()`` makes that state; its ``push(*values)``
    takes the columns other than the keys, and it and ``finish()`` return result
    rows without the keys, which are put in front of them.
    """
    values = [c for c in df.columns if c not in keys]
    target = to_arrow_schema(StructType.fromDDL(schema))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            rows: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = row[: len(keys)]
                if state is None or key != current:
                    if state is not None:
                        rows += [(*current, *r) for r in state.finish()]
                    current, state = key, start()
                rows += [(*key, *r) for r in state.push(*row[len(keys) :])]
            yield table(rows)
        if state is not None:
            yield table([(*current, *r) for r in state.finish()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(target)]
        return pa.RecordBatch.from_arrays(columns, schema=target)

    ordered = df.select(*keys, *values).repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(fold, schema)
