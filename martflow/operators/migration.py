"""Migration: stable ids for legacy integer keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_MAP_SCHEMA = "entity string, legacy_id bigint, stable_id string"


def stable_id(entity: Column, legacy: Column) -> Column:
    """A UUID-shaped id from MD5 of ``entity:legacy_id``: the same in every run
    and every engine, with no counter to coordinate across tasks."""
    h = F.md5(F.concat_ws(":", entity, legacy.cast("string")))
    return F.concat_ws("-", *[F.substring(h, s, n) for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def extend_id_map(id_map: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """The id map with an entry for every legacy key it lacks.

    ``keys`` maps an entity name to a one-column frame of its legacy ids.
    Existing entries are kept as they are (ids never change once issued);
    new keys get :func:`stable_id`.  Each entity's keys are de-duplicated and
    anti-joined with the map on (entity, legacy_id).
    """
    new = None
    for entity, df in keys.items():
        k = df.select(F.col(df.columns[0]).cast("long").alias("legacy_id")).filter(F.col("legacy_id").isNotNull()).distinct()
        k = k.select(F.lit(entity).alias("entity"), "legacy_id")
        new = k if new is None else new.unionByName(k)
    fresh = new.join(id_map.select("entity", "legacy_id"), ["entity", "legacy_id"], "left_anti")
    return id_map.select("entity", "legacy_id", "stable_id").unionByName(
        fresh.select("entity", "legacy_id", stable_id(F.col("entity"), F.col("legacy_id")).alias("stable_id"))
    )


def remap(df: DataFrame, id_map: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each legacy key column with ``<name>_uid`` from the id map, in place.

    ``columns`` maps a column to its entity.  Each lookup is a left join on
    the legacy id against that entity's slice of the map (one row per key),
    so rows are never multiplied and NULL keys stay NULL.
    """
    order = [f"{c}_uid" if c in columns else c for c in df.columns]
    out = df
    for c, entity in columns.items():
        m = id_map.filter(F.col("entity") == entity).select(
            F.col("legacy_id").alias(f"_{c}_legacy"), F.col("stable_id").alias(f"{c}_uid")
        )
        out = out.join(m, out[c] == m[f"_{c}_legacy"], "left").drop(f"_{c}_legacy", c)
    return out.select(*order)
