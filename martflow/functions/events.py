"""Helpers for the service event feed: envelope dedupe and typed payload fields.

Payloads are JSON text.  They are parsed once into a ``VARIANT`` column and
fields are read with their JSON type checked, so a number sent as text or a
truncated document never passes as a valid value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.core import dedupe_by_id

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def payload(c: str = "data") -> Column:
    """The payload parsed as a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(F.col(c))


def jtype(v: Column, field: str) -> Column:
    """The JSON type name of a field (``STRING``, ``BIGINT``, ``DECIMAL(..)``, ``OBJECT``...)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def vstr(v: Column, field: str) -> Column:
    """A field that is a JSON string, else NULL."""
    return F.when(jtype(v, field) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


def vtext(v: Column, field: str) -> Column:
    """Any scalar field as text (numbers too); NULL when absent or null."""
    return F.try_variant_get(v, f"$.{field}", "string")


def is_number(v: Column, field: str) -> Column:
    t = jtype(v, field)
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | F.startswith(t, F.lit("DECIMAL"))


def is_integer(v: Column, field: str) -> Column:
    return jtype(v, field).isin(*INTEGER_TYPES)


def vnum(v: Column, field: str, dtype: str = "decimal(38,10)") -> Column:
    """A field that is a JSON number, cast to ``dtype``; else NULL."""
    return F.when(is_number(v, field), F.try_variant_get(v, f"$.{field}", dtype))


def vint(v: Column, field: str) -> Column:
    """A field that is a JSON integer, as a long; else NULL."""
    return F.when(is_integer(v, field), F.try_variant_get(v, f"$.{field}", "long"))


def domain_events(events: DataFrame, types: tuple[str, ...] | None = None) -> DataFrame:
    """Envelopes of the given types, each event id once (earliest arrival), with
    the payload parsed into column ``v``."""
    ev = events if types is None else events.filter(F.col("event_type").isin(*types))
    return dedupe_by_id(ev).withColumn("v", payload())


def event_order() -> Column:
    """Event order: event time, then event id (rows without an id last)."""
    return F.struct("event_time", F.col("event_id").isNull().alias("no_id"), "event_id")
