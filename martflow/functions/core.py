"""Column expressions and small DataFrame idioms shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)

# Order statuses that do not count as revenue.
NON_REVENUE_STATUSES = ("cancelled", "failed")

# The nine clickstream event types the tracker sends.
TRACKING_EVENT_TYPES = (
    "page_view",
    "product_view",
    "search",
    "add_to_cart",
    "remove_from_cart",
    "checkout",
    "purchase",
    "checkout_error",
    "login",
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast to the money type, ``decimal(18,2)``."""
    return col(c).cast(MONEY)


def half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero (Spark's decimal ``round``)."""
    return F.round(col(c), scale)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_revenue(status: str | Column = "status") -> Column:
    """True for orders that count as revenue (not cancelled or failed)."""
    return ~col(status).isin(*NON_REVENUE_STATUSES)


def norm_type(c: str | Column = "event_type") -> Column:
    return F.lower(F.trim(col(c)))


def top_category(path: str | Column = "category_path") -> Column:
    """The top-level category: the second name of the path, counted from 1."""
    return F.try_element_at(col(path), F.lit(2))


def ts(value: str | _dt.datetime | _dt.date) -> Column:
    """A UTC timestamp literal, whatever the session time zone."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    text = str(value).replace("T", " ").rstrip("Z")
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text + "Z").cast("timestamp")


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(str(value)[:10]).cast("date")


def epoch_seconds(c: str | Column) -> Column:
    """Seconds since the epoch as a double (microsecond precision)."""
    return F.unix_micros(col(c)).cast("double") / 1_000_000.0


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / 1_000_000.0


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded toward negative infinity."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dedupe_by_id(
    df: DataFrame,
    id_col: str = "event_id",
    first: tuple[str, ...] = ("received_at",),
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Count each repeated id once, keeping its earliest arrival.

    ``columns`` names what the caller reads besides the id and ``first``; nothing
    else is then scanned, shuffled or sorted.

    Repeats are not always exact copies, so the kept row is fixed by a total
    order: the ``first`` columns, then every other column in table order,
    ascending with NULLs last (so the most complete of equal rows wins).
    Rows without an id are not repeats of anything and are all kept; they are
    split off first so that they never gather in one window partition.
    """
    if columns is not None:
        df = df.select(*[c for c in df.columns if c in (id_col, *first, *columns)])
    orderable = [
        f.name
        for f in df.schema.fields
        if f.name != id_col and f.name not in first and not isinstance(f.dataType, (T.MapType, T.ArrayType))
    ]
    order = [F.col(c).asc_nulls_last() for c in (*first, *orderable)]
    with_id = df.filter(F.col(id_col).isNotNull())
    without_id = df.filter(F.col(id_col).isNull())
    return first_per_key(with_id, [id_col], order).unionByName(without_id)


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines with repeated ``item_id`` rows counted once.

    Rows that share an ``item_id`` are exact copies, so any one may stand for
    the others; ``dropDuplicates`` is a hash aggregate with a map-side combine.
    """
    return order_lines.dropDuplicates(["item_id"])


def json_str(doc: str | Column, path: str) -> Column:
    """A JSON field as text, only if it is a JSON string."""
    v = F.try_parse_json(col(doc))
    return F.when(
        F.schema_of_variant(F.try_variant_get(v, path, "variant")) == F.lit("STRING"),
        F.try_variant_get(v, path, "string"),
    )
