"""Product records from outside: merging a second shop and importing sellers' files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HIGHEST_PRICE = 1_000_000_000


def merge_sources(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Product records of two shops as one, with what to send back and what to review.

    Name and brand: the newer one, this shop's on a tie.  Stock: this shop's.  Coupon
    uses: the sum.  Price: this shop's, and ``review`` marks another price there.  A
    value that one side lacks comes from the other.  ``change`` tells whether the
    product is new here (``insert``), altered (``update``) or ``same``; ``send_back``
    whether the second shop's name, brand or stock differs from the result.
    """
    t, i = target.alias("t"), incoming.alias("i")

    def newer(name: str) -> Column:
        there, here = F.col(f"i.{name}_updated_at"), F.col(f"t.{name}_updated_at")
        takes = F.col(f"i.{name}").isNotNull() & (F.coalesce(there > here, there.isNotNull() & here.isNull()))
        return F.when(takes, F.col(f"i.{name}")).otherwise(F.coalesce(f"t.{name}", f"i.{name}"))

    uses = F.coalesce("t.coupon_uses", F.lit(0)) + F.coalesce("i.coupon_uses", F.lit(0))
    merged = {
        "name": newer("name"),
        "brand": newer("brand"),
        "stock_quantity": F.coalesce("t.stock_quantity", "i.stock_quantity"),
        "list_price": F.coalesce("t.list_price", "i.list_price"),
        "coupon_uses": uses,
    }

    def differs(side: str, names) -> Column:
        tests = [~merged[n].eqNullSafe(F.col(f"{side}.{n}")) for n in names]
        return F.array_contains(F.array(*tests), True)

    change = F.when(F.col("t.product_id").isNull(), "insert").when(differs("t", merged), "update").otherwise("same")
    return t.join(i, F.col("t.product_id") == F.col("i.product_id"), "full").select(
        F.coalesce("t.product_id", "i.product_id").alias("product_id"),
        *[c.alias(n) for n, c in merged.items()],
        change.alias("change"),
        differs("i", ("name", "brand", "stock_quantity")).alias("send_back"),
        F.coalesce(F.col("t.list_price") != F.col("i.list_price"), F.lit(False)).alias("review"),
    )


def import_products(rows: DataFrame, products: DataFrame) -> DataFrame:
    """The outcome of every line of sellers' product files, good lines taking effect.

    A line needs a SKU, a name, a price above zero and within range, and a whole-number
    category if any.  SKUs compare trimmed and in upper case.  The last good line
    of a SKU counts, earlier ones are ``superseded``.  A SKU of another seller is
    refused.  ``outcome`` is ``created``, ``updated``, ``superseded`` or ``rejected``,
    the latter with all its ``errors``.
    """

    def text(name: str) -> Column:
        return F.nullif(F.trim(F.col(name)), F.lit(""))

    known = products.filter("deleted_at IS NULL").groupBy(F.upper(F.trim("sku")).alias("sku"))
    known = known.agg(F.min_by("product_id", "product_id").alias("product_id"), F.min_by("seller_id", "product_id").alias("owner"))
    read = rows.select(
        "row_id",
        "seller_id",
        F.upper(text("sku")).alias("sku"),
        text("name").alias("name"),
        text("price").try_cast("decimal(18,2)").alias("price"),
        text("category_id").try_cast("long").alias("category_id"),
        text("category_id").isNotNull().alias("placed"),
    ).join(known, "sku", "left")
    checks = {
        "sku missing": F.col("sku").isNull(),
        "name missing": F.col("name").isNull(),
        "price malformed or missing": F.col("price").isNull(),
        "price out of range": (F.col("price") <= 0) | (F.col("price") > HIGHEST_PRICE),
        "category malformed": F.col("placed") & F.col("category_id").isNull(),
        "sku of another seller": F.col("owner") != F.col("seller_id"),
    }
    errors = F.array_compact(F.array(*[F.when(failed, F.lit(what)) for what, failed in checks.items()]))
    judged = read.withColumn("errors", errors).withColumn("good", F.size("errors") == 0)
    # Bad lines carry their own id as key, so lines without a SKU don't gather in one task.
    key = F.when(F.col("good"), F.col("sku")).otherwise(F.col("row_id").cast("string"))
    later = Window.partitionBy("good", "key").orderBy(F.desc("row_id"))
    outcome = (
        F.when(~F.col("good"), "rejected")
        .when(F.col("turn") > 1, "superseded")
        .when(F.col("product_id").isNull(), "created")
        .otherwise("updated")
    )
    return judged.withColumn("key", key).withColumn("turn", F.row_number().over(later)).select(
        "row_id", "seller_id", "product_id", "sku", "name", "price", "category_id", outcome.alias("outcome"), "errors"
    )
