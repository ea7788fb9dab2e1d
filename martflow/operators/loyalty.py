"""Loyalty: the points ledger, balances, and monthly tiers from trailing 12-month spend."""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import distinct_lines, money, ratio, top_category
from martflow.functions.folds import fold_groups
from martflow.functions.windows import trailing_sum

WELCOME_POINTS = 500
LEAST_REDEMPTION = 100
# Points multiplier per top-level category (others earn 1).
CATEGORY_FACTORS = (("Electronics", 2.0), ("Fashion", 1.5), ("Books", 1.2))
# Tiers by trailing 12-month spend: (tier, lowest spend, points multiplier), highest first.
TIERS = (("platinum", 50_000_000, 2.0), ("gold", 15_000_000, 1.5), ("silver", 5_000_000, 1.2), ("bronze", 0, 1.0))


def tier_of(spend: Column) -> Column:
    out = F.lit("bronze")
    for name, lo, _ in reversed(TIERS[:-1]):
        out = F.when(spend >= lo, F.lit(name)).otherwise(out)
    return out


def multiplier_of(spend: Column) -> Column:
    out = F.lit(1.0).cast("decimal(4,2)")
    for _, lo, m in reversed(TIERS[:-1]):
        out = F.when(spend >= lo, F.lit(m).cast("decimal(4,2)")).otherwise(out)
    return out


def _qualifying(orders: DataFrame) -> DataFrame:
    return orders.filter(
        (F.col("status") == "completed") & (F.col("currency") == "VND") & F.col("customer_id").isNotNull()
    )


def points_ledger(customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame, points_per: int = 1000) -> DataFrame:
    """Welcome bonus per account, and points per completed VND order.

    Line points are (line value / 1,000) x category factor; the order's sum is
    multiplied by the tier reached on the customer's completed spend in the
    12 months before the order, then floored.  Points are kept in thousandths
    as exact decimals until the final floor.
    """
    welcome = customers.select(
        "customer_id",
        F.lit("welcome").alias("source"),
        F.col("customer_id").alias("ref"),
        F.col("created_at").alias("earned_at"),
        F.lit(WELCOME_POINTS).cast("long").alias("points"),
    )
    o = _qualifying(orders).select("order_id", "customer_id", "created_at", "total_amount")
    factor = F.lit(1.0).cast("decimal(4,2)")
    for cat, f in reversed(CATEGORY_FACTORS):
        factor = F.when(F.col("category") == cat, F.lit(f).cast("decimal(4,2)")).otherwise(factor)
    line_milli = (
        distinct_lines(lines)
        .join(o.select("order_id"), "order_id")
        .join(products.select("product_id", top_category().alias("category")), "product_id", "left")
        .groupBy("order_id")
        .agg(F.sum((F.col("total_price") - F.col("discount_amount")) * factor).alias("milli"))
    )
    spend = trailing_sum(
        o, "customer_id", "created_at", "order_id", "spend_12m", value=F.col("total_amount"),
        months=12, include_lower=True, include_current=False,
    )
    j = spend.join(line_milli, "order_id", "left")
    total = F.coalesce("milli", F.lit(0)) * multiplier_of(F.coalesce("spend_12m", F.lit(0)))
    points = F.expr(f"CAST(floor(_total) AS BIGINT) div {points_per}")
    earned = j.withColumn("_total", total).select(
        "customer_id",
        F.lit("order").alias("source"),
        F.col("order_id").alias("ref"),
        F.col("created_at").alias("earned_at"),
        points.alias("points"),
    )
    return welcome.unionByName(earned)


def tiers(orders: DataFrame) -> DataFrame:
    """Tier changes per customer and month from spend over the 12 months ending that month."""
    o = _qualifying(orders).select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"), "total_amount")
    monthly = o.groupBy("customer_id", "month").agg(F.sum("total_amount").alias("spend"))
    last = orders.agg(F.max(F.trunc(F.to_date("created_at"), "month"))).scalar()
    firsts = monthly.groupBy("customer_id").agg(F.min("month").alias("first"))
    calendar = firsts.select("customer_id", F.sequence("first", last, F.expr("INTERVAL 1 MONTH")).alias("months")).select(
        "customer_id", F.explode("months").alias("month")
    )
    filled = calendar.join(monthly, ["customer_id", "month"], "left").withColumn("spend", F.coalesce("spend", F.lit(0)))
    w = Window.partitionBy("customer_id").orderBy("month")
    rolled = filled.withColumn("spend_12m", F.sum("spend").over(w.rowsBetween(-11, 0))).withColumn(
        "new_tier", tier_of(F.col("spend_12m"))
    )
    rolled = rolled.withColumn("old_tier", F.coalesce(F.lag("new_tier").over(w), F.lit("bronze")))
    return rolled.filter(F.col("old_tier") != F.col("new_tier")).select(
        "customer_id", "month", money("spend_12m").alias("spend_12m"), "old_tier", "new_tier"
    )


class PointsAccount:
    """One customer's points while earnings and redemptions arrive in time order.

    Each earning is a lot with a time of expiry; the oldest lots are spent first.
    """

    def __init__(self, as_of: int):
        self.as_of = as_of
        self.lots: deque[list[int]] = deque()
        self.earned = self.spent = self.expired = self.refused = 0

    def expire(self, now: int) -> None:
        while self.lots and self.lots[0][0] <= now:
            self.expired += self.lots.popleft()[1]

    def push(self, at: int, points: int, expires_at: int | None, most: int | None) -> list[tuple]:
        self.expire(at)
        if expires_at is not None:
            self.earned += points
            self.lots.append([expires_at, points])
        elif most is None or not LEAST_REDEMPTION <= points <= min(most, sum(n for _, n in self.lots)):
            self.refused += 1
        else:
            self.spent += points
            while points:
                part = min(points, self.lots[0][1])
                points -= part
                self.lots[0][1] -= part
                if not self.lots[0][1]:
                    self.lots.popleft()
        return []

    def finish(self) -> list[tuple]:
        self.expire(self.as_of)
        balance = sum(n for _, n in self.lots)
        following = self.lots[0] if self.lots else (None, None)
        return [(self.earned, self.spent, self.expired, self.refused, balance, *following)]


def balances(earnings: DataFrame, redemptions: DataFrame, orders: DataFrame, as_of: Column, point_value: int = 1) -> DataFrame:
    """Points earned, spent, expired and left per customer at ``as_of``.

    Points expire after 24 months.  A redemption takes at least 100 points, no more
    than the balance, and is worth at most half the order, a point being worth
    ``point_value`` VND; others are counted as refused.  Redemptions of a failed
    checkout gave their points back and are left out.
    """
    none = F.lit(None).cast("long")
    got = earnings.filter((F.col("earned_at") <= as_of) & (F.col("points") > 0)).select(
        "customer_id",
        F.unix_micros("earned_at").alias("at"),
        F.col("points").cast("long").alias("points"),
        F.unix_micros(F.col("earned_at") + F.expr("INTERVAL 24 MONTHS")).alias("expires_at"),
        none.alias("most"),
    )
    half = F.when(F.col("currency") == "VND", F.floor(F.col("total_amount") / (2 * point_value)).cast("long"))
    used = (
        redemptions.filter((F.col("redeemed_at") <= as_of) & ~F.col("checkout_failed"))
        .join(orders.select("order_id", half.alias("most")), "order_id", "left")
        .select("customer_id", F.unix_micros("redeemed_at").alias("at"), F.col("points").cast("long").alias("points"), none.alias("expires_at"), "most")
    )
    now = earnings.sparkSession.range(1).select(F.unix_micros(as_of)).first()[0]
    schema = (
        "customer_id long, earned long, spent long, expired long, refused long, balance long, "
        "next_expiry long, next_expiring long"
    )
    order = ["at", "expires_at", "points"]
    folded = fold_groups(got.unionByName(used), ["customer_id"], order, schema, lambda: PointsAccount(now))
    return folded.withColumn("next_expiry", F.timestamp_micros("next_expiry"))


def program_summary(earnings: DataFrame, redemptions: DataFrame, orders: DataFrame) -> DataFrame:
    """The loyalty programme month by month, from its first record to its last.

    Members are customers with an earning by the end of the month.  Their tiers follow
    the spend of the 12 months up to it; only months after a purchase are worked out per
    customer, all other members are bronze.  Redemptions of a failed checkout or
    under the least amount don't count.
    """
    month = lambda c: F.trunc(F.to_date(c), "month").alias("month")
    got = earnings.select("customer_id", month("earned_at"), "source", "points")
    asked = redemptions.select("customer_id", month("redeemed_at"), "points", "checkout_failed")
    used = asked.filter(~F.col("checkout_failed") & (F.col("points") >= LEAST_REDEMPTION))
    ends = got.select("month").unionByName(asked.select("month")).agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = ends.filter("a IS NOT NULL").select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))

    joined = got.groupBy("customer_id").agg(F.min("month").alias("since"))
    new = joined.groupBy(F.col("since").alias("month")).agg(F.count(F.lit(1)).alias("new_members"))
    seen = got.select("customer_id", "month").unionByName(used.select("customer_id", "month")).distinct()
    active = seen.join(joined, "customer_id").filter("since <= month").groupBy("month").agg(F.count(F.lit(1)).alias("active_members"))

    def of(source: str) -> Column:
        return F.sum(F.when(F.col("source") == source, F.col("points")).otherwise(0)).alias(f"{source}_points")

    earned = got.groupBy("month").agg(F.sum("points").alias("points_earned"), *map(of, ("order", "welcome", "referral")))
    spent = used.groupBy("month").agg(F.sum("points").alias("points_redeemed"), F.count(F.lit(1)).alias("redemptions"))

    monthly = _qualifying(orders).groupBy("customer_id", month("created_at")).agg(F.sum("total_amount").alias("spend"))
    counted = F.explode(F.sequence("month", F.add_months("month", 11), F.expr("INTERVAL 1 MONTH"))).alias("month")
    rolled = monthly.select("customer_id", "spend", counted).groupBy("customer_id", "month").agg(F.sum("spend").alias("spend"))
    raised = rolled.filter(F.col("spend") >= TIERS[-2][1]).join(joined, "customer_id").filter("since <= month")
    names = [name for name, *_ in TIERS[:-1]]
    tiers = raised.groupBy("month").agg(*[F.count_if(tier_of(F.col("spend")) == name).alias(name) for name in names])

    for part in (new, active, earned, spent, tiers):
        months = months.join(part, "month", "left")
    counts = [c for c in months.columns if c != "month"]
    months = months.na.fill(0, counts)
    # One row a month: this window is small however many members there are.
    members = F.sum("new_members").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    months = months.withColumn("members", members).withColumn("bronze", F.col("members") - sum(F.col(n) for n in names))
    return months.select(
        "month",
        "members",
        *[F.col(c).cast("long").alias(c) for c in counts if c != "new_members" and c not in names],
        ratio("points_redeemed", "points_earned").alias("redemption_rate"),
        ratio("points_earned", "members").alias("points_per_member"),
        "bronze",
        *reversed(names),
    )
