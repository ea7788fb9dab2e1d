"""Finance jobs: payment metrics and fraud flags, settlement reconciliation
with export and alert, tax report export, seller payouts and redaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import finance as op
from martflow.sources import Tables, scratch_dir
from martflow.sources.store import export

AS_OF = "2025-07-01"

RECONCILIATION_COLUMNS = [
    "gateway_transaction_id",
    "payment_amount",
    "settled_amount",
    "difference",
    "line_count",
    "status",
]
TAX_REPORT_COLUMNS = [
    "month",
    "shipping_country",
    "shipping_province",
    "currency",
    "tax_rate",
    "taxable_amount",
    "tax_amount",
    "lines",
    "orders",
]


def payment_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Payment success, failure and refund rates by month, method and provider."""
    return op.payment_metrics(Tables(spark, path).payments)


def reconcile_settlements(
    spark: SparkSession, path: str, out: str | None = None, threshold: float = 10_000_000
) -> DataFrame:
    """Payments matched with settlement lines.

    Writes the reconciliation as CSV with fixed columns and, beside it, an
    ``alert`` file whose one row says whether the summed absolute differences
    exceed ``threshold``.  Returns the reconciliation read back from the export.
    """
    t = Tables(spark, path)
    out = out or scratch_dir(spark, "reconciliation")
    rec = op.reconcile_settlements(t.payments, t.settlements)
    export(rec, f"{out}/lines", "parquet", RECONCILIATION_COLUMNS)
    stored = spark.read.parquet(f"{out}/lines")
    export(stored, f"{out}/csv", "csv", RECONCILIATION_COLUMNS)
    export(op.settlement_alert(stored, threshold), f"{out}/alert", "json")
    return stored


def export_tax_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Monthly tax report, exported as CSV with its columns in filing order."""
    t = Tables(spark, path)
    out = out or scratch_dir(spark, "tax_report")
    report = op.tax_report(t.shop_orders, t.order_lines)
    export(report, f"{out}/data", "parquet", TAX_REPORT_COLUMNS)
    stored = spark.read.parquet(f"{out}/data")
    export(stored, f"{out}/csv", "csv", TAX_REPORT_COLUMNS)
    return stored


def seller_payouts(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Net seller payouts split into payable, pending and held."""
    t = Tables(spark, path)
    return op.seller_payouts(t.shop_orders, t.order_lines, t.catalog_products, t.return_requests, as_of)


def payment_velocity_flags(spark: SparkSession, path: str) -> DataFrame:
    """Fraud score and decision per payment."""
    return op.velocity_flags(Tables(spark, path).payments)


def redact_payments(spark: SparkSession, path: str) -> DataFrame:
    """Gateway responses with card numbers masked."""
    return op.redact_gateway_responses(Tables(spark, path).payments)


def reconcile_payouts(spark: SparkSession, path: str) -> DataFrame:
    """Weekly payouts owed to sellers against payouts made."""
    kept = Tables(spark, path).records("service_records")
    return op.reconcile_payouts(kept("seller_ledger"), kept("seller_disbursements"))
