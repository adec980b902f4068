"""User-level extensions and the smaller record families: custom reports and exports, notes and the API request export."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dates import bucket, in_range
from shopledger.functions.money import to_store
from shopledger.functions.text import mask_email
from shopledger.plans.report_filter import ReportFilter, scope_orders
from shopledger.plans.series import fill_gaps
from shopledger.sources.store import Store


# ---------------------------------------------------------------- custom reports


def custom_report(store: Store, f: ReportFilter | None = None, measures: Mapping[str, Column] | None = None,
                  by: Sequence[str] = (), grain: str | None = None, with_lines: bool = True) -> DataFrame:
    """User measures under the standard report filter, as a total, a table (``by``) or a series (``grain``).

    Measures are aggregate ``Column`` expressions over the scoped orders
    (``amt`` is the order amount under the filter). With ``with_lines`` the
    order's line count and units are available as ``lines`` and ``units``,
    aggregated per order before the join so amounts are never repeated.
    """
    f = f or ReportFilter(start="2024-01-01", end="2025-01-01")
    orders = scope_orders(store.store_orders, f)
    if with_lines:
        per_order = store.order_items.groupBy(F.col("order_id").alias("id")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
        orders = orders.join(per_order, "id", "left")
    measures = measures or {"orders": F.count(F.lit(1)), "earnings": F.sum("amt"),
                            "units": F.coalesce(F.sum("units"), F.lit(0))}
    aggs = [m.alias(n) for n, m in measures.items()]
    if grain:
        agg = orders.groupBy(bucket("date_created", grain, f.tz).alias("bucket"), *by).agg(*aggs)
        return fill_gaps(agg, store.spark, f.start, f.end, grain, by=by)
    if by:
        return orders.groupBy(*by).agg(*aggs)
    return orders.agg(*aggs)


def custom_report_default(store: Store) -> DataFrame:
    """Orders, converted earnings and units per gateway and currency for 2024."""
    return custom_report(store, by=["gateway", "currency"])


# ---------------------------------------------------------------- custom exports


def custom_export(df: DataFrame, add: Mapping[str, Column] | None = None, drop: Sequence[str] = (),
                  rewrite: Mapping[str, Callable[[Column], Column]] | None = None,
                  keep: Column | None = None, transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add, remove or rewrite an export's columns and filter its rows.

    ``add`` and ``rewrite`` take column expressions (built-ins, or a
    ``pandas_udf`` for logic Spark has no function for); ``transform`` takes
    any ``DataFrame -> DataFrame`` step, such as a Python table function that
    turns one row into several.
    """
    for name, fn in (rewrite or {}).items():
        df = df.withColumn(name, fn(F.col(name)))
    for name, col in (add or {}).items():
        df = df.withColumn(name, col)
    if drop:
        df = df.drop(*drop)
    if keep is not None:
        df = df.filter(keep)
    if transform is not None:
        df = df.transform(transform)
    return df


def custom_export_default(store: Store) -> DataFrame:
    """The order table for sharing: masked emails, a converted total, no payment keys, no trash."""
    return custom_export(store.store_orders.select("id", "order_number", "status", "email", "payment_key", "total",
                                                   "rate", "currency"),
                         rewrite={"email": mask_email}, add={"total_store": to_store("total")},
                         drop=("payment_key",), keep=F.col("status") != "trash")


# ---------------------------------------------------------------- notes


NOTE_EVENTS = {"radar.early_fraud_warning.created": "Early fraud warning", "review.opened": "Review opened"}


def gateway_notes(store: Store) -> DataFrame:
    """Order notes written by the card gateway's fraud warnings and reviews (one per distinct event)."""
    tx = store.order_transactions.filter(F.col("object_type") == "order").select(
        "transaction_id", F.col("object_id").alias("object_id"))
    label = F.lit(None).cast("string")
    for kind, text in NOTE_EVENTS.items():
        label = F.when(F.col("event_type") == kind, F.lit(text)).otherwise(label)
    e = store.order_events.filter(F.col("event_type").isin(*NOTE_EVENTS)).dropDuplicates(["event_id"])
    return e.join(tx, "transaction_id").select(
        F.col("event_id").alias("note_id"), F.lit("order").alias("object_type"), "object_id",
        F.concat_ws(": ", label, F.col("reason")).alias("content"), F.col("event_time").alias("date_created"))


def customer_notes(store: Store, notes: DataFrame | None = None) -> DataFrame:
    """A customer's own notes plus the notes written on their sales."""
    notes = notes if notes is not None else gateway_notes(store)
    own = notes.filter(F.col("object_type") == "customer").withColumn("customer_id", F.col("object_id"))
    sales = store.store_orders.filter((F.col("type") == "sale") & (F.col("customer_id") != 0)) \
        .select(F.col("id").alias("object_id"), "customer_id")
    on_sales = notes.filter(F.col("object_type") == "order").join(sales, "object_id")
    return own.unionByName(on_sales).select("customer_id", "note_id", "object_type", "object_id", "content",
                                            "date_created")


# ---------------------------------------------------------------- API log


def export_api_requests(store: Store, start: str = "2024-12-01", end: str = "2025-01-01") -> DataFrame:
    """The API requests made in ``[start, end)`` with account, key, version and the seconds that each took."""
    return store.request_log.filter((F.col("type") == "api") & in_range("date_created", start, end)).select(
        "id", "date_created", "user_id", "api_key", "version", "request", "error", "ip", F.col("time").try_cast("double").alias("speed"))


EXPORT_API_REQUESTS_SQL = """
SELECT id, date_created, user_id, api_key, version, request, error, ip, TRY_CAST(time AS DOUBLE) AS speed FROM request_log
WHERE type = 'api' AND date_created >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""
