"""Jobs that hand out files or change tables: each writes them and returns the rows of its report.

Every function takes the store and a folder, by default a fresh one under the
shared work folder. ``result.parquet`` there holds the returned rows, computed
once. A changed table is written whole as ``<table>.parquet`` in the columns of
the store, so the next job can open it; the store that was read stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.frames import with_totals
from shopledger.operators import custom, erasure, full_refunds, maintenance, ownership, pricing, products, ratelimits, refunds, windows
from shopledger.session import work_dir
from shopledger.sources import exports, legacy, load
from shopledger.sources.store import Store


def keep(df: DataFrame, folder: str, name: str = "result") -> DataFrame:
    """Write ``df`` as ``<name>.parquet`` and return the written rows."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_all(parts: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every part of an import as a table of its own and return the written parts."""
    return {name: keep(df, folder, name) for name, df in parts.items()}


def in_folder(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a job choose a fresh folder when the caller names none."""
    @wraps(job)
    def run(store: Store, folder: str | None = None, **options: object) -> DataFrame:
        return job(store, folder or work_dir(store.spark, job.__name__.replace("_", "-")), **options)
    return run


def updated(table: DataFrame, changes: DataFrame, *columns: str) -> DataFrame:
    """The table with ``columns`` taken from ``changes`` wherever that has the row's id.

    If ``changes`` repeats an id, its smallest values count, so no row is multiplied.
    """
    new = changes.groupBy("id").agg(F.min(F.struct(*columns)).alias("_new"))
    found = F.col("_new").isNotNull()
    return table.join(new, "id", "left").withColumns({
        c: F.when(found, F.col(f"_new.{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType) for c in columns}) \
        .select(*table.columns)


def appended(table: DataFrame, rows: DataFrame, order_by: list[str]) -> DataFrame:
    """The table followed by new rows, whose ids continue after the largest one in the given order."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    new = with_totals(windows.dense_sequence(rows, order_by, name="_k"), top).withColumn("id", F.col("_max") + F.col("_k"))
    return table.unionByName(new.drop("_max", "_k"), allowMissingColumns=True) \
        .select(*[F.col(f.name).cast(f.dataType) for f in table.schema])


# ---------------------------------------------------------------- files


@in_folder
def order_export(store: Store, folder: str) -> DataFrame:
    """The order export as quoted CSV in ``orders.csv``."""
    rows = keep(exports.export_orders(store), folder)
    exports.write_export(rows, f"{folder}/orders.csv")
    return rows


@in_folder
def taxed_order_export(store: Store, folder: str) -> DataFrame:
    """The taxed sales of one place as quoted CSV in ``taxed_orders.csv``."""
    rows = keep(exports.export_taxed_orders(store), folder)
    exports.write_export(rows, f"{folder}/taxed_orders.csv")
    return rows


@in_folder
def customer_export(store: Store, folder: str) -> DataFrame:
    """The buyers of a product as quoted CSV in ``customers.csv``."""
    rows = keep(exports.export_customers(store), folder)
    exports.write_export(rows, f"{folder}/customers.csv")
    return rows


@in_folder
def order_documents(store: Store, folder: str) -> DataFrame:
    """One JSON object per net sale in ``orders.json``."""
    rows = keep(exports.order_documents(store), folder)
    exports.write_json_lines(rows, f"{folder}/orders.json")
    return rows


@in_folder
def customer_documents(store: Store, folder: str) -> DataFrame:
    """One JSON object per customer in ``customers.json``."""
    rows = keep(exports.customer_documents(store), folder)
    exports.write_json_lines(rows, f"{folder}/customers.json")
    return rows


@in_folder
def product_feed(store: Store, folder: str) -> DataFrame:
    """One structured-data document per published product, a line each, in ``products.json``."""
    rows = keep(exports.product_feed(store), folder)
    exports.product_feed_documents(rows).select("document").write.text(f"{folder}/products.json")
    return rows


@in_folder
def api_request_export(store: Store, folder: str) -> DataFrame:
    """A month of API requests as quoted CSV in ``api_requests.csv``."""
    rows = keep(custom.export_api_requests(store), folder)
    exports.write_export(rows, f"{folder}/api_requests.csv")
    return rows


# ---------------------------------------------------------------- tables


@in_folder
def typed_store(store: Store, folder: str) -> DataFrame:
    """Every table, typed and normalised, with the rejected orders beside them."""
    load.write_typed_store(store, folder)
    return load.load_store(store)


@in_folder
def status_changes(store: Store, folder: str) -> DataFrame:
    """The orders with their latest status, and ``unknown_status_events`` for orders that do not exist."""
    rows = keep(maintenance.merge_status_changes(store), folder)
    keep(updated(store.store_orders, rows.filter("changed"), "status"), folder, "store_orders")
    keep(maintenance.unknown_status_events(store), folder, "unknown_status_events")
    return rows


@in_folder
def completed_orders(store: Store, folder: str) -> DataFrame:
    """The orders with completion stamps, their items' statuses and the discounts' use counts."""
    rows = keep(maintenance.complete_orders(store), folder)
    orders = updated(store.store_orders, rows, "date_completed", "date_refundable")
    keep(maintenance.mark_counted(orders, maintenance.uncounted_completions(store)), folder, "store_orders")
    keep(updated(store.discounts, maintenance.discount_use_counts(store), "use_count"), folder, "discounts")
    keep(maintenance.align_item_statuses(store), folder, "order_items")
    return rows


@in_folder
def abandoned_orders(store: Store, folder: str) -> DataFrame:
    """The orders, old pending ones as abandoned."""
    rows = keep(maintenance.mark_abandoned(store), folder)
    keep(updated(store.store_orders, rows.withColumnRenamed("new_status", "status"), "status"), folder, "store_orders")
    return rows


@in_folder
def trashed_orders(store: Store, folder: str) -> DataFrame:
    """The orders with old failed ones in the trash; ``previous_status`` is what a restore gives back."""
    rows = keep(maintenance.trash_orders(store), folder)
    orders = store.store_orders.withColumn("previous_status", F.lit(None).cast("string"))
    keep(updated(orders, rows, "status", "previous_status"), folder, "store_orders")
    return rows


@in_folder
def retained_logs(store: Store, folder: str) -> DataFrame:
    """The rows of each log that the retention policy keeps."""
    maintenance.write_retained(store, folder)
    return keep(maintenance.apply_retention(store), folder)


@in_folder
def without_disabled_customers(store: Store, folder: str) -> DataFrame:
    """The four tables that name customers, without the disabled ones."""
    maintenance.delete_customers(store, folder)
    return keep(maintenance.cascade_delete_customers(store), folder)


@in_folder
def promoted_dates(store: Store, folder: str) -> DataFrame:
    """The orders with the promoted date column, its meta entries dropped."""
    keep(maintenance.strip_promoted_meta(store), folder, "store_orders")
    return keep(maintenance.promote_meta_dates(store), folder)


@in_folder
def single_current(store: Store, folder: str) -> DataFrame:
    """The alias table with one primary email per customer."""
    rows = keep(windows.enforce_single_current(store), folder)
    keep(updated(store.customer_emails, rows, "type"), folder, "customer_emails")
    return rows


@in_folder
def recalculated_orders(store: Store, folder: str) -> DataFrame:
    """The orders with amounts rebuilt from their lines and adjustments."""
    rows = keep(pricing.recalculate_orders(store), folder)
    keep(updated(store.store_orders, rows, "subtotal", "discount", "tax", "total"), folder, "store_orders")
    return rows


@in_folder
def product_figures(store: Store, folder: str) -> DataFrame:
    """The refreshed figures of every product; they have no columns in the product table."""
    return keep(products.recount_products(store), folder)


@in_folder
def customer_figures(store: Store, folder: str) -> DataFrame:
    """The customers with refreshed purchase counts and values."""
    rows = keep(exports.recount_customers(store), folder)
    keep(updated(store.store_customers, rows, "purchase_count", "purchase_value"), folder, "store_customers")
    return rows


@in_folder
def filled_aliases(store: Store, folder: str) -> DataFrame:
    """The alias table with the customers' own emails that were missing."""
    rows = keep(maintenance.backfill_customer_emails(store), folder)
    keep(appended(store.customer_emails, rows, ["customer_id", "email"]), folder, "customer_emails")
    return rows


@in_folder
def filled_discounts(store: Store, folder: str) -> DataFrame:
    """The adjustments with a placeholder for each discounted sale that had none."""
    rows = keep(maintenance.backfill_discount_rows(store), folder)
    new = rows.withColumn("object_type", F.lit("order"))
    keep(appended(store.order_adjustments, new, ["object_id"]), folder, "order_adjustments")
    return rows


@in_folder
def filled_downloads(store: Store, folder: str) -> DataFrame:
    """The download log with customers taken from the orders."""
    rows = keep(maintenance.backfill_download_customers(store), folder)
    keep(updated(store.file_downloads, rows.filter("filled"), "customer_id"), folder, "file_downloads")
    return rows


@in_folder
def refunded_orders(store: Store, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """Orders, lines and adjustments with the refunds of all accepted requests, and the statuses these lead to.

    Without ``requests``, every sale with an open card dispute is refunded in full.
    """
    requests = refunds.dispute_requests(store) if requests is None else requests
    names = ("new_orders", "new_items", "new_adjustments")
    orders, lines, fees = (keep(df, folder, name) for df, name in zip(refunds.refund_rows(store, requests), names, strict=True))
    scope = refunds.orders_scope(store, orders.select(F.col("parent").alias("order_id")))
    line_statuses, sale_statuses = refunds.refunded_statuses(scope, lines, fees)
    sales = keep(sale_statuses, folder, "sale_statuses")
    for name, table, new in (
            ("store_orders", updated(store.store_orders, sales.withColumnRenamed("order_id", "id"), "status"), orders),
            ("order_items", updated(store.order_items, line_statuses, "status"), lines),
            ("order_adjustments", store.order_adjustments, fees)):
        both = table.unionByName(new, allowMissingColumns=True)
        keep(both.select(*[F.col(f.name).cast(f.dataType) for f in table.schema]), folder, name)
    return keep(refunds.refund_report(orders, sales), folder)


@in_folder
def full_refunds_written(store: Store, folder: str, as_of: str = "2024-12-01") -> DataFrame:
    """Refund every refundable sale in full: the three ledger tables with new records and statuses, and ``refused`` sales."""
    rows, refused = full_refunds.refund_in_full(store, as_of)
    rows = keep(rows, folder)
    keep(refused, folder, "refused")
    new = full_refunds.refund_records(store, rows, as_of)
    refunded = {"store_orders": "order", "order_items": "item"}
    for name, records in new.items():
        table = store.table(name)
        if name in refunded:
            done = rows.filter(F.col("kind") == refunded[name]).select(F.col("source_id").alias("id"), F.lit("refunded").alias("status"))
            table = updated(table, done, "status")
        keep(table.unionByName(records), folder, name)
    return rows


@in_folder
def handed_over_orders(store: Store, folder: str) -> DataFrame:
    """The orders of disabled customers under their successors, and the customers with refreshed figures."""
    moves = keep(ownership.successors(store.store_customers), folder, "moves")
    after = keep(ownership.hand_over(store, moves), folder, "store_orders")
    rows = keep(ownership.moved_figures(store, after, moves), folder)
    keep(updated(store.store_customers, rows.withColumnRenamed("customer_id", "id"), "purchase_count", "purchase_value"), folder, "store_customers")
    return rows


@in_folder
def copied_accounts(store: Store, folder: str) -> DataFrame:
    """The orders with their customers' current account ids."""
    rows = keep(ownership.copy_accounts(store), folder)
    keep(updated(store.store_orders, rows.filter("changed"), "user_id"), folder, "store_orders")
    return rows


@in_folder
def remaining_sessions(store: Store, folder: str) -> DataFrame:
    """The sessions and site records without what has expired."""
    rows = keep(maintenance.expired_sessions(store), folder)
    for name, source, key in (("sessions", "session", "session_id"), ("site_records", "cart", "record_id")):
        gone = rows.filter(F.col("source") == source).select(F.col("id").alias(key))
        keep(store.table(name).join(gone, key, "left_anti").select(*store.table(name).columns), folder, name)
    return rows


@in_folder
def migrated_addresses(store: Store, folder: str) -> DataFrame:
    """Customers' primary ``customer_addresses``, and ``unusable_addresses`` with the reason."""
    good, bad = legacy.account_addresses(store)
    rows = keep(good, folder)
    keep(rows.withColumn("type", F.lit("primary")), folder, "customer_addresses")
    keep(bad, folder, "unusable_addresses")
    return rows


@in_folder
def migrated_logs(store: Store, folder: str) -> DataFrame:
    """The earlier release's logs as ``download_log``, ``api_request_log`` and ``general_log``, each with its own columns."""
    rows = keep(legacy.migrate_legacy_logs(store), folder)
    common = ["log_id", "object_id", "date_created"]
    for target, name, columns in (("download", "download_log", ["file_id", "order_id", "price_id", "customer_id", "ip"]), ("log", "general_log", ["content"]),
                                  ("api_request", "api_request_log", ["user_id", "api_key", "token", "version", "time", "ip", "request", "content"])):
        keep(rows.filter(F.col("target") == target).select(*common, *columns), folder, name)
    return rows


@in_folder
def decided_checkouts(store: Store, folder: str) -> DataFrame:
    """The rate decision for every logged checkout attempt in ``decisions``, summed per burst."""
    return keep(ratelimits.summarize_bursts(keep(ratelimits.decide_checkouts(store), folder, "decisions")), folder)


@in_folder
def erased_customers(store: Store, folder: str) -> DataFrame:
    """Every table that names the erased customers, without their deleted records and personal texts."""
    rows = keep(erasure.erase_customers(store), folder)
    for name in (*erasure.PERSONAL, "order_items", "order_transactions", "order_adjustments"):
        keep(erasure.erased(store, name, rows), folder, name)
    return rows
