"""Runnable jobs: each opens the store folder and runs one operator with its standard parameters.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset per
store table, and returns a DataFrame. Further arguments go to the operator, such
as the reporting range or the product of interest. Jobs that write files or
changed tables take the ``folder`` for them; see :mod:`shopledger.sources.publish`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shopledger.functions import text
from shopledger.operators import custom, finders, insights, listings, mail, maintenance, metrics, pricing, products, refunds, series, windows
from shopledger.sources import exports, publish
from shopledger.sources.store import open_store
from shopledger.streaming import jobs as streams


def _on_folder(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The operator on the store tables of a folder."""
    @wraps(operator, assigned=("__name__", "__doc__"), updated=())
    def job(spark: SparkSession, root: str, *args: object, **options: object) -> DataFrame:
        return operator(open_store(spark, root), *args, **options)
    return job


earnings_series = _on_folder(series.earnings_series)
sales_series = _on_folder(series.sales_series)
refund_series = _on_folder(series.refund_series)
product_earnings_series = _on_folder(series.product_earnings_series)
product_sales_series = _on_folder(series.product_sales_series)
gateway_series = _on_folder(series.gateway_series)
customer_series = _on_folder(series.customer_series)
discount_series = _on_folder(series.discount_series)
file_download_series = _on_folder(series.file_download_series)
order_earnings = _on_folder(metrics.order_earnings)
order_count_and_average = _on_folder(metrics.order_count_and_average)
compare_periods = _on_folder(metrics.compare_periods)
dashboard_summary = _on_folder(metrics.dashboard_summary)
filter_named_range = _on_folder(metrics.filter_named_range)
range_totals = _on_folder(metrics.range_totals)
recount_store = _on_folder(metrics.recount_store)
refund_counts_amounts = _on_folder(metrics.refund_counts_amounts)
refund_rate = _on_folder(metrics.refund_rate)
average_refund_time = _on_folder(metrics.average_refund_time)
customer_value_metrics = _on_folder(metrics.customer_value_metrics)
new_customers = _on_folder(metrics.new_customers)
discount_metrics = _on_folder(metrics.discount_metrics)
gateway_metrics = _on_folder(metrics.gateway_metrics)
gateway_status_matrix = _on_folder(metrics.gateway_status_matrix)
payment_method_matrix = _on_folder(metrics.payment_method_matrix)
gateway_currency_totals = _on_folder(metrics.gateway_currency_totals)
tax_by_year = _on_folder(metrics.tax_by_year)
tax_collected = _on_folder(metrics.tax_collected)
product_totals = _on_folder(products.product_totals)
recount_products = _on_folder(publish.product_figures)
top_products = _on_folder(products.top_products)
best_sellers = _on_folder(products.best_sellers)
product_monthly_averages = _on_folder(products.product_monthly_averages)
earnings_by_term = _on_folder(products.earnings_by_term)
category_rollup = _on_folder(products.category_rollup)
top_downloaded = _on_folder(products.top_downloaded)
store_profile = _on_folder(products.store_profile)
period_digest = _on_folder(products.period_digest)
orders_by_location = _on_folder(finders.orders_by_location)
orders_by_product = _on_folder(finders.orders_by_product)
orders_by_transaction = _on_folder(finders.orders_by_transaction)
orders_by_discount = _on_folder(finders.orders_by_discount)
recoverable_orders = _on_folder(finders.recoverable_orders)
sales_log = _on_folder(finders.sales_log)
search_orders = _on_folder(finders.search_orders)
search_download_logs = _on_folder(finders.search_download_logs)
search_customers = _on_folder(finders.search_customers)
search_products = _on_folder(finders.search_products)
filter_catalog = _on_folder(finders.filter_catalog)
service_products = _on_folder(finders.service_products)
discount_states = _on_folder(finders.discount_states)
screen_emails = _on_folder(finders.screen_emails)
top_customers = _on_folder(finders.top_customers)
top_customers_lifetime = _on_folder(finders.top_customers_lifetime)
top_discounts = _on_folder(finders.top_discounts)
rank_catalog = _on_folder(finders.rank_catalog)
status_counts = _on_folder(finders.status_counts)
resolve_tax_rates = _on_folder(pricing.resolve_tax_rates)
order_tax_rates = _on_folder(pricing.order_tax_rates)
apply_tax = _on_folder(pricing.apply_tax)
tax_by_location = _on_folder(pricing.tax_by_location)
discount_eligibility = _on_folder(pricing.discount_eligibility)
allocate_discounts = _on_folder(pricing.allocate_discounts)
order_fees = _on_folder(pricing.order_fees)
cart_fee_totals = _on_folder(pricing.cart_fee_totals)
recalculate_orders = _on_folder(publish.recalculated_orders)
platform_fees = _on_folder(pricing.platform_fees)
order_balances = _on_folder(pricing.order_balances)
refundable_amounts = _on_folder(pricing.refundable_amounts)
refund_eligibility = _on_folder(pricing.refund_eligibility)
reconcile_payments = _on_folder(pricing.reconcile_payments)
number_orders = _on_folder(windows.number_orders)
number_refunds = _on_folder(windows.number_refunds)
primary_order_records = _on_folder(windows.primary_order_records)
enforce_single_current = _on_folder(publish.single_current)
status_history = _on_folder(windows.status_history)
earnings_shares = _on_folder(windows.earnings_shares)
expand_bundles = _on_folder(windows.expand_bundles)
customer_entitlements = _on_folder(windows.customer_entitlements)
export_orders_csv = _on_folder(publish.order_export)
export_taxed_orders = _on_folder(publish.taxed_order_export)
export_customers = _on_folder(publish.customer_export)
export_taxed_customers = _on_folder(exports.export_taxed_customers)
export_product_sales = _on_folder(exports.export_product_sales)
export_daily_sales = _on_folder(exports.export_daily_sales)
export_monthly_earnings = _on_folder(exports.export_monthly_earnings)
export_products = _on_folder(exports.export_products)
export_download_history = _on_folder(exports.export_download_history)
order_documents = _on_folder(publish.order_documents)
customer_documents = _on_folder(publish.customer_documents)
product_feed = _on_folder(publish.product_feed)
recount_customers = _on_folder(publish.customer_figures)
file_download_metrics = _on_folder(exports.file_download_metrics)
log_volume = _on_folder(exports.log_volume)
merge_status_changes = _on_folder(publish.status_changes)
mark_abandoned = _on_folder(publish.abandoned_orders)
trash_orders = _on_folder(publish.trashed_orders)
apply_retention = _on_folder(publish.retained_logs)
cascade_delete_customers = _on_folder(publish.without_disabled_customers)
backfill_customer_emails = _on_folder(publish.filled_aliases)
backfill_discount_rows = _on_folder(publish.filled_discounts)
backfill_download_customers = _on_folder(publish.filled_downloads)
resolve_customers = _on_folder(maintenance.resolve_customers)
complete_orders = _on_folder(publish.completed_orders)
promote_meta_dates = _on_folder(publish.promoted_dates)
sync_customer_identity = _on_folder(maintenance.sync_customer_identity)
reassign_orders = _on_folder(maintenance.reassign_orders)
affected_keys = _on_folder(maintenance.affected_keys)
present_amounts = _on_folder(text.present_amounts)
mask_emails = _on_folder(text.mask_emails)
load_store = _on_folder(publish.typed_store)
validate_refunds = _on_folder(refunds.validate_refunds)
apply_refunds = _on_folder(publish.refunded_orders)
customer_notes = _on_folder(custom.customer_notes)
custom_report = _on_folder(custom.custom_report_default)
custom_export = _on_folder(custom.custom_export_default)
unmatched_gateway_events = _on_folder(streams.unmatched_gateway_events)
unknown_status_events = _on_folder(maintenance.unknown_status_events)
filtered_metrics = _on_folder(metrics.filtered_metrics)
older_totals = _on_folder(metrics.older_totals)
catalog_listings = _on_folder(listings.catalog_listings)
customer_order_ids = _on_folder(finders.customer_order_ids)
attribute_bounces = _on_folder(mail.attribute_bounces)
missing_receipts = _on_folder(mail.missing_receipts)
export_api_requests = _on_folder(publish.api_request_export)
refund_sales_in_full = _on_folder(publish.full_refunds_written)
reassign_and_recount = _on_folder(publish.handed_over_orders)
copy_accounts_to_orders = _on_folder(publish.copied_accounts)
expired_sessions = _on_folder(publish.remaining_sessions)
migrate_customer_addresses = _on_folder(publish.migrated_addresses)
migrate_legacy_logs = _on_folder(publish.migrated_logs)
rate_limit_hot_keys = _on_folder(publish.decided_checkouts)
erase_customers = _on_folder(publish.erased_customers)
bought_together = _on_folder(insights.bought_together)
cohort_retention = _on_folder(insights.cohort_retention)
discount_breaches = _on_folder(insights.discount_breaches)
month_end_statuses = _on_folder(insights.month_end_statuses)
order_page = _on_folder(finders.order_page)
variant_metrics = _on_folder(products.variant_metrics)


def abuse_flags(spark: SparkSession, root: str, threshold: int = 50) -> DataFrame:
    """Moments when at least ``threshold`` keys are tracked at once (store-wide abuse flag)."""
    return streams.tracked_keys(streams.card_error_lockouts_batch(open_store(spark, root)), threshold)
