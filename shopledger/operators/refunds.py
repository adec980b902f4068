"""Refund requests: validation against what each order may still refund, and applying them.

A request is a set of lines ``(request_id, order_id, requested_at, item_id,
quantity, subtotal, tax, total)`` with positive amounts. With a column ``kind``
it can also ask for fees: ``item_id`` then names an order line where ``kind`` is
``item`` and an adjustment where it is ``adjustment``. Validation compares
each line with the line's refundable amounts and the request with the order's
balance. Requests for the same order in one batch could each pass alone and
together exceed the order, so only the earliest valid request per order is
accepted; the others are deferred to the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.frames import with_totals
from shopledger.operators.pricing import order_balances, refundable_amounts
from shopledger.operators.windows import dense_sequence
from shopledger.session import work_dir
from shopledger.sources.store import Store

REQUEST_COLUMNS = ("request_id", "order_id", "requested_at", "item_id", "quantity", "subtotal", "tax", "total", "kind")


def with_kind(requests: DataFrame) -> DataFrame:
    """The requests in full form; without a ``kind`` every line asks for an order line."""
    return requests if "kind" in requests.columns else requests.withColumn("kind", F.lit("item"))


def refundable_parts(store: Store) -> DataFrame:
    """(kind, item_id, line_order, status) of every order line and fee that can be asked for."""
    items = store.order_items.select(F.col("id").alias("item_id"), F.col("order_id").alias("line_order"), "status")
    fees = store.order_adjustments.filter(F.col("type") == "fee").select(F.col("id").alias("fee_id"), "object_id", "object_type")
    on_orders = fees.filter(F.col("object_type") == "order").select("fee_id", F.col("object_id").alias("line_order"))
    on_items = fees.filter(F.col("object_type") == "order_item") \
        .join(items.drop("status").withColumnRenamed("item_id", "object_id"), "object_id").select("fee_id", "line_order")
    return items.select(F.lit("item").alias("kind"), "item_id", "line_order", "status").union(
        on_orders.union(on_items).select(F.lit("adjustment"), "fee_id", "line_order", F.lit("complete")))


def historical_requests(store: Store) -> DataFrame:
    """Every recorded refund as the request that produced it: its lines' amounts, made positive."""
    refunds = store.store_orders.filter((F.col("type") == "refund") & (F.col("parent") != 0)) \
        .select(F.col("id").alias("request_id"), F.col("parent").alias("order_id"),
                F.col("date_created").alias("requested_at"))
    lines = store.order_items.filter(F.col("parent") != 0).select(
        F.col("order_id").alias("request_id"), F.col("parent").alias("item_id"),
        F.abs("quantity").alias("quantity"), F.abs(F.col("subtotal") - F.col("discount")).alias("subtotal"),
        F.abs("tax").alias("tax"), F.abs("total").alias("total"), F.lit("item").alias("kind"))
    fees = store.order_adjustments.filter((F.col("parent") != 0) & (F.col("object_type") == "order") & (F.col("type") == "fee")) \
        .select(F.col("object_id").alias("request_id"), F.col("parent").alias("item_id"), F.lit(None).cast("int").alias("quantity"),
                F.abs("subtotal").alias("subtotal"), F.abs("tax").alias("tax"), F.abs("total").alias("total"),
                F.lit("adjustment").alias("kind"))
    return refunds.join(lines.unionByName(fees), "request_id").select(*REQUEST_COLUMNS)


def sales_only(store: Store) -> Store:
    """The store as it was before any refund was recorded; refunded sales and lines count as complete again."""
    status = F.when(F.col("status").isin("refunded", "partially_refunded"), "complete").otherwise(F.col("status"))
    return store.with_tables(
        store_orders=store.store_orders.filter(F.col("type") != "refund").withColumn("status", status),
        order_items=store.order_items.filter(F.col("parent") == 0).withColumn("status", status),
        order_adjustments=store.order_adjustments.filter(F.col("parent") == 0))


def orders_scope(store: Store, order_ids: DataFrame) -> Store:
    """The store cut down to some sales (column ``order_id``), their refunds, lines and adjustments.

    Refund work touches a few orders out of many; cutting the ledger to them
    with semi joins first means the refundable amounts and balances are
    computed for those orders only. The id list is checkpointed under the
    shared work folder, so every cut table reads it instead of recomputing
    whatever produced it.
    """
    ids = order_ids.select("order_id").distinct()
    refunds = store.store_orders.filter(F.col("type") == "refund").select("id", F.col("parent").alias("order_id")) \
        .join(ids, "order_id", "left_semi").select(F.col("id").alias("order_id"))
    work_dir(store.spark, "refund-scope")
    all_ids = ids.unionByName(refunds).checkpoint(eager=True)
    orders = store.store_orders.join(all_ids.withColumnRenamed("order_id", "id"), "id", "left_semi")
    items = store.order_items.join(all_ids, "order_id", "left_semi")
    adj = store.order_adjustments
    on_orders = adj.filter(F.col("object_type") == "order").join(
        all_ids.withColumnRenamed("order_id", "object_id"), "object_id", "left_semi")
    on_items = adj.filter(F.col("object_type") == "order_item").join(
        items.select(F.col("id").alias("object_id")), "object_id", "left_semi")
    return store.with_tables(store_orders=orders, order_items=items, order_adjustments=on_orders.unionByName(on_items))


def validate_requests(store: Store, requests: DataFrame, scoped: bool = False) -> DataFrame:
    """One row per request: ``accepted``, ``rejected`` (with a reason) or ``deferred``.

    ``scoped`` says the store is already cut down to the requested orders.
    """
    if not scoped:
        store = orders_scope(store, requests)
    left = refundable_amounts(store).select("kind", F.col("id").alias("item_id"), "subtotal_left", "tax_left", "total_left")
    owner = refundable_parts(store).drop("status")
    sales = store.store_orders.filter(F.col("type") == "sale").select(
        F.col("id").alias("order_id"), F.col("status").alias("sale_status"))
    balance = order_balances(store).filter(F.col("product_id").isNull()).select("order_id", "balance")
    asked = with_kind(requests).groupBy("request_id", "order_id", "requested_at", "kind", "item_id") \
        .agg(*[F.sum(c).alias(c) for c in ("subtotal", "tax", "total")])
    checked = asked.join(owner, ["kind", "item_id"], "left").join(left, ["kind", "item_id"], "left").withColumn(
        "line_problem",
        F.when(F.col("line_order").isNull() | (F.col("line_order") != F.col("order_id")), "unknown_line")
        .when(F.col("subtotal") > F.col("subtotal_left"), "subtotal_exceeds")
        .when(F.col("tax") > F.col("tax_left"), "tax_exceeds")
        .when(F.col("total") > F.col("total_left"), "total_exceeds"))
    per_request = checked.groupBy("request_id", "order_id", "requested_at").agg(
        F.sum("total").alias("requested_total"),
        F.min("line_problem").alias("line_problem"))
    j = per_request.join(sales, "order_id", "left").join(balance, "order_id", "left")
    reason = (F.when(F.col("sale_status").isNull(), "unknown_order")
              .when(~F.col("sale_status").isin(*st.REFUNDABLE), "status")
              .when(F.col("line_problem").isNotNull(), F.col("line_problem"))
              .when(F.col("requested_total") <= 0, "not_positive")
              .when(F.col("requested_total") > F.col("balance"), "exceeds_balance"))
    j = j.withColumn("reason", reason)
    first = Window.partitionBy("order_id").orderBy(F.col("reason").isNotNull(), "requested_at", "request_id")
    j = j.withColumn("_rank", F.row_number().over(first))
    state = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("_rank") == 1, "accepted").otherwise("deferred")
    return j.select("request_id", "order_id", "requested_total", state.alias("state"), "reason")


def validate_refunds(store: Store) -> DataFrame:
    """Every recorded refund re-checked as a request against its sale before any refund."""
    return validate_requests(sales_only(store), historical_requests(store))


def dispute_requests(store: Store) -> DataFrame:
    """Full refunds of the remaining amounts of every sale that has an open card dispute."""
    disputed = store.order_events.filter((F.col("source") == "stripe")
                                         & (F.col("event_type") == "charge.dispute.created")) \
        .select("transaction_id", F.col("event_time").alias("requested_at"))
    tx = store.order_transactions.filter(F.col("object_type") == "order").select(
        "transaction_id", F.col("object_id").alias("order_id"))
    asks = disputed.join(tx, "transaction_id").groupBy("order_id").agg(F.min("requested_at").alias("requested_at"))
    store = orders_scope(store, asks)
    left = refundable_amounts(store).withColumnRenamed("id", "item_id").filter(F.col("total_left") > 0)
    parts = refundable_parts(store).withColumnRenamed("line_order", "order_id").join(left, ["kind", "item_id"])
    return asks.join(parts, "order_id").select(
        F.concat(F.lit("dispute-"), F.col("order_id").cast("string")).alias("request_id"), "order_id", "requested_at",
        "item_id", F.col("quantity_left").alias("quantity"), F.col("subtotal_left").alias("subtotal"),
        F.col("tax_left").alias("tax"), F.col("total_left").alias("total"), "kind")


def refund_rows(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New refund orders, order lines and fee adjustments for accepted requests.

    Headers are negated sums of the request lines (the subtotal without fees), with the sale's rate,
    status complete and a number ``<sale id>-R-<k>`` continuing the sale's
    existing refunds. New ids continue after the largest existing order, line
    and adjustment ids, numbered over a unique sort key so a retry yields the same ids.
    """
    top_order = store.store_orders.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    top_item = store.order_items.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    top_fee = store.order_adjustments.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    work_dir(store.spark, "refund-requests")
    requests = with_kind(requests).checkpoint(eager=True)
    store = orders_scope(store, requests)
    accepted = validate_requests(store, requests, scoped=True).filter(F.col("state") == "accepted") \
        .select("request_id").checkpoint(eager=True)
    lines = requests.join(accepted, "request_id", "left_semi")
    sales = store.store_orders.select(F.col("id").alias("order_id"), "rate", "currency", "customer_id", "gateway")
    heads = lines.groupBy("request_id", "order_id", "requested_at").agg(
        (-F.sum(F.when(F.col("kind") == "item", F.col("subtotal")).otherwise(0))).alias("subtotal"), (-F.sum("tax")).alias("tax"), (-F.sum("total")).alias("total")) \
        .join(sales, "order_id")
    heads = with_totals(dense_sequence(heads, ["order_id", "request_id"], name="_k"), top_order) \
        .withColumn("id", F.col("_max") + F.col("_k"))
    prior = store.store_orders.filter(F.col("type") == "refund").groupBy(F.col("parent").alias("order_id")) \
        .agg(F.count(F.lit(1)).alias("_prior"))
    k = F.row_number().over(Window.partitionBy("order_id").orderBy("requested_at", "request_id"))
    heads = heads.join(prior, "order_id", "left").withColumn(
        "order_number", F.concat(F.col("order_id").cast("string"), F.lit("-R-"),
                                 (F.coalesce("_prior", F.lit(0)) + k).cast("string")))
    orders = heads.select("id", F.col("order_id").alias("parent"), "order_number", F.lit("complete").alias("status"),
                          F.lit("refund").alias("type"), "customer_id", "gateway", "currency", "subtotal",
                          F.lit(0).cast("decimal(18,9)").alias("discount"), "tax", "total", "rate",
                          F.col("requested_at").alias("date_created"))
    sold = store.order_items.select(F.col("id").alias("item_id"), "product_id", "price_id", "product_name")
    parts = dense_sequence(lines, ["request_id", "kind", "item_id"], name="_k") \
        .join(heads.select("request_id", F.col("id").alias("refund_id"), "rate"), "request_id")
    new_lines = with_totals(parts.filter(F.col("kind") == "item"), top_item).join(sold, "item_id") \
        .select((F.col("_max") + F.col("_k")).alias("id"), F.col("item_id").alias("parent"),
                F.col("refund_id").alias("order_id"), "product_id", "price_id", "product_name",
                F.lit("complete").alias("status"), (-F.col("quantity")).cast("int").alias("quantity"),
                (-F.col("subtotal")).alias("subtotal"), (-F.col("tax")).alias("tax"), (-F.col("total")).alias("total"),
                "rate", F.col("requested_at").alias("date_created"))
    charged = store.order_adjustments.select(F.col("id").alias("item_id"), "type_id", "type", "type_key", "description")
    new_fees = with_totals(parts.filter(F.col("kind") == "adjustment"), top_fee).join(charged, "item_id") \
        .select((F.col("_max") + F.col("_k")).alias("id"), F.col("item_id").alias("parent"),
                F.col("refund_id").alias("object_id"), F.lit("order").alias("object_type"), "type_id", "type", "type_key",
                "description", (-F.col("subtotal")).alias("subtotal"), (-F.col("tax")).alias("tax"),
                (-F.col("total")).alias("total"), "rate", F.col("requested_at").alias("date_created"))
    return orders, new_lines, new_fees


def refunded_statuses(store: Store, new_lines: DataFrame, new_fees: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Line and sale statuses after new refund lines and fees.

    A line is ``partially_refunded`` while money remains and ``refunded`` at
    zero; a sale is ``refunded`` only when nothing remains on its lines and
    fees, else ``partially_refunded``.
    """
    back = new_lines.select(F.lit("item").alias("kind"), F.col("parent").alias("item_id"), "total")
    if new_fees is not None:
        back = back.union(new_fees.select(F.lit("adjustment"), "parent", "total"))
    got = back.groupBy("kind", "item_id").agg(F.sum("total").alias("_back"))
    left = refundable_amounts(store).select("kind", F.col("id").alias("item_id"), "total_left")
    parts = refundable_parts(store).join(left, ["kind", "item_id"]).join(got, ["kind", "item_id"], "left") \
        .withColumn("remaining", F.col("total_left") + F.coalesce("_back", F.lit(0)))
    status = F.when(F.col("_back").isNull(), F.col("status")) \
        .when(F.col("remaining") <= 0, "refunded").otherwise("partially_refunded")
    parts = parts.withColumn("status", status)
    settled = (F.col("remaining") <= 0) & ((F.col("kind") == "adjustment") | (F.col("status") == "refunded"))
    sales = parts.groupBy(F.col("line_order").alias("order_id")) \
        .agg(F.bool_and(settled).alias("settled"), F.count("_back").alias("n")).filter("n > 0") \
        .select("order_id", F.when(F.col("settled"), "refunded").otherwise("partially_refunded").alias("status"))
    return parts.filter(F.col("kind") == "item").select(F.col("item_id").alias("id"), "status"), sales


def refund_report(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """New refund orders with the status of their sale afterwards."""
    return orders.select(F.col("id").alias("refund_id"), F.col("parent").alias("order_id"), "order_number",
                         "subtotal", "tax", "total", "rate") \
        .join(sales.withColumnRenamed("status", "sale_status"), "order_id", "left")
