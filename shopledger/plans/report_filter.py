"""The standard report filter and the order scope every metric starts from."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import statuses
from shopledger.functions.dates import in_range
from shopledger.functions.money import to_store
from shopledger.sources.store import Store


@dataclass(frozen=True)
class ReportFilter:
    """What a report covers.

    ``start``/``end`` bound ``date_created`` as ``[start, end)`` in UTC.
    ``revenue`` is ``gross`` (sales in the gross statuses) or ``net`` (gross
    sales plus their refunds). ``currency`` of ``None`` or ``"convert"``
    converts every row to store currency by its own rate; a code keeps only
    rows in that currency and does not convert. ``exclude_taxes`` takes tax
    out of every amount. The last five fields look at what belongs to a sale:
    a line with a product (and a variant), an address in a country (and a
    region), a discount applied to the whole sale. They need the whole store,
    so they count in :func:`tag_sales` and :func:`filter_store` only.
    """

    start: str | None = None
    end: str | None = None
    statuses: tuple[str, ...] = statuses.GROSS
    types: tuple[str, ...] = ("sale",)
    revenue: str = "gross"
    currency: str | None = None
    exclude_taxes: bool = False
    gateway: str | None = None
    tz: str = "UTC"
    extra: dict = field(default_factory=dict)
    product_id: int | None = None
    price_id: int | None = None
    country: str | None = None
    region: str | None = None
    discount_id: int | None = None

    def with_(self, **kw) -> "ReportFilter":
        from dataclasses import replace
        return replace(self, **kw)


def amount(f: ReportFilter, total: str = "total", tax: str = "tax", rate: str = "rate") -> Column:
    """``amt``: total (less tax when excluded), divided by the rate unless a currency is chosen."""
    base = F.col(total) - F.col(tax) if f.exclude_taxes else F.col(total)
    if f.currency not in (None, "convert"):
        return base
    return to_store(base, rate)


def header_test(f: ReportFilter) -> Column:
    """Whether an order row is in the filter's range, currency and gateway."""
    cond = in_range("date_created", f.start, f.end)
    if f.currency not in (None, "convert"):
        cond = cond & (F.upper(F.trim("currency")) == f.currency.upper())
    if f.gateway is not None:
        cond = cond & (F.col("gateway") == f.gateway)
    return cond


def scope_orders(orders: DataFrame, f: ReportFilter) -> DataFrame:
    """Orders a metric covers, with ``amt`` added.

    Gross revenue keeps sales in the gross statuses; net revenue also keeps
    refund rows whose parent sale is in the gross statuses, so a fully refunded
    sale nets to zero exactly once. Date bounds stay plain comparisons on the
    stored column so Parquet statistics prune row groups.
    """
    cond = header_test(f)
    sales = orders.filter(cond & F.col("type").isin(*f.types) & F.col("status").isin(*f.statuses))
    if f.revenue == "net":
        parents = orders.filter((F.col("type") == "sale") & F.col("status").isin(*f.statuses)) \
            .select(F.col("id").alias("parent"))
        refunds = orders.filter(cond & (F.col("type") == "refund")).join(parents, "parent", "left_semi")
        sales = sales.unionByName(refunds)
    return sales.withColumn("amt", amount(f))


# ---------------------------------------------------------------- what belongs to a sale


def line_test(f: ReportFilter) -> Column | None:
    if f.product_id is None:
        return None
    product = F.col("product_id") == f.product_id
    return product if f.price_id is None else product & (F.col("price_id") == f.price_id)


def address_test(f: ReportFilter) -> Column | None:
    places = [F.upper(F.trim(k)) == v.strip().upper() for k, v in (("country", f.country), ("region", f.region)) if v is not None]
    return places[0] & places[-1] if places else None


def discount_test(f: ReportFilter) -> Column | None:
    if f.discount_id is None:
        return None
    return (F.col("type") == "discount") & (F.col("object_type") == "order") & (F.col("type_id") == f.discount_id)


#: Tables of what belongs to an order, their order id, and what a filter asks of them.
BELONGINGS = (("order_items", "order_id", line_test), ("order_addresses", "order_id", address_test), ("order_adjustments", "object_id", discount_test))


def tag_belongings(orders: DataFrame, store: Store, filters: Mapping[str, ReportFilter]) -> tuple[DataFrame, dict[str, Column]]:
    """The orders with a flag per filter and table it asks about, and per filter the test that all its flags are set.

    Each table is read once for all filters and reduced to the orders that match
    any of them, so an order is never repeated however many rows match.
    """
    passed = dict.fromkeys(filters, F.lit(True))
    for table, key, test in BELONGINGS:
        tests = {name: t for name, f in filters.items() if (t := test(f)) is not None}
        if not tests:
            continue
        flags = {name: f"_{table}_{k}" for k, name in enumerate(tests)}
        hits = store.table(table).filter(reduce(or_, tests.values())).groupBy(F.col(key).alias("id")) \
            .agg(*[F.coalesce(F.bool_or(t), F.lit(False)).alias(flags[name]) for name, t in tests.items()])
        orders = orders.join(hits, "id", "left")
        passed |= {name: passed[name] & F.coalesce(flags[name], F.lit(False)) for name in tests}
    return orders, passed


def tag_sales(store: Store, filters: Mapping[str, ReportFilter]) -> DataFrame:
    """One row per sale and filter that it passes: filter, customer_id, amt and tax (both as the filter counts money).

    The order table is read once for all filters. Refunds are not among the rows.
    """
    tests = {name: header_test(f) & F.col("type").isin(*f.types) & F.col("status").isin(*f.statuses) for name, f in filters.items()}
    sales, passed = tag_belongings(store.store_orders.filter(reduce(or_, tests.values())), store, filters)
    rows = [F.when(tests[name] & passed[name], F.struct(F.lit(name).alias("filter"), amount(f).cast("decimal(38,18)").alias("amt"),
                                                        amount(f, total="tax", tax="_zero").cast("decimal(38,18)").alias("tax")))
            for name, f in filters.items()]
    return sales.withColumn("_zero", F.lit(0)).select("customer_id", F.inline(F.array_compact(F.array(*rows))))


def filter_store(store: Store, f: ReportFilter) -> Store:
    """The store with only the orders that a filter covers, so that any metric can be taken under it.

    An order passes by its own date, currency and gateway. A refund also needs a
    sale that passes the tests of what belongs to it, whatever that sale's date.
    Types and statuses are left to the metric.
    """
    sale = F.when(F.col("type") == "refund", F.col("parent")).otherwise(F.col("id")).alias("_sale")
    orders, passed = tag_belongings(store.store_orders.select("id"), store, {"f": f})
    covered = orders.filter(passed["f"]).select(F.col("id").alias("_sale"))
    kept = store.store_orders.filter(header_test(f))
    if len(orders.columns) > 1:
        kept = kept.withColumn("_sale", sale).join(covered, "_sale", "left_semi").drop("_sale")
    return store.with_tables(store_orders=kept)
