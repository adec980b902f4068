"""Export datasets and the file sinks that write them.

Every export is one row per parent entity. Child tables (lines, adjustments,
addresses, transactions, refunds) are aggregated per parent first and joined
once, so no export row is repeated by a one-to-many join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions import statuses as st
from shopledger.functions.dates import bucket_sequence, in_range, spine
from shopledger.functions.money import cents, round_to, to_store
from shopledger.operators.finders import file_names
from shopledger.operators.pricing import order_fees
from shopledger.operators.products import product_sales_earnings
from shopledger.sources.store import Store

FORMULA_START = "^[+\\-=@]"


def escape_formulas(df: DataFrame) -> DataFrame:
    """Prefix text that a spreadsheet would read as a formula (``+ - = @``) with an apostrophe."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c.rlike(FORMULA_START), F.concat(F.lit("'"), c)).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_export(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write an export as CSV: header, every field quoted, CRLF line ends, formulas escaped.

    Arrays are joined with ``|``. By default each task writes its own part file
    (the export scales with the cluster); ``single_file`` gathers one file for
    small exports that a person will open.
    """
    flat = df.select(*[F.array_join(F.col(f.name).cast("array<string>"), "|").alias(f.name)
                       if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in df.schema.fields])
    out = escape_formulas(flat)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).option("header", True).option("quoteAll", True).option("lineSep", "\r\n") \
        .option("escape", '"').csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per line (nested arrays, structs and maps kept)."""
    df.write.mode(mode).json(path)


def _status_out(c: str = "status") -> Column:
    return F.when(F.col(c) == "publish", "complete").otherwise(F.col(c))


def _refund_sums(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("type") == "refund").groupBy(F.col("parent").alias("id")).agg(
        F.sum("total").alias("r_total"), F.sum("tax").alias("r_tax"))


def export_orders(store: Store) -> DataFrame:
    """One row per sale that is not in the trash, with customer, billing place, products,
    discount codes, refunded total and first transaction."""
    o = store.store_orders
    sales = o.filter((F.col("type") == "sale") & (F.col("status") != "trash"))
    names = store.store_customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    addr = store.order_addresses.filter(F.col("type") == "billing").groupBy(F.col("order_id").alias("id")) \
        .agg(F.max_by(F.struct("country", "region"), "id").alias("a"))
    lines = store.order_items.groupBy(F.col("order_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("cart_index", "id", "product_name"))).alias("l"))
    codes = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")
                                           & F.col("description").isNotNull()) \
        .groupBy(F.col("object_id").alias("id")).agg(
            F.array_sort(F.collect_list(F.struct("id", "description"))).alias("d"))
    tx = store.order_transactions.filter(F.col("object_type") == "order").groupBy(F.col("object_id").alias("id")) \
        .agg(F.min_by("transaction_id", F.struct("date_created", "id")).alias("first_transaction"))
    j = sales.join(names, "customer_id", "left").join(addr, "id", "left").join(lines, "id", "left") \
        .join(codes, "id", "left").join(_refund_sums(o), "id", "left").join(tx, "id", "left")
    return j.select(
        "id", "order_number", _status_out().alias("status"), "customer_id", "customer_name",
        F.col("a.country").alias("country"), F.col("a.region").alias("region"),
        F.array_join(F.transform("l", lambda s: s["product_name"]), " | ").alias("products"),
        F.coalesce(F.array_join(F.transform("d", lambda s: s["description"]), ", "), F.lit("none")).alias("discount_codes"),
        round_to("total", 2).cast("decimal(20,2)").alias("total"),
        round_to(F.abs(F.coalesce("r_total", F.lit(0))), 2).cast("decimal(20,2)").alias("refunded"),
        "first_transaction")


EXPORT_ORDERS_CSV_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale' AND status <> 'trash'),
a AS (SELECT order_id, arg_max_null(country, id) AS country, arg_max_null(region, id) AS region FROM order_addresses WHERE type = 'billing' GROUP BY 1),
l AS (SELECT order_id, string_agg(product_name, ' | ' ORDER BY cart_index, id) AS products FROM order_items GROUP BY 1),
d AS (SELECT object_id, string_agg(description, ', ' ORDER BY id) AS codes FROM order_adjustments
      WHERE type = 'discount' AND object_type = 'order' GROUP BY 1),
r AS (SELECT parent, sum(total) AS rt FROM store_orders WHERE type = 'refund' GROUP BY 1),
t AS (SELECT object_id, arg_min_null(transaction_id, (date_created, id)) AS tx FROM order_transactions WHERE object_type = 'order' GROUP BY 1)
SELECT s.id, s.order_number, CASE WHEN s.status = 'publish' THEN 'complete' ELSE s.status END AS status, s.customer_id,
  c.name AS customer_name, a.country, a.region, l.products, coalesce(d.codes, 'none') AS discount_codes,
  CAST(round(s.total, 2) AS DECIMAL(20,2)) AS total, CAST(round(abs(coalesce(r.rt, 0)), 2) AS DECIMAL(20,2)) AS refunded,
  t.tx AS first_transaction
FROM s LEFT JOIN store_customers c ON c.id = s.customer_id LEFT JOIN a ON a.order_id = s.id LEFT JOIN l ON l.order_id = s.id
LEFT JOIN d ON d.object_id = s.id LEFT JOIN r ON r.parent = s.id LEFT JOIN t ON t.object_id = s.id
"""


def export_taxed_orders(store: Store, country: str = "US", region: str | None = "CA") -> DataFrame:
    """Sales that collected tax with an address in a country (and region), each once, with refunded tax."""
    o = store.store_orders
    sales = o.filter((F.col("type") == "sale") & (F.col("status") != "trash") & (F.col("tax") > 0))
    cond = F.upper(F.trim("country")) == country.upper()
    if region is not None:
        cond = cond & (F.upper(F.trim("region")) == region.upper())
    place = store.order_addresses.filter(cond).groupBy(F.col("order_id").alias("id")) \
        .agg(F.max_by(F.struct(F.upper(F.trim("country")).alias("country"),
                               F.upper(F.trim("region")).alias("region")), "id").alias("a"))
    j = sales.join(place, "id").join(_refund_sums(o), "id", "left")
    return j.select("id", _status_out().alias("status"), F.col("a.country").alias("country"),
                    F.col("a.region").alias("region"), round_to("total", 2).cast("decimal(20,2)").alias("total"),
                    round_to("tax", 2).cast("decimal(20,2)").alias("tax"),
                    round_to(F.abs(F.coalesce("r_tax", F.lit(0))), 2).cast("decimal(20,2)").alias("refunded_tax"))


EXPORT_TAXED_ORDERS_SQL = """
WITH p AS (SELECT order_id, arg_max_null(upper(trim(country)), id) AS country, arg_max_null(upper(trim(region)), id) AS region
           FROM order_addresses WHERE upper(trim(country)) = 'US' AND upper(trim(region)) = 'CA' GROUP BY 1),
r AS (SELECT parent, sum(tax) AS rt FROM store_orders WHERE type = 'refund' GROUP BY 1)
SELECT s.id, CASE WHEN s.status = 'publish' THEN 'complete' ELSE s.status END AS status, p.country, p.region,
  CAST(round(s.total, 2) AS DECIMAL(20,2)) AS total, CAST(round(s.tax, 2) AS DECIMAL(20,2)) AS tax,
  CAST(round(abs(coalesce(r.rt, 0)), 2) AS DECIMAL(20,2)) AS refunded_tax
FROM store_orders s JOIN p ON p.order_id = s.id LEFT JOIN r ON r.parent = s.id
WHERE s.type = 'sale' AND s.status <> 'trash' AND s.tax > 0
"""


def export_customers(store: Store, product_id: int | None = 7, price_id: int | None = None,
                     term_id: int | None = None) -> DataFrame:
    """Customers who bought a product, a variant of it, or any product of a term (or all buyers),
    one row each, with their qualifying sale ids.

    Each filter is a semi join on the full key, so a customer who bought many
    times appears once.
    """
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.GROSS)
                                      & (F.col("customer_id") != 0))
    lines = store.order_items
    if product_id is not None:
        lines = lines.filter(F.col("product_id") == product_id)
        if price_id is not None:
            lines = lines.filter(F.col("price_id") == price_id)
    if term_id is not None:
        in_term = store.products.filter(F.array_contains(F.col("terms.term_id"), term_id)) \
            .select(F.col("id").alias("product_id"))
        lines = lines.join(in_term, "product_id", "left_semi")
    if product_id is not None or term_id is not None:
        sales = sales.join(lines.select(F.col("order_id").alias("id")), "id", "left_semi")
    ids = sales.groupBy(F.col("customer_id").alias("id")).agg(F.array_sort(F.collect_set("id")).alias("order_ids"))
    return store.store_customers.join(ids, "id").select(
        "id", F.trim("email").alias("email"), "name", "purchase_value", "purchase_count", "order_ids")


EXPORT_CUSTOMERS_SQL = """
WITH s AS (SELECT id, customer_id FROM store_orders WHERE type = 'sale' AND customer_id <> 0
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')
           AND id IN (SELECT order_id FROM order_items WHERE product_id = 7)),
g AS (SELECT customer_id, list_sort(list(DISTINCT id)) AS order_ids FROM s GROUP BY 1)
SELECT c.id, trim(c.email) AS email, c.name, c.purchase_value, c.purchase_count, g.order_ids
FROM store_customers c JOIN g ON g.customer_id = c.id
"""


def export_taxed_customers(store: Store, start: str = "2024-01-01", end: str = "2025-01-01") -> DataFrame:
    """Customers with a taxed completed sale in the range, with lifetime completed-sale totals."""
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.COMPLETE))
    taxed = sales.filter((F.col("tax") > 0) & in_range("date_created", start, end)) \
        .select(F.col("customer_id").alias("id"))
    life = sales.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("lifetime_sales"), cents(F.sum(to_store("total"))).alias("lifetime_value"))
    return store.store_customers.join(taxed, "id", "left_semi").join(life, "id", "left") \
        .select("id", F.trim("email").alias("email"), F.coalesce("lifetime_sales", F.lit(0)).alias("lifetime_sales"),
                F.coalesce("lifetime_value", F.lit(0).cast("decimal(38,2)")).alias("lifetime_value"))


EXPORT_TAXED_CUSTOMERS_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','partially_refunded','revoked','refunded')),
l AS (SELECT customer_id, count(*) AS n, round(sum(total / rate), 2) AS v FROM s GROUP BY 1)
SELECT c.id, trim(c.email) AS email, CAST(coalesce(l.n, 0) AS BIGINT) AS lifetime_sales, CAST(coalesce(l.v, 0) AS DECIMAL(38,2)) AS lifetime_value
FROM store_customers c LEFT JOIN l ON l.customer_id = c.id
WHERE c.id IN (SELECT customer_id FROM s WHERE tax > 0
               AND date_created >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""


def export_product_sales(store: Store) -> DataFrame:
    """Product lines of completed sales: amount net of tax plus the totals of their refund lines."""
    orders = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.COMPLETE)) \
        .select(F.col("id").alias("order_id"), F.col("date_created").alias("order_date"))
    lines = store.order_items.filter((F.col("type") == "download")
                                     & ~F.col("status").isin("refunded", "pending", "abandoned", "failed")) \
        .join(orders, "order_id")
    refunds = store.order_items.filter(F.col("parent") != 0).groupBy(F.col("parent").alias("id")) \
        .agg(F.sum("total").alias("r_total"))
    titles = store.products.select(F.col("id").alias("product_id"), F.trim("title").alias("title"))
    j = lines.join(refunds, "id", "left").join(titles, "product_id", "left")
    amount = F.col("total") - F.col("tax") + F.coalesce("r_total", F.lit(0))
    return j.select("id", "order_id", "product_id", "price_id", "title", "quantity",
                    cents(amount).alias("amount"), "order_date")


EXPORT_PRODUCT_SALES_SQL = """
WITH o AS (SELECT id, date_created FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','partially_refunded','revoked','refunded')),
r AS (SELECT parent, sum(total) AS rt FROM order_items WHERE parent <> 0 GROUP BY 1)
SELECT i.id, i.order_id, i.product_id, i.price_id, trim(p.title) AS title, i.quantity,
  CAST(round(i.total - i.tax + coalesce(r.rt, 0), 2) AS DECIMAL(38,2)) AS amount, o.date_created AS order_date
FROM order_items i JOIN o ON o.id = i.order_id LEFT JOIN r ON r.parent = i.id LEFT JOIN products p ON p.id = i.product_id
WHERE i.type = 'download' AND i.status NOT IN ('refunded','pending','abandoned','failed')
"""


def export_daily_sales(store: Store, start: str = "2022-01-01", end: str = "2025-01-01",
                       product_id: int | None = None) -> DataFrame:
    """Per UTC day: completed rows (any type) and their unconverted total, every day present.

    With a product, ``orders`` is the units of that product's lines on those
    orders and ``earnings`` the lines' totals.
    """
    rows = store.store_orders.filter(F.col("status").isin(*st.COMPLETE) & in_range("date_created", start, end))
    if product_id is None:
        agg = rows.groupBy(F.to_date("date_created").alias("day")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total").alias("earnings"))
    else:
        lines = store.order_items.filter(F.col("product_id") == product_id).select("order_id", "quantity", "total")
        agg = rows.select(F.col("id").alias("order_id"), F.to_date("date_created").alias("day")) \
            .join(lines, "order_id").groupBy("day").agg(
                F.sum("quantity").cast("bigint").alias("orders"), F.sum("total").alias("earnings"))
    days = spine(store.spark, start, end, "day", "day")
    return days.join(agg, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).alias("orders"), cents(F.coalesce("earnings", F.lit(0))).alias("earnings"))


EXPORT_DAILY_SALES_SQL = """
WITH b AS (SELECT CAST(g AS DATE) AS day FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) t(g)),
a AS (SELECT CAST(date_created AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, sum(total) AS e FROM store_orders
      WHERE status IN ('complete','publish','partially_refunded','revoked','refunded') GROUP BY 1)
SELECT b.day, CAST(coalesce(n, 0) AS BIGINT) AS orders, CAST(round(coalesce(e, 0), 2) AS DECIMAL(38,2)) AS earnings FROM b LEFT JOIN a USING (day)
"""


def export_monthly_earnings(store: Store, start: str = "2022-01-01", end: str = "2025-01-01") -> DataFrame:
    """Month by status matrix of sale counts and unconverted totals, with gross and net per month.

    Net adds the refunds of each month's partially refunded sales to that
    month, whenever the refund was issued.
    """
    o = store.store_orders
    sales = o.filter((F.col("type") == "sale") & ~F.col("status").isin("pending", "processing", "preapproval")) \
        .withColumn("status", _status_out()).withColumn("month", F.trunc(F.to_date("date_created"), "month")) \
        .filter(in_range("date_created", start, end))
    cells = sales.groupBy("month", "status").agg(F.count(F.lit(1)).alias("sales"), F.sum("total").alias("total"))
    statuses = sales.select("status").distinct()
    frame = statuses.select("status", F.explode(bucket_sequence(start, end, "month")).alias("month"))
    gross_set = [s for s in st.GROSS if s != "publish"]
    net_set = [s for s in st.NET if s != "publish"]
    partial = sales.filter(F.col("status") == "partially_refunded").select(F.col("id").alias("parent"), "month")
    refunds = o.filter(F.col("type") == "refund").select("parent", "total").join(partial, "parent") \
        .groupBy("month").agg(F.sum("total").alias("r"))
    monthly = sales.groupBy("month").agg(
        F.sum(F.when(F.col("status").isin(*gross_set), F.col("total"))).alias("g"),
        F.sum(F.when(F.col("status").isin(*net_set), F.col("total"))).alias("n")) \
        .join(refunds, "month", "left")
    return frame.join(cells, ["month", "status"], "left").join(monthly, "month", "left").select(
        "month", "status", F.coalesce("sales", F.lit(0)).alias("sales"),
        cents(F.coalesce("total", F.lit(0))).alias("total"), cents(F.coalesce("g", F.lit(0))).alias("gross"),
        cents(F.coalesce("n", F.lit(0)) + F.coalesce("r", F.lit(0))).alias("net"))


EXPORT_MONTHLY_EARNINGS_SQL = """
WITH s AS (SELECT id, total, CASE WHEN status = 'publish' THEN 'complete' ELSE status END AS status,
                  CAST(date_trunc('month', date_created AT TIME ZONE 'UTC') AS DATE) AS month
           FROM store_orders WHERE type = 'sale' AND status NOT IN ('pending','processing','preapproval')
             AND date_created >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
b AS (SELECT CAST(g AS DATE) AS month FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(g)),
f AS (SELECT b.month, st.status FROM b, (SELECT DISTINCT status FROM s) st),
c AS (SELECT month, status, count(*) AS n, sum(total) AS t FROM s GROUP BY 1, 2),
r AS (SELECT s.month, sum(o.total) AS r FROM store_orders o JOIN s ON o.parent = s.id
      WHERE o.type = 'refund' AND s.status = 'partially_refunded' GROUP BY 1),
m AS (SELECT month, sum(total) FILTER (WHERE status IN ('complete','refunded','partially_refunded','revoked','on_hold')) AS g,
             sum(total) FILTER (WHERE status IN ('complete','partially_refunded','revoked','on_hold')) AS n FROM s GROUP BY 1)
SELECT f.month, f.status, CAST(coalesce(c.n, 0) AS BIGINT) AS sales, CAST(round(coalesce(c.t, 0), 2) AS DECIMAL(38,2)) AS total,
  CAST(round(coalesce(m.g, 0), 2) AS DECIMAL(38,2)) AS gross, CAST(round(coalesce(m.n, 0) + coalesce(r.r, 0), 2) AS DECIMAL(38,2)) AS net
FROM f LEFT JOIN c ON c.month = f.month AND c.status = f.status LEFT JOIN m ON m.month = f.month LEFT JOIN r ON r.month = f.month
"""


def export_products(store: Store) -> DataFrame:
    """Flat catalogue: variants, files, categories and tags as delimited text, with lifetime sales."""
    p = store.products

    def names(taxonomy: str) -> Column:
        return F.array_join(F.transform(F.filter("terms", lambda t: t["taxonomy"] == taxonomy),
                                        lambda t: t["name"]), " | ")

    variants = F.array_join(F.transform("prices", lambda v: F.concat(
        v["name"], F.lit(": "), F.round(v["amount"], 2).cast("decimal(38,2)").cast("string"))), " | ")
    files = F.array_join(F.transform("files", lambda f: f["url"]), " | ")
    totals = product_sales_earnings(store).withColumnRenamed("product_id", "id")
    return p.select("id", "title", variants.alias("variants"), files.alias("files"),
                    names("download_category").alias("categories"), names("download_tag").alias("tags")) \
        .join(totals, "id", "left").select(
            "id", "title", "variants", "files", "categories", "tags",
            F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
            cents(F.coalesce("earnings", F.lit(0))).alias("earnings"))


EXPORT_PRODUCTS_SQL = """
WITH g AS (SELECT i.product_id, sum(i.quantity) AS sales, sum(i.subtotal / i.rate) AS earnings
           FROM order_items i JOIN store_orders o ON o.id = i.order_id
           WHERE o.type = 'sale' AND o.status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') GROUP BY 1)
SELECT p.id, p.title,
  array_to_string(list_transform(p.prices, lambda v: v.name || ': ' || CAST(CAST(round(v.amount, 2) AS DECIMAL(38,2)) AS VARCHAR)), ' | ') AS variants,
  array_to_string(list_transform(p.files, lambda f: f.url), ' | ') AS files,
  array_to_string(list_transform(list_filter(p.terms, lambda t: t.taxonomy = 'download_category'), lambda t: t.name), ' | ') AS categories,
  array_to_string(list_transform(list_filter(p.terms, lambda t: t.taxonomy = 'download_tag'), lambda t: t.name), ' | ') AS tags,
  CAST(coalesce(g.sales, 0) AS BIGINT) AS sales, CAST(round(coalesce(g.earnings, 0), 2) AS DECIMAL(38,2)) AS earnings
FROM products p LEFT JOIN g ON g.product_id = p.id
"""


def _nonempty(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def export_download_history(store: Store) -> DataFrame:
    """The download log with product and file names and a display user name.

    Users are looked up once per customer and order, so the log itself is
    shuffled once, and without the product names, which are joined last.
    """
    d = store.file_downloads
    titles = store.products.select(F.col("id").alias("product_id"), F.col("title").alias("product"))
    files = file_names(store.products).groupBy("product_id", "file_id").agg(F.first("file").alias("file"))
    own = F.when(F.col("id") != 0, F.coalesce(_nonempty(F.col("name")), _nonempty(F.col("email"))))
    cust = store.store_customers.select(F.col("id").alias("customer_id"), own.alias("c_name"))
    orders = store.store_orders.select(F.col("id").alias("order_id"), _nonempty(F.col("email")).alias("o_email"))
    users = d.select("customer_id", "order_id").distinct().join(cust, "customer_id", "left").join(orders, "order_id", "left") \
        .select(F.col("customer_id").alias("_customer"), F.col("order_id").alias("_order"), F.coalesce("c_name", "o_email").alias("user_name"))
    same = F.col("customer_id").eqNullSafe(F.col("_customer")) & F.col("order_id").eqNullSafe(F.col("_order"))
    j = d.join(users, same, "left").join(titles, "product_id", "left").join(files, ["product_id", "file_id"], "left")
    return j.select("id", F.col("date_created").alias("downloaded_at"), "product", "file", "user_name", "ip")


EXPORT_DOWNLOAD_HISTORY_SQL = """
WITH f AS (SELECT p.id AS product_id, x.file_id AS file_id, first(x.name) AS name FROM products p, unnest(p.files) u(x) GROUP BY 1, 2)
SELECT d.id, d.date_created AS downloaded_at, p.title AS product, f.name AS file,
  coalesce(CASE WHEN d.customer_id <> 0 THEN nullif(trim(c.name), '') END, CASE WHEN d.customer_id <> 0 THEN nullif(trim(c.email), '') END,
           nullif(trim(o.email), '')) AS user_name, d.ip
FROM file_downloads d LEFT JOIN products p ON p.id = d.product_id LEFT JOIN f ON f.product_id = d.product_id AND f.file_id = d.file_id
LEFT JOIN store_customers c ON c.id = d.customer_id LEFT JOIN store_orders o ON o.id = d.order_id
"""


def order_documents(store: Store) -> DataFrame:
    """Nested record per net sale: products, fees and a discount code to amount map."""
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.NET)).select("id", "total", "tax")
    prods = store.order_items.groupBy(F.col("order_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("cart_index", F.col("id").alias("item_id"), "product_id", "price_id",
                                             "quantity", "total"))).alias("l"))
    fees = order_fees(store).groupBy(F.col("order_id").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("adjustment_id", "type_key", "total"))).alias("f"))
    disc = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")
                                          & F.col("description").isNotNull()) \
        .groupBy(F.col("object_id").alias("id"), F.trim("description").alias("code")).agg(F.sum("total").alias("amt")) \
        .groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("code", "amt"))).alias("discounts"))
    j = sales.join(prods, "id", "left").join(fees, "id", "left").join(disc, "id", "left")
    empty_map = F.create_map().cast("map<string,decimal(28,9)>")
    return j.select(
        "id", "total", "tax",
        F.coalesce(F.transform("l", lambda s: F.struct(s["product_id"].alias("product_id"), s["price_id"].alias("price_id"),
                                                       s["quantity"].alias("quantity"), s["total"].alias("total"))),
                   F.array().cast("array<struct<product_id:bigint,price_id:bigint,quantity:int,total:decimal(18,9)>>"))
        .alias("products"),
        F.coalesce(F.transform("f", lambda s: F.struct(s["type_key"].alias("type_key"), s["total"].alias("total"))),
                   F.array().cast("array<struct<type_key:string,total:decimal(18,9)>>")).alias("fees"),
        F.coalesce("discounts", empty_map).alias("discounts"))


ORDER_DOCUMENTS_SQL = """
WITH s AS (SELECT id, total, tax FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','partially_refunded','revoked','on_hold')),
l AS (SELECT order_id, list({'product_id': product_id, 'price_id': price_id, 'quantity': quantity, 'total': total} ORDER BY cart_index, id) AS products
      FROM order_items GROUP BY 1),
fe AS (SELECT CASE WHEN a.object_type = 'order_item' THEN i.order_id ELSE a.object_id END AS order_id, a.id, a.type_key, a.total
       FROM order_adjustments a LEFT JOIN order_items i ON a.object_type = 'order_item' AND i.id = a.object_id WHERE a.type = 'fee'),
f AS (SELECT order_id, list({'type_key': type_key, 'total': total} ORDER BY id) AS fees FROM fe GROUP BY 1),
d0 AS (SELECT object_id, trim(description) AS code, CAST(sum(total) AS DECIMAL(28,9)) AS amt FROM order_adjustments
       WHERE type = 'discount' AND object_type = 'order' AND description IS NOT NULL GROUP BY 1, 2),
d AS (SELECT object_id, map_from_entries(list({'k': code, 'v': amt})) AS discounts FROM d0 GROUP BY 1)
SELECT s.id, s.total, s.tax, coalesce(l.products, []) AS products, coalesce(f.fees, []) AS fees,
  coalesce(d.discounts, MAP {}) AS discounts
FROM s LEFT JOIN l ON l.order_id = s.id LEFT JOIN f ON f.order_id = s.id LEFT JOIN d ON d.object_id = s.id
"""


def customer_documents(store: Store) -> DataFrame:
    """Customer records: first and last name, other emails, purchase figures and download count."""
    c = store.store_customers
    name = F.trim("name")
    pos = F.instr(name, " ")
    first = F.when(pos > 0, F.substring(name, 1, pos - 1)).otherwise(name)
    last = F.when(pos > 0, F.expr("substring(trim(name), instr(trim(name), ' ') + 1)")).otherwise("")
    own = c.select(F.col("id").alias("customer_id"), F.lower(F.trim("email")).alias("own"))
    other = store.customer_emails.select("customer_id", F.trim("email").alias("e")).join(own, "customer_id", "left") \
        .filter(F.col("own").isNull() | (F.lower("e") != F.col("own"))) \
        .groupBy(F.col("customer_id").alias("id")).agg(F.array_sort(F.collect_set("e")).alias("other_emails"))
    downloads = store.file_downloads.groupBy(F.col("customer_id").alias("id")).agg(F.count(F.lit(1)).alias("downloads"))
    return c.join(other, "id", "left").join(downloads, "id", "left").select(
        "id", first.alias("first_name"), last.alias("last_name"),
        F.coalesce("other_emails", F.array().cast("array<string>")).alias("other_emails"),
        "purchase_count", "purchase_value", F.coalesce("downloads", F.lit(0)).alias("downloads"))


CUSTOMER_DOCUMENTS_SQL = """
WITH o AS (SELECT e.customer_id, list_sort(list(DISTINCT trim(e.email))) AS other FROM customer_emails e
           LEFT JOIN store_customers c ON c.id = e.customer_id
           WHERE c.id IS NULL OR lower(trim(e.email)) <> lower(trim(c.email)) GROUP BY 1),
d AS (SELECT customer_id, count(*) AS n FROM file_downloads GROUP BY 1)
SELECT c.id,
  CASE WHEN position(' ' IN trim(c.name)) > 0 THEN substr(trim(c.name), 1, position(' ' IN trim(c.name)) - 1) ELSE trim(c.name) END AS first_name,
  CASE WHEN position(' ' IN trim(c.name)) > 0 THEN substr(trim(c.name), position(' ' IN trim(c.name)) + 1)
       ELSE '' END AS last_name,
  coalesce(o.other, []) AS other_emails, c.purchase_count, c.purchase_value, CAST(coalesce(d.n, 0) AS BIGINT) AS downloads
FROM store_customers c LEFT JOIN o ON o.customer_id = c.id LEFT JOIN d ON d.customer_id = c.id
"""


def product_feed(store: Store) -> DataFrame:
    """One offer per published product and variant, with a SKU that falls back to the id."""
    p = store.products.filter(F.col("status") == "publish")
    sku = F.coalesce(_nonempty(F.col("sku")), F.col("id").cast("string"))
    offers = F.when(F.size("prices") > 0, F.transform("prices", lambda v: F.struct(
        v["price_id"].alias("price_id"), v["amount"].alias("amount")))) \
        .otherwise(F.array(F.struct(F.lit(None).cast("bigint").alias("price_id"), F.col("price").alias("amount"))))
    return p.select(F.col("id").alias("product_id"), F.trim("title").alias("name"), sku.alias("sku"),
                    F.explode(offers).alias("o")) \
        .select("product_id", F.col("o.price_id").alias("price_id"), "name", "sku", F.col("o.amount").alias("amount"))


PRODUCT_FEED_SQL = """
SELECT id AS product_id, o.price_id AS price_id, trim(title) AS name, coalesce(nullif(trim(sku), ''), CAST(id AS VARCHAR)) AS sku,
  o.amount AS amount
FROM (SELECT *, unnest(CASE WHEN len(prices) > 0 THEN list_transform(prices, lambda v: {'price_id': v.price_id, 'amount': v.amount})
                            ELSE [{'price_id': CAST(NULL AS BIGINT), 'amount': price}] END) AS o
      FROM products WHERE status = 'publish')
"""


def product_feed_documents(feed: DataFrame) -> DataFrame:
    """Group offers back into one structured-data document per product (JSON text)."""
    doc = F.struct(F.lit("Product").alias("@type"), F.col("name").alias("name"), F.col("sku").alias("sku"),
                   F.col("offers"))
    return feed.groupBy("product_id", "name", "sku").agg(
        F.collect_list(F.struct(F.lit("Offer").alias("@type"), F.col("price_id"),
                                F.col("amount").alias("price"))).alias("offers")) \
        .select("product_id", F.to_json(doc).alias("document"))


def recount_customers(store: Store) -> DataFrame:
    """Every customer's purchase count (net sales) and converted purchase value (gross sales plus refunds)."""
    o = store.store_orders.filter(F.col("customer_id") != 0)
    sales = o.filter((F.col("type") == "sale") & F.col("status").isin(*st.GROSS))
    refunds = store.store_orders.filter(F.col("type") == "refund").select("parent", "total", "rate") \
        .join(sales.select(F.col("id").alias("parent"), "customer_id"), "parent")
    money = sales.select("customer_id", F.col("status").isin(*st.NET).alias("counts"), to_store("total").alias("amt")) \
        .unionByName(refunds.select("customer_id", F.lit(False).alias("counts"), to_store("total").alias("amt")))
    agg = money.groupBy("customer_id").agg(F.count_if("counts").alias("n"), F.sum("amt").alias("v"))
    return store.store_customers.select("id").join(agg.withColumnRenamed("customer_id", "id"), "id", "left") \
        .select("id", F.coalesce("n", F.lit(0)).alias("purchase_count"),
                cents(F.coalesce("v", F.lit(0))).alias("purchase_value"))


RECOUNT_CUSTOMERS_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale' AND customer_id <> 0
           AND status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold')),
m AS (SELECT customer_id, status IN ('complete','publish','partially_refunded','revoked','on_hold') AS counts, total / rate AS amt FROM s
      UNION ALL SELECT s.customer_id, false, r.total / r.rate FROM store_orders r JOIN s ON r.parent = s.id WHERE r.type = 'refund'),
a AS (SELECT customer_id, count(*) FILTER (WHERE counts) AS n, sum(amt) AS v FROM m GROUP BY 1)
SELECT c.id, CAST(coalesce(a.n, 0) AS BIGINT) AS purchase_count, CAST(round(coalesce(a.v, 0), 2) AS DECIMAL(38,2)) AS purchase_value
FROM store_customers c LEFT JOIN a ON a.customer_id = c.id
"""


def file_download_metrics(store: Store) -> DataFrame:
    """Downloads per product and overall (product_id NULL), with means per customer and per order."""
    d = store.file_downloads
    agg = d.rollup("product_id").agg(
        F.count(F.lit(1)).alias("downloads"),
        F.count_distinct(F.when(F.col("customer_id") != 0, F.col("customer_id"))).alias("_c"),
        F.count_distinct("order_id").alias("_o"))
    return agg.select("product_id", "downloads",
                      F.when(F.col("_c") > 0, F.col("downloads") / F.col("_c")).alias("per_customer"),
                      F.when(F.col("_o") > 0, F.col("downloads") / F.col("_o")).alias("per_order"))


FILE_DOWNLOAD_METRICS_SQL = """
SELECT product_id, CAST(count(*) AS BIGINT) AS downloads,
  count(*) / nullif(count(DISTINCT CASE WHEN customer_id <> 0 THEN customer_id END), 0) AS per_customer,
  count(*) / nullif(count(DISTINCT order_id), 0) AS per_order
FROM file_downloads GROUP BY ROLLUP (product_id)
"""


def row_bytes(df: DataFrame, overhead: int = 8, number_bytes: int = 8) -> Column:
    """Stored size of a row: a fixed overhead, the UTF-8 length of each non-null text
    column and a fixed size per non-null number or time column."""
    total = F.lit(overhead).cast("bigint")
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            total = total + F.coalesce(F.octet_length(c), F.lit(0))
        elif isinstance(f.dataType, (T.NumericType, T.TimestampType, T.DateType, T.BooleanType)):
            total = total + F.when(c.isNotNull(), number_bytes).otherwise(0)
    return total


def log_volume(store: Store) -> DataFrame:
    """Stored bytes and rows per log kind; the event log is split by event type."""
    d = store.file_downloads
    e = store.order_events
    dl = d.select(F.lit("file_downloads").alias("kind"), row_bytes(d).alias("b"))
    ev = e.select(F.col("event_type").alias("kind"), row_bytes(e).alias("b"))
    return dl.unionByName(ev).groupBy("kind").agg(F.count(F.lit(1)).alias("rows"), F.sum("b").alias("bytes"))


LOG_VOLUME_SQL = """
SELECT 'file_downloads' AS kind, CAST(count(*) AS BIGINT) AS rows, CAST(sum(8 + coalesce(octet_length(encode(ip)), 0) + coalesce(octet_length(encode(user_agent)), 0)
  + 8 * ((id IS NOT NULL)::INT + (product_id IS NOT NULL)::INT + (file_id IS NOT NULL)::INT + (order_id IS NOT NULL)::INT
         + (price_id IS NOT NULL)::INT + (customer_id IS NOT NULL)::INT + (date_created IS NOT NULL)::INT + (date_modified IS NOT NULL)::INT)) AS BIGINT) AS bytes
FROM file_downloads
UNION ALL
SELECT event_type, CAST(count(*) AS BIGINT), CAST(sum(8 + coalesce(octet_length(encode(event_id)), 0) + coalesce(octet_length(encode(source)), 0)
  + coalesce(octet_length(encode(event_type)), 0) + coalesce(octet_length(encode(transaction_id)), 0) + coalesce(octet_length(encode(actor)), 0)
  + coalesce(octet_length(encode(status_from)), 0) + coalesce(octet_length(encode(status_to)), 0) + coalesce(octet_length(encode(reason)), 0)
  + coalesce(octet_length(encode(payload)), 0)
  + 8 * ((order_id IS NOT NULL)::INT + (amount IS NOT NULL)::INT + (event_time IS NOT NULL)::INT + (received_time IS NOT NULL)::INT)) AS BIGINT)
FROM order_events GROUP BY event_type
"""
