"""Finding rows: predicates, semi joins and searches over orders, customers, products and logs.

Every "orders that have a matching child" question is a left-semi join on the
full key, so an order with several matching children appears once and no
order amount is ever multiplied by a one-to-many join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.dates import in_range, ts_lit
from shopledger.functions.frames import top_n, with_totals
from shopledger.functions.money import cents, to_store
from shopledger.sources.store import Store


def norm_email(c: str | Column) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


# ---------------------------------------------------------------- generic predicates


def find(df: DataFrame, fields: Sequence[str] | None = None, **where) -> DataFrame:
    """Equality and list filters on any table: ``col=value``, ``col__in=[...]``, ``col__not_in=[...]``."""
    for key, value in where.items():
        if key.endswith("__not_in"):
            df = df.filter(~F.col(key[:-8]).isin(*value))
        elif key.endswith("__in"):
            df = df.filter(F.col(key[:-4]).isin(*value))
        elif isinstance(value, (list, tuple, set)):
            df = df.filter(F.col(key).isin(*value))
        else:
            df = df.filter(F.col(key) == value)
    return df.select(*fields) if fields else df


def compare(col: str, op: str, value=None) -> Column:
    """One comparison clause: ``= != > >= < <=``, ``[NOT] LIKE`` (contains), ``[NOT] IN``,
    ``[NOT] BETWEEN``, ``[NOT] REGEXP``/``RLIKE``, ``EXISTS`` (same as ``=``)."""
    c = F.col(col)
    op = op.upper()
    simple = {"=": c == value, "EXISTS": c == value, "!=": c != value, ">": c > value, ">=": c >= value,
              "<": c < value, "<=": c <= value}
    if op in simple:
        return simple[op]
    if op in ("LIKE", "NOT LIKE"):
        hit = c.contains(value)
    elif op in ("IN", "NOT IN"):
        hit = c.isin(*value)
    elif op in ("BETWEEN", "NOT BETWEEN"):
        hit = c.between(*value)
    elif op in ("REGEXP", "RLIKE", "NOT REGEXP"):
        hit = c.rlike(value)
    else:
        raise ValueError(f"unknown comparison {op!r}")
    return ~hit if op.startswith("NOT") else hit


def filter_compare(df: DataFrame, clauses: Sequence[tuple], relation: str = "AND") -> DataFrame:
    """Apply ``(column, op, value)`` clauses joined by AND or OR. ``NOT EXISTS`` adds nothing."""
    conds = [compare(c, op, v) for c, op, v in clauses if op.upper() != "NOT EXISTS"]
    if not conds:
        return df
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if relation.upper() == "AND" else (cond | c)
    return df.filter(cond)


# ---------------------------------------------------------------- orders by child rows


def orders_by_location(store: Store, country: str = "DE", region: str = "BY") -> DataFrame:
    """Orders with at least one address in a country and region (``all`` skips the region test)."""
    cond = F.upper(F.trim("country")) == country.upper()
    if region != "all":
        cond = cond & (F.upper(F.trim("region")) == region.upper())
    hits = store.order_addresses.filter(cond).select(F.col("order_id").alias("id"))
    return store.store_orders.join(hits, "id", "left_semi").select("id", "status")


ORDERS_BY_LOCATION_SQL = """
SELECT id, status FROM store_orders WHERE id IN (SELECT order_id FROM order_addresses
  WHERE upper(trim(country)) = 'DE' AND upper(trim(region)) = 'BY')
"""


def orders_by_product(store: Store, product_id: int = 7, price_id: int = 0) -> DataFrame:
    """Orders holding a product (label ``product``) and a variant of it (label ``variant``).

    One pass over the product's lines tags each order with the labels it
    qualifies for; a semi join against the orders keeps each (label, order) once.
    """
    items = store.order_items.filter(F.col("product_id") == product_id).select(
        F.col("order_id").alias("id"),
        F.explode(F.array_compact(F.array(F.lit("product"),
                                          F.when(F.col("price_id") == price_id, F.lit("variant"))))).alias("label"))
    return items.distinct().join(store.store_orders.select("id"), "id", "left_semi").select("label", "id")


ORDERS_BY_PRODUCT_SQL = """
SELECT 'product' AS label, id FROM store_orders WHERE id IN (SELECT order_id FROM order_items WHERE product_id = 7)
UNION ALL
SELECT 'variant', id FROM store_orders WHERE id IN (SELECT order_id FROM order_items WHERE product_id = 7 AND price_id = 0)
"""


def orders_by_transaction(store: Store, transaction_ids: DataFrame | None = None) -> DataFrame:
    """(transaction_id, order_id) for a list of gateway transaction ids (exact, case-sensitive).

    By default the list is every transaction disputed in the event stream.
    """
    if transaction_ids is None:
        transaction_ids = store.order_events.filter(F.col("event_type") == "charge.dispute.created") \
            .select("transaction_id")
    ids = transaction_ids.filter(F.col("transaction_id").isNotNull()).distinct()
    tx = store.order_transactions.filter(F.col("object_type") == "order") \
        .select("transaction_id", F.col("object_id").alias("order_id"))
    orders = store.store_orders.select(F.col("id").alias("order_id"))
    return tx.join(ids, "transaction_id", "left_semi").join(orders, "order_id", "left_semi").distinct() \
        .select("transaction_id", "order_id")


ORDERS_BY_TRANSACTION_SQL = """
SELECT DISTINCT t.transaction_id, t.object_id AS order_id FROM order_transactions t
WHERE t.object_type = 'order'
  AND t.transaction_id IN (SELECT transaction_id FROM order_events WHERE event_type = 'charge.dispute.created')
  AND t.object_id IN (SELECT id FROM store_orders)
"""


def orders_by_discount(store: Store, discount_id: int | None = None) -> DataFrame:
    """(discount_id, order_id) for orders carrying an order-level adjustment of the discount."""
    adj = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")
                                         & (F.col("type_id") != 0))
    if discount_id is not None:
        adj = adj.filter(F.col("type_id") == discount_id)
    pairs = adj.select(F.col("type_id").alias("discount_id"), F.col("object_id").alias("order_id")).distinct()
    return pairs.join(store.store_orders.select(F.col("id").alias("order_id")), "order_id", "left_semi") \
        .select("discount_id", "order_id")


ORDERS_BY_DISCOUNT_SQL = """
SELECT DISTINCT type_id AS discount_id, object_id AS order_id FROM order_adjustments
WHERE type = 'discount' AND object_type = 'order' AND type_id <> 0 AND object_id IN (SELECT id FROM store_orders)
"""


def recoverable_orders(store: Store) -> DataFrame:
    """Pending, abandoned or failed sales with no gateway transaction id."""
    paid = store.order_transactions.filter((F.col("object_type") == "order") & F.col("transaction_id").isNotNull()
                                           & (F.trim("transaction_id") != "")) \
        .select(F.col("object_id").alias("id"))
    return store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.RECOVERABLE)) \
        .join(paid, "id", "left_anti").select("id", "status", F.trim("email").alias("email"))


RECOVERABLE_ORDERS_SQL = """
SELECT id, status, trim(email) AS email FROM store_orders
WHERE type = 'sale' AND status IN ('pending','abandoned','failed')
  AND id NOT IN (SELECT object_id FROM order_transactions WHERE object_type = 'order'
                 AND transaction_id IS NOT NULL AND trim(transaction_id) <> '')
"""


def sales_log(store: Store, statuses: Sequence[str] = ("complete", "publish"),
              start: str = "2024-12-01", end: str = "2025-01-01") -> DataFrame:
    """Sale lines of orders in the given statuses and date range, with customer and unit price."""
    orders = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*statuses)
                                       & in_range("date_created", start, end)) \
        .select(F.col("id").alias("order_id"),
                F.when(F.col("customer_id") != 0, F.col("customer_id")).alias("customer_id"))
    customers = store.store_customers.select(F.col("id").alias("customer_id"), F.trim("email").alias("email"))
    lines = store.order_items.join(orders, "order_id").join(customers, "customer_id", "left")
    unit = F.when(F.col("quantity") != 0, F.round(F.col("total") / F.col("quantity"), 9)).cast("decimal(38,9)")
    return lines.select("id", "order_id", "customer_id", "email", "product_id", "quantity", unit.alias("unit"))


SALES_LOG_SQL = """
SELECT i.id, i.order_id, CASE WHEN o.customer_id <> 0 THEN o.customer_id END AS customer_id, trim(c.email) AS email,
  i.product_id, i.quantity, CAST(CASE WHEN i.quantity <> 0 THEN round(i.total / i.quantity, 9) END AS DECIMAL(38,9)) AS unit
FROM order_items i JOIN store_orders o ON o.id = i.order_id
LEFT JOIN store_customers c ON c.id = o.customer_id AND o.customer_id <> 0
WHERE o.type = 'sale' AND o.status IN ('complete','publish')
  AND o.date_created >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND o.date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


# ---------------------------------------------------------------- searches


def search_orders(store: Store, texts: Sequence[str] = ("reseller", "42")) -> DataFrame:
    """Orders whose number, email or payment key contains a text (ignoring case);
    a numeric text also matches the order id exactly. One scan serves every text."""
    tags = []
    for text in texts:
        t = text.lower()
        if text.isdigit():
            cond = (F.col("id") == int(text)) | F.coalesce(F.col("order_number").contains(text), F.lit(False))
        else:
            cond = F.lit(False)
            for c in ("order_number", "email", "payment_key"):
                cond = cond | F.coalesce(F.lower(c).contains(t), F.lit(False))
        tags.append(F.when(cond, F.lit(text)))
    return store.store_orders.select(F.explode(F.array_compact(F.array(*tags))).alias("term"), "id")


SEARCH_ORDERS_SQL = """
SELECT 'reseller' AS term, id FROM store_orders
WHERE contains(lower(order_number), 'reseller') OR contains(lower(email), 'reseller') OR contains(lower(payment_key), 'reseller')
UNION ALL
SELECT '42', id FROM store_orders WHERE id = 42 OR contains(order_number, '42')
"""


def file_names(products: DataFrame) -> DataFrame:
    """(product_id, file_id, name, url) of every file entry."""
    return products.select(F.col("id").alias("product_id"), F.explode("files").alias("f")) \
        .select("product_id", F.col("f.file_id").alias("file_id"), F.col("f.name").alias("file"),
                F.col("f.url").alias("url"))


def search_download_logs(store: Store, ip_prefix: str = "203.0.113.", customer_id: int = 1,
                         file_text: str = "-0.zip") -> DataFrame:
    """Download log rows by client address prefix, by customer, and by file name text.

    The log is the largest table, so it is read once: matching file entries
    (a catalogue-sized list) are flagged by a join, and each row is tagged with
    every search it satisfies.
    """
    files = file_names(store.products).filter(F.col("file").contains(file_text)) \
        .select("product_id", "file_id").distinct().withColumn("_file_hit", F.lit(True))
    d = store.file_downloads.select("id", "ip", "customer_id", "product_id", "file_id") \
        .join(files, ["product_id", "file_id"], "left")
    tags = F.array(F.when(F.col("ip").startswith(ip_prefix), F.lit("ip")),
                   F.when(F.col("customer_id") == customer_id, F.lit("customer")),
                   F.when(F.col("_file_hit"), F.lit("file")))
    return d.select(F.explode(F.array_compact(tags)).alias("search"), "id")


SEARCH_DOWNLOAD_LOGS_SQL = """
WITH f AS (SELECT p.id AS product_id, x.file_id AS file_id, x.name AS name FROM products p, unnest(p.files) u(x))
SELECT 'ip' AS search, id FROM file_downloads WHERE starts_with(ip, '203.0.113.')
UNION ALL SELECT 'customer', id FROM file_downloads WHERE customer_id = 1
UNION ALL SELECT 'file', d.id FROM file_downloads d
  WHERE EXISTS (SELECT 1 FROM f WHERE f.product_id = d.product_id AND f.file_id = d.file_id AND contains(f.name, '-0.zip'))
"""


def customers_by_email(store: Store, emails: DataFrame, exclude: bool = False) -> DataFrame:
    """Customers whose own email or any alias is in ``emails`` (column ``email``), or the complement."""
    wanted = emails.select(norm_email("email").alias("e")).distinct()
    own = store.store_customers.select(F.col("id").alias("customer_id"), norm_email("email").alias("e"))
    aliases = store.customer_emails.select("customer_id", norm_email("email").alias("e"))
    hits = own.unionByName(aliases).join(wanted, "e", "left_semi").select(F.col("customer_id").alias("id"))
    return store.store_customers.join(hits, "id", "left_anti" if exclude else "left_semi")


def search_customers(store: Store, emails: DataFrame | None = None) -> DataFrame:
    """Every customer flagged by whether its email or an alias matches the list.

    By default the list is the emails of failed orders.
    """
    if emails is None:
        emails = store.store_orders.filter(F.col("status") == "failed").select("email")
    hit = customers_by_email(store, emails).select("id", F.lit(True).alias("matched"))
    return store.store_customers.select("id").join(hit, "id", "left") \
        .select("id", F.coalesce("matched", F.lit(False)).alias("matched"))


SEARCH_CUSTOMERS_SQL = """
WITH l AS (SELECT DISTINCT lower(trim(email)) AS e FROM store_orders WHERE status = 'failed'),
m AS (SELECT id AS cid FROM store_customers WHERE lower(trim(email)) IN (SELECT e FROM l)
      UNION SELECT customer_id FROM customer_emails WHERE lower(trim(email)) IN (SELECT e FROM l))
SELECT id, id IN (SELECT cid FROM m) AS matched FROM store_customers
"""


def lookup_customers(store: Store, searches: Sequence[str]) -> DataFrame:
    """The customers that each of several searches finds: search (its number, from 1), customer_id.

    ``name@host`` finds an email, own or alias; ``12`` and ``c:12`` a customer id;
    ``u:12`` and ``user:12`` an account id, of which 0 is none; anything else a
    part of the name or own email. Case never matters. Each customer comes once
    per search. Customers and aliases are read once for all searches.
    """
    own, by_alias = [], []
    for k, text in enumerate(searches, 1):
        kind, _, rest = text.strip().lower().rpartition(":")
        number = F.lit(rest).try_cast("long")
        if "@" in text:
            wanted = F.lower(F.lit(text.strip()))
            by_alias.append(F.when(norm_email("email") == wanted, k))
            fits = norm_email("email") == wanted
        elif rest.isdecimal() and kind in ("", "c"):
            fits = F.col("id") == number
        elif rest.isdecimal() and kind in ("u", "user"):
            fits = (F.col("user_id") == number) & (F.col("user_id") != 0)
        else:
            part = F.lower(F.lit(text))
            fits = F.coalesce(F.lower("name").contains(part), F.lit(False)) | F.coalesce(F.lower("email").contains(part), F.lit(False))
        own.append(F.when(fits, k))
    none = F.array().cast("array<int>")
    found = store.store_customers.select(F.explode(F.array_compact(F.concat(none, F.array(*own)))).alias("search"), F.col("id").alias("customer_id"))
    aliases = store.customer_emails.select(F.explode(F.array_compact(F.concat(none, F.array(*by_alias)) if by_alias else none)).alias("search"), "customer_id") \
        .join(store.store_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return found.unionByName(aliases).distinct()


#: Columns of the API log that a free text is sought in.
API_TEXTS = ("api_key", "token", "request", "error", "ip")


def search_api_requests(store: Store, searches: Sequence[tuple[str | None, str]]) -> DataFrame:
    """Logged API requests found by each of several searches: search (its number, from 1), id.

    A search is a column with its whole value, or None with a text that any of
    ``API_TEXTS`` contains, whatever its case. The log is read once.
    """
    tags = []
    for k, (column, value) in enumerate(searches, 1):
        columns = API_TEXTS if column is None else (column,)
        fits = [F.lower(c).contains(F.lower(F.lit(value))) if column is None else F.col(c) == value for c in columns]
        tags.append(F.when(reduce(or_, [F.coalesce(f, F.lit(False)) for f in fits]), k))
    return store.request_log.filter(F.col("type") == "api").select(F.explode(F.array_compact(F.array(*tags))).alias("search"), "id")


def search_products(store: Store, text: str = "pack", limit: int = 50) -> DataFrame:
    """Published products whose title contains the text; exact, then prefix, then the rest."""
    t = text.strip().lower()
    title = F.lower(F.trim("title"))
    cand = store.products.filter((F.col("status") == "publish") & title.contains(t)) \
        .withColumn("tier", F.when(title == t, 0).when(title.startswith(t), 1).otherwise(2)) \
        .withColumn("key", title)
    best = top_n(cand, limit, [F.asc("tier"), F.asc("key"), F.asc("id")])
    return best.select(F.col("rank").cast("int"), "id", "title")


SEARCH_PRODUCTS_SQL = """
WITH c AS (SELECT id, title, lower(trim(title)) AS k FROM products WHERE status = 'publish' AND contains(lower(trim(title)), 'pack'))
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN k = 'pack' THEN 0 WHEN starts_with(k, 'pack') THEN 1 ELSE 2 END, k, id) AS INTEGER) AS rank,
  id, title FROM c
ORDER BY rank LIMIT 50
"""


def _term_ids(products: DataFrame, taxonomy: str, names: Sequence[str]) -> DataFrame:
    wanted = [n.strip().lower() for n in names]
    return products.select(F.explode("terms").alias("t")) \
        .filter((F.col("t.taxonomy") == taxonomy) & F.lower(F.trim("t.name")).isin(*wanted)) \
        .select(F.col("t.term_id").alias("term_id"), F.col("t.parent").alias("parent")).distinct()


def _carries(products: DataFrame, term_ids: DataFrame, flag: str) -> DataFrame:
    """Products flagged by whether they carry any of ``term_ids``."""
    pt = products.select(F.col("id").alias("pid"), F.explode("terms.term_id").alias("term_id"))
    hits = pt.join(term_ids.select("term_id").distinct(), "term_id", "left_semi").select("pid").distinct()
    return hits.withColumn(flag, F.lit(True))


def filter_catalog(store: Store, include_categories: Sequence[str] = ("Fonts",),
                   exclude_tags: Sequence[str] = ("losa",), status: str = "publish",
                   relation: str = "AND") -> DataFrame:
    """Products by included categories and excluded tags, resolved by name to term ids.

    With AND every included category must be carried; with OR any one. Any
    exclusion removes the product. Children of an included category do not count.
    """
    p = store.products.filter(F.col("status") == status)
    out = p
    if include_categories:
        flags = []
        for i, name in enumerate(include_categories):
            ids = _term_ids(store.products, "download_category", [name])
            f = _carries(p, ids, f"inc{i}")
            out = out.join(f, out["id"] == f["pid"], "left").drop("pid")
            flags.append(F.coalesce(F.col(f"inc{i}"), F.lit(False)))
        cond = flags[0]
        for fl in flags[1:]:
            cond = (cond & fl) if relation.upper() == "AND" else (cond | fl)
        out = out.filter(cond)
    if exclude_tags:
        ex = _carries(p, _term_ids(store.products, "download_tag", exclude_tags), "exc")
        out = out.join(ex.select(F.col("pid").alias("id")), "id", "left_anti")
    return out.select("id", "title")


FILTER_CATALOG_SQL = """
WITH t AS (SELECT p.id, x.term_id AS term_id, x.taxonomy AS taxonomy, x.name AS name FROM products p, unnest(p.terms) u(x)),
inc AS (SELECT DISTINCT term_id FROM t WHERE taxonomy = 'download_category' AND lower(trim(name)) = 'fonts'),
exc AS (SELECT DISTINCT term_id FROM t WHERE taxonomy = 'download_tag' AND lower(trim(name)) = 'losa')
SELECT id, title FROM products WHERE status = 'publish'
  AND id IN (SELECT id FROM t WHERE term_id IN (SELECT term_id FROM inc))
  AND id NOT IN (SELECT id FROM t WHERE term_id IN (SELECT term_id FROM exc))
"""


def service_products(store: Store, categories: Sequence[str] = ("Courses",)) -> DataFrame:
    """Products without files that are typed service, or default-typed in a service category.

    Service categories are the named categories and their direct children.
    """
    named = _term_ids(store.products, "download_category", categories)
    children = store.products.select(F.explode("terms").alias("t")) \
        .filter(F.col("t.taxonomy") == "download_category") \
        .select(F.col("t.term_id").alias("term_id"), F.col("t.parent").alias("parent")) \
        .join(named.select(F.col("term_id").alias("parent")), "parent", "left_semi")
    ids = named.select("term_id").unionByName(children.select("term_id")).distinct()
    no_files = store.products.filter(F.size("files") == 0)
    in_cat = _carries(no_files, ids, "svc")
    out = no_files.join(in_cat, no_files["id"] == in_cat["pid"], "left")
    return out.filter((F.col("type") == "service")
                      | ((F.col("type") == "default") & F.coalesce(F.col("svc"), F.lit(False)))) \
        .select("id", "type")


SERVICE_PRODUCTS_SQL = """
WITH t AS (SELECT p.id, x.term_id AS term_id, x.taxonomy AS taxonomy, x.name AS name, x.parent AS parent
           FROM products p, unnest(p.terms) u(x) WHERE x.taxonomy = 'download_category'),
named AS (SELECT DISTINCT term_id FROM t WHERE lower(trim(name)) = 'courses'),
ids AS (SELECT term_id FROM named UNION SELECT term_id FROM t WHERE parent IN (SELECT term_id FROM named))
SELECT id, type FROM products WHERE len(files) = 0
  AND (type = 'service' OR (type = 'default' AND id IN (SELECT id FROM t WHERE term_id IN (SELECT term_id FROM ids))))
"""


def discount_states(store: Store, as_of: str = "2024-07-01") -> DataFrame:
    """State of every discount code at ``as_of`` and whether it can be used."""
    a = ts_lit(as_of)
    state = (F.when(F.col("status") == "archived", "archived")
             .when(F.col("status") == "inactive", "inactive")
             .when((F.col("status") == "expired") | (F.col("end_date") < a), "expired")
             .when(F.col("start_date") > a, "scheduled")
             .when((F.col("max_uses") > 0) & (F.col("use_count") >= F.col("max_uses")), "claimed")
             .otherwise("active"))
    return store.discounts.select("id", "code", state.alias("state")) \
        .withColumn("usable", F.col("state") == "active")


DISCOUNT_STATES_SQL = """
SELECT id, code, s AS state, s = 'active' AS usable FROM (SELECT id, code,
  CASE WHEN status = 'archived' THEN 'archived' WHEN status = 'inactive' THEN 'inactive'
       WHEN status = 'expired' OR coalesce(end_date < TIMESTAMPTZ '2024-07-01 00:00:00+00', false) THEN 'expired'
       WHEN coalesce(start_date > TIMESTAMPTZ '2024-07-01 00:00:00+00', false) THEN 'scheduled'
       WHEN max_uses > 0 AND use_count >= max_uses THEN 'claimed' ELSE 'active' END AS s FROM discounts)
"""


BLOCKLIST = ("orders@reseller.example", ".test", "zuzu")


def screen_emails(store: Store, blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """Flag each order's email against a blocklist; report the first entry (in list order) that matches.

    An entry with ``@`` is a whole address, one starting with ``.`` a suffix,
    anything else a substring. The list is a caller parameter, so it becomes
    one expression evaluated in generated code; no join is needed.
    """
    e = norm_email("email")
    hits = []
    for entry in blocklist:
        x = entry.strip().lower()
        m = (e == x) if "@" in x else (e.endswith(x) if x.startswith(".") else e.contains(x))
        hits.append(F.when(m, F.lit(entry)))
    first = F.coalesce(*hits) if hits else F.lit(None).cast("string")
    return store.store_orders.select("id", first.alias("entry")) \
        .select("id", F.col("entry").isNotNull().alias("blocked"), "entry")


SCREEN_EMAILS_SQL = """
SELECT id, e IS NOT NULL AS blocked, e AS entry FROM (SELECT id,
  CASE WHEN lower(trim(email)) = 'orders@reseller.example' THEN 'orders@reseller.example'
       WHEN ends_with(lower(trim(email)), '.test') THEN '.test'
       WHEN contains(lower(trim(email)), 'zuzu') THEN 'zuzu' END AS e FROM store_orders)
"""


# ---------------------------------------------------------------- rankings


def customer_order_ids(store: Store) -> DataFrame:
    """One row per product, customer and gross sale with that product: the orders behind the customer export, in long form."""
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.GROSS) & (F.col("customer_id") != 0)) \
        .select(F.col("id").alias("order_id"), "customer_id").join(store.store_customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return store.order_items.select("order_id", "product_id").join(sales, "order_id").select("product_id", "customer_id", "order_id").distinct()


CUSTOMER_ORDER_IDS_SQL = """
SELECT DISTINCT i.product_id, o.customer_id, o.id AS order_id FROM store_orders o JOIN order_items i ON i.order_id = o.id
WHERE o.type = 'sale' AND o.status IN ('complete','publish','refunded','partially_refunded','revoked','on_hold') AND o.customer_id <> 0
  AND o.customer_id IN (SELECT id FROM store_customers)
"""


def top_customers(store: Store, start: str = "2024-01-01", end: str = "2025-01-01", n: int = 5) -> DataFrame:
    """The customers with the highest settled spend in a range, with their order counts."""
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*st.SETTLED)
                                      & in_range("date_created", start, end) & (F.col("customer_id") != 0))
    per = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"),
                                           cents(F.sum(to_store("total"))).alias("spend"))
    best = top_n(per, n, [F.desc("spend"), F.asc("customer_id")])
    emails = store.store_customers.select(F.col("id").alias("customer_id"), F.trim("email").alias("email"))
    return best.join(emails, "customer_id", "left").select(F.col("rank").cast("int"), "customer_id", "email",
                                                          "orders", "spend")


TOP_CUSTOMERS_SQL = """
WITH per AS (SELECT customer_id, count(*) AS orders, CAST(round(sum(total / rate), 2) AS DECIMAL(38,2)) AS spend
             FROM store_orders WHERE type = 'sale' AND status IN ('complete','publish','revoked') AND customer_id <> 0
               AND date_created >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2025-01-01 00:00:00+00'
             GROUP BY 1 ORDER BY spend DESC, customer_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, per.customer_id, trim(c.email) AS email,
  CAST(orders AS BIGINT) AS orders, spend
FROM per LEFT JOIN store_customers c ON c.id = per.customer_id
"""


def top_customers_lifetime(store: Store, n: int = 5) -> DataFrame:
    """The customers with the highest cached lifetime purchase value."""
    best = top_n(store.store_customers, n, [F.desc("purchase_value"), F.asc("id")])
    return best.select(F.col("rank").cast("int"), "id", F.trim("email").alias("email"), "purchase_count",
                       "purchase_value")


TOP_CUSTOMERS_LIFETIME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchase_value DESC, id) AS INTEGER) AS rank, id, trim(email) AS email,
  purchase_count, purchase_value FROM store_customers ORDER BY purchase_value DESC, id LIMIT 5
"""


def top_discounts(store: Store, n: int = 5) -> DataFrame:
    """The discounts used most often, with their definitions (NULL for unknown ids)."""
    uses = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("type_id") != 0)) \
        .groupBy(F.col("type_id").alias("discount_id")).agg(F.count(F.lit(1)).alias("uses"))
    best = top_n(uses, n, [F.desc("uses"), F.asc("discount_id")])
    defs = store.discounts.select(F.col("id").alias("discount_id"), "code", "amount_type", "amount")
    return best.join(defs, "discount_id", "left").select(F.col("rank").cast("int"), "discount_id", "uses",
                                                         "code", "amount_type", "amount")


TOP_DISCOUNTS_SQL = """
WITH u AS (SELECT type_id AS discount_id, count(*) AS uses FROM order_adjustments WHERE type = 'discount' AND type_id <> 0
           GROUP BY 1 ORDER BY uses DESC, discount_id LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY uses DESC, discount_id) AS INTEGER) AS rank, u.discount_id, CAST(uses AS BIGINT) AS uses,
  d.code, d.amount_type, d.amount FROM u LEFT JOIN discounts d ON d.id = u.discount_id
"""


def rank_catalog(store: Store, featured_first: bool = True) -> DataFrame:
    """Published products by price (lowest variant when unpriced), featured first, ranked from 1.

    The catalogue is a dimension table, so a single ordered window over it is
    bounded by the number of products, not by the order volume.
    """
    amounts = F.transform("prices", lambda p: p["amount"])
    p = store.products.filter(F.col("status") == "publish").select(
        "id", "featured", F.coalesce(F.col("price"), F.array_min(amounts)).alias("sort_price"))
    order = ([F.desc("featured")] if featured_first else []) + [F.desc_nulls_last("sort_price"), F.asc("id")]
    return p.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "id", "featured", "sort_price")


RANK_CATALOG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY featured DESC, sp DESC NULLS LAST, id) AS INTEGER) AS rank, id, featured, sp AS sort_price
FROM (SELECT id, featured, coalesce(price, list_min(list_transform(prices, lambda x: x.amount))) AS sp FROM products WHERE status = 'publish')
"""


def status_counts(store: Store) -> DataFrame:
    """Row counts per stored status and in total, for orders, lines and transactions."""
    parts = []
    for entity, table in (("orders", "store_orders"), ("items", "order_items"), ("transactions", "order_transactions")):
        parts.append(store.table(table).rollup("status").agg(
            F.count(F.lit(1)).alias("rows"), (F.grouping("status") == 1).alias("is_total"))
            .select(F.lit(entity).alias("entity"), "status", "is_total", "rows"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


STATUS_COUNTS_SQL = """
SELECT 'orders' AS entity, status, grouping(status) = 1 AS is_total, CAST(count(*) AS BIGINT) AS rows FROM store_orders GROUP BY ROLLUP (status)
UNION ALL SELECT 'items', status, grouping(status) = 1, CAST(count(*) AS BIGINT) FROM order_items GROUP BY ROLLUP (status)
UNION ALL SELECT 'transactions', status, grouping(status) = 1, CAST(count(*) AS BIGINT) FROM order_transactions GROUP BY ROLLUP (status)
"""


def counts_by(df: DataFrame, col: str = "status") -> DataFrame:
    """Row count per value of ``col`` plus a total row flagged ``is_total``."""
    return df.rollup(col).agg(F.count(F.lit(1)).alias("rows"), (F.grouping(col) == 1).alias("is_total"))


# ---------------------------------------------------------------- generic filters and paging


def filter_dates(df: DataFrame, clauses: Sequence[dict], relation: str = "AND") -> DataFrame:
    """Date clauses on any timestamp column: ``{"column", "after", "before", "inclusive"}``.

    ``after``/``before`` are exclusive unless ``inclusive`` is true; clauses are
    joined by AND or OR. Each clause stays a plain range on the stored column,
    so Parquet statistics can skip row groups.
    """
    conds = []
    for c in clauses:
        col, inc = F.col(c["column"]), c.get("inclusive", False)
        cond = F.lit(True)
        if c.get("after") is not None:
            cond = cond & ((col >= ts_lit(c["after"])) if inc else (col > ts_lit(c["after"])))
        if c.get("before") is not None:
            cond = cond & ((col <= ts_lit(c["before"])) if inc else (col < ts_lit(c["before"])))
        conds.append(cond)
    if not conds:
        return df
    out = conds[0]
    for c in conds[1:]:
        out = (out & c) if relation.upper() == "AND" else (out | c)
    return df.filter(out)


def filter_meta(df: DataFrame, meta_col: str, clauses: Sequence[tuple], relation: str = "AND") -> DataFrame:
    """Filter rows by their attribute list (``array<struct<meta_key, meta_value>>``).

    Clauses are ``(key, op, value)`` with ``op`` one of the :func:`compare`
    operators, ``EXISTS`` or ``NOT EXISTS``. A clause holds when any entry
    under that key satisfies it (``NOT EXISTS``: no entry has the key).
    """
    def has_key(key):
        return lambda m: m["meta_key"] == key

    def matches(op, value):
        return lambda m: _compare_value(m["meta_value"], op, value)

    conds = []
    for key, op, value in clauses:
        entries = F.filter(meta_col, has_key(key))
        if op.upper() == "EXISTS":
            conds.append(F.size(entries) > 0)
        elif op.upper() == "NOT EXISTS":
            conds.append(F.size(entries) == 0)
        else:
            conds.append(F.exists(entries, matches(op, value)))
    out = conds[0]
    for c in conds[1:]:
        out = (out & c) if relation.upper() == "AND" else (out | c)
    return df.filter(out)


def _compare_value(c: Column, op: str, value) -> Column:
    op = op.upper()
    table = {"=": c == value, "!=": c != value, ">": c > value, ">=": c >= value, "<": c < value, "<=": c <= value}
    if op in table:
        return table[op]
    if op in ("LIKE", "NOT LIKE"):
        hit = c.contains(value)
    elif op in ("IN", "NOT IN"):
        hit = c.isin(*value)
    elif op in ("REGEXP", "RLIKE", "NOT REGEXP"):
        hit = c.rlike(value)
    else:
        raise ValueError(f"unknown comparison {op!r}")
    return ~hit if op.startswith("NOT") else hit


SEARCHABLE = {"store_orders": ("order_number", "email", "payment_key"),
              "store_customers": ("email", "name"), "products": ("title", "slug", "sku")}


def search_rows(df: DataFrame, text: str, columns: Sequence[str], id_columns: Sequence[str] = ("id",)) -> DataFrame:
    """Rows whose searchable columns contain the text (ignoring case); a number also matches ids exactly."""
    t = text.strip().lower()
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
    if t.isdigit():
        for c in id_columns:
            cond = cond | (F.col(c) == int(t))
    return df.filter(cond)


def page(df: DataFrame, orderby: Sequence[Column] | None = None, number: int = 100, offset: int = 0,
         with_total: bool = False) -> DataFrame:
    """One page of rows under a multi-key sort (default: id descending), optionally with the total row count.

    Spark plans ``orderBy().offset().limit()`` as a top-k of ``offset + number``
    rows, so a page never sorts the whole table.
    """
    order = list(orderby) if orderby else [F.desc("id")]
    out = df.orderBy(*order).offset(offset).limit(number)
    if with_total:
        out = with_totals(out, df.agg(F.count(F.lit(1)).alias("total_rows")))
    return out


def order_page(store: Store, start: str = "2024-10-01", least: int = 20, attribute: str = "payment_method_type", number: int = 100) -> DataFrame:
    """The newest large sales since ``start`` that carry an attribute, as one page of the order list, with the number of all that fit."""
    orders = filter_dates(find(store.store_orders, type="sale"), [{"column": "date_created", "after": start, "inclusive": True}])
    orders = filter_meta(filter_compare(orders, [("total", ">=", least), ("status", "NOT IN", ["trash"])]), "meta", [(attribute, "EXISTS", None)])
    return page(orders.select("id", "date_created", "status", "total", "currency"), [F.desc("date_created"), F.desc("id")], number, with_total=True)


ORDER_PAGE_SQL = """
SELECT id, date_created, status, total, currency, count(*) OVER () AS total_rows FROM store_orders
WHERE type = 'sale' AND date_created >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND total >= 20 AND status NOT IN ('trash')
  AND len(list_filter(meta, lambda m: m.meta_key = 'payment_method_type')) > 0
ORDER BY date_created DESC, id DESC LIMIT 100
"""
