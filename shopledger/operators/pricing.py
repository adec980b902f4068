"""Pricing and refund jobs: tax rates, tax, discounts, fees, header recalculation and refunds.

Per-order work (allocating a code over an order's lines, capping a line's
discounts) uses windows partitioned by the order or the line, so each window
partition is one order's handful of rows. Tax rates are a table of places,
bounded by geography rather than by order volume, so Spark can broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.dates import ts_lit
from shopledger.functions.frames import first_by, with_totals
from shopledger.functions.money import cents, to_store
from shopledger.operators.windows import dense_sequence
from shopledger.sources.store import Store


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def up(c: str | Column) -> Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


# ---------------------------------------------------------------- tax rates


def best_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The applicable active rate per (country, state), per country, and the global one.

    Ties: the oldest region rate, the newest country rate, the oldest global rate.
    """
    active = rates.filter(F.col("status") == "active").select(
        "id", up("country").alias("c"), up("state").alias("s"), "amount", "scope", "date_created")
    region = first_by(active.filter(F.col("scope") == "region"), ["c", "s"],
                      [F.asc("date_created"), F.asc("id")])
    country = first_by(active.filter((F.col("scope") == "country") & F.col("s").isNull()), ["c"],
                       [F.desc("date_created"), F.desc("id")])
    glob = first_by(active.filter(F.col("scope") == "global").withColumn("_k", F.lit(0)), ["_k"],
                    [F.asc("date_created"), F.asc("id")]).drop("_k")
    return region, country, glob


def resolve_rates(places: DataFrame, rates: DataFrame, country: str = "country", region: str = "region") -> DataFrame:
    """Add ``rate_id``, ``percent`` (0 when none) and ``level`` to rows that have a country and region."""
    region_r, country_r, glob = best_rates(rates)
    out = places.withColumn("_c", up(country)).withColumn("_s", up(region))
    out = out.join(region_r.select(F.col("c").alias("_c"), F.col("s").alias("_s"),
                                    F.col("id").alias("_rid"), F.col("amount").alias("_ramt")),
                   ["_c", "_s"], "left")
    out = out.join(country_r.select(F.col("c").alias("_c"), F.col("id").alias("_cid"), F.col("amount").alias("_camt")), ["_c"], "left")
    out = with_totals(out, glob.select(F.col("id").alias("_gid"), F.col("amount").alias("_gamt")))
    return out.select(
        *places.columns,
        F.coalesce("_rid", "_cid", "_gid").alias("rate_id"),
        F.coalesce("_ramt", "_camt", "_gamt", F.lit(0)).cast("decimal(18,9)").alias("percent"),
        F.when(F.col("_rid").isNotNull(), "region").when(F.col("_cid").isNotNull(), "country")
        .when(F.col("_gid").isNotNull(), "global").otherwise("none").alias("level"))


def migrate_tax_rates(legacy: DataFrame, existing: DataFrame) -> DataFrame:
    """Legacy tax-rate records (``country``, ``state``, ``rate`` as a percent, ``global`` flag) to
    tax_rates rows: region scope with a state, country scope without, global for the store-wide rate.

    Rates already present for the same place and amount are skipped; new ids
    continue after the largest existing id in place order.
    """
    rows = legacy.select(up("country").alias("country"), up("state").alias("state"),
                         F.col("rate").try_cast("decimal(18,9)").alias("amount"),
                         F.coalesce(F.col("global"), F.lit(False)).alias("global"))
    rows = rows.select(F.when(F.col("global"), F.lit(None)).otherwise(F.col("country")).alias("country"),
                       F.when(F.col("global"), F.lit(None)).otherwise(F.nullif(F.col("state"), F.lit(""))).alias("state"),
                       "amount",
                       F.when(F.col("global"), "global").when(F.nullif(F.col("state"), F.lit("")).isNotNull(), "region")
                       .otherwise("country").alias("scope")).filter(F.col("amount").isNotNull()).distinct()
    have = existing.select(up("country").alias("country"), up("state").alias("state"), "amount", "scope")
    new = rows.join(have, [rows[c].eqNullSafe(have[c]) for c in ("country", "state", "amount", "scope")], "left_anti")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = with_totals(dense_sequence(new.withColumn("_c", F.coalesce("country", F.lit(""))).withColumn(
        "_s", F.coalesce("state", F.lit(""))), ["scope", "_c", "_s", "amount"], name="_k"), top)
    return numbered.select((F.col("_max") + F.col("_k")).alias("id"), "country", "state", "amount", "scope",
                           F.lit("active").alias("status"), F.lit("migrated").alias("source"))


def resolve_tax_rates(store: Store) -> DataFrame:
    """Applicable tax rate of every order address: region, else country, else global, else none."""
    a = store.order_addresses.select(F.col("id").alias("address_id"), "order_id", "country", "region")
    return resolve_rates(a, store.tax_rates).select("address_id", "order_id", "rate_id", "percent", "level")


_RATES_SQL = """
WITH ra AS (SELECT * FROM tax_rates WHERE status = 'active'),
rr AS (SELECT upper(trim(country)) AS c, upper(trim(state)) AS s, arg_min_null(id, (date_created, id)) AS id, arg_min_null(amount, (date_created, id)) AS amount
       FROM ra WHERE scope = 'region' GROUP BY 1, 2),
cr AS (SELECT upper(trim(country)) AS c, arg_max_null(id, (date_created, id)) AS id, arg_max_null(amount, (date_created, id)) AS amount
       FROM ra WHERE scope = 'country' AND state IS NULL GROUP BY 1),
gr AS (SELECT arg_min_null(id, (date_created, id)) AS id, arg_min_null(amount, (date_created, id)) AS amount FROM ra WHERE scope = 'global')
"""

RESOLVE_TAX_RATES_SQL = _RATES_SQL + """
SELECT a.id AS address_id, a.order_id, coalesce(rr.id, cr.id, gr.id) AS rate_id,
  CAST(coalesce(rr.amount, cr.amount, gr.amount, 0) AS DECIMAL(18,9)) AS percent,
  CASE WHEN rr.id IS NOT NULL THEN 'region' WHEN cr.id IS NOT NULL THEN 'country' WHEN gr.id IS NOT NULL THEN 'global' ELSE 'none' END AS level
FROM order_addresses a LEFT JOIN rr ON rr.c = upper(trim(a.country)) AND rr.s = upper(trim(a.region))
LEFT JOIN cr ON cr.c = upper(trim(a.country)) LEFT JOIN gr ON true
"""


def order_tax_rates(store: Store) -> DataFrame:
    """Tax percent per order: its rate row when set and known, else the legacy ``tax_rate`` fraction."""
    o = store.store_orders
    rates = store.tax_rates.select(F.col("id").alias("tax_rate_id"), F.col("amount").alias("_amt"))
    hits = F.filter("meta", lambda m: m["meta_key"] == "tax_rate")
    legacy = F.when(F.size(hits) > 0, F.element_at(hits, -1)["meta_value"])
    frac = F.expr("try_cast(trim(_legacy) AS decimal(38,18))")
    out = o.select("id", "tax_rate_id", "tax", legacy.alias("_legacy")).join(rates, "tax_rate_id", "left")
    use_rate = (F.col("tax_rate_id") != 0) & F.col("_amt").isNotNull()
    use_meta = ~use_rate & (F.col("tax") != 0) & F.col("_legacy").isNotNull()
    return out.select(
        "id",
        F.when(use_rate, F.col("_amt")).when(use_meta, frac * 100).cast("decimal(18,9)").alias("percent"),
        F.when(use_rate, "rate").when(use_meta, "meta").alias("source"))


ORDER_TAX_RATES_SQL = """
WITH o AS (SELECT id, tax_rate_id, tax, (list_filter(meta, lambda m: m.meta_key = 'tax_rate'))[-1].meta_value AS legacy FROM store_orders)
SELECT o.id,
  CAST(CASE WHEN o.tax_rate_id <> 0 AND r.id IS NOT NULL THEN r.amount
            WHEN o.tax <> 0 AND o.legacy IS NOT NULL THEN TRY_CAST(trim(o.legacy) AS DECIMAL(38,18)) * 100 END AS DECIMAL(18,9)) AS percent,
  CASE WHEN o.tax_rate_id <> 0 AND r.id IS NOT NULL THEN 'rate' WHEN o.tax <> 0 AND o.legacy IS NOT NULL THEN 'meta' END AS source
FROM o LEFT JOIN tax_rates r ON r.id = o.tax_rate_id
"""


def billing_address(addresses: DataFrame) -> DataFrame:
    """One billing address per order: the row with the highest id (a partial aggregate, no window)."""
    return addresses.filter(F.col("type") == "billing").groupBy("order_id").agg(
        F.max_by(F.struct("id", "country", "region"), "id").alias("a")) \
        .select("order_id", F.col("a.id").alias("address_id"), F.col("a.country").alias("country"),
                F.col("a.region").alias("region"))


def apply_tax(store: Store) -> DataFrame:
    """Tax of each sale line at its billing address's rate, for tax-exclusive and tax-inclusive prices.

    ``a = subtotal - discount``; exclusive tax is ``a * r``, inclusive tax is
    ``a - a / (1 + r)``; both are 0 when ``a <= 0``.
    """
    addr = resolve_rates(billing_address(store.order_addresses), store.tax_rates).select("order_id", "percent")
    lines = store.order_items.filter(F.col("parent") == 0).select(
        F.col("id").alias("item_id"), "order_id", (F.col("subtotal") - F.col("discount")).alias("a"))
    out = lines.join(addr, "order_id", "left").withColumn("rate_pct", F.coalesce("percent", F.lit(0)).cast("decimal(18,9)"))
    r = F.col("rate_pct") / 100
    pos = F.col("a") > 0
    return out.select("item_id", "rate_pct",
                      F.when(pos, cents(F.col("a") * r)).otherwise(F.lit(0).cast("decimal(38,2)")).alias("exclusive"),
                      F.when(pos, cents(F.col("a") - F.col("a") / (1 + r))).otherwise(F.lit(0).cast("decimal(38,2)")).alias("inclusive"))


APPLY_TAX_SQL = _RATES_SQL + """,
b AS (SELECT order_id, arg_max_null(country, id) AS country, arg_max_null(region, id) AS region FROM order_addresses WHERE type = 'billing' GROUP BY 1),
br AS (SELECT b.order_id, CAST(coalesce(rr.amount, cr.amount, gr.amount, 0) AS DECIMAL(18,9)) AS pct
       FROM b LEFT JOIN rr ON rr.c = upper(trim(b.country)) AND rr.s = upper(trim(b.region))
       LEFT JOIN cr ON cr.c = upper(trim(b.country)) LEFT JOIN gr ON true),
l AS (SELECT i.id, i.subtotal - i.discount AS a, CAST(coalesce(br.pct, 0) AS DECIMAL(18,9)) AS pct
      FROM order_items i LEFT JOIN br ON br.order_id = i.order_id WHERE i.parent = 0),
n AS (SELECT *, CAST(CAST(a AS DECIMAL(38,9)) * 1000000000 AS HUGEINT) AS an, CAST(CAST(pct AS DECIMAL(38,9)) * 1000000000 AS HUGEINT) AS pn FROM l)
SELECT id AS item_id, pct AS rate_pct,
  CAST(CASE WHEN a > 0 THEN round(CAST(a AS DECIMAL(38,9)) * pct * 0.01, 2) ELSE 0 END AS DECIMAL(38,2)) AS exclusive,
  CAST(CASE WHEN a > 0 THEN CAST((2 * an * pn * 100 + (100000000000 + pn) * 1000000000)
                                 // (2 * (100000000000 + pn) * 1000000000) AS DECIMAL(38,0)) * 0.01
            ELSE 0 END AS DECIMAL(38,2)) AS inclusive
FROM n
"""


def tax_by_location(store: Store) -> DataFrame:
    """Gross, tax and net per most specific active tax location, the rest on a global row.

    Every sale and refund (no status filter) lands in exactly one location, by
    the billing address of the sale (a refund uses its parent's).
    """
    o = store.store_orders.filter(F.col("type").isin("sale", "refund")).select(
        F.when(F.col("type") == "refund", F.col("parent")).otherwise(F.col("id")).alias("order_id"),
        to_store("total").alias("g"), to_store("tax").alias("t"))
    addr = billing_address(store.order_addresses).select("order_id", up("country").alias("c"), up("region").alias("s"))
    active = store.tax_rates.filter(F.col("status") == "active")
    regions = active.filter(F.col("scope") == "region").select(up("country").alias("c"), up("state").alias("s")) \
        .distinct().withColumn("has_region", F.lit(True))
    countries = active.filter(F.col("scope") == "country").select(up("country").alias("c")).distinct() \
        .withColumn("has_country", F.lit(True))
    located = o.join(addr, "order_id", "left") \
        .join(regions, ["c", "s"], "left").join(countries, ["c"], "left")
    country = F.when(F.col("has_region") | F.col("has_country"), F.col("c")).otherwise(F.lit("global"))
    region = F.when(F.col("has_region"), F.col("s"))
    agg = located.groupBy(country.alias("country"), region.alias("region")).agg(
        F.sum("g").alias("g"), F.sum("t").alias("t"))
    return agg.select("country", "region", cents("g").alias("gross"), cents("t").alias("tax"),
                      cents(F.col("g") - F.col("t")).alias("net"))


TAX_BY_LOCATION_SQL = """
WITH ra AS (SELECT * FROM tax_rates WHERE status = 'active'),
reg AS (SELECT DISTINCT upper(trim(country)) AS c, upper(trim(state)) AS s FROM ra WHERE scope = 'region'),
cty AS (SELECT DISTINCT upper(trim(country)) AS c FROM ra WHERE scope = 'country'),
b AS (SELECT order_id, upper(trim(arg_max_null(country, id))) AS c, upper(trim(arg_max_null(region, id))) AS s
      FROM order_addresses WHERE type = 'billing' GROUP BY 1),
o AS (SELECT CASE WHEN type = 'refund' THEN parent ELSE id END AS k, total / rate AS g, tax / rate AS t
      FROM store_orders WHERE type IN ('sale', 'refund')),
x AS (SELECT o.g, o.t,
        CASE WHEN reg.c IS NOT NULL OR cty.c IS NOT NULL THEN b.c ELSE 'global' END AS country,
        CASE WHEN reg.c IS NOT NULL THEN b.s END AS region
      FROM o LEFT JOIN b ON b.order_id = o.k LEFT JOIN reg ON reg.c = b.c AND reg.s = b.s LEFT JOIN cty ON cty.c = b.c)
SELECT country, region, CAST(round(sum(g), 2) AS DECIMAL(38,2)) AS gross, CAST(round(sum(t), 2) AS DECIMAL(38,2)) AS tax,
  CAST(round(sum(g) - sum(t), 2) AS DECIMAL(38,2)) AS net
FROM x GROUP BY 1, 2
"""


# ---------------------------------------------------------------- discounts


def discount_pairs(store: Store) -> DataFrame:
    """Every sale line (parent 0) with every known discount applied to its order, and eligibility.

    The first rule that fits decides. An excluded product never gets the code.
    A line that matches a requirement (product, and variant when that names
    one) gets it, unless the code is a flat one for the whole cart. Other lines
    go without if the code has requirements and is not global, or has
    categories and the product is in none of them. All else gets the code.
    """
    lines = store.order_items.filter(F.col("parent") == 0).select(
        F.col("id").alias("item_id"), "order_id", "product_id", "price_id", "cart_index", "subtotal")
    applied = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")
                                             & (F.col("type_id") != 0)) \
        .select(F.col("object_id").alias("order_id"), F.col("type_id").alias("discount_id")).distinct()
    codes = store.discounts.select(F.col("id").alias("discount_id"), "scope", "amount_type", "amount",
                                   "required", "excluded", "categories")
    terms = store.products.select(F.col("id").alias("product_id"), F.col("terms.term_id").alias("term_ids"))
    pairs = lines.join(applied, "order_id").join(codes, "discount_id").join(terms, "product_id", "left")
    excluded = F.array_contains("excluded", F.col("product_id"))
    matched = F.exists("required", lambda r: (r["product_id"] == F.col("product_id"))
                       & (r["price_id"].isNull() | (r["price_id"] == F.col("price_id"))))
    whole_cart = (F.col("amount_type") == "flat") & (F.col("scope") == "global")
    in_category = F.coalesce(F.arrays_overlap("categories", "term_ids"), F.lit(False))
    return pairs.withColumn("eligible", F.when(excluded, False).when(matched & ~whole_cart, True)
                            .when((F.size("required") > 0) & (F.col("scope") != "global"), False)
                            .when((F.size("categories") > 0) & ~in_category, False).otherwise(True))


def discount_eligibility(store: Store) -> DataFrame:
    """Which sale lines each order's discount codes may apply to."""
    return discount_pairs(store).select("item_id", "discount_id", "eligible")


_ELIGIBILITY_SQL = """
WITH l AS (SELECT id AS item_id, order_id, product_id, price_id, cart_index, subtotal FROM order_items WHERE parent = 0),
ap AS (SELECT DISTINCT object_id AS order_id, type_id AS discount_id FROM order_adjustments
       WHERE type = 'discount' AND object_type = 'order' AND type_id <> 0),
pt AS (SELECT id AS product_id, list_transform(terms, lambda t: t.term_id) AS term_ids FROM products),
pairs AS (SELECT l.*, d.id AS discount_id, d.scope, d.amount_type, d.amount, d.required, d.excluded, d.categories, pt.term_ids
          FROM l JOIN ap ON ap.order_id = l.order_id JOIN discounts d ON d.id = ap.discount_id LEFT JOIN pt ON pt.product_id = l.product_id),
el AS (SELECT *, CASE WHEN list_contains(excluded, product_id) THEN false
                      WHEN len(list_filter(required, lambda r: r.product_id = product_id AND (r.price_id IS NULL OR r.price_id = price_id))) > 0
                           AND NOT (amount_type = 'flat' AND scope = 'global') THEN true
                      WHEN len(required) > 0 AND scope <> 'global' THEN false
                      WHEN len(categories) > 0 AND NOT coalesce(len(list_intersect(categories, term_ids)) > 0, false) THEN false
                      ELSE true END AS eligible
       FROM pairs)
"""

DISCOUNT_ELIGIBILITY_SQL = _ELIGIBILITY_SQL + "SELECT item_id, discount_id, eligible FROM el"


def allocate_discounts(store: Store) -> DataFrame:
    """Spread each order's codes over its eligible lines, then cap each line at its subtotal.

    Percent codes take ``round(subtotal * amount / 100, 2)`` per line. A flat
    code's amount (store currency, times the order's rate, in cents) is shared
    by subtotal over the eligible lines in cart order, each share rounded and
    the last eligible line taking the remainder, so the shares add up exactly.
    Where rounding up would exceed the amount, later lines get less.
    A line's codes then apply in discount id order and the latest are trimmed
    so that the line's total discount never exceeds its subtotal.
    """
    pairs = discount_pairs(store).filter("eligible")
    rates = store.store_orders.select(F.col("id").alias("order_id"), F.col("rate").alias("order_rate"))
    pairs = pairs.join(rates, "order_id", "left")
    code_w = Window.partitionBy("order_id", "discount_id")
    last_w = code_w.orderBy(F.desc("cart_index"), F.desc("item_id"))
    flat_amount = cents(F.col("amount") * F.coalesce("order_rate", F.lit(1)))
    share = cents(F.try_divide(flat_amount * F.col("subtotal"), F.sum("subtotal").over(code_w)))
    flat = pairs.withColumn("_share", F.coalesce(share, F.lit(0).cast("decimal(38,2)"))) \
        .withColumn("_is_last", F.row_number().over(last_w) == 1) \
        .withColumn("_others", F.sum(F.when(~F.col("_is_last"), F.col("_share")).otherwise(0)).over(code_w)) \
        .withColumn("_given", F.sum("_share").over(code_w.orderBy("cart_index", "item_id").rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_flat", F.when(F.col("_is_last"), flat_amount - F.least("_others", flat_amount))
                    .otherwise(F.least("_share", F.greatest(flat_amount - F.col("_given") + F.col("_share"), F.lit(0)))))
    raw = F.when(F.col("amount_type") == "percent", cents(F.col("subtotal") * F.col("amount") / 100)) \
        .otherwise(F.col("_flat"))
    line_w = Window.partitionBy("item_id").orderBy("discount_id").rowsBetween(Window.unboundedPreceding, 0)
    out = flat.withColumn("_raw", raw).withColumn("_before", F.sum("_raw").over(line_w) - F.col("_raw"))
    room = F.greatest(F.col("subtotal") - F.col("_before"), F.lit(0))
    return out.select("item_id", "discount_id",
                      cents(F.least(F.greatest(F.col("_raw"), F.lit(0)), room)).alias("allocated"))


ALLOCATE_DISCOUNTS_SQL = _ELIGIBILITY_SQL + """,
e AS (SELECT el.*, o.rate AS order_rate FROM el LEFT JOIN store_orders o ON o.id = el.order_id WHERE eligible),
f AS (SELECT *, round(CAST(amount AS DECIMAL(38,9)) * coalesce(order_rate, 1), 2) AS fa,
        CAST(CAST(subtotal AS DECIMAL(38,9)) * 1000000000 AS HUGEINT) AS sn,
        CAST(CAST(sum(subtotal) OVER (PARTITION BY order_id, discount_id) AS DECIMAL(38,9)) * 1000000000 AS HUGEINT) AS tn,
        row_number() OVER (PARTITION BY order_id, discount_id ORDER BY cart_index DESC, item_id DESC) = 1 AS is_last
      FROM e),
f2 AS (SELECT *, CASE WHEN tn = 0 THEN 0 ELSE CAST(
          CASE WHEN CAST(fa * 100 AS HUGEINT) * sn >= 0
               THEN (2 * CAST(fa * 100 AS HUGEINT) * sn + tn) // (2 * tn)
               ELSE -((2 * -(CAST(fa * 100 AS HUGEINT) * sn) + tn) // (2 * tn)) END AS DECIMAL(38,0)) * 0.01 END AS sh
       FROM f),
g AS (SELECT *, sum(CASE WHEN is_last THEN 0 ELSE sh END) OVER (PARTITION BY order_id, discount_id) AS others,
        sum(sh) OVER (PARTITION BY order_id, discount_id ORDER BY cart_index, item_id ROWS UNBOUNDED PRECEDING) - sh AS given FROM f2),
h AS (SELECT *, CASE WHEN amount_type = 'percent' THEN round(CAST(subtotal AS DECIMAL(38,9)) * CAST(amount AS DECIMAL(38,9)) * 0.01, 2)
                     WHEN is_last THEN fa - least(others, fa) ELSE least(sh, greatest(fa - given, 0)) END AS raw FROM g),
k AS (SELECT *, sum(raw) OVER (PARTITION BY item_id ORDER BY discount_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - raw AS before FROM h)
SELECT item_id, discount_id, CAST(round(least(greatest(raw, 0), greatest(subtotal - before, 0)), 2) AS DECIMAL(38,2)) AS allocated FROM k
"""


# ---------------------------------------------------------------- fees and headers


def order_fees(store: Store) -> DataFrame:
    """Order-level and item-level fees in one table keyed by order; duplicate fee rows are kept."""
    items = store.order_items.select(F.col("id").alias("_item"), F.col("order_id").alias("_line_order"))
    fees = store.order_adjustments.filter(F.col("type") == "fee")
    out = fees.join(items, (fees["object_type"] == "order_item") & (fees["object_id"] == items["_item"]), "left")
    is_item = F.col("object_type") == "order_item"
    return out.select(F.col("id").alias("adjustment_id"),
                      F.when(is_item, F.col("_line_order")).otherwise(F.col("object_id")).alias("order_id"),
                      F.when(is_item, F.col("object_id")).alias("item_id"), "type_key", "total")


ORDER_FEES_SQL = """
SELECT a.id AS adjustment_id, CASE WHEN a.object_type = 'order_item' THEN i.order_id ELSE a.object_id END AS order_id,
  CASE WHEN a.object_type = 'order_item' THEN a.object_id END AS item_id, a.type_key, a.total
FROM order_adjustments a LEFT JOIN order_items i ON a.object_type = 'order_item' AND i.id = a.object_id
WHERE a.type = 'fee'
"""


def cart_fee_totals(store: Store) -> DataFrame:
    """Fee totals per order and fee type, as a cart would hold them.

    Within an order the last fee recorded under a key replaces earlier ones
    (a fee recorded twice counts once); an item fee counts only while its line
    is still in the cart (the line exists and is not refunded). Totals are per
    ``(order_id, type)`` where type is ``fee`` for positive amounts and
    ``credit`` for negative ones.
    """
    fees = order_fees(store)
    latest = fees.groupBy("order_id", F.coalesce("type_key", F.col("adjustment_id").cast("string")).alias("key")) \
        .agg(F.max_by(F.struct("adjustment_id", "item_id", "total"), "adjustment_id").alias("f")) \
        .select("order_id", F.col("f.item_id").alias("item_id"), F.col("f.total").alias("total"))
    live = store.order_items.filter(F.col("status") != "refunded").select(F.col("id").alias("item_id"))
    item_fees = latest.filter(F.col("item_id").isNotNull()).join(live, "item_id", "left_semi")
    kept = latest.filter(F.col("item_id").isNull()).unionByName(item_fees)
    return kept.groupBy("order_id", F.when(F.col("total") < 0, "credit").otherwise("fee").alias("type")) \
        .agg(F.count(F.lit(1)).alias("fees"), F.sum("total").alias("total"))


def recalculate_orders(store: Store) -> DataFrame:
    """Rebuild every order header from its lines and adjustments and flag stale stored totals.

    Children are aggregated per order first, then joined once to the header.
    ``total = subtotal - discount + tax + fees - credits``, floored at 0 for
    everything except refunds.
    """
    lines = store.order_items.groupBy("order_id").agg(
        F.sum("subtotal").alias("l_sub"), F.sum("discount").alias("l_disc"), F.sum("tax").alias("l_tax"))
    adj = store.order_adjustments
    item_orders = store.order_items.select(F.col("id").alias("_item"), F.col("order_id").alias("_line_order"))
    fees = adj.filter(F.col("type") == "fee").join(
        item_orders, (adj["object_type"] == "order_item") & (adj["object_id"] == item_orders["_item"]), "left") \
        .select(F.when(F.col("object_type") == "order_item", F.col("_line_order")).otherwise(F.col("object_id")).alias("order_id"),
                "total", "tax") \
        .groupBy("order_id").agg(F.sum(F.col("total") - F.col("tax")).alias("f_net"), F.sum("tax").alias("f_tax"))
    credits = adj.filter((F.col("type") == "credit") & (F.col("object_type") == "order")) \
        .groupBy(F.col("object_id").alias("order_id")).agg(F.sum("total").alias("credits"))
    o = store.store_orders.select(F.col("id").alias("order_id"), "type", F.col("total").alias("stored"))
    j = o.join(lines, "order_id", "left").join(fees, "order_id", "left").join(credits, "order_id", "left")
    z = _z
    sub, disc = z("l_sub"), z("l_disc")
    tax = z("l_tax") + z("f_tax")
    raw = sub - disc + tax + z("f_net") - z("credits")
    total = F.when(F.col("type") == "refund", raw).otherwise(F.greatest(raw, F.lit(0)))
    d = "decimal(38,9)"
    return j.select(F.col("order_id").alias("id"), sub.cast(d).alias("subtotal"), disc.cast(d).alias("discount"),
                    tax.cast(d).alias("tax"), total.cast(d).alias("total")) \
        .join(o.select(F.col("order_id").alias("id"), "stored"), "id") \
        .select("id", "subtotal", "discount", "tax", "total", (F.col("total") != F.col("stored")).alias("stale"))


RECALCULATE_ORDERS_SQL = """
WITH l AS (SELECT order_id, sum(subtotal) AS s, sum(discount) AS d, sum(tax) AS t FROM order_items GROUP BY 1),
f AS (SELECT CASE WHEN a.object_type = 'order_item' THEN i.order_id ELSE a.object_id END AS order_id,
             sum(a.total - a.tax) AS fn, sum(a.tax) AS ft
      FROM order_adjustments a LEFT JOIN order_items i ON a.object_type = 'order_item' AND i.id = a.object_id
      WHERE a.type = 'fee' GROUP BY 1),
c AS (SELECT object_id AS order_id, sum(total) AS cr FROM order_adjustments WHERE type = 'credit' AND object_type = 'order' GROUP BY 1),
x AS (SELECT o.id, o.type, o.total AS stored, coalesce(l.s, 0) AS s, coalesce(l.d, 0) AS d,
        coalesce(l.t, 0) + coalesce(f.ft, 0) AS t, coalesce(f.fn, 0) AS fn, coalesce(c.cr, 0) AS cr
      FROM store_orders o LEFT JOIN l ON l.order_id = o.id LEFT JOIN f ON f.order_id = o.id LEFT JOIN c ON c.order_id = o.id),
y AS (SELECT *, CASE WHEN type = 'refund' THEN s - d + t + fn - cr ELSE greatest(s - d + t + fn - cr, 0) END AS tot FROM x)
SELECT id, CAST(s AS DECIMAL(38,9)) AS subtotal, CAST(d AS DECIMAL(38,9)) AS discount, CAST(t AS DECIMAL(38,9)) AS tax,
  CAST(tot AS DECIMAL(38,9)) AS total, tot <> stored AS stale FROM y
"""


def platform_fees(store: Store, percent: int = 3) -> DataFrame:
    """Platform fee per completed positive transaction, in whole currency units, totalled per gateway."""
    t = store.order_transactions.filter((F.col("status") == "complete") & (F.col("total") > 0))
    fee = F.round(F.col("total") * percent / 100, 0)
    return t.groupBy("gateway").agg(F.count(F.lit(1)).alias("transactions"),
                                    F.sum(fee).cast("decimal(38,0)").alias("fees"))


PLATFORM_FEES_SQL = """
SELECT gateway, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(round(total * 3 / 100, 0)) AS DECIMAL(38,0)) AS fees
FROM order_transactions WHERE status = 'complete' AND total > 0 GROUP BY gateway
"""


# ---------------------------------------------------------------- refunds


def order_balances(store: Store) -> DataFrame:
    """Each sale's total plus its refunds, overall (product_id NULL) and per product."""
    o = store.store_orders
    sales = o.filter(F.col("type") == "sale").select(F.col("id").alias("order_id"), "total")
    refunds = o.filter(F.col("type") == "refund").select(F.col("parent").alias("order_id"), "total") \
        .join(sales.select("order_id"), "order_id", "left_semi")
    overall = sales.unionByName(refunds).groupBy("order_id").agg(F.sum("total").alias("balance")) \
        .select("order_id", F.lit(None).cast("bigint").alias("product_id"), "balance")
    lines = store.order_items.join(sales.select("order_id"), "order_id", "left_semi") \
        .select("id", "order_id", "product_id", "total")
    refund_lines = store.order_items.filter(F.col("parent") != 0).select(F.col("parent").alias("id"), "total") \
        .join(lines.select("id", "order_id", "product_id"), "id")
    per_product = lines.drop("id").unionByName(refund_lines.drop("id")) \
        .groupBy("order_id", "product_id").agg(F.sum("total").alias("balance"))
    return overall.unionByName(per_product).select("order_id", "product_id",
                                                   F.col("balance").cast("decimal(38,9)").alias("balance"))


ORDER_BALANCES_SQL = """
WITH s AS (SELECT id, total FROM store_orders WHERE type = 'sale'),
r AS (SELECT parent AS id, total FROM store_orders WHERE type = 'refund' AND parent IN (SELECT id FROM s)),
l AS (SELECT id, order_id, product_id, total FROM order_items WHERE order_id IN (SELECT id FROM s)),
rl AS (SELECT l.order_id, l.product_id, i.total FROM order_items i JOIN l ON i.parent = l.id WHERE i.parent <> 0)
SELECT id AS order_id, CAST(NULL AS BIGINT) AS product_id, CAST(sum(total) AS DECIMAL(38,9)) AS balance
FROM (SELECT * FROM s UNION ALL SELECT * FROM r) GROUP BY id
UNION ALL
SELECT order_id, product_id, CAST(sum(total) AS DECIMAL(38,9)) FROM
  (SELECT order_id, product_id, total FROM l UNION ALL SELECT * FROM rl) GROUP BY 1, 2
"""


def refundable_amounts(store: Store, types: tuple[str, ...] = ("fee",)) -> DataFrame:
    """What each sale line and fee (or other adjustment of ``types``) can still refund: money net of refunds, and units.

    Units fall only for refunds smaller than the original quantity, so a
    full-quantity refund of part of the price keeps the unit refundable.
    """
    items = store.order_items
    sold = items.filter(F.col("parent") == 0)
    back = items.filter(F.col("parent") != 0).select(
        F.col("parent").alias("id"), (F.col("subtotal") - F.col("discount")).alias("r_sub"),
        F.col("tax").alias("r_tax"), F.col("total").alias("r_total"), F.col("quantity").alias("r_qty"))
    back = back.groupBy("id").agg(F.sum("r_sub").alias("r_sub"), F.sum("r_tax").alias("r_tax"),
                                  F.sum("r_total").alias("r_total"),
                                  F.collect_list("r_qty").alias("r_qtys"))
    z = _z
    d = "decimal(38,9)"
    qty_back = F.aggregate(F.filter(F.coalesce("r_qtys", F.array().cast("array<int>")),
                                    lambda q: F.abs(q) < F.col("quantity")),
                           F.lit(0).cast("bigint"), lambda acc, q: acc + q)
    item_rows = sold.join(back, "id", "left").select(
        F.lit("item").alias("kind"), "id",
        (F.col("subtotal") - F.col("discount") + z("r_sub")).cast(d).alias("subtotal_left"),
        (F.col("tax") + z("r_tax")).cast(d).alias("tax_left"),
        (F.col("total") + z("r_total")).cast(d).alias("total_left"),
        (F.col("quantity") + qty_back).cast("bigint").alias("quantity_left"))
    adj = store.order_adjustments
    fees = adj.filter((F.col("parent") == 0) & F.col("type").isin(*types))
    fee_back = adj.filter(F.col("parent") != 0).groupBy(F.col("parent").alias("id")).agg(
        F.sum("subtotal").alias("r_sub"), F.sum("tax").alias("r_tax"), F.sum("total").alias("r_total"))
    fee_rows = fees.join(fee_back, "id", "left").select(
        F.lit("adjustment").alias("kind"), "id",
        (F.col("subtotal") + z("r_sub")).cast(d).alias("subtotal_left"),
        (F.col("tax") + z("r_tax")).cast(d).alias("tax_left"),
        (F.col("total") + z("r_total")).cast(d).alias("total_left"),
        F.lit(None).cast("bigint").alias("quantity_left"))
    return item_rows.unionByName(fee_rows)


REFUNDABLE_AMOUNTS_SQL = """
WITH r AS (SELECT parent, subtotal - discount AS s, tax, total, quantity FROM order_items WHERE parent <> 0)
SELECT 'item' AS kind, i.id,
  CAST(i.subtotal - i.discount + coalesce((SELECT sum(s) FROM r WHERE r.parent = i.id), 0) AS DECIMAL(38,9)) AS subtotal_left,
  CAST(i.tax + coalesce((SELECT sum(tax) FROM r WHERE r.parent = i.id), 0) AS DECIMAL(38,9)) AS tax_left,
  CAST(i.total + coalesce((SELECT sum(total) FROM r WHERE r.parent = i.id), 0) AS DECIMAL(38,9)) AS total_left,
  CAST(i.quantity + coalesce((SELECT sum(quantity) FROM r WHERE r.parent = i.id AND abs(r.quantity) < i.quantity), 0) AS BIGINT) AS quantity_left
FROM order_items i WHERE i.parent = 0
UNION ALL
SELECT 'adjustment', a.id,
  CAST(a.subtotal + coalesce((SELECT sum(subtotal) FROM order_adjustments b WHERE b.parent = a.id), 0) AS DECIMAL(38,9)),
  CAST(a.tax + coalesce((SELECT sum(tax) FROM order_adjustments b WHERE b.parent = a.id), 0) AS DECIMAL(38,9)),
  CAST(a.total + coalesce((SELECT sum(total) FROM order_adjustments b WHERE b.parent = a.id), 0) AS DECIMAL(38,9)),
  CAST(NULL AS BIGINT)
FROM order_adjustments a WHERE a.parent = 0 AND a.type = 'fee'
"""


def refund_eligibility(store: Store, as_of: str = "2024-12-01", override: bool = False,
                       window_days: int = 30) -> DataFrame:
    """Whether each sale can still be refunded at ``as_of``, with the reason when not.

    ``status`` when the sale is not refundable, ``fully_refunded`` when one
    refund equals its total, ``window`` when ``as_of`` is past its refund
    deadline (default completion plus ``window_days``; ``override`` skips this,
    and a sale with neither date never passes).
    """
    o = store.store_orders
    sales = o.filter(F.col("type") == "sale")
    full = o.filter(F.col("type") == "refund").select(F.col("parent").alias("id"), F.col("total").alias("r_total")) \
        .join(sales.select("id", "total"), "id").filter(F.col("r_total") == -F.col("total")) \
        .select("id").distinct().withColumn("full", F.lit(True))
    deadline = F.coalesce(F.col("date_refundable"),
                          F.col("date_completed") + F.expr(f"INTERVAL {int(window_days)} DAYS"))
    out = sales.join(full, "id", "left")
    past = F.lit(False) if override else F.coalesce(ts_lit(as_of) > deadline, F.lit(False))
    reason = (F.when(~F.col("status").isin(*st.REFUNDABLE), "status")
              .when(F.coalesce(F.col("full"), F.lit(False)), "fully_refunded")
              .when(past, "window"))
    return out.select("id", reason.alias("reason")).select("id", F.col("reason").isNull().alias("eligible"), "reason")


REFUND_ELIGIBILITY_SQL = """
WITH s AS (SELECT * FROM store_orders WHERE type = 'sale'),
f AS (SELECT DISTINCT r.parent AS id FROM store_orders r JOIN s ON s.id = r.parent WHERE r.type = 'refund' AND r.total = -s.total),
x AS (SELECT s.id, CASE WHEN s.status NOT IN ('complete','publish','partially_refunded','on_hold') THEN 'status'
                        WHEN s.id IN (SELECT id FROM f) THEN 'fully_refunded'
                        WHEN coalesce(TIMESTAMPTZ '2024-12-01 00:00:00+00' > coalesce(s.date_refundable, s.date_completed + INTERVAL 30 DAY), false) THEN 'window'
                   END AS reason FROM s)
SELECT id, reason IS NULL AS eligible, reason FROM x
"""


def reconcile_payments(store: Store, tolerance: str = "0.02", stale_hours: int = 96) -> DataFrame:
    """Check payment notices against their orders: malformed id, unknown order, wrong amount; warn when stale."""
    notices = store.order_events.filter(F.col("event_type") == "ipn").distinct()
    orders = store.store_orders.select(F.col("id").alias("order_id"), F.col("total").alias("o_total"),
                                       F.lit(True).alias("known"))
    j = notices.join(orders, "order_id", "left")
    reason = (F.when(~F.coalesce(F.col("transaction_id").rlike("^[A-Z0-9]{17}$"), F.lit(False)), "bad_id")
              .when(F.col("known").isNull(), "unknown_order")
              .when(F.abs(F.col("amount") - F.col("o_total")) > F.lit(tolerance).cast("decimal(10,2)"), "amount"))
    stale = F.when(F.col("received_time") > F.col("event_time") + F.expr(f"INTERVAL {int(stale_hours)} HOURS"), "stale")
    return j.select("event_id", "order_id", reason.alias("reason"), stale.alias("warning")) \
        .select("event_id", "order_id", F.col("reason").isNull().alias("accepted"), "reason", "warning")


RECONCILE_PAYMENTS_SQL = """
WITH n AS (SELECT DISTINCT * FROM order_events WHERE event_type = 'ipn'),
x AS (SELECT n.event_id, n.order_id,
        CASE WHEN NOT coalesce(regexp_full_match(n.transaction_id, '[A-Z0-9]{17}'), false) THEN 'bad_id'
             WHEN o.id IS NULL THEN 'unknown_order'
             WHEN abs(n.amount - o.total) > 0.02 THEN 'amount' END AS reason,
        CASE WHEN n.received_time > n.event_time + INTERVAL 96 HOUR THEN 'stale' END AS warning
      FROM n LEFT JOIN store_orders o ON o.id = n.order_id)
SELECT event_id, order_id, reason IS NULL AS accepted, reason, warning FROM x
"""
