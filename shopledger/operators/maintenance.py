"""Table maintenance jobs: each returns new rows or new tables; nothing is changed in place.

Jobs that must be safe to re-run (backfills, status merges, completion
stamps) compute their output as an anti-join against what is already present,
so running them on their own output adds or changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.functions import statuses as st
from shopledger.functions.dates import ts_lit
from shopledger.functions.frames import with_totals
from shopledger.operators.windows import dense_sequence, status_changes
from shopledger.sources.store import Store


def norm_email(c: str | Column) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


# ---------------------------------------------------------------- status changes


def latest_statuses(store: Store) -> DataFrame:
    """The latest status per order from the store's status-change events (ties: largest event id).

    An event without a target status cannot set one and is ignored.
    """
    return status_changes(store.order_events).filter(F.col("status_to").isNotNull()).groupBy("order_id").agg(
        F.max_by("status_to", F.struct("event_time", "event_id")).alias("new_status"))


def merge_status_changes(store: Store) -> DataFrame:
    """Every order once with its status after applying the latest status-change event.

    Events for orders that do not exist are not applied (see
    :func:`unknown_status_events`). Applying the result again changes nothing,
    since the latest event per order is fixed.
    """
    latest = latest_statuses(store).withColumnRenamed("order_id", "id")
    o = store.store_orders.select("id", "status").join(latest, "id", "left")
    new = F.coalesce("new_status", "status")
    return o.select("id", new.alias("status"), (new != F.col("status")).alias("changed"))


MERGE_STATUS_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events WHERE source = 'store' AND event_type = 'status_change' AND order_id IS NOT NULL
           AND status_to IS NOT NULL),
l AS (SELECT order_id, arg_max_null(status_to, (event_time, event_id)) AS s FROM e GROUP BY 1)
SELECT o.id, coalesce(l.s, o.status) AS status, coalesce(l.s, o.status) <> o.status AS changed
FROM store_orders o LEFT JOIN l ON l.order_id = o.id
"""


def unknown_status_events(store: Store) -> DataFrame:
    """Status-change events naming an order that does not exist, with their count per order id."""
    return status_changes(store.order_events).join(store.store_orders.select(F.col("id").alias("order_id")),
                                                   "order_id", "left_anti") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("events"))


def apply_statuses(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """The order table with statuses replaced by a merge result (``id``, ``status``)."""
    return orders.drop("status").join(merged.select("id", "status"), "id").select(*orders.columns)


def mark_abandoned(store: Store, as_of: str = "2025-01-01", days: int = 7) -> DataFrame:
    """Pending sales created more than ``days`` days before ``as_of`` become abandoned."""
    cutoff = ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return store.store_orders.filter((F.col("type") == "sale") & (F.lower(F.trim("status")) == "pending")
                                     & (F.col("date_created") < cutoff)) \
        .select("id", "date_created", F.lit("abandoned").alias("new_status"))


MARK_ABANDONED_SQL = """
SELECT id, date_created, 'abandoned' AS new_status FROM store_orders
WHERE type = 'sale' AND lower(trim(status)) = 'pending' AND date_created < TIMESTAMPTZ '2024-12-25 00:00:00+00'
"""


def trash_orders(store: Store, before: str = "2023-01-01", status: str = "failed") -> DataFrame:
    """Soft-delete old sales in one status, keeping the previous status so a restore returns it.

    Orders already in the trash are not selected, so trashing twice changes nothing.
    """
    return store.store_orders.filter((F.col("type") == "sale") & (F.col("status") == status)
                                     & (F.col("status") != "trash") & (F.col("date_created") < ts_lit(before))) \
        .select("id", F.col("status").alias("previous_status"), F.lit("trash").alias("status"))


TRASH_ORDERS_SQL = """
SELECT id, status AS previous_status, 'trash' AS status FROM store_orders
WHERE type = 'sale' AND status = 'failed' AND date_created < TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""


def restore_orders(orders: DataFrame, trashed: DataFrame) -> DataFrame:
    """Give trashed orders back their previous status."""
    back = trashed.select("id", "previous_status")
    return orders.join(back, "id", "left").withColumn(
        "status", F.when(F.col("previous_status").isNotNull() & (F.col("status") == "trash"), F.col("previous_status"))
        .otherwise(F.col("status"))).select(*orders.columns)


# ---------------------------------------------------------------- retention


RETENTION_DAYS = {"file_downloads": 90, "order_events": 30}
PRUNED_EVENT_TYPES = ("card_error", "checkout_attempt")


def retention_flags(store: Store, as_of: str = "2025-01-01", days: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Both logs with a ``kept`` flag: rows strictly older than ``as_of`` minus the period are dropped.

    A period of 0 or less keeps everything. Only card errors and checkout
    attempts of the event log are subject to pruning.
    """
    days = {**RETENTION_DAYS, **(days or {})}

    def keep(col: str, n: int) -> Column:
        if n <= 0:
            return F.lit(True)
        return F.col(col) >= ts_lit(as_of) - F.expr(f"INTERVAL {int(n)} DAYS")

    dl = store.file_downloads.withColumn("kept", keep("date_created", days["file_downloads"]))
    ev = store.order_events.withColumn(
        "kept", ~F.col("event_type").isin(*PRUNED_EVENT_TYPES) | keep("event_time", days["order_events"]))
    return dl, ev


def apply_retention(store: Store, as_of: str = "2025-01-01") -> DataFrame:
    """Rows kept and dropped per log under the retention policy."""
    dl, ev = retention_flags(store, as_of)
    counts = dl.select(F.lit("file_downloads").alias("log"), "kept") \
        .unionByName(ev.select(F.lit("order_events").alias("log"), "kept")) \
        .groupBy("log", "kept").agg(F.count(F.lit(1)).alias("rows"))
    frame = store.spark.createDataFrame([(lg, k) for lg in ("file_downloads", "order_events") for k in (True, False)],
                                        "log string, kept boolean")
    return frame.join(counts, ["log", "kept"], "left").select("log", "kept", F.coalesce("rows", F.lit(0)).alias("rows"))


APPLY_RETENTION_SQL = """
WITH f AS (SELECT 'file_downloads' AS log, date_created >= TIMESTAMPTZ '2024-10-03 00:00:00+00' AS kept FROM file_downloads
           UNION ALL
           SELECT 'order_events', event_type NOT IN ('card_error','checkout_attempt') OR event_time >= TIMESTAMPTZ '2024-12-02 00:00:00+00'
           FROM order_events),
k(log, kept) AS (VALUES ('file_downloads', true), ('file_downloads', false), ('order_events', true), ('order_events', false))
SELECT k.log, k.kept, CAST(count(f.log) AS BIGINT) AS rows FROM k LEFT JOIN f ON f.log = k.log AND f.kept = k.kept GROUP BY ALL
"""


def older_than(df: DataFrame, time_col: str, days: int, as_of: str) -> DataFrame:
    """Rows strictly older than ``as_of`` minus ``days`` (none when ``days <= 0``): any log, any period."""
    if days <= 0:
        return df.limit(0)
    return df.filter(F.col(time_col) < ts_lit(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def expired_sessions(store: Store, as_of: str = "2025-01-01", cart_days: int = 7) -> DataFrame:
    """What to delete of shoppers who left: sessions past their expiry, and the saved carts of accounts.

    A cart goes if it was saved on a day that began ``cart_days`` days ago or
    earlier, or if the time of saving cannot be read. With it go all cart
    attributes of that account; ``source`` is ``session`` or ``cart``.
    """
    sessions = store.sessions.filter(F.timestamp_seconds("session_expiry") < ts_lit(as_of)).select(F.lit("session").alias("source"), F.col("session_id").alias("id"))
    carts = store.site_records.filter(F.col("meta_key").isin("cart_token", "saved_cart"))
    saved = F.when(F.trim("meta_value").rlike("^[0-9]{1,10}$"), F.timestamp_seconds(F.trim("meta_value").try_cast("long")))
    recent = F.date_trunc("day", saved) > ts_lit(as_of) - F.expr(f"INTERVAL {int(cart_days)} DAYS")
    old = carts.filter((F.col("meta_key") == "cart_token") & ~F.coalesce(recent, F.lit(False))).select("user_id").distinct()
    return sessions.unionByName(carts.join(old, "user_id", "left_semi").select(F.lit("cart").alias("source"), F.col("record_id").alias("id")))


EXPIRED_SESSIONS_SQL = """
WITH c AS (SELECT record_id, user_id, meta_key, CASE WHEN regexp_full_match(trim(meta_value), '[0-9]{1,10}') THEN to_timestamp(CAST(trim(meta_value) AS BIGINT)) END AS saved
           FROM site_records WHERE meta_key IN ('cart_token', 'saved_cart'))
SELECT 'session' AS source, session_id AS id FROM sessions WHERE session_expiry < epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00')
UNION ALL
SELECT 'cart', record_id FROM c WHERE user_id IN (SELECT user_id FROM c WHERE meta_key = 'cart_token'
  AND coalesce(date_trunc('day', saved) <= TIMESTAMPTZ '2024-12-25 00:00:00+00', true))
"""


def write_retained(store: Store, out: str, as_of: str = "2025-01-01", mode: str = "errorifexists") -> None:
    """Write the kept rows of each log under ``out``."""
    dl, ev = retention_flags(store, as_of)
    dl.filter("kept").drop("kept").write.mode(mode).parquet(f"{out}/file_downloads.parquet")
    ev.filter("kept").drop("kept").write.mode(mode).parquet(f"{out}/order_events.parquet")


# ---------------------------------------------------------------- customers


def cascade_delete_customers(store: Store) -> DataFrame:
    """Counts of what deleting disabled customers removes and detaches, per table."""
    gone = store.store_customers.filter(F.lower(F.trim("status")) == "disabled").select(F.col("id").alias("customer_id"))
    marked = gone.withColumn("_gone", F.lit(True))
    hits = F.count_if(F.col("_gone").isNotNull())

    parts = [
        store.store_customers.join(marked.withColumnRenamed("customer_id", "id"), "id", "left")
        .agg(hits.alias("removed")).select(F.lit("store_customers").alias("table_name"), "removed",
                                                       F.lit(0).cast("bigint").alias("detached")),
        store.customer_emails.join(marked, "customer_id", "left")
        .agg(hits.alias("removed")).select(F.lit("customer_emails").alias("table_name"), "removed",
                                                       F.lit(0).cast("bigint").alias("detached")),
        store.store_orders.join(marked, "customer_id", "left")
        .agg(hits.alias("detached")).select(F.lit("store_orders").alias("table_name"),
                                                        F.lit(0).cast("bigint").alias("removed"), "detached"),
        store.file_downloads.join(marked, "customer_id", "left")
        .agg(hits.alias("detached")).select(F.lit("file_downloads").alias("table_name"),
                                                        F.lit(0).cast("bigint").alias("removed"), "detached"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CASCADE_DELETE_CUSTOMERS_SQL = """
WITH g AS (SELECT id FROM store_customers WHERE lower(trim(status)) = 'disabled')
SELECT 'store_customers' AS table_name, CAST(count(*) AS BIGINT) AS removed, CAST(0 AS BIGINT) AS detached FROM g
UNION ALL SELECT 'customer_emails', CAST(count(*) AS BIGINT), 0 FROM customer_emails WHERE customer_id IN (SELECT id FROM g)
UNION ALL SELECT 'store_orders', 0, CAST(count(*) AS BIGINT) FROM store_orders WHERE customer_id IN (SELECT id FROM g)
UNION ALL SELECT 'file_downloads', 0, CAST(count(*) AS BIGINT) FROM file_downloads WHERE customer_id IN (SELECT id FROM g)
"""


def delete_customers(store: Store, out: str, mode: str = "errorifexists") -> None:
    """Write the four tables without the disabled customers: orders and downloads keep their rows
    but lose the customer link; the customers' aliases are removed."""
    gone = store.store_customers.filter(F.lower(F.trim("status")) == "disabled").select(F.col("id").alias("customer_id")).distinct()
    store.store_customers.join(gone.withColumnRenamed("customer_id", "id"), "id", "left_anti") \
        .write.mode(mode).parquet(f"{out}/store_customers.parquet")
    store.customer_emails.join(gone, "customer_id", "left_anti").write.mode(mode).parquet(f"{out}/customer_emails.parquet")
    for name in ("store_orders", "file_downloads"):
        t = store.table(name)
        hit = gone.withColumn("_gone", F.lit(True))
        t.join(hit, "customer_id", "left").withColumn(
            "customer_id", F.when(F.col("_gone").isNull(), F.col("customer_id"))).select(*t.columns) \
            .write.mode(mode).parquet(f"{out}/{name}.parquet")


def backfill_customer_emails(store: Store) -> DataFrame:
    """Customer emails missing from the alias table, as new alias rows.

    The new row is ``secondary`` when the customer already has a primary
    alias, else ``primary``. Re-running after appending adds nothing.
    """
    aliases = store.customer_emails
    have = aliases.select("customer_id", norm_email("email").alias("_e")).distinct()
    has_primary = aliases.filter(F.col("type") == "primary").select("customer_id").distinct() \
        .withColumn("_p", F.lit(True))
    c = store.store_customers.select(F.col("id").alias("customer_id"), F.trim("email").alias("email")) \
        .withColumn("_e", F.lower("email"))
    missing = c.join(have, ["customer_id", "_e"], "left_anti").join(has_primary, "customer_id", "left")
    return missing.select("customer_id", "email",
                          F.when(F.col("_p"), "secondary").otherwise("primary").alias("type"))


BACKFILL_CUSTOMER_EMAILS_SQL = """
SELECT c.id AS customer_id, trim(c.email) AS email,
  CASE WHEN c.id IN (SELECT customer_id FROM customer_emails WHERE type = 'primary') THEN 'secondary' ELSE 'primary' END AS type
FROM store_customers c
WHERE NOT EXISTS (SELECT 1 FROM customer_emails e WHERE e.customer_id = c.id AND lower(trim(e.email)) = lower(trim(c.email)))
"""


def backfill_discount_rows(store: Store) -> DataFrame:
    """Placeholder discount adjustments for discounted sales that have none."""
    have = store.order_adjustments.filter((F.col("object_type") == "order") & (F.col("type") == "discount")) \
        .select(F.col("object_id").alias("id"))
    sales = store.store_orders.filter((F.col("type") == "sale")
                                      & F.col("status").isin("complete", "publish", "refunded", "partially_refunded")
                                      & (F.col("discount") > 0))
    return sales.join(have, "id", "left_anti").select(
        F.col("id").alias("object_id"), F.lit("discount").alias("type"), F.lit("none").alias("description"),
        F.col("discount").alias("total"))


BACKFILL_DISCOUNT_ROWS_SQL = """
SELECT id AS object_id, 'discount' AS type, 'none' AS description, discount AS total FROM store_orders
WHERE type = 'sale' AND status IN ('complete','publish','refunded','partially_refunded') AND discount > 0
  AND id NOT IN (SELECT object_id FROM order_adjustments WHERE object_type = 'order' AND type = 'discount')
"""


def backfill_download_customers(store: Store) -> DataFrame:
    """Each download row's customer, filled from its order when the log has none."""
    orders = store.store_orders.select(F.col("id").alias("order_id"),
                                       F.when(F.col("customer_id") != 0, F.col("customer_id")).alias("_oc"))
    d = store.file_downloads.select("id", "order_id", "customer_id").join(orders, "order_id", "left")
    own = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    return d.select("id", F.coalesce(own, F.col("_oc")).alias("customer_id"),
                    (own.isNull() & F.col("_oc").isNotNull()).alias("filled"))


BACKFILL_DOWNLOAD_CUSTOMERS_SQL = """
SELECT d.id, coalesce(CASE WHEN d.customer_id <> 0 THEN d.customer_id END, CASE WHEN o.customer_id <> 0 THEN o.customer_id END) AS customer_id,
  d.customer_id = 0 AND o.customer_id IS NOT NULL AND o.customer_id <> 0 AS filled
FROM file_downloads d LEFT JOIN store_orders o ON o.id = d.order_id
"""


def resolve_customers(store: Store) -> DataFrame:
    """Match each sale's email to a customer through any alias, else assign a new customer id.

    The smallest matching customer id wins. Unmatched emails get new ids,
    one per distinct normalised email, numbered after the largest existing id
    in email order, so equal emails share an id and ids are stable on retry.
    """
    sales = store.store_orders.filter(F.col("type") == "sale").select(
        F.col("id").alias("order_id"), norm_email("email").alias("email_norm"))
    sales = sales.withColumn("email_norm", F.when(F.col("email_norm") != "", F.col("email_norm")))
    known = store.store_customers.select(F.col("id").alias("cid"), norm_email("email").alias("email_norm")) \
        .unionByName(store.customer_emails.select(F.col("customer_id").alias("cid"), norm_email("email").alias("email_norm"))) \
        .groupBy("email_norm").agg(F.min("cid").alias("cid"))
    wanted = sales.select("email_norm").filter(F.col("email_norm").isNotNull()).distinct()
    fresh = wanted.join(known, "email_norm", "left_anti")
    top = store.store_customers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    numbered = with_totals(dense_sequence(fresh, ["email_norm"], start=1, name="_k"), top) \
        .select("email_norm", (F.col("_max") + F.col("_k")).alias("new_id"))
    out = sales.join(known, "email_norm", "left").join(numbered, "email_norm", "left")
    return out.select("order_id", "email_norm", F.coalesce("cid", "new_id").alias("customer_id"),
                      F.col("cid").isNotNull().alias("matched"))


RESOLVE_CUSTOMERS_SQL = """
WITH s AS (SELECT id AS order_id, nullif(lower(trim(email)), '') AS email_norm FROM store_orders WHERE type = 'sale'),
k AS (SELECT e, min(cid) AS cid FROM (SELECT lower(trim(email)) AS e, id AS cid FROM store_customers
                                      UNION ALL SELECT lower(trim(email)), customer_id FROM customer_emails) GROUP BY 1),
f AS (SELECT email_norm, (SELECT max(id) FROM store_customers) + dense_rank() OVER (ORDER BY email_norm) AS new_id
      FROM (SELECT DISTINCT email_norm FROM s WHERE email_norm IS NOT NULL AND email_norm NOT IN (SELECT e FROM k)))
SELECT s.order_id, s.email_norm, coalesce(k.cid, f.new_id) AS customer_id, k.cid IS NOT NULL AS matched
FROM s LEFT JOIN k ON k.e = s.email_norm LEFT JOIN f ON f.email_norm = s.email_norm
"""


# ---------------------------------------------------------------- completion


def completion_events(store: Store) -> DataFrame:
    """First completion time per order from the store's status-change events."""
    return store.order_events.filter((F.col("source") == "store") & (F.col("event_type") == "status_change")
                                     & (F.col("status_to") == "complete") & F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.min("event_time").alias("first_completed"))


def complete_orders(store: Store, refund_days: int = 30) -> DataFrame:
    """Completion stamps for every completed sale: kept when set, else the first completion time,
    with the refund deadline ``refund_days`` after completion when unset."""
    done = completion_events(store).withColumnRenamed("order_id", "id")
    sales = store.store_orders.filter(F.col("type") == "sale").join(done, "id")
    completed = F.coalesce("date_completed", "first_completed")
    return sales.select("id", completed.alias("date_completed"),
                        F.coalesce(F.col("date_refundable"), completed + F.expr(f"INTERVAL {int(refund_days)} DAYS"))
                        .alias("date_refundable"), "first_completed")


COMPLETE_ORDERS_SQL = """
WITH c AS (SELECT order_id, min(event_time) AS fc FROM order_events
           WHERE source = 'store' AND event_type = 'status_change' AND status_to = 'complete' AND order_id IS NOT NULL GROUP BY 1)
SELECT o.id, coalesce(o.date_completed, c.fc) AS date_completed,
  coalesce(o.date_refundable, coalesce(o.date_completed, c.fc) + INTERVAL 30 DAY) AS date_refundable, c.fc AS first_completed
FROM store_orders o JOIN c ON c.order_id = o.id WHERE o.type = 'sale'
"""


#: Attribute of a sale whose discount codes have been counted as used.
USES_COUNTED = "_discount_uses_counted"


def uncounted_completions(store: Store) -> DataFrame:
    """Ids of completed sales whose discount codes have not been counted yet."""
    counted = F.exists("meta", lambda m: m["meta_key"].eqNullSafe(USES_COUNTED))
    return store.store_orders.filter((F.col("type") == "sale") & ~F.coalesce(counted, F.lit(False))).select("id") \
        .join(completion_events(store).select(F.col("order_id").alias("id")), "id", "left_semi").distinct()


def mark_counted(orders: DataFrame, counted: DataFrame) -> DataFrame:
    """The orders, those in ``counted`` (column ``id``) with the attribute that keeps them from being counted again."""
    entry = F.array(F.struct(F.lit(0).cast("long").alias("meta_id"), F.lit(USES_COUNTED).alias("meta_key"), F.lit("1").alias("meta_value")))
    return orders.join(counted.withColumn("_new", F.lit(True)), "id", "left").withColumn(
        "meta", F.when(F.col("_new"), F.concat(F.coalesce("meta", F.array().cast(orders.schema["meta"].dataType)), entry))
        .otherwise(F.col("meta"))).select(*orders.columns)


def discount_use_counts(store: Store) -> DataFrame:
    """Discount ``use_count`` raised by the number of distinct completed sales using each code, each sale counted once for good."""
    done = uncounted_completions(store).withColumnRenamed("id", "object_id")
    used = store.order_adjustments.filter((F.col("type") == "discount") & (F.col("object_type") == "order")).join(done, "object_id", "left_semi") \
        .groupBy(F.col("type_id").alias("id")).agg(F.count_distinct("object_id").alias("_n"))
    return store.discounts.join(used, "id", "left").select(
        "id", (F.col("use_count") + F.coalesce("_n", F.lit(0))).alias("use_count"))


def align_item_statuses(store: Store) -> DataFrame:
    """Items of completed sales that are not deliverable take status complete; refunded items stay refunded."""
    done = completion_events(store).select("order_id")
    items = store.order_items
    hit = items.join(done, "order_id", "left_semi").filter(~F.col("status").isin("refunded", *st.DELIVERABLE)).select("id").distinct() \
        .withColumn("_fix", F.lit(True))
    return items.join(hit, "id", "left").withColumn(
        "status", F.when(F.col("_fix"), F.lit("complete")).otherwise(F.col("status"))).select(*items.columns)


#: Start of the year 10000 in epoch seconds; larger numbers are no dates.
LAST_SECOND = 253_402_300_800


def latest_seconds(key: str) -> Column:
    """The largest whole number of epoch seconds that ``meta`` holds under ``key``, else null."""
    vals = F.transform(F.filter("meta", lambda m: (m["meta_key"] == key) & F.trim(m["meta_value"]).rlike("^[0-9]+$")),
                       lambda m: F.trim(m["meta_value"]).try_cast("bigint"))
    return F.array_max(F.filter(vals, lambda v: v < LAST_SECOND))


def promote_meta_dates(store: Store, key: str = "_complete_actions_run") -> DataFrame:
    """Move the epoch-seconds completion attribute from meta into ``date_actions_run``.

    Only whole numbers of seconds count; the largest wins. Orders without one
    keep their stored value.
    """
    best = latest_seconds(key)
    return store.store_orders.select("id", F.coalesce(F.timestamp_seconds(best), F.col("date_actions_run")).alias("date_actions_run"),
                                     best.isNotNull().alias("promoted"))


PROMOTE_META_DATES_SQL = """
WITH m AS (SELECT id, date_actions_run,
             list_max(list_transform(list_filter(meta, lambda x: x.meta_key = '_complete_actions_run'
                                                   AND regexp_full_match(trim(x.meta_value), '[0-9]+')),
                                     lambda x: CAST(trim(x.meta_value) AS BIGINT))) AS best FROM store_orders)
SELECT id, coalesce(to_timestamp(best), date_actions_run) AS date_actions_run, best IS NOT NULL AS promoted FROM m
"""


def strip_promoted_meta(store: Store, key: str = "_complete_actions_run") -> DataFrame:
    """The order table with the promoted column set and the attribute's entries removed from meta."""
    return store.store_orders.withColumns({
        "date_actions_run": F.coalesce(F.timestamp_seconds(latest_seconds(key)), F.col("date_actions_run")),
        "meta": F.filter("meta", lambda m: ~m["meta_key"].eqNullSafe(key))})


# ---------------------------------------------------------------- identity


def account_emails(store: Store) -> DataFrame:
    """Each account's current email: the email on its latest order."""
    return store.store_orders.filter(F.col("user_id") != 0).groupBy("user_id") \
        .agg(F.max_by(F.trim("email"), F.struct("date_created", "id")).alias("email"))


def sync_customer_identity(store: Store, accounts: DataFrame | None = None) -> DataFrame:
    """Customers whose account email changed take the new email, unless another customer holds it.
    Of several customers who would take one email, the lowest id gets it.

    Returns one row per customer with an account: its old and new email,
    whether it changed, and whether the change was blocked by another customer.
    """
    accounts = accounts if accounts is not None else account_emails(store)
    c = store.store_customers.filter(F.col("user_id") != 0)
    holders = store.store_customers.select(norm_email("email").alias("_e"), F.col("id").alias("_holder")) \
        .groupBy("_e").agg(F.min("_holder").alias("_holder"))
    j = c.join(accounts.select("user_id", F.col("email").alias("account_email")), "user_id") \
        .withColumn("_e", norm_email("account_email")).join(holders, "_e", "left")
    differs = norm_email("email") != F.col("_e")
    first = F.row_number().over(Window.partitionBy("_e", differs).orderBy("id")) == 1
    blocked = differs & ((F.col("_holder").isNotNull() & (F.col("_holder") != F.col("id"))) | ~first)
    return j.select("id", "user_id", F.trim("email").alias("old_email"),
                    F.when(differs & ~blocked, F.col("account_email")).otherwise(F.trim("email")).alias("email"),
                    (differs & ~blocked).alias("changed"), blocked.alias("blocked"))


def reassign_orders(store: Store, moves: DataFrame | None = None) -> DataFrame:
    """Move orders to another customer, taking that customer's account id and email.

    ``moves`` has ``order_id`` and ``customer_id``. By default every sale
    whose email belongs (ignoring case) to a different customer than the one
    it is filed under (or a guest sale, filed under no customer) moves to
    that customer. Returns the moved orders.
    """
    o = store.store_orders
    if moves is None:
        owners = store.store_customers.select(norm_email("email").alias("_e"), F.col("id").alias("to")) \
            .groupBy("_e").agg(F.min("to").alias("customer_id"))
        moves = o.filter(F.col("type") == "sale") \
            .select(F.col("id").alias("order_id"), norm_email("email").alias("_e"), F.col("customer_id").alias("_from")) \
            .join(owners, "_e").filter(F.col("customer_id") != F.col("_from")).select("order_id", "customer_id")
    target = store.store_customers.select(F.col("id").alias("customer_id"), F.col("user_id").alias("new_user_id"),
                                          F.trim("email").alias("new_email"))
    return o.select(F.col("id").alias("order_id"), F.col("customer_id").alias("old_customer_id")) \
        .join(moves, "order_id").join(target, "customer_id") \
        .select("order_id", "old_customer_id", "customer_id", F.col("new_user_id").alias("user_id"),
                F.col("new_email").alias("email"))


#: What a customer's or a product's totals are made of, by table.
COUNTED = {"store_orders": ["customer_id", "status", "subtotal", "discount", "tax", "total", "rate"],
           "order_items": ["order_id", "product_id", "status", "quantity", "subtotal", "discount", "tax", "total", "rate"]}


def differing(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Ids whose ``columns`` differ between two versions of a table, with the struct of each version (null where absent)."""
    b, a = (df.select("id", F.struct(*columns).alias(name)) for df, name in ((before, "_before"), (after, "_after")))
    return b.join(a, "id", "full").filter(~F.col("_before").eqNullSafe(F.col("_after")))


def affected_keys(store: Store, after: DataFrame | None = None, after_items: DataFrame | None = None) -> DataFrame:
    """Customers and products whose cached totals a change of orders or of their lines affects.

    ``after`` and ``after_items`` are the order and line tables after the change
    (by default: the store's status-change events applied, and the same lines).
    Of a moved order both customers are affected, of a changed line both
    products and the customer. New pending orders are ignored.
    """
    if after is None:
        # only statuses change: the changed orders are those whose merged status differs
        ids = merge_status_changes(store).filter("changed").select("id")
        changed = store.store_orders.join(ids, "id", "left_semi").select("id", F.array("customer_id").alias("customers"))
    else:
        changed = differing(store.store_orders, after, COUNTED["store_orders"]).filter(~(F.col("_before").isNull() & (F.col("_after.status") == "pending"))) \
            .select("id", F.array("_before.customer_id", "_after.customer_id").alias("customers"))
    now = after if after is not None else store.store_orders
    items = after_items if after_items is not None else store.order_items
    orders = changed.select(F.col("id").alias("order_id"))
    products = store.order_items.unionByName(items.select(*store.order_items.columns)) if after_items is not None else items
    products = products.join(orders, "order_id", "left_semi").select(F.col("product_id").alias("key"))
    customers = changed.select(F.explode("customers").alias("key"))
    if after_items is not None:
        lines = differing(store.order_items, items, COUNTED["order_items"]).select(F.explode(F.array("_before", "_after")).alias("_line")).select("_line.*")
        products = products.union(lines.select("product_id"))
        owners = store.store_orders.select("id", "customer_id").union(now.select("id", "customer_id")).distinct()
        customers = customers.union(owners.join(lines.select(F.col("order_id").alias("id")), "id", "left_semi").select("customer_id"))
    return customers.filter("key <> 0").distinct().select(F.lit("customer").alias("kind"), "key") \
        .union(products.filter("key IS NOT NULL").distinct().select(F.lit("product"), "key"))


def apply_changes(df: DataFrame, changes: DataFrame, key: str = "id", version: str = "version",
                  op: str = "op") -> DataFrame:
    """Upsert and delete rows by key: the change with the highest version wins; ``op = 'delete'`` removes the row.

    ``changes`` has the table's columns plus ``version`` and ``op``
    (``insert``, ``update`` or ``delete``). Current rows count as version -inf.
    """
    current = df.withColumn(version, F.lit(None).cast("long")).withColumn(op, F.lit("keep"))
    both = current.unionByName(changes.select(*current.columns))
    latest = both.groupBy(key).agg(F.max_by(F.struct(*[c for c in both.columns if c != key]),
                                            F.coalesce(F.col(version), F.lit(-(2 ** 62)))).alias("_r"))
    out = latest.select(key, "_r.*").filter(F.col(op) != "delete")
    return out.select(*df.columns)


def customer_ids_of(moves: DataFrame, columns: Sequence[str] = ("old_customer_id", "customer_id")) -> DataFrame:
    """Distinct customer ids named in any of ``columns``; the keys to recount after a move."""
    return moves.select(F.explode(F.array(*columns)).alias("id")).filter(F.col("id").isNotNull()).distinct()
