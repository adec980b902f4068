"""Declared schemas of the store tables.

Every table is read with one of these schemas; nothing is inferred. Money is
``decimal(18,9)`` in the row's own currency, exchange rates are ``decimal(10,5)``
(units of the row currency per store-currency unit) and times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 9)
RATE = T.DecimalType(10, 5)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([_f(n, t) for n, t in fields])


L, S, TS, I, B = T.LongType(), T.StringType(), T.TimestampType(), T.IntegerType(), T.BooleanType()

META_ENTRY = _struct(("meta_id", L), ("meta_key", S), ("meta_value", S))
PRICE_ENTRY = _struct(("price_id", L), ("name", S), ("amount", MONEY))
FILE_ENTRY = _struct(("file_id", L), ("name", S), ("url", S), ("condition", S))
BUNDLE_ENTRY = _struct(("product_id", L), ("price_id", L))
TERM_ENTRY = _struct(("term_id", L), ("taxonomy", S), ("name", S), ("slug", S), ("parent", L))

SCHEMAS: dict[str, T.StructType] = {
    "store_orders": _struct(
        ("id", L), ("parent", L), ("order_number", S), ("status", S), ("type", S),
        ("user_id", L), ("customer_id", L), ("email", S), ("ip", S), ("gateway", S),
        ("mode", S), ("currency", S), ("payment_key", S), ("tax_rate_id", L),
        ("subtotal", MONEY), ("discount", MONEY), ("tax", MONEY), ("total", MONEY),
        ("rate", RATE), ("date_created", TS), ("date_modified", TS), ("date_completed", TS),
        ("date_refundable", TS), ("date_actions_run", TS), ("meta", T.ArrayType(META_ENTRY)),
    ),
    "order_items": _struct(
        ("id", L), ("parent", L), ("order_id", L), ("product_id", L), ("product_name", S),
        ("price_id", L), ("cart_index", L), ("type", S), ("status", S), ("quantity", I),
        ("amount", MONEY), ("subtotal", MONEY), ("discount", MONEY), ("tax", MONEY),
        ("total", MONEY), ("rate", RATE), ("date_created", TS), ("date_modified", TS),
    ),
    "order_adjustments": _struct(
        ("id", L), ("parent", L), ("object_id", L), ("object_type", S), ("type_id", L),
        ("type", S), ("type_key", S), ("description", S), ("subtotal", MONEY), ("tax", MONEY),
        ("total", MONEY), ("rate", RATE), ("date_created", TS), ("date_modified", TS),
    ),
    "order_addresses": _struct(
        ("id", L), ("order_id", L), ("type", S), ("name", S), ("address", S), ("address2", S),
        ("city", S), ("region", S), ("postal_code", S), ("country", S), ("date_created", TS),
        ("date_modified", TS),
    ),
    "order_transactions": _struct(
        ("id", L), ("object_id", L), ("object_type", S), ("transaction_id", S), ("gateway", S),
        ("status", S), ("total", MONEY), ("rate", RATE), ("date_created", TS), ("date_modified", TS),
    ),
    "store_customers": _struct(
        ("id", L), ("user_id", L), ("email", S), ("name", S), ("status", S),
        ("purchase_value", MONEY), ("purchase_count", L), ("date_created", TS), ("date_modified", TS),
    ),
    "customer_emails": _struct(
        ("id", L), ("customer_id", L), ("type", S), ("status", S), ("email", S),
        ("date_created", TS), ("date_modified", TS),
    ),
    "products": _struct(
        ("id", L), ("title", S), ("slug", S), ("status", S), ("author_id", L), ("type", S),
        ("sku", S), ("featured", B), ("price", MONEY), ("date_created", TS), ("date_modified", TS),
        ("prices", T.ArrayType(PRICE_ENTRY)), ("files", T.ArrayType(FILE_ENTRY)),
        ("bundle", T.ArrayType(BUNDLE_ENTRY)), ("terms", T.ArrayType(TERM_ENTRY)),
    ),
    "discounts": _struct(
        ("id", L), ("parent", L), ("name", S), ("code", S), ("status", S), ("type", S),
        ("scope", S), ("amount_type", S), ("amount", MONEY), ("min_charge_amount", MONEY),
        ("description", S), ("max_uses", L), ("use_count", L), ("once_per_customer", B),
        ("start_date", TS), ("end_date", TS), ("date_created", TS), ("date_modified", TS),
        ("required", T.ArrayType(BUNDLE_ENTRY)), ("excluded", T.ArrayType(L)),
        ("categories", T.ArrayType(L)),
    ),
    "tax_rates": _struct(
        ("id", L), ("country", S), ("state", S), ("amount", MONEY), ("scope", S), ("status", S),
        ("source", S), ("date_created", TS), ("date_modified", TS),
    ),
    "file_downloads": _struct(
        ("id", L), ("product_id", L), ("file_id", L), ("order_id", L), ("price_id", L),
        ("customer_id", L), ("ip", S), ("user_agent", S), ("date_created", TS), ("date_modified", TS),
    ),
    "order_events": _struct(
        ("event_id", S), ("source", S), ("event_type", S), ("order_id", L), ("transaction_id", S),
        ("actor", S), ("status_from", S), ("status_to", S), ("amount", MONEY), ("reason", S),
        ("payload", S), ("event_time", TS), ("received_time", TS),
    ),
    "sessions": _struct(("session_id", L), ("session_key", S), ("session_value", S), ("session_expiry", L)),
    "site_records": _struct(
        ("record_id", L), ("user_id", L), ("meta_key", S), ("meta_value", S), ("log_type", S), ("parent", L),
        ("title", S), ("content", S), ("excerpt", S), ("date_created", TS), ("meta", T.ArrayType(META_ENTRY)),
    ),
    "request_log": _struct(
        ("id", L), ("type", S), ("client_key", S), ("user_id", L), ("api_key", S), ("token", S), ("version", S),
        ("request", S), ("error", S), ("ip", S), ("time", S), ("date_created", TS), ("date_modified", TS),
    ),
    "email_log": _struct(
        ("id", L), ("type", S), ("object_id", L), ("object_type", S), ("email", S), ("email_id", S), ("subject", S),
        ("payload", S), ("date_created", TS), ("date_modified", TS),
    ),
}

# Foreign keys where the raw tables write 0 for "none".
ZERO_AS_NONE: dict[str, tuple[str, ...]] = {
    "store_orders": ("parent", "user_id", "customer_id", "tax_rate_id"),
    "order_items": ("parent", "order_id", "product_id"),
    "order_adjustments": ("parent", "object_id", "type_id"),
    "order_addresses": ("order_id",),
    "order_transactions": ("object_id",),
    "store_customers": ("user_id",),
    "customer_emails": ("customer_id",),
    "products": ("author_id",),
    "discounts": ("parent",),
    "tax_rates": (),
    "file_downloads": ("product_id", "order_id", "customer_id"),
    "site_records": ("user_id", "parent"),
    "request_log": ("user_id",),
    "email_log": ("object_id",),
}

# Tables with a creation time, used to partition typed snapshots by month.
DATED = tuple(n for n, s in SCHEMAS.items() if "date_created" in s.fieldNames())
