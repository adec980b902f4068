"""Text columns of exports and imports: amounts, emails, delimited lists and place names.

All of these are column expressions evaluated in generated code; none needs a
Python function on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.sources.store import Store


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- amounts


def clean_amount(text: str | Column, decimal_sep: str = ".") -> Column:
    """Locale-formatted amount text to a decimal with 2 places.

    Everything except digits and the decimal separator is removed (symbols,
    spaces, grouping); a leading minus is kept. Empty or junk text gives 0.
    """
    t = F.trim(_c(text))
    negative = t.startswith("-")
    keep = "[^0-9" + ("\\." if decimal_sep == "." else decimal_sep) + "]"
    digits = F.regexp_replace(t, keep, "")
    if decimal_sep != ".":
        digits = F.regexp_replace(digits, decimal_sep, ".")
    value = F.coalesce(digits.try_cast("decimal(38,9)"), F.lit(0).cast("decimal(38,9)"))
    return F.round(F.when(negative, -value).otherwise(value), 2).cast("decimal(38,2)")


def clean_amounts(df: DataFrame, cols: Sequence[str], decimal_sep: str = ".") -> DataFrame:
    """Replace text amount columns with decimals (see :func:`clean_amount`)."""
    return df.select(*[clean_amount(c, decimal_sep).alias(c) if c in cols else F.col(c) for c in df.columns])


# Currency display rules: code -> (symbol, symbol placed before the number, decimals).
# Codes not listed are shown as the number, one space, then the code.
CURRENCY_FORMATS = {
    "USD": ("$", True, 2),
    "CAD": ("C$", True, 2),
    "AUD": ("A$", True, 2),
    "GBP": ("£", True, 2),
    "EUR": ("€", False, 2),
    "JPY": ("¥", True, 0),
}


def format_amount(amount: str | Column, currency: str | Column) -> Column:
    """Display text of an amount in its currency: rounded half up to the currency's
    decimals, grouped with ``,``, decimal point ``.``, the symbol before or after
    (after with one space), and a leading minus before everything."""
    a, cur = _c(amount), F.upper(F.trim(_c(currency)))
    out = None
    for code, (symbol, before, decimals) in CURRENCY_FORMATS.items():
        number = F.format_number(F.abs(F.round(a, decimals)), decimals)
        text = F.concat(F.lit(symbol), number) if before else F.concat(number, F.lit(" " + symbol))
        out = (F.when(cur == code, text) if out is None else out.when(cur == code, text))
    other = F.concat(F.format_number(F.abs(F.round(a, 2)), 2), F.lit(" "), cur)
    body = out.otherwise(other)
    decimals = F.when(cur == "JPY", 0).otherwise(2)
    negative = F.when(decimals == 0, F.round(a, 0) < 0).otherwise(F.round(a, 2) < 0)
    return F.when(a.isNull(), F.lit(None)).otherwise(F.concat(F.when(negative, "-").otherwise(""), body))


def present_amounts(store: Store) -> DataFrame:
    """Every order total as display text in the order's own currency."""
    o = store.store_orders
    return o.select("id", F.upper(F.trim("currency")).alias("currency"),
                    format_amount("total", "currency").alias("text"))


PRESENT_AMOUNTS_SQL = """
WITH o AS (SELECT id, upper(trim(currency)) AS cur, total FROM store_orders),
r AS (SELECT id, cur, CASE WHEN cur = 'JPY' THEN round(total, 0) ELSE round(total, 2) END AS v FROM o),
t AS (SELECT id, cur, v, CASE WHEN cur = 'JPY' THEN format('{:,.0f}', abs(v)) ELSE format('{:,.2f}', abs(v)) END AS n FROM r)
SELECT id, cur AS currency,
  CASE WHEN v < 0 THEN '-' ELSE '' END ||
  CASE cur WHEN 'USD' THEN '$' || n WHEN 'CAD' THEN 'C$' || n WHEN 'AUD' THEN 'A$' || n WHEN 'GBP' THEN '£' || n
           WHEN 'JPY' THEN '¥' || n WHEN 'EUR' THEN n || ' €' ELSE n || ' ' || cur END AS text
FROM t
"""


# ---------------------------------------------------------------- emails


def mask_email(c: str | Column) -> Column:
    """``local@domain`` to first character, five asterisks, ``@domain``; other text unchanged.

    This hides an address from casual view; it is not anonymisation.
    """
    e = F.trim(_c(c))
    domain = F.regexp_extract(e, "@(.*)$", 1)
    return F.when(F.instr(e, "@") > 0, F.concat(F.substring(e, 1, 1), F.lit("*****@"), domain)).otherwise(e)


def mask_emails(store: Store) -> DataFrame:
    """Order emails masked for an export."""
    return store.store_orders.select("id", mask_email("email").alias("email"))


MASK_EMAILS_SQL = """
SELECT id, CASE WHEN position('@' IN trim(email)) > 0
                THEN substr(trim(email), 1, 1) || '*****@' || substr(trim(email), position('@' IN trim(email)) + 1)
                ELSE trim(email) END AS email
FROM store_orders
"""


# ---------------------------------------------------------------- lists


LIST_DELIMITERS = ("|", ",", ";", "/")


def list_delimiter(text: str | Column) -> Column:
    """The first delimiter present in precedence order; ``/`` is never used in text holding a URL (``://``)."""
    t = _c(text)
    out = F.lit(None).cast("string")
    for d in reversed(LIST_DELIMITERS):
        present = t.contains(d)
        if d == "/":
            present = present & ~t.contains("://")
        out = F.when(present, F.lit(d)).otherwise(out)
    return out


def explode_list(df: DataFrame, col: str, value: str = "value", position: str = "position") -> DataFrame:
    """One row per trimmed non-empty value of a delimited text column, numbered from 1 after dropping empties."""
    d = list_delimiter(col)
    parts = F.when(d.isNull(), F.array(F.col(col))).otherwise(
        F.split(F.col(col), F.concat(F.lit("\\"), d)))
    kept = F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")
    return df.withColumn("_vals", kept).select(*[c for c in df.columns if c != col],
                                                F.posexplode("_vals").alias(position, value)) \
        .withColumn(position, (F.col(position) + 1).cast("int"))


# ---------------------------------------------------------------- places


def normalize_locations(df: DataFrame, places: DataFrame, country: str = "country", region: str | None = "region",
                        to: str = "code") -> DataFrame:
    """Map country and region names to codes (``to='code'``) or codes to names (``to='name'``).

    ``places`` has ``country_code``, ``country_name``, ``region_code`` and
    ``region_name`` (region columns NULL on country rows). Matching ignores
    case and surrounding blanks; values with no match are kept as they are.
    """
    src, dst = ("name", "code") if to == "code" else ("code", "name")
    cty = places.filter(F.col("region_code").isNull()).select(
        F.upper(F.trim(f"country_{src}")).alias("_ck"), F.col(f"country_{dst}").alias("_cv"),
        F.col("country_code").alias("_cc")).dropDuplicates(["_ck"])
    out = df.withColumn("_ck", F.upper(F.trim(country))).join(cty, "_ck", "left")
    out = out.withColumn(country, F.coalesce("_cv", country))
    if region is not None:
        reg = places.filter(F.col("region_code").isNotNull()).select(
            F.col("country_code").alias("_cc2"), F.upper(F.trim(f"region_{src}")).alias("_rk"),
            F.col(f"region_{dst}").alias("_rv")).dropDuplicates(["_cc2", "_rk"])
        out = out.withColumn("_cc2", F.coalesce("_cc", F.upper(F.trim(country)))) \
            .withColumn("_rk", F.upper(F.trim(region))).join(reg, ["_cc2", "_rk"], "left") \
            .withColumn(region, F.coalesce("_rv", region))
    return out.select(*df.columns)
