"""A small hand-worked ledger: seven orders whose report figures were worked out by hand."""

from decimal import Decimal

import pytest

from shopledger.operators import metrics, pricing, series, windows
from shopledger.sources import exports
from tests.conftest import make_store

ORDERS = [
    # id, parent, type, status, customer, currency, rate, qty, subtotal, discount, tax, total, date
    (1, 0, "sale", "complete", 1, "USD", "1", 2, "100", "0", "10", "110", "2024-01-05"),
    (2, 0, "sale", "refunded", 1, "USD", "1", 1, "50", "0", "5", "55", "2024-01-10"),
    (3, 2, "refund", "complete", 1, "USD", "1", -1, "-50", "0", "-5", "-55", "2024-03-02"),
    (4, 0, "sale", "partially_refunded", 2, "EUR", "0.8", 1, "80", "0", "8", "88", "2024-01-20"),
    (5, 4, "refund", "complete", 2, "EUR", "0.8", -1, "-20", "0", "-2", "-22", "2024-01-25"),
    (6, 0, "sale", "pending", 3, "USD", "1", 1, "30", "0", "0", "30", "2024-03-01"),
    (7, 0, "sale", "on_hold", 3, "USD", "1", 1, "50", "10", "4", "44", "2024-03-15"),
]


@pytest.fixture(scope="module")
def ledger(spark):
    orders, items = [], []
    for i, parent, typ, status, cust, cur, rate, qty, sub, disc, tax, total, day in ORDERS:
        common = dict(id=i, parent=parent, subtotal=sub, discount=disc, tax=tax, total=total, rate=rate,
                      date_created=f"{day} 12:00:00")
        orders.append(dict(common, type=typ, status=status, customer_id=cust, currency=cur, gateway="manual",
                           email=f"c{cust}@example.com", mode="live", user_id=0, tax_rate_id=0,
                           date_completed=f"{day} 12:00:00" if typ == "sale" else None))
        items.append(dict(common, order_id=i, product_id=10, price_id=None, quantity=qty, type="download",
                          cart_index=0, amount=sub, product_name="Ten",
                          status="complete" if i == 7 else status))
    return make_store(spark, store_orders=orders, order_items=items,
                      products=[dict(id=10, title="Ten", status="publish", type="default",
                                     date_created="2023-01-01 00:00:00")])


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_gross_and_net_earnings(ledger):
    row = one(metrics.order_earnings(ledger).filter("currency IS NULL"))
    assert row.gross == Decimal("319.00")
    assert row.net == Decimal("236.50")
    assert row.net_ex_tax == Decimal("215.00")


def test_counts_and_average(ledger):
    row = one(metrics.order_count_and_average(ledger, 2024, 2024))
    assert (row.gross_sales, row.net_sales) == (4, 3)
    assert row.average == pytest.approx(79.75)


def test_refund_amounts_and_rate(ledger):
    row = one(metrics.refund_counts_amounts(ledger))
    assert row.refunded_amount == Decimal("82.50")
    assert row.average_refund == pytest.approx(41.25)
    rate = one(metrics.refund_rate(ledger, 2024, 2024))
    assert rate.rate_pct == pytest.approx(50.0)


def test_unconverted_store_figures(ledger):
    assert one(metrics.recount_store(ledger)).earnings == Decimal("220.00")
    taxes = {r.year: r.tax for r in metrics.tax_by_year(ledger).collect()}
    assert taxes == {2024: Decimal("3.00")}


def test_earnings_series_months(ledger):
    s = {str(r.bucket): r.earnings for r in series.earnings_series(ledger, "2024-01-01", "2024-05-01", "month").collect()}
    assert s == {"2024-01-01": Decimal("247.50"), "2024-02-01": Decimal("0.00"),
                 "2024-03-01": Decimal("-11.00"), "2024-04-01": Decimal("0.00")}


def test_series_sums_to_total(ledger):
    s = series.earnings_series(ledger, "2024-01-01", "2024-05-01", "month")
    total = sum(r.earnings for r in s.collect())
    assert total == one(metrics.order_earnings(ledger).filter("currency IS NULL")).net


def test_monthly_earnings_export(ledger):
    rows = exports.export_monthly_earnings(ledger, "2024-01-01", "2024-02-01").collect()
    assert {r.gross for r in rows} == {Decimal("253.00")}
    assert {r.net for r in rows} == {Decimal("176.00")}


def test_balances(ledger):
    b = {r.order_id: r.balance for r in pricing.order_balances(ledger).filter("product_id IS NULL").collect()}
    assert b[2] == 0
    assert b[4] == Decimal("66")


def test_refund_numbers(ledger):
    got = {r.id: r.refund_number for r in windows.number_refunds(ledger).collect()}
    assert got == {3: "2-R-1", 5: "4-R-1"}
