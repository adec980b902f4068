"""Rate limits, mail and clean-up on rows made up for the tests."""

import datetime as dt
import random

from shopledger import jobs
from shopledger.operators import mail, maintenance
from tests.conftest import make_store

START = dt.datetime(2024, 1, 1)


def windows_of(times, limit=5, span=dt.timedelta(hours=1)):
    """One key's decisions and bursts, attempt by attempt."""
    out, ends, used, burst, last = [], None, 0, 0, None
    for t in sorted(times):
        burst += last is not None and t - last >= span
        last = t
        if ends is None or t >= ends:
            ends, used = t + span, 0
        used += 1
        out.append((t, used <= limit, burst))
    return out


def test_notices_of_all_providers_find_their_mail(spark):
    def sent(id, email, day, template="order_receipt", order=1):
        return dict(id=id, type="sent", email=email, email_id=template, object_type="order", object_id=order, date_created=f"2024-01-{day:02} 00:00:00")

    notices = ['{"event": "failed", "recipient": "A@x.example", "error": "full"}', '{"event": "bounce", "email": "c@x.example"}',
               '{"EventData": {"Event": "bounced", "BouncedEmailAddress": {"EmailAddress": "a@x.example"}, "Reason": "blocked"}}',
               r'{"Message": "{\"bounce\": {\"bounceType\": \"Permanent\", \"bouncedRecipients\": [{\"emailAddress\": \"b@x.example\"}, {\"emailAddress\": \"z@x.example\"}]}}"}',
               '{"event": "delivered", "email": "a@x.example"}', '{"event": "bounce", "email": "a@x.exam', None, '[]', '{"Message": "{}"}']
    log = [dict(id=100 + n, type="bounce", payload=p, date_created="2024-01-10 00:00:00") for n, p in enumerate(notices)]
    log += [sent(1, "a@x.example ", 2), sent(2, "A@X.example", 10), sent(3, "a@x.example", 10), sent(4, "a@x.example", 11), sent(5, "b@x.example", 9, order=2),
            sent(6, "c@x.example", 11, order=3)]
    orders = [dict(id=n, type="sale", status="complete") for n in (1, 2, 3, 4)] + [dict(id=5, type="sale", status="pending")]
    store = make_store(spark, email_log=log, store_orders=orders)
    got = {(r.notice_id, r.recipient): (r.reason, r.email_id) for r in mail.attribute_bounces(store).collect()}
    assert got == {(100, "a@x.example"): ("full", 3), (101, "c@x.example"): (None, None), (102, "a@x.example"): ("blocked", 3),
                   (103, "b@x.example"): ("Permanent", 5), (103, "z@x.example"): ("Permanent", None)}
    missing = {r.order_id: (r.reason, r.receipts) for r in mail.missing_receipts(store).collect()}
    assert missing == {2: ("bounced", 1), 4: ("unsent", 0)}


def test_old_carts_go_with_their_account(spark):
    week_old, fresh = str(int(dt.datetime(2024, 12, 25, 23, tzinfo=dt.timezone.utc).timestamp())), str(int(dt.datetime(2024, 12, 26, tzinfo=dt.timezone.utc).timestamp()))
    rows = [(1, 1, "cart_token", week_old), (2, 1, "saved_cart", "[]"), (3, 1, "nickname", "x"), (4, 2, "cart_token", fresh), (5, 2, "saved_cart", "[]"),
            (6, 3, "cart_token", "3f2a"), (7, 3, "cart_token", fresh), (8, 4, "saved_cart", "[]"), (9, 5, "cart_token", None)]
    edge = int(dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    store = make_store(spark, site_records=[dict(zip(("record_id", "user_id", "meta_key", "meta_value"), r)) for r in rows],
                       sessions=[dict(session_id=1, session_expiry=edge), dict(session_id=2, session_expiry=edge - 1)])
    assert sorted(tuple(r) for r in maintenance.expired_sessions(store).collect()) == [("cart", n) for n in (1, 2, 6, 7, 9)] + [("session", 2)]


def test_api_export_is_written(spark, small, tmp_path):
    rows = jobs.export_api_requests(spark, small, f"{tmp_path}/out")
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{tmp_path}/out/api_requests.csv").count() == rows.count()
