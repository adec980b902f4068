"""Mail to buyers and what came back: bounce notices, the mail they belong to, and receipts that never arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.operators.windows import carry_forward
from shopledger.sources.store import Store

#: Statuses of sales whose buyer should have a receipt.
RECEIPTED = ("complete", "completed", "publish", "partially_refunded", "revoked", "refunded")


def address(email: str | Column) -> Column:
    return F.lower(F.trim(email))


def bounced_recipients(log: DataFrame) -> DataFrame:
    """Bounce notices as one row per recipient: notice_id, recipient, reason, bounced_at.

    Four providers' notices are read. One wraps its JSON in a string and may name
    several recipients. Texts that are cut short and notices about something
    else, such as a delivery, give no row.
    """
    notice = F.try_parse_json("payload")

    def text(path: str, of: Column = notice) -> Column:
        return F.try_variant_get(of, path, "string")

    # the wrapped notice of one provider, or the same notice sent plainly
    bounce = F.coalesce(F.try_variant_get(F.try_parse_json(text("$.Message")), "$.bounce", "variant"), F.try_variant_get(notice, "$.bounce", "variant"))
    several = F.try_variant_get(bounce, "$.bouncedRecipients", "array<struct<emailAddress: string>>")
    kinds = ((text("$.event") == "failed", "$.recipient", "$.error"), (text("$.event") == "bounce", "$.email", "$.reason"),
             (text("$.EventData.Event") == "bounced", "$.EventData.BouncedEmailAddress.EmailAddress", "$.EventData.Reason"))
    recipients, reason = several["emailAddress"], text("$.bounceType", bounce)
    for fits, who, why in kinds:
        recipients = F.when(fits, F.array(text(who))).otherwise(recipients)
        reason = F.when(fits, text(why)).otherwise(reason)
    return log.filter(F.col("type") == "bounce") \
        .select(F.col("id").alias("notice_id"), recipients.alias("_all"), reason.alias("reason"), F.col("date_created").alias("bounced_at")) \
        .select("notice_id", F.explode(F.array_distinct(F.transform("_all", address))).alias("recipient"), "reason", "bounced_at") \
        .filter("recipient <> ''")


def attribute_bounces(store: Store) -> DataFrame:
    """Every bounced recipient with the latest mail sent to that address at or before the notice (ties: the highest id).

    ``email_id`` and what follows are null if nothing was sent before. Mail and
    notices are ordered together by address and time, and the last mail is
    carried forward, so an address with very much mail is spread over many tasks.
    """
    log = store.email_log
    sent = log.filter(F.col("type") == "sent").select(
        address("email").alias("recipient"), F.col("date_created").alias("_at"), F.lit(0).alias("_kind"), F.col("id").alias("_id"),
        F.struct(address("email").alias("recipient"), "id", F.col("email_id").alias("template"), "object_type", "object_id",
                 F.col("date_created").alias("sent_at")).alias("_sent"))
    notices = bounced_recipients(log).withColumns({"_at": F.col("bounced_at"), "_kind": F.lit(1), "_id": F.col("notice_id")})
    rows = carry_forward(sent.unionByName(notices, allowMissingColumns=True), ["recipient", "_at", "_kind", "_id"], "_sent", "_mail")
    own = F.col("_mail.recipient") == F.col("recipient")
    return rows.filter("_kind = 1").select("notice_id", "recipient", "reason", "bounced_at", F.when(own, F.col("_mail.id")).alias("email_id"),
                                           *[F.when(own, F.col(f"_mail.{c}")).alias(c) for c in ("template", "object_type", "object_id", "sent_at")])


ATTRIBUTE_BOUNCES_SQL = """
WITH p AS (SELECT id AS notice_id, date_created AS bounced_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM email_log WHERE type = 'bounce'),
m AS (SELECT notice_id, bounced_at, coalesce(CASE WHEN json_valid(j->>'$.Message') THEN (j->>'$.Message')::JSON END, j)->'$.bounce' AS b FROM p),
n AS (SELECT notice_id, bounced_at, j->>'$.recipient' AS who, j->>'$.error' AS reason FROM p WHERE j->>'$.event' = 'failed'
      UNION ALL SELECT notice_id, bounced_at, j->>'$.email', j->>'$.reason' FROM p WHERE j->>'$.event' = 'bounce'
      UNION ALL SELECT notice_id, bounced_at, j->>'$.EventData.BouncedEmailAddress.EmailAddress', j->>'$.EventData.Reason' FROM p WHERE j->>'$.EventData.Event' = 'bounced'
      UNION ALL SELECT notice_id, bounced_at, unnest(b->>'$.bouncedRecipients[*].emailAddress'), b->>'$.bounceType' FROM m),
b AS (SELECT DISTINCT notice_id, lower(trim(who)) AS recipient, reason, bounced_at FROM n WHERE trim(who) <> ''),
s AS (SELECT lower(trim(email)) AS recipient, date_created AS sent_at, max(id) AS email_id FROM email_log WHERE type = 'sent' GROUP BY ALL),
l AS (SELECT b.*, s.email_id, s.sent_at FROM b ASOF LEFT JOIN s ON s.recipient = b.recipient AND s.sent_at <= b.bounced_at)
SELECT l.notice_id, l.recipient, l.reason, l.bounced_at, l.email_id, e.email_id AS template, e.object_type, e.object_id, l.sent_at
FROM l LEFT JOIN (SELECT DISTINCT id, email_id, object_type, object_id FROM email_log) e ON e.id = l.email_id
"""


def missing_receipts(store: Store, template: str = "order_receipt") -> DataFrame:
    """Paid sales whose buyer has no receipt: none was sent (``unsent``), or each one came back (``bounced``)."""
    back = attribute_bounces(store).filter("email_id IS NOT NULL").groupBy(F.col("email_id").alias("id")).agg(F.max("bounced_at").alias("back"))
    receipts = store.email_log.filter((F.col("type") == "sent") & (F.col("email_id") == template) & (F.col("object_type") == "order")) \
        .select("id", F.col("object_id").alias("order_id")).join(back, "id", "left") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("receipts"), F.count("back").alias("_back"), F.max("back").alias("bounced_at"))
    sales = store.store_orders.filter((F.col("type") == "sale") & F.col("status").isin(*RECEIPTED)).select(F.col("id").alias("order_id"))
    return sales.join(receipts, "order_id", "left").filter("receipts IS NULL OR _back = receipts") \
        .select("order_id", F.when(F.col("receipts").isNull(), "unsent").otherwise("bounced").alias("reason"),
                F.coalesce("receipts", F.lit(0)).alias("receipts"), "bounced_at")


MISSING_RECEIPTS_SQL = "WITH a AS (" + ATTRIBUTE_BOUNCES_SQL + """),
k AS (SELECT email_id AS id, max(bounced_at) AS back FROM a GROUP BY 1),
r AS (SELECT e.object_id, count(*) AS receipts, count(k.back) AS back, max(k.back) AS bounced_at FROM email_log e LEFT JOIN k USING (id)
      WHERE e.type = 'sent' AND e.email_id = 'order_receipt' AND e.object_type = 'order' GROUP BY 1)
SELECT o.id AS order_id, CASE WHEN r.receipts IS NULL THEN 'unsent' ELSE 'bounced' END AS reason, coalesce(r.receipts, 0) AS receipts, r.bounced_at
FROM store_orders o LEFT JOIN r ON r.object_id = o.id
WHERE o.type = 'sale' AND o.status IN ('complete', 'completed', 'publish', 'partially_refunded', 'revoked', 'refunded')
  AND (r.receipts IS NULL OR r.back = r.receipts)
"""
