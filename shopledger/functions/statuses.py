"""Order status sets shared by the reports.

The ledger stores refunds as negative rows of type ``refund`` with status
``complete``, so a status test alone also picks up refunds: every operator
states the row type as well. ``publish`` is the legacy spelling of
``complete`` and is a member wherever ``complete`` is.
"""

# Sales that count towards gross revenue.
GROSS = ("complete", "publish", "refunded", "partially_refunded", "revoked", "on_hold")
# Gross without fully refunded sales.
NET = ("complete", "publish", "partially_refunded", "revoked", "on_hold")
# Sales a shopper can still finish.
RECOVERABLE = ("pending", "abandoned", "failed")
# Sales whose payment went through.
COMPLETE = ("complete", "publish", "partially_refunded", "revoked", "refunded")
# Sales still waiting for payment or given up.
INCOMPLETE = ("pending", "abandoned", "processing", "failed", "cancelled")
# Sales that may still be refunded.
REFUNDABLE = ("complete", "publish", "partially_refunded", "on_hold")
# Item statuses that entitle the buyer to the files.
DELIVERABLE = ("complete", "partially_refunded")
# Settled rows of gateway reports.
SETTLED = ("complete", "publish", "revoked")
# Item statuses whose money counts in net product figures.
ITEM_NET = ("complete", "refunded", "partially_refunded")
