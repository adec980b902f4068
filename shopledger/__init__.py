"""Commerce analytics on Spark: reports, exports and bulk jobs over a store ledger."""

from shopledger.sources.store import Store, open_store

__all__ = ["Store", "open_store"]
