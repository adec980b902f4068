"""DataFrame operators over the store tables: reports, finders, pricing and maintenance jobs."""
