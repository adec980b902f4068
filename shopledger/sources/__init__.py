"""Reading, validating, importing and exporting store tables."""
