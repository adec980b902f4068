"""Column-level helpers: status sets, money, dates and text cleaning."""
