"""Data quality checks for source rows that a load would duplicate, reject or silently drop."""
