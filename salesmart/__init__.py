"""A PySpark sales data warehouse: ingest delimited files, then model, enrich and export the data."""

__version__ = "0.1.0"
