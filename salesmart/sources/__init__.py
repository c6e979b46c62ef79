"""Data sources and sinks: files, the warehouse directory, catalogs and databases."""
