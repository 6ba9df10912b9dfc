"""Readers and writers: Parquet, CSV, the two feeds, catalog and database tables, and SQL scripts."""
