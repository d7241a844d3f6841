"""Whole jobs and named queries. Each query function takes ``(spark, tables_dir)``, reads
the raw tables it needs from ``tables_dir`` and returns a DataFrame."""
