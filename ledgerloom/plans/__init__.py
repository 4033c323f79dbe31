"""Runnable jobs.  Each job function takes ``(spark, tables_dir)`` and returns a DataFrame."""
