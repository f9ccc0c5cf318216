"""Runnable jobs and table-level entry points, each taking ``(spark, data_dir)``."""
