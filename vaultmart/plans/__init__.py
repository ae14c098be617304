"""Warehouse builds and the runnable jobs, each a function of (spark, data_dir)."""
