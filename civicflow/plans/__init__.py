"""Runnable jobs taking (spark, tables_dir): load the tables a job needs, run it, write side tables."""
