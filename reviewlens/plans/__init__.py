"""Runnable jobs: one ``(spark, tables_dir)`` job per query, and the end-to-end mart pipeline."""
