"""Queries and jobs over a warehouse folder, each taking (spark, base_dir)."""
