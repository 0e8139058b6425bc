"""Batch jobs that operate on a store. Each takes a SparkSession and the store's root path, and is safe to rerun."""
