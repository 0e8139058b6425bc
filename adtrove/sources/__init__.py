"""Data sources and sinks: Parquet exports, store tables, file trees and SQL databases."""
