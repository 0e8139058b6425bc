"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

A query that wraps a job runs it on a working copy in the shared folder and returns the stored output,
so the input is never modified. Each module has a companion `_sql` module with equivalent DuckDB queries
for the results that SQL can express; the tests compare the two.
"""
