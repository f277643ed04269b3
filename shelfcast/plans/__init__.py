"""Predefined queries over an export. Each takes ``(spark, export_dir)`` and returns a DataFrame.

Queries that run a job use a temporary warehouse layered over the export and read their results
back from it; the export is never modified. Each module has a companion ``*_sql`` module with
equivalent DuckDB queries for results that SQL can express. The tests compare the two.
"""
