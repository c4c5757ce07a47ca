"""Runnable jobs.

Each job takes a SparkSession and the input table directory and returns its result as a DataFrame. Jobs that publish
tables or models also take ``output_dir`` and write to its subdirectories; if it is omitted, they write to the scratch
directory, which exists for the lifetime of the application.

Each module has a matching ``<module>_sql.py`` with DuckDB reference queries for the exact results. The tests compare
the two.
"""
