"""Built-in queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
files also accept an ``output_dir``, which defaults to the scratch directory.

A module's ``*_sql`` counterpart holds the equivalent DuckDB SQL, used as a reference in tests.
"""
