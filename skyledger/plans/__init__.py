"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use a new scratch directory and return the data read back from it. Each module
has a matching `<module>_sql` with equivalent DuckDB SQL, which the tests use as a reference.
"""
