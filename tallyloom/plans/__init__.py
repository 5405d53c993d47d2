"""Jobs and reports for each business domain, composed from the operators.

In each package, ``queries`` contains functions that take ``(spark, data_dir)`` and run a job on a directory of input
tables. ``sql`` contains the equivalent DuckDB queries, which the tests use as a reference.
"""
