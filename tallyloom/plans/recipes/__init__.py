"""Short example jobs on the same tables, one for each construct commonly used in relational database scripts.

Use them as templates when migrating such a script to Spark: each preserves SQL semantics for nulls, ties and
rounding, and handles skewed keys. Each function is followed by the equivalent DuckDB SQL query as a module-level
constant.
"""
