"""Build typed DataFrames from literal values without starting a Python worker."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schema import Columns, quoted


def empty_table_sql(columns: Columns) -> str:
    """Return SQL for an empty relation with the given schema, which the optimizer prunes from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in columns.items()
    )
    return f"SELECT {null_columns} WHERE false"


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence[Any]], columns: Columns
) -> DataFrame:
    """Create a small DataFrame from literal rows, casting each value to its column's type (e.g. number to string)."""
    if not rows:
        return spark.sql(empty_table_sql(columns))
    if any(len(row) != len(columns) for row in rows):
        raise ValueError(f"every row needs {len(columns)} values: {', '.join(columns)}")
    params = {
        f"v{r}_{c}": value for r, row in enumerate(rows) for c, value in enumerate(row)
    }
    typed_rows = ", ".join(
        "("
        + ", ".join(
            f"CAST(:v{r}_{c} AS {sql_type})"
            for c, sql_type in enumerate(columns.values())
        )
        + ")"
        for r in range(len(rows))
    )
    return spark.sql(
        f"SELECT * FROM VALUES {typed_rows} AS literal_rows({', '.join(map(quoted, columns))})",
        params,
    )
