"""CSV I/O in the dialect of database exports: a header, commas, doubled quotes and an unquoted null token."""

from itertools import starmap

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schema import Columns, to_ddl, quoted

_ISO_DATE = r"^[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}\z"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser then drops next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, null_token: str = "null") -> None:
    """Write ``df`` as CSV to a new directory, one file per partition."""
    df.write.options(**_CSV_OPTIONS, nullValue=null_token, lineSep="\n").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    null_token: str = "null",
    line_end: str = "\n",
) -> DataFrame:
    """Read a CSV export. A header mismatch, a wrong field count or a value invalid for its type fails the job.

    Quoted fields may contain line breaks, so files are not splittable: supply a large export as multiple files.
    ``line_end`` is explicit because auto-detection also rewrites the line breaks inside quoted fields.
    """
    options = {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": line_end,
    }
    raw_df = (
        spark.read.options(**_CSV_OPTIONS, **options)
        .schema(to_ddl(dict.fromkeys(columns, "string")))
        .csv(path)
    )
    return spark.sql(
        f"SELECT {', '.join(starmap(_cast_field_sql, columns.items()))} FROM {{fields}}",
        args={"null_token": null_token, "iso_date": _ISO_DATE},
        fields=raw_df,
    )


def _cast_field_sql(name: str, sql_type: str) -> str:
    """Build SQL that strictly casts a string field to ``sql_type``.

    Spark's reader treats every empty field as null, so fields are read as strings and cast here.
    """
    text = f"coalesce({quoted(name)}, '')"
    value = f"try_cast({text} AS {sql_type})"
    if sql_type == "date":
        value = f"IF({text} RLIKE :iso_date, {value}, NULL)"
    elif sql_type.startswith("decimal"):
        # The cast rounds to the target scale, so compare significant digits to detect precision loss.
        value = f"IF({_significant_digits_sql(text)} = {_significant_digits_sql(f'string({value})')}, {value}, NULL)"
    error_expr = (
        f"raise_error(concat('a CSV field is no {sql_type}: \"', {text}, '\"'))"
    )
    return f"IF({text} = :null_token, NULL, coalesce({value}, {error_expr})) AS {quoted(name)}"


def _significant_digits_sql(number: str) -> str:
    return f"trim(BOTH '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
