"""DuckDB SQL fragments shared by the ``sql`` modules of several business domains."""


def exact_quotient_sql(numerator: str, denominator: str, precision: int) -> str:
    """Build SQL for a quotient rounded to two decimal places, half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    num, denom = (
        f"(({value})::DECIMAL(38, 12) * 1000000000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    cents = f"sign({num}) * sign({denom}) * ((abs({num}) * 200 + abs({denom})) // nullif(abs({denom}) * 2, 0))"
    return f"(({cents})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def strict_timestamp_sql(text: str, fmt: str) -> str:
    """Build SQL that parses ``text`` as a timestamp, yielding null unless the value round-trips through ``fmt``."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed} END"
