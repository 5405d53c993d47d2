"""Exact monetary arithmetic. Arguments and return values are SQL expressions of integer or decimal type."""


def rounded_ratio(numerator: str, denominator: str, precision: int) -> str:
    """Return the quotient as ``decimal(precision,2)``, rounded half away from zero, or null on division by zero.

    Spark's ``/`` and ``avg`` round to a few decimal places first, which can push a value just below the midpoint over
    it. Truncating the quotient to three decimal places avoids this double rounding.
    """
    thousandths = (
        f"(({numerator}) * 1000BD div IF({denominator} = 0, NULL, {denominator}))"
    )
    return f"CAST({thousandths} * 0.001BD AS decimal({precision},2))"


def rounded_mean(column: str, precision: int) -> str:
    """Return an aggregate expression for the exact mean of the non-null values, rounded like :func:`rounded_ratio`."""
    return rounded_ratio(f"sum({column})", f"count({column})", precision)


def change_by_percent(amount: str, percent: str) -> str:
    """Adjust an integer ``amount`` by an integer ``percent``, rounding half away from zero to a ``bigint``."""
    factor = f"(100L + {percent})"
    # Scale the hundreds and the remainder separately so the product overflows only if the result itself does.
    scaled_remainder = f"{amount} % 100 * {factor}"
    return f"({amount} div 100 * {factor} + ({scaled_remainder} + IF({scaled_remainder} < 0, -50, 50)) div 100)"
