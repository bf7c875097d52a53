"""Exact fixed-point results.

Report values are exact quotients cut (not rounded) toward zero to two places.
A decimal cast would round and a double would drift, so the quotient is formed
in integer hundredths with decimal(38,0) arithmetic: ``q = a - a % b`` is
divisible by ``b``, which makes the division exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def exact_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero, as decimal(38,0)."""
    a = numerator.cast(WIDE)
    b = denominator.cast(WIDE)
    return ((a - a % b) / b).cast(WIDE)


def cut2(numerator: Column, denominator: Column | int) -> Column:
    """``numerator / denominator`` truncated toward zero to two places, decimal(18,2)."""
    if not isinstance(denominator, Column):
        denominator = F.lit(denominator)
    hundredths = exact_div(numerator.cast(WIDE) * 100, denominator)
    return (hundredths / 100).cast("decimal(18,2)")


def truncated_int(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` truncated toward zero, as bigint."""
    return exact_div(numerator, denominator).cast("bigint")


def cut2_sql(numerator: str, denominator: str) -> str:
    """SQL text of :func:`cut2` for SQL operands (column names or expressions)."""
    a = f"(CAST({numerator} AS {WIDE}) * 100)"
    b = f"CAST({denominator} AS {WIDE})"
    return f"CAST(CAST(({a} - {a} % {b}) / {b} AS {WIDE}) / 100 AS DECIMAL(18,2))"


def truncated_int_sql(numerator: str, denominator: str) -> str:
    """SQL text of :func:`truncated_int`."""
    a = f"CAST({numerator} AS {WIDE})"
    b = f"CAST({denominator} AS {WIDE})"
    return f"CAST(({a} - {a} % {b}) / {b} AS BIGINT)"
