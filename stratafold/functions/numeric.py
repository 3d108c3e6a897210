"""Arithmetic that handles NaN, infinity and zero divisors, and stays exact on very large counts."""

from __future__ import annotations


def is_finite(value: str) -> str:
    """Return a predicate that is false for NaN and infinities. Spark orders NaN above infinity."""
    return f"abs({value}) < double('inf')"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def ceil_div(numerator: str, denominator: str) -> str:
    """Divide integers, rounding up. Requires ``numerator > -denominator``."""
    return f"((({numerator}) + ({denominator}) - 1) DIV ({denominator}))"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Round a ratio of counts half up without floating-point error; null on division by zero."""
    scaled = f"CAST({numerator} AS DECIMAL(20, 0)) * {2 * 10**digits} + ({denominator})"
    return f"((({scaled}) DIV nullif(2 * ({denominator}), 0)) / {10**digits})"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Return a sort key that orders fractions between 0 and 1 exactly; 0/0 sorts as 0.

    Doubles cannot distinguish such fractions once the counts exceed 10^8. The key holds the first
    36 decimal places as two integers, which is enough for denominators up to 10^18.
    """
    scale = f"{10**18}BD"
    divisor = f"greatest({denominator}, 1)"
    scaled = f"(CAST({numerator} AS DECIMAL(19, 0)) * {scale})"
    return (
        f"array({scaled} DIV {divisor}, ({scaled} % {divisor}) * {scale} DIV {divisor})"
    )
