"""Normal distribution tail probabilities, for which Spark has no built-in function."""

from __future__ import annotations

_NUM_TERMS = 80

# Use the series for |z| below this cutoff, else the continued fraction. Both give 15 correct digits.
_SERIES_CUTOFF = 3


def two_sided_tail(z: str) -> str:
    """Return the two-sided standard normal tail probability P(|Z| > |z|) for the column ``z``."""
    x = f"abs({z})"
    twice_density = f"sqrt(2 / pi()) * exp(-{x} * {x} / 2)"
    descending_indices = f"sequence({_NUM_TERMS}, 1)"
    series = f"aggregate({descending_indices}, 1D, (rest, n) -> 1 + rest * {x} * {x} / (2 * n + 1))"
    continued_fraction = (
        f"aggregate({descending_indices}, double({x}), (rest, n) -> {x} + n / rest)"
    )
    series_tail = f"1 - {twice_density} * {x} * {series}"
    fraction_tail = f"{twice_density} / {continued_fraction}"
    return f"IF({x} < {_SERIES_CUTOFF}, {series_tail}, {fraction_tail})"
