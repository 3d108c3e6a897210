"""Student's t critical values, for confidence intervals over a small number of folds."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

from stratafold.functions.syntax import double

# Above this many degrees of freedom, the series expansion is accurate to ten decimal places.
_TABLE_SIZE = 120


def t_critical(dof: str, confidence: float = 0.95) -> str:
    """Return the two-sided critical value for a degrees-of-freedom column; null if ``dof < 1``."""
    lookup_table = ", ".join(double(value) for value in _critical_values(confidence))
    series = " + ".join(
        f"{double(term)} / pow({dof}, {power})"
        for power, term in enumerate(_series_terms(confidence))
    )
    return (
        f"CASE WHEN {dof} > {_TABLE_SIZE} THEN {series} "
        f"ELSE get(array({lookup_table}), CAST({dof} AS INT) - 1) END"
    )


def _series_terms(confidence: float) -> list[float]:
    """Return the coefficients of Fisher's expansion in 1/dof (Abramowitz and Stegun, 26.7.5)."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _critical_values(confidence: float) -> list[float]:
    values = []
    for dof in range(1, _TABLE_SIZE + 1):
        low, high = 0.0, math.pi / 2
        for _ in range(55):
            angle = (low + high) / 2
            low, high = (
                (angle, high)
                if _coverage_probability(angle, dof) < confidence
                else (low, angle)
            )
        values.append(math.sqrt(dof) * math.tan(high))
    return values


def _coverage_probability(angle: float, dof: int) -> float:
    """Return P(|T| < sqrt(dof) * tan(angle)) (Abramowitz and Stegun, 26.7.3 and 26.7.4)."""
    parity = dof % 2
    cosine = math.cos(angle)
    total, term = 0.0, cosine**parity
    for power in range(parity, dof - 1, 2):
        total += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return (angle + total) * 2 / math.pi if parity else total
