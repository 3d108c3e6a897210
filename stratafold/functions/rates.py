"""Binary classification metrics from the confusion count columns ``tp``, ``tn``, ``fp`` and ``fn``.

A ratio with a zero denominator evaluates to 0.
"""

from __future__ import annotations

from collections.abc import Iterable

from stratafold.functions.numeric import safe_divide

_RECALL = safe_divide("tp", "tp + fn")
_SPECIFICITY = safe_divide("tn", "tn + fp")

# Use doubles, because the product of the four marginals overflows 64 bits at about 100,000 rows.
_MCC = safe_divide(
    "double(tp) * tn - double(fp) * fn",
    "sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))",
)

RATE_EXPRS = {
    "accuracy": safe_divide("tp + tn", "tp + tn + fp + fn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": _RECALL,
    "specificity": _SPECIFICITY,
    "f1": safe_divide("2 * tp", "2 * tp + fp + fn"),
    "balanced_acc": f"({_RECALL} + {_SPECIFICITY}) / 2",
    "mcc": f"greatest(-1D, least(1D, {_MCC}))",
}


def rate_columns(metric_names: Iterable[str] = tuple(RATE_EXPRS)) -> list[str]:
    """Return the requested metrics as aliased expressions for ``selectExpr``."""
    return [f"{RATE_EXPRS[name]} AS {name}" for name in metric_names]
