"""Names, literals and window clauses, spelled so that they are safe inside a formula."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def quoted(name: str) -> str:
    """A column name."""
    return "`" + name.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Column names, ready for ``selectExpr``."""
    return [quoted(name) for name in columns]


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """A literal of exactly this double. A bare ``0.2`` would be read as a decimal."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def over(by: Sequence[str], order: str = "") -> str:
    """The window clause for each group of ``by``, optionally in an order."""
    partition = f"PARTITION BY {', '.join(names(by))}" if by else ""
    return f"OVER ({partition} ORDER BY {order})" if order else f"OVER ({partition})"
