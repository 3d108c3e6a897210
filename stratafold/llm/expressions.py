"""Native Spark column expressions for operators that avoid Python UDFs."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def before(values: Column, index: Column) -> Column:
    """Return the element preceding ``index`` in an integer array, or 0 for the first index."""
    return F.coalesce(F.get(values, index - 1), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_chars(text: Column, char_class: str) -> Column:
    """Count the code points in ``text`` that match a character class such as ``[0-9]``."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def doubles(values: Sequence[float]) -> Column:
    """Build a constant array of doubles, sent to Spark as one literal regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of integers with an associative ``combine``, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, _SCAN_BLOCK),
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
