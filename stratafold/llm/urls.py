"""URL parsing, rule matching and lexical feature extraction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratafold.llm.expressions import count_chars, let, lower_ascii

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, got {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def parse_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host``, ``path`` and ``query``.

    All fields are empty if the URL is null or has no ``://``. The host runs from the first ``://``
    to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. Nothing is decoded, so parsing
    never fails.
    """
    host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, i) for i in (1, 2, 3)
    )
    return F.struct(
        lower_ascii(host).alias("host"), path.alias("path"), query.alias("query")
    )


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or nulls. Block rules win ties."""
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(host_matches & path.startswith(rule.path), result)
    return case_expr


def affixes(host: Column, path: Column) -> dict[str, Column]:
    """Extract the top-level domain, file extension and first directory. Each is empty if absent."""
    return {
        "domain": F.regexp_extract(host, r"\.([a-z][a-z0-9-]{1,23})\.?(:[0-9]*)?\z", 1),
        "extension": F.lower(
            F.regexp_extract(path, r"\.([A-Za-z][A-Za-z0-9]{0,4})\z", 1)
        ),
        "section": F.lower(F.regexp_extract(path, "^/([A-Za-z_-]{1,12})/", 1)),
    }


def lexical_features(
    url: Column, host: Column, path: Column, query: Column
) -> dict[str, Column]:
    """Return the lexical feature columns of a URL. All are 0 for a null or empty URL."""
    url = F.coalesce(url, F.lit(""))

    def digit_ratio(text: Column) -> Column:
        return count_chars(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": count_chars(host, "[-]"),
        "n_parameters": F.regexp_count(query, F.lit("[^&]+")),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""

    def compute_entropy(value: Column) -> Column:
        def entropy_term(char: Column) -> Column:
            probability = 1 - F.length(F.replace(value, char)) / F.length(value)
            return let(probability, lambda p: -p * F.log2(p))

        chars = F.array_remove(F.array_distinct(F.split(value, "")), "")
        return F.aggregate(
            chars, F.lit(0.0), lambda acc, char: acc + entropy_term(char)
        )

    return let(text, compute_entropy)
