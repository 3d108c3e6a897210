"""Single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import itertools
import re
import string
from collections import Counter

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def find_connected_components(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and return each text's component ID (smallest member ID) and degree."""
    words = {i: split(lower(text)) for i, text in texts.items()}
    shingles = {
        i: set(windows(tokens, min(len(tokens), 5)))
        for i, tokens in words.items()
        if tokens
    }
    components, degrees = {i: {i} for i in texts}, Counter()
    for a, b in itertools.combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if 5 * n_shared >= 4 * (len(shingles[a]) + len(shingles[b]) - n_shared):
            degrees.update((a, b))
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return {i: (min(components[i]), degrees[i]) for i in texts}


def contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[str]]:
    """Return the word count, contaminated word positions and matching benchmark item IDs."""
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        width = min(len(alphanumeric_words(item_text)), 10)
        item_ngrams = (
            set(windows(alphanumeric_words(item_text), width)) if width else set()
        )
        for start, ngram in enumerate(windows(words, width)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngram_counts = Counter(windows(words, 5))
    repeated = {
        i + k
        for i, ngram in enumerate(windows(words, 5))
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_secrets_by_pattern(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each assigned credential, access key and long hex string."""
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", f"(?ai){assignment_regex}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, regex, group, min_length in patterns
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def segmentations(word: bytes, vocab: set[bytes]) -> list[list[bytes]]:
    """Return every segmentation of a word into vocabulary tokens."""
    if not word:
        return [[]]
    prefixes = (word[:n] for n in range(1, len(word) + 1) if word[:n] in vocab)
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :], vocab)
    ]


def match_url_rule(url: str | None, rules: tuple[tuple[str, str, str], ...]) -> tuple:
    """Return the host, the path, and the name and verdict of the longest matching rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{lower(host)}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        lower(host),
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
