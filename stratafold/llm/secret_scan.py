"""Detect and mask secrets using known patterns and a string randomness model.

Only row-level built-in functions are used, so a scan is one pass with no shuffle or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratafold.llm.expressions import before, let, prefix_scan
from stratafold.llm.frames import PassthroughColumns, with_struct_fields
from stratafold.llm.markov import RandomnessModel

# The kind assigned to secrets detected only by the Markov model.
RANDOM_KIND = "random"

_SECRETS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex with one capture group, which ends the match and needs ``min_length`` characters."""

    kind: str
    regex: str
    min_length: int = 1


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]{16,})"),
    SecretPattern("hex", "([0-9a-f]{24,})"),
)


@dataclass(frozen=True)
class SecretScanner:
    """Detects matches of ``patterns`` and strings that ``model`` classifies as random.

    A random string needs at least ``min_length`` characters from the key alphabet and a
    log-likelihood ratio of at least ``min_log_ratio``. Separator lines and placeholders such as
    ``xxxx`` fit neither Markov chain, so ``min_distinct`` distinct characters are also required.

    A pattern's span covers only its capture group, so masking leaves the name before a value
    readable. With ``whole_matches``, the span covers the full match.
    """

    model: RandomnessModel
    patterns: tuple[SecretPattern, ...] = PATTERNS
    min_length: int = 20
    min_log_ratio: float = 12.0
    min_distinct: int = 6
    whole_matches: bool = False

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``secrets``, an array of (``kind``, ``start``, ``end``) that is empty for null text.

        Offsets are zero-based, end-exclusive and measured in code points. The array is sorted by
        start offset, then by pattern order. Matches of different patterns may overlap; a random
        string is reported only if no single match fully contains it.
        """
        return with_struct_fields(
            docs, F.struct(self._secrets(F.col("text")).alias("secrets"))
        )

    def mask(self, docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``, merging overlapping secrets.

        All rows are returned. Null texts and texts without secrets are unchanged.
        """
        passthrough = PassthroughColumns(docs)
        text, secrets = F.col("text"), F.col("secrets")
        masked = F.when(
            F.size(secrets) > 0, _mask_secrets(text, secrets, placeholder)
        ).otherwise(text)
        rows = with_struct_fields(
            self.scan(passthrough.rows), F.struct(masked.alias("text"))
        )
        return passthrough.restored(rows)

    def _secrets(self, text: Column) -> Column:
        key_char = "[A-Za-z0-9+/_-]"
        key_regex = f"(?<!{key_char})({key_char}{{{self.min_length},}}={{0,2}})"

        def is_random(token: Column) -> Column:
            log_ratio = self.model.log_likelihood_ratio(F.rtrim(token, F.lit("=")))
            n_distinct = F.size(F.array_distinct(F.split(token, "")))
            return (log_ratio >= self.min_log_ratio) & (n_distinct >= self.min_distinct)

        def find_matches(rank: int, pattern: SecretPattern) -> Column:
            def has_min_length(group: Column) -> Column:
                return F.length(group) >= pattern.min_length

            return _locate_matches(
                text,
                pattern.regex,
                pattern.kind,
                rank,
                has_min_length,
                self.whole_matches,
            )

        def drop_contained_spans(spans: Column) -> Column:
            def should_keep(secret: Column, prev_max_end: Column) -> Column:
                return (secret["kind"] != RANDOM_KIND) | (secret["end"] > prev_max_end)

            return let(
                _running_max_end(spans),
                lambda max_ends: F.filter(
                    spans, lambda s, i: should_keep(s, before(max_ends, i))
                ),
            )

        pattern_spans = (
            find_matches(rank, pattern) for rank, pattern in enumerate(self.patterns)
        )
        random_spans = _locate_matches(
            text, key_regex, RANDOM_KIND, len(self.patterns), is_random
        )
        return F.transform(
            let(
                F.sort_array(F.concat(*pattern_spans, random_spans)),
                drop_contained_spans,
            ),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )


def _locate_matches(
    text: Column,
    regex: str,
    kind: str,
    rank: int,
    predicate: Callable[[Column], Column],
    whole_matches: bool = False,
) -> Column:
    """Return the spans of capture groups that satisfy ``predicate``, or of their ``whole_matches``.

    Spark does not return the offsets of all matches. The matches and the gaps between them make up
    the text, so the cumulative sum of their lengths gives each match's end offset.
    """

    def compute_spans(groups: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(regex), 0)
        gaps = F.slice(F.split(text, regex), 1, F.size(groups))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(deltas, lambda a, b: a + b)

        def build_span(size: Column, end: Column) -> Column:
            return F.when(
                size.isNotNull(), F.struct(end - size, F.lit(rank), end, F.lit(kind))
            )

        targets = matches if whole_matches else groups
        sizes = F.zip_with(
            groups, targets, lambda group, s: F.when(predicate(group), F.length(s))
        )
        spans = F.array_compact(F.zip_with(sizes, ends, build_span))
        return F.when(F.exists(groups, predicate), spans.cast(_SECRETS_TYPE))

    match_spans = let(F.regexp_extract_all(text, F.lit(regex), 1), compute_spans)
    return F.coalesce(match_spans, F.lit([]).cast(_SECRETS_TYPE))


def _running_max_end(secrets: Column) -> Column:
    """Return the running maximum of the end offsets in a sorted array of secrets."""
    return prefix_scan(secrets["end"], lambda a, b: F.greatest(a, b))


def _mask_secrets(text: Column, secrets: Column, placeholder: str) -> Column:
    """Replace secrets with ``placeholder``, slicing in UTF-32 for constant-time offset lookup."""

    def replace_spans(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips a leading BOM, so prepend one to preserve any in the text itself.
            with_bom = F.concat(
                F.lit(b"\0\0\xfe\xff"), encoded.substr(4 * start + 1, 4 * (end - start))
            )
            return F.decode(with_bom, "UTF-32")

        def mask_segment(secret: Column, i: Column) -> Column:
            prev_end = before(max_ends, i)
            starts_group = (i == 0) | (secret["start"] > prev_end)
            return F.when(
                starts_group,
                F.concat(slice_text(prev_end, secret["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(secrets, mask_segment), ""), suffix)

    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        utf32,
        lambda buf: let(
            _running_max_end(secrets), lambda ends: replace_spans(buf, ends)
        ),
    )
