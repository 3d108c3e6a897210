"""Collinear chaining and alignment of the matches between two texts, inside one task."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Taken off an identity, so that rounding does not reject a stretch that just reaches it.
_EPSILON = 1e-9


class Match(NamedTuple):
    """``size`` equal words, from word ``x`` of a text and word ``y`` of its source."""

    x: int
    y: int
    size: int

    @property
    def x_end(self) -> int:
        return self.x + self.size

    @property
    def y_end(self) -> int:
        return self.y + self.size

    def gap_to(self, later: Match) -> int:
        """The fewest edits that lead from the end of this match to a later one."""
        return max(later.x - self.x_end, later.y - self.y_end)


class Passage(NamedTuple):
    """Aligned word ranges, and the share of the alignment's columns that are equal words."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class FenwickMax:
    """The best ``(score, item)`` among the first slots of a row, in logarithmic time."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, n_slots: int) -> None:
        self._best = [self.NOTHING] * (n_slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        """Put an entry in a slot, counted from 0."""
        node = slot + 1
        while node < len(self._best):
            self._best[node] = max(self._best[node], entry)
            node += node & -node

    def best(self, n_slots: int) -> tuple[float, int]:
        """The best entry in the first ``n_slots`` slots."""
        found = self.NOTHING
        while n_slots:
            found = max(found, self._best[n_slots])
            n_slots &= n_slots - 1
        return found


def find_best_chains(
    matches: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Split matches, sorted by ``x``, into chains that rise in both texts, the best one first.

    A chain scores its matched words, less ``gap_cost`` per word that it skips in either text.
    That cost is a sum of one term per match, so a sweep along ``x`` finds each match's best
    predecessor as a prefix maximum over ``y``.
    """
    y_ends = sorted({match.y_end for match in matches})
    waiting = sorted(range(len(matches)), key=lambda i: -matches[i].x_end)
    passed = FenwickMax(len(y_ends))
    scores, previous = [], []
    for match in matches:
        while matches[waiting[-1]].x_end <= match.x:
            done = matches[i := waiting.pop()]
            value = scores[i] + gap_cost * (done.x_end + done.y_end)
            passed.offer(bisect.bisect_left(y_ends, done.y_end), (value, i))
        value, i = passed.best(bisect.bisect_right(y_ends, match.y))
        gain = value - gap_cost * (match.x + match.y)
        scores.append(match.size + max(gain, 0))
        previous.append(i if gain > 0 else None)

    unused = set(range(len(matches)))
    for i in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(matches[i])
            i = previous[i]
        if chain:
            yield chain[::-1]


def drop_shifted_matches(
    chains: Iterator[list[Match]], text: Sequence[int], min_words: int
) -> Iterator[list[Match]]:
    """Two periodic runs match at every shift. Of the lone, short matches there, keep the best."""
    kept: dict[int, list[Match]] = {}
    for chain in chains:
        x, y, size = chain[0]
        if len(chain) == 1 and size < min_words:
            # The latest rivals are the nearest shifts, and so the likeliest to overlap.
            rivals = reversed(kept.get(text[x], ()))
            if any(
                -n < at - x < size and -n < source_at - y < size
                for at, source_at, n in rivals
            ):
                continue
        for match in chain:
            kept.setdefault(text[match.x], []).append(match)
        yield chain


def split_at_gaps(chain: Sequence[Match], max_gap: int) -> Iterator[Sequence[Match]]:
    """The parts of a chain between its gaps of more than ``max_gap`` words."""
    wide = (i for i in range(1, len(chain)) if chain[i - 1].gap_to(chain[i]) > max_gap)
    return (
        chain[first:end] for first, end in itertools.pairwise([0, *wide, len(chain)])
    )


def align(
    text: Sequence[int], source: Sequence[int], chain: Sequence[Match]
) -> list[Match]:
    """Complete a chain to an alignment, by matching what lies before, between and after it."""
    aligned, x, y = [], 0, 0
    for match in [*chain, Match(len(text), len(source), 0)]:
        between = longest_common_subsequence(text[x : match.x], source[y : match.y])
        aligned += [*(Match(x + m.x, y + m.y, m.size) for m in between), match]
        x, y = match.x_end, match.y_end
    return [match for match in aligned if match.size]


def longest_common_subsequence(a: Sequence[int], b: Sequence[int]) -> list[Match]:
    """A longest common subsequence that keeps the common beginning and the common end whole."""
    if set(a).isdisjoint(b):
        return []
    shortest = min(len(a), len(b))
    head = next((i for i in range(shortest) if a[i] != b[i]), shortest)
    tail = next((i for i in range(shortest - head) if a[~i] != b[~i]), shortest - head)
    x, y = len(a) - tail, len(b) - tail

    # Each row of the usual table is one integer, with a 0 bit where the length grows along b.
    places: dict[int, int] = {}
    for j in range(head, y):
        places[b[j]] = places.get(b[j], 0) | 1 << j
    rows = [(1 << y) - 1]
    for word in a[head:x]:
        usable = rows[-1] & places.get(word, 0)
        rows.append((rows[-1] + usable) | (rows[-1] - usable))

    found = [Match(x, y, tail)]
    while x > head and y > head:
        if a[x - 1] == b[y - 1]:
            x, y = x - 1, y - 1
            found.append(Match(x, y, 1))
        elif rows[x - head] >> (y - 1) & 1:
            y -= 1
        else:
            x -= 1
    return [match for match in [Match(0, 0, head), *reversed(found)] if match.size]


def find_similar_passages(
    aligned: Sequence[Match], min_identity: float
) -> Iterator[Passage]:
    """The maximal stretches of an alignment that reach ``min_identity``.

    An equal word scores 1, and an edit costs so much that a stretch breaks even at that identity.
    The maximal scoring stretches come from the stack method of Ruzzo and Tompa (1999).
    """
    penalty = min_identity / (1 - min_identity)
    edits = [0, *(a.gap_to(b) for a, b in itertools.pairwise(aligned))]
    # First and last match, the total before and after, and the latest stretch that starts lower.
    stretches: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for last, (match, n_edits) in enumerate(zip(aligned, edits)):
        first, before = last, total - penalty * n_edits
        total = before + match.size
        while True:
            lower = len(stretches) - 1
            while lower >= 0 and stretches[lower][2] >= before:
                lower = stretches[lower][4]
            if lower < 0 or stretches[lower][3] >= total:
                break
            first, _, before, _, _ = stretches[lower]
            del stretches[lower:]
        stretches.append((first, last, before, total, lower))

    for first, last, *_ in stretches:
        equal = sum(match.size for match in aligned[first : last + 1])
        identity = equal / (equal + sum(edits[first + 1 : last + 1]))
        start, end = aligned[first], aligned[last]
        yield Passage(start.x, end.x_end, start.y, end.y_end, identity)


def edit_cost(min_identity: float) -> float:
    """The equal words that pay for an edit, a trace less so that just ``min_identity`` passes."""
    return (min_identity - _EPSILON) / (1 - min_identity + _EPSILON)


def find_chain_passages(
    text: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
    end_words: int,
) -> list[Passage]:
    """The passages on a chain, whose alignment is widened for as long as one nears its edge."""
    margin = min_words
    while True:
        x, y = max(chain[0].x - margin, 0), max(chain[0].y - margin, 0)
        x_end = chain[-1].x_end + margin
        y_end = chain[-1].y_end + margin
        inside = [Match(m.x - x, m.y - y, m.size) for m in chain]
        runs: list[Match] = []
        for match in align(text[x:x_end], source[y:y_end], inside):
            if runs and (runs[-1].x_end, runs[-1].y_end) == (x + match.x, y + match.y):
                runs[-1] = Match(runs[-1].x, runs[-1].y, runs[-1].size + match.size)
            else:
                runs.append(Match(x + match.x, y + match.y, match.size))
        found = list(_find_long_passages(runs, min_words, min_identity, end_words))
        if all(
            max(chain[0].x - p.start, p.end - chain[-1].x_end) <= margin // 2
            for p in found
        ):
            return found
        margin *= 2


def _find_long_passages(
    runs: Sequence[Match], min_words: int, min_identity: float, end_words: int
) -> Iterator[Passage]:
    """The maximal stretches of ``min_words`` words, and between them those that edits split up.

    The latter reach ``min_identity`` as a whole. They begin and end with ``end_words`` equal words,
    so that a word which is equal by chance makes no passage of a shorter repeat.
    """

    def is_long(p: Passage) -> bool:
        return min(p.end - p.start, p.source_end - p.source_start) >= min_words

    maximal = list(
        filter(is_long, find_similar_passages(runs, min_identity - _EPSILON))
    )
    yield from maximal
    equal = [0, *itertools.accumulate(run.size for run in runs)]
    edits = [0, *itertools.accumulate(a.gap_to(b) for a, b in itertools.pairwise(runs))]
    borders = [side for passage in maximal for side in passage[:2]]
    solid = (i for i, run in enumerate(runs) if run.size >= end_words)
    for region, members in itertools.groupby(
        solid, lambda i: bisect.bisect(borders, runs[i].x)
    ):
        between = [] if region % 2 else list(members)
        reached = 0
        for place, i in enumerate(between):
            for last in range(len(between) - 1, max(place, reached), -1):
                j = between[last]
                n_equal = equal[j + 1] - equal[i]
                identity = n_equal / (n_equal + edits[j] - edits[i])
                passage = Passage(
                    runs[i].x, runs[j].x_end, runs[i].y, runs[j].y_end, identity
                )
                if identity >= min_identity and is_long(passage):
                    yield passage
                    reached = last
                    break
