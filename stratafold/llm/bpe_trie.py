"""Batch byte-pair encoding of words using a depth-first trie traversal.

Dropping the last token of an encoding leaves the encoding of the remaining prefix. The only state
a word needs is therefore the last token of each prefix, and words with a common prefix share that
state. Among the tokens that are suffixes of a prefix, exactly one is compatible with the preceding
token, meaning no merge would cross their boundary (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Maximum size of the token pair compatibility cache, which is cleared when full.
_MAX_CACHED_PAIRS = 300_000

# Sentinel for a byte string that is a prefix of a token but not a token itself.
_TOKEN_PREFIX_MARKER = -1


class MergeTable:
    """A vocabulary mapping byte strings to token ids, with its merge rules in rank order."""

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[Sequence[bytes]]
    ) -> None:
        self._size = size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[int, int] = {}
        self._rank = [-1] * size
        self._left = [0] * size
        self._right = [0] * size
        self._judged: dict[int, bool] = {}

        # A token is reachable only if its own text encodes to that token.
        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if first in tokens and second in tokens and self._stay_apart(left, right):
                tokens[first + second] = token
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                self._rank_of_pair[left * size + right] = rank
        for rank, parts in enumerate(merges):
            if any(self._rank[vocabulary[part]] > rank for part in parts):
                raise ValueError(
                    f"merge {rank} uses a token that only a later merge makes"
                )
        self._tokens = {
            text[:n]: _TOKEN_PREFIX_MARKER
            for text in tokens
            for n in range(1, len(text))
        }
        self._tokens.update(tokens)

    def encode_all(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Yield each distinct word with its token ids. Every input byte must be in the vocabulary.

        Iterating over sorted words is equivalent to a depth-first traversal of their trie. For each
        word, backtrack to the prefix it shares with the previous one and encode the remaining bytes.
        """
        get_token = self._tokens.get
        pair_cache = self._judged
        size = self._size
        # Each node on the path stores its last token, that token's start offset, and the start
        # offset of the longest suffix that is still a prefix of some token.
        path, prev_word = [(0, 0, 0)], b""
        for word in sorted(set(words)):
            depth = 0
            for byte, prev_byte in zip(word, prev_word):
                if byte != prev_byte:
                    break
                depth += 1
            del path[depth + 1 :]

            suffix_start = path[depth][2]
            for end in range(depth + 1, len(word) + 1):
                while (token := get_token(word[suffix_start:end])) is None:
                    suffix_start += 1
                    if suffix_start == end:
                        raise ValueError(
                            f"the vocabulary has no token for byte {word[end - 1]}"
                        )
                start = suffix_start
                while True:
                    if token >= 0:
                        is_valid = start == 0 or pair_cache.get(
                            pair := path[start][0] * size + token
                        )
                        if is_valid or (is_valid is None and self._judge(pair)):
                            break
                    start += 1
                    token = get_token(word[start:end], _TOKEN_PREFIX_MARKER)
                path.append((token, start, suffix_start))

            ids, end, prev_word = [], len(word), word
            while end:
                token, end, _ = path[end]
                ids.append(token)
            yield word, ids[::-1]

    def _judge(self, pair: int) -> bool:
        if len(self._judged) >= _MAX_CACHED_PAIRS:
            self._judged.clear()
        self._judged[pair] = self._stay_apart(*divmod(pair, self._size))
        return self._judged[pair]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge would cross the boundary between two adjacent tokens.

        Undo their merges in reverse rank order, checking if a cross-boundary merge applies first.
        """
        rank_limit, rank = math.inf, self._rank
        while self._rank_of_pair.get(left * self._size + right, math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self._right[left]
            elif rank[right] >= 0:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins a tie here.
                rank_limit = rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False
