"""Vectorized pre-tokenization: split texts into the words that byte-level BPE encodes separately.

A word is a run of letters, digits or other symbols, with an optional leading space. Remaining
whitespace, English contractions and special tokens also count as words.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections.abc import Iterable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

_UNSEEN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


class WordSplitter:
    """Finds word boundaries for a tokenizer with the given special tokens."""

    def __init__(self, special_tokens: Iterable[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def borders(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in the texts delimited by ``text_offsets``."""
        text = data.decode()
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self._kinds_of(code_points)

        # Text and special token edges are hard breaks: no splitting rule looks across them.
        text_char_offsets = np.searchsorted(byte_offsets, text_offsets).tolist()
        special_spans = [
            match.span()
            for start, end in itertools.pairwise(text_char_offsets)
            for match in self._special.finditer(text, start, end)
        ]
        is_hard_break = np.zeros(len(code_points) + 1, bool)
        is_hard_break[
            [*text_char_offsets, *itertools.chain.from_iterable(special_spans)]
        ] = True

        is_boundary = is_hard_break.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_break[1:-1]
        )
        is_boundary[last_spaces] = True
        is_boundary[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for start, end in (match.span() for match in _CONTRACTION.finditer(text)):
            if is_boundary[start] and not (
                is_hard_break[start + 1] or is_hard_break[end - 1]
            ):
                is_boundary[start + 1], is_boundary[end] = False, True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        return byte_offsets[is_boundary]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds[code_points]
        unseen = np.unique(code_points[classes == _UNSEEN])
        self._kinds[unseen] = [_classify_char(chr(code)) for code in unseen.tolist()]
        return self._kinds[code_points] if len(unseen) else classes


def _classify_char(char: str) -> int:
    """Classify a character with the tokenizers library, as classes vary by Unicode version."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
    return next(
        (class_id for class_id in samples if len(split(samples[class_id] + char)) == 1),
        _SPACE,
    )
