"""Vectorized tokenization of text chunks into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stratafold.llm.workers import to_list_array, to_struct_array

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# The two tokenization modes. Both lowercase ASCII and treat non-ASCII bytes as word characters.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a chunk of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``codes`` indexes into the ``distinct`` words. ``starts`` and ``ends`` are each word's byte
    offsets in ``data``, which stores the texts at ``offsets``, each prefixed with one space.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
    ) -> TokenizedTexts:
        """Tokenize texts into lowercase words. A null text has no words."""
        padded = pc.binary_replace_slice(
            texts.cast(pa.large_binary()).fill_null(b""), 0, 0, b" "
        )
        data, offsets = flatten_bytes(padded)
        normalized = data.translate(translation)
        is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
        # Segments alternate between separators and words.
        segments = unflatten_bytes(normalized, np.r_[0, edges])
        encoded = segments.take(np.arange(1, len(edges), 2)).dictionary_encode()
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            bounds,
            starts,
            ends,
            data,
            offsets,
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.bounds[1:][self.text_of] - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across chunks."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each n-gram of ``width`` words.

        A non-empty text with fewer words produces a single n-gram.
        """
        n_words = len(self.codes)
        padded = np.r_[self.hashes(), np.zeros(width, np.uint64)]
        hashes = np.zeros(n_words, np.uint64)
        for step in range(width):
            hashes *= _HASH_MULTIPLIER
            np.add(
                hashes,
                padded[step : step + n_words],
                out=hashes,
                where=self.remaining > step,
            )
        is_start = self.remaining >= width
        is_start[self.bounds[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), mix64(hashes[is_start])

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        sums = np.bincount(
            self.text_of, weights=word_values, minlength=len(self.counts)
        )
        return sums.astype(np.float64 if word_values.dtype.kind == "f" else np.int64)

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given word ranges."""
        size = len(self.codes) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def covered_by(self, spans: pa.ListArray) -> np.ndarray:
        """Like :meth:`covered`, for a list of word spans per text."""
        text_idx = pc.list_parent_indices(spans).to_numpy()
        flat = spans.flatten()
        starts, ends = (
            self.bounds[text_idx]
            + np.minimum(flat.field(name).to_numpy(), self.counts[text_idx])
            for name in ("start", "end")
        )
        return self.covered(starts, ends)

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of masked words as zero-based, end-exclusive spans."""
        firsts, lasts = self._runs(mask)
        base = self.bounds[self.text_of[firsts]]
        start = (firsts - base).astype(np.int32)
        end = (lasts + 1 - base).astype(np.int32)
        return to_list_array(
            np.searchsorted(firsts, self.bounds), to_struct_array(start=start, end=end)
        )

    def without(self, mask: np.ndarray) -> pa.Array:
        """Remove each run of masked words from the original texts, keeping the surrounding text."""
        firsts, lasts = self._runs(mask)
        starts = self.starts[firsts]
        ends = self.ends[lasts]
        keep_slices = map(
            slice, [0, *ends.tolist()], [*starts.tolist(), len(self.data)]
        )
        data = b"".join(self.data[byte_slice] for byte_slice in keep_slices)
        removed_bytes = np.r_[0, np.cumsum(ends - starts)][
            np.searchsorted(firsts, self.bounds)
        ]
        padded = unflatten_bytes(data, self.offsets - removed_bytes)
        return (
            pc.binary_replace_slice(padded, 0, 1, b"")
            .cast(pa.binary())
            .view(pa.string())
        )

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each run of masked words. Runs never span texts."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
            mask & ~continues_run[1:]
        )


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def unpack_word_hashes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack 32-bit word hashes into a flat array and per-text offsets."""
    data, bounds = flatten_bytes(packed)
    hashes = np.frombuffer(data, np.uint32)
    return hashes, bounds // hashes.itemsize


def unflatten_bytes(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into a binary array. The inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, so that each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start
