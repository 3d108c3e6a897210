"""Byte-level BPE encoding and decoding of text columns, matching the tokenizers library's ids.

The words in each batch of texts are deduplicated and encoded in one trie traversal. The token ids
for the whole batch are then gathered in one step. No shuffle is needed.
"""

from __future__ import annotations

import json
import struct
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratafold.llm.bpe_trie import MergeTable
from stratafold.llm.bpe_words import WordSplitter
from stratafold.llm.frames import with_struct_fields
from stratafold.llm.words import flatten_bytes, unflatten_bytes
from stratafold.llm.workers import to_list_array, to_struct_array, make_text_udf

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Vocabularies store bytes as Latin-1 characters; space and non-printable bytes map to U+0100 and up.
_UNICODE_TO_BYTE = dict(
    enumerate((b for b in range(256) if not chr(b).isprintable() or b == 32), 256)
)

# Limits for the per-worker cache that reuses the token ids of frequent short words across batches.
_MAX_CACHED_WORDS = 150_000
_MAX_CACHED_WORD_BYTES = 32


class BytePairCodec:
    """Encodes and decodes columns with the byte-level BPE tokenizer in the JSON file ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        description = Path(path).read_text(encoding="utf-8")
        _check_supported(json.loads(description))
        self._spark = spark
        self._tokenizer = spark.sparkContext.broadcast(Tokenizer(description))

    def encode(
        self, docs_df: DataFrame, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` for each untruncated text. Null text has no tokens.

        Special tokens in the text map to their own ids. With ``packed``, the ids are one binary
        value of little-endian uint32s, the format that training data loaders memory-map. With
        ``decoded``, a ``decoded`` column holds the ids decoded back to text.
        """
        tokenizer_bc = self._tokenizer

        def encode_batch(texts: pa.Array) -> pa.StructArray:
            ids = tokenizer_bc.value.encode(texts)
            return to_struct_array(
                token_ids=_pack_token_ids(ids) if packed else ids,
                n_tokens=ids.value_lengths().cast(pa.int64()),
                **({"decoded": tokenizer_bc.value.decode(ids)} if decoded else {}),
            )

        schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        encode_udf = make_text_udf(
            self._spark, encode_batch, schema + ", decoded string" * decoded
        )
        return with_struct_fields(docs_df, encode_udf(F.make_valid_utf8("text")))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, skipping null and unknown ids.

        A null array decodes to an empty string. Invalid UTF-8, such as a character split by
        slicing the ids, is replaced with U+FFFD.
        """
        tokenizer_bc = self._tokenizer
        return make_text_udf(
            self._spark, lambda batch: tokenizer_bc.value.decode(batch), "string"
        )(ids)


class Tokenizer:
    """Encodes and decodes Arrow arrays. Lookup tables are built lazily, once per worker."""

    def __init__(self, description: str) -> None:
        self._description = description
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        word_offsets = self._splitter.borders(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._word_ids(words.dictionary, np.bincount(words.indices.to_numpy()))
        packed, id_offsets = flatten_bytes(ids.take(words.indices))
        id_offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        return to_list_array(
            id_offsets, np.frombuffer(packed, _TOKEN_ID_DTYPE).astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._token_bytes) - 1
        tokens = self._token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
        )
        data, offsets = flatten_bytes(tokens)
        texts = unflatten_bytes(data, offsets[_list_offsets(ids)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _word_ids(self, distinct_words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return the packed token ids for each distinct word, caching frequent short words."""
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._remembered.get, words))
        cache_misses = {words[i]: i for i, cached in enumerate(ids) if cached is None}
        for word in self._special.keys() & cache_misses.keys():
            ids[cache_misses.pop(word)] = struct.pack("<I", self._special[word])
        for word, tokens in self._merges.encode_all(cache_misses):
            ids[cache_misses[word]] = struct.pack(f"<{len(tokens)}I", *tokens)

        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        is_short = pc.binary_length(distinct_words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        cacheable_idx = np.flatnonzero(is_short & (counts > 1)).tolist()
        self._remembered.update((words[i], ids[i]) for i in cacheable_idx)
        return pa.array(ids, pa.large_binary())

    @cached_property
    def _special(self) -> dict[bytes, int]:
        added_tokens = json.loads(self._description)["added_tokens"]
        return {token["content"].encode(): token["id"] for token in added_tokens}

    @cached_property
    def _splitter(self) -> WordSplitter:
        return WordSplitter(map(bytes.decode, self._special))

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._description)["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (_token_to_bytes(first), _token_to_bytes(second)) for first, second in pairs
        ]
        return MergeTable(self._vocabulary(model), merges)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        vocabulary = (
            self._vocabulary(json.loads(self._description)["model"]) | self._special
        )
        tokens = {i: token for token, i in vocabulary.items()}
        return pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.large_binary()
        )

    def _vocabulary(self, model: dict) -> dict[bytes, int]:
        special_ids = set(self._special.values())
        return {
            _token_to_bytes(token): i
            for token, i in model["vocab"].items()
            if i not in special_ids
        }


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _check_supported(config: dict) -> None:
    """Reject tokenizer options for which this module would produce incorrect ids."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or any(map(model.get, options)),
        config["normalizer"] is not None,
        pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        pre_tokenizer.get("add_prefix_space"),
        *(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.r_[
        0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
    ]


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    data = ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE).tobytes()
    return unflatten_bytes(data, _list_offsets(ids) * _TOKEN_ID_DTYPE.itemsize).cast(
        pa.binary()
    )
