"""Encode whole documents as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from bankloom.llm.arrays import (
    ASCII_WHITE_SPACE,
    binary_array,
    flatten_to_bytes,
    slices_by_size,
)
from bankloom.llm.corpus import map_texts

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Size limit for each Python worker's cache of words and their token ids.
MAX_CACHE_BYTES = 64 << 20

# Config of a tokenizer that lowercases its input, drops whitespace and encodes each word independently.
WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

_PUNCTUATION = ".,;:!?"
_IS_SPACE, _IS_STOP = (
    bytes(byte in charset for byte in range(256))
    for charset in (ASCII_WHITE_SPACE, _PUNCTUATION.encode())
)
_LATIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The byte-level alphabet maps the unprintable bytes above 127 to consecutive code points starting at U+0122.
_BYTE_ALPHABET = {byte: 0x122 + i for i, byte in enumerate([*range(0x80, 0xA1), 0xAD])}


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets after whitespace and between a Latin letter and punctuation; no token spans either."""
    raw = data.tobytes()
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:] = np.frombuffer(raw.translate(_IS_SPACE), bool)
    punct_offsets = np.flatnonzero(np.frombuffer(raw.translate(_IS_STOP), bool))
    lead = data.take(punct_offsets - 2, mode="clip")
    prev = data.take(punct_offsets - 1, mode="clip") | 0x20
    is_boundary[punct_offsets] |= ((prev >= ord("a")) & (prev <= ord("z"))) | (
        (lead == 0xC3) & (prev != 0xB7)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Produces the same ids as the underlying tokenizer, with a much faster path for word-level tokenizers.

    The fast path encodes each distinct word once per worker and gathers a batch's ids with Arrow.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._word_by_word = all(
            config[name] == value for name, value in WORD_LEVEL_CONFIG.items()
        ) and all(
            re.fullmatch(rf"<[^\s{_PUNCTUATION}]+>", token["content"])
            for token in config["added_tokens"]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's start offset followed by the total count."""
        if not self._word_by_word:
            id_bytes, offsets = flatten_to_bytes(self._encode_whole(texts))
            return id_bytes.view(np.uint32), offsets // 4
        data, offsets = flatten_to_bytes(texts)
        bounds = _find_word_boundaries(data, offsets)
        raw_words = pc.ascii_rtrim_whitespace(
            binary_array(data, bounds).view(pa.string())
        ).dictionary_encode()
        is_latin = pc.match_substring_regex(raw_words.dictionary, _LATIN_WORD)
        words = pc.if_else(
            is_latin, pc.utf8_lower(raw_words.dictionary), raw_words.dictionary
        ).dictionary_encode()
        id_bytes, word_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices).take(raw_words.indices)
        )
        return (
            id_bytes.view(np.uint32),
            word_offsets[np.searchsorted(bounds, offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding only the cache misses."""
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_latin = pc.match_substring_regex(words.take(misses), _LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        latin, other = misses[is_latin], misses[~is_latin]
        cache_indices[np.concatenate([latin, other])] = len(self._words) + np.arange(
            len(misses)
        )
        latin = words.take(latin)
        other = words.take(other)
        ids = pa.concat_arrays(
            [self._ids, self._encode_latin(latin), self._encode_whole(other)]
        )
        if self._words.nbytes + ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, latin, other]), ids
        return ids.take(cache_indices)

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        """Encode lowercase Latin words directly with the BPE model; they need no normalization or pre-tokenization."""
        tokenize = self._tokenizer.model.tokenize
        byte_words = (
            " ".join(words.to_pylist())
            .encode()
            .decode("latin-1")
            .translate(_BYTE_ALPHABET)
            .split()
        )
        return pa.array(
            [
                array("I", [token.id for token in tokenize(word)]).tobytes()
                for word in byte_words
            ],
            pa.binary(),
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (
            encoding
            for rows in slices_by_size(texts, 1 << 18)
            for encoding in encode(texts[rows].to_pylist())
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Vocabulary:
    """A tokenizer file that is read on the driver and broadcast to the executors.

    Defaults to ``word_bpe_49k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None):
        file = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self.definition = file.read_text(encoding="utf-8")
        self.version = (
            f"{file.stem}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def id_bytes(self) -> int:
        """Return the number of bytes per token id: 2 if every id fits in 16 bits, otherwise 4."""
        return (
            2
            if max(Tokenizer.from_str(self.definition).get_vocab().values()) < 1 << 16
            else 4
        )

    def map_ids(
        self,
        texts: DataFrame,
        func: Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence],
        schema: str,
    ) -> DataFrame:
        """Tokenize ``doc_id, text`` rows and apply ``func(doc_ids, token_ids, offsets)`` to each batch."""
        broadcast_definition = texts.sparkSession.sparkContext.broadcast(
            self.definition
        )

        def encode_batch(doc_ids: np.ndarray, batch: pa.Array) -> Sequence:
            return func(
                doc_ids, *_get_encoder(broadcast_definition.value).encode(batch)
            )

        return map_texts(texts, encode_batch, schema, max_bytes=8 << 20)
