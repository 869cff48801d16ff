"""Batch encoding of texts to token ids, cached so that cost scales with distinct words."""

from __future__ import annotations

import re
import string
import struct
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterhouse.llm import arrays

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORD_CACHE_SIZE = 800_000
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_is_latin = re.compile(f"[{_LETTERS}]+").fullmatch
_PUNCTUATION = "".join(char for char in string.punctuation if char not in "'<>[]|")


class TextEncoder:
    """Encodes texts to the tokenizer's ids, caching per word if it discards whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._codes = cache = _TokenIdCache(tokenizer)
        self._drops_space = cache.of(" of\n a \t.") == b"".join(
            map(cache.of, ("of", "a", "."))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._drops_space:
            words, indices, n_words = arrays.split_words(texts)
            self._codes.forget_surplus()
            packed_ids = pa.array(
                [*map(self._codes.__getitem__, _to_bytes_array(words))], pa.binary()
            )
            packed_ids = packed_ids.take(indices)
        else:
            n_words = np.ones(len(texts), np.int64)
            packed_ids = pa.array(
                self._codes.of(text.decode(errors="replace"))
                for text in _to_bytes_array(texts)
            )
        content, offsets = arrays.get_bytes_and_offsets(packed_ids)
        return (
            content.view(_TOKEN_ID_DTYPE),
            np.diff(offsets[arrays.lengths_to_offsets(n_words)])
            // _TOKEN_ID_DTYPE.itemsize,
        )


class _TokenIdCache(dict):
    """A lazily populated cache of packed token ids, keyed by word.

    Normalisation and pre-tokenisation take longer than the tokenizer's model. Most words are Latin
    letters with optional trailing punctuation. If the tokenizer splits only at that boundary and
    normalises character by character, the letters are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._spelling = {
            ord(letter): "".join(self._parts(letter)) for letter in _LETTERS
        }
        normalized = _LETTERS.translate(self._spelling)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._has_plain_words = all(
            token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens
        ) and all(
            self._parts(_LETTERS + char) == [normalized, *self._parts(char)]
            for char in _PUNCTUATION
        )
        self._ignores_case = self._parts(_LETTERS.lower()) == [normalized]

    def of(self, text: str) -> bytes:
        """Encode any text to packed ids with the full tokenizer pipeline, bypassing the cache."""
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def forget_surplus(self) -> None:
        """Evict the newest entries over the size limit, as words seen first tend to be common."""
        for word in list(islice(reversed(self), max(len(self) - _WORD_CACHE_SIZE, 0))):
            del self[word]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        letters = text.rstrip(_PUNCTUATION)
        if not (self._has_plain_words and _is_latin(letters)):
            packed_ids = self.of(text)
        elif letters != text:
            packed_ids = self[letters.encode()] + self[word[len(letters) - len(text) :]]
        elif self._ignores_case and not text.islower():
            packed_ids = self[text.lower().encode()]
        else:
            packed_ids = _pack_ids(
                [token.id for token in self._tokenize(text.translate(self._spelling))]
            )
        self[word] = packed_ids
        return packed_ids

    def _parts(self, text: str) -> list[str]:
        """Normalise and pre-tokenise a text into the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _to_bytes_array(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
