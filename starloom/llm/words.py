"""Encode texts as integer codes word by word, caching the result for each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODES_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 4096
_MAX_CACHED_WORD_LENGTH = 48


class WordCoder:
    """Applies an expensive per-word encoder to whole texts, caching the results for up to ``capacity`` words.

    A word includes its leading whitespace, and a comma or full stop after a letter starts a new word, so
    concatenating a text's words reproduces it exactly.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], capacity: int = 400_000
    ) -> None:
        self._code_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._codes = pa.array([], CODES_TYPE)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated codes of all texts and each text's offset into them. Nulls are treated as empty."""
        words, first_word_indices = _split_into_words(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, cache_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        uncached = (
            self._words.slice(i, _WORDS_PER_CALL)
            for i in range(num_cached, len(self._words), _WORDS_PER_CALL)
        )
        new_codes = [
            self._code_words(batch.to_numpy(zero_copy_only=False).tolist())
            for batch in uncached
        ]
        self._codes = pa.concat_arrays([self._codes, *new_codes])
        codes = self._codes.take(cache_indices)
        self._forget_rare_words(
            np.bincount(cache_indices.to_numpy(), minlength=len(self._words))
        )
        return codes.values.to_numpy(), codes.offsets.to_numpy()[
            first_word_indices
        ].astype(np.int64)

    def _forget_rare_words(self, counts: np.ndarray) -> None:
        counts[: len(self._uses)] += self._uses
        self._uses = counts
        if (
            len(counts) > self._capacity
            or self._words.nbytes > self._capacity * _MAX_CACHED_WORD_LENGTH
        ):
            cacheable = np.flatnonzero(
                pc.binary_length(self._words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )
            retained = cacheable[
                np.argsort(-counts[cacheable], kind="stable")[: self._capacity * 3 // 4]
            ]
            self._words, self._codes, self._uses = (
                self._words.take(retained),
                self._codes.take(retained),
                counts[retained],
            )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a zero-copy view of the texts, and the index of each text's first word."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, offsets)
