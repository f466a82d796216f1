r"""Vectorized pre-tokenization of text batches for byte-level tokenizers.

All such tokenizers split using the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A pre-token is therefore a run of letters, numbers, whitespace or other characters, with two
exceptions: the last whitespace character before a word, and English contractions. Pre-tokens are
stored as byte offsets into the texts and are never converted to Python strings.
"""

import re
import sys
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tocsin.llm.arrays import explode_indices, counts_to_offsets, run_start_mask

_UNSEEN, _LETTER, _NUMBER, _WHITE_SPACE, _OTHER = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _WHITE_SPACE: "\t"}
# Suffixes that attach to an apostrophe at the start of a pre-token.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _split_last_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. An ASCII space attaches to the word."""
    positions = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[positions + 1] = data[positions] != ord(" ")
    while (is_continuation_byte := data[positions] >> 6 == 0b10).any():
        positions -= is_continuation_byte
    is_start[positions] = True


def _join_contractions(
    is_start: np.ndarray, data: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


class PreTokenizer:
    """Reproduces a tokenizer's pre-tokenization step. Each special token is a single pre-token."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        special_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile(b"(%b)" % (b"|".join(patterns) or b"(?!)"))
        self._own_splitter = tokenizer.pre_tokenizer
        self._ascii_kinds = bytes(map(self._kind_of, range(128))).ljust(
            256, bytes([_UNSEEN])
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens in order. Texts must be non-null and valid UTF-8."""
        parts = [
            self._special.split(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        buffer = b"".join(chain.from_iterable(parts))
        boundaries = counts_to_offsets(
            [len(part) for part in chain.from_iterable(parts)]
        )
        n_parts = np.array([len(text_parts) for text_parts in parts], np.int64)

        is_start = self._starts(buffer, boundaries)
        for special_index in np.flatnonzero(explode_indices(n_parts)[1] % 2):
            is_start[boundaries[special_index] + 1 : boundaries[special_index + 1]] = (
                False
            )
        offsets = np.flatnonzero(is_start).astype(np.int32)
        pre_tokens = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
        )
        list_offsets = np.searchsorted(offsets, boundaries[counts_to_offsets(n_parts)])
        return pa.ListArray.from_arrays(list_offsets.astype(np.int32), pre_tokens)

    def _starts(self, buffer: bytes, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts plus the buffer end. No pre-token spans a boundary."""
        data = np.frombuffer(buffer, np.uint8)
        char_classes = self._byte_kinds(buffer)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        is_start = np.append(run_start_mask(char_classes), True) | is_boundary
        _split_last_whitespace(
            is_start, data, char_classes == _WHITE_SPACE, is_boundary
        )
        _join_contractions(is_start, data, is_boundary)
        return is_start

    def _byte_kinds(self, buffer: bytes) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(buffer).translate(self._ascii_kinds), np.uint8
        )
        is_multibyte = char_classes == _UNSEEN
        multibyte_chars = (
            np.frombuffer(buffer, np.uint8)[is_multibyte].tobytes().decode()
        )
        code_points = np.frombuffer(multibyte_chars.encode("utf-32-le"), "<u4")
        for code_point in np.unique(
            code_points[self._known_kinds[code_points] == _UNSEEN]
        ):
            self._known_kinds[code_point] = self._kind_of(code_point)
        n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        char_classes[is_multibyte] = np.repeat(self._known_kinds[code_points], n_bytes)
        return char_classes

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def _kind_of(self, code_point: int) -> int:
        """Classify a code point using the tokenizer, as libraries disagree on newer characters."""
        for char_class, example in _CHAR_CLASS_EXAMPLES.items():
            if len(self._own_splitter.pre_tokenize_str(example + chr(code_point))) == 1:
                return char_class
        return _OTHER
