"""Vectorized word and character n-gram hashing for blocks of texts, without creating a Python object per word."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickloom.llm.blocks import (
    BLOCK_BYTES,
    split_into_blocks,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE = ord(" ")
_UNICODE_PLANE_SIZE = 0x10000
# Kana and Han characters, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
# Odd 64-bit multipliers: the polynomial hash base and the bit-mixing constant applied to its result.
_BASE = 0x9E3779B97F4A7C15
_SCRAMBLER = 0xD6E8FEB86659FD93
# Matches up to one block of UTF-8, ending at whitespace if possible and otherwise at a character boundary.
_TEXT_CHUNK_PATTERN = re.compile(
    rb".{1,%d}(?:\s|\Z)|.{%d}[\x80-\xbf]{0,3}" % (BLOCK_BYTES, BLOCK_BYTES), re.DOTALL
)

_CASE_FOLD_TABLE = np.array(
    [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else _SPACE
        for c in map(chr, range(_UNICODE_PLANE_SIZE))
    ],
    np.uint16,
)


def mix_hash_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit ``values`` to spread their entropy across all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_SCRAMBLER)
    return values ^ (values >> np.uint64(32))


class Subwords(NamedTuple):
    """N-gram hashes for a block's distinct words. Distinct word s maps to ``hashes[offsets[s]:offsets[s + 1]]``."""

    spelling_of_word: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


class Words:
    """UTF-8 texts tokenized into lowercase runs of letters, marks and digits. Each ideograph or emoji is its own word.

    Words are indexed consecutively across texts. Text t covers the range [``offsets[t]``, ``offsets[t + 1]``).
    """

    def __init__(self, texts: pa.Array):
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        code_points = np.frombuffer(
            f" {' '.join(decoded)} ".encode("utf-32-le"), np.uint32
        )
        is_non_bmp = code_points >= _UNICODE_PLANE_SIZE
        case_folded = np.where(
            is_non_bmp, code_points, _CASE_FOLD_TABLE.take(code_points, mode="clip")
        )
        is_word_char = case_folded != _SPACE
        can_merge = (
            is_word_char
            & ~is_non_bmp
            & (
                (code_points < _CJK_CODE_POINTS.start)
                | (code_points >= _CJK_CODE_POINTS.stop)
            )
        )
        is_boundary = ~(can_merge[:-1] & can_merge[1:])
        self._starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self._ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in decoded]) + 1
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.text_of_word = np.repeat(np.arange(len(decoded)), np.diff(self.offsets))

        self._powers = np.cumprod(np.full(len(code_points), _BASE, np.uint64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(case_folded * self._powers, out=self._sums[1:])

    @classmethod
    def in_pieces(cls, texts: pa.Array) -> Iterator[tuple[np.ndarray, "Words"]]:
        """Yield (text index per word, words) in blocks of bounded size, splitting long texts as needed."""
        chunks_by_text = [
            _TEXT_CHUNK_PATTERN.findall(text) if len(text) > BLOCK_BYTES else [text]
            for text in texts.to_pylist()
        ]
        row_indices = np.repeat(
            np.arange(len(chunks_by_text)), list(map(len, chunks_by_text))
        )
        batch = pa.record_batch(
            [row_indices, [chunk for chunks in chunks_by_text for chunk in chunks]],
            ["row", "text"],
        )
        for block in split_into_blocks([batch], "text", BLOCK_BYTES):
            words = cls(block["text"])
            yield block["row"].to_numpy()[words.text_of_word], words

    def hashes(self) -> np.ndarray:
        """Return one hash per word."""
        return self._hash(self._starts, self._ends)

    def extent(self, first: int, last: int) -> tuple[int, int]:
        """Return the half-open code point range that words ``first`` through ``last`` span within their text."""
        text_start = self._text_starts[self.text_of_word[first]]
        return int(self._starts[first] - text_start), int(self._ends[last] - text_start)

    def subwords(self, sizes: Sequence[int]) -> Subwords:
        """Hash the character n-grams of each distinct word, padded with one boundary character on either side."""
        encoded_words = pa.array(
            self._hash(self._starts - 1, self._ends + 1)
        ).dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        representative_indices = np.empty(len(encoded_words.dictionary), np.int64)
        representative_indices[word_ids] = np.arange(len(word_ids))

        starts = self._starts[representative_indices] - 1
        ends = self._ends[representative_indices] + 1
        counts = np.maximum((ends - starts)[:, None] - np.array(sizes) + 1, 0)
        ngram_starts = concat_ranges(np.repeat(starts, len(sizes)), counts.ravel())
        lengths = np.repeat(np.tile(sizes, len(starts)), counts.ravel())
        return Subwords(
            word_ids,
            lengths_to_offsets(counts.sum(axis=1)),
            self._hash(ngram_starts, ngram_starts + lengths),
        )

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each range as a difference of prefix sums, scaled to a common power to be position-independent."""
        inverse_power = np.uint64(pow(_BASE, -len(self._powers), 2**64))
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_power
        )
