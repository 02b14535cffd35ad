"""Vectorized tokenization and 64-bit hashing of words and word n-grams."""

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from larderlab.llm.batches import (
    Strings,
    counts_to_offsets,
    expand_runs,
    find_run_starts,
    to_byte_buffer,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in ``data``. Text ``i`` contains words ``borders[i]:borders[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends - self.starts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(_MIXERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(_MIXERS[1])
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(
    data: np.ndarray, offsets: np.ndarray, is_delimiter: np.ndarray
) -> WordSpans:
    """Find the maximal runs of non-delimiter bytes that do not cross a text boundary."""
    in_word = np.concatenate([[False], ~is_delimiter, [False]])
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    return WordSpans(
        data,
        starts,
        np.flatnonzero(is_boundary & prev_in_word),
        np.searchsorted(starts, offsets),
    )


def split_words(texts: Strings) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    data, offsets = to_byte_buffer(texts)
    return find_words(data, offsets, is_space(data))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash variable-length byte ranges in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunk = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(chunk) + remaining.view(np.uint64))

    hashes = hash_chunk(starts, lengths)
    multi_chunk_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[multi_chunk_idx] - 1) // 8
    run_idx, chunk_idx = expand_runs(tail_counts)
    range_idx = multi_chunk_idx[run_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    tail_hashes = hash_chunk(
        starts[range_idx] + chunk_offsets, lengths[range_idx] - chunk_offsets
    )
    hashes[multi_chunk_idx] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every full window of ``n`` consecutive words."""
    if n == 1:
        return hashes
    half = n // 2
    half_hashes = hash_ngrams(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_GOLDEN, half, 1 << 64))
        + half_hashes[half:]
    )
    return combined[:-1] * np.uint64(_GOLDEN) + hashes[n - 1 :] if n % 2 else combined


def shingle_sets(texts: Strings, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ASCII-lowercased ``n``-word shingles.

    A text with fewer than ``n`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = mix64(hash_ngrams(hashes, n))

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < n:
            return mix64(hash_ngrams(hashes[start:end], max(end - start, 1)))
        sorted_shingles = np.sort(shingles[start : end - n + 1])
        return sorted_shingles[find_run_starts(sorted_shingles)]

    return [
        build_shingle_set(start, end) for start, end in pairwise(words.borders.tolist())
    ]


def set_digest(members: np.ndarray) -> bytes:
    """Return a 128-bit fingerprint of a sorted set, for equality checks."""
    return hashlib.sha256(members).digest()[:16]
