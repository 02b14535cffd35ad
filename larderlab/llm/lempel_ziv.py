"""Word-level relative Lempel-Ziv parsing against one indexed reference, within a single task.

Based on Kuruppu, Puglisi and Zobel (2010). Factors shorter than a window are not useful for
deduplication, so the index stores whole windows, and the words between long factors are literals.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from larderlab.llm.batches import Strings, find_run_starts
from larderlab.llm.words import hash_ngrams, mix64, split_words


class Factor(NamedTuple):
    """A span of ``length`` words at ``start`` that duplicates the span at ``source``."""

    start: int
    length: int
    source: int


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index at which its value first occurs."""
    order = np.argsort(values)
    starts = find_run_starts(values[order])
    first = np.empty_like(order)
    first[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(order))
    )
    return first


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


class ReferenceIndex:
    """A word-level index over texts concatenated in corpus order.

    ``windows`` holds the word offsets at which a full window fits within one text. ``anchors`` and
    ``index`` return arrays with one entry per window.
    """

    def __init__(self, texts: Strings, window_size: int):
        words = split_words(texts)
        self.window = window_size
        self.data = words.data
        self.word_bytes = words.starts
        self.borders = words.borders
        self.words = words.hashes()
        self.text_of = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self.borders)
        )
        remaining_words = self.borders[1:][self.text_of] - np.arange(len(self.words))
        self.windows = np.flatnonzero(remaining_words >= window_size)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and the index of the first window with that anchor.

        An anchor is the minimum hash of a window's half-length n-grams, as in winnowing (Schleimer
        et al., 2003). Identical windows have the same anchor, and adjacent windows usually do too.
        """
        ngram_size = (self.window + 1) // 2
        ngram_hashes = mix64(hash_ngrams(self.words, ngram_size))
        anchors = _sliding_minimum(ngram_hashes, self.window - ngram_size + 1)[
            self.windows
        ]
        run_starts = find_run_starts(anchors)
        first_indices = run_starts[_first_occurrence_indices(anchors[run_starts])]
        return anchors, np.repeat(
            first_indices, np.diff(run_starts, append=len(anchors))
        )

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's hash and the index of the first window with that hash."""
        hashes = hash_ngrams(self.words, self.window)[self.windows]
        return hashes, _first_occurrence_indices(hashes)

    def factors(self, text_mask: np.ndarray) -> Iterator[Factor]:
        """Greedily factor the texts selected by ``text_mask`` against all preceding words.

        A factor starts at a window with an earlier occurrence and extends while the words match.
        Resuming at its end could split a duplicate window, so windows spanning that boundary are
        checked first, and the last duplicate among them starts the next factor.
        """
        first_offsets = self.windows[self.index()[1]]
        is_duplicate = (first_offsets < self.windows) & text_mask[
            self.text_of[self.windows]
        ]
        starts = self.windows[is_duplicate].tolist()
        sources = first_offsets[is_duplicate].tolist()
        i = 0
        while i < len(starts):
            length = self._agreeing_words(starts[i], sources[i])
            if length < self.window:
                i += 1
                continue
            yield Factor(starts[i], length, sources[i])
            boundary = starts[i] + length
            i = bisect_left(starts, boundary, i)
            if starts[i - 1] + self.window > boundary:
                i -= 1

    def _agreeing_words(self, start: int, source: int) -> int:
        limit = int(
            min(self.borders[self.text_of[pos] + 1] - pos for pos in (start, source))
        )
        target = self.words[start : start + limit]
        reference = self.words[source : source + limit]
        n_matched = 0
        while n_matched < limit:
            chunk = slice(n_matched, 2 * n_matched + 8 * self.window)
            mismatches = target[chunk] != reference[chunk]
            if mismatches.any():
                return n_matched + int(mismatches.argmax())
            n_matched = chunk.stop
        return limit
