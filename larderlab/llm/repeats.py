"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus is stored in blocks, and each block's documents are factorized against every block. Most
text in other blocks cannot produce a long match, so only the excerpts that can are shuffled. Two
indexes identify those excerpts:

1. A sparse index of anchors gives each block the excerpt where each of its anchors first occurs.
   This resolves all windows except those that share an anchor but differ around it.
2. A dense index of only the unresolved windows gives the excerpt where each first occurs.

A block then holds an earlier occurrence of every window that has one, so parsing against its
excerpts covers the same words as parsing against the whole corpus. A key is indexed once per block,
however many documents repeat it, and a block requests at most one excerpt per key.
"""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from larderlab.llm.batches import to_byte_buffer
from larderlab.llm.corpus import BLOCK_BYTES, BlockedCorpus, id_sort_key, write_scratch
from larderlab.llm.lempel_ziv import Factor, ReferenceIndex
from larderlab.llm.words import split_words
from larderlab.runtime import materialize

WINDOW = 20

# Number of windows that start in each excerpt.
EXCERPT_WINDOWS = 64

_ENTRY_SCHEMA = "key long, rank long, address long, excerpt int"
_SPAN_FIELDS = ("start", "length", "source_id", "source_start")
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    f"spans array<struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>>"
)


class _Block:
    """A block's documents and fetched excerpts, indexed as a single reference in corpus order."""

    def __init__(self, documents: pa.Table, excerpts: pa.Table | None, window: int):
        texts = documents.select(["rank", "address", "doc_id", "text"])
        texts = texts.append_column("excerpt", pa.array(np.zeros(len(texts), np.int32)))
        if excerpts is not None:
            excerpt_texts = excerpts.select(texts.column_names)
            texts = pa.concat_tables([texts, excerpt_texts], promote_options="default")
        self.rank, self.address, self.excerpt = (
            texts[name].to_numpy() for name in ("rank", "address", "excerpt")
        )
        self.row_of = np.lexsort((self.excerpt, self.address, self.rank))
        self.own = self.row_of < len(documents)
        self.ids = texts["doc_id"].to_pylist()
        self.texts = texts["text"].take(self.row_of)
        self.reference = ReferenceIndex(self.texts, window)

    def locate(self, words: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Map reference word indices to their source rows and word offsets within the document."""
        text_idx = self.reference.text_of[words]
        row = self.row_of[text_idx]
        return (
            row,
            words
            - self.reference.borders[text_idx]
            + EXCERPT_WINDOWS * self.excerpt[row],
        )

    def excerpts_of(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's source row and the index of the document excerpt it starts in."""
        row, word_offset = self.locate(self.reference.windows[windows])
        return row, (word_offset // EXCERPT_WINDOWS).astype(np.int32)

    def entries(self, keys: np.ndarray, windows: np.ndarray) -> pa.Table:
        """Build index entries for the given windows."""
        row, excerpt = self.excerpts_of(windows)
        location = {
            "rank": self.rank[row],
            "address": self.address[row],
            "excerpt": excerpt,
        }
        return pa.table({"key": keys[windows].view(np.int64), **location})

    def spans(self, factors: list[Factor]) -> list[tuple]:
        """Convert a document's factors to spans, merging any split only by an excerpt boundary."""
        spans, prev_alignment = [], None
        for factor in factors:
            start = int(self.locate(factor.start)[1])
            row, source_start = map(int, self.locate(factor.source))
            if (row, source_start - start) == prev_alignment and start <= sum(
                spans[-1][:2]
            ):
                spans[-1] = (
                    spans[-1][0],
                    start + factor.length - spans[-1][0],
                    *spans[-1][2:],
                )
            else:
                spans.append((start, factor.length, self.ids[row], source_start))
            prev_alignment = row, source_start - start
        return spans


def _find_first_anchors(window: int, documents: pa.Table) -> pa.Table:
    block = _Block(documents, None, window)
    anchors, first_idx = block.reference.anchors()
    return block.entries(
        anchors, np.flatnonzero(first_idx == np.arange(len(first_idx)))
    )


def _find_unresolved_windows(
    window: int, documents: pa.Table, excerpts: pa.Table
) -> pa.Table:
    """Index the block's unmatched windows whose anchor first occurs in another excerpt."""
    block = _Block(documents, excerpts, window)
    first_with_anchor = block.reference.anchors()[1]
    hashes, first_idx = block.reference.index()
    window_idx = np.arange(len(first_idx))
    row, excerpt = block.excerpts_of(window_idx)
    in_other_excerpt = (row != row[first_with_anchor]) | (
        excerpt != excerpt[first_with_anchor]
    )
    is_unresolved = (
        in_other_excerpt & (first_idx == window_idx) & (row < len(documents))
    )
    return block.entries(hashes, np.flatnonzero(is_unresolved))


def _extract_excerpts(window: int, documents: pa.Table, wanted: pa.Table) -> pa.Table:
    addresses = wanted["address"].to_numpy()
    sources = documents.filter(np.isin(documents["address"].to_numpy(), addresses))
    sources = sources.sort_by("address")
    source_idx = np.searchsorted(sources["address"].to_numpy(), addresses)
    words = split_words(sources["text"])
    first = words.borders[source_idx] + EXCERPT_WINDOWS * wanted["excerpt"].to_numpy()
    last = (
        np.minimum(first + EXCERPT_WINDOWS + window - 1, words.borders[source_idx + 1])
        - 1
    )
    data = words.data.tobytes()
    ranges = zip(words.starts[first].tolist(), words.ends[last].tolist(), strict=True)
    texts = pa.array([data[start:end] for start, end in ranges], pa.binary()).view(
        pa.string()
    )
    columns = {"doc_id": sources["doc_id"].take(source_idx), "text": texts}
    return pa.table(
        {"address": wanted["address"], "excerpt": wanted["excerpt"], **columns}
    )


def _factorize_block(window: int, documents: pa.Table, excerpts: pa.Table) -> pa.Table:
    block = _Block(documents, excerpts, window)
    reference = block.reference
    data = reference.data.tobytes()
    text_offsets = to_byte_buffer(block.texts)[1]
    texts = documents["text"].cast(pa.binary()).to_pylist()
    n_words, n_removed = np.zeros((2, len(documents)), np.int64)
    n_words[block.row_of[block.own]] = np.diff(reference.borders)[block.own]
    spans = [[]] * len(documents)
    for idx, group in groupby(
        reference.factors(block.own), lambda f: reference.text_of[f.start]
    ):
        factors, row = list(group), block.row_of[idx]
        segments = []
        segment_start = text_offsets[idx]
        covered_end = 0
        for start, length, _ in factors:
            segments.append(data[segment_start : reference.word_bytes[start]])
            n_removed[row] += start + length - max(start, covered_end)
            covered_end = start + length
            has_more = covered_end < reference.borders[idx + 1]
            segment_start = (
                reference.word_bytes[covered_end] if has_more else text_offsets[idx + 1]
            )
        texts[row] = b"".join([*segments, data[segment_start : text_offsets[idx + 1]]])
        spans[row] = block.spans(factors)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "others": documents["others"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": n_words,
            "n_removed": n_removed,
            "spans": pa.array(spans, _SPANS_TYPE),
        }
    )


def _fetch_first_occurrences(
    corpus: BlockedCorpus, entries: DataFrame, window: int
) -> DataFrame:
    """For each block, fetch the excerpts from other blocks where its index keys first occur."""
    earliest = F.min(struct("rank", "address", "excerpt")).over(
        Window.partitionBy("key")
    )
    requests = materialize(
        entries.select(corpus.block_of("address"), earliest.alias("first"))
        .select("block", "first.address", "first.excerpt")
        .filter(col("block") != corpus.block_of("address"))
        .distinct()
    )
    excerpts = corpus.visit(
        ["address", "doc_id", "text"],
        requests.select(corpus.block_of("address"), "address", "excerpt").distinct(),
        partial(_extract_excerpts, window),
        "address long, excerpt int, doc_id long, text string",
    )
    return requests.join(excerpts, ["address", "excerpt"]).withColumn(
        "rank", id_sort_key()
    )


def _factorize_corpus(corpus: BlockedCorpus, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    columns = [id_sort_key().alias("rank"), "address", "doc_id", "text"]
    blocks = corpus.rows.select("block", *columns).groupBy("block")
    anchors = blocks.applyInArrow(
        lambda documents: _find_first_anchors(window, documents), _ENTRY_SCHEMA
    )
    by_anchor = write_scratch(_fetch_first_occurrences(corpus, anchors, window))
    unresolved = corpus.visit(
        columns, by_anchor, partial(_find_unresolved_windows, window), _ENTRY_SCHEMA
    )
    by_window = write_scratch(_fetch_first_occurrences(corpus, unresolved, window))
    schema = (
        f"{corpus.rows.select('doc_id', 'others').schema.toDDL()}, {_RESULT_SCHEMA}"
    )
    excerpts = by_anchor.unionByName(by_window)
    return corpus.visit(
        [*columns, "others"], excerpts, partial(_factorize_block, window), schema
    )


def find_repeats(
    documents: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find and remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Earlier
    means a smaller ``doc_id`` or an earlier start in the same text, based on the original input.

    Returns one row per input row: ``doc_id``; ``text`` without the repeated words and their
    trailing whitespace; ``n_words`` before removal; ``n_removed``; and ``spans``, each with its
    ``start`` and ``length`` in words and the ``source_id`` and ``source_start`` of an earlier
    occurrence. Spans may overlap. ``block_bytes`` may change the spans, but never the words they
    cover.

    Null text stays null and has no words. Rows with a null id sort last, and rows with equal ids
    keep their read order, so the second of two identical rows is the duplicate. Texts are never
    truncated. Empty input returns no rows.
    """
    corpus = BlockedCorpus.store(documents.select("doc_id", "text"), block_bytes)
    return _factorize_corpus(corpus, window).drop("others")


def remove_repeats(
    documents: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages as in ``find_repeats``, preserving all input rows and columns."""
    corpus = BlockedCorpus.store(documents, block_bytes)
    return corpus.as_documents(_factorize_corpus(corpus, window))
