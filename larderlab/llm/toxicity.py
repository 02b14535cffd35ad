"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is, with a small *leak* term for unexplained labels:

    P(document) = 1 - (1 - leak) * product over sentences of (1 - P(sentence))

A sentence's score is a logistic function of the weights of its features (*cues*), shifted to 0 when
none are present, so length alone never makes a text toxic. Features are lowercased words and their
stems, which also match unseen inflections. The weights are the maximum a posteriori (MAP) estimate
under this noisy-OR model (Maron and Lozano-Perez, 1998); no sentence-level labels are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, log, when, xxhash64

from larderlab.llm.batches import (
    to_list_array,
    from_byte_buffer,
    slice_batches,
    with_memory_release,
    find_run_starts,
    slice_bounds,
    to_byte_buffer,
)
from larderlab.llm.corpus import sanitized_text, write_scratch
from larderlab.llm.samples import sample_doc_ids
from larderlab.llm.words import find_words, hash_ranges, is_space, shingle_sets
from larderlab.runtime import materialize
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable

THRESHOLD = 0.7

# Minimum score for a sentence to be flagged as toxic.
SENTENCE_THRESHOLD = 0.5

# Training limits: number of labelled documents, their total bytes, and vocabulary size.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_BYTES = 64 << 20
MOST_CUES = 8192

_STEM_BYTES = (4, 5, 6, 7)

# Logit of a sentence with no features, and standard deviation of the prior on each weight.
_BIAS, _PRIOR_SPREAD = -7.0, 4.0

# Maximum distinct sentences counted per feature and document; minimum toxic/clean frequency ratio.
_MOST_SENTENCES, _LEAST_ODDS = 3, 4

# Bottom-k shingle sketch size. A sample with half its sketch already seen is a near-duplicate.
_MARKS = 12

_GRADIENT_STEPS = 400

_MODEL_SCHEMA = "cues array<long>, weights array<double>, leak double"


class _Sentences:
    """A batch of texts split into sentences at newlines and at whitespace after . ! or ?"""

    def __init__(self, texts: pa.Array):
        data, self.text_borders = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary[2:] = is_terminator[:-1] & is_space(data[1:])
        is_boundary[1:] |= data == ord("\n")
        is_boundary[self.text_borders] = True
        self.cuts = np.flatnonzero(is_boundary)
        self.texts = from_byte_buffer(data, self.cuts, pa.string())
        self.borders = np.searchsorted(self.cuts, self.text_borders)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.borders))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and of each shorter stem of it."""
        data, offsets = to_byte_buffer(pc.utf8_lower(self.texts))
        is_delimiter = (data < 0x80) & ((data < ord("a")) | (data > ord("z")))
        is_delimiter &= (data < ord("0")) | (data > ord("9"))
        # UTF-8 lead bytes of Latin-1 symbols, general punctuation and symbols, and emoji.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
            is_delimiter[
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
            ] = True
        words = find_words(data, offsets, is_delimiter)
        sentence_idx = np.repeat(np.arange(len(self.texts)), np.diff(words.borders))
        indices = [sentence_idx]
        hashes = [words.hashes()]
        lengths = words.ends - words.starts
        for size in _STEM_BYTES:
            word_idx = np.flatnonzero(lengths > size)
            indices.append(sentence_idx[word_idx])
            hashes.append(
                ~hash_ranges(data, words.starts[word_idx], np.full(len(word_idx), size))
            )
        return np.concatenate(indices), np.concatenate(hashes).view(np.int64)

    def cued(self, vocab: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, feature index) matches against a sorted vocabulary."""
        sentence_idx, hashes = self.features()
        feature_idx = (
            pc.index_in(hashes, pa.array(vocab, pa.int64())).fill_null(-1).to_numpy()
        )
        return np.divmod(
            np.unique((sentence_idx * len(vocab) + feature_idx)[feature_idx >= 0]),
            max(len(vocab), 1),
        )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - P(sentence))``, which is additive under a noisy-OR."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their weights, and the baseline score (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        row = self.cues.tolist(), self.weights.tolist(), self.leak
        StoredTable(spark, path).replace(literal_table(spark, [row], _MODEL_SCHEMA))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        vocab, weights, leak = StoredTable(spark, path).read().first()
        return cls(np.array(vocab, np.int64), np.array(weights, float), leak)

    def assessment(self, text: Column) -> Column:
        """Return a struct column with the text's ``score`` and its flagged ``sentences``."""
        sentence_type = "struct<start long, end long, score double, text string>"

        @arrow_udf(f"struct<score double, sentences array<{sentence_type}>>")
        def assess(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(texts[rows]) for rows in slice_bounds(texts)]
            )

        return assess(text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_idx, feature_idx = sentences.cued(self.cues)
        hazards = _hazard(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.texts))
        )
        scores = 1 - (1 - self.leak) * np.exp(
            -np.bincount(sentences.document, hazards, len(texts))
        )
        flagged_idx = np.flatnonzero(-np.expm1(-hazards) >= SENTENCE_THRESHOLD)
        doc_offsets = sentences.text_borders[sentences.document[flagged_idx]]
        spans = pa.StructArray.from_arrays(
            [
                sentences.cuts[flagged_idx] - doc_offsets,
                sentences.cuts[flagged_idx + 1] - doc_offsets,
                -np.expm1(-hazards[flagged_idx]),
                sentences.texts.take(flagged_idx),
            ],
            ["start", "end", "score", "text"],
        )
        spans_by_doc = to_list_array(
            spans, np.searchsorted(flagged_idx, sentences.borders)
        )
        return pa.StructArray.from_arrays(
            [scores, spans_by_doc], ["score", "sentences"]
        )


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts by id hash, dropping near-duplicates that share a label.

    Duplicates are not independent evidence: counting each would make all their words look predictive.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    sampled_labels = valid_labels.join(
        broadcast(sample_doc_ids(valid_labels, max_docs)), "doc_id", "left_semi"
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    texts = documents.select(
        "doc_id", xxhash64("doc_id").alias("draw"), sanitized_text()
    ).join(broadcast(doc_labels), "doc_id")
    sample = write_scratch(
        texts.groupBy("draw", "toxic").agg(F.max("text").alias("text"))
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sketches = [
                shingles[:_MARKS].view(np.int64)
                for shingles in shingle_sets(batch["text"], 3)
            ]
            summary = batch.select(["draw", "toxic"])
            summary = summary.append_column(
                "size", pa.array(np.diff(to_byte_buffer(batch["text"])[1]))
            )
            yield summary.append_column(
                "marks", pa.array(sketches, pa.list_(pa.int64()))
            )

    schema = "draw long, toxic boolean, size long, marks array<long>"
    summaries = sample.mapInArrow(compute_sketches, schema)
    selected = []
    seen_shingles = {False: set(), True: set()}
    remaining_bytes = max_bytes
    for id_hash, is_toxic, size, sketch in sorted(summaries.collect()):
        if size <= remaining_bytes and 2 * len(
            seen_shingles[is_toxic].intersection(sketch)
        ) < max(len(sketch), 1):
            selected.append((id_hash,))
            seen_shingles[is_toxic].update(sketch)
            remaining_bytes -= size
    selected_df = literal_table(documents.sparkSession, selected, "draw long")
    return sample.join(broadcast(selected_df), "draw")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the distinct sentences containing each feature, by label and capped per document."""
    for batch in slice_batches(batches):
        sentences = _Sentences(batch["text"])
        text_codes = sentences.texts.dictionary_encode().indices.to_numpy()
        is_first = np.zeros(len(text_codes), bool)
        _, first_idx = np.unique(
            sentences.document * len(text_codes) + text_codes, return_index=True
        )
        is_first[first_idx] = True
        sentence_idx, hashes = sentences.features()
        encoded = pa.array(hashes).dictionary_encode()
        vocab_size = max(len(encoded.dictionary), 1)
        pairs = np.sort(
            (sentence_idx * vocab_size + encoded.indices.to_numpy())[
                is_first[sentence_idx]
            ]
        )
        sentence_idx, feature_idx = np.divmod(pairs[find_run_starts(pairs)], vocab_size)
        pairs = sentences.document[sentence_idx] * vocab_size + feature_idx
        pairs, counts = np.unique(pairs, return_counts=True)
        doc_idx, feature_idx = np.divmod(pairs, vocab_size)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_idx]
        counts = np.minimum(counts, _MOST_SENTENCES)
        counts_by_label = {
            label: np.bincount(
                feature_idx, counts * mask, len(encoded.dictionary)
            ).astype(float)
            for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
        }
        yield pa.record_batch({"cue": encoded.dictionary, **counts_by_label})


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features most associated with toxicity, their initial weights and confidences.

    Features are ranked by log-likelihood ratio (LLR). Confidence reflects how far the LLR exceeds
    the maximum expected by chance for this number of features.
    """
    toxic, clean = col("toxic"), col("clean")
    partial_counts = sample.mapInArrow(
        with_memory_release(_count_features), "cue long, toxic double, clean double"
    )
    counts = materialize(
        partial_counts.groupBy("cue")
        .sum("toxic", "clean")
        .toDF(*partial_counts.columns)
    )
    toxic_total, clean_total, num_features = counts.agg(
        F.sum(toxic), F.sum(clean), F.count("*")
    ).first()
    if not (toxic_total and clean_total):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0)

    def llr_term(count: Column, total: float) -> Column:
        expected = (toxic + clean) * total / (toxic_total + clean_total)
        return when(count > 0, count * log(count / expected)).otherwise(0)

    llr = (llr_term(toxic, toxic_total) + llr_term(clean, clean_total)).alias(
        "evidence"
    )
    candidates = counts.filter(
        (toxic > 1) & (toxic / toxic_total >= _LEAST_ODDS * clean / clean_total)
    )
    top_features = (
        candidates.select("*", llr).orderBy(desc("evidence"), "cue").limit(max_features)
    )
    vocab, toxic, clean, llr = (
        c.to_numpy() for c in top_features.toArrow().sort_by("cue").columns
    )
    initial_weights = np.minimum(np.log((toxic + 0.5) / (clean + 0.5)), 3) - _BIAS
    return vocab, initial_weights, _logistic(llr - 1.5 * np.log(num_features))


def _fit(
    bags: pa.Table, initial_weights: np.ndarray, confidence: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute MAP estimates of the weights and the leak using projected gradient descent.

    Each weight's prior mean is its initial value scaled by its confidence, so a low-confidence
    feature keeps a nonzero weight only if it explains labels that no other feature does.
    """
    is_toxic = bags["toxic"].to_numpy()
    batch_sentence_idx, feature_idx = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentences", "cues")
    )
    bag_idx = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    run_starts = find_run_starts(bag_idx << 32 | batch_sentence_idx)
    doc_idx = bag_idx[run_starts]
    run_lengths = np.diff(run_starts, append=len(feature_idx))
    sentence_idx = np.repeat(np.arange(len(run_starts)), run_lengths)
    weights = initial_weights.copy()
    leak = 0.02
    grad_sq_sum = np.full(len(initial_weights), 1e-4)
    for _ in range(_GRADIENT_STEPS):
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(run_starts))
        hazards = leak + np.bincount(doc_idx, _hazard(weight_sums), len(bags))
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        grad_terms = (hazard_grad[doc_idx] * _logistic(_BIAS + weight_sums))[
            sentence_idx
        ]
        gradient = (
            np.bincount(feature_idx, grad_terms, len(initial_weights))
            + (weights - confidence * initial_weights) / _PRIOR_SPREAD**2
        )
        grad_sq_sum = 0.99 * grad_sq_sum + gradient**2
        weights = np.maximum(weights - gradient / np.sqrt(grad_sq_sum), 0)
        # Re-estimate the leak as the smoothed fraction of documents with unexplained toxic labels.
        leak = (np.sum(is_toxic * leak / -np.expm1(-hazards)) + 0.5) / (len(bags) + 25)
    return weights, float(-np.expm1(-leak))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    max_features: int = MOST_CUES,
) -> ToxicityModel:
    """Train a sentence-level toxicity model on documents whose ``labels.toxic`` is 0 or 1.

    Training uses a sample of full texts, limited by ``sample_documents`` and ``sample_bytes``. Spark
    counts and extracts the features; only the index lists are collected to the driver for the fit.

    Other labels and null ids are ignored. An id with multiple labels is toxic if any label is, and
    an id with multiple texts uses the lexicographic maximum. Unless both classes are present, the
    model has no features and gives every text the same score, below ``THRESHOLD``.
    """
    sample = _sample_training_texts(documents, labels, sample_documents, sample_bytes)
    vocab, initial_weights, confidence = _select_features(sample, max_features)

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences = _Sentences(batch["text"])
            sentence_idx, feature_idx = sentences.cued(vocab)
            offsets = np.searchsorted(sentence_idx, sentences.borders)
            index_lists = [
                to_list_array(values.astype(np.int32), offsets)
                for values in (sentence_idx, feature_idx)
            ]
            yield pa.record_batch(
                [batch["draw"], batch["toxic"], *index_lists], column_names
            )

    column_names = ["draw", "toxic", "sentences", "cues"]
    bags = sample.mapInArrow(
        build_bags, "draw long, toxic boolean, sentences array<int>, cues array<int>"
    )
    weights, leak = _fit(bags.toArrow().sort_by("draw"), initial_weights, confidence)
    return ToxicityModel(vocab[weights > 0], weights[weights > 0], leak)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each full text from 0 to 1 and locate its toxic sentences.

    Returns one row per input row: ``doc_id``, ``score``, ``predicted`` (1 at or above ``threshold``)
    and the flagged ``sentences``, each with ``start`` and ``end`` byte offsets, ``score`` and ``text``.
    Scores depend only on the text; null or empty text gets the model's leak. Duplicate rows and null
    ids are scored like any others. Empty input returns no rows.
    """
    scored = documents.select(
        "doc_id", model.assessment(sanitized_text()).alias("found")
    )
    predicted = (col("found.score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", "found.score", predicted, "found.sentences")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the documents that ``score_toxicity`` classifies as toxic, preserving all columns."""
    return documents.filter(model.assessment(sanitized_text())["score"] < threshold)
