"""Tests for substring deduplication against a brute-force sliding-window reference. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larderlab.llm import queries, queries_sql
from larderlab.llm.lempel_ziv import ReferenceIndex
from larderlab.llm.repeats import remove_repeats, find_repeats
from larderlab.llm.words import split_words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.llm.definitions import remove_repeated_spans, words_of
from tests.support import assert_same_rows, get_physical_plan


def assert_matches_reference(result_rows, input_rows, window):
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
            " ".join(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            input_rows, remove_repeated_spans(input_rows, window), strict=True
        )
    ]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text)))
        for r in result_rows
    ]
    assert_same_rows(actual, expected)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0é \t\n\x1c ", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    words = [word for text in texts for word in words_of(text)]
    assert np.diff(tokenized.borders).tolist() == [
        len(words_of(text)) for text in texts
    ]
    pairs = set(zip(words, tokenized.hashes().tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len({word_hash for _, word_hash in pairs})


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 6))
def test_lz_factors_cover_words_in_repeated_windows(texts, window):
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    index = ReferenceIndex(pa.array([text for _, text in rows]), window)
    words = "".join(texts)
    covered = set()
    for start, length, source in index.factors(np.ones(len(rows), bool)):
        assert (
            source < start
            and words[start : start + length] == words[source : source + length]
        )
        covered.update(range(start, start + length))
    uncovered_words = [
        word for position, word in enumerate(words) if position not in covered
    ]
    assert uncovered_words == [
        word
        for retained_words in remove_repeated_spans(rows, window)
        for word in retained_words
    ]


def test_finds_window_spanning_factor_boundary():
    index = ReferenceIndex(pa.array(["a b c d", "c d e f", "a b c d e f"]), 4)
    assert list(index.factors(np.ones(3, bool))) == [(8, 4, 0), (10, 4, 4)]


@pytest.mark.parametrize(("window", "vocabulary"), [(20, 50_000), (12, 2)])
def test_shuffled_multi_block_input_matches_reference(spark, window, vocabulary):
    rng = random.Random(7)
    passages = [random_text(-n, 15 * n, vocabulary) for n in range(1, 14)]
    rows = []
    for doc_id in range(120):
        shared_text = replace_words(
            rng.choice(passages), rng.randrange(6), rng.randrange(3)
        )
        filler_text = random_text(100 + doc_id, rng.randrange(90), vocabulary)
        rows.append(
            (doc_id, "\n".join(rng.sample([filler_text, shared_text, passages[1]], 2)))
        )
    shuffled_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    result_df = find_repeats(shuffled_df, window, block_bytes=3000)
    assert "Bucketed: true" in get_physical_plan(result_df)
    actual = result_df.collect()
    text_by_id = dict(rows)
    assert_matches_reference(actual, rows, window)
    for row in actual:
        for start, length, source_id, source_start in row.spans:
            source_words = words_of(text_by_id[source_id])[
                source_start : source_start + length
            ]
            assert (
                words_of(text_by_id[row.doc_id])[start : start + length] == source_words
            )
            assert len(source_words) >= window and (source_id, source_start) < (
                row.doc_id,
                start,
            )


def test_edge_case_rows_match_reference(odd_documents):
    assert_matches_reference(find_repeats(odd_documents).collect(), EDGE_CASE_ROWS, 20)


def test_remove_repeats_preserves_other_columns_and_whitespace(spark):
    passage = random_text(1, 20)
    rows = [
        (1, f" {passage}\n"),
        (2, f"a\tb\n\n{passage} c\r\n"),
        (3, None),
        (4, passage),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows, clashing=True))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected = [rows[0], (2, "a\tb\n\nc\r\n"), (3, None), (4, "")]
    assert sorted(deduplicated_df.collect()) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_repeats(no_documents):
    assert find_repeats(no_documents).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, small_dir):
    result_df = queries.repeated_passages(spark, small_dir)
    assert_matches_sql(result_df, small_dir, "documents", queries_sql.REPEATED_PASSAGES)
