"""Tests for sequence packing against the reference tokenizer and known optima. All texts are synthetic."""

import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larderlab.llm import queries
from larderlab.llm.byte_pairs import TextEncoder, resolve_tokenizer_path
from larderlab.llm.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    size_classes,
    solve_relaxation,
)
from larderlab.llm.packing import assemble_sequences, pack_documents, assign_sequences
from larderlab.sources.literals import literal_table
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.llm.definitions import assert_contiguous_packing

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "'s", "'", "é", "<|endoftext|>", "\0", "the"]
)


@pytest.fixture(scope="module", params=[queries.BYTE_PAIRS, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = resolve_tokenizer_path(request.param).read_bytes()
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_vocabulary_and_latin_characters_match_reference_tokenizer(byte_pairs):
    tokenizer = Tokenizer.from_file(str(byte_pairs))
    texts = tokenizer.decode_batch(
        [[token] for token in range(tokenizer.get_vocab_size())]
    )
    texts += [f"a{char}b {char}{char} 1{char}." for char in map(chr, range(0x260))]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        TextEncoder(byte_pairs.read_bytes()).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_knapsack_finds_best_pattern_per_size():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, -0.2, 0.26, 0.39])
    feasible_patterns = [
        p for p in map(np.array, product(range(9), repeat=4)) if p @ sizes <= 25
    ]
    best_values = [max(p @ prices for p in feasible_patterns if p[i]) for i in range(4)]
    patterns = find_best_patterns(sizes, prices, 25)
    assert (
        patterns @ prices == pytest.approx(best_values)
        and (patterns @ sizes <= 25).all()
    )


def test_lp_relaxation_reaches_textbook_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97])
    patterns, pattern_counts = solve_relaxation(sizes, demands, 100)
    assert pattern_counts.sum() == pytest.approx(452.25, abs=0.5)
    assert pattern_counts @ patterns == pytest.approx(demands)
    assert sum(count for _, count in solve_cutting_stock(sizes, demands, 100)) <= 454


@pytest.mark.parametrize("scale", [1, 10**8])
def test_packing_plan_meets_demand_exactly_with_low_padding(scale):
    sampled_lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, 30_000).astype(int) % 2048 + 1
    )
    lengths, counts = np.unique(
        np.append(sampled_lengths, [350] * 15_000), return_counts=True
    )
    sizes, demands = size_classes(lengths, scale * counts, 128)
    patterns, pattern_counts = map(
        np.array, zip(*solve_cutting_stock(sizes, demands, 2048))
    )
    assert (pattern_counts @ patterns == demands).all() and (
        patterns @ sizes <= 2048
    ).all()
    assert scale * lengths @ counts > 0.99 * 2048 * pattern_counts.sum()


def test_assignment_is_independent_of_partitioning_with_skewed_lengths(
    spark, as_if_large
):
    rows = [(i, 0, 30 if i % 3 == 0 else 1 + i * i % 64, -1) for i in range(900)]
    chunks_df = literal_table(
        spark, rows, "doc_id long, start long, length long, offset long"
    )
    baseline, repartitioned = (
        sorted(assign_sequences(chunks_df.repartition(n), 64).collect()) for n in (1, 5)
    )
    assert baseline == repartitioned and len(baseline) == len(rows)
    assert_contiguous_packing(baseline, 64)
    _, pattern_counts = solve_relaxation(
        *np.unique([row[2] for row in rows], return_counts=True), 64
    )
    assert len({chunk.sequence_id for chunk in baseline}) == np.ceil(
        pattern_counts.sum()
    )
    with pytest.raises(ValueError, match="length from 1 to 32"):
        assign_sequences(chunks_df, 32)


def test_sequences_contain_each_edge_case_token_exactly_once(odd_documents, byte_pairs):
    tokenizer = Tokenizer.from_file(str(byte_pairs))
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, ids[start : start + 512]) for start in range(0, len(ids), 512)
        )
    packed_df = pack_documents(odd_documents, byte_pairs, 512, slack=np.inf)
    actual = Counter()
    for row in assemble_sequences(packed_df, 512, pad_id=70_000).collect():
        ids, ends = np.frombuffer(row.ids, "<u4").tolist(), [
            *row.offsets[1:],
            row.length,
        ]
        assert ids[row.length :] == [70_000] * (512 - row.length) * (
            row.length.bit_count() > 1
        )
        actual.update(
            (doc_id, tuple(ids[start:end]))
            for doc_id, start, end in zip(row.doc_ids, row.offsets, ends)
        )
    assert actual == expected


@pytest.mark.parametrize("tokens", [35, 56, 64 + 44])
def test_splits_poorly_fitting_documents_to_reduce_padding(spark, byte_pairs, tokens):
    tokenizer = Tokenizer.from_file(str(byte_pairs))
    full_encodings = tokenizer.encode_batch(
        [random_text(seed, 200) for seed in range(300)]
    )
    texts = tokenizer.decode_batch(
        [encoding.ids[: tokens - 1] for encoding in full_encodings]
    )
    chunks = pack_documents(
        make_documents_df(spark, enumerate(texts)), byte_pairs, 64
    ).collect()
    assert assert_contiguous_packing(chunks, 64) < 0.02
    ids_by_doc = [[] for _ in texts]
    for chunk in sorted(chunks):
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length
        )
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert ids_by_doc == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_empty_input_returns_no_chunks(no_documents, byte_pairs):
    assert pack_documents(no_documents, byte_pairs).isEmpty()


def test_sample_corpus_is_fully_packed_with_low_padding(
    spark, small_dir, small_rows, byte_pairs
):
    tokenizer = Tokenizer.from_file(str(byte_pairs))
    ids_by_doc = {
        i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for i, text in small_rows
    }
    chunks = sorted(queries.packed_pieces(spark, small_dir).collect())
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert assert_contiguous_packing(chunks, 2048) < 0.02
