"""Tests for HyperMinHash and near-duplicate grouping against an all-pairs reference. All texts are synthetic."""

import random

import numpy as np
import pytest

from larderlab.llm import hyperminhash, queries, queries_sql
from larderlab.llm.components import connected_components
from larderlab.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from larderlab.sources.literals import literal_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents_df,
    replace_words,
    random_text,
)
from tests.llm.definitions import least_reachable, near_duplicate_groups, make_shingles
from tests.support import assert_same_rows


def make_sketch_pairs(num_pairs, size, overlap):
    """Build sketches for pairs of equally sized random sets that share ``overlap`` elements."""
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 2 * size - overlap), np.uint64
    )
    return [
        hyperminhash.build_sketches(np.sort(part))
        for part in (hashes[:, :size], hashes[:, -size:])
    ]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 3 << 56 | 0b0001_1010101011 << 42
    registers = hyperminhash.build_sketches(
        [np.array([min_hash, min_hash | 1 << 55], np.uint64)]
    )[0]
    assert registers[3] == 4 << 10 | 0b1010101011 and np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_mean():
    left, right = make_sketch_pairs(150, 2000, 0)
    mean_collisions = ((left[:, None] == right) & (right > 0)).sum(axis=2).mean()
    assert hyperminhash.expected_collisions(2000, np.array([2000])) == pytest.approx(
        mean_collisions, 0.15
    )


@pytest.mark.parametrize("size", [9, 90, 900])
def test_pairs_at_threshold_share_a_band_and_pass_jaccard_filter(size):
    left, right = make_sketch_pairs(300, size, size * 8 // 9)
    assert (
        (SimilarityConfig().bands(left) == SimilarityConfig().bands(right))
        .any(axis=1)
        .all()
    )
    assert not (
        SimilarityConfig().bands(left[1:]) == SimilarityConfig().bands(right[:-1])
    ).any()
    sizes = np.array([size])
    results = [
        hyperminhash.estimate_jaccard(a, size, b[None], sizes)
        for a, b in zip(left, right)
    ]
    estimates, num_compared = np.concatenate(results, axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert hyperminhash.may_reach_threshold(estimates, num_compared, 0.8).all()


def test_skewed_buckets_do_not_drop_edges(spark, monkeypatch, as_if_large):
    for name, value in dict(
        CHUNK_SHINGLES=4000, SAMPLED_ONE_IN=2, COMMON_IN_SAMPLE=10
    ).items():
        monkeypatch.setattr(f"larderlab.llm.near_duplicates.{name}", value)
    rng = random.Random(3)
    base_text = random_text(1, 100)
    passage = random_text(2, 100)
    texts = [replace_words(base_text, seed, 1 + seed % 4) for seed in range(70)]
    texts += [
        f"{passage} {random_text(10 + seed // 2, 16 + seed % 2)}" for seed in range(50)
    ]
    texts += [random_text(3, 50)] * 45 + [random_text(4, 100)]
    for seed in range(12):
        texts.append(replace_words(texts[-1], seed, 2))
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    expected = near_duplicate_groups(rows, 5, 80)
    assert 30 < len({root for _, root in expected.values()}) < 100
    shuffled_df = make_documents_df(spark, rng.sample(rows, len(rows)))
    actual = (
        group_near_duplicates(shuffled_df, block_bytes=20_000)
        .drop("registers")
        .collect()
    )
    assert_same_rows(
        actual, [(i, size, root, i == root) for i, (size, root) in expected.items()]
    )


def test_connected_components_merge_edges_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("larderlab.llm.components.LINKS_PER_TASK", 25)
    rng = random.Random(5)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 301),
        (7, 7),
    ]
    edges_df = literal_table(spark, rng.sample(edges, len(edges)), "a long, b long")
    nodes = {node for edge in edges for node in edge}
    assert dict(connected_components(edges_df).collect()) == least_reachable(
        nodes, edges
    )


# Maps the index of each near-duplicate in ``EDGE_CASE_ROWS`` to the ID of the earlier row it duplicates.
EDGE_CASE_DUPLICATES = {5: 4, 7: 6, 14: 2**62}


def test_groups_edge_case_rows(odd_documents):
    expected = [
        (
            doc_id,
            len(make_shingles(text, 5)),
            EDGE_CASE_DUPLICATES.get(i, doc_id),
            i not in EDGE_CASE_DUPLICATES,
        )
        for i, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        group_near_duplicates(odd_documents).drop("registers").collect(), expected
    )


def test_deduplication_keeps_one_full_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in EDGE_CASE_DUPLICATES
    ]
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(deduplicated_df.collect(), expected)


def test_empty_input_returns_no_groups(no_documents):
    assert group_near_duplicates(no_documents).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, medium_dir):
    result_df = queries.near_duplicate_groups(spark, medium_dir)
    assert_matches_sql(
        result_df, medium_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
