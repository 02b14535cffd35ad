"""Test sampling and fold assignment against a full sort of the keys by seeded hash."""

import hashlib

import pytest

from larderlab.operators.sampling import (
    sample_exact,
    sample_top_rows,
    train_test_split,
    with_folds,
)


def sort_by_seeded_hash(keys, seed):
    return sorted(
        keys, key=lambda key: hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    )


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize(
    ("rows", "fraction", "size"),
    [(100, 0.29, 29), (99, 0.01, 0), (2_999, 0.01, 29), (7, 1, 7)],
)
def test_sample_size_is_exact_regardless_of_partitioning(spark, rows, fraction, size):
    for partitions, seed in ((1, 42), (7, 42), (3, -5)):
        sample_df = sample_exact(
            spark.range(-3, rows - 3, 1, partitions), fraction, "id", seed
        )
        assert ids(sample_df) == sorted(
            sort_by_seeded_hash(range(-3, rows - 3), seed)[:size]
        )


def test_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_exact(spark.range(10), 1.5, "id", 42)


def test_sample_top_rows_excludes_rows_past_cutoff(spark):
    df = spark.range(301).selectExpr("id", "-id AS backwards")
    sample_df = sample_top_rows(df, 0.5, 0.1, ["backwards"], "id", 42)
    assert ids(sample_df) == sorted(sort_by_seeded_hash(range(151, 301), 42)[:15])


@pytest.mark.parametrize(
    "sizes",
    [(4, 4, 4, 4, 7), (1, 1, 1, 1, 1), (0, 0, 0, 0, 4), (600, 600, 600, 600, 601)],
)
def test_folds_follow_hash_order_with_remainder_in_last_fold(spark, as_if_large, sizes):
    folds_df = with_folds(spark.range(sum(sizes)), 5, "id", 42)
    folds = [fold for fold, size in enumerate(sizes, start=1) for _ in range(size)]
    assert dict(folds_df.collect()) == dict(
        zip(sort_by_seeded_hash(range(sum(sizes)), 42), folds)
    )


def test_training_set_is_complement_of_test_fold(spark):
    train_df, test_df = train_test_split(with_folds(spark.range(23), 5, "id", 42), 2)
    assert len(ids(test_df)) == 4 and sorted(ids(train_df) + ids(test_df)) == list(
        range(23)
    )
