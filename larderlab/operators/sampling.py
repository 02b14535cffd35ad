"""Deterministic, exact-size samples and folds that depend only on a seed and the set of keys.

Rows are sampled in the order of a seeded hash of their unique key. To avoid sorting or shuffling
the input, each operator finds a few hash cutoffs and compares every row against them.
The input is read several times, so it should be stored or checkpointed.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    row_number,
    struct,
    substring,
)

from larderlab.functions.labels import first_match
from larderlab.operators.ranking import number_rows
from larderlab.runtime import materialize

# Maximum number of sampling keys that one task sorts to find a cutoff.
SORTED_TICKETS = 1_000_000

_DIGITS_PER_PASS = 2


def sampling_key(key: str, seed: int) -> Column:
    """Build the sort key for sampling: the MD5 digest of ``<seed>:<key>``, with the key as tiebreaker."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return struct(digest.alias("digest"), col(key).alias("key"))


def _refine_prefix(prefix: str, rank: int, counts: Counter) -> tuple[str, int]:
    """Return the longer hash prefix that contains ``rank``, and the relative rank within it."""
    for child_prefix in sorted(
        candidate for candidate in counts if candidate.startswith(prefix)
    ):
        if rank <= counts[child_prefix]:
            return child_prefix, rank
        rank -= counts[child_prefix]
    raise ValueError("The draw asks for more rows than there are")


def _find_hash_cutoffs(
    df: DataFrame, key: str, seed: int, ranks_fn: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return the sampling keys at the positive ranks in ``ranks_fn(row_count)``, in ascending order.

    Digests are uniformly distributed, so counting by prefix narrows the search 256-fold per pass.
    """
    hashes_df = df.select(sampling_key(key, seed).alias("ticket")).select("ticket.*")

    def with_prefix(prefix_len: int) -> DataFrame:
        return hashes_df.withColumn("prefix", substring("digest", 1, prefix_len))

    def count_prefixes(prefix_len: int) -> Counter:
        return Counter(
            dict(with_prefix(prefix_len).groupBy("prefix").count().collect())
        )

    prefix_len = _DIGITS_PER_PASS
    counts = count_prefixes(prefix_len)
    targets = [("", rank) for rank in ranks_fn(counts.total()) if rank > 0]
    if not targets:
        return []
    while True:
        targets = [_refine_prefix(prefix, rank, counts) for prefix, rank in targets]
        hashes_df = with_prefix(prefix_len).filter(
            col("prefix").isin([prefix for prefix, _ in targets])
        )
        if (
            all(counts[prefix] <= SORTED_TICKETS for prefix, _ in targets)
            or prefix_len >= 32
        ):
            break
        hashes_df = materialize(hashes_df)
        prefix_len += _DIGITS_PER_PASS
        counts = count_prefixes(prefix_len)

    rank = row_number().over(Window.partitionBy("prefix").orderBy("digest", "key"))
    ranked_df = hashes_df.withColumn("place", concat_ws(":", "prefix", rank))
    cutoffs_df = ranked_df.filter(
        col("place").isin([f"{prefix}:{rank}" for prefix, rank in targets])
    )
    key_type = df.schema[key].dataType
    return [
        struct(lit(digest).alias("digest"), lit(value).cast(key_type).alias("key"))
        for digest, value in sorted(cutoffs_df.select("digest", "key").collect())
    ]


def _sample_by_hash(
    df: DataFrame, key: str, seed: int, size_fn: Callable[[int], int]
) -> DataFrame:
    cutoffs = _find_hash_cutoffs(df, key, seed, lambda row_count: [size_fn(row_count)])
    return df.filter(sampling_key(key, seed) <= cutoffs[0]) if cutoffs else df.limit(0)


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float to its exact decimal fraction, so that 0.29 of 100 rows is 29 rows, not 28."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def sample_exact(df: DataFrame, fraction: float, key: str, seed: int) -> DataFrame:
    """Sample exactly ``floor(fraction * n)`` of the n rows, without replacement."""
    return _sample_by_hash(
        df, key, seed, lambda row_count: int(_to_exact_fraction(fraction) * row_count)
    )


def sample_top_rows(
    df: DataFrame,
    top_fraction: float,
    fraction: float,
    order_by: Sequence[str],
    key: str,
    seed: int,
) -> DataFrame:
    """Sample ``fraction`` of the first ``top_fraction`` of rows by ``order_by``, adding ``row_no``."""
    numbered_df = materialize(number_rows(df, order_by, "row_no").drop("row_no_total"))
    top_size = _to_exact_fraction(top_fraction) * numbered_df.count()
    top_df = numbered_df.filter(col("row_no") <= int(top_size))
    return _sample_by_hash(
        top_df, key, seed, lambda _: int(_to_exact_fraction(fraction) * top_size)
    )


def with_folds(df: DataFrame, num_folds: int, key: str, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` with ``floor(n / num_folds)`` rows each; the remainder goes to the last."""
    cutoffs = _find_hash_cutoffs(
        df, key, seed, lambda n: [n // num_folds * f for f in range(1, num_folds)]
    )
    fold_cases = [
        (col("fold") <= cutoff, fold) for fold, cutoff in enumerate(cutoffs, start=1)
    ]
    hashed_df = df.withColumn("fold", sampling_key(key, seed))
    return hashed_df.withColumn(
        "fold", first_match([*fold_cases, (lit(True), num_folds)])
    )


def train_test_split(df: DataFrame, test_fold: int) -> tuple[DataFrame, DataFrame]:
    """Split into training and test rows, holding out ``test_fold``."""
    return df.filter(col("fold") != test_fold), df.filter(col("fold") == test_fold)


def replicate_per_fold(
    df: DataFrame, folds: Sequence[int], output_col: str
) -> DataFrame:
    """Replicate each row once per held-out fold, with the fold number in ``output_col``."""
    return df.withColumn(output_col, explode(lit(list(folds)).cast("array<int>")))
