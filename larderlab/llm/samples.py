"""Size-limited document sampling for training."""

from pyspark.sql import DataFrame

from larderlab.functions.numbers import seeded_uniform


def sample_doc_ids(df: DataFrame, max_docs: int, seed: int = 0) -> DataFrame:
    """Return a hash-based sample of up to ``max_docs`` distinct ``doc_id`` values.

    Rows are prefiltered to about twice the sample size to keep the sort small.
    """
    sample_key = seeded_uniform(seed, "doc_id")
    candidates = (
        df.select("doc_id")
        .dropna()
        .filter(sample_key <= 2 * max_docs / max(df.count(), 1))
    )
    return candidates.distinct().orderBy(sample_key, "doc_id").limit(max_docs)
