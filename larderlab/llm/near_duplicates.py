"""Near-duplicate detection with HyperMinHash LSH, verified by exact Jaccard similarity.

Documents whose sketches match in a band share an LSH *bucket* (the ``bin`` column) and form
candidate pairs. A bucket may hold a third of the corpus, so its pairs are never enumerated:

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Candidates are sorted to co-locate similar documents, then split into *chunks* of bounded size.
   A bucket's members within one chunk form a *cell*. Each task compares two chunks at a time, skips
   documents that are already connected, and emits only edges that merge components.
3. Every cell is first compared with the first cell of its bucket. This takes linear work, resolves
   buckets of up to two cells, and merges a large group of near-duplicates into one component.
4. In the remaining buckets, documents are pruned if too few of their shingles occur outside their
   component, e.g. when they share only a passage. Every cell not entirely in its bucket's main
   component is then compared with all cells of the bucket, covering all cross-component pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from larderlab.functions.matrices import to_lists
from larderlab.llm import hyperminhash
from larderlab.llm.batches import (
    to_list_array,
    counts_to_offsets,
    from_byte_buffer,
    slice_batches,
    with_spooled_output,
    find_run_starts,
    to_byte_buffer,
)
from larderlab.llm.components import connected_components
from larderlab.llm.corpus import BLOCK_BYTES, BlockedCorpus, id_sort_key, write_scratch
from larderlab.llm.words import set_digest, shingle_sets
from larderlab.operators.joins import broadcast_if_small, join_skewed
from larderlab.operators.ranking import running_totals
from larderlab.runtime import materialize, materialize_with_count

# Shingles per chunk, and the minimum weight of a document, which also caps documents per chunk.
CHUNK_SHINGLES, LEAST_SHINGLES = 250_000, 500

# A key is hot if it occurs more than COMMON_IN_SAMPLE times in a 1/SAMPLED_ONE_IN document sample.
SAMPLED_ONE_IN, COMMON_IN_SAMPLE = 64, 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``shingle_words``) and Jaccard similarity threshold (``percent``)."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage lies between 1 and 100"
            )

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys of each sketch."""
        return hyperminhash.band_keys(
            registers, hyperminhash.choose_band_width(self.percent / 100)
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def _sketch_corpus(
    documents: DataFrame, config: SimilarityConfig, block_bytes: int
) -> BlockedCorpus:
    def sketch_texts(texts: pa.Array) -> dict[str, pa.Array]:
        sets = shingle_sets(texts, config.shingle_words)
        registers = hyperminhash.build_sketches(sets)
        offsets = registers[0].nbytes * np.arange(len(sets) + 1)
        return {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_digest": pa.array(map(set_digest, sets), pa.binary()),
            "registers": from_byte_buffer(registers.ravel(), offsets, pa.binary()),
            "bins": to_lists(config.bands(registers)),
        }

    sketch_schema = (
        "n_shingles long, set_digest binary, registers binary, bins array<long>"
    )
    return BlockedCorpus.store(documents, block_bytes, sketch_texts, sketch_schema)


def _link_similar_documents(config: SimilarityConfig, documents: pa.Table) -> pa.Table:
    """Return enough edges between components to connect all similar documents in the table."""
    registers = (
        to_byte_buffer(documents["registers"])[0]
        .view("<u2")
        .reshape(len(documents), -1)
    )
    bands = config.bands(registers)
    sets = shingle_sets(documents["text"], config.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    component = documents["component"].to_numpy().copy()
    edges = []
    for i in range(1, len(documents)):
        unconnected = np.flatnonzero(component[:i] != component[i])
        candidates = unconnected[(bands[unconnected] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates, n_compared = hyperminhash.estimate_jaccard(
            registers[i], sizes[i], registers[candidates], sizes[candidates]
        )
        may_match = hyperminhash.may_reach_threshold(
            estimates, n_compared, config.percent / 100
        )
        for j in candidates[may_match][np.argsort(-estimates[may_match])]:
            if component[j] != component[i] and config.holds(sets[i], sets[j]):
                edges.append((component[i], component[j]))
                component[component == component[i]] = component[j]
    node, root = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "root": root})


def _filter_shared_keys(entries: DataFrame, key: str) -> DataFrame:
    """Keep entries whose key occurs in multiple documents, with one ``leader`` address per key.

    Takes one shuffle. Hot keys found by sampling are known to be shared, so they take their leader
    from the sample and are salted by address to avoid a skewed partition.
    """
    sample = entries.filter(pmod(xxhash64("address"), lit(SAMPLED_ONE_IN)) == 0)
    key_stats = sample.groupBy(key).agg(
        F.min("address").alias("leader"), count("*").alias("size")
    )
    hot_keys, n_hot_keys = materialize_with_count(
        key_stats.filter(col("size") > COMMON_IN_SAMPLE)
    )
    is_hot_key = isnotnull("leader")
    salted_window = Window.partitionBy(key, when(is_hot_key, col("address")))
    return (
        entries.join(broadcast_if_small(hot_keys, n_hot_keys), key, "left")
        .select(
            key,
            "address",
            coalesce("leader", F.min("address").over(salted_window)).alias("leader"),
            (is_hot_key | (count("*").over(salted_window) > 1)).alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )


def _chunk_buckets(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group each bucket's ``documents`` by ``chunk``; ``sole`` is their component, null if mixed."""
    weight = greatest("n_shingles", lit(LEAST_SHINGLES))
    cumulative = running_totals(
        candidates, [], ["home", "component", "address"], {"weight": weight}
    )
    chunk = expr(f"weight_through div {CHUNK_SHINGLES}").alias("chunk")
    component = col("component")
    cells = materialize(
        members.join(cumulative.select("address", component, chunk), "address")
        .groupBy("bin", "chunk")
        .agg(
            collect_list(struct("address", component)).alias("documents"),
            when(F.min(component) == F.max(component), F.min(component)).alias("sole"),
        )
    )
    # Window over cell statistics only, so a bucket's documents never land in a single partition.
    pure_size = when(isnotnull("sole"), size("documents")).alias("pure_size")
    bucket_window = Window.partitionBy("bin")
    bucket_stats = cells.select("bin", "chunk", "sole", pure_size).select(
        "bin",
        "chunk",
        count("*").over(bucket_window).alias("cells"),
        F.min("chunk").over(bucket_window).alias("first_chunk"),
        max_by("sole", "pure_size").over(bucket_window).alias("main"),
    )
    return materialize(cells.join(bucket_stats, ["bin", "chunk"]))


def _meet(
    corpus: BlockedCorpus, cells: DataFrame, is_anchor: Column, config: SimilarityConfig
) -> DataFrame:
    """Compare each ``is_anchor`` cell with all cells of its bucket, itself included; return edges."""
    anchors = (
        cells.filter(is_anchor)
        .select("bin", "chunk", "documents")
        .toDF("bin", "host", "hosted")
    )
    pair_members = materialize(
        cells.join(anchors, "bin")
        .select(
            least("chunk", "host").alias("lower"),
            greatest("chunk", "host").alias("upper"),
            inline(concat("documents", "hosted")),
        )
        .distinct()
    )
    texts = corpus.pick(
        pair_members.select("address").distinct(), ["registers", "text"]
    )
    chunk_pairs = pair_members.join(texts, "address").groupBy("lower", "upper")
    return chunk_pairs.applyInArrow(
        lambda group: _link_similar_documents(config, group), "node long, root long"
    )


def _prune_candidates(
    corpus: BlockedCorpus, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep candidates sharing enough shingles with other components to reach the threshold."""

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield each slice's distinct shingles, listing their documents if all share a component."""
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], config.shingle_words)
            shingles = np.concatenate(sets).view(np.int64)
            order = np.argsort(shingles)
            doc_idx = np.repeat(
                np.arange(len(batch)), [len(shingle_set) for shingle_set in sets]
            )[order]
            run_starts = find_run_starts(shingles[order])
            components = batch["component"].to_numpy()[doc_idx]
            low, high = (
                ufunc.reduceat(components, run_starts)
                for ufunc in (np.minimum, np.maximum)
            )
            counts = np.diff(run_starts, append=len(order))
            addresses = batch["address"].to_numpy()[
                doc_idx[np.repeat(low == high, counts)]
            ]
            postings = to_list_array(
                addresses, counts_to_offsets(counts * (low == high))
            )
            yield pa.record_batch(
                {
                    "shingle": shingles[order[run_starts]],
                    "low": low,
                    "high": high,
                    "holders": postings,
                }
            )

    # Break the stage: two Python operators in one stage would leave two workers per core for good.
    texts = write_scratch(corpus.pick(candidates, ["text"]).join(candidates, "address"))
    schema = "shingle long, low long, high long, holders array<long>"
    shingle_window = Window.partitionBy("shingle")
    exclusive_counts = (
        texts.mapInArrow(with_spooled_output(build_inverted_index), schema)
        .withColumn(
            "private",
            F.min("low").over(shingle_window) == F.max("high").over(shingle_window),
        )
        .filter("private")
        .select(explode("holders").alias("address"))
        .groupBy("address")
        .count()
    )
    n_shared = col("n_shingles") - coalesce("count", lit(0))
    may_match = 100 * n_shared >= config.percent * col("n_shingles")
    return (
        candidates.join(exclusive_counts, "address", "left")
        .filter(may_match)
        .drop("count")
    )


def _find_components(corpus: BlockedCorpus, config: SimilarityConfig) -> DataFrame:
    """Return each linked document's address as ``node``, with the ``root`` of its component."""
    sketches = corpus.rows.filter(col("n_shingles") > 0)
    exact_matches = _filter_shared_keys(
        sketches.select("address", "set_digest"), "set_digest"
    )
    duplicates, n_duplicates = materialize_with_count(
        exact_matches.drop("set_digest").filter("address != leader")
    )
    deduplicated = sketches.join(
        broadcast_if_small(duplicates, n_duplicates), "address", "left_anti"
    )
    bucketed = deduplicated.select("address", explode("bins").alias("bin"))
    members = materialize(_filter_shared_keys(bucketed, "bin"))
    candidates = materialize(
        members.groupBy("address")
        .agg(F.min("leader").alias("home"))
        .join(sketches.select("address", "n_shingles"), "address")
    )

    cells = _chunk_buckets(members, candidates.withColumn("component", col("address")))
    edges = _meet(corpus, cells, col("chunk") == col("first_chunk"), config)
    large_buckets = (
        cells.filter(col("cells") > 2)
        .select("bin", inline("documents"))
        .drop("component")
    )
    if large_buckets.isEmpty():
        return connected_components(edges.union(duplicates))

    components = connected_components(edges)
    unresolved = materialize(
        candidates.join(large_buckets, "address", "left_semi")
        .join(components.withColumnRenamed("node", "address"), "address", "left")
        .select(*candidates.columns, coalesce("root", "address").alias("component"))
    )
    cells = _chunk_buckets(large_buckets, _prune_candidates(corpus, unresolved, config))
    outside_main = col("sole").isNull() | (col("sole") != col("main"))
    return connected_components(
        _meet(corpus, cells, outside_main, config).union(components).union(duplicates)
    )


def _find_duplicate_groups(
    corpus: BlockedCorpus, config: SimilarityConfig
) -> DataFrame:
    """Return each linked document's ``address``, with its component's first document as ``head``."""
    linked = _find_components(corpus, config).withColumnRenamed("node", "address")
    with_ids = materialize(
        linked.join(corpus.rows.select("address", "doc_id"), "address")
    )
    canonical = F.min(struct(id_sort_key().alias("rank"), "address", "doc_id")).alias(
        "head"
    )
    canonical_docs = materialize(with_ids.groupBy("root").agg(canonical))
    return join_skewed(with_ids, canonical_docs, ["root"], ["address"]).select(
        "address", "head"
    )


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group documents that are near-duplicates, directly or transitively.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are stored as 64-bit hashes.
    Every edge is verified on the full shingle sets. The false negative rate for a pair exactly at
    the threshold is at most 1 in 100,000, and the result is independent of input partitioning.

    Returns one row per input row: ``doc_id``, ``n_shingles``, the sketch's ``registers``, the
    group's minimum id as ``component_id``, and ``kept``, which flags the one row retained per group.

    A text shorter than a shingle yields a single shingle of all its words. Null texts and texts
    without words match nothing. Each row is a separate document, even with a duplicate or null id:
    among identical rows the first one read is kept, and a row with a null id is kept only if all ids
    in its group are null. Texts are never truncated. Empty input returns no rows.
    """
    corpus = _sketch_corpus(documents.select("doc_id", "text"), config, block_bytes)
    return corpus.rows.join(
        _find_duplicate_groups(corpus, config), "address", "left"
    ).select(
        "doc_id",
        "n_shingles",
        "registers",
        coalesce("head.doc_id", "doc_id").alias("component_id"),
        (coalesce("head.address", "address") == col("address")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``documents`` that ``group_near_duplicates`` keeps, with all columns."""
    corpus = _sketch_corpus(documents, config, block_bytes)
    duplicates = materialize(
        _find_duplicate_groups(corpus, config).filter("address != head.address")
    )
    return corpus.as_documents(
        corpus.pick(duplicates, ["doc_id", "text", "others"], listed=False)
    )
