"""Brute-force Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

import numpy as np


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(rows, window_size):
    """Return the words outside repeated n-grams for each (id, text) row, given in corpus order."""
    seen, deduplicated = set(), []
    for _, text in rows:
        words, duplicate_indices = words_of(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_indices]
        )
    return deduplicated


def make_shingles(text, shingle_size):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def least_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(rows, shingle_size, threshold_percent):
    """Map each distinct ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: make_shingles(text, shingle_size) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            d for s in shingles for d in inverted_index[s]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        d: (len(shingle_sets[d]), root)
        for d, root in least_reachable(shingle_sets, edges).items()
    }


def brute_force_top_k(ids, vectors, query_ids, k, euclidean):
    """Return each query's exact top-k neighbours, excluding itself, as (query, rank, id, score)."""
    ids, rows = np.asarray(ids), []
    for query_id in query_ids:
        query = vectors[ids == query_id][0]
        scores = (
            np.sqrt(((vectors - query) ** 2).sum(axis=1))
            if euclidean
            else vectors @ query
        )
        order = np.lexsort((ids, scores if euclidean else -scores))
        for rank, index in enumerate(order[ids[order] != query_id][:k], start=1):
            rows.append((int(query_id), rank, int(ids[index]), scores[index].item()))
    return rows


def recall(actual, expected):
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected])


def assert_contiguous_packing(segments, capacity):
    """Assert that sequences are packed from 0 with no gaps or overflow; return the padding ratio."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        assert segment["offset"] == lengths[segment["sequence_id"]]
        lengths[segment["sequence_id"]] += segment["length"]
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return 1 - lengths.total() / (capacity * len(lengths))
