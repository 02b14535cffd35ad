"""Token counting with a persistent cache, so a tokenizer never encodes the same content twice."""

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    first,
    lit,
    octet_length,
    replace,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from larderlab.llm.batches import slice_batches
from larderlab.llm.byte_pairs import TextEncoder
from larderlab.llm.corpus import sanitized_text, write_scratch
from larderlab.llm.piece_model import SPACE_MARK, Normaliser
from larderlab.operators.joins import broadcast_if_small, join_skewed
from larderlab.runtime import materialize_with_count
from larderlab.sources.store import StoredTable

CACHE_SCHEMA = "tokenizer_digest binary, content_digest binary, n_tokens long"

_CACHE_KEY = ["tokenizer_digest", "content_digest"]


class _TokenCounter:
    """Token counter for a ``tokenizers`` JSON file or SentencePiece model. Adds no extra tokens."""

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"

    def digest(self) -> bytes:
        """Return a SHA-256 digest of the tokenizer file and its library's name and version."""
        library = tokenizers if self._is_json else sentencepiece
        version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(version.encode() + self._definition).digest()

    def normalised(self, text: Column) -> Column:
        """Normalise text so that two texts share a cache key only if they encode identically.

        SentencePiece models use their own normaliser. JSON tokenizers match special tokens before
        normalising, so only identical texts can safely share a key and the text is left unchanged.
        """
        if self._is_json:
            return text
        normaliser = Normaliser(self._definition)
        if not normaliser.rewrites_text:
            unescaped_text = replace(text, lit(SPACE_MARK.decode()), lit(" "))
            return unescaped_text if normaliser.escapes_spaces else text

        @arrow_udf("binary")
        def normalise(texts: pa.Array) -> pa.Array:
            raw_texts = (text.as_py() for text in texts.cast(pa.binary()))
            return pa.array(
                (normaliser.normalise(text)[0] for text in raw_texts), pa.binary()
            )

        return normalise(text)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with the ``content_digest`` and ``n_tokens`` of each ``text``."""
        count_fn = None
        for batch in slice_batches(batches):
            count_fn = count_fn or self._load()
            counts = count_fn(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    def _load(self) -> Callable[[pa.Array], pa.Array]:
        if self._is_json:
            encoder = TextEncoder(self._definition)
            return lambda texts: encoder.encode(texts).value_lengths()
        encode = sentencepiece.SentencePieceProcessor(
            model_proto=self._definition
        ).encode_as_numpy
        return lambda texts: pa.array(len(encode(text)) for text in texts.to_pylist())


def count_tokens(
    documents: DataFrame, tokenizer: str | Path, cache_dir: str
) -> DataFrame:
    """Count tokens per document, encoding only distinct content that is missing from the cache.

    ``tokenizer`` is a ``tokenizers`` JSON file or a SentencePiece model. No BOS, EOS or other
    tokens are added, and texts are never truncated. New counts are appended to the table at
    ``cache_dir``, which can be shared across tokenizers and corpora. An append becomes visible only
    once it is complete.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``. Null text is
    treated as empty, and invalid UTF-8 is replaced with U+FFFD before counting. Duplicate rows and
    rows with null ids are counted like any others. Empty input returns no rows.
    """
    counter = _TokenCounter(tokenizer)
    cache = StoredTable(documents.sparkSession, cache_dir)
    tokenizer_digest = lit(counter.digest()).alias("tokenizer_digest")
    content_digest = unhex(sha2(counter.normalised(col("text")), 256)).alias(
        "content_digest"
    )
    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    keys = write_scratch(
        texts.select("doc_id", n_bytes, tokenizer_digest, content_digest)
    )

    def read_cache() -> DataFrame:
        cached = cache.read_or_empty(StructType.fromDDL(CACHE_SCHEMA))
        return cached.filter(col("tokenizer_digest") == tokenizer_digest)

    cache_misses, n_misses = materialize_with_count(
        keys.select(_CACHE_KEY)
        .distinct()
        .join(read_cache(), _CACHE_KEY, "left_anti")
        .select(_CACHE_KEY[1])
    )
    if n_misses:
        # Partial aggregation deduplicates before the shuffle. If the cache misses are few enough
        # to broadcast, the semi join also filters before the shuffle.
        uncached = (
            texts.groupBy(content_digest)
            .agg(first("text").alias("text"))
            .join(
                broadcast_if_small(cache_misses, n_misses),
                "content_digest",
                "left_semi",
            )
        )
        new_counts = uncached.mapInArrow(
            counter.count, "content_digest binary, n_tokens long"
        )
        cache.append(new_counts.select(tokenizer_digest, "content_digest", "n_tokens"))
    counts = read_cache().groupBy(_CACHE_KEY).agg(F.min("n_tokens").alias("n_tokens"))
    joined = join_skewed(keys, counts, _CACHE_KEY, ["doc_id"], bulk=3)
    return joined.select("doc_id", "n_bytes", "n_tokens")
