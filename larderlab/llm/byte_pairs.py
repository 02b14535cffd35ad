"""Tokenize texts using a ``tokenizers`` JSON file, encoding each distinct word only once."""

import json
import os
import re
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from larderlab.llm.batches import (
    to_list_array,
    counts_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
)

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Short Latin-script segments, which split identically across regex engines and Unicode versions.
_LATIN = r"^[\t\n\r -~\x{a1}-\x{24f}]{1,64}$"
_SEPARATOR = "\0"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _build_unicode_byte_map() -> dict[int, int]:
    """Map a byte-level vocabulary's placeholder code points to their unprintable bytes."""
    printable = set(chain(range(0x21, 0x7F), range(0xA1, 0xAD), range(0xAE, 0x100)))
    return dict(
        zip(count(0x100), (byte for byte in range(0x100) if byte not in printable))
    )


def _has_rank_ordered_ids(spec: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE with token ids ordered by merge rank."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


class TextEncoder:
    """Equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated and unpadded.

    A plain byte-level tokenizer never merges across the space after a word, so texts are split
    there and each distinct segment is encoded once. Short Latin segments use tiktoken with the same
    merges, which is several times faster; all others fall back to the original tokenizer.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        spec = json.loads(definition)
        self._added = [token["content"] for token in spec["added_tokens"]]
        self._merger = None
        if _has_rank_ordered_ids(spec):
            byte_map = _build_unicode_byte_map()
            vocabulary = spec["model"]["vocab"]
            ranks = {
                token.translate(byte_map).encode("latin-1"): rank
                for token, rank in vocabulary.items()
                if token not in self._added
            }
            self._separator_id = max(ranks.values()) + 1
            self._merger = tiktoken.Encoding(
                "stretches",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={_SEPARATOR: self._separator_id},
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The texts must not be null."""
        if not self._merger:
            return self._encode_any(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = from_byte_buffer(data, bounds, pa.string()).dictionary_encode()
        ids = self._encode_stretches(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [np.array(encoding.ids, np.int32) for encoding in encodings]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        is_fast = pc.match_substring_regex(segments, _LATIN)
        if self._added:
            has_added_token = pc.match_substring_regex(
                segments, "|".join(map(re.escape, self._added))
            )
            is_fast = pc.and_not(is_fast, has_added_token)
        joined = _SEPARATOR.join(
            [*segments.filter(is_fast).to_numpy(zero_copy_only=False), ""]
        )
        ids = self._merger.encode_to_numpy(joined, allowed_special="all").view(np.int32)
        lengths = np.diff(np.flatnonzero(ids == self._separator_id), prepend=-1) - 1
        fast_ids = to_list_array(
            ids[ids != self._separator_id], counts_to_offsets(lengths)
        )
        is_fallback = pc.invert(is_fast)
        all_ids = pa.concat_arrays(
            [fast_ids, self._encode_any(segments.filter(is_fallback))]
        )
        is_fallback = is_fallback.to_numpy(zero_copy_only=False)
        return all_ids.take(
            np.where(
                is_fallback,
                len(fast_ids) + np.cumsum(is_fallback),
                np.cumsum(~is_fallback),
            )
            - 1
        )
