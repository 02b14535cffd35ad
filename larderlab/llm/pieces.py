"""SentencePiece encoding with byte offsets into the original text, and decoding.

Text is normalised here so that its alignment with the source is known. The library only segments
it, and the token boundaries are mapped back to source offsets through the alignment.
"""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from larderlab.llm.batches import to_list_array, counts_to_offsets, slice_batches
from larderlab.llm.corpus import sanitized_text
from larderlab.llm.piece_model import Normaliser, disable_normaliser


class _AlignedEncoder:
    def __init__(self, model: bytes, add_begin: bool, add_end: bool):
        self._normaliser = Normaliser(model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=disable_normaliser(model)
        )
        vocab_ids = list(range(segmenter.get_piece_size()))
        sizes = [len(piece.encode()) for piece in segmenter.id_to_piece(vocab_ids)]
        self._piece_bytes = np.where(segmenter.is_byte(vocab_ids), 1, sizes)
        self._begin = np.full(int(add_begin), segmenter.bos_id(), np.int32)
        self._end = np.full(int(add_end), segmenter.eos_id(), np.int32)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's token ids with their start and end byte offsets."""
        normalised, alignment = self._normaliser.normalise(text)
        ids = self._segmenter.encode_as_numpy(normalised)
        sizes = self._piece_bytes[ids]
        if len(unk_positions := np.flatnonzero(ids == self._segmenter.unk_id())):
            pieces = self._segmenter.encode_as_pieces(normalised.decode())
            sizes[unk_positions] = [len(pieces[i].encode()) for i in unk_positions]
        offsets = alignment[counts_to_offsets(sizes)]
        bos_offset = np.zeros_like(self._begin)
        eos_offset = np.full_like(self._end, len(text))
        return (
            np.concatenate([self._begin, ids, self._end], dtype=np.int32),
            np.concatenate([bos_offset, offsets[:-1], eos_offset], dtype=np.int32),
            np.concatenate([bos_offset, offsets[1:], eos_offset], dtype=np.int32),
        )


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.values.to_numpy()
    id_lists = (flat_ids[start:end] for start, end in pairwise(ids.offsets.to_pylist()))
    return pa.array(
        (processor.decode(row) if len(row) else "" for row in id_lists), pa.string()
    )


def encode_pieces(
    documents: DataFrame,
    model_path: str | Path,
    add_begin: bool = False,
    add_end: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Encode each text to the same ``ids`` as the sentencepiece library, with their byte spans.

    Returns one row per input row: ``doc_id``, ``ids``, and the tokens' UTF-8 byte offsets as
    ``starts`` and ``ends``. With ``decode``, a ``decoded`` column is computed in the same pass. When
    one character produces several tokens, the last gets its span and the others get empty spans, as
    do the BOS and EOS tokens.

    Null text is treated as empty, and invalid UTF-8 is first replaced with U+FFFD. Duplicate rows
    and rows with a null id are encoded like any others. Texts are never truncated. Empty input
    returns no rows.
    """
    model = Path(model_path).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor = None
        for batch in slice_batches(batches):
            encoder = encoder or _AlignedEncoder(model, add_begin, add_end)
            encoded = map(encoder.encode, batch["text"].cast(pa.binary()).to_pylist())
            columns = {"doc_id": batch["doc_id"]}
            for name, rows in zip(
                ("ids", "starts", "ends"), zip(*encoded), strict=True
            ):
                columns[name] = to_list_array(
                    np.concatenate(rows), counts_to_offsets(list(map(len, rows)))
                )
            if decode:
                processor = processor or SentencePieceProcessor(model_proto=model)
                columns["decoded"] = _decode(processor, columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode else schema
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown token.
    """
    model = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < processor.get_piece_size()), ids, processor.unk_id()
            )
            lengths = id_lists.value_lengths().fill_null(0).to_numpy()
            yield _decode(
                processor,
                to_list_array(ids.astype(np.int32), counts_to_offsets(lengths)),
            )

    return encoded.withColumn("decoded", decode_batches("ids"))
