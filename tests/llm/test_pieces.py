"""Tests for SentencePiece encoding and cached token counts against reference libraries. All texts are synthetic."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from larderlab.llm import queries
from larderlab.llm.piece_model import Normaliser
from larderlab.llm.pieces import decode_pieces, encode_pieces
from larderlab.llm.token_counts import count_tokens
from larderlab.sources.literals import literal_table
from larderlab.sources.store import StoredTable
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_same_rows

FRAGMENTS = st.sampled_from([*" \t\n▁　 ​\x01ﬁ①ｶﾞé¨㍿", "  ", "<ﬁx>", "각"])


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field, padding the length varint to four bytes."""
    length = bytes(
        len(payload) >> shift & 0x7F | 0x80 * (shift < 21) for shift in (0, 7, 14, 21)
    )
    return bytes([field_number << 3 | 2]) + length + payload


def make_nfkc_model(path, collapse_whitespace=True):
    """Build a model with SentencePiece's precompiled NFKC map and a symbol that must not be normalised."""
    charsmap_path = (
        Path(sentencepiece.__file__).parent / "package_data" / "nmt_nfkc.bin"
    )
    normaliser_spec = encode_protobuf_field(
        3,
        encode_protobuf_field(2, charsmap_path.read_bytes())
        + bytes([4 << 3, collapse_whitespace]),
    )
    return (
        path.read_bytes()
        + normaliser_spec
        + encode_protobuf_field(
            1, encode_protobuf_field(1, "<ﬁx>".encode()) + bytes([3 << 3, 4])
        )
    )


@pytest.fixture(scope="module", params=["as given", "mapped", "squeezed"])
def normalisers(request, sentence_pieces):
    use_original = request.param == "as given"
    collapse_whitespace = request.param == "squeezed"
    model = (
        sentence_pieces.read_bytes()
        if use_original
        else make_nfkc_model(sentence_pieces, collapse_whitespace)
    )
    return Normaliser(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def mapped_model(sentence_pieces, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "mapped.model"
    path.write_bytes(make_nfkc_model(sentence_pieces))
    return path


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(FRAGMENTS | st.text(max_size=2), max_size=12).map("".join))
def test_normalised_text_and_offsets_match_sentencepiece(normalisers, text):
    normaliser, processor = normalisers
    expected, char_offsets = processor.normalize(text, with_offsets=True)
    actual, byte_offsets = normaliser.normalise(text.encode())
    assert actual.decode() == expected and len(byte_offsets) == len(actual) + 1
    starts = np.cumsum([0, *(len(char.encode()) for char in expected)])
    assert not actual or byte_offsets[starts].tolist() == [
        len(text[:n].encode()) for n in char_offsets
    ]


def test_token_offsets_map_to_source_bytes(spark, mapped_model):
    text = "  ﬁne   ｃａｔ é 🫠"
    documents_df = make_documents_df(spark, [(1, text)])
    row = encode_pieces(
        documents_df, mapped_model, add_begin=True, add_end=True
    ).first()
    processor = SentencePieceProcessor(str(mapped_model))
    assert row.ids == processor.encode(text, add_bos=True, add_eos=True)
    source_spans = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert source_spans == ["", "ﬁne", "   ｃａｔ", " é", " ", "", "", "", "🫠", ""]


def test_edge_case_round_trip_matches_sentencepiece(odd_documents, sentence_pieces):
    processor = SentencePieceProcessor(str(sentence_pieces))
    actual = decode_pieces(
        encode_pieces(odd_documents, sentence_pieces), sentence_pieces
    ).collect()
    encoded = [
        (doc_id, processor.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [
            (row.doc_id, row.ids, row.decoded, sum(row.ends) - sum(row.starts))
            for row in actual
        ],
        [
            (doc_id, ids, processor.decode(ids), len(text.encode()))
            for doc_id, ids, text in encoded
        ],
    )


def test_decodes_null_and_out_of_range_ids(spark, sentence_pieces):
    ids_df = literal_table(
        spark, [(None,), ([],), ([None, 10**6, -1],)], "ids array<int>"
    )
    unknown_text = SentencePieceProcessor(str(sentence_pieces)).decode([0, 0, 0])
    assert [r.decoded for r in decode_pieces(ids_df, sentence_pieces).collect()] == [
        "",
        "",
        unknown_text,
    ]


def test_sample_corpus_digests_and_counts_match_sentencepiece(
    spark, small_dir, small_rows, sentence_pieces
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(str(sentence_pieces))
    expected_round_trips = []
    expected_counts = []
    for doc_id, text in small_rows:
        ids = processor.encode(text, add_eos=True)
        digests = sha256_hex(" ".join(map(str, ids))), sha256_hex(processor.decode(ids))
        expected_round_trips.append((doc_id, len(ids), *digests))
        expected_counts.append(
            (doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 4096)
        )
    assert_same_rows(
        queries.piece_round_trips(spark, small_dir).collect(), expected_round_trips
    )
    assert_same_rows(
        queries.document_token_counts(spark, small_dir).collect(), expected_counts
    )


def test_encodes_and_appends_only_distinct_cache_misses(spark, mapped_model, tmp_path):
    processor = SentencePieceProcessor(str(mapped_model))
    cache = StoredTable(spark, str(tmp_path))
    steps = [
        (["ﬁne  cat", "fine cat ", None, ""], 2, 1),
        (["fine cat"], 2, 1),
        (["", "dog"], 3, 2),
    ]
    for texts, expected_entries, expected_version in steps:
        counts_df = count_tokens(
            make_documents_df(spark, enumerate(texts)), mapped_model, cache.path
        )
        expected = [len(processor.encode(text or "")) for text in texts]
        assert [row.n_tokens for row in sorted(counts_df.collect())] == expected
        assert (cache.read().count(), cache.version()) == (
            expected_entries,
            expected_version,
        )
    cache.replace(
        cache.read().selectExpr("tokenizer_digest", "content_digest", "99L AS n_tokens")
    )
    cache_hit_df = count_tokens(
        make_documents_df(spark, [(1, "dog")]), mapped_model, cache.path
    )
    assert cache_hit_df.first().n_tokens == 99


def test_shared_cache_isolates_entries_by_tokenizer(
    odd_documents, sentence_pieces, byte_pairs, tmp_path, as_if_large
):
    bpe_tokenizer = Tokenizer.from_file(str(byte_pairs))
    processor = SentencePieceProcessor(str(sentence_pieces))
    rows = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    for path, encode in (
        (sentence_pieces, processor.encode),
        (byte_pairs, bpe_tokenizer.encode),
    ):
        expected = [
            (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in rows
        ]
        assert_same_rows(
            count_tokens(odd_documents, path, str(tmp_path)).collect(), expected
        )


def test_empty_input_returns_no_tokens(no_documents, sentence_pieces, tmp_path):
    assert encode_pieces(no_documents, sentence_pieces).isEmpty()
    assert count_tokens(no_documents, sentence_pieces, str(tmp_path)).isEmpty()
