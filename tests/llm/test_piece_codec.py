"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

from __future__ import annotations

import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from carelake.llm import queries
from carelake.llm.piece_codec import PieceCodec
from carelake.llm.piece_model import PieceModel
from carelake.llm.piece_transducer import PieceTransducer
from tests.llm.corpus import generate_text, stored, edge_case_texts
from tests.support import assert_same_rows

# Protobuf fragments that each override one setting when appended to a model file.
UNIGRAM_MODEL_SPEC = bytes([0x12, 2, 0x18, 1])
WORD_MODEL_SPEC = bytes([0x12, 2, 0x18, 3])
NO_DUMMY_PREFIX_SPEC = bytes([0x1A, 2, 0x18, 0])
REMOVE_EXTRA_WHITESPACE_SPEC = bytes([0x1A, 2, 0x20, 1])
ESCAPE_WHITESPACE_SPEC = bytes([0x1A, 2, 0x28, 1])
NFKC_NORMALIZER_SPEC = (
    SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    + ESCAPE_WHITESPACE_SPEC
)


@cache
def both(override: bytes = b"") -> tuple[PieceTransducer, SentencePieceProcessor]:
    model_proto = (
        Path(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)).read_bytes()
        + override
    )
    if override == UNIGRAM_MODEL_SPEC:
        # The whitespace merge priority would cause precision loss in the library's float32 sums.
        model_proto = model_proto.replace(
            struct.pack("<f", -1e9), struct.pack("<f", -4e4)
        )
    return PieceTransducer(PieceModel.parse(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def test_encoding_matches_sentencepiece_and_round_trips(spark, corpus):
    _, reference = both()
    texts = stored(corpus, "documents", "doc_id", "text")
    encoded = [
        (doc_id, None if text is None else reference.encode(text))
        for doc_id, text in texts
    ]
    expected = [(doc_id, ids, len(ids or ()), True) for doc_id, ids in encoded]
    assert_same_rows(queries.piece_encodings(spark, corpus), expected)


@pytest.mark.parametrize(
    "override", [b"", NO_DUMMY_PREFIX_SPEC, REMOVE_EXTRA_WHITESPACE_SPEC]
)
@settings(deadline=None, derandomize=True)
@given(texts=edge_case_texts)
def test_shortest_path_matches_bpe_merges(override, texts):
    transducer, reference = both(override)
    assert transducer.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode, texts)
    )


@settings(deadline=None, derandomize=True)
@given(edge_case_texts)
def test_normalises_characters_before_vocabulary_lookup(texts):
    transducer, reference = both(NFKC_NORMALIZER_SPEC)
    texts = [*texts, "ﬁ ｶﾞ ①", "e", "\N{COMBINING ACUTE ACCENT}"]
    assert transducer.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode, texts)
    )
    assert reference.decode(reference.encode("ﬁ")) == "fi"


def test_unigram_model_selects_highest_scoring_path():
    transducer, reference = both(UNIGRAM_MODEL_SPEC)
    texts = [
        f"{generate_text(seed, 6, lang)}😀"
        for seed in range(50)
        for lang in ("en", "de", "es")
    ]
    encoded = transducer.encode(pa.array(texts))
    assert transducer.decode(encoded).to_pylist() == texts
    assert encoded != both()[0].encode(pa.array(texts))
    for ids, expected in zip(encoded.to_pylist(), reference.encode(texts)):
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, expected)
        )


@pytest.mark.parametrize("override", [b"", NO_DUMMY_PREFIX_SPEC])
@settings(deadline=None, derandomize=True)
@given(
    lists=st.lists(st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999)))
)
def test_decoding_arbitrary_ids_matches_sentencepiece(override, lists):
    transducer, reference = both(override)
    lists = [*lists, *[[reference.bos_id(), *ids, reference.eos_id()] for ids in lists]]
    decoded = transducer.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == list(map(reference.decode, lists))


def test_out_of_vocabulary_ids_decode_as_unknown(spark):
    codec = PieceCodec(spark, queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))
    input_rows = [(1, None), (2, []), (3, [None, -1, 32_000])]
    decoded_df = spark.createDataFrame(input_rows, "n int, ids array<int>").select(
        "n", codec.decode(col("ids"))
    )
    assert_same_rows(decoded_df, [(1, None), (2, ""), (3, both()[1].decode([0, 0, 0]))])


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="algorithm"):
        both(WORD_MODEL_SPEC)
