import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from staymix.llm.batches import split_words
from staymix.llm.jobs import document_pieces
from staymix.llm.piece_lattice import PieceLattice
from staymix.llm.sentence_pieces import SentencePieceModel, decode_pieces, encode_pieces
from staymix.llm.tables import PIECE_MODEL
from staymix.llm.word_cache import WordCache
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_tokenizer_path,
    load_sample_rows,
)
from tests.support import collect_sorted_rows, get_sample_dir

FRAGMENTS = [
    *"abc .-=\n\t▁é語1",
    "   ",
    "the",
    "ing",
    "<s>",
    "aaaaa",
    "-----",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=40).map(
        "".join
    ),
    min_size=1,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def unigram_path(tmp_path_factory):
    """Write a small synthetic unigram model without byte fallback and return its path."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {"▁": -2, "a": -3, "b": -3.25, "c": -4, "▁a": -4.5, "ab": -4.125}
    scores |= {"bc": -3.5, "aa": -6, "▁abc": -9, "é語": -5}
    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    model_file = tmp_path_factory.mktemp("model") / "unigram.model"
    model_file.write_bytes(b"".join(encode_field(1, piece) for piece in pieces))
    return str(model_file)


@pytest.fixture(scope="module", params=["path", "unigram_path"])
def both(request):
    model_path = request.getfixturevalue(request.param)
    return SentencePieceModel(model_path), SentencePieceProcessor(model_file=model_path)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(both, texts):
    model, processor = both
    encoded = model.encode(pa.array(texts))
    assert encoded.to_pylist() == [processor.encode(text) for text in texts]
    assert model.decode(encoded).to_pylist() == [
        processor.decode(ids) for ids in encoded.to_pylist()
    ]


def test_shared_prefix_is_segmented_once(monkeypatch):
    lattice = PieceLattice({"a": 0, "b": 1}, {"a": -1.0, "b": -1.0}, True, [2])
    step_calls = []
    monkeypatch.setattr(
        lattice, "_bpe_step", lambda pieces, _: step_calls.append(pieces) or pieces[-1]
    )
    assert len(list(lattice.segment([b"aaaa", b"aaaab", b"aaab", b"b"]))) == 4
    assert len(step_calls) == 7


def test_word_cache_eviction_retains_frequent_words():
    cache_misses = []

    def encode_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [struct.pack("i", len(word)) for word in words.to_pylist()],
            pa.large_binary(),
        )

    cache = WordCache(max_bytes=100)
    for size in range(1, 20):
        words = split_words(pa.array([f"{'x' * size} the the", ""]))
        assert cache.encode(*words, encode_lengths).to_pylist() == [[size, 3, 3], []]
    assert cache_misses.count(b"the") == 1


def test_job_matches_sentencepiece_on_sample_data(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, len(ids := processor.encode(text)), True, ids)
        for doc_id, text in load_sample_rows()
    ]
    assert (
        collect_sorted_rows(document_pieces(spark, get_sample_dir("sf0.001")))
        == expected
    )


def test_edge_case_rows_round_trip(spark, path):
    docs_df = documents(spark, make_edge_case_rows()).withColumnRenamed(
        "count", "encoded"
    )
    encoded_df = encode_pieces(docs_df, path)
    decoded_df = decode_pieces(encoded_df.where("round_trip").drop("text"), path)
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "text")
    ) == collect_sorted_rows(docs_df.select("doc_id", "text").fillna(""))
    assert encoded_df.columns == [*docs_df.columns, "piece_ids", "round_trip"]
    assert not encode_pieces(documents(spark, [(1, "a▁b")]), path).first().round_trip
    assert encode_pieces(documents(spark, []), path).collect() == []


def test_decodes_special_and_invalid_ids(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    word_id, space_id, lead_byte_id = processor.piece_to_id(
        ["▁the", "<0x20>", "<0xE2>"]
    )
    valid_ids = [
        [],
        [1, word_id, 2, word_id],
        [space_id, word_id],
        [lead_byte_id, lead_byte_id, word_id],
        [0, word_id],
    ]
    df = spark.createDataFrame(
        list(enumerate([*valid_ids, None, [None], [-1], [10**6]])),
        "n int, piece_ids array<int>",
    )
    expected = [*map(processor.decode, valid_ids), "", *[processor.decode([0])] * 3]
    assert [
        row.text for row in decode_pieces(df, path).orderBy("n").collect()
    ] == expected
