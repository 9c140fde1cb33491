import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from staymix.llm.jobs import export_token_records
from staymix.llm.token_encoder import TokenEncoder
from staymix.llm.token_records import (
    read_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_tokenizer_path,
    load_sample_rows,
)
from tests.support import collect_sorted_rows, get_sample_dir

FRAGMENTS = [
    *"'sStTJW. ,!<=\n\t1İΣ\u0301\u030a\u030c\u0338\u00a0\u2000\x1f",
    "re",
    "LL",
]
FRAGMENTS += ["<|endoftext|>", "<|EndOfText|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("word_bpe_49k.json")


def encoded(path, rows, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def encoders(path):
    return TokenEncoder(Tokenizer.from_file(path)), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@example(texts=["J\u030c W\u030a"])
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    word_encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_job_matches_tokenizer_on_sample_data(spark, path):
    sequences = encoded(path, load_sample_rows(), 1)
    offsets = accumulate((len(ids) for _, ids in sequences), initial=0)
    assert collect_sorted_rows(
        export_token_records(spark, get_sample_dir("sf0.001"))
    ) == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(sequences, offsets)
    ]


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_through_shuffled_read(spark, tmp_path, name, end_id):
    output_dir = str(tmp_path / "with space")
    write_token_records(
        documents(spark, make_edge_case_rows()),
        output_dir,
        get_tokenizer_path(name),
        end_id,
    )
    shuffled_rows = read_shuffled(spark, output_dir, seed=1).collect()
    expected = encoded(get_tokenizer_path(name), make_edge_case_rows(), end_id)
    assert sorted(
        ((row.doc_id, row.token_ids) for row in shuffled_rows), key=repr
    ) == sorted(expected, key=repr)

    sorted_rows = sorted(shuffled_rows, key=lambda row: row.start)
    assert sorted_rows != shuffled_rows
    assert [row.doc_id for row in sorted_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in expected if doc_id is not None),
    ]
    assert [row.start for row in sorted_rows] == [
        0,
        *accumulate(len(row.token_ids) for row in sorted_rows[:-1]),
    ]


def test_record_files_are_readable_without_index(spark, tmp_path, path):
    rows = [(doc_id, f"text {doc_id} " * (doc_id % 5)) for doc_id in range(60)]
    write_token_records(
        documents(spark, rows[::-1]), str(tmp_path), path, 1, file_bytes=200
    )

    def compute_masked_crc(data):
        checksum = zlib.crc32(data)
        return ((checksum >> 15 | checksum << 17 & 0xFFFFFFFF) + 0xA282EAD8) % 2**32

    files = sorted((tmp_path / "records").iterdir())
    actual = []
    for content in (file.read_bytes() for file in files):
        assert len(content) <= 200
        while content:
            length, length_checksum = struct.unpack_from("<QI", content)
            *ids, checksum = struct.unpack_from(f"<{length // 2}HI", content, 12)
            assert (length_checksum, checksum) == (
                compute_masked_crc(content[:8]),
                compute_masked_crc(content[12 : 12 + length]),
            )
            actual.append(ids)
            content = content[16 + length :]
    assert actual == [ids for _, ids in encoded(path, rows, 1)]


@pytest.mark.parametrize("place", [0, 13])
def test_detects_corrupt_records(spark, tmp_path, path, place):
    index_df = write_token_records(
        documents(spark, [(1, "some words")]), str(tmp_path), path, 1
    )
    (file,) = (tmp_path / "records").iterdir()
    # Flip one bit to simulate corruption.
    content = bytearray(file.read_bytes())
    content[place] ^= 1
    file.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_records(index_df, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, path):
    write_token_records(documents(spark, []), str(tmp_path), path, 1)
    assert (
        read_token_records(read_index(spark, str(tmp_path)), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, []), str(tmp_path), path, 1)
