from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staymix.llm.batches import flatten_bytes
from staymix.llm.jobs import document_token_counts
from staymix.llm.merge_transducer import MergeTransducer
from staymix.llm.piece_splitter import compose_prefixes
from staymix.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    documents,
    sort_expected_rows,
    make_edge_case_rows,
    get_tokenizer_path,
    load_sample_rows,
)
from tests.support import collect_sorted_rows, get_sample_dir

FRAGMENTS = [
    *"'stmdrvel aA1.-=\n\t\u00a0é語",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
    "aaaaaaa",
    "000000",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def true_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_transducer_counts_match_tokenizer(counter, true_count, texts):
    assert counter.count(pa.array(texts)).to_pylist() == list(map(true_count, texts))


@pytest.mark.parametrize("chunks", [1, 2, 7, 64])
def test_prefix_scan_matches_sequential_composition(chunks):
    transitions = np.random.default_rng(chunks).permuted(
        np.tile(np.arange(5), (chunks, 1)), axis=1
    )
    expected = [
        reduce(lambda acc, transition: transition[acc], transitions[: end + 1])
        for end in range(chunks)
    ]
    assert np.array_equal(compose_prefixes(transitions), expected)


def test_evicting_compiled_states_preserves_counts():
    merges = [(b"a", b"a"), (b"b", b"a"), (b"aa", b"aa"), (b"a", b"b"), (b"ba", b"b")]
    rng = np.random.default_rng(0)
    pieces = ["".join(rng.choice(["a", "b"], rng.integers(1, 40))) for _ in range(200)]

    def count_bpe_tokens(piece):
        delimited = "".join(f"<{letter}>" for letter in piece).encode()
        return reduce(
            lambda text, pair: text.replace(b"<%s><%s>" % pair, b"<%s%s>" % pair),
            merges,
            delimited,
        ).count(b"<")

    for max_states in (2, 1000):
        counts = MergeTransducer(merges, max_states).count(
            *flatten_bytes(pa.array(pieces))
        )
        assert counts.tolist() == list(map(count_bpe_tokens, pieces))


def test_job_matches_tokenizer_on_sample_data(spark, true_count):
    counts = [
        (doc_id, len(text.encode()), true_count(text))
        for doc_id, text in load_sample_rows()
    ]
    assert collect_sorted_rows(
        document_token_counts(spark, get_sample_dir("sf0.001"))
    ) == [(*row, row[2] > 1024) for row in counts]


def test_handles_edge_case_rows_and_empty_input(spark, path, true_count):
    counts_df = count_tokens(
        documents(spark, make_edge_case_rows()).withColumnRenamed("count", "n_tokens"),
        path,
    )
    expected = sort_expected_rows(
        (doc_id, true_count(text)) for doc_id, text in make_edge_case_rows()
    )
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == expected
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))
