import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymix.llm import alignment, near_duplicates
from staymix.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from staymix.llm.order_minhash import hash_shingles, compute_signatures, hash_words
from tests.llm.support import (
    documents,
    sort_expected_rows,
    make_edge_case_rows,
    generate_random_words,
)
from tests.support import collect_sorted_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def cluster_brute_force(texts):
    shingles = [
        [tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))]
        for words in texts
    ]
    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingles), 2):
        is_candidate = class_ids[i] != class_ids[j] and set(left) & set(right)
        if is_candidate and 5 * edit_distance(left, right) <= max(
            len(left), len(right)
        ):
            min_id, max_id = sorted((class_ids[i], class_ids[j]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


@pytest.fixture(scope="module")
def tangled_texts():
    """Borderline near-duplicates, a transitive chain, shared passages, swapped halves and repeated-word spam."""
    rng = random.Random(0)
    base = generate_random_words(rng, 70)
    passage = generate_random_words(rng, 40)
    chain = generate_random_words(rng, 200)
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(60)]
    texts += [chain[start : start + 64] for start in range(0, 100, 4)]
    texts += [
        passage + generate_random_words(rng, rng.randint(5, 25)) for _ in range(40)
    ]
    texts += [apply_random_edits(rng, words, 1) for words in texts[-10:]]
    texts += [
        base[35:] + base[:35],
        *(["spam"] * size for size in (20, 22, 25, 40, 45, 90)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("small_bucket", [2, 4, 1000])
def test_classes_match_brute_force_clustering(spark, tangled_texts, small_bucket):
    docs_df = documents(spark, list(enumerate(map(" ".join, tangled_texts))))
    expected = cluster_brute_force(tangled_texts)
    assert collect_sorted_rows(
        find_near_duplicate_classes(
            docs_df, SimilarityConfig(small_bucket=small_bucket)
        )
    ) == [
        (doc_id, class_id, expected.count(class_id), class_id == doc_id)
        for doc_id, class_id in enumerate(expected)
    ]


def test_candidate_pair_count_is_bounded_for_large_groups(spark, monkeypatch):
    rng = random.Random(1)
    base = generate_random_words(rng, 150)
    passage = generate_random_words(rng, 60)
    texts = [apply_random_edits(rng, base, 2) for _ in range(500)] + [
        passage + generate_random_words(rng, 25) for _ in range(500)
    ]
    original_candidates = near_duplicates._BucketMatcher._candidates
    candidate_counts = []

    def spy_candidates(matcher, pairs):
        candidate_counts.append(original_candidates(matcher, pairs).count())
        return original_candidates(matcher, pairs)

    monkeypatch.setattr(near_duplicates._BucketMatcher, "_candidates", spy_candidates)
    deduped_df = find_near_duplicate_classes(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).where("keep")
    assert collect_sorted_rows(deduped_df.select("doc_id", "class_size")) == [
        (0, 500),
        *((doc_id, 1) for doc_id in range(500, 1000)),
    ]
    assert sum(candidate_counts) < 10 * len(texts)


def test_keeps_one_row_per_class_for_edge_case_rows(spark):
    rows = make_edge_case_rows()
    duplicates = [
        (200, dict(rows)[100].replace(" aa ", " zz ")),
        (201, "THE same, row!"),
        (202, "?!"),
        (None, "one"),
    ]
    docs_df = documents(spark, rows + duplicates)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == sort_expected_rows(set(rows) - {(1, ""), (None, None)})


def test_handles_empty_input(spark):
    assert find_near_duplicate_classes(documents(spark, [])).collect() == []


def test_signatures_are_sensitive_to_order_and_repetition():
    first, second = (
        " ".join(generate_random_words(random.Random(seed), 300)) for seed in (0, 1)
    )
    texts = [
        f"{first} {second}",
        f"{first} x {second}",
        f"{second} {first}",
        f"{first} {second} " * 3,
    ]
    signatures = compute_signatures(
        *hash_shingles(*hash_words(pa.array(texts)), 5), 400, 3
    )
    assert np.mean(signatures == signatures[0], axis=1) == pytest.approx(
        [1, 0.96, 1 / 4, 1 / 27], abs=0.06
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(pair=st.tuples(*[st.lists(st.integers(0, 2), max_size=30)] * 2))
def test_banded_alignment_matches_exact_edit_distance(pair):
    distance = edit_distance(*pair)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_COLUMNS_PER_BLOCK", 3)
        patch.setattr(alignment, "_FIRST_SLACK", 1)
        assert alignment.is_within_edit_distance(
            *pair, distance
        ) and not alignment.is_within_edit_distance(*pair, distance - 1)
