"""Tests for benchmark decontamination. The benchmark questions here are synthetic."""

import pytest

from staymix.llm.decontamination import drop_contaminated, find_leaks
from staymix.llm.jobs import benchmark_contamination
from tests.llm.support import documents, make_edge_case_rows, load_sample_rows
from tests.support import collect_sorted_rows, get_sample_dir

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and then {3} {2} to the park. {4} walks with {5} for {6} {2} of the way. "
    "How far does {7} walk alone?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", 3, "miles", 2.5, "Ben", "Anna", 3, "Anna"
)
SHORT_QUESTION = "which große moon circles it"


@pytest.fixture
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, "the same row"),
        (4, None),
        (5, ""),
    ]
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_copies_and_consistent_variants(spark, benchmark, broadcast_bytes):
    texts = {
        "verbatim": f"Try this one. {ORIGINAL_QUESTION} Good luck!",
        "shouted": f"{ORIGINAL_QUESTION} {SHORT_QUESTION}".upper().replace(
            ". ", " -- "
        ),
        "other values": QUESTION_TEMPLATE.format(
            "Zoë", "twelve", "km", "1,200", "Kim", "Zoë", "twelve", "Zoë"
        ),
        "a word put in": ORIGINAL_QUESTION.replace("the park", "the big park"),
        "inconsistent": QUESTION_TEMPLATE.format(
            "Zoë", 7, "km", 4, "Kim", "Lou", 9, "Max"
        ),
        "a few words": " ".join(ORIGINAL_QUESTION.split()[:10]),
        "too short an item": "the same row",
    }
    result = find_leaks(
        documents(spark, list(enumerate(texts.values()))),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    )
    leaks = dict(zip(texts, (row.leaks for row in result.orderBy("doc_id").collect())))
    num_words = len(ORIGINAL_QUESTION.split())
    assert {
        name: [(leak.item_id, leak.start, leak.end) for leak in doc_leaks]
        for name, doc_leaks in leaks.items()
        if doc_leaks
    } == {
        "verbatim": [(1, 3, 3 + num_words)],
        "shouted": [(1, 0, num_words), (None, num_words, num_words + 5)],
        "other values": [(1, 0, num_words)],
        "a word put in": [(1, 0, num_words + 1)],
    }
    expected_substitutions = {
        "2.5": "1,200",
        "3": "TWELVE",
        "ANNA": "ZOË",
        "BEN": "KIM",
        "MILES": "KM",
    }
    assert (
        dict(leaks["other values"][0].substitutions) == expected_substitutions
        and leaks["verbatim"][0].substitutions == []
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_number_heavy_questions_but_not_numeric_tables(spark, broadcast_bytes):
    def join_numbers(start, count, separator=", "):
        return separator.join(map(str, range(start, start + count)))

    variants = {
        "Tom buys 3 kg for 12 dollars. How much do 7 kg cost?": "Ann buys 5 kg for 20 dollars. How much do 9 kg cost?",
        "What is the mean of 3, 5, 8, 13, 21, 34 and 55?": "What is the mean of 2, 4, 6, 10, 16, 26 and 42?",
        f"Which is the largest of {join_numbers(1, 20)}?": f"Which is the largest of {join_numbers(31, 20)}?",
        f"How much do you get from {join_numbers(1, 9, ' plus ')}?": f"How much do you get from {join_numbers(31, 9, ' plus ')}?",
        "Calculate 12 + 7 * 3 - 4 / 2": "Calculate 15 + 8 * 2 - 6 / 3",
    }
    clean_texts = [
        "Ann buys 5 kg for 20 dollars. How much do 9 miles cost?",
        "What is the mean of 2, 2, 2, 2, 2, 2 and 2?",
        f"Totals {join_numbers(100, 30)}",
        f"a table of {join_numbers(100, 30)}",
        join_numbers(100, 12, " plus "),
    ]
    items = spark.createDataFrame(
        list(enumerate([*variants, join_numbers(500, 6)])), "item_id long, text string"
    )
    texts = [
        f"{variant} {join_numbers(200, 10)}" for variant in variants.values()
    ] + clean_texts
    result = find_leaks(
        documents(spark, list(enumerate(texts))), items, broadcast_bytes=broadcast_bytes
    )
    leaks = [row.leaks for row in result.orderBy("doc_id").collect()]
    expected = [
        [(item_id, 0, num_words)]
        for item_id, num_words in enumerate([13, 13, 25, 23, 6])
    ] + [[]] * len(clean_texts)
    assert [
        [(leak.item_id, leak.start, leak.end) for leak in doc_leaks]
        for doc_leaks in leaks
    ] == expected
    assert dict(leaks[0][0].substitutions) == {
        "TOM": "ANN",
        "3": "5",
        "12": "20",
        "7": "9",
    }
    assert dict(leaks[2][0].substitutions) == {
        str(value): str(value + 30) for value in range(1, 21)
    }


def test_detects_questions_in_scripts_without_spaces(spark):
    questions = [
        "一列火车从甲地开往乙地，途中因大雪停了很久，请问它比原计划晚到多长时间？",
        "コーヒーを最も多く輸出している国はどこですか",
        "แม่น้ำสายใดยาวที่สุดในโลก",
        "小明有3个USB接口，又买了12个，现在共有多少个？",
    ]
    texts = [f"请看题{question}谢谢" for question in questions]
    texts += [
        "小明有5个usb接口，又买了20个，现在共有多少个？",
        "你好",
        "一列火车停在站台上，旅客们正在排队上车。",
    ]
    items = spark.createDataFrame(
        list(enumerate([*questions, "你好"])), "item_id long, text string"
    )
    leaks = [
        row.leaks
        for row in find_leaks(documents(spark, list(enumerate(texts))), items)
        .sort("doc_id")
        .collect()
    ]
    expected = [
        [(0, 3, 36)],
        [(1, 3, 25)],
        [(2, 3, 23)],
        [(3, 3, 23)],
        [(3, 0, 20)],
        [],
        [],
    ]
    assert [
        [(leak.item_id, leak.start, leak.end) for leak in doc_leaks]
        for doc_leaks in leaks
    ] == expected
    assert dict(leaks[4][0].substitutions) == {"3": "5", "12": "20"}


def test_sample_contamination_matches_substring_search(spark):
    items = [text.upper() for _, text in load_sample_rows("sf0.01", "benchmark")]
    expected = [
        (doc_id, sum(item in text.upper() for item in items))
        for doc_id, text in load_sample_rows("sf0.01")
    ]
    result = benchmark_contamination(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(result.select("doc_id", "n_items")) == expected and any(
        count for _, count in expected
    )


def test_drops_only_contaminated_rows_and_preserves_columns_on_edge_cases(
    spark, benchmark
):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (101, ORIGINAL_QUESTION),
        (101, ORIGINAL_QUESTION),
        (None, ORIGINAL_QUESTION),
        (200, f"{dict(clean_rows)[100]} {ORIGINAL_QUESTION}"),
    ]
    assert collect_sorted_rows(
        drop_contaminated(documents(spark, clean_rows + contaminated_rows), benchmark)
    ) == collect_sorted_rows(documents(spark, clean_rows))


def test_handles_empty_tables(spark, benchmark):
    assert find_leaks(documents(spark, []), benchmark).collect() == []
    assert collect_sorted_rows(
        find_leaks(documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0))
    ) == [(1, [])]
