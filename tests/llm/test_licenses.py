import pytest

from staymix.llm.jobs import document_licenses
from staymix.llm.license_templates import NOTICES, LicenseTemplate
from staymix.llm.licenses import scan_licenses
from tests.llm.support import documents, make_edge_case_rows, run_reference_query
from tests.support import collect_sorted_rows, get_sample_dir

MIT_WORDS = NOTICES[0].text.split()


def collect_license_spans(spark, texts, *templates):
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))), *templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.start, span.end, span.label, round(span.score, 2)) for span in row.spans]
        for row in rows
    ]


def test_base_phrases_match_reference_query(spark):
    expected = run_reference_query("base_license_phrases", get_sample_dir("sf0.01"))
    result = document_licenses(spark, get_sample_dir("sf0.01")).toArrow()
    assert collect_sorted_rows(
        result.select(expected.column_names)
    ) == collect_sorted_rows(expected)
    assert {"", "gpl", "cc-by,cc-by-nc", "all-rights-reserved"} <= set(
        result["labels"].to_pylist()
    )


def test_detects_every_phrase_occurrence_and_ignores_partial_matches(spark):
    texts = [
        "MIT-License mit\nlicense",
        "x CC BY-SA",
        "gnu general x general public license",
    ]
    texts += ["ｍit license ÉMIT license", "mit"]
    assert collect_license_spans(spark, texts) == [
        [(0, 2, "mit", 1), (2, 4, "mit", 1)],
        [(1, 3, "cc-by", 1), (1, 4, "cc-by-sa", 1)],
        [],
        [],
        [],
    ]


def test_merges_nearby_diagonals_of_edited_notice_into_one_span(spark):
    texts = [
        ["Intro", *MIT_WORDS, *MIT_WORDS],
        [*MIT_WORDS[:10], "or", "any", "company", *MIT_WORDS[10:20], *MIT_WORDS[21:]],
        [*MIT_WORDS[:14], *["filler"] * 40, *MIT_WORDS[14:]],
        MIT_WORDS[:8],
    ]
    num_words = len(MIT_WORDS)
    assert collect_license_spans(spark, map(" ".join, texts)) == [
        [(1, 1 + num_words, "mit", 1), (1 + num_words, 1 + 2 * num_words, "mit", 1)],
        [(0, num_words + 2, "mit", round((num_words - 1) / (num_words + 2), 2))],
        [],
        [],
    ]


def test_custom_templates_support_overlapping_and_single_word_matches(spark):
    templates = [
        LicenseTemplate("echo", "echo", "la la la", True),
        LicenseTemplate("word", "word", "WTFPL"),
    ]
    (spans,) = collect_license_spans(
        spark,
        ["la la la la wtfpl"],
        [*templates, LicenseTemplate("no words", "none", "!")],
    )
    assert spans == [(0, 3, "echo", 1), (1, 4, "echo", 1), (4, 5, "word", 1)]
    with pytest.raises(ValueError, match="Templates"):
        collect_license_spans(spark, [], [])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = make_edge_case_rows() + [
        (doc_id, f"{text} mit license") for doc_id, text in make_edge_case_rows()
    ]
    result = scan_licenses(documents(spark, rows)).collect()
    words_after_spans = sorted(
        [row.n_words - span.end for span in row.spans] for row in result
    )
    assert words_after_spans == [[]] * len(make_edge_case_rows()) + [[0]] * len(
        make_edge_case_rows()
    )
    assert max(row.n_words for row in result) == 200_002
    assert scan_licenses(documents(spark, [])).collect() == []
