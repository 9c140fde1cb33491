"""Tests for URL filtering. All hostnames are fictitious."""

import pytest
from pyspark.sql.functions import col, format_string, lit

from staymix.llm.bloom import BloomFilter
from staymix.llm.jobs import page_url_verdicts
from staymix.llm.url_filter import canonical_url, classify_urls
from tests.llm.support import sort_expected_rows, load_sample_rows
from tests.support import collect_sorted_rows, get_sample_dir

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/de/": "block",
}


def create_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_canonicalises_url_variants(spark):
    expected = {
        "HTTP://user@WWW.Site.Test.:80/a//b/./c/../%7Ed%2Fe/": "site.test/a/b/~d%2Fe",
        "https://site.test/?z=1&utm_source=x&a=%41+b#top": "site.test?a=A+b&z=1",
        "https://site.test": "site.test",
        "https://site.test:8080/../%zz%?": "site.test:8080/%zz%",
        "https://Ünï.test/Path\n": "Ünï.test/Path\n",
        "site.test/no-scheme": None,
        "file:///no-host": None,
        None: None,
    }
    assert (
        dict(
            create_urls_df(spark, expected)
            .select("url", canonical_url(col("url")))
            .collect()
        )
        == expected
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = [
        (
            "http://A.Example.ORG/es/x?q=/#/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/listed", "example.org", "/listed", "org/", "allow"),
        ("http://example.org?to=://x/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://a.com/DE/", "a.com", "/DE/", None, "allow"),
        *[("https://www.a.net/listed/#x", "www.a.net", "/listed/", None, "block")] * 2,
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://a.net" + "/y" * 5000, "a.net", "/y" * 5000, None, "allow"),
    ]
    pages_df = create_urls_df(spark, [row[0] for row in expected])
    pages_df = pages_df.withColumns(
        {name: lit(1) for name in ("page", "listed", "_block")}
    )
    blocklist_df = create_urls_df(
        spark,
        [
            "http://example.org/listed",
            "http://a.net/listed",
            "http://a.net/listed",
            "",
            None,
        ],
    )
    classified_df = classify_urls(pages_df, blocklist_df, RULES)
    assert collect_sorted_rows(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == sort_expected_rows(expected)
    assert classified_df.columns[:3] == ["url", "page", "_block"]


def test_exact_join_removes_saturated_bloom_filter_false_positives(spark):
    pages_df = spark.range(3000).withColumn(
        "url", format_string("http://site.test/%d", "id")
    )
    classified_df = classify_urls(
        pages_df, pages_df.where("id % 3 = 0"), {}, max_filter_blocks=1
    )
    assert collect_sorted_rows(classified_df.select("id", "verdict")) == [
        (n, "allow" if n % 3 else "block") for n in range(3000)
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed_df = BloomFilter.of(spark.range(5000), "id").probe(
        spark.range(105_000), "id", "possible"
    )
    candidate_ids = [row.id for row in probed_df.where("possible").collect()]
    assert set(range(5000)) <= set(candidate_ids) and len(candidate_ids) < 5300


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    assert (
        classify_urls(
            create_urls_df(spark, []), create_urls_df(spark, []), RULES
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            create_urls_df(spark, []), create_urls_df(spark, []), {"org/": "maybe"}
        )


def test_job_reads_blocklist_from_text_file(spark, tmp_path):
    pages = load_sample_rows(table="pages")
    (tmp_path / "list.txt").write_text("\n".join(url for _, url in pages[:10]))
    classified_df = page_url_verdicts(
        spark, get_sample_dir("sf0.001"), str(tmp_path / "list.txt"), allow=["org/"]
    )
    expected = [(page_id,) for page_id, url in pages[:10] if ".org/" not in url]
    assert (
        collect_sorted_rows(classified_df.where("verdict = 'block'").select("page_id"))
        == expected
    )
