"""Jobs that run the corpus operators on a directory of tables. Each returns a report covering its full input table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    size,
    sort_array,
)

from staymix.llm.decontamination import ContaminationCriteria, find_leaks
from staymix.llm.license_templates import BASE_PHRASES
from staymix.llm.licenses import scan_licenses
from staymix.llm.lm_scoring import score_documents
from staymix.llm.near_duplicates import SimilarityConfig, find_near_duplicate_classes
from staymix.llm.quality import MAX_TRAINING_ROWS, score_quality
from staymix.llm.sentence_pieces import encode_pieces
from staymix.llm.tables import (
    PIECE_MODEL,
    read_documents,
    read_table,
    resolve_tokenizer_path,
)
from staymix.llm.token_counts import count_tokens
from staymix.llm.token_records import read_token_records, write_token_records
from staymix.llm.top_k_search import quantise_vectors, search_top_k
from staymix.llm.url_filter import ALLOW, BLOCK, classify_urls
from staymix.sources.versions import new_run


def page_url_verdicts(
    spark: SparkSession,
    data_dir: str,
    blocklist: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    ``allow`` and ``block`` are rules such as ``example.org/ads/``; the longest match takes precedence. Pages with no
    matching rule are blocked if their URL is listed in ``blocklist``, a text file or directory with one URL per line.
    """
    rules = dict.fromkeys(allow, ALLOW) | dict.fromkeys(block, BLOCK)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, spark.read.text(blocklist).toDF("url"), rules).drop(
        "url"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the license names and notices found in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only the names of the four common families.
    ``labels`` covers every template, and ``score`` is the highest span score, or 0 if nothing matches.
    """

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    base_names = [template.name for template in BASE_PHRASES]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span.template.isin(base_names))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Report whether each document contains benchmark items, either verbatim or with substituted values."""
    doc_leaks = find_leaks(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        criteria,
    )
    return doc_leaks.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).alias("n_items"),
        coalesce(array_max("leaks.matched_words"), lit(0)).alias("matched_words"),
        "leaks",
    )


def export_token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Write all documents as binary records of token ids, then read them back and summarize each record.

    ``start`` is the document's offset in tokens, and ``ids_crc32`` is the checksum of its ids as little-endian
    32-bit integers.
    """
    with new_run(spark, output_dir) as run_dir:
        index = write_token_records(
            read_documents(spark, data_dir),
            run_dir,
            resolve_tokenizer_path(tokenizer),
            end_id,
        )
    return read_token_records(index, run_dir, packed=True).select(
        "doc_id",
        "start",
        (octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    context_tokens: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the model's context window."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(tokenizer)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    folds: int = 7,
    held_out_fold: int = 2,
    depth: int = 3,
) -> DataFrame:
    """Score every document with a byte-level language model trained on all folds except ``held_out_fold``.

    A document's fold is the CRC-32 of its id cast to a string, modulo ``folds``.
    """
    fold = crc32(col("doc_id").cast("string")) % folds
    return score_documents(
        read_documents(spark, data_dir), fold == held_out_fold, depth
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Estimate each document's quality from its text and its site, and decide whether to keep it.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return score_quality(
        docs, labels, col("source"), col("lang"), threshold, max_training_rows
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is divisible by ``query_every``.

    Components are multiplied by ``scale`` and rounded down, which makes the scores exact integers.
    """
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"), scale)
    return search_top_k(vectors, vectors.where(col("vec_id") % query_every == 0), k)


def document_pieces(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids, and report whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(model)
    )
    return encoded.select(
        "doc_id", size("piece_ids").alias("n_pieces"), "round_trip", "piece_ids"
    )


def duplicate_classes(
    spark: SparkSession, data_dir: str, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and select one representative per cluster to keep."""
    return find_near_duplicate_classes(read_documents(spark, data_dir), likeness)
