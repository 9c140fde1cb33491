"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from importlib.resources import files

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staymix.llm.tables import SCHEMAS, resolve_tokenizer_path
from tests.support import get_sample_dir

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "?!",
    "one",
    "It's what they're told, we'll 'r 'l ''s I'VE",
    "naïve İstanbul ΣΊΣΥΦΟΣ straße e\u0301 \u0301 日本語のテキスト ١٢٣ 💊\x00\x1f\u0085\u00a0\u2028end",
    "a <|endoftext|> b<|endoftext|><|startoftext|> <|ENDOFTEXT|> <s> <unk>  ",
    "3.14159 1,000,000 x2",
    " " * 70 + "a" * 3001,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "text_hash",
    "words",
    "position",
    "hash",
    "count",
    "node",
    "keep",
    "label",
    "score",
    "a.b",
]


def generate_random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random lowercase words with very few repeated n-grams."""
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]


def make_edge_case_rows() -> Rows:
    """Return rows covering the edge-case texts, a very long text, duplicate rows, a duplicate id and null ids."""
    long_text = " ".join(generate_random_words(random.Random(0), 200_000))
    duplicate_id_rows = [
        (101, "the same row"),
        (101, "the same row"),
        (101, "another text"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), (100, long_text), *duplicate_id_rows]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ([], [])
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_expected_rows(rows) -> list[tuple]:
    """Sort expected rows to match ``collect_sorted_rows``, whose sort key excludes floating-point columns."""
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def load_sample_rows(
    sample_name: str = "sf0.001", table: str = "documents"
) -> list[tuple]:
    """Load the first two columns of a sample table as tuples."""
    columns = pq.read_table(f"{get_sample_dir(sample_name)}/{table}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer under ``TOKENIZER_DIR``, or skip the test if that variable is unset."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return resolve_tokenizer_path(name)


def run_reference_query(name: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run one of the package's DuckDB reference queries and return the result."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for table_name, table in extra_tables.items():
            connection.register(table_name, table)
        return connection.sql(
            (files("staymix.llm") / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
