"""Read and write CSV files whose schemas differ from file to file.

Spark's CSV source applies one schema to all files, by position. This module represents files as DataFrames of lines,
with the header at ``line_no`` 0, so any number of schemas can be read in a single pass and resolved by column name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from staymix.functions.parsing import matches_fully
from staymix.operators.joins import lookup_join
from staymix.operators.partitioning import deal_by
from staymix.operators.projections import with_column_evaluated_once
from staymix.operators.ranking import number_rows
from staymix.sources.fields import portal_name, typed_field
from staymix.sources.files import read_whole_files
from staymix.sources.schemas import FACILITY_YEAR, SAVED_EXTRACTS
from staymix.sources.workspace import materialize

_EXTRACT_NAME_PATTERN = r"_([0-9]{1,18})_([0-9]{4})\.csv$"
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = r'\G((?:[^"\n]++|"[^"]*+")*+)\n'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substring(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated = concat(line, lit(","))
    fields = transform(
        regexp_extract_all(terminated, lit(rf"\G({_FIELD_PATTERN}),"), 1), unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        matches_fully(terminated, rf"(?:(?:{_FIELD_PATTERN}),)++"), fields
    )


def split_lines(text: Column) -> Column:
    """Split a file's contents into CSV lines, preserving line breaks inside quotes."""
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)


def join_fields(fields: Column) -> Column:
    """Join an array of non-null strings into a CSV line, quoting fields where needed."""

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote), ",")


def with_headers(
    lines: DataFrame, file_keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Split data lines into ``fields`` and validate them against their file's header, reporting errors in ``problem``.

    Each line gets its file's ``header`` or, if ``columns`` is given, their header indices as ``places`` (-1 if absent).
    """
    headers = lines.where(col("line_no") == 0).select(
        *file_keys, split_fields(col("csv_line")).alias("header")
    )
    headers = headers.withColumn("width", array_size("header"))
    if columns is not None:
        column_indices = array(
            *((array_position("header", name) - 1).cast("int") for name in columns)
        )
        headers = headers.withColumn("places", column_indices).drop("header")
    data_lines = lookup_join(
        lines.where(col("line_no") != 0), materialize(headers), file_keys, "left"
    )
    error_reason = (
        when(col("width").isNull(), "no_header")
        .when(col("fields").isNull(), "bad_quoting")
        .when(array_size("fields") != col("width"), "wrong_field_count")
    )
    return with_column_evaluated_once(
        data_lines, "fields", split_fields(col("csv_line"))
    ).withColumn("problem", error_reason)


def extract_records(
    lines: DataFrame, columns: Sequence[str], max_digits: int | None = None
) -> DataFrame:
    """Parse the saved facility-year extracts into one row per data line.

    Returns the file keys, ``line_no``, ``csv_line``, ``problem``, ``row_id`` and the typed ``columns``, which are
    null where the field is empty or missing from the file.
    """
    columns = ["row_id", *columns]
    data_lines = with_headers(
        lines, FACILITY_YEAR, [portal_name(name) for name in columns]
    )
    raw_values = [
        nullif(get("fields", col("places")[index]), lit(""))
        for index in range(len(columns))
    ]
    error_reason = coalesce("problem", when(raw_values[0].isNull(), "missing_id"))
    typed_columns = [
        typed_field(name, raw_value, max_digits)
        for name, raw_value in zip(columns, raw_values)
    ]
    return data_lines.select(
        *FACILITY_YEAR,
        "line_no",
        "csv_line",
        error_reason.alias("problem"),
        *typed_columns,
    )


def _strip_carriage_return(line: Column) -> Column:
    return regexp_replace(line, r"\r\z", "")


def _merge_multiline_records(lines: DataFrame, max_breaks: int) -> DataFrame:
    """Merge multiline records, detected by an odd number of quotes on their first and last lines."""
    unbalanced_lines = lines.where(regexp_count("csv_line", lit('"')) % 2 == 1).select(
        *FACILITY_YEAR, "line_no"
    )
    line_pairs = number_rows(
        unbalanced_lines, ["line_no"], "turn", FACILITY_YEAR
    ).groupBy(*FACILITY_YEAR, expr("turn div 2"))
    spans = line_pairs.agg(
        F.min("line_no").alias("first"), F.max("line_no").alias("last")
    )
    spans = spans.where((col("last") - col("first")).between(1, max_breaks))
    span_lines = materialize(
        spans.select(
            *FACILITY_YEAR, "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    if span_lines.isEmpty():
        return lines

    join_keys = [*FACILITY_YEAR, "line_no"]
    sorted_lines = sort_array(collect_list(struct("line_no", "csv_line")))
    grouped = (
        lines.join(span_lines, join_keys)
        .groupBy(*FACILITY_YEAR, "first")
        .agg(sorted_lines.alias("parts"))
    )
    text = array_join("parts.csv_line", "\n")
    merged = array(struct(col("first").alias("line_no"), text.alias("csv_line")))
    merged_if_valid = when(
        split_fields(_strip_carriage_return(text)).isNull(), col("parts")
    ).otherwise(merged)
    records = grouped.select(*FACILITY_YEAR, inline(merged_if_valid))
    records = (
        lines.join(span_lines, join_keys, "left_anti")
        .unionByName(records)
        .withColumnRenamed("line_no", "first")
    )
    return number_rows(records, ["first"], "line_no", FACILITY_YEAR)


def read_extract_files(
    spark: SparkSession, path: str, max_breaks: int = 1000
) -> DataFrame:
    """Read CSV files named ``..._<facility>_<year>.csv`` into a DataFrame with the ``saved_extracts`` schema.

    Files of any size are read in parallel splits. A record may contain up to ``max_breaks`` quoted line breaks.
    A quote that stays open for longer is treated as malformed, and its lines are kept as separate records.
    """
    file_name = col("_metadata.file_name")
    facility, year = (
        regexp_extract(file_name, _EXTRACT_NAME_PATTERN, group) for group in (1, 2)
    )
    lines = spark.read.text(path, lineSep="\n").where(
        file_name.rlike(_EXTRACT_NAME_PATTERN)
    )
    lines = lines.select(
        facility.cast("long").alias("facility_id"),
        year.cast("int").alias("discharge_year"),
        col("value").alias("csv_line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    numbered = number_rows(
        materialize(lines),
        ["file_block_start", "place_in_block"],
        "line_no",
        ["file_path"],
    )
    file_counts = numbered.where(col("line_no") == 0).groupBy(*FACILITY_YEAR).count()
    if duplicate := file_counts.where(col("count") > 1).first():
        raise ValueError(
            f"Several files hold facility {duplicate.facility_id} in {duplicate.discharge_year}; narrow the path."
        )
    records = _merge_multiline_records(
        numbered.select(*SAVED_EXTRACTS.names), max_breaks
    )
    return records.withColumn(
        "csv_line", _strip_carriage_return(col("csv_line"))
    ).select(*SAVED_EXTRACTS.names)


def write_small_files(lines: DataFrame, path: str, file_keys: Sequence[str]) -> None:
    """Write CSV lines as one file per key. A single task writes each file, so use this only for small outputs."""
    sorted_lines = deal_by(lines, file_keys).sortWithinPartitions(*file_keys, "line_no")
    sorted_lines.select(*file_keys, "csv_line").write.partitionBy(*file_keys).text(path)


def read_small_files(
    spark: SparkSession, path: str, partition_schema: StructType
) -> DataFrame:
    """Read the output of :func:`write_small_files`."""
    lines = posexplode(split_lines(col("value")))
    return read_whole_files(spark, path, partition_schema).select(
        *partition_schema.names, lines.alias("line_no", "csv_line")
    )
