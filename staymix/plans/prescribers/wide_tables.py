"""Export each state's prescriber tables as wide CSV: specialty and totals, then one column per drug or generic.

Columns differ by state, so the tables are built as CSV text lines in a single pass. Each table is split into
numbered part files, each with a header, so that no task has to hold an entire state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    format_string,
    get,
    lit,
    posexplode,
    repeat,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from staymix.functions.arithmetic import sum_or_zero
from staymix.functions.labels import safe_folder_name
from staymix.operators.joins import lookup_join
from staymix.operators.projections import (
    with_column_evaluated_once,
    filter_not_null,
    stack_sections,
)
from staymix.operators.ranking import number_rows
from staymix.plans.prescribers.claims import STATE, compute_claim_totals
from staymix.sources.csv_lines import (
    join_fields,
    split_fields,
    split_lines,
    write_small_files,
)
from staymix.sources.files import read_whole_files
from staymix.sources.tables import read_prescriptions
from staymix.sources.versions import new_run
from staymix.sources.workspace import materialize

ROWS_PER_FILE = 5000
_LEADING_COLUMNS = {
    "npi": "long",
    "specialty_desc": "string",
    "total_claim_count": "long",
    "drug_count": "long",
}
_TABLE_KEYS = [STATE, "basis"]
_FILE_KEY_SCHEMA = (
    StructType()
    .add("state", "string")
    .add("basis", "string")
    .add("first_row", "string")
)


def _format_dense_csv_cells(entries: Column, num_columns: Column) -> Column:
    """Format sorted sparse ``(position, claims)`` entries as zero-filled CSV cells, e.g. ``,0,12,0``."""

    def zeros_between(after: Column, before: Column) -> Column:
        return repeat(lit(",0"), before - coalesce(after, lit(-1)) - 1)

    def format_entry(entry: Column, index: Column) -> Column:
        return concat(
            zeros_between(get(entries, index - 1).position, entry.position),
            lit(","),
            entry.claims,
        )

    last_position = try_element_at(entries, lit(-1)).position
    return concat(
        array_join(transform(entries, format_entry), ""),
        zeros_between(last_position, num_columns),
    )


def write_wide_tables(
    prescriptions: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``tables/state=<s>/basis=<drug or generic>/first_row=<n>`` and ``states``, a directory-to-state lookup.

    The drug table is ordered by NPI and specialty, the generic table by specialty and NPI.
    """
    valid_df = filter_not_null(prescriptions, STATE, "npi")
    bases = {
        "drug": {"name": col("drug_name")},
        "generic": {"name": col("generic_name")},
    }
    cells = stack_sections(valid_df, "basis", bases).groupBy(
        *_TABLE_KEYS, "npi", "name"
    )
    cells = materialize(cells.agg(sum_or_zero("total_claim_count").alias("claims")))
    position = row_number().over(Window.partitionBy(*_TABLE_KEYS).orderBy("name")) - 1
    column_positions = materialize(
        cells.select(*_TABLE_KEYS, "name").distinct().withColumn("position", position)
    )
    tables = column_positions.groupBy(*_TABLE_KEYS).agg(
        sort_array(collect_list("name")).alias("names")
    )
    tables = materialize(
        tables.withColumns(
            {"state": safe_folder_name(col(STATE), "[A-Z]{2}"), "width": size("names")}
        )
    )
    tables.select("state", STATE).distinct().write.json(f"{path}/states")

    entries = sort_array(collect_list(struct("position", "claims"))).alias("entries")
    sparse_df = (
        lookup_join(cells, column_positions, [*_TABLE_KEYS, "name"])
        .groupBy(*_TABLE_KEYS, "npi")
        .agg(entries)
    )
    table_rows = compute_claim_totals(valid_df, [STATE, "npi", "specialty_desc"]).join(
        sparse_df, [STATE, "npi"]
    )
    sort_keys = [
        when(col("basis") == "generic", col("specialty_desc")),
        "npi",
        "specialty_desc",
    ]
    numbered = lookup_join(
        number_rows(table_rows, sort_keys, "row", _TABLE_KEYS),
        tables.drop("names"),
        _TABLE_KEYS,
    )
    line_no = col("row") % rows_per_file
    numbered = numbered.withColumns(
        {"first_row": format_string("%012d", col("row") - line_no), "line_no": line_no}
    )

    leading_fields = join_fields(
        array(*(col(name).cast("string") for name in _LEADING_COLUMNS))
    )
    lines = numbered.withColumn(
        "csv_line",
        concat(leading_fields, _format_dense_csv_cells(col("entries"), col("width"))),
    )
    header = {
        "line_no": lit(-1),
        "csv_line": join_fields(concat(lit(list(_LEADING_COLUMNS)), "names")),
    }
    headers = (
        numbered.where(col("line_no") == 0)
        .join(tables.select(*_TABLE_KEYS, "names"), _TABLE_KEYS)
        .withColumns(header)
    )
    write_small_files(
        lines.unionByName(headers.drop("names")),
        f"{path}/tables",
        _FILE_KEY_SCHEMA.names,
    )


def read_wide_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_wide_tables`, returning each row with its non-zero ``cells``."""
    num_leading = len(_LEADING_COLUMNS)

    def parse_cell(text: Column, position: Column) -> Column:
        name = col("header")[position + num_leading].alias("name")
        claims = text.cast("long").alias("claims")
        return when(text != "0", struct(position.alias("position"), name, claims))

    def parse_row(fields: Column) -> Column:
        return struct(
            *(
                fields[index].cast(dtype).alias(name)
                for index, (name, dtype) in enumerate(_LEADING_COLUMNS.items())
            ),
            (size(fields) - num_leading).alias("name_columns"),
            array_compact(
                transform(F.slice(fields, num_leading + 1, size(fields)), parse_cell)
            ).alias("cells"),
        )

    # Parse each file before exploding it, to avoid copying its long header onto every line.
    files = with_column_evaluated_once(
        read_whole_files(spark, f"{path}/tables", _FILE_KEY_SCHEMA),
        "lines",
        split_lines(col("value")),
    )
    files = with_column_evaluated_once(
        files.drop("value"), "header", split_fields(col("lines")[0])
    )
    rows = transform(
        F.slice("lines", 2, size("lines")),
        lambda line: transform(array(split_fields(line)), parse_row),
    )
    parsed = files.select(
        *_FILE_KEY_SCHEMA.names, posexplode(flatten(rows)).alias("line_no", "row")
    )
    states = spark.read.schema(f"state string, {STATE} string").json(f"{path}/states")
    row_position = (col("first_row").cast("long") + col("line_no")).alias(
        "row_position"
    )
    return lookup_join(parsed, states, ["state"]).select(
        *_TABLE_KEYS, row_position, "row.*"
    )


def export_prescriber_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export each state's prescribers as sorted wide CSV, by drug and by generic, and read the result back."""
    with new_run(spark, output_dir) as run_dir:
        write_wide_tables(
            read_prescriptions(spark, data_dir, states), run_dir, rows_per_file
        )
    return read_wide_tables(spark, run_dir)
