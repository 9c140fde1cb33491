import pytest
from pyspark.sql.functions import col, lit

from staymix.functions.labels import format_code_label
from staymix.functions.parsing import parse_integer
from staymix.functions.stays import died, known_days, stay_days
from staymix.functions.vectors import dense_counts, sparse_vector


def evaluate(spark, expression, column, values):
    df = spark.createDataFrame([(value,) for value in values], f"{column} string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            stay_days,
            {"3": 3, "007": 7, "0": 0, "120 +": 120, "3.5": None, "1234567890": None},
        ),
        (known_days, {"3": 3.0, "3.5": 3.5, "120 +": None, "3.": None, ".5": None}),
    ],
)
def test_parses_length_of_stay(spark, parse, expected):
    expected = expected | dict.fromkeys(
        [None, "", "120+", "NaN", " 4", "4\n", "-1", "+1", "1e2", "٣"]
    )
    assert evaluate(spark, parse(), "length_of_stay", expected) == list(
        expected.values()
    )


def test_parse_integer_accepts_point_zero_suffix(spark):
    expected = {
        "410": 410,
        "410.0": 410,
        "0410": 410,
        "410.00": None,
        "410.5": None,
        "-1": None,
        "2147483648": None,
    }
    assert evaluate(spark, parse_integer(col("text"), "int"), "text", expected) == list(
        expected.values()
    )


def test_died_requires_exact_disposition_match(spark):
    dispositions = ["Expired", "EXPIRED", "Expired ", None]
    assert evaluate(spark, died(), "patient_disposition", dispositions) == [
        True,
        False,
        False,
        False,
    ]


def test_code_labels_use_last_four_digits_zero_padded(spark):
    codes_df = spark.createDataFrame(
        [(7, "x"), (12345, "x"), (0, None), (None, "x")], "code int, text string"
    )
    labels = [
        row[0] for row in codes_df.select(format_code_label("code", "text")).collect()
    ]
    assert labels == ["0007 - x", "2345 - x", "0000 - nan", None]


def test_dense_and_sparse_vectors_match(spark):
    entries = [([], []), ([0], [5]), ([1, 3], [6, 7]), ([0, 1, 2, 3], [1, 2, 3, 4])]
    df = spark.createDataFrame(entries, "positions array<int>, counts array<long>")
    input_cols = col("positions"), col("counts")
    actual = df.select(
        dense_counts(*input_cols, lit(4)), sparse_vector(*input_cols, 4)
    ).collect()
    assert [dense for dense, _ in actual] == [
        [0, 0, 0, 0],
        [5, 0, 0, 0],
        [0, 6, 0, 7],
        [1, 2, 3, 4],
    ]
    assert all(dense == list(sparse.toArray()) for dense, sparse in actual)
