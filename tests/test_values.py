from __future__ import annotations

from itertools import product

from pyspark.sql.functions import col

from flowsift.functions.values import parse_numbers

VALID_NUMBERS = {
    "0": 0.0,
    "-12.50": -12.5,
    "007": 7.0,
    "+1e3": 1000.0,
    "9" * 305: float("9" * 305),
}
# Synthetic test inputs that are deliberately invalid as numbers.
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1 2",
    " 1",
    "1 ",
    "1\n",
    "1.",
    ".5",
    "1d",
    "null",
    "NaN",
    "1e999",
    "9" * 400,
]


def test_array_elements_are_parsed_independently(spark):
    cases = [
        list(pair) for pair in product([*VALID_NUMBERS, *INVALID_NUMBERS], repeat=2)
    ] + [[], ["1 " * 20_000 + "1"]]
    df = spark.createDataFrame([(values,) for values in cases], "texts array<string>")
    parsed = [
        numbers for (numbers,) in df.select(parse_numbers(col("texts"))).collect()
    ]
    assert parsed == [
        [VALID_NUMBERS.get(value) for value in values] for values in cases
    ]
