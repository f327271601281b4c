"""Helpers for building small test corpora. All generated words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash words lines digest bucket class_id size key host starts ends row cut kept copy place _slice".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "one",
    "İstanbul ẞ K naïve 日本語のテキスト 👩‍👩‍👧 end \n\nnext\r\n",
    "we'll see <|endoftext|> they're  here  \n",
    "nul\0byte and \x1c separators \x85 too",
]


def words(seed: object, count: int, alphabet: str = ascii_lowercase) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def random_text(seed: object, count: int, alphabet: str = ascii_lowercase) -> str:
    return " ".join(words(seed, count, alphabet))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with random words."""
    edited_words = text.split()
    for position in positions:
        edited_words[position] = random_text(("edit", seed, position), 1) + "x"
    return " ".join(edited_words)


def edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, two texts sharing an ID, and two with null IDs."""
    duplicate_row = first_id + 51, random_text("repeated", 70)
    shared_id_rows = [
        (first_id + 52, random_text(("shared id", n), 30)) for n in range(2)
    ]
    null_id_rows = [(None, random_text(("no id", n), 30)) for n in range(2)]
    long_row = first_id + 50, random_text("long", 40_000)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        long_row,
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        *null_id_rows,
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: dict[str, pa.DataType]
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text``, and optionally ``source`` and ``lang``."""
    return table(
        spark,
        list(rows),
        {"doc_id": pa.int64()} | dict.fromkeys(("text", "source", "lang"), pa.string()),
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(
        spark,
        list(rows),
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic row order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
