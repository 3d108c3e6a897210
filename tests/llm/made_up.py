"""Synthetic test texts. All content, including credentials and insults, is fictitious."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu ström año".split()

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "size",
    "label",
    "row",
    "home",
    "digest",
    "length",
    "words",
    "start",
    "a.b",
)


def words(n: int, seed: int) -> list[str]:
    """Generate random words of one to four syllables. Repeated 5-grams are unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def make_text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return nulls, blanks, extreme IDs, long texts, duplicate texts and rows, and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\x0b\x0c "),
        (4, "Alone"),
        (5, "alone"),
        (6, make_text(30_000, seed=6)),
        (7, "x" * 20_000),
        (8, "İstanbul ÀÉ nbsp   \x00 😀 é ﻿ 中文 it's <|endoftext|>  end\r\n"),
        (9, "same line\n\nsame line\n \n \nsame line\r\n" + "again " * 70),
        (10, make_text(80, seed=10)),
        (10, make_text(80, seed=10)),
        (None, make_text(60, seed=11)),
        (-(2**63), make_text(70, seed=12)),
        (2**63 - 1, make_text(70, seed=12)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with its rows in three partitions and no Python operators in its plan."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    columns = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), columns), schema
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)
