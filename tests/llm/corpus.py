"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "size",
    "spans",
    "hash",
    "score",
    "kept",
    "label",
    "block",
    "removed",
    "a.b",
    "_slice",
)

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate sentences of random words, one per line. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrstv", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c\n"),
    (903, "one"),
    (904, "ΟΔΟΣ İ ß 😀\u00a0x\u2028y\x1cz\0 e\u0301 <|endoftext|>"),
    (905, generate_text(905, 30_000)),
    (906, "x" * 100_000),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (907, generate_text(908, 60)),
    (None, generate_text(909, 60)),
    (None, None),
    (-(2**63), generate_text(910, 60)),
    (2**63 - 1, generate_text(911, 60)),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with null `source` and `lang`, plus extra columns with conflicting names."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    null_string = F.lit(None).cast("string")
    return df.coalesce(3).select(
        "*",
        null_string.alias("lang"),
        null_string.alias("source"),
        F.length("text").cast("bigint").alias("n_chars"),
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.create_map(F.lit("key"), F.lit(1)).alias("weight"),
    )


def assert_extra_columns_untouched(
    result_df: DataFrame, source_df: DataFrame
) -> list[Row]:
    """Assert that the schema and conflicting columns are preserved, and return the (doc_id, text) result rows."""
    rows = result_df.collect()
    assert result_df.dtypes == source_df.dtypes
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]
