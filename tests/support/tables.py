"""Helpers for building, reading and comparing small test tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from adtrove.sources import schemas

# Forces small inputs through the large-data code paths: hot keys are salted, and nothing is coalesced or broadcast.
LARGE_DATASET_CONF = {
    "spark.adtrove.rowsPerSlice": "3",
    "spark.adtrove.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _build_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(schemas.INPUTS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple] = ()
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of an input table. Omitted columns are null."""
    return spark.createDataFrame(
        _build_arrow_table(table_name, rows), schemas.INPUTS[table_name]
    )


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[dict | tuple] = ()
) -> str:
    """Append a Parquet file to a table of an export and return the table's path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it, so that a running stream never reads a partial file.
    pq.write_table(_build_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(file_path)
    return str(table_dir)


def make_snapshot_row(
    run_id: str, seq: int, ad_id: str, html: str | None, **overrides
) -> dict:
    """Build a page_snapshots row for a run that starts a few minutes before the end of July."""
    return {
        "page_id": "1",
        "ad_id": ad_id,
        "run_id": run_id,
        "run_date": dt.date(2023, 7, 31),
        "seq": seq,
        "url": f"https://social.example/ads/render?id={ad_id}",
        "fetch_time": dt.datetime(2023, 7, 31, 23, 58, 0, 750_000)
        + dt.timedelta(minutes=seq),
        "html": html,
        **overrides,
    }


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables of an export and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: DataFrame, expected: list[dict]) -> None:
    """Assert that columns match in order and rows match in any order. Floats are compared to 12 significant digits."""

    def normalize(rows: list[dict]) -> Counter:
        return to_row_multiset(
            [
                f"{value:.12g}" if isinstance(value, float) else value
                for value in row.values()
            ]
            for row in rows
        )

    if expected:
        assert actual.columns == list(expected[0])
    actual_rows = normalize(collect_as_dicts(actual))
    expected_rows = normalize(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def evaluate_column_function(
    spark: SparkSession, function: Callable, values: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function to `values` and return a mapping from each input to its result."""
    values = list(values)
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(zip(values, (row[0] for row in df.select(function("value")).collect())))
