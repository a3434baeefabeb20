"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from simmerpot.sources.json_lines import RECIPE_FIELDS
from simmerpot.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(**offset)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_table_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    """Build a DataFrame for one of the five tables, with the schema its reader returns."""
    rename_map = {field.lower(): field for field in RECIPE_FIELDS}
    return make_df(spark, rows, SCHEMAS[name]).withColumnsRenamed(rename_map)


def make_recipes_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a recipes DataFrame with sequential IDs starting at 0."""
    return make_table_df(
        spark, "recipes", [{"recipe_id": i, **row} for i, row in enumerate(rows)]
    )


def make_terms_df(spark: SparkSession, *terms: str | None) -> DataFrame:
    """Build an ingredient terms DataFrame with sequential IDs starting at 0 and no parents."""
    return make_table_df(spark, "ingredient_terms", list(enumerate(terms)))


def write_tables(folder: Path, **rows: list) -> str:
    """Write all five tables as Parquet. Tables not specified are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_lines(path: Path, *lines: dict | str) -> None:
    """Write a JSON Lines file. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    path.write_bytes("".join(f"{text}\n" for text in serialized).encode())


def evaluate(
    spark: SparkSession, column: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate an expression on column `x` for each value and return results in input order."""
    df = make_df(spark, list(enumerate(values)), f"place int, x {dtype}").repartition(2)
    return [result for _, result in sorted(df.select("place", column).collect())]


def collect_rows(result: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, with floats at 10 significant digits and UTC timestamps."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        if isinstance(value, dict):
            return normalize(list(value.values()))
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    return Counter(tuple(map(normalize, row.values())) for row in rows)


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    assert collect_rows(result) == Counter(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def find_term_ids(text: str | None, terms: list[dict]) -> frozenset[int]:
    """Return the IDs of the terms in `text`, using a brute-force substring search per line."""
    lines = [] if text is None else text.lower().split("\n")
    phrases = ((row["term_id"], row["term"].lower()) for row in terms if row["term"])
    return frozenset(
        i for i, phrase in phrases if any(phrase in line for line in lines)
    )
